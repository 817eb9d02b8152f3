"""Chats survive the way to token ids and back. All chat turns here are made up for the test."""

from __future__ import annotations

import hashlib
from collections import defaultdict

from obsframe.llm.chat_format import chat_digests, escape, format_chats, read_ranks, unescape

ROWS = [
    (1, 2, "assistant", "Sure.</s>"), (1, 0, "system", None), (1, 1, "user", "[INST] hi [/INST]<s>\\"),
    (2, 0, "assistant", "a"), (2, 1, "assistant", "a"), (2, 1, "assistant", "a"),
    (3, 0, None, ""), (3, 1, "[INST]", "<\\s><s>\\\\n 🎉 é\n\n"), (None, None, "assistant", "long " * 20_000),
]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_round_trip_and_mask(spark):
    tokenizer = read_ranks()
    chats = spark.createDataFrame(ROWS, "conv_id long, turn long, role string, text string").selectExpr("*", "'x' as input_ids")
    rows = {r.conv_id: r for r in chat_digests(format_chats(chats, tokenizer), tokenizer).collect()}
    want = defaultdict(list)
    for conv, _, role, text in sorted(ROWS, key=lambda r: (r[0] or 0, r[1] or 0)):
        want[conv].append((role or "", text or ""))
    assert rows.keys() == want.keys()
    for conv, turns in want.items():
        got, learned = rows[conv], "".join(text for role, text in turns if role == "assistant")
        assert (got.n_turns, got.turns_sha256) == (len(turns), sha("".join(f"{r}\n{t}\n" for r, t in turns)))
        assert (got.loss_chars, got.loss_sha256) == (len(learned), sha(learned))
        assert got.formatted_chars == len("<s>" + "".join(f"[INST]{escape(r)}[/INST]{escape(t)}</s>" for r, t in turns))
    assert format_chats(chats.limit(0), tokenizer).count() == 0


def test_escapes_hide_every_mark():
    for text in ("<s></s>[INST][/INST]", "\\<s>", "<\\s>", "</s></s>", "[[INST]]", "\\\\"):
        assert unescape(escape(text)) == text
        assert not any(mark in escape(text) for mark in ("<s>", "</s>", "[INST]", "[/INST]"))
