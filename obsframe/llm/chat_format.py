r"""Chats as token ids with a loss mask, assembled segment by segment.

Every role and every text is encoded by itself, and the template's marks are
spliced in between as reserved ids that no text can produce. The loss mask is a
running sum over the ends of the segments that count. As a string, a chat reads

    <s>[INST]role[/INST]text</s>[INST]role[/INST]text</s>

where a backslash breaks up the template's own strings inside roles and texts,
so that the string can be read back as well.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How the vocabulary's texts are cut before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The template's marks; the n-th one has the n-th id after the vocabulary.
CHAT, ROLE, TEXT, END = MARKS = ("<s>", "[INST]", "[/INST]", "</s>")


def escape(text: str) -> str:
    """Double backslashes, and put one into every mark."""
    text = text.replace("\\", "\\\\")
    for mark in MARKS:
        text = text.replace(mark, f"{mark[0]}\\{mark[1:]}")
    return text


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


@dataclass(frozen=True)
class ChatTokenizer:
    """A byte-pair vocabulary (rank file contents) with ids for the marks behind it."""

    ranks: bytes

    @cached_property
    def encoding(self) -> tiktoken.Encoding:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, self.ranks.splitlines())}
        return tiktoken.Encoding("chat", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def mark(self, mark: str) -> int:
        return self.encoding.max_token_value + 1 + MARKS.index(mark)

    def encode(self, text: str) -> list[int]:
        return self.encoding.encode_ordinary(escape(text))

    def assemble(self, turns: list[tuple[list[int], list[int], bool]]) -> tuple[np.ndarray, np.ndarray]:
        """Ids and loss mask of turns given as (role ids, text ids, whether the text counts)."""
        segments, counts = [[self.mark(CHAT)]], [False]
        for role, text, learned in turns:
            segments += [[self.mark(ROLE)], role, [self.mark(TEXT)], text, [self.mark(END)]]
            counts += [False, False, False, learned, False]
        ends = np.cumsum([len(s) for s in segments])
        steps = np.zeros(ends[-1] + 1, np.int64)
        np.add.at(steps, ends - [len(s) for s in segments], np.array(counts, np.int64))
        np.add.at(steps, ends, -np.array(counts, np.int64))
        return np.concatenate([np.asarray(s, np.int32) for s in segments]), np.cumsum(steps[:-1]).astype(bool)

    def text_of(self, ids: np.ndarray) -> str:
        """The string of ordinary ids, escapes undone."""
        return unescape(self.encoding.decode_bytes(ids.tolist()).decode())

    def turns_of(self, ids: np.ndarray) -> list[tuple[str, str]]:
        """Roles and texts, read back from assembled ids."""
        at = {m: np.flatnonzero(ids == self.mark(m)) for m in MARKS}
        return [(self.text_of(ids[r + 1 : t]), self.text_of(ids[t + 1 : e])) for r, t, e in zip(at[ROLE], at[TEXT], at[END])]

    def learned_text(self, ids: np.ndarray, mask: np.ndarray) -> str:
        """Everything under the loss mask, in order; neighbouring runs are never of one text."""
        edges = np.flatnonzero(np.diff(np.concatenate([[False], mask, [False]]).astype(np.int8)))
        return "".join(self.text_of(ids[a:b]) for a, b in zip(edges[::2], edges[1::2]))

    def as_string(self, ids: np.ndarray) -> str:
        """The whole chat as one string, with marks and escapes."""
        cuts = np.flatnonzero(ids >= self.mark(CHAT))
        parts = []
        for start, end in zip(cuts, [*cuts[1:], len(ids)]):
            parts += [MARKS[ids[start] - self.mark(CHAT)], self.encoding.decode_bytes(ids[start + 1 : end].tolist()).decode()]
        return "".join(parts)


def read_ranks(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> ChatTokenizer:
    """Read a rank file once, where the job is started; ``folder`` defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return ChatTokenizer(file.read())


def format_chats(chats: DataFrame, tokenizer: ChatTokenizer, learned_role: str = "assistant") -> DataFrame:
    """One row (conv_id, input_ids, loss_mask) for each chat in ``chats`` (conv_id, turn, role, text, other columns).

    Rows follow each other by turn, equal turns by role and text; repeated rows
    are turns of their own. A null role or text is an empty one, and a null
    conv_id is a chat like any other. Texts of ``learned_role`` are under the
    loss mask, nothing else is. Texts are encoded before a chat's rows meet.
    """
    sent = chats.sparkSession.sparkContext.broadcast(tokenizer.ranks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = ChatTokenizer(sent.value)
        for batch in batches:
            ids = (pa.array([own.encode(x) for x in batch.column(c).to_pylist()], pa.list_(pa.int32())) for c in ("role", "text"))
            yield pa.RecordBatch.from_arrays([*batch.columns, *ids], [*batch.schema.names, "role_ids", "text_ids"])

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = ChatTokenizer(sent.value)
        for batch in batches:
            for row in range(len(batch)):
                turns = batch.column("turns")[row].as_py()
                ids, mask = own.assemble([(t["role_ids"], t["text_ids"], t["role"] == learned_role) for t in turns])
                lists = [pa.array([ids], pa.list_(pa.int32())), pa.array([mask], pa.list_(pa.bool_()))]
                yield pa.RecordBatch.from_arrays([batch.column("conv_id").slice(row, 1), *lists], ["conv_id", "input_ids", "loss_mask"])

    filled = chats.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    types = dict(filled.dtypes)
    encoded = filled.mapInArrow(encode, f"conv_id {types['conv_id']}, turn {types['turn']}, role string, text string, role_ids array<int>, text_ids array<int>")
    turns = encoded.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text", "role_ids", "text_ids"))).alias("turns"))
    slim = turns.select("conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["role_ids"].alias("role_ids"), t["text_ids"].alias("text_ids"))).alias("turns"))
    return slim.mapInArrow(assemble, f"conv_id {types['conv_id']}, input_ids array<int>, loss_mask array<boolean>")


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _digests(sent: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = ChatTokenizer(sent.value)
        for batch in batches:
            rows = []
            for ids, mask in zip(batch.column("input_ids"), batch.column("loss_mask")):
                ids, mask = ids.values.to_numpy(), mask.values.to_numpy(zero_copy_only=False)
                turns, learned = own.turns_of(ids), own.learned_text(ids, mask)
                rows.append((len(turns), _sha256("".join(f"{role}\n{text}\n" for role, text in turns)), len(learned), _sha256(learned), len(own.as_string(ids))))
            columns = [pa.array(list(c)) for c in zip(*rows)] if rows else [pa.array([], t) for t in (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), *columns, batch.column("input_ids"), batch.column("loss_mask")],
                ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "input_ids", "loss_mask"],
            )

    return read_back


def chat_digests(formatted: DataFrame, tokenizer: ChatTokenizer) -> DataFrame:
    """``formatted`` with what its ids say when read back: turns, learned text and length, as counts and SHA-256."""
    sent = formatted.sparkSession.sparkContext.broadcast(tokenizer.ranks)
    found = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    kind = dict(formatted.dtypes)["conv_id"]
    return formatted.mapInArrow(_digests(sent), f"conv_id {kind}, {found}, input_ids array<int>, loss_mask array<boolean>")
