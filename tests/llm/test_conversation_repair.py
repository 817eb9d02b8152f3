"""Conversation repair against a search over all edits, on turns that are made up for the test."""

import hashlib
import random
from itertools import product

from obsframe.llm.conversation_repair import edits_of, plan_repairs, repair_report, repaired_turns

ROLES = ["system", "user", "assistant", "tool", ""]
TEXTS = ["Yes.", "No", "Why?", " \n", "", "Yes. ", "Ah!"]


def faults(turns):
    seen, found = set(), []
    for role, text in turns:
        visible = text.strip(" \t\n\x0b\x0c\r")
        found.append("blank" if not visible else "duplicate" if (role, text) in seen else "truncated" if visible[-1] not in ".!?" else "")
        seen.add((role, text))
    return found


def cheapest(turns):
    """Every string of edits with up to two inserted turns in each gap, tried out."""
    found = faults(turns)
    best = None
    for edits in product("KRD", repeat=len(turns)):
        for gaps in product(range(3), repeat=len(turns) + 1):
            if sum(gaps) > 2:
                continue
            cost, mended, audit = 0, [], ""
            wanted = lambda: "assistant" if mended and mended[-1][0][:1] == "u" else "user"
            for i in range(len(turns) + 1):
                for _ in range(gaps[i]):
                    mended.append((wanted(), ""))
                    cost, audit = cost + 5, audit + "I"
                if i == len(turns):
                    break
                (role, text), edit = turns[i], edits[i]
                audit += edit
                cost += {"K": 0, "R": 1, "D": 2}[edit]
                if edit != "D":
                    if found[i] in ("blank", "duplicate"):
                        cost = None
                        break
                    cost += 5 * (found[i] == "truncated")
                    mended.append((role if edit == "K" else wanted(), text))
            initials = "".join(role[:1] or "-" for role, _ in mended)
            pairs = initials[1:] if initials[:1] == "s" else initials
            if cost is None or pairs != "ua" * (len(pairs) // 2) or initials == "s":
                continue
            best = min(best or (cost, audit, mended), (cost, audit, mended))
    return best


def sha(mended):
    return hashlib.sha256("\n".join(f"{role}:{text}" for role, text in mended).encode()).hexdigest()


def test_cheapest_edits_equal_a_search_over_all(spark):
    rng = random.Random(5)
    chats = {i: [(rng.choice(ROLES[: rng.choice([3, 5])]), rng.choice(TEXTS)) for _ in range(rng.randrange(0, 5))] for i in range(120)}
    rows = [(i, t, role, text, "x") for i, turns in chats.items() for t, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string")
    ids = spark.createDataFrame([(i,) for i in chats], "conv_id long")
    got = {r.conv_id: r for r in repair_report(frame, ids).collect()}
    assert got.keys() == chats.keys()
    for i, turns in chats.items():
        cost, audit, mended = cheapest(turns)
        assert (got[i].cost, got[i].audit) == (cost, audit), turns
        assert got[i].repaired_sha256 == sha(mended), turns
        found = faults(turns)
        assert (got[i].blank, got[i].duplicate, got[i].truncated) == tuple(map(found.count, ("blank", "duplicate", "truncated")))
        initials = [role[:1] for role, _ in turns]
        assert got[i].illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))


def test_nulls_ties_and_gaps(spark):
    rows = [
        (1, 7, "assistant", "Fine."), (1, 3, "user", "How?"), (1, 3, "user", "How?"), (1, None, "system", "Be kind."),
        (None, 0, "user", None), (None, 0, None, "Hm."), (2, None, "user", "Hi."), (2, None, "assistant", "Hi."),
    ]
    chats = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in plan_repairs(chats).collect()}
    assert (got[1].gaps, got[1].duplicate, got[1].audit, got[1].cost) == (3, 1, "KKDK", 2)
    # Without a role the turn is one of the wrong kind, and costs less to delete than to pair.
    assert (got[None].blank, got[None].audit) == (1, "DD")
    assert (got[2].gaps, got[2].audit) == (0, "RR")
    turns = repaired_turns(chats, plan_repairs(chats)).where("conv_id = 1").orderBy("place").collect()
    assert [(r.conv_id, r.role, r.text) for r in turns] == [(1, "system", "Be kind."), (1, "user", "How?"), (1, "assistant", "Fine.")]
    assert plan_repairs(chats.limit(0)).count() == 0


def test_a_long_conversation_spans_batches_and_its_way_back_is_read_in_blocks(spark, monkeypatch):
    n = 30_000
    rows = spark.range(n).selectExpr("'a' conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "concat('Turn ', id, '.') text")
    report = repair_report(rows.where("turn != 17")).first()
    assert (report.gaps, report.illegal, report.audit) == (1, 1, "K" * 16 + "D" + "K" * (n - 18))
    import io

    # One state byte for each of four states: every turn keeps state 0 by the step at place 0.
    assert edits_of(io.BytesIO(bytes(4 * 10)), 0, block=3) == "D" * 10
