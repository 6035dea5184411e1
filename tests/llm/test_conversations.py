import hashlib
import random
from itertools import product

import pytest

from crease.llm.conversations import Conversation, audit_conversations, repair_report

FAULTS = [None, None, None, "truncated", "blank"]


def cheapest(turns, inserts=4):
    """All edits of a few turns that read (s?(ua)+)?, by trying each."""
    grammar = {""} | {s + "ua" * k for k in range(1, 9) for s in ("", "s")}
    best = {}
    open_ = {("", 0, ""): 0}  # roles so far, inserts, edits
    for turn in [*turns, None]:
        grown = dict(open_)
        for _ in range(inserts):
            for (roles, n, edits), cost in list(grown.items()):
                for role in "ua":
                    key = (roles + role, n + 1, edits + "I")
                    if n < inserts and key not in grown:
                        grown[key] = cost + 3
        if turn is None:
            open_ = grown
            break
        open_ = {}
        initial, fault = turn
        for (roles, n, edits), cost in grown.items():
            options = [(roles, "D", 4)]
            if fault != "blank":
                more = 3 if fault else 0
                options += [(roles + initial, "K", more)] + [(roles + role, "R", 3 + more) for role in "ua"]
            for after, edit, price in options:
                if any(g.startswith(after) for g in grammar):
                    key = (after, n, edits + edit)
                    open_[key] = min(cost + price, open_.get(key, 999))
    for (roles, _, edits), cost in open_.items():
        if roles in grammar:
            best[edits] = min(cost, best.get(edits, 999))
    return min((cost, edits) for edits, cost in best.items())


def edited(turns):
    conversation = Conversation()
    for k, (initial, fault) in enumerate(turns):
        conversation.add(k, initial, fault)
    found = conversation.result()
    return found["cost"], found["audit"]


def test_edits_are_the_cheapest_and_first_in_order():
    assert edited([("u", None), ("a", None)]) == (0, "KK")
    assert edited([("a", None)]) == (3, "IK")
    for n in range(1, 4):
        for roles in product("suax", repeat=n):
            assert edited([(r, None) for r in roles]) == cheapest([(r, None) for r in roles])
    rng = random.Random(7)
    for _ in range(60):
        turns = [(rng.choice("suuaa?"), rng.choice(FAULTS)) for _ in range(rng.randrange(3, 6))]
        assert edited(turns) == cheapest(turns), turns


def test_blocks_change_no_edit(monkeypatch):
    rng = random.Random(8)
    chats = [[(rng.choice("suuaaa?"), rng.choice(FAULTS)) for _ in range(rng.randrange(1, 40))] for _ in range(150)]
    whole = [edited(turns) for turns in chats]
    for size in (1, 3, 7):
        monkeypatch.setattr("crease.llm.conversations.BLOCK", size)
        assert [edited(turns) for turns in chats] == whole


# Made-up chat turns.
CHATS = [
    (1, 0, "user", "Hello."), (1, 1, "assistant", "Yes?"), (1, 1, "assistant", "Yes?"), (1, 4, "user", "cut"),
    (2, 5, "assistant", None), (2, None, None, "who."),
    (3, 0, "system", "Be kind."), (3, 1, "user", "Hi!"), (3, 2, "assistant", "Hi."),
]


def test_report_and_repaired_digest(spark):
    turns = spark.createDataFrame([(*c, "x", 1) for c in CHATS], "conv_id long, turn long, role string, text string, cost string, audit int").repartition(3)
    ids = spark.createDataFrame([(k,) for k in (1, 2, 3, 3, 9)], "conv_id long")
    got = {r.conv_id: r.asDict() for r in repair_report(turns, ids).collect()}
    digest = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    counts = lambda r: [r[c] for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")]
    # The cut turn is deleted (4); keeping it (3) would need an assistant's turn (3) behind it.
    assert counts(got[1]) == [2, 0, 1, 1, 1, 8, "KKDD"] and got[1]["repaired_sha256"] == digest("user:Hello.", "assistant:Yes?")
    assert counts(got[2]) == [0, 1, 0, 0, 1, 8, "DD"] and got[2]["repaired_sha256"] == digest()
    assert counts(got[3]) == [0, 0, 0, 0, 0, 0, "KKK"] and got[3]["repaired_sha256"] == digest("system:Be kind.", "user:Hi!", "assistant:Hi.")
    assert counts(got[9]) == [0, 0, 0, 0, 0, 0, ""] and len(got) == 4
    assert repair_report(turns.limit(0), ids.limit(0)).count() == 0


def test_a_very_long_conversation(spark):
    rows = spark.range(30_000).selectExpr("7L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "concat('turn ', id, '.') text")
    got = audit_conversations(rows.where("turn % 1000 <> 10")).first()
    assert (got.gaps, got.illegal, got.cost) == (30, 30, 90)
    assert len(got.audit) == 30_000 and got.audit.count("I") == 30
