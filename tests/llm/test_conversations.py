"""Conversation repair against a search of all edits; every chat turn here is made up for the tests."""

from __future__ import annotations

import hashlib
import random

from riskloom.llm.conversations import (
    ASSISTANT, END, NEXT, ROLES, START, block_edits, block_table, crossings, plan_repairs, repair_digests, repaired_turns)

SCHEMA = "conv_id long, turn long, role string, text string"


def cheapest(letters):
    """Least cost, and of equal ones the edits that are least as text."""
    best = (5 * len(letters) + 50, "Z")

    def search(at, state, cost, edits):
        nonlocal best
        if cost > best[0]:
            return
        if at == len(letters) and state in (START, ASSISTANT):
            best = min(best, (cost, edits))
        for role, after in NEXT[state].items():
            if after in ROLES and not edits.endswith("II"):
                search(at, after, cost + 5, edits + "I")
        if at < len(letters):
            stays = 5 * letters[at].isupper()
            search(at + 1, state, cost + 2, edits + "D")
            for role, after in NEXT[state].items():
                if role == letters[at].lower():
                    search(at + 1, after, cost + stays, edits + "K")
                if after in ROLES:
                    search(at + 1, after, cost + 1 + stays, edits + "R")

    search(0, START, 0, "")
    return best


def test_cheapest_edits_in_one_or_several_blocks():
    rng = random.Random(1)
    for k in range(600):
        letters = "".join(rng.choice("suaxSUAX" if k % 2 else "uaUAs") for _ in range(rng.randrange(8)))
        cost, edits = cheapest(letters)
        assert block_table(letters + END).cost[START][START] == cost
        assert "".join(e for e, _ in block_edits(letters + END, START, START)) == edits
        cut = rng.randint(0, len(letters))
        parts = [letters[:cut], letters[cut:] + END]
        states = crossings([block_table(p) for p in parts], START, START)
        assert "".join(e for p, a, b in zip(parts, states, states[1:]) for e, _ in block_edits(p, a, b)) == edits


def test_states_edits_and_repaired_text(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello there."), (1, 2, "assistant", "Hi!"),
            (2, 0, "user", "One?"), (2, 0, "user", "One?"), (2, 1, "assistant", " \t"), (2, 4, "user", "Two."), (2, 5, "user", "Three."),
            (3, None, "assistant", "No end"), (4, None, None, None), (5, 3, "tool", "Result."), (5, 9, "assistant", "Done."),
            (None, 1, "user", "Who?"), (None, 2, "assistant", "You."), (None, 2, "assistant", "You.")]
    rows += [(6, k, ("user", "assistant")[k % 2], f"Turn {k}.") for k in range(50) if k != 20]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(4).selectExpr("*", "'x' as place", "1 as row")
    for size in (4096, 3):
        states, edits = plan_repairs(turns, block_turns=size)
        repaired = repaired_turns(turns, edits)
        got = {r["conv_id"]: tuple(r)[1:] for r in states.collect()}
        audits = {r["conv_id"]: r["audit"] for r in repair_digests(repaired).collect()}
        assert got == {1: (0, 0, 0, 0, 0, 0), 2: (2, 1, 1, 0, 2, 7), 3: (0, 0, 0, 1, 0, 2), 4: (0, 1, 0, 0, 0, 2), 5: (5, 0, 0, 0, 1, 1),
                       None: (0, 0, 1, 0, 1, 2), 6: (1, 0, 0, 0, 1, 2)}
        assert audits == {1: "KKK", 2: "DDDKR", 3: "D", 4: "D", 5: "RK", None: "KKD", 6: "K" * 19 + "D" + "K" * 29}
    kept = [(r["role"], r["text"]) for r in repaired.where("conv_id = 2 and edit != 'D'").orderBy("place", "step").collect()]
    assert kept == [("user", "Two."), ("assistant", "Three.")]
    digest = {r["conv_id"]: r["repaired_sha256"] for r in repair_digests(repaired).collect()}
    assert digest[2] == hashlib.sha256(b"user:Two.\nassistant:Three.").hexdigest()


def test_empty_table(spark):
    states, edits = plan_repairs(spark.createDataFrame([], SCHEMA))
    assert states.count() == edits.count() == 0
