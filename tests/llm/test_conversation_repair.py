"""Repairs against a search through all edits; the chat turns are made up for the test."""

import hashlib
import itertools
import random
import re

from tidemark.llm.conversation_repair import repair_conversations, summarize_repairs

SCHEMA = "conv_id long, turn long, role string, text string, conv string"


def cheapest(turns):
    """(cost, audit, repaired lines) by trying every edit of every turn, with up to two inserts in each gap."""
    seen, options, faults = set(), [], []
    for role, text in turns:
        said = text.rstrip(" \t\n\x0b\f\r")
        fault = "blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else None
        seen.add((role, text))
        faults.append(fault)
        extra = 3 if fault == "truncated" else 0
        edits = [(4, "D", None)]
        if fault not in ("blank", "duplicate"):
            edits += [(extra, "K", (role, text)), (3 + extra, "R", ("user", text)), (3 + extra, "R", ("assistant", text))]
        options.append([[e] for e in edits])
        options.append(None)
    new = [(3, "I", ("user", "")), (3, "I", ("assistant", ""))]
    gap = [[], *([n] for n in new), *(list(p) for p in itertools.product(new, repeat=2))]
    choices = [gap, *(gap if o is None else o for o in options)]
    best = None
    for path in itertools.product(*choices):
        edits = [e for part in path for e in part]
        kept = [e[2] for e in edits if e[2]]
        if re.fullmatch("(s?(ua)+)?", "".join(role[:1] for role, _ in kept)):
            found = sum(e[0] for e in edits), "".join(e[1] for e in edits), "\n".join(f"{r}:{t}" for r, t in kept)
            best = min(best, found) if best else found
    return best, faults


def test_repairs_are_the_cheapest(spark):
    draw = random.Random(5)
    roles, texts = ("system", "user", "assistant", "user", "assistant", "tool"), ("Hi.", "Well?", "and then", " \n", "Yes!", "A. ")
    talks = {i: [(draw.choice(roles), draw.choice(texts)) for _ in range(1 + i % 3)] for i in range(60)}
    rows = [(i, t, role, text, "extra") for i, talk in talks.items() for t, (role, text) in enumerate(talk)]
    draw.shuffle(rows)
    got = {r["conv_id"]: r for r in summarize_repairs(repair_conversations(spark.createDataFrame(rows, SCHEMA))).collect()}
    assert len(got) == len(talks)
    for i, talk in talks.items():
        (cost, audit, lines), faults = cheapest(talk)
        assert (got[i]["cost"], got[i]["audit"], got[i]["repaired_sha256"]) == (cost, audit, hashlib.sha256(lines.encode()).hexdigest()), talk
        assert [got[i][f] for f in ("blank", "duplicate", "truncated")] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        letters = [role[0] for role, _ in talk]
        assert got[i]["illegal"] == sum(a + b not in ("su", "ua", "au") for a, b in zip(letters, letters[1:]))


def test_nulls_gaps_and_repeated_rows(spark):
    rows = [(1, None, None, None, ""), (1, 4, "user", "Hi.", ""), (1, 4, "user", "Hi.", ""), (1, 9, "assistant", "Yes.", ""),
            (None, None, "user", "Who?", ""), (None, None, "assistant", "I.", "")]
    got = {r["conv_id"]: r for r in summarize_repairs(repair_conversations(spark.createDataFrame(rows, SCHEMA))).collect()}
    assert (got[1]["gaps"], got[1]["blank"], got[1]["duplicate"], got[1]["audit"], got[1]["cost"]) == (4, 1, 1, "DKDK", 8)
    assert (got[None]["gaps"], got[None]["cost"], got[None]["audit"]) == (0, 6, "IKKI")  # without turn numbers the order is by role


def test_long_conversation_is_released_in_parts(spark):
    n = 4001
    rows = [(7, t, "user" if t % 2 == 0 else "assistant", f"Line {t}. " + "x" * (200_000 if t == 5 else 0) + ".", "") for t in range(n)]
    edits = repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [e["position"] for e in edits] == list(range(n + (len(edits) - n)))
    assert "".join(e["edit"] for e in edits) == "K" * n + "I"
    assert sum(e["cost"] for e in edits) == 3


def test_empty_table(spark):
    assert summarize_repairs(repair_conversations(spark.createDataFrame([], SCHEMA))).collect() == []
