"""Conversation repair on made-up turns, against every possible list of edits."""

import random
import re
from hashlib import sha256
from itertools import product

from panelrisk.llm.conversations import digests, marked, repaired, reports

SCHEMA = "conv_id long, turn long, role string, text string"
NAMES = {"u": "user", "a": "assistant"}


def every_repair(turns):
    """Cost, initials and turns of the best of all edits, tried one by one."""
    inserts = ["", "u", "a", "ua", "au"]
    seen, choices = set(), []
    for role, text in turns:
        gone = not text.strip(" \t\n\v\f\r") or (role, text) in seen
        extra = 0 if text.strip(" \t\n\v\f\r")[-1:] in (".", "!", "?") else 5
        seen.add((role, text))
        choices.append([(2, "D", [])] + ([] if gone else [(extra, "K", [(role, text)]), *[(1 + extra, "R", [(r, text)]) for r in NAMES.values()]]))
    best = None
    for picked in product(*choices):
        for added in product(inserts, repeat=len(turns) + 1):
            new = [(5 * len(s), "I" * len(s), [(NAMES[c], "") for c in s]) for s in added]
            steps = [new[0], *(step for pair in zip(picked, new[1:], strict=True) for step in pair)]
            out = [turn for step in steps for turn in step[2]]
            if re.fullmatch("(s?(ua)+)?", "".join(role[:1] for role, _ in out)):
                found = sum(s[0] for s in steps), "".join(s[1] for s in steps), out
                best = min(best or found, found, key=lambda f: f[:2])
    return best


def repair(spark, rows):
    turns = marked(spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'clash' AS fault", "'clash' AS letter", "1 AS n")).cache()
    found = reports(turns).cache()
    texts = {r.conv_id: r.repaired_sha256 for r in digests(repaired(turns, found)).collect()}
    return {r.conv_id: (r, texts.get(r.conv_id)) for r in found.collect()}


def test_edits_are_the_cheapest_of_all(spark):
    # made-up turns with planted faults
    pick = random.Random(8)
    texts = ["Yes.", "No!", "Cut off", "", " \n", "Why? "]
    talks = {i: [(pick.choice(["system", "user", "assistant", "tool"]), pick.choice(texts)) for _ in range(1 + i % 3)] for i in range(60)}
    got = repair(spark, [(i, n, *turn) for i, talk in talks.items() for n, turn in enumerate(talk)])
    for i, talk in talks.items():
        cost, audit, out = every_repair(talk)
        assert (got[i][0].cost, got[i][0].audit) == (cost, audit), talk
        assert (got[i][1] or sha256(b"").hexdigest()) == sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()


def test_faults_are_counted_in_turn_order(spark):
    # made-up turns: out of order, with a gap, a repeated turn, nulls and a very long text
    rows = [(1, 7, "assistant", "Fine."), (1, 2, "user", "How? "), (1, 2, "user", "How? "), (1, 5, "user", "half a"), (1, None, None, None),
            (2, None, "user", "a. " * 50_000), (2, None, "assistant", "b.")]
    got = repair(spark, rows)
    first = got[1][0]
    assert (first.gaps, first.blank, first.duplicate, first.truncated, first.illegal) == (3, 1, 1, 1, 3)
    assert first.audit == "DKDDK" and first.cost == 6
    assert (got[2][0].gaps, got[2][0].audit, got[2][0].cost) == (0, "RR", 2)


def test_long_conversations_and_none(spark):
    rows = [(5, n, ("user", "assistant")[n % 2], f"{n}.") for n in range(3000)]
    assert repair(spark, rows)[5][0].audit == "K" * 3000
    assert repair(spark, []) == {}
