"""Conversations repaired into turns of user and assistant, at the least cost of edits.

A conversation's turns become a signature, one letter per turn for its role and fault. The
signatures of all conversations share an automaton whose nodes are the distinct endings. Each
node is solved once for every state of the grammar: what the rest costs at least, the first
edit of the best way, and where it leads. So an ending that many conversations share is
solved once, and the edits of a conversation are read off along its nodes.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from panelrisk.llm.store import stored

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
"""The cost of each edit, and of leaving a truncated turn in."""

START, SYSTEM, USER, ASSISTANT = range(4)
"""Grammar states: the turn that the repaired conversation has last, if any. It may end at START or ASSISTANT."""

NEXT = {START: "u", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
STATE = {"u": USER, "a": ASSISTANT}
ROLES = {"u": "user", "a": "assistant"}
BLANK = "x"
"""Signature letter of a turn that must go. Others are its role's initial, a capital if truncated, and ``o`` for further roles."""

Step = tuple[float, str, int]  # cost of the rest, first edit, state after it
NEVER = float("inf")
SPACE = "\\x20\\x09-\\x0D"


def marked(turns: DataFrame) -> DataFrame:
    """Number each conversation's turns and find their faults.

    Turns go by ``turn``, nulls first, equal ones by role and text. A null role or text
    counts as one space. ``fault`` is the first that holds of ``blank`` (no visible
    character), ``duplicate`` (role and text came earlier) and ``truncated`` (the last
    visible character ends no sentence).
    """
    rows = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    order = [F.col("turn").asc_nulls_first(), "role", "text"]
    talk = Window.partitionBy("conv_id").orderBy(*order)
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    initial, last = F.substring("role", 1, 1), F.lag("turn").over(talk)
    pair = F.concat(F.lag(initial).over(talk), initial)
    fault = (F.when(~F.col("text").rlike(f"[^{SPACE}]"), "blank").when(F.col("copy") > 1, "duplicate")
             .when(~F.col("text").rlike(f"[.!?][{SPACE}]*\\z"), "truncated"))
    rows = rows.withColumns({"n": F.row_number().over(talk), "illegal": F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False)),
                             "new_turn": F.col("turn").isNotNull() & (last.isNull() | (last != F.col("turn")))})
    rows = rows.withColumn("copy", F.row_number().over(same)).withColumn("fault", fault).drop("copy")
    role = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    letter = F.when(F.col("fault").isin("blank", "duplicate"), BLANK).when(F.col("fault") == "truncated", F.upper(role)).otherwise(role)
    return rows.withColumn("letter", letter)


def solved(letter: str | None, after: list[Step]) -> list[Step]:
    """The best step in every grammar state before a turn of this letter, given the node after it.

    Edits that cost the same go by their letter: D, I, K, R. As each leads to one state, the
    way chosen is also the least of all cheapest ways as text.
    """
    out: list[Step] = []
    for state, wanted in NEXT.items():
        if letter is None:
            out.append((0, "", state) if state in (START, ASSISTANT) else (NEVER, "", state))
            continue
        steps = [(DELETE + after[state][0], "D", state)]
        extra = TRUNCATED if letter.isupper() else 0
        if letter != BLANK:
            if letter.lower() == wanted or (letter.lower() == "s" and state == START):
                reached = STATE.get(letter.lower(), SYSTEM)
                steps.append((KEEP + extra + after[reached][0], "K", reached))
            steps.append((REROLE + extra + after[STATE[wanted]][0], "R", STATE[wanted]))
        out.append(min(steps))
    for state in (USER, ASSISTANT, START, SYSTEM):  # the first two may lead to each other, the others to USER
        reached = STATE[NEXT[state]]
        out[state] = min(out[state], (INSERT + out[reached][0], "I", reached))
    return out


def edit_scripts(signatures: DataFrame) -> DataFrame:
    """``signature, cost, audit`` of every distinct ``signature``.

    Sorted from their ends, signatures with a common ending follow each other. So a task
    holds only the nodes of one signature at a time and makes each of its nodes once.
    """
    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, nodes = "", [solved(None, [])]
        for batch in batches:
            backward = batch.column(0).to_pylist()
            found = []
            for letters in backward:
                shared = next((i for i, (a, b) in enumerate(zip(known, letters)) if a != b), min(len(known), len(letters)))
                del nodes[shared + 1:]
                for letter in letters[shared:]:
                    nodes.append(solved(letter, nodes[-1]))
                known = letters
                found.append((int(nodes[-1][START][0]), "".join(edits(nodes))))
            yield pa.RecordBatch.from_arrays([pa.array([b[::-1] for b in backward], pa.string()), pa.array([c for c, _ in found], pa.int64()),
                                              pa.array([a for _, a in found], pa.string())], names=["signature", "cost", "audit"])

    backward = signatures.select(F.reverse("signature").alias("backward")).distinct()
    return backward.repartitionByRange("backward").sortWithinPartitions("backward").mapInArrow(solve, "signature string, cost long, audit string")


def edits(nodes: list[list[Step]]) -> Iterator[str]:
    """The edits from the last node to the end."""
    at, state = len(nodes) - 1, START
    while edit := nodes[at][state][1]:
        state = nodes[at][state][2]
        at -= edit != "I"
        yield edit


def reports(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``marked`` turns: its faults, and the cheapest edits that repair it.

    ``gaps`` counts the turn numbers missing between the first and the last, ``illegal`` the
    neighbours that may not follow each other, ``audit`` has the initial of each edit: keep,
    rerole, delete, insert.
    """
    count = lambda condition: F.count_if(condition).alias
    talks = turns.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn"), F.lit(0)).alias("gaps"),
        *[count(F.coalesce(F.col("fault") == kind, F.lit(False)))(kind) for kind in ("blank", "duplicate", "truncated")],
        count(F.col("illegal"))("illegal"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("n", "letter"))), lambda t: t["letter"]), "").alias("signature"))
    talks = stored(talks, "conversation-signatures")
    scripts = stored(edit_scripts(talks), "conversation-scripts")
    return talks.join(scripts, "signature").drop("signature")


def repaired(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The repaired turns of each conversation: ``conv_id, place, role, text``, in order.

    A conversation's audit and its ``marked`` turns meet in one task, sorted, and are read one
    after another. So a conversation needs no more memory than its audit, however long it is.
    """
    key = turns.schema["conv_id"].dataType.simpleString()
    scripts = audits.select("conv_id", F.lit(0).alias("n"), F.lit("").alias("role"), F.col("audit").alias("text"))
    rows = scripts.unionByName(turns.select("conv_id", "n", "role", "text")).repartition("conv_id").sortWithinPartitions("conv_id", "n")

    def replay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, at, place, first = "", 0, 0, 0
        for batch in batches:
            out: list[tuple] = []

            def add(conv_id, role: str | None, text: str) -> None:
                nonlocal place, first
                # turns alternate from the user on, after a system turn if there is one
                first += place == 0 and role is not None and role[:1] == "s"
                out.append((conv_id, place, role or ("assistant" if (place - first) % 2 else "user"), text))
                place += 1

            def inserted(conv_id) -> None:
                nonlocal at
                while audit[at:at + 1] == "I":
                    add(conv_id, None, "")
                    at += 1

            for conv_id, n, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if n == 0:
                    audit, at, place, first = text, 0, 0, 0
                else:
                    edit = audit[at]
                    at += 1
                    if edit != "D":
                        add(conv_id, role if edit == "K" else None, text)
                inserted(conv_id)
            columns = zip(*out, strict=True) if out else [()] * 4
            types = [batch.column(0).type, pa.int64(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["conv_id", "place", "role", "text"])

    return rows.mapInArrow(replay, f"conv_id {key}, place long, role string, text string")


def digests(turns: DataFrame) -> DataFrame:
    """``conv_id`` and the SHA-256 of its turns as ``role:text``, one per line.

    The turns of a conversation must come together and in order, as ``repaired`` gives them.
    """
    schema = StructType([turns.schema["conv_id"], StructField("repaired_sha256", StringType())])
    batch_of = to_arrow_schema(schema)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(batch.column(name).to_pylist() for name in ("conv_id", "role", "text")), strict=True)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conv_id, talk in groupby(read(batches), lambda turn: turn[0]):
            total = sha256()
            for i, (_, role, text) in enumerate(talk):
                total.update(f"{chr(10) if i else ''}{role}:{text}".encode())
            yield pa.RecordBatch.from_pylist([{"conv_id": conv_id, "repaired_sha256": total.hexdigest()}], batch_of)

    return turns.mapInArrow(digest, schema)
