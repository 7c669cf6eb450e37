"""Line-first cleaning: bad lines go, then documents that lost too much text.

Each line is judged by itself on punctuation, navigation and boilerplate. A
document is rejected when the failing lines hold more than ``MOST_LOST`` of its
words, or when it is too short or repeats itself as a whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelrisk.llm.store import others_aside, read
from panelrisk.llm.words import hashes, utf8, windows

FEWEST_WORDS = 50
MOST_REPEATED = 50  # per cent of words in repeated three-word windows
MOST_LOST = 0.3

SYMBOLS = b"#*$%&|<>"
SPACES = " \t\n\r\x0b\x0c"
# Marks per word above which a line isn't prose.
MOST_MARKS = 0.25
SEPARATORS = ("|", "»", "›", "•", "·", " > ", " / ")
BOILERPLATE = re.compile(
    r"all rights reserved|privacy policy|terms of (?:use|service)|cookie (?:policy|settings)|(?:uses?|accept) cookies"
    r"|enable javascript|skip to (?:main )?content|sign up for our newsletter|licensed under the", re.IGNORECASE)
BOILERPLATE_WORDS = 30

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "lost_words")


def bad_line(line: str) -> bool:
    """True for lines of marks, menus and boilerplate; prose in any language passes."""
    n = len(line.split())
    if not n:
        return False
    marks = sum(map(line.count, "#*$%&<>{}~^=\\!?"))
    if marks >= 3 and marks > MOST_MARKS * n:
        return True
    separators = sum(map(line.count, SEPARATORS))
    if separators >= 2 and 4 * separators >= n:
        return True
    return n <= BOILERPLATE_WORDS and BOILERPLATE.search(line) is not None


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur at least twice."""
    keys = windows(hashes(words), (0, 1, 2))
    _, which, counts = np.unique(keys, return_inverse=True, return_counts=True)
    twice = counts[which] > 1
    covered = np.zeros(len(words), bool)
    for offset in range(3):
        covered[offset:offset + len(twice)] |= twice
    return int(covered.sum())


def measure(raw: bytes) -> tuple[tuple[int, ...], str]:
    """The counts of one text, and the text without its bad lines."""
    text, words = raw.decode(), raw.split()
    seen: set[bytes] = set()
    again = 0
    for line in raw.split(b"\n"):
        if line.strip():
            again += line in seen
            seen.add(line)
    kept, lost = [], 0
    for line in text.split("\n"):
        if bad_line(line):
            lost += len(line.encode().split())
        else:
            kept.append(line)
    counts = (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(raw.count, (SYMBOLS[i:i + 1] for i in range(len(SYMBOLS))))),
              again, repeated_words(words), lost)
    return counts, "\n".join(kept) if lost else text


def clean_lines(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the text cleaned, its counts, ``base_failed`` and ``kept``.

    A null text counts as empty and fails; repeated rows are judged alike. The added
    columns replace columns of ``docs`` that have their names.
    """
    added = [T.StructField(c, T.LongType()) for c in COUNTS]
    rows = docs.drop(*COUNTS)
    schema = T.StructType([*rows.schema.fields, *added])
    at = rows.columns.index(text)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [measure(raw) for raw in utf8(batch.column(at))]
            columns = batch.columns
            columns[at] = pa.array([t for _, t in found], pa.string())
            counts = [pa.array([c[i] for c, _ in found], pa.int64()) for i in range(len(COUNTS))]
            yield pa.RecordBatch.from_arrays([*columns, *counts], names=schema.names)

    failed = (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return (rows.mapInArrow(judge, schema).withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (F.col("lost_words") <= MOST_LOST * F.col("n_words"))))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every document."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return clean_lines(docs).select("doc_id", *COUNTS, "base_failed", "kept")


def keep_clean(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their bad lines removed and ``n_chars`` brought up to date."""
    rows, own = others_aside(docs)
    kept = clean_lines(rows).filter("kept")
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept.select(own)
