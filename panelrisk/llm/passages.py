"""Removal of passages that several documents share, by content-defined chunks of lines.

A rolling hash over the hashes of neighbouring lines decides where a chunk starts, so equal
passages are cut alike wherever they stand in a document. Long lines are chunks of their own.
Chunks are grouped by their whole text, which compares them byte by byte, and all but one
document lose a chunk that occurs again.

The first and last chunk of a passage usually run into the lines around it. Therefore every
short line also starts a stretch, the fewest lines from there on that count as a passage, and
ends one. A passage contains a stretch of each of its short lines, so none of them is left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrisk.llm.store import others_aside, read, stored

LONG_LINE = 150  # characters, about 25 words
FEWEST_CHARACTERS = 60  # of several lines together
# Lines hold no line feed, so these marks can't occur in one.
STARTS, GOES_ON = "\n1", "\n0"
# At each line's start: two or more lines with text that have enough characters together, if the first is short.
STRETCH = (rf"(?md)^(?=(?!.{{{LONG_LINE}}})(?=.*\S)(.{{{FEWEST_CHARACTERS},}}\n\s*\S.*"
           rf"|(?!.{{{FEWEST_CHARACTERS}}})(?s:.{{{FEWEST_CHARACTERS - 1},}}?)\S[^\S\n]*$)|).*+")


def chunks(text: Column) -> Column:
    """The chunks of a text in order; in a chunk each further line stands behind ``GOES_ON``."""
    lines = F.split(F.coalesce(text, F.lit("")), "\n")

    def marked(before: Column, line: Column) -> Column:
        rolling = F.shiftleft(F.xxhash64(before), 1).bitwiseXOR(F.xxhash64(line))
        starts = before.isNull() | (F.length(line) >= LONG_LINE) | (F.length(before) >= LONG_LINE) | (rolling.bitwiseAND(F.lit(3)) == 0)
        return F.concat(F.when(starts, STARTS).otherwise(GOES_ON), line)

    # Shifted by one, the last line has none beside it; joining leaves out that null.
    whole = F.array_join(F.zip_with(F.concat(F.array(F.lit(None).cast("string")), lines), lines, marked), "")
    return F.split(F.substring(whole, len(STARTS) + 1, 2**31 - 1), STARTS)


def _counts(chunk: Column) -> Column:
    """A long line, or enough characters on several lines that aren't blank."""
    several = F.contains(chunk, F.lit(GOES_ON)) & F.replace(chunk, F.lit(GOES_ON), F.lit("\n")).rlike(r"\S[^\n]*\n\s*\S")
    return (F.length(chunk) >= LONG_LINE) | ((F.length(chunk) >= FEWEST_CHARACTERS) & several)


def _row_key() -> Column:
    return F.xxhash64("doc_id", "text").alias("row_key")


def _fingerprint(text: Column) -> list[Column]:
    return [F.xxhash64(text).alias("print_a"), F.xxhash64(F.lit(7), text).alias("print_b")]


def _stretches(text: Column, backwards: bool) -> Column:
    """The stretches from each short line on: its place, the number of lines and the fingerprint."""
    def described(stretch: Column, i: Column) -> Column:
        n = F.length(stretch) - F.length(F.replace(stretch, F.lit("\n"))) + 1
        return F.when(stretch != "", F.struct(F.lit(backwards).alias("backwards"), i.alias("at"), n.alias("n"), *_fingerprint(stretch)))

    every = F.regexp_extract_all(F.reverse(text) if backwards else text, F.lit(STRETCH), F.lit(1))
    return F.filter(F.transform(every, described), lambda s: s.isNotNull())


def stretches(docs: DataFrame) -> DataFrame:
    """``doc_id, row_key, first, n`` and fingerprint of the stretches that a short line starts or ends."""
    text = F.col("text")
    found = docs.select("doc_id", _row_key(), F.size(F.split(text, "\n")).alias("n_lines"),
                        F.concat(_stretches(text, False), _stretches(text, True)).alias("found"))
    # Without "outer", Spark would first search every text for a filter on empty lists, and then again.
    first = F.when(F.col("backwards"), F.col("n_lines") - F.col("at") - F.col("n")).otherwise(F.col("at"))
    return found.select("doc_id", "row_key", "n_lines", F.inline_outer("found")).filter("n IS NOT NULL").select("doc_id", "row_key", first.alias("first"), "n", "print_a", "print_b")


def shared_chunks(docs: DataFrame) -> DataFrame:
    """Chunks of more than one row, by fingerprint, with the smallest ``doc_id`` that has them."""
    rows = docs.select("doc_id", F.explode(chunks(F.col("text"))).alias("chunk")).filter(_counts(F.col("chunk")))
    again = rows.groupBy("chunk").agg(F.count("*").alias("n"), F.min("doc_id").alias("keeper")).filter("n > 1")
    return again.select(*_fingerprint(F.col("chunk")), "keeper")


def _lost(places: DataFrame, shared: DataFrame, place: Column, name: str) -> DataFrame:
    """The places per row that a document with a smaller id has too."""
    return (places.join(shared, ["print_a", "print_b"]).filter(~F.col("doc_id").eqNullSafe(F.col("keeper")))
            .groupBy("row_key").agg(F.collect_set(place).alias(name)))


def remove_shared(docs: DataFrame) -> DataFrame:
    """``docs`` without passages that a document with a smaller id has too; adds ``n_removed``, the lines removed.

    A passage is a long line or several lines together. The document with the smallest id
    keeps every occurrence, as do repeated rows of that id; rows without an id lose a
    passage if any document with an id has it. Null and other texts without shared
    passages stay as they are, and a text of shared passages alone becomes empty.
    """
    text = F.col("text")
    in_chunks = (docs.select("doc_id", _row_key(), chunks(text).alias("chunks")).select("doc_id", "row_key", F.posexplode_outer("chunks").alias("at", "chunk"))
                 .filter(_counts(F.col("chunk"))).select("doc_id", "row_key", "at", *_fingerprint(F.col("chunk"))))
    in_stretches = stored(stretches(docs), "stretches")
    again = in_stretches.groupBy("print_a", "print_b").agg(F.count("*").alias("times"), F.min("doc_id").alias("keeper")).filter("times > 1").drop("times")
    lost_lines = _lost(in_stretches, again, F.struct("first", "n"), "found").select("row_key", F.array_distinct(F.flatten(
        F.transform("found", lambda s: F.sequence(s["first"], s["first"] + s["n"] - 1)))).alias("lost_lines"))
    lost = _lost(in_chunks, shared_chunks(docs), F.col("at"), "lost_chunks").join(lost_lines, "row_key", "full")

    def of_chunk(chunk: Column, i: Column) -> Column:
        gone = F.coalesce(F.array_contains("lost_chunks", i), F.lit(False))
        return F.transform(F.split(chunk, GOES_ON), lambda line: F.struct(line.alias("line"), gone.alias("gone")))

    lines = F.flatten(F.transform(chunks(text), of_chunk))
    left = F.filter(lines, lambda x, i: ~x["gone"] & ~F.coalesce(F.array_contains("lost_lines", i), F.lit(False)))["line"]
    some = F.col("lost_chunks").isNotNull() | F.col("lost_lines").isNotNull()
    joined = docs.drop("n_removed").withColumn("row_key", _row_key()).join(lost, "row_key", "left").withColumn("lines_left", F.when(some, left))
    rest = F.array_join("lines_left", "\n")
    return joined.withColumns({"text": F.when(F.col("lines_left").isNull(), text).when(rest.rlike(r"\S"), rest).otherwise(""),
                               "n_removed": F.when(F.col("lines_left").isNull(), 0).otherwise(F.size(F.split(text, "\n")) - F.size("lines_left"))}
                              ).drop("row_key", "lost_chunks", "lost_lines", "lines_left")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its text freed of shared passages, and the number of lines removed."""
    return remove_shared(read(spark, folder, "documents").select("doc_id", "text"))


def with_own_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with shared passages removed and ``n_chars`` brought up to date.

    A document that consisted of shared passages alone goes.
    """
    rows, own = others_aside(docs)
    cleaned = remove_shared(rows).filter("n_removed = 0 OR trim(text) <> ''")
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(own)
