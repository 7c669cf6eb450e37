"""URL filter: explicit host and path rules first, then gradient-boosted trees on lexical features.

The trees learn from the URLs that the rules decide and judge all others. Every
step is a DataFrame expression or a model that runs inside Spark's own processes.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrisk.llm.store import read, stored

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
TRAINING_ROWS = 50_000
SUFFIX_BUCKETS = 1024
FEATURES = ["length", "host_length", "labels", "depth", "digit_ratio", "mark_ratio", "entropy", "parameters",
            "suffix_share", "suffix_blocked"]


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` for the host, its subdomains, and paths that start with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self) -> Column:
        host = (F.col("host") == self.host) | F.col("host").endswith(f".{self.host}")
        return host & F.col("path").startswith(self.path)


RULES = (
    UrlRule("org", "/", "allow"),
    UrlRule("example.org", "/es/", "block"),
    UrlRule("example.org", "/en/1", "block"),
    UrlRule("com", "/fr/", "allow"),
    UrlRule("com", "/de/", "block"),
)


def with_parts(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` (A-Z in lower case) and ``path``; both are empty for a null or a text without ``://``."""
    found = F.coalesce(F.col(url), F.lit(""))
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(found, pattern, 1), ALPHABET, ALPHABET.lower())
    return pages.withColumns({"host": host, "path": F.regexp_extract(found, pattern, 2)})


def with_rule(pages: DataFrame, rules: tuple[UrlRule, ...] = RULES) -> DataFrame:
    """Add the longest fitting ``rule`` and its ``ruled`` verdict, else nulls."""
    ordered = sorted(rules, key=lambda r: len(r.name))
    pick = lambda what: reduce(lambda rest, r: F.when(r.fits(), F.lit(what(r))).otherwise(rest), ordered, F.lit(None).cast("string"))
    return pages.withColumns({"rule": pick(lambda r: r.name), "ruled": pick(lambda r: r.verdict)})


def _suffix() -> Column:
    return F.pmod(F.xxhash64(F.substring_index("host", ".", -1)), F.lit(SUFFIX_BUCKETS)).cast("int")


def with_features(pages: DataFrame, suffixes: DataFrame, url: str = "url") -> DataFrame:
    """Add the lexical features; ``suffixes`` has a row per suffix bucket at most, so it is sent to every task."""
    text = F.coalesce(F.col(url), F.lit(""))
    size = F.greatest(F.length(text), F.lit(1)).cast("double")
    count = lambda pattern: (F.length(text) - F.length(F.regexp_replace(text, pattern, ""))).cast("double")
    share = lambda c: (F.length(text) - F.length(F.replace(text, c, F.lit("")))) / size
    entropy = F.aggregate(F.array_distinct(F.split(text, "")), F.lit(0.0),
                          lambda total, c: total - F.when(c == "", 0.0).otherwise(share(c) * F.log2(share(c))))
    query = F.regexp_extract(text, r"(?s)\?([^#]*)", 1)
    own = {
        "length": size, "host_length": F.length("host").cast("double"),
        "labels": F.size(F.split("host", r"\.")).cast("double"),
        "depth": F.size(F.filter(F.split("path", "/"), lambda p: p != "")).cast("double"),
        "digit_ratio": count("[0-9]") / size, "mark_ratio": count("[^A-Za-z0-9]") / size, "entropy": entropy,
        "parameters": F.when(query == "", 0).otherwise(F.size(F.split(query, "&"))).cast("double"),
    }
    joined = pages.withColumn("suffix", _suffix()).join(F.broadcast(suffixes), "suffix", "left")
    return joined.withColumns(own).fillna({"suffix_share": 0.0, "suffix_blocked": 0.5})


def suffix_statistics(ruled: DataFrame) -> DataFrame:
    """Per bucket of host suffixes: its share of the labelled URLs and its smoothed share of blocked ones."""
    counts = ruled.groupBy(_suffix().alias("suffix")).agg(
        F.count("*").alias("n"), F.count_if(F.col("ruled") == "block").alias("blocked"))
    total = counts.agg(F.sum("n").alias("total"))
    return counts.join(F.broadcast(total)).select(
        "suffix", (F.col("n") / F.col("total")).alias("suffix_share"),
        ((F.col("blocked") + 1) / (F.col("n") + 2)).alias("suffix_blocked"))


def assembled(rows: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="url_features").transform(rows)


def fit(labelled: DataFrame, suffixes: DataFrame, most_rows: int = TRAINING_ROWS) -> GBTClassificationModel | None:
    """Trees fitted on about ``most_rows`` labelled URLs, picked by hash; None unless both verdicts occur."""
    counts = {r["ruled"]: r["n"] for r in labelled.groupBy("ruled").agg(F.count("*").alias("n")).collect()}
    if len(counts) < 2:
        return None
    share = min(1.0, most_rows / sum(counts.values()))
    picked = labelled.filter(F.pmod(F.xxhash64("url", F.lit("training")), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = assembled(with_features(picked, suffixes)).select(
        "url_features", (F.col("ruled") == "block").cast("double").alias("blocked"))
    trees = GBTClassifier(featuresCol="url_features", labelCol="blocked", maxIter=12, maxDepth=3, maxBins=64, stepSize=0.3,
                          minInstancesPerNode=20, seed=7)
    return trees.fit(rows.coalesce(8))


def judge_urls(pages: DataFrame, rules: tuple[UrlRule, ...] = RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row.

    A URL that no rule fits gets the trees' verdict. Where the labelled URLs don't hold
    both verdicts there is nothing to learn, and it is allowed. Repeated rows are judged
    alike; a null URL is judged as an empty one.
    """
    parts = with_rule(with_parts(pages.select("page_id", "url")), rules)
    labelled = parts.filter("ruled IS NOT NULL")
    suffixes = stored(suffix_statistics(labelled), "url-suffixes")
    model = fit(labelled, suffixes)
    if model is None:
        learned = parts.withColumn("prediction", F.lit(0.0))
    else:
        learned = model.transform(assembled(with_features(parts, suffixes)))
    verdict = F.coalesce("ruled", F.when(F.col("prediction") == 1, "block").otherwise("allow"))
    return learned.select("page_id", "host", "path", "rule", verdict.alias("verdict"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return judge_urls(read(spark, folder, "pages"))
