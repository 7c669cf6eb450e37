"""Exact ranks, cumulative counts and quantiles without a single-task window.

A window partitioned only by feature (or class, or model) sends a whole series
to one task. Instead, values are first counted per distinct value, split into
range buckets by approximate boundaries, the buckets are totalled (a table of
groups by buckets), running offsets are taken over that small table, and the
window then runs inside each bucket. Boundaries only balance the work; every
number that comes out is exact, and equal values always share a bucket, so
ties are never split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Distinct values one window task may sort; larger groups are split into range buckets.
PER_TASK_VALUES = 2_000_000
_G = "_group"


def bucket_count(counts: DataFrame, by: list[str], per_task: int = PER_TASK_VALUES,
                 rows_bound: int | None = None) -> int:
    """Range buckets needed so no bucket of a group exceeds ``per_task`` distinct values
    (balanced buckets assumed; approximate boundaries leave headroom of 4x).

    ``rows_bound`` (rows of the input, from a plain scan) settles the common case
    without aggregating: no group can hold more distinct values than there are rows.
    """
    if rows_bound is not None and rows_bound <= per_task:
        return 1
    g = _groups(by)
    if not by and _G not in counts.columns:
        counts = counts.withColumn(_G, F.lit(0))
    largest = counts.groupBy(*g).count().agg(F.max("count")).first()[0] or 0
    if largest <= per_task:
        return 1
    return int(4 * -(-largest // per_task))


def _groups(by: list[str]) -> list[str]:
    return list(by) if by else [_G]


def value_counts(df: DataFrame, by: list[str], value: str, extra: dict[str, Column] | None = None) -> DataFrame:
    """One row per group and distinct non-null value with ``cnt`` and optional extra sums."""
    d = df if by else df.withColumn(_G, F.lit(0))
    aggs = [F.count("*").alias("cnt")] + [e.alias(n) for n, e in (extra or {}).items()]
    return d.where(F.col(value).isNotNull()).groupBy(*_groups(by), value).agg(*aggs)


def _join_groups(rows: DataFrame, per_group: DataFrame, keys: list[str]) -> DataFrame:
    """Join few rows per group to all rows; a null key is a group like any other."""
    renamed = per_group.select(*[F.col(k).alias(f"_key_{k}") if k in keys else F.col(k) for k in per_group.columns])
    same = [F.col(k).eqNullSafe(F.col(f"_key_{k}")) for k in keys]
    return rows.join(F.broadcast(renamed), same).drop(*[f"_key_{k}" for k in keys])


def cumulate(counts: DataFrame, by: list[str], value: str, weights: list[str],
             buckets: int | None = None, descending: bool = False, rows_bound: int | None = None) -> DataFrame:
    """Add ``<w>_below`` (sum of ``w`` over strictly smaller values, or strictly larger
    when ``descending``) and ``<w>_total`` (group total) for every weight column.

    ``counts`` holds one row per group and distinct value (see ``value_counts``).
    ``buckets`` defaults to ``bucket_count``: one bucket (a plain window per
    group) while every group fits a task, range buckets beyond.
    """
    g = _groups(by)
    if not by and _G not in counts.columns:
        counts = counts.withColumn(_G, F.lit(0))
    if buckets is None:
        buckets = bucket_count(counts, by, rows_bound=rows_bound)
    order = F.col(value).desc() if descending else F.col(value).asc()
    if buckets <= 1:
        wb = Window.partitionBy(*g).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        wall = Window.partitionBy(*g)
        out = counts.select(
            *counts.columns,
            *[F.coalesce(F.sum(w).over(wb), F.lit(0)).alias(f"{w}_below") for w in weights],
            *[F.sum(w).over(wall).alias(f"{w}_total") for w in weights],
        )
        return out if by else out.drop(_G)
    probs = [i / buckets for i in range(1, buckets)]
    # one row per group; groups are few (features, classes, models, years). The boundaries
    # must be finer than the buckets, or several buckets fall into one.
    bounds = counts.groupBy(*g).agg(F.percentile_approx(value, probs, max(1000, 20 * buckets)).alias("_bounds"))
    v = F.col(value)
    cmp = (lambda b: b > v) if descending else (lambda b: b < v)
    b = _join_groups(counts, bounds, g).withColumn(
        "_bucket", F.size(F.array_distinct(F.filter("_bounds", cmp)))).drop("_bounds")
    tot = b.groupBy(*g, "_bucket").agg(*[F.sum(w).alias(f"_b_{w}") for w in weights])
    wg = Window.partitionBy(*g).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    wall = Window.partitionBy(*g)
    offs = tot.select(
        *g, "_bucket",
        *[F.coalesce(F.sum(f"_b_{w}").over(wg), F.lit(0)).alias(f"_off_{w}") for w in weights],
        *[F.sum(f"_b_{w}").over(wall).alias(f"{w}_total") for w in weights],
    )
    # groups by buckets rows at most
    joined = _join_groups(b, offs, g + ["_bucket"])
    wb = Window.partitionBy(*g, "_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    out = joined.select(
        *[c for c in b.columns if c != "_bucket"],
        *[(F.col(f"_off_{w}") + F.coalesce(F.sum(w).over(wb), F.lit(0))).alias(f"{w}_below") for w in weights],
        *[f"{w}_total" for w in weights],
    )
    return out if by else out.drop(_G)


def average_ranks(df: DataFrame, by: list[str], value: str, extra: dict[str, Column] | None = None,
                  buckets: int | None = None) -> DataFrame:
    """Per group and distinct value: ``cnt``, ``cnt_below``, ``cnt_total`` and ``rank``,
    the 1-based average rank shared by tied values."""
    counts = value_counts(df, by, value, extra)
    bound = df.count() if buckets is None else None
    r = cumulate(counts, by, value, ["cnt"], buckets, rows_bound=bound)
    return r.withColumn("rank", F.col("cnt_below") + (F.col("cnt") + F.lit(1)) / F.lit(2.0))


def _lerp(a: Column, b: Column, t: Column) -> Column:
    # linear interpolation in the same two-sided form as NumPy's, for identical rounding
    diff = b - a
    return F.when(t >= 0.5, b - diff * (F.lit(1.0) - t)).otherwise(a + diff * t)


def quantiles(df: DataFrame, by: list[str], value: str, probs: dict[str, float],
              buckets: int | None = None) -> DataFrame:
    """Exact linear quantiles at position (n - 1) q per group, one column per name in ``probs``.

    Each distinct value knows its rank interval, so the two order statistics a
    quantile needs are picked by one grouped aggregate, with no join and no
    per-group sort of all values in one task. Output also carries ``n``.
    """
    counts = value_counts(df, by, value)
    if buckets is None:
        buckets = bucket_count(counts, by, rows_bound=df.count())
    if buckets <= 1:
        # every group fits one task: Spark's exact percentile, same (n - 1) q interpolation
        g = _groups(by)
        d = df if by else df.withColumn(_G, F.lit(0))
        qs = list(probs.values())
        res = d.where(F.col(value).isNotNull()).groupBy(*g).agg(
            F.count(value).alias("n"), F.percentile(F.col(value), F.array(*[F.lit(float(q)) for q in qs])).alias("_q"))
        return res.select(*by, "n", *[F.col("_q")[i].alias(nm) for i, nm in enumerate(probs)])
    r = cumulate(counts, by, value, ["cnt"], buckets)
    n = F.col("cnt_total")
    lo_rank = F.col("cnt_below")
    hi_rank = F.col("cnt_below") + F.col("cnt")
    aggs = [F.max("cnt_total").alias("n")]
    for name, q in probs.items():
        pos = (n - F.lit(1)).cast("double") * F.lit(float(q))
        lo = F.floor(pos)
        hi = F.ceil(pos)
        aggs.append(F.max(F.when((lo >= lo_rank) & (lo < hi_rank), F.col(value))).alias(f"_{name}_lo"))
        aggs.append(F.max(F.when((hi >= lo_rank) & (hi < hi_rank), F.col(value))).alias(f"_{name}_hi"))
        aggs.append(F.max(pos - lo).alias(f"_{name}_t"))
    g = _groups(by)
    res = r.withColumn(_G, F.lit(0)) if not by else r
    res = res.groupBy(*g).agg(*aggs)
    cols = [*by, "n"] + [_lerp(F.col(f"_{nm}_lo"), F.col(f"_{nm}_hi"), F.col(f"_{nm}_t")).alias(nm)
                         for nm in probs]
    return res.select(*cols)
