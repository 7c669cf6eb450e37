"""Cleaning of the firm-year panel and derivation of the featured table.

The rules, in order: quarantine ticker-years reported under two exchanges;
drop rows with more than half of the indicators missing; carry stock
indicators forward within a ticker (sparse rows donate nothing); drop rows
missing a core indicator, then rows with non-positive revenue; derive the five
ratios; label each row with the next surviving row's return on sales when it is
exactly one year later; drop rows with a missing feature.

``annotate`` evaluates all of it in one pass: every panel row is kept with
flags for the stage at which it leaves, so the featured table, the funnel and
every audit are filters of one DataFrame. The panel is hash-partitioned by
ticker once; the duplicate count, the fill and the look-ahead windows all run
on that partitioning (a ticker has at most one row per year and exchange, so
no partition can grow beyond a firm's history).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelrisk import spec
from panelrisk.functions import ratios
from panelrisk.operators.joins import checked_broadcast

STAGES = ["panel", "missing", "invalid", "featured", "supervised"]


def is_flow(caption: str, keywords: list[str] | None = None) -> bool:
    """Python twin of ``text.indicator_kind`` for choosing which columns to fill."""
    keywords = spec.FLOW_KEYWORDS if keywords is None else keywords
    up = caption.upper()
    return any(k in up for k in keywords)


def annotate(panel: DataFrame, columns: dict[str, str], finance: DataFrame | None = None,
             entity: str = "ticker", period: str = "year",
             core: list[str] | None = None, revenue: str = "net_revenue") -> DataFrame:
    """Panel rows with stage flags, filled stocks, features and label.

    ``columns`` maps indicator captions to panel columns (all k indicators).
    Added columns: ``dup_rows``, ``missing``, ``sparse``, ``<col>_filled`` for
    stocks, ``core_ok``, ``valid`` (passes the revenue rule), ``is_finance``,
    the five features, ``ros_next``, ``next_year``, ``target`` and ``featured``.
    Rows with ``dup_rows > 1`` are quarantined and carry no further flags.
    """
    core = spec.CORE_COLUMNS if core is None else core
    cols = list(columns.values())
    stocks = [c for cap, c in columns.items() if not is_flow(cap)]
    k = len(cols)
    by_ticker = Window.partitionBy(entity)
    by_key = Window.partitionBy(entity, period)
    ordered = by_ticker.orderBy(period)
    upto = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = ordered.rowsBetween(1, Window.unboundedFollowing)

    df = panel.repartition(entity).withColumn("dup_rows", F.count("*").over(by_key))
    ok = F.col("dup_rows") == 1
    missing = sum((F.col(c).isNull().cast("int") for c in cols), F.lit(0))
    df = df.withColumn("missing", missing).withColumn("sparse", ok & (F.col("missing") > k // 2))
    donor = ok & ~F.col("sparse")
    for c in stocks:
        df = df.withColumn(f"{c}_filled", F.last(F.when(donor, F.col(c)), ignorenulls=True).over(upto))

    def cur(c: str):
        return F.col(f"{c}_filled") if c in stocks else F.col(c)

    core_ok = donor
    for c in core:
        core_ok = core_ok & cur(c).isNotNull()
    df = df.withColumn("core_ok", core_ok)
    df = df.withColumn("valid", F.col("core_ok") & (cur(revenue) > 0))
    feats = ratios.financial_ratios(**{
        name: (f"{name}_filled" if name in stocks else name)
        for name in ["current_assets", "current_liabilities", "total_liabilities", "net_revenue",
                     "pretax_profit", "total_assets"]})
    for name, expr in feats.items():
        df = df.withColumn(name, F.when(F.col("valid"), expr))
    nxt = F.first(F.when(F.col("valid"), F.struct(F.col(period).alias("y"), F.col("ros").alias("r"))),
                  ignorenulls=True).over(after)
    df = df.withColumn("_next", F.when(F.col("valid"), nxt))
    df = df.withColumn("next_year", F.col("_next.y"))
    df = df.withColumn("ros_next", F.when(F.col("next_year") == F.col(period) + 1, F.col("_next.r")))
    df = df.withColumn("target", ratios.low_return_label(F.col("ros_next"))).drop("_next")
    complete = F.lit(True)
    for name in feats:
        complete = complete & F.col(name).isNotNull()
    df = df.withColumn("featured", F.col("valid") & complete)
    if finance is not None:
        fin = checked_broadcast(finance.select(F.trim(F.col("ticker")).alias("_fin_ticker")).distinct())
        df = df.join(fin, F.col(entity) == F.col("_fin_ticker"), "left").withColumn(
            "is_finance", F.col("_fin_ticker").isNotNull()).drop("_fin_ticker")
    else:
        df = df.withColumn("is_finance", F.lit(False))
    return df


FEATURED_COLUMNS = ["ticker", "exchange", "year", "is_finance", *spec.FEATURES, "ros_next", "target"]


def featured(annotated: DataFrame) -> DataFrame:
    """The featured table: rows with all five features; unlabelled years stay."""
    return annotated.where(F.col("featured")).select(*FEATURED_COLUMNS)


def supervised(featured_df: DataFrame, exclude_finance: bool = False) -> DataFrame:
    """Labelled featured rows; optionally without finance-sector firms (null counts as false)."""
    out = featured_df.where(F.col("ros_next").isNotNull() & F.col("target").isNotNull())
    if exclude_finance:
        out = out.where(~F.coalesce(F.col("is_finance"), F.lit(False)))
    return out


def stage_flags(annotated: DataFrame) -> DataFrame:
    """One row per panel row and stage it reaches, as ``(stage, year)``."""
    reach = F.array(
        *[F.when(cond, F.lit(name)) for name, cond in [
            ("panel", F.col("dup_rows") == 1),
            ("missing", F.col("core_ok")),
            ("invalid", F.col("valid")),
            ("featured", F.col("featured")),
            ("supervised", F.col("featured") & F.col("ros_next").isNotNull() & F.col("target").isNotNull()),
        ]])
    return annotated.select(F.explode(F.array_compact(reach)).alias("stage"), "year")


def funnel(annotated: DataFrame) -> DataFrame:
    """Rows per stage and year, plus a per-stage total with year null."""
    counted = stage_flags(annotated).rollup("stage", "year").agg(
        F.grouping("stage").alias("gs"), F.count("*").alias("rows"))
    return counted.where(F.col("gs") == 0).select("stage", F.col("year").cast("int").alias("year"), "rows")
