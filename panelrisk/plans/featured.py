"""The featured-table job and its audits.

From the full firm-year panel (every indicator found), the cleaning rules of
``operators.cleaning`` give the featured table (five ratios and the next-year
low-return label) and the supervised table (labelled rows). Each function takes
``(spark, folder)``, where ``folder`` holds ``sheet_cells``, ``export_files``
and ``finance_tickers``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelrisk import spec
from panelrisk.operators import cleaning, ranks
from panelrisk.plans import stages
from panelrisk.sources import tables


def featured_panel(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Clean the panel, derive ratios and the next-year label: the featured table.

    The table (partitioned by year), the quarantined duplicate ticker-years and the
    stage funnel are written to ``out_dir``, or to the work folder if none is given.
    """
    df = stages.featured(spark, folder)
    if out_dir:
        tables.write_table(df, f"{out_dir}/featured", partition_by=["year"])
    stages.publish(spark, folder, "quarantined", lambda: quarantined_rows(spark, folder), out_dir)
    stages.publish(spark, folder, "stage_funnel", lambda: stage_funnel(spark, folder), out_dir)
    return df


def quarantined_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Panel rows whose ticker-year appears under more than one exchange."""
    ann, cols = stages.annotated_panel(spark, folder)
    return ann.where(F.col("dup_rows") > 1).select("ticker", "exchange", "year", *cols.values())


def supervised_panel(spark: SparkSession, folder: str, exclude_finance: bool = False,
                     out_dir: str | None = None) -> DataFrame:
    """Labelled featured rows, optionally without finance firms: the modelling table."""
    df = stages.supervised(spark, folder, exclude_finance)
    name = "supervised_without_finance" if exclude_finance and not out_dir else "supervised"
    stages.publish(spark, folder, name, lambda: df, out_dir, partition_by=["year"])
    return df


def risk_share_by_exchange_year(spark: SparkSession, folder: str) -> DataFrame:
    """Per exchange and year: firms, firms at risk next year, their share, and the
    mean and sample standard deviation of each feature."""
    sup = stages.supervised(spark, folder)
    aggs = [F.count("*").alias("firms"), F.count_if(F.col("target") == 1).alias("at_risk")]
    aggs += [F.avg(f).alias(f"mean_{f}") for f in spec.FEATURES]
    aggs += [F.stddev_samp(f).alias(f"sd_{f}") for f in spec.FEATURES]
    out = sup.groupBy("exchange", "year").agg(*aggs)
    return out.select("exchange", "year", "firms", "at_risk",
                      (F.col("at_risk") / F.col("firms")).alias("share"),
                      *[f"mean_{f}" for f in spec.FEATURES], *[f"sd_{f}" for f in spec.FEATURES])


def stage_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per year and in total at each stage of the featured job."""
    ann, _ = stages.annotated_panel(spark, folder)
    return cleaning.funnel(ann)


def period_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Consecutive surviving years of a firm that are not one year apart."""
    ann, _ = stages.annotated_panel(spark, folder)
    return (ann.where(F.col("valid") & F.col("next_year").isNotNull()
                      & (F.col("next_year") != F.col("year") + 1))
            .select("ticker", F.col("year").alias("current_year"), "next_year",
                    (F.col("next_year") - F.col("year")).alias("gap")))


def sparse_rows_dropped(spark: SparkSession, folder: str) -> DataFrame:
    """Panel rows removed before filling for having more than half the indicators missing."""
    ann, _ = stages.annotated_panel(spark, folder)
    return ann.where(F.col("sparse")).select("ticker", "exchange", "year",
                                             F.col("missing").cast("int").alias("missing"))


def nonpositive_revenue_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that survive the missing-value rules but have revenue zero or below."""
    ann, _ = stages.annotated_panel(spark, folder)
    return ann.where(F.col("core_ok") & ~F.col("valid")).select("ticker", "exchange", "year", "net_revenue")


def value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Featured rows counted by year, label, exchange and finance flag; null is its own value."""
    feat = stages.featured(spark, folder)
    dims = ["year", "target", "exchange", "is_finance"]
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value"))
                      for d in dims])
    return (feat.select(F.explode(pairs).alias("p")).select("p.dimension", "p.value")
            .groupBy("dimension", "value").agg(F.count("*").alias("rows")))


def forward_fill_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per stock indicator and year: values the fill supplied and values still missing,
    on rows that passed the sparse-row rule."""
    ann, cols = stages.annotated_panel(spark, folder)
    stocks = [(cap, c) for cap, c in cols.items() if not cleaning.is_flow(cap)]
    rows = ann.where((F.col("dup_rows") == 1) & ~F.col("sparse"))
    cells = F.array(*[F.struct(F.lit(cap).alias("indicator"),
                               (F.col(c).isNull() & F.col(f"{c}_filled").isNotNull()).alias("filled"),
                               F.col(f"{c}_filled").isNull().alias("still_null"))
                      for cap, c in stocks])
    return (rows.select("year", F.explode(cells).alias("c"))
            .groupBy(F.col("c.indicator").alias("indicator"), "year")
            .agg(F.count_if("c.filled").alias("filled"), F.count_if("c.still_null").alias("still_null")))


def yearly_risk_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per year: rows, at-risk rows and share, medians of ros and tat, and the change in
    share from the previous year present."""
    sup = stages.supervised(spark, folder)
    counts = sup.groupBy("year").agg(F.count("*").alias("rows"),
                                     F.count_if(F.col("target") == 1).alias("at_risk"))
    med_ros = ranks.quantiles(sup, ["year"], "ros", {"median_ros": 0.5}).drop("n")
    med_tat = ranks.quantiles(sup, ["year"], "tat", {"median_tat": 0.5}).drop("n")
    out = (counts.join(med_ros, "year", "left").join(med_tat, "year", "left")
           .withColumn("share", F.col("at_risk") / F.col("rows")))
    # one row per year: a global ordering over a table of years
    w = Window.orderBy("year")
    return out.select("year", "rows", "at_risk", "share", "median_ros", "median_tat",
                      (F.col("share") - F.lag("share").over(w)).alias("change_share"))
