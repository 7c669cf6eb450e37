"""Exploratory and statistical studies of the panel and the featured table.

Each function takes ``(spark, folder)`` and returns a tidy DataFrame: the
numbers behind the charts and conclusions a study reports. The cohorts are:
the featured table (distribution study), the supervised table restricted to
complete rows with a 0/1 label (correlation, target and exchange studies), and
the uncleaned statement panel (raw overview).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelrisk import spec
from panelrisk.functions import stats as sf
from panelrisk.operators import profile, stats
from panelrisk.plans import stages

FEATURES = spec.FEATURES
KEY = ["ticker", "year"]


def _cohort(spark: SparkSession, folder: str) -> DataFrame:
    return stats.complete_cohort(stages.supervised(spark, folder))


def pearson_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of every ordered pair of the five features."""
    return stats.pearson(_cohort(spark, folder))


def spearman_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Spearman rank correlation of every ordered pair of the five features."""
    return stats.spearman(_cohort(spark, folder), KEY)


def vif(spark: SparkSession, folder: str) -> DataFrame:
    """Variance inflation factor per feature without an intercept; high above 5."""
    return stats.vif(_cohort(spark, folder))


def collinearity_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Feature pairs by absolute correlation level, with one keep-all verdict."""
    c = _cohort(spark, folder)
    return stats.collinearity(stats.pearson(c), stats.vif(c))


def compare_by_target(spark: SparkSession, folder: str) -> DataFrame:
    """Mann-Whitney test per feature between at-risk (first sample) and healthy firms."""
    c = _cohort(spark, folder)
    stats.require_groups(c, spec.LABEL, 1, 0)
    mw = stats.mann_whitney(c, spec.LABEL, 1, 0)
    mom = stats.group_moments(c, spec.LABEL)
    m1 = mom.where(F.col(spec.LABEL) == 1).select("feature", F.col("mean").alias("mean1"),
                                                   F.col("median").alias("median1"))
    m0 = mom.where(F.col(spec.LABEL) == 0).select("feature", F.col("mean").alias("mean0"),
                                                   F.col("median").alias("median0"))
    return mw.join(m1, "feature").join(m0, "feature").select(
        "feature", "n1", F.col("n2").alias("n0"), "mean1", "mean0", "median1", "median0",
        "u", "z", "p", "effect", (F.col("p") < 0.05).alias("significant"))


def effect_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Features by absolute rank-biserial effect, largest first."""
    ct = compare_by_target(spark, folder).select("feature", F.abs("effect").alias("abs_effect"))
    return stats.rank_by(ct, [F.col("abs_effect").desc(), F.col("feature").asc()])


def compare_by_exchange(spark: SparkSession, folder: str) -> DataFrame:
    """Mann-Whitney test per feature between HNX (first sample) and HOSE firms."""
    c = stats.exchange_cohort(_cohort(spark, folder))
    stats.require_groups(c, "exchange", "HNX", "HOSE")
    mw = stats.mann_whitney(c, "exchange", "HNX", "HOSE")
    mom = stats.group_moments(c, "exchange")

    def side(ex: str, suffix: str):
        return mom.where(F.col("exchange") == ex).select(
            "feature", F.col("mean").alias(f"mean_{suffix}"), F.col("sd").alias(f"sd_{suffix}"),
            F.col("median").alias(f"median_{suffix}"))

    return mw.join(side("HNX", "hnx"), "feature").join(side("HOSE", "hose"), "feature").select(
        "feature", F.col("n1").alias("n_hnx"), F.col("n2").alias("n_hose"), "mean_hnx", "mean_hose",
        "sd_hnx", "sd_hose", "median_hnx", "median_hose", "u", "z", "p", "effect",
        (F.col("p") < 0.05).alias("significant"))


def exchange_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Features that differ significantly between exchanges, by ascending p, with direction."""
    sig = compare_by_exchange(spark, folder).where(F.col("p") < 0.05).select(
        "feature", "p", F.when(F.col("mean_hnx") > F.col("mean_hose"), "HNX").otherwise("HOSE").alias("higher"))
    ranked = stats.rank_by(sig, [F.col("p").asc(), F.col("feature").asc()])
    every = F.count("*").over(Window.partitionBy(F.lit(0)))  # one row per feature at most
    return ranked.select("feature", "p", "higher", "rank", every.alias("n_significant"))


def exchange_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per exchange and feature: rows, percent at risk, mean and sample std."""
    c = stats.exchange_cohort(_cohort(spark, folder))
    lf = stats.long_features(c, ["exchange", spec.LABEL], FEATURES)
    return lf.groupBy("exchange", "feature").agg(
        F.count("*").alias("rows"), (F.avg((F.col(spec.LABEL) == 1).cast("double")) * 100).alias("pct_positive"),
        F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"))


def class_share(spark: SparkSession, folder: str) -> DataFrame:
    """Label mix per exchange: counts and within-exchange shares, zero where there are no rows."""
    c = stats.exchange_cohort(_cohort(spark, folder))
    counts = c.groupBy("exchange", spec.LABEL).agg(F.count("*").alias("rows"))
    grid = spark.createDataFrame([(e, label) for e in spec.EXCHANGES for label in (0, 1)], f"exchange string, {spec.LABEL} int")
    j = grid.join(counts, ["exchange", spec.LABEL], "left").withColumn(
        "rows", F.coalesce("rows", F.lit(0)).cast("bigint"))
    tot = j.groupBy("exchange").agg(F.sum("rows").alias("_t"))
    return j.join(tot, "exchange").select(
        "exchange", F.col(spec.LABEL).cast("int").alias(spec.LABEL), "rows",
        sf.safe_ratio(F.col("rows"), F.col("_t")).alias("share"))


def feature_missing_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values per column of the featured table (features, label and next ROS)."""
    feat = stages.featured(spark, folder)
    cols = [*FEATURES, spec.LABEL, "ros_next"]
    row = feat.agg(F.count("*").alias("n"), *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("n_missing")) for c in cols])
    return row.select("n", F.explode(pairs).alias("p")).select(
        "p.feature", F.col("n").alias("n_total"), "p.n_missing",
        sf.safe_ratio(F.col("p.n_missing") * 100, F.col("n"), None).alias("pct_missing"))


def _featured_long(spark: SparkSession, folder: str, ids: list[str]) -> DataFrame:
    return stats.long_features(stages.featured(spark, folder), ids, FEATURES)


def describe_features(spark: SparkSession, folder: str) -> DataFrame:
    """Descriptive statistics per feature and year, plus all years (year null)."""
    lf = _featured_long(spark, folder, ["year"])
    both = lf.withColumn("year", F.explode(F.array(F.col("year").cast("int"), F.lit(None).cast("int"))))
    return profile.describe(both, ["feature", "year"])


def iqr_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Values outside the 1.5 IQR fences per feature of the featured table."""
    return profile.iqr_outliers(_featured_long(spark, folder, []), ["feature"])


def box_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Box-plot numbers per feature overall, by label and by exchange (supervised rows)."""
    sup = stages.supervised(spark, folder)
    lf = stats.long_features(sup, [spec.LABEL, "exchange"], FEATURES)
    groups = F.array(
        F.struct(F.lit("all").alias("group_by"), F.lit(None).cast("string").alias("group_value")),
        F.struct(F.lit("target").alias("group_by"), F.col(spec.LABEL).cast("string").alias("group_value")),
        F.struct(F.lit("exchange").alias("group_by"), F.col("exchange").alias("group_value")))
    g = lf.select("feature", "value", F.explode(groups).alias("g")).select(
        "feature", "g.group_by", "g.group_value", "value")
    return profile.box(g, ["feature", "group_by", "group_value"])


def feature_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """35-bin histograms per feature (featured rows) and 20-bin ones per label (supervised rows)."""
    overall = profile.histogram(
        _featured_long(spark, folder, []).withColumn(spec.LABEL, F.lit(None).cast("int")),
        ["feature", spec.LABEL], 35)
    per_label = profile.histogram(
        stats.long_features(stages.supervised(spark, folder), [spec.LABEL], FEATURES), ["feature", spec.LABEL], 20)
    return overall.unionByName(per_label).select(
        "feature", F.col(spec.LABEL).cast("int").alias(spec.LABEL), "bin", "lo", "hi", "count", "density")


def kernel_density(spark: SparkSession, folder: str) -> DataFrame:
    """Gaussian kernel density per feature on 500 points, and per label on 100 points."""
    overall = profile.kernel_density(
        _featured_long(spark, folder, []).withColumn(spec.LABEL, F.lit(None).cast("int")),
        ["feature", spec.LABEL], 500)
    per_label = profile.kernel_density(
        stats.long_features(stages.supervised(spark, folder), [spec.LABEL], FEATURES), ["feature", spec.LABEL], 100)
    return overall.unionByName(per_label).select(
        "feature", F.col(spec.LABEL).cast("int").alias(spec.LABEL), F.col("point").cast("int"), "x", "density")


def pair_density(spark: SparkSession, folder: str, bins: int = 20) -> DataFrame:
    """20 by 20 bin counts of every feature pair per label, over ranges shared by both labels."""
    c = stats.complete_cohort(stages.supervised(spark, folder))
    labels = c.agg(F.count_if(F.col(spec.LABEL) == 0).alias("n0"), F.count_if(F.col(spec.LABEL) == 1).alias("n1"))
    c = c.join(F.broadcast(labels), how="inner").where((F.col("n0") > 0) & (F.col("n1") > 0))
    rng = c.agg(*[x for f in FEATURES for x in (F.min(f).alias(f"lo_{f}"), F.max(f).alias(f"hi_{f}"))])
    rng = rng.select(*[x for f in FEATURES for x in (
        F.when(F.col(f"lo_{f}") == F.col(f"hi_{f}"), F.col(f"lo_{f}") - 0.5).otherwise(F.col(f"lo_{f}")).alias(f"lo_{f}"),
        F.when(F.col(f"lo_{f}") == F.col(f"hi_{f}"), F.col(f"hi_{f}") + 0.5).otherwise(F.col(f"hi_{f}")).alias(f"hi_{f}"))])
    j = c.join(F.broadcast(rng), how="inner")
    binned = j.select(spec.LABEL, *[profile.bin_index(F.col(f), F.col(f"lo_{f}"), F.col(f"hi_{f}"), bins).alias(f)
                                    for f in FEATURES])
    cells = binned.groupBy(spec.LABEL, *FEATURES).agg(F.count("*").alias("w"))
    pairs = F.array(*[F.struct(F.lit(a).alias("feature_a"), F.lit(b).alias("feature_b"),
                               F.col(a).alias("bin_a"), F.col(b).alias("bin_b"))
                      for i, a in enumerate(FEATURES) for b in FEATURES[i + 1:]])
    return (cells.select(spec.LABEL, "w", F.explode(pairs).alias("p"))
            .groupBy("p.feature_a", "p.feature_b", spec.LABEL, "p.bin_a", "p.bin_b")
            .agg(F.sum("w").cast("bigint").alias("count"))
            .select("feature_a", "feature_b", F.col(spec.LABEL).cast("int").alias(spec.LABEL),
                    F.col("bin_a").cast("int"), F.col("bin_b").cast("int"), "count"))


def indicator_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Per core indicator of the uncleaned panel, in billions: coverage, location, spread,
    skew, and flags for heavy profit gaps and negative revenue."""
    panel = stages.core_panel(spark, folder)
    total = panel.count()
    lf = (panel.select(*[(F.col(c) / 1e9).alias(c) for c in spec.CORE_COLUMNS])
          .unpivot([], spec.CORE_COLUMNS, "indicator", "value"))
    mom = lf.groupBy("indicator").agg(
        F.count("value").alias("observed"), F.count_if(F.col("value").isNull()).alias("missing"),
        F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"),
        F.when(F.stddev_pop("value") == 0, F.lit(0.0))
        .otherwise(sf.adjusted_skew(F.skewness("value"), F.count("value"))).alias("skew"))
    med = profile.ranks.quantiles(lf.where(F.col("value").isNotNull()), ["indicator"], "value",
                                  {"median": 0.5}).drop("n")
    pct = F.col("missing") * 100.0 / F.lit(float(total)) if total else F.lit(None).cast("double")
    out = mom.join(med, "indicator", "left").withColumn("pct_missing", pct)
    flag = (F.when((F.col("indicator") == "pretax_profit") & (F.col("pct_missing") > 10), "high_missing")
            .when((F.col("indicator") == "net_revenue") & (F.col("min") < 0), "negative"))
    return out.select("indicator", "observed", "missing", "pct_missing", "mean", "median", "std", "min", "max",
                      "skew", flag.alias("flag"))


def exchange_size_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Firm size per exchange on rows with assets: rows, firms, year range, mean and median
    assets and revenue in billions, mean log assets."""
    p = stages.core_panel(spark, folder).where(F.col("total_assets").isNotNull())
    agg = p.groupBy("exchange").agg(
        F.count("*").alias("rows"), F.count_distinct("ticker").alias("firms"),
        F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        (F.avg("total_assets") / 1e9).alias("mean_assets_bn"),
        (F.avg("net_revenue") / 1e9).alias("mean_revenue_bn"),
        F.avg(F.when(F.col("total_assets") > 0, F.ln("total_assets"))).alias("mean_log_assets"))
    lf = p.select("exchange", (F.col("total_assets") / 1e9).alias("assets"),
                  (F.col("net_revenue") / 1e9).alias("revenue")).unpivot(
        ["exchange"], ["assets", "revenue"], "what", "value")
    med = profile.ranks.quantiles(lf, ["exchange", "what"], "value", {"median": 0.5})
    ma = med.where(F.col("what") == "assets").select("exchange", F.col("median").alias("median_assets_bn"))
    mr = med.where(F.col("what") == "revenue").select("exchange", F.col("median").alias("median_revenue_bn"))
    return agg.join(ma, "exchange", "left").join(mr, "exchange", "left").select(
        "exchange", "rows", "firms", F.col("first_year").cast("int"), F.col("last_year").cast("int"),
        "mean_assets_bn", "median_assets_bn", "mean_revenue_bn", "median_revenue_bn", "mean_log_assets")
