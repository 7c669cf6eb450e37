"""The model bundle: time-split, transformed train and test inputs with their fitted
parameters and a manifest, plus the reports built on it.

The bundle is one keyed table (``ticker``, ``year``, ``split``) holding the
unscaled inputs (winsorized and logged) and the standardized ones, stored
partitioned by split; the fitted parameters and the manifest are JSON
documents beside it. Functions take ``(spark, folder)``.
"""

from __future__ import annotations

import json
import warnings
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrisk import spec
from panelrisk.functions import ratios
from panelrisk.functions import stats as sf
from panelrisk.operators import cleaning, prep, profile, ranks, stats
from panelrisk.plans import stages
from panelrisk.sources import tables

UNSCALED = spec.MODEL_FEATURES
SCALED = [f"{c}_scaled" for c in spec.MODEL_FEATURES]
BUNDLE_COLUMNS = ["ticker", "year", "split", "exchange", "is_finance", "ros_next", "target", *UNSCALED, *SCALED]


@dataclass
class Bundle:
    data: DataFrame
    transform: prep.FittedTransform
    manifest: dict

    def split(self, name: str) -> DataFrame:
        return self.data.where(F.col("split") == name)


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("overwrite").text(path)


def _read_text(spark: SparkSession, path: str) -> str:
    return "\n".join(r.value for r in spark.read.text(path).collect())


def latest_split(sup: DataFrame) -> tuple[int, int]:
    """Train cutoff and test year that put the last labelled year in test."""
    last = sup.agg(F.max("year")).first()[0]
    if last is None:
        raise ValueError("no labelled rows to split")
    return int(last) - 1, int(last)


def build_bundle(sup: DataFrame, train_cutoff: int = spec.TRAIN_CUTOFF, test_year: int = spec.TEST_YEAR,
                 excluded_rows: int = 0, exclude_finance: bool = True, label_by_current: bool = False) -> Bundle:
    """Split, validate, fit on train and transform both splits (lazy data, fitted params).

    A repeated ticker-year is an error. So is an input without ``target``, unless
    ``label_by_current`` asks for labels by the year's own return on sales.
    """
    if spec.LABEL not in sup.columns:
        if not label_by_current:
            raise ValueError("the input has no target; label_by_current labels it by its current return on sales")
        sup = sup.withColumn(spec.LABEL, ratios.low_return_label(F.col("ros")))
    if twice := sup.groupBy("ticker", "year").count().where("count > 1").select("ticker", "year").limit(5).collect():
        raise ValueError(f"repeated ticker-years: {', '.join(f'{r.ticker} {r.year}' for r in twice)}")
    frame = prep.model_frame(sup)
    split = prep.time_split(frame, train_cutoff, test_year)
    sizes = {r["split"]: (int(r["rows"]), int(r["pos"])) for r in
             split.groupBy("split").agg(F.count("*").alias("rows"),
                                        F.count_if(F.col("target") == 1).alias("pos")).collect()}
    for name in ("train", "test"):
        if sizes.get(name, (0, 0))[0] == 0:
            raise ValueError(f"empty {name} split (train_cutoff={train_cutoff}, test_year={test_year})")
    tr_rows, tr_pos = sizes["train"]
    if tr_pos in (0, tr_rows):
        raise ValueError("training split has a single class")
    te_rows, te_pos = sizes["test"]
    notes = []
    if te_pos in (0, te_rows):
        notes.append("test split has a single class")
        warnings.warn("test split has a single class", stacklevel=2)
    ft = prep.fit(split.where(F.col("split") == "train"))
    data = ft.transform(split).select(*BUNDLE_COLUMNS)
    manifest = {
        "features": list(spec.MODEL_FEATURES), "target_col": spec.LABEL, "split_method": "time",
        "train_cutoff_year": train_cutoff, "test_year": test_year, "exclude_finance": exclude_finance,
        "excluded_finance_rows": excluded_rows,
        "sizes": {k: v[0] for k, v in sizes.items()},
        "positive_rate": {k: (v[1] / v[0] if v[0] else None) for k, v in sizes.items()},
        "log_plan": {c: {"apply": on} for c, on in ft.log.items()},
        "warnings": notes,
    }
    return Bundle(data, ft, manifest)


def latest_bundle(spark: SparkSession, folder: str) -> Bundle:
    """The bundle that tests on the last labelled year and trains on all before it."""
    return bundle(spark, folder, *latest_split(stages.supervised(spark, folder, True)))


def bundle(spark: SparkSession, folder: str, train_cutoff: int = spec.TRAIN_CUTOFF, test_year: int = spec.TEST_YEAR,
           exclude_finance: bool = True) -> Bundle:
    """The stored bundle for these inputs and settings, built once."""
    sup = stages.supervised(spark, folder, exclude_finance)
    key = stages._key(spark, folder, stages.ALL_TABLES, train_cutoff=train_cutoff, test_year=test_year,
                      exclude_finance=exclude_finance)
    path = tables.stage_path(spark, "bundle", key)
    if tables._exists(spark, f"{path}/data/_SUCCESS") and tables._exists(spark, f"{path}/manifest/_SUCCESS"):
        ft = prep.FittedTransform.from_json(_read_text(spark, f"{path}/params"))
        manifest = json.loads(_read_text(spark, f"{path}/manifest"))
    else:
        excluded = 0
        if exclude_finance:
            excluded = stages.supervised(spark, folder, False).where(F.col("is_finance")).count()
        b = build_bundle(sup, train_cutoff, test_year, excluded, exclude_finance)
        tables.write_table(b.data, f"{path}/data", partition_by=["split"])
        _write_text(spark, f"{path}/params", b.transform.to_json())
        _write_text(spark, f"{path}/manifest", json.dumps(b.manifest, sort_keys=True))
        ft, manifest = b.transform, b.manifest
    data = spark.read.parquet(f"{path}/data").select(
        *[F.col(c).cast("int").alias(c) if c in ("year", "target", "is_hnx") else F.col(c) for c in BUNDLE_COLUMNS])
    return Bundle(data, ft, manifest)


def model_bundle(spark: SparkSession, folder: str) -> DataFrame:
    """Train and test rows with unscaled and standardized inputs (last labelled year as test)."""
    return latest_bundle(spark, folder).data


def transform_parameters(spark: SparkSession, folder: str) -> DataFrame:
    """Parameters fitted on train: clip bounds, log plan, negatives, mean and scale."""
    b = latest_bundle(spark, folder)
    ft = b.transform
    rows = [(c, *(ft.clip.get(c, (None, None))), bool(ft.log.get(c, False)), int(ft.negatives.get(c, 0)),
             float(ft.mean[c]), float(ft.scale[c])) for c in spec.MODEL_FEATURES]
    schema = ("feature string, clip_low double, clip_high double, log_applied boolean, negatives bigint, "
              "mean double, scale double")
    return spark.createDataFrame(rows, schema)


def _raw_split(spark: SparkSession, folder: str, b: Bundle) -> DataFrame:
    sup = stages.supervised(spark, folder, b.manifest["exclude_finance"])
    return prep.time_split(prep.model_frame(sup), b.manifest["train_cutoff_year"], b.manifest["test_year"])


def transform_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per split and feature (ros, tat, cr): rows outside the clip bounds, log applied,
    negatives before the log, skew before and after preparation."""
    b = latest_bundle(spark, folder)
    ft = b.transform
    feats = ["ros", "tat", "cr"]
    raw = _raw_split(spark, folder, b).select("split", *feats, *[F.col(c).alias(f"r_{c}") for c in feats])
    wins = ft.winsorized(raw).withColumns({f"w_{c}": F.col(c) for c in feats})
    stages_of_rows = ft.logged(wins).withColumns({f"a_{c}": F.col(c) for c in feats})
    aggs = []
    for c in feats:
        lo, hi = ft.clip.get(c, (None, None))
        aggs += [F.count_if(F.col(f"r_{c}") < lo).alias(f"cl_{c}") if lo is not None else F.lit(0).alias(f"cl_{c}"),
                 F.count_if(F.col(f"r_{c}") > hi).alias(f"ch_{c}") if hi is not None else F.lit(0).alias(f"ch_{c}"),
                 F.count_if(F.col(f"w_{c}") < 0).alias(f"ng_{c}"),
                 sf.skew_of(f"r_{c}").alias(f"sb_{c}"), sf.skew_of(f"a_{c}").alias(f"sa_{c}")]
    row = stages_of_rows.groupBy("split").agg(*aggs)
    per = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(f"cl_{c}").cast("bigint").alias("clipped_low"),
                             F.col(f"ch_{c}").cast("bigint").alias("clipped_high"),
                             F.lit(bool(ft.log.get(c, False))).alias("log_applied"),
                             F.col(f"ng_{c}").cast("bigint").alias("negatives"),
                             F.col(f"sb_{c}").alias("skew_before"), F.col(f"sa_{c}").alias("skew_after"))
                    for c in feats])
    return row.select("split", F.explode(per).alias("p")).select("split", "p.*")


def split_describe(spark: SparkSession, folder: str) -> DataFrame:
    """Descriptive statistics of the six unscaled inputs per split."""
    lf = stats.long_features(latest_bundle(spark, folder).data, ["split"], UNSCALED)
    return profile.describe(lf, ["split", "feature"], kurtosis=False)


def split_year_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, positives and positive rate per split and year."""
    d = latest_bundle(spark, folder).data
    return d.groupBy("split", "year").agg(F.count("*").alias("rows"),
                                          F.count_if(F.col("target") == 1).alias("positives")).withColumn(
        "positive_rate", F.col("positives") / F.col("rows"))


def split_audit(spark: SparkSession, folder: str) -> DataFrame:
    """One-row audit of shared firms and keys, temporal leakage and finance rows."""
    d = latest_bundle(spark, folder).data
    train = d.where(F.col("split") == "train")
    test = d.where(F.col("split") == "test")
    firms = d.groupBy("ticker").agg(F.bool_or(F.col("split") == "train").alias("tr"),
                                    F.bool_or(F.col("split") == "test").alias("te"))
    keys = d.groupBy("ticker", "year").agg(F.count_distinct("split").alias("k"))
    span = train.groupBy("ticker").agg(F.min("year").alias("y0"), F.max("year").alias("y1"))
    lk = test.join(span, "ticker", "left").agg(
        F.count("*").alias("test_rows"),
        F.count_if(F.col("y0").isNotNull()).alias("seen"),
        F.count_if(F.col("y0") < F.col("year")).alias("seen_earlier"),
        F.count_if(F.col("y1") > F.col("year")).alias("seen_later"),
        F.count_if((F.col("y0") < F.col("year")) & (F.col("y1") > F.col("year"))).alias("seen_both"),
        F.count_if(F.coalesce("is_finance", F.lit(False))).alias("test_finance"))
    tr = train.agg(F.count("*").alias("train_rows"),
                   F.count_if(F.coalesce("is_finance", F.lit(False))).alias("train_finance"))
    fm = firms.agg(F.count_if("tr").alias("train_firms"), F.count_if("te").alias("test_firms"),
                   F.count_if(F.col("tr") & F.col("te")).alias("shared_firms"))
    kk = keys.agg(F.count_if(F.col("k") > 1).alias("shared_keys"))
    one = tr.join(lk, how="inner").join(fm, how="inner").join(kk, how="inner")
    return one.select(
        "train_rows", "test_rows", "train_firms", "test_firms", "shared_firms", "shared_keys", "seen",
        "seen_earlier", "seen_later", "seen_both", (F.col("test_rows") - F.col("seen")).alias("unseen"),
        "train_finance", "test_finance",
        F.when(F.col("shared_keys") > 0, "warn").otherwise("ok").alias("verdict"))


def finance_overlap_by_split(spark: SparkSession, folder: str, train_cutoff: int | None = None,
                             test_year: int | None = None) -> DataFrame:
    """Finance-sector rows and firms per split, in either split and in both.

    The test year is the last labelled one and the train cutoff the year before, unless given.
    """
    labelled = stages.supervised(spark, folder)
    last = labelled.agg(F.max("year")).first()[0] or spec.TEST_YEAR
    test_year = last if test_year is None else test_year
    tagged = prep.time_split(labelled.where("is_finance"), last - 1 if train_cutoff is None else train_cutoff, test_year)
    per = tagged.groupBy("ticker").agg(F.count_if(F.col("split") == "train").alias("tr"),
                                       F.count_if(F.col("split") == "test").alias("te"))
    row = per.agg(F.sum("tr").alias("train_rows"), F.sum("te").alias("test_rows"),
                  F.count_if(F.col("tr") > 0).alias("train_firms"), F.count_if(F.col("te") > 0).alias("test_firms"),
                  F.count_if((F.col("tr") > 0) | (F.col("te") > 0)).alias("union_firms"),
                  F.count_if((F.col("tr") > 0) & (F.col("te") > 0)).alias("both_firms"))
    scopes = F.array(
        F.struct(F.lit("train").alias("scope"), F.coalesce("train_rows", F.lit(0)).cast("bigint").alias("rows"),
                 F.col("train_firms").alias("firms")),
        F.struct(F.lit("test").alias("scope"), F.coalesce("test_rows", F.lit(0)).cast("bigint").alias("rows"),
                 F.col("test_firms").alias("firms")),
        F.struct(F.lit("union").alias("scope"), F.lit(None).cast("bigint").alias("rows"),
                 F.col("union_firms").alias("firms")),
        F.struct(F.lit("both").alias("scope"), F.lit(None).cast("bigint").alias("rows"),
                 F.col("both_firms").alias("firms")))
    return row.select(F.explode(scopes).alias("s")).select("s.scope", "s.rows", F.col("s.firms").cast("bigint").alias("firms"))


def class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Balanced weights n / (2 n_class) per class and the boosting positive weight."""
    train = latest_bundle(spark, folder).split("train")
    c = train.groupBy("target").agg(F.count("*").alias("rows"))
    tot = c.agg(F.sum("rows").alias("n"), F.sum(F.when(F.col("target") == 1, F.col("rows"))).alias("pos"),
                F.sum(F.when(F.col("target") == 0, F.col("rows"))).alias("neg"))
    grid = spark.range(2).select(F.col("id").cast("int").alias("target"))
    j = grid.join(c, "target", "left").join(F.broadcast(tot), how="inner")
    boost = F.when(F.coalesce("pos", F.lit(0)) == 0, F.lit(1.0)).otherwise(
        F.greatest(F.coalesce("neg", F.lit(0)) / F.col("pos"), F.lit(1.0)))
    return j.select("target", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                    sf.safe_ratio(F.col("n"), 2 * F.col("rows"), None).alias("balanced"),
                    F.when(F.col("target") == 1, boost).otherwise(F.lit(1.0)).alias("boost"))


def assign_folds(train: DataFrame, k: int = spec.FOLDS, seed: int = spec.SEED, label: str = "target",
                 key: list[str] | None = None) -> DataFrame:
    """Shuffled class-stratified folds: rank rows within their class by a seeded hash of
    the key, then deal the ranks round-robin, so per-class fold sizes differ by at most one.

    Ranks come from the distributed prefix sum, not a window over each class.
    """
    key = ["ticker", "year"] if key is None else key
    h = train.withColumn("_h", F.xxhash64(F.lit(seed), *key))
    ties = (h.groupBy(label, "_h").agg(F.count("*").alias("cnt")))
    cum = ranks.cumulate(ties, [label], "_h", ["cnt"])
    from pyspark.sql import Window

    wt = Window.partitionBy(label, "_h").orderBy(*key)
    j = h.join(cum.select(label, "_h", "cnt_below"), [label, "_h"])
    return j.withColumn("fold", ((F.col("cnt_below") + F.row_number().over(wt) - 1) % k).cast("int")).drop(
        "_h", "cnt_below")


def stratified_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Five shuffled folds of the training rows, stratified by class, seed 42."""
    return assign_folds(latest_bundle(spark, folder).split("train")).select("ticker", "year", "target", "fold")


def transform_distributions(spark: SparkSession, folder: str) -> DataFrame:
    """40-bin densities and skew of ros, tat and cr per split, before and after preparation."""
    b = latest_bundle(spark, folder)
    raw = _raw_split(spark, folder, b)
    after = b.transform.unscaled(raw)
    feats = ["ros", "tat", "cr"]
    lf = (stats.long_features(raw, ["split"], feats).withColumn("stage", F.lit("before"))
          .unionByName(stats.long_features(after, ["split"], feats).withColumn("stage", F.lit("after"))))
    by = ["split", "stage", "feature"]
    hist = profile.histogram(lf, by, 40)
    skew = lf.groupBy(*by).agg(sf.skew_of("value").alias("skew"))
    return hist.join(skew, by).select(*by, "bin", "lo", "hi", "density", "skew")
