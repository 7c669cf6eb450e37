"""Rule-baseline scoring and evaluation reports on the bundle's test split.

The Altman Z-score proxy turns the restored test inputs into a risk
probability; the same metric operators then evaluate it as they evaluate any
model's scores. Functions take ``(spark, folder)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrisk import spec
from panelrisk.functions import ratios
from panelrisk.operators import metrics, profile
from panelrisk.plans import bundle as bundles

ALTMAN = "altman_z_proxy"


def restore_inputs(b: bundles.Bundle) -> DataFrame:
    """Test rows with cr and tat restored from the log (winsorizing stays); a missing
    input is an error."""
    test = b.split("test")
    restored = b.transform.restore(test.select("ticker", "year", "target", "cr", "ros", "ds", "tat"))
    bad = restored.where(F.col("cr").isNull() | F.col("ros").isNull() | F.col("ds").isNull()
                         | F.col("tat").isNull()).limit(1).count()
    if bad:
        raise ValueError("missing Altman inputs in the test split")
    return restored


def restore_altman_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Unscaled test inputs with the log undone on cr and tat."""
    return restore_inputs(bundles.latest_bundle(spark, folder)).select("ticker", "year", "cr", "ros", "ds", "tat")


def score_altman(restored: DataFrame, cut: float = spec.DEFAULT_CUT) -> DataFrame:
    """Altman components, z, risk probability and the prediction at ``cut``."""
    comp = ratios.altman_components(F.col("cr"), F.col("ros"), F.col("ds"), F.col("tat"))
    scored = restored.select("ticker", "year", "target", *[v.alias(k) for k, v in comp.items()])
    finite = F.col("z").isNotNull() & ~F.isnan("z") & (F.abs("z") < float("inf"))
    checked = scored.withColumn(
        "z", F.when(finite, F.col("z")).otherwise(F.raise_error(F.lit("non-finite Altman z")).cast("double")))
    score = ratios.altman_risk_score(F.col("z"))
    return checked.select(
        "ticker", "year", "wc_proxy", "ebit_proxy", "equity_proxy", "sales_to_assets", "z",
        score.alias("score"), (score >= cut).cast("int").alias("predicted"),
        F.col("target").cast("int").alias("actual"))


def altman_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Altman Z proxy and risk probability of every test firm-year."""
    return score_altman(restore_inputs(bundles.latest_bundle(spark, folder)))


def altman_scored(spark: SparkSession, folder: str, keys: tuple[str, ...] = ()) -> DataFrame:
    """``(model, label, score)`` view of the Altman scores, the input of every metric, with some ``keys`` of the rows."""
    s = altman_scores(spark, folder)
    return s.select(F.lit(ALTMAN).alias("model"), F.col("actual").alias("label"), "score", *keys)


def altman_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion counts and metrics at cut 0.5 with exact ROC AUC."""
    sc = altman_scored(spark, folder)
    m = metrics.confusion(sc, ["model"], cut=spec.DEFAULT_CUT)
    auc = metrics.roc_auc(sc, ["model"])
    return m.join(auc, "model", "left").select("tp", "fp", "fn", "tn", "accuracy", "precision", "recall",
                                               "f1", "f2", "specificity", "auc")


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Metrics at the 101 report cuts 0.00 to 1.00."""
    s = metrics.sweep(altman_scored(spark, folder), ["model"], spec.REPORT_CUTS)
    return s.select("cut", "accuracy", "precision", "recall", "f2", "specificity")


def best_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Best cut of the 41-point tuning grid by F2, recall, precision, then lowest cut."""
    s = metrics.sweep(altman_scored(spark, folder), ["model"], spec.TUNING_CUTS)
    return metrics.best_cut(s, ["model"]).select("cut", "f2", "recall", "precision")


def roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    """ROC points of the Altman baseline."""
    return metrics.roc_curve(altman_scored(spark, folder), ["model"]).select("step", "threshold", "fpr", "tpr")


def pr_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Precision-recall points of the Altman baseline."""
    return metrics.pr_curve(altman_scored(spark, folder), ["model"]).select("threshold", "precision", "recall")


def calibration_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Reliability of the Altman probabilities in ten uniform bins."""
    return metrics.calibration_curve(altman_scored(spark, folder), ["model"]).select(
        "bin", "mean_score", "positive_share", "rows")


def score_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """20-bin score histogram per true class over each class's own range."""
    s = altman_scores(spark, folder).select("actual", F.col("score").alias("value"))
    return profile.histogram(s, ["actual"], 20).select("actual", "bin", "lo", "hi", "count", "density")


def prediction_table(spark: SparkSession, folder: str) -> DataFrame:
    """Per test row: firm metadata with the Altman prediction, score and cut."""
    b = bundles.latest_bundle(spark, folder)
    meta = b.split("test").select("ticker", "year", "exchange", "is_finance", "ros_next")
    s = score_altman(restore_inputs(b))
    return meta.join(s, ["ticker", "year"]).select(
        "ticker", "year", "exchange", "is_finance", "ros_next", F.col("actual").alias("actual_target"),
        F.col("predicted").alias("predicted_target"), F.col("score").alias("score_positive_class"),
        F.lit(spec.DEFAULT_CUT).alias("threshold_used"))
