"""Training and model-evaluation jobs on the bundle.

``train_family`` runs the whole recipe for one family (untuned fold baseline,
grid search, out-of-fold threshold, refit, test metrics, saved model and
prediction table) and stores its outputs under the work folder, so the reports
that read them (leaderboard, saved-model evaluation, signal check) reuse one
training run. Functions take ``(spark, folder)``.
"""

from __future__ import annotations

import json
import logging
import time
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelrisk import spec
from panelrisk.operators import intervals, metrics, ranks, training
from panelrisk.plans import bundle as bundles
from panelrisk.plans import evaluation, stages
from panelrisk.sources import tables

RESULT_SCHEMA = ("model string, params string, cv_f2 double, baseline_f2 double, baseline_auc double, "
                 "tuning_gain double, threshold double, oof_f2 double, test_f2 double, test_recall double, "
                 "test_precision double, test_auc double, tp bigint, fp bigint, fn bigint, tn bigint, "
                 "train_time_seconds double, model_path string")


def _family_path(spark: SparkSession, folder: str, family: training.Family) -> str:
    b = bundles.latest_bundle(spark, folder)
    key = stages._key(spark, folder, stages.ALL_TABLES, family=family.name, grid=family.grid,
                      split=[b.manifest["train_cutoff_year"], b.manifest["test_year"]])
    return tables.stage_path(spark, f"model-{family.name}", key)


def train_family(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Train, tune, evaluate and save one family; returns its one-row result (stored)."""
    path = _family_path(spark, folder, training.FAMILIES[name])
    if tables._exists(spark, f"{path}/result/_SUCCESS"):
        return spark.read.parquet(f"{path}/result")
    b = bundles.latest_bundle(spark, folder)
    return train_on(b.split("train"), b.split("test"), name, path)


def checked(rows: DataFrame, family: training.Family) -> DataFrame:
    """The rows, if they have every column that training needs and no label but 0 and 1."""
    needed = ["ticker", "year", "target", *family.columns]
    if missing := [c for c in needed if c not in rows.columns]:
        raise ValueError(f"missing columns: {', '.join(missing)}")
    incomplete = rows.filter(" OR ".join([f"`{c}` IS NULL" for c in family.columns]) + " OR target IS NULL OR target NOT IN (0, 1)")
    if not incomplete.isEmpty():
        raise ValueError("rows without a 0/1 target or without an input")
    return rows


def train_on(train: DataFrame, test: DataFrame, name: str, path: str) -> DataFrame:
    """As ``train_family``, on prepared rows of the caller's own; everything is written under ``path``.

    A run that was stopped goes on from the folds whose scores it finds there.
    """
    spark, fam = train.sparkSession, training.FAMILIES[name]
    candidates, started = [*fam.grid, fam.default], time.time()
    scores = training.cross_validate(fam, bundles.assign_folds(checked(train, fam)), candidates, f"{path}/scores")
    cv = tables.write_table(training.fold_metrics(fam, candidates, scores), f"{path}/cv")
    cv = spark.read.parquet(cv)
    untuned = cv.where(F.col("candidate") == len(fam.grid)).agg(F.avg("f2").alias("f2"), F.avg("auc").alias("auc")).first()
    best_i, best_f2 = training.pick_best(cv.where(F.col("candidate") < len(fam.grid)))
    best = fam.grid[best_i]
    oof = scores.where(F.col("candidate") == training.made_by(fam, candidates, best_i))
    tables.write_table(oof.select("ticker", "year", "target", "fold", "score"), f"{path}/oof")
    cut, oof_m = training.tune_cut(spark.read.parquet(f"{path}/oof"))
    model = training.fit(fam, best, train)
    elapsed = time.time() - started
    training.save_model(model, f"{path}/saved", fam, cut, {"params": best})
    preds = training.score(model, checked(test, fam))
    tables.write_table(prediction_rows(preds, cut), f"{path}/predictions")
    sc = spark.read.parquet(f"{path}/predictions").select(F.lit(name).alias("model"), F.col("actual_target").alias("label"),
                                                          F.col("score_positive_class").alias("score"))
    m = metrics.confusion(sc, ["model"], cut=cut).join(metrics.roc_auc(sc, ["model"]), "model").first()
    row = (name, json.dumps(best, default=str), best_f2, untuned.f2, untuned.auc, best_f2 - untuned.f2, cut, oof_m["f2"],
           m.f2, m.recall, m.precision, m.auc, m.tp, m.fp, m.fn, m.tn, elapsed, f"{path}/saved")
    tables.write_table(spark.createDataFrame([row], RESULT_SCHEMA), f"{path}/result")
    return spark.read.parquet(f"{path}/result")


def prediction_rows(scored: DataFrame, cut: float) -> DataFrame:
    """Prediction table of scored test rows at ``cut``."""
    known = [F.col(c) if c in scored.columns else F.lit(None).alias(c) for c in ("exchange", "is_finance", "ros_next")]
    return scored.select("ticker", "year", *known,
                         F.col("target").alias("actual_target"),
                         (F.col("score") >= cut).cast("int").alias("predicted_target"),
                         F.col("score").alias("score_positive_class"), F.lit(cut).alias("threshold_used"))


def train_logistic(spark: SparkSession, folder: str) -> DataFrame:
    """Balanced logistic regression tuned over 12 penalty settings; result row."""
    return train_family(spark, folder, "logistic")


def train_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Balanced random forest tuned over its grid; result row."""
    return train_family(spark, folder, "forest")


def train_boosted(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted boosted trees tuned over 32 settings; result row."""
    return train_family(spark, folder, "boosted")


def cv_baseline(spark: SparkSession, folder: str, families: list[str] | None = None) -> DataFrame:
    """Mean and population spread of per-fold F2 and AUC of each untuned family."""
    folded = bundles.assign_folds(bundles.latest_bundle(spark, folder).split("train"))
    parts = []
    for name in list(training.FAMILIES) if families is None else families:
        fam = training.FAMILIES[name]
        scores = training.cross_validate(fam, folded, [fam.default], f"{_family_path(spark, folder, fam)}/untuned-scores")
        parts.append(training.fold_metrics(fam, [fam.default], scores).withColumn("model", F.lit(name)))
    return reduce(DataFrame.unionByName, parts).groupBy("model").agg(
        F.avg("f2").alias("f2_mean"), F.stddev_pop("f2").alias("f2_std"), F.avg("auc").alias("auc_mean"), F.stddev_pop("auc").alias("auc_std"))


def grid_search(spark: SparkSession, folder: str, families: list[str] | None = None) -> DataFrame:
    """Mean fold F2 of every candidate of each family, with the chosen one flagged."""
    families = list(training.FAMILIES) if families is None else families
    parts = []
    for name in families:
        fam = training.FAMILIES[name]
        res = train_family(spark, folder, name).first()
        cv = spark.read.parquet(f"{_family_path(spark, folder, fam)}/cv")  # the untuned candidate comes after the grid
        params = spark.createDataFrame([(i, json.dumps(p, default=str)) for i, p in enumerate(fam.grid)],
                                       "candidate int, params string")
        per = cv.groupBy("candidate").agg(F.avg("f2").alias("mean_f2"), F.stddev_pop("f2").alias("std_f2"),
                                          F.avg("auc").alias("mean_auc"))
        parts.append(per.join(params, "candidate").select(
            F.lit(name).alias("model"), "candidate", "params", "mean_f2", "std_f2", "mean_auc",
            (F.col("params") == F.lit(res["params"])).alias("chosen")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def oof_scores(spark: SparkSession, folder: str, families: list[str] | None = None) -> DataFrame:
    """Out-of-fold score of every training row under each family's best settings."""
    families = list(training.FAMILIES) if families is None else families
    parts = []
    for name in families:
        train_family(spark, folder, name)
        fam = training.FAMILIES[name]
        parts.append(spark.read.parquet(f"{_family_path(spark, folder, fam)}/oof")
                     .select(F.lit(name).alias("model"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def leaderboard(results: DataFrame) -> DataFrame:
    """Models by test F2, recall, then AUC, descending with nulls last, then by name."""
    return results.orderBy(F.col("test_f2").desc_nulls_last(), F.col("test_recall").desc_nulls_last(),
                           F.col("test_auc").desc_nulls_last(), F.col("model").asc())


def _altman_result(spark: SparkSession, folder: str) -> DataFrame:
    sc = evaluation.altman_scored(spark, folder)
    m = metrics.confusion(sc, ["model"], cut=spec.DEFAULT_CUT).join(metrics.roc_auc(sc, ["model"]), "model")
    return m.select("model", F.lit(None).cast("string").alias("params"),
                    *[F.lit(None).cast("double").alias(c) for c in ("cv_f2", "baseline_f2", "baseline_auc",
                                                                   "tuning_gain")],
                    F.lit(spec.DEFAULT_CUT).alias("threshold"), F.lit(None).cast("double").alias("oof_f2"),
                    F.col("f2").alias("test_f2"), F.col("recall").alias("test_recall"),
                    F.col("precision").alias("test_precision"), F.col("auc").alias("test_auc"),
                    "tp", "fp", "fn", "tn", F.lit(None).cast("double").alias("train_time_seconds"),
                    F.lit(None).cast("string").alias("model_path"))


def train_suite(spark: SparkSession, folder: str, families: list[str] | None = None) -> DataFrame:
    """Train every requested family and rank them with the Altman baseline.

    A family that fails has a row with its ``error`` and no figures; all failing is an error.
    """
    families = list(training.FAMILIES) if families is None else families
    parts, errors = [], {}
    for name in families:
        try:
            parts.append(train_family(spark, folder, name))
        except Exception as exc:  # isolate one family's failure
            errors[name] = repr(exc)
    if not parts:
        raise RuntimeError(f"every model family failed: {errors}")
    out = _altman_result(spark, folder)
    for p in parts:
        out = out.unionByName(p)
    out = out.withColumn("error", F.lit(None).cast("string"))
    if errors:
        failed = spark.createDataFrame(list(errors.items()), "model string, error string")
        out = out.unionByName(failed, allowMissingColumns=True)
    return leaderboard(out)


def model_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Leaderboard of the trained families and the rule baseline."""
    return train_suite(spark, folder).select(
        "model", "test_f2", "test_recall", "test_auc", "baseline_f2", "baseline_auc", "cv_f2", "tuning_gain",
        "threshold", "train_time_seconds")


def saved_model(spark: SparkSession, folder: str, name: str) -> str:
    """Path of a family's saved model: the tuned one if ``train_family`` has run on these
    inputs, else one fitted once with default settings and the default cut."""
    fam = training.FAMILIES[name]
    path = _family_path(spark, folder, fam)
    if tables._exists(spark, f"{path}/result/_SUCCESS"):
        return f"{path}/saved"
    if not tables._exists(spark, f"{path}/untuned/metadata/_SUCCESS"):
        model = training.fit(fam, fam.default, bundles.latest_bundle(spark, folder).split("train"))
        training.save_model(model, f"{path}/untuned", fam, spec.DEFAULT_CUT, {"params": fam.default})
    return f"{path}/untuned"


def score_saved(test: DataFrame, families: list[str], locate: Callable[[str], str], keys: tuple[str, ...] = ()) -> tuple[list[DataFrame], dict[str, str]]:
    """``(model, label, score, cut)`` and the ``keys`` of the test rows for each saved model, and the errors
    of models that can't be loaded or scored; these are logged and don't stop the others."""
    parts, errors = [], {}
    tables.work_dir(test.sparkSession)
    for name in families:
        try:
            model, meta = training.load_model(locate(name), name)
            if list(meta["features"]) != list(spec.MODEL_FEATURES):
                raise ValueError(f"saved features {meta['features']} do not match the bundle")
            scored = training.score(model, test).select(F.lit(name).alias("model"), F.col("target").alias("label"), "score",
                                                        F.lit(float(meta["threshold"])).alias("cut"), *keys)
            parts.append(scored.checkpoint())
        except Exception as exc:  # isolate one model's failure
            logging.getLogger(__name__).warning("saved model %s left out: %r", name, exc)
            errors[name] = repr(exc)
    return parts, errors


def _evaluated(spark: SparkSession, folder: str, families: list[str] | None, keys: tuple[str, ...] = ()) -> tuple[DataFrame, dict[str, str]]:
    """Scores of the saved models and of the rule baseline."""
    families = list(training.FAMILIES) if families is None else families
    parts, errors = score_saved(bundles.latest_bundle(spark, folder).split("test"), families, lambda name: saved_model(spark, folder, name), keys)
    baseline = evaluation.altman_scored(spark, folder, keys).withColumn("cut", F.lit(spec.DEFAULT_CUT))
    return reduce(DataFrame.unionByName, parts, baseline), errors


def evaluate_saved_models(spark: SparkSession, folder: str, families: list[str] | None = None) -> DataFrame:
    """Metrics of each saved model at its stored cut next to the Altman baseline, ranked.

    A model that can't be loaded or scored has a row with its ``error`` and no figures.
    """
    scores, errors = _evaluated(spark, folder, families)
    m = metrics.confusion(scores, ["model", "cut"], cut="cut").join(metrics.roc_auc(scores, ["model"]), "model")
    m = m.select("model", F.col("cut").alias("threshold"), "tp", "fp", "fn", "tn", "accuracy", "precision",
                 "recall", "f1", "f2", "specificity", "auc", F.lit(None).cast("string").alias("error"))
    if errors:
        m = m.unionByName(spark.createDataFrame(list(errors.items()), "model string, error string"), allowMissingColumns=True)
    return m.orderBy(F.col("f2").desc_nulls_last(), F.col("recall").desc_nulls_last(), F.col("auc").desc_nulls_last(), "model")


MODEL_NAMES = {"logistic": "logistic_regression", "forest": "random_forest", "boosted": "boosted_trees",
               evaluation.ALTMAN: "altman_z_score"}


def curves(scores: DataFrame) -> DataFrame:
    """ROC, precision-recall and calibration points of every model: ``model, curve, point, x, y``."""
    by, rows = ["model"], scores.count()
    roc = metrics.roc_curve(scores, by).select("model", F.lit("roc").alias("curve"), F.col("step").cast("long").alias("point"),
                                               F.col("fpr").alias("x"), F.col("tpr").alias("y"))
    # the end point has no threshold and comes last
    placed = metrics.pr_curve(scores, by).withColumns({"place": F.coalesce("threshold", F.lit(float("inf"))), "one": F.lit(1)})
    pr = ranks.cumulate(placed, by, "place", ["one"], rows_bound=rows + len(MODEL_NAMES)).select(
        "model", F.lit("precision_recall").alias("curve"), F.col("one_below").cast("long").alias("point"),
        F.col("recall").alias("x"), F.col("precision").alias("y"))
    nth = F.row_number().over(Window.partitionBy("model").orderBy("bin"))  # ten bins at most
    calibration = metrics.calibration_curve(scores, by).select(
        "model", F.lit("calibration").alias("curve"), (nth - 1).cast("long").alias("point"),
        F.col("mean_score").alias("x"), F.col("positive_share").alias("y"))
    return roc.unionByName(pr).unionByName(calibration)


def _with_full_names(df: DataFrame) -> DataFrame:
    names = F.create_map(*[F.lit(x) for pair in MODEL_NAMES.items() for x in pair])
    return df.withColumn("model", names[F.col("model")])


def saved_model_curves(spark: SparkSession, folder: str, families: list[str] | None = None) -> DataFrame:
    """Curves of the saved models and the rule baseline on the test rows."""
    scores, _ = _evaluated(spark, folder, families)
    return _with_full_names(curves(scores))


def model_lead_intervals(spark: SparkSession, folder: str, families: list[str] | None = None) -> DataFrame:
    """How certain the test AUC and F2 of each saved model are, and whether its lead over the rule baseline could be chance.

    A lead whose interval holds 0 could be. Models that can't be loaded or scored are logged and left out.
    """
    scores, _ = _evaluated(spark, folder, families, ("ticker", "year"))
    return _with_full_names(intervals.lead_intervals(scores.checkpoint(), ["ticker", "year"], evaluation.ALTMAN))


def score_rows(spark: SparkSession, folder: str, family: str = "logistic") -> DataFrame:
    """Test rows scored by a saved model: ticker, year, label and score."""
    res = train_family(spark, folder, family).first()
    model, meta = training.load_model(res["model_path"], family)
    test = bundles.latest_bundle(spark, folder).split("test")
    return training.score(model, test).select("ticker", "year", "target", "score",
                                              F.lit(float(meta["threshold"])).alias("threshold"))


def persist_model(spark: SparkSession, folder: str, family: str = "logistic") -> DataFrame:
    """Round trip of a saved model: stored metadata, and whether the reloaded model
    reproduces the saved predictions on every test row."""
    res = train_family(spark, folder, family).first()
    model, meta = training.load_model(res["model_path"], family)
    test = bundles.latest_bundle(spark, folder).split("test")
    again = training.score(model, test).select("ticker", "year", "score")
    saved = spark.read.parquet(f"{_family_path(spark, folder, training.FAMILIES[family])}/predictions")
    cmp = saved.join(again, ["ticker", "year"], "full").agg(
        F.count("*").alias("rows"),
        F.count_if(F.abs(F.col("score_positive_class") - F.col("score")) <= 1e-12).alias("same"))
    return cmp.select(F.lit(family).alias("model"), F.lit(float(meta["threshold"])).alias("threshold"),
                      F.lit(",".join(meta["features"])).alias("features"),
                      F.lit(meta["input_data"]).alias("input_data"), "rows", "same",
                      (F.col("rows") == F.col("same")).alias("round_trip_ok"))


def planted_signal_check(spark: SparkSession, folder: str, families: list[str] | None = None) -> DataFrame:
    """Per family's saved model: test AUC against the Altman baseline's and against chance (0.5)."""
    scores, errors = _evaluated(spark, folder, families)
    if errors:
        raise RuntimeError(f"models without scores: {errors}")
    auc = metrics.roc_auc(scores, ["model"]).select("model", F.col("auc").alias("test_auc"))
    alt = auc.where(F.col("model") == evaluation.ALTMAN).select(F.col("test_auc").alias("altman_auc"))
    return auc.where(F.col("model") != evaluation.ALTMAN).join(F.broadcast(alt), how="inner").select(
        "model", "test_auc", "altman_auc", (F.col("test_auc") > F.col("altman_auc")).alias("beats_altman"),
        (F.col("test_auc") > 0.5).alias("beats_chance"))
