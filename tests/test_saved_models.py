"""Evaluation of saved models on small made-up rows."""

from pyspark.sql import functions as F

from panelrisk import spec
from panelrisk.operators import training
from panelrisk.plans import training as jobs


def made_up(spark, n=120):
    # made up for the test: ros carries the label
    features = [F.when(F.lit(c == "ros"), F.col("target") * -0.1 + F.rand(3) * 0.12).otherwise(F.rand(5)).alias(c) for c in spec.MODEL_FEATURES]
    rows = spark.range(n).select("id", (F.col("id") % 3 == 0).cast("int").alias("target")).select("target", *features)
    return rows.withColumns({f"{c}_scaled": F.col(c) for c in spec.MODEL_FEATURES}).checkpoint()


def test_a_broken_model_does_not_stop_the_others(spark, tmp_path):
    rows, paths = made_up(spark), {"forest": str(tmp_path / "missing")}
    small = {"boosted": training.BOOSTED.default | {"n_estimators": 3, "max_depth": 2}, "logistic": training.LOGISTIC.default}
    for name, params in small.items():
        paths[name] = str(tmp_path / name)
        family = training.FAMILIES[name]
        training.save_model(training.fit(family, params, rows), paths[name], family, 0.4)
    parts, errors = jobs.score_saved(rows, list(paths), paths.__getitem__)
    assert list(errors) == ["forest"] and len(parts) == 2
    points = jobs.curves(parts[0].unionByName(parts[1])).collect()
    for name in small:
        for curve in ("roc", "precision_recall", "calibration"):
            found = sorted((r.point, r.x, r.y) for r in points if (r.model, r.curve) == (name, curve))
            assert [p for p, _, _ in found] == list(range(len(found))) and found
            if curve == "roc":
                assert found[0][1:] == (0, 0) and found[-1][1:] == (1, 1)
            if curve == "precision_recall":
                assert found[0][1] == 1 and found[-1][1:] == (0, 1)


def test_a_small_forest_learns_the_signal(spark):
    rows = made_up(spark)
    params = training.FOREST.default | {"n_estimators": 5, "max_depth": 3}
    scored = training.score(training.fit(training.FOREST, params, rows), rows)
    means = {r.target: r.score for r in scored.groupBy("target").agg(F.avg("score").alias("score")).collect()}
    assert means[1] > means[0] + 0.3
