"""Worked statistics: exact quantiles, moments, fences, tests, VIF, Altman and metrics."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelrisk.functions import ratios
from panelrisk.functions import stats as sf
from panelrisk.operators import metrics, prep, ranks, stats

SERIES = [1, 2, 2, 3, 5, 8, 13, 100]


def long_df(spark, values, feature="x"):
    return spark.createDataFrame([(feature, float(v)) for v in values], "feature string, value double")


def test_quantiles_match_numpy_on_random_groups(spark):
    rng = np.random.default_rng(7)
    vals = np.round(rng.normal(size=500), 2)
    groups = rng.integers(0, 3, size=500)
    df = spark.createDataFrame([(int(g), float(v)) for g, v in zip(groups, vals)], "g int, value double")
    for b in (None, 4):
        got = {r.g: (r.a, r.b) for r in ranks.quantiles(df, ["g"], "value", {"a": 0.01, "b": 0.37}, buckets=b).collect()}
        for g in range(3):
            exp = np.quantile(vals[groups == g], [0.01, 0.37])
            assert got[g][0] == pytest.approx(exp[0], abs=1e-12)
            assert got[g][1] == pytest.approx(exp[1], abs=1e-12)


def test_winsor_and_scaler(spark):
    df = spark.createDataFrame([(float(v), float(v), 0.0, float(v), 1.0, 0) for v in SERIES],
                               "cr double, ros double, ds double, tat double, size double, is_hnx int")
    ft = prep.fit(df, winsor=["ros"], log_candidates=[], features=["cr", "ros", "ds", "tat", "size", "is_hnx"])
    lo, hi = ft.clip["ros"]
    assert lo == pytest.approx(1.07) and hi == pytest.approx(93.91)
    assert ft.mean["cr"] == pytest.approx(16.75) and ft.scale["cr"] == pytest.approx(31.684973, rel=1e-6)
    assert ft.scale["ds"] == 1.0  # constant column


def test_mann_whitney_worked_case(spark):
    rows = [(1, v) for v in [1, 2, 2, 5]] + [(0, v) for v in [2, 3, 6, 7, 8]]
    df = spark.createDataFrame([(g, float(v)) for g, v in rows], "target int, x double")
    r = stats.mann_whitney(df, "target", 1, 0, features=["x"]).first()
    assert r.u == pytest.approx(3.0)
    assert r.effect == pytest.approx(-0.7)
    assert r.z == pytest.approx(1.6194, abs=1e-4)
    assert r.p == pytest.approx(0.1054, abs=1e-4)


def test_mann_whitney_exact_small_samples(spark):
    # no ties, samples of 3 and 4: exact two-sided p of U = 0 is 2 / C(7, 3)
    assert sf.mann_whitney_exact_p(0.0, 3, 4) == pytest.approx(2 / 35)
    assert sf.mann_whitney_exact_p(6.0, 3, 4) == pytest.approx(1.0)


def test_vif_without_intercept(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 1.0), (3.0, 4.0), (4.0, 3.0)], "a double, b double")
    got = {r.feature: r.vif for r in stats.vif(df, ["a", "b"]).collect()}
    assert got["a"] == pytest.approx(7.758621, rel=1e-6) and got["b"] == pytest.approx(7.758621, rel=1e-6)


def test_altman_worked_case(spark):
    df = spark.createDataFrame([(2.0, 0.1, 0.625, 0.8)], "cr double, ros double, ds double, tat double")
    comp = ratios.altman_components(F.col("cr"), F.col("ros"), F.col("ds"), F.col("tat"))
    r = df.select(comp["z"].alias("z"), ratios.altman_risk_score(comp["z"]).alias("s")).first()
    assert r.z == pytest.approx(2.264, abs=1e-3)
    assert r.s == pytest.approx(0.3884, abs=1e-4)


def scored(spark):
    labels = [1, 0, 1, 1, 0, 0]
    scores = [0.9, 0.8, 0.5, 0.3, 0.3, 0.1]
    return spark.createDataFrame([("m", l, s) for l, s in zip(labels, scores)], "model string, label int, score double")


def test_confusion_and_auc(spark):
    sc = scored(spark)
    m = metrics.confusion(sc, ["model"], cut=0.5).first()
    assert (m.tp, m.fp, m.fn, m.tn) == (2, 1, 1, 2)
    assert m.f2 == pytest.approx(0.666667, abs=1e-6)
    assert metrics.roc_auc(sc, ["model"]).first().auc == pytest.approx(0.722222, abs=1e-6)


def test_best_cut_takes_lowest_of_tie(spark):
    from panelrisk import spec

    best = metrics.best_cut(metrics.sweep(scored(spark), ["model"], spec.TUNING_CUTS), ["model"]).first()
    assert best.cut == pytest.approx(0.12)
    assert best.f2 == pytest.approx(0.882353, abs=1e-6)


def test_sweep_matches_brute_force(spark):
    from panelrisk import spec

    sc = scored(spark)
    got = {round(r.cut, 2): (r.tp, r.fp) for r in metrics.sweep(sc, ["model"], spec.REPORT_CUTS).collect()}
    rows = [(r.label, r.score) for r in sc.collect()]
    for i in range(101):
        c = i / 100.0
        tp = sum(1 for l, s in rows if s >= c and l == 1)
        fp = sum(1 for l, s in rows if s >= c and l != 1)
        assert got[round(c, 2)] == (tp, fp)


def test_roc_curve_points(spark):
    pts = metrics.roc_curve(scored(spark), ["model"]).orderBy("step").collect()
    assert pts[0].fpr == 0.0 and pts[0].tpr == 0.0 and math.isinf(pts[0].threshold)
    assert pts[-1].fpr == 1.0 and pts[-1].tpr == 1.0
    assert [p.step for p in pts] == list(range(len(pts)))
