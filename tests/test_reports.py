"""Panel reports against plain pandas and NumPy over the same rows."""

import numpy as np
import pytest

from panelrisk import spec
from panelrisk.operators import stats
from panelrisk.plans import bundle, stages, studies, training

FEATURES = spec.FEATURES


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def cohort(spark, folder):
    return stats.complete_cohort(stages.supervised(spark, folder)).toPandas()


def effect(rows, feature, first):
    """Rank-biserial effect: how much likelier a row of the first group is the higher one."""
    ranks, n1, n2 = rows[feature].rank(), first.sum(), (~first).sum()
    return 2 * (ranks[first].sum() - n1 * (n1 + 1) / 2) / (n1 * n2) - 1


def test_effects_are_ranked(spark, folder, cohort):
    wanted = sorted(((-abs(effect(cohort, f, cohort.target == 1)), f) for f in FEATURES))
    got = studies.effect_ranking(spark, folder).toPandas().sort_values("rank")
    assert got["feature"].tolist() == [f for _, f in wanted]
    assert got["abs_effect"].to_numpy() == pytest.approx([-e for e, _ in wanted])


def test_collinear_pairs(spark, folder, cohort):
    r = np.abs(np.corrcoef(cohort[FEATURES].to_numpy(float).T))
    got = studies.collinearity_findings(spark, folder).toPandas()
    assert len(got) == 10
    for row in got.itertuples():
        value = r[FEATURES.index(row.feature_a), FEATURES.index(row.feature_b)]
        assert row.abs_r == pytest.approx(value) and row.level == ("high" if value >= 0.7 else "medium" if value >= 0.5 else "low")
    inflated = studies.vif(spark, folder).toPandas()["vif"].max() > 5
    assert (got["keep_all"] == (not inflated and not (got["level"] == "high").any())).all()


def test_pairs_above_the_limits_end_the_verdict(spark):
    r = spark.createDataFrame([("cr", "ros", -0.71), ("ros", "cr", -0.71), ("cr", "ds", 0.5), ("cr", "cr", 1.0)], "feature_a string, feature_b string, r double")
    for vif, pairs, keep in ((2.0, r, False), (2.0, r.where("abs(r) < 0.7"), True), (5.1, r.where("abs(r) < 0.7"), False)):
        got = stats.collinearity(pairs, spark.createDataFrame([("cr", vif)], "feature string, vif double")).collect()
        assert {row.keep_all for row in got} == {keep}
    levels = {(row.feature_a, row.feature_b): row.level for row in stats.collinearity(r, spark.createDataFrame([("cr", 1.0)], "feature string, vif double")).collect()}
    assert levels == {("cr", "ros"): "high", ("cr", "ds"): "medium"}


def test_exchange_findings_follow_the_tests(spark, folder, cohort):
    tests = studies.compare_by_exchange(spark, folder).toPandas()
    significant = tests[tests.p < 0.05].sort_values(["p", "feature"])
    means = cohort.groupby("exchange")[FEATURES].mean()
    got = studies.exchange_findings(spark, folder).toPandas().sort_values("rank")
    assert got["feature"].tolist() == significant["feature"].tolist() and (got["n_significant"] == len(significant)).all()
    assert got["higher"].tolist() == [means[f].idxmax() for f in significant["feature"]]


@pytest.fixture(scope="module")
def prepared(spark, folder):
    """Inputs of both splits before preparation, after clipping, and after the logarithm."""
    b = bundle.latest_bundle(spark, folder)
    raw = bundle._raw_split(spark, folder, b).toPandas()
    clipped = raw.copy()
    for c, bounds in b.transform.clip.items():
        clipped[c] = clipped[c].clip(*bounds)
    logged = clipped.copy()
    for c, on in b.transform.log.items():
        logged[c] = np.log1p(logged[c]) if on else logged[c]
    return b.transform, raw, clipped, logged


def test_transform_report(spark, folder, prepared):
    fitted, raw, clipped, logged = prepared
    got = bundle.transform_report(spark, folder).toPandas()
    assert len(got) == 6
    for row in got.itertuples():
        before, between, after = (t.loc[t.split == row.split, row.feature] for t in (raw, clipped, logged))
        low, high = fitted.clip.get(row.feature, (-np.inf, np.inf))
        assert (row.clipped_low, row.clipped_high, row.negatives) == ((before < low).sum(), (before > high).sum(), (between < 0).sum())
        assert (row.skew_before, row.skew_after) == pytest.approx((before.skew(), after.skew())) and row.log_applied == fitted.log.get(row.feature, False)


def test_transform_distributions(spark, folder, prepared):
    _, raw, _, logged = prepared
    got = bundle.transform_distributions(spark, folder).toPandas()
    for (split, stage, feature), rows in got.groupby(["split", "stage", "feature"]):
        values = {"before": raw, "after": logged}[stage].query("split == @split")[feature]
        density, edges = np.histogram(values, 40, density=True)
        rows = rows.sort_values("bin")
        assert rows["lo"].to_numpy() == pytest.approx(edges[:-1]) and rows["skew"].iloc[0] == pytest.approx(values.skew())
        # a value on an edge may fall to either side
        assert np.abs(rows["density"].to_numpy() - density).sum() * np.diff(edges)[0] <= 4 / len(values) + 1e-9
    assert got.groupby(["split", "stage", "feature"]).ngroups == 12


def test_untuned_baseline(spark, folder):
    family = training.training.LOGISTIC
    got = training.cv_baseline(spark, folder, ["logistic"]).first()
    path = f"{training._family_path(spark, folder, family)}/untuned-scores"
    found = [spark.read.parquet(f"{path}/fold={fold}").toPandas() for fold in range(spec.FOLDS)]
    f2 = []
    for fold in found:
        said, true = fold.score >= 0.5, fold.target == 1
        tp, fp, fn = (said & true).sum(), (said & ~true).sum(), (~said & true).sum()
        f2.append(5 * tp / (5 * tp + 4 * fn + fp))
    assert (got.f2_mean, got.f2_std) == pytest.approx((np.mean(f2), np.std(f2)))
