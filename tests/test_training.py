"""Training operators on small made-up rows with a planted signal."""

import pickle
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelrisk import spec
from panelrisk.operators import blocks, ensembles, metrics, training


@pytest.fixture(scope="module")
def rows(spark):
    # made up for the test: ros carries the label, the other inputs are noise
    rng = random.Random(7)
    data = []
    for i in range(240):
        target = 1 if i % 3 == 0 else 0
        ros = (-0.05 if target else 0.12) + rng.gauss(0, 0.04)
        vals = {"cr": rng.uniform(0.5, 3), "ros": ros, "ds": rng.uniform(0.1, 1.5),
                "tat": rng.uniform(0.2, 2), "size": rng.uniform(24, 32), "is_hnx": i % 2}
        row = [f"T{i:03d}", 2010 + i % 10, target, i % spec.FOLDS]
        row += [float(vals[c]) for c in spec.MODEL_FEATURES]
        row += [float(vals[c]) for c in spec.MODEL_FEATURES]
        data.append(tuple(row))
    cols = ["ticker", "year", "target", "fold"] + list(spec.MODEL_FEATURES) + training.SCALED
    return spark.createDataFrame(data, cols).cache()


def test_balanced_and_positive_weights(rows):
    negatives, positives = (rows.where(F.col("target") == label).count() for label in (0, 1))
    assert training.class_weights("balanced", positives, negatives) == pytest.approx((240 / (2 * 160), 240 / (2 * 80)))
    assert training.class_weights("positive", positives, negatives) == pytest.approx((1.0, 2.0))


def scores_of(family, rows, candidates, path, **options):
    scores = training.cross_validate(family, rows, candidates, str(path), **options)
    return scores, training.fold_metrics(family, candidates, scores)


def test_cross_validation_scores_every_candidate_and_fold(rows, tmp_path):
    cands = [{"C": 1.0, "penalty": "l2"}, {"C": 0.001, "penalty": "l1"}]
    cv = scores_of(training.LOGISTIC, rows, cands, tmp_path)[1].collect()
    assert sorted((r.candidate, r.fold) for r in cv) == [(c, f) for c in range(2) for f in range(spec.FOLDS)]
    assert all(0.0 <= r.f2 <= 1.0 for r in cv)
    strong = [r.auc for r in cv if r.candidate == 0]
    assert min(strong) > 0.9


SMALL = {
    "logistic": [{"C": c, "penalty": p} for c in (0.01, 10) for p in ("l1", "l2")],
    "forest": [training.FOREST.default | {"n_estimators": n, "max_depth": d, "min_samples_split": m, "max_features": f}
               for n in (4, 8) for d in (2, None) for m in (2, 9) for f in ("sqrt", "log2")],
    "boosted": [training.BOOSTED.default | {"n_estimators": n, "max_depth": d, "subsample": s, "colsample_bytree": s} for n in (3, 6) for d in (2, 4) for s in (0.8, 1.0)],
}


@pytest.mark.parametrize("name", SMALL)
def test_fits_in_step_equal_fits_one_by_one(rows, tmp_path, name):
    family, cands = training.FAMILIES[name], SMALL[name]
    key = lambda r: (r.candidate, r.fold, r.ticker, r.year)
    alone = {key(r): r.score for r in scores_of(family, rows, cands, tmp_path / "tasks", k=2)[0].collect()}
    in_step = {key(r): r.score for r in scores_of(family, rows.repartition(3), cands, tmp_path / "step", k=2, most=0)[0].collect()}
    assert alone == pytest.approx(in_step, abs=1e-6)
    # a candidate fitted by itself, without the longer and deeper ones whose trees it shares
    for i in (0, len(cands) - 3):
        made = training.made_by(family, cands, i)
        model = training.fit(family, cands[i], rows.where("fold != 1"))
        got = {(made, 1, r.ticker, r.year): r.score for r in training.score(model, rows.where("fold = 1")).collect()}
        if name == "logistic":
            assert got == pytest.approx({k: alone[k] for k in got}, abs=1e-6)
        else:  # bins are cut on the rows at hand, so they differ a little
            assert sum(abs(got[k] - alone[k]) for k in got) / len(got) < 0.1


def test_short_and_shallow_forests_are_parts_of_the_long_one(rows):
    full = training.FOREST.default | {"n_estimators": 12}
    for change in ({"n_estimators": 5}, {"max_depth": 3}, {"min_samples_split": 20}):
        part = training.Model("forest", full | change, training.fit(training.FOREST, full, rows).body)
        own = training.fit(training.FOREST, full | change, rows)
        x = rows.select(*training.UNSCALED).toPandas().to_numpy(float)
        assert part.score(x) == pytest.approx(own.score(x), abs=1e-12)


def test_a_stopped_search_makes_only_the_missing_folds(rows, tmp_path, monkeypatch):
    made, fits = [], training._scores_in_tasks

    def some_fail(spark, data, family, wanted, edges, fold):
        if fold in failing:
            raise RuntimeError("stopped")
        made.append(fold)
        return fits(spark, data, family, wanted, edges, fold)

    monkeypatch.setattr(training, "_scores_in_tasks", some_fail)
    failing = {2, 4}
    with pytest.raises(RuntimeError, match="stopped"):
        training.cross_validate(training.LOGISTIC, rows, SMALL["logistic"], str(tmp_path))
    first, failing = set(made), set()
    made.clear()
    scores = training.cross_validate(training.LOGISTIC, rows, SMALL["logistic"], str(tmp_path))
    assert first and not first & set(made) and first | set(made) == set(range(spec.FOLDS))
    assert scores.count() == 240 * len(SMALL["logistic"])


def test_logistic_reaches_the_least_loss(rows):
    model = training.fit(training.LOGISTIC, {"C": 0.5, "penalty": "l1"}, rows)
    x, y = rows.select(*training.SCALED).toPandas().to_numpy(float), rows.select("target").toPandas()["target"].to_numpy()
    weight = np.where(y == 1, 1.5, 0.75)

    def loss(b):
        z = x @ b[:-1] + b[-1]
        return 0.5 * np.sum(weight * (np.logaddexp(0, z) - y * z)) + np.abs(b[:-1]).sum()

    best = loss(model.body)
    for j in range(len(model.body)):
        for change in (-0.01, 0.01):
            assert loss(model.body + change * np.eye(len(model.body))[j]) > best


def test_saved_model_scores_the_same_and_defaults_missing_metadata(spark, rows, tmp_path):
    train, test = rows.where(F.col("fold") != 0), rows.where(F.col("fold") == 0)
    model = training.fit(training.LOGISTIC, {"C": 1.0, "penalty": "l2"}, train)
    before = {(r.ticker, r.year): r.score for r in training.score(model, test).collect()}
    path = str(tmp_path / "lr")
    training.save_model(model, path, training.LOGISTIC, 0.42)
    loaded, meta = training.load_model(path)
    assert meta["threshold"] == 0.42 and meta["input_data"] == "scaled"
    after = {(r.ticker, r.year): r.score for r in training.score(loaded, test).collect()}
    assert before.keys() == after.keys()
    assert all(before[k] == pytest.approx(after[k], abs=1e-12) for k in before)

    bare = str(tmp_path / "bare")
    spark.read.parquet(f"{path}/model").write.parquet(f"{bare}/model")
    _, meta = training.load_model(bare, "forest")
    assert meta["threshold"] == spec.DEFAULT_CUT
    assert meta["features"] == list(spec.MODEL_FEATURES) and meta["input_data"] == "unscaled"


def test_out_of_fold_scores_cover_each_row_once_and_tune_a_cut(rows, tmp_path):
    oof = training.cross_validate(training.LOGISTIC, rows, [{"C": 1.0, "penalty": "l2"}], str(tmp_path))
    assert oof.count() == 240 == oof.select("ticker", "year").distinct().count()
    cut, m = training.tune_cut(oof)
    assert cut in spec.TUNING_CUTS and m["f2"] > 0.8
    auc = metrics.roc_auc(oof.select(F.lit("m").alias("model"), F.col("target").alias("label"), "score"),
                          ["model"]).first()["auc"]
    assert auc > 0.9


def test_spread_rows_are_packed_into_few_blocks_without_their_keys(spark, rows):
    spread = blocks.packed(rows.repartition(60), training.SCALED, "fold", most=0)
    found = spread.rdd.map(lambda b: (len(b.label), b.ids is None)).collect()
    assert spread.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert sum(size for size, _ in found) == 240 and all(bare for _, bare in found)
    spread.release()


def test_branches_over_spread_rows_grow_in_one_task_each(spark, rows, monkeypatch):
    family, params = training.FOREST, training.FOREST.default | {"n_estimators": 12}
    edges, spread = training.bin_edges(rows, family.columns), blocks.packed(rows, family.columns, "fold", most=0)
    whole = blocks.packed(rows, family.columns, "fold")
    expected, = training.learn(family, [params], whole, edges, left_out=1)
    monkeypatch.setattr(training, "ROWS_PER_BRANCH", 60)
    monkeypatch.setattr(training, "TREES_IN_STEP", 8)
    sums, total = [], blocks.Spread.total
    monkeypatch.setattr(blocks.Spread, "total", lambda self, measure: sums.append(1) or total(self, measure))
    found, = training.learn(family, [params], spread, edges, left_out=1)
    assert len(sums) < 12  # one for the labels, then one for each level at the top of two lots of trees
    assert found.score(whole.block.x) == pytest.approx(expected.score(whole.block.x), abs=1e-9)
    spread.release()


def test_sums_take_pickled_gradients_as_numpys_own_complex_type():
    block = blocks.Block(np.empty((3, 0)), np.ones(3), np.zeros(3), np.zeros(3, np.uint64)).with_state(pull=np.ones((1, 3), complex))
    pulled = ensembles.pulls(pickle.loads(pickle.dumps(block)), 0, slice(0, 3))
    assert pulled.dtype is np.dtype(complex)  # another object of the same type slows sums down many times


def test_candidates_of_the_same_trees_walk_them_once(rows, monkeypatch):
    params = training.FOREST.default | {"n_estimators": 6}
    body, x = training.fit(training.FOREST, params, rows).body, rows.select(*training.UNSCALED).toPandas().to_numpy(float)
    models = [training.Model("forest", params | {"n_estimators": n, "max_depth": d}, body) for n in (3, 6) for d in (1, 2, None)]
    alone, walks, walk = [m.score(x) for m in models], [], ensembles.walk
    monkeypatch.setattr(ensembles, "walk", lambda *args: walks.append(1) or walk(*args))
    together = list(training.scores_of(models, x))
    assert len(walks) == 6 and all(np.array_equal(a, b) for a, b in zip(alone, together, strict=True))


def test_a_forest_is_grown_by_several_tasks(rows, spark):
    params = training.FOREST.default | {"n_estimators": training.TREES_PER_TASK + 3}
    spark.sparkContext.setJobGroup("forest", "grown by several tasks")
    try:
        model = training.fit(training.FOREST, params, rows)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    status = spark.sparkContext.statusTracker()
    last = status.getJobInfo(max(status.getJobIdsForGroup("forest")))
    assert status.getStageInfo(last.stageIds[0]).numTasks == 2
    packed, edges = blocks.packed(rows, training.FOREST.columns), training.bin_edges(rows, training.FOREST.columns)
    whole, = training.learn(training.FOREST, [params], packed, edges)
    assert (whole.score(packed.block.x) == model.score(packed.block.x)).all()


def test_boosting_goes_over_binned_training_rows_alone(rows, monkeypatch):
    packed, edges = blocks.packed(rows, training.BOOSTED.columns, "fold"), training.bin_edges(rows, training.BOOSTED.columns)
    seen, histogram = [], ensembles.histogram
    monkeypatch.setattr(ensembles, "histogram", lambda block, **options: seen.append((len(block.label), block.x.size)) or histogram(block, **options))
    training.learn(training.BOOSTED, [training.BOOSTED.default | {"n_estimators": 3}], packed, edges, left_out=0)
    assert set(seen) == {(rows.where("fold != 0").count(), 0)}
