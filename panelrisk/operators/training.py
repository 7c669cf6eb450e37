"""Classifier training on the bundle.

Three families: balanced logistic regression on standardized inputs, a balanced random
forest and weighted boosted trees on unscaled inputs. Every candidate of a family's grid is
fitted without one fold after another, and scores the rows of that fold. These held-out
scores decide everything else: the best candidate by mean F2 at the default cut, and the cut
with the best F2. The winner is then fitted on all rows. Class weights are those of each
fit's own rows.

Candidates that differ only in how many trees they take, how deep they go or how small a node
they split are read off the same trees (see ``ensembles``). While the rows fit in one task,
each task makes a few fits; beyond that the fits run over all blocks of rows in step, and a
forest's branches grow in one task each as soon as their rows fit there. Held-out
scores are written fold by fold, so a run that was stopped makes only the fits it lacks.
"""

from __future__ import annotations

import itertools
import json
import math
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrisk import spec
from panelrisk.operators import ensembles, logistic, metrics
from panelrisk.operators.blocks import Block, InOneTask, Spread, packed
from panelrisk.sources import tables

SCALED = [f"{c}_scaled" for c in spec.MODEL_FEATURES]
UNSCALED = list(spec.MODEL_FEATURES)


@dataclass
class Family:
    """A model family: its input kind, weighting, candidate grid and untuned defaults."""

    name: str
    input_kind: str  # "scaled" or "unscaled"
    weighting: str  # "balanced" or "positive"
    grid: list[dict]
    default: dict

    @property
    def columns(self) -> list[str]:
        return SCALED if self.input_kind == "scaled" else UNSCALED


def _product(**axes) -> list[dict]:
    keys = list(axes)
    return [dict(zip(keys, vals)) for vals in itertools.product(*[axes[k] for k in keys])]


LOGISTIC = Family(
    "logistic", "scaled", "balanced",
    _product(C=[0.001, 0.01, 0.1, 1, 10, 100], penalty=["l1", "l2"]),
    {"C": 1.0, "penalty": "l2"})
FOREST = Family(
    "forest", "unscaled", "balanced",
    _product(n_estimators=[100, 200], max_depth=[3, 5, 10, None], max_features=["sqrt", "log2"],
             min_samples_split=[2, 5], min_samples_leaf=[1, 2]),
    {"n_estimators": 100, "max_depth": None, "max_features": "sqrt", "min_samples_split": 2, "min_samples_leaf": 1})
BOOSTED = Family(
    "boosted", "unscaled", "positive",
    _product(n_estimators=[100, 200], max_depth=[3, 5], learning_rate=[0.01, 0.1], subsample=[0.8, 1.0],
             colsample_bytree=[0.8, 1.0]),
    {"n_estimators": 100, "max_depth": 6, "learning_rate": 0.3, "subsample": 1.0, "colsample_bytree": 1.0})
FAMILIES = {f.name: f for f in (LOGISTIC, FOREST, BOOSTED)}

MAX_TREE_DEPTH = 30
ENTRIES_IN_MEMORY = 5_000_000
"""Rows times trees that a task grows at once."""
TREES_PER_TASK = 10
"""Trees of a forest that one task grows, where no fold is held out."""
TREES_IN_STEP = 25
"""Trees that grow at once over spread rows: 5 bytes a row for each."""
ROWS_PER_BRANCH = 500_000
"""Rows of a node from which one task grows the rest of a tree."""
BRANCH_TASKS = 8
"""Tasks for each block of rows that branches are shared out to."""
WAVES = 3
"""Folds that are fitted at once over spread rows, so that no slot waits for the last block of a sum."""

SCORES = "candidate int, ticker string, year int, target int, score double"


@dataclass
class Model:
    """A fitted candidate: coefficients with the intercept last, or trees."""

    family: str
    params: dict
    body: np.ndarray | ensembles.Trees

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for rows of inputs, each on its own."""
        if self.family == "logistic":
            return logistic.sigmoid(logistic.with_ones(x) @ self.body)
        return next(scores_of([self], x))

    @property
    def part(self) -> tuple[int, int, int]:
        """What it takes of its trees: how many, how deep, and the smallest node that is split."""
        if self.family == "forest":
            return self.params["n_estimators"], tree_depth(self.params), self.params["min_samples_split"]
        return self.params["n_estimators"], self.params["max_depth"], 0


def scores_of(models: list[Model], x: np.ndarray) -> Iterator[np.ndarray]:
    """Every model's probabilities of label 1; trees that models share are walked once."""
    parts: dict[int, list[tuple[int, int, int]]] = {}
    for m in models:
        if m.family != "logistic":
            parts.setdefault(id(m.body), []).append(m.part)
    sums = {id(m.body): m.body for m in models if m.family != "logistic"}
    sums = {which: trees.sums(x, parts[which]) for which, trees in sums.items()}
    for m in models:
        if m.family == "logistic":
            yield m.score(x)
        elif m.family == "forest":
            yield sums[id(m.body)][m.part] / m.part[0]
        else:
            yield logistic.sigmoid(m.params["learning_rate"] * sums[id(m.body)][m.part])


def tree_depth(params: dict) -> int:
    return MAX_TREE_DEPTH if params["max_depth"] is None else params["max_depth"]


def inputs_per_node(choice: str | float | None, columns: int) -> int:
    """How many inputs a node may be cut by; square root and logarithm are rounded down."""
    counts = {"sqrt": math.sqrt(columns), "log2": math.log2(columns), None: columns}
    return max(1, int(counts[choice] if choice in counts else choice * columns))


def grown_alike(family: Family, params: dict) -> tuple:
    """What makes two candidates need trees of their own; the others' trees contain theirs."""
    if family.name == "forest":
        return inputs_per_node(params["max_features"], len(family.columns)), params["min_samples_leaf"]
    if family.name == "boosted":
        return tuple(params[name] for name in ("max_depth", "learning_rate", "subsample", "colsample_bytree"))
    return ()


def same_result(family: Family, params: dict) -> str:
    """Equal for candidates that can't differ."""
    return json.dumps([grown_alike(family, params), {k: v for k, v in params.items() if k != "max_features"}])


def class_weights(weighting: str, positives: float, negatives: float) -> tuple[float, float]:
    """Weights of labels 0 and 1: balanced n / (2 n_class), or positives weighted max(neg / pos, 1)."""
    if weighting == "balanced":
        return tuple((positives + negatives) / (2 * n) if n else 0.0 for n in (negatives, positives))
    return 1.0, max(negatives / positives, 1.0) if positives else 1.0


def label_counts(block: Block, left_out: int) -> np.ndarray:
    return np.bincount(block.label[block.fold != left_out].astype(int), minlength=2)[:2]


def bin_edges(rows: DataFrame, columns: list[str]) -> list[np.ndarray]:
    """Cuts that deal each input's values into bins of about equal size."""
    shares = F.array(*[F.lit(i / ensembles.BINS) for i in range(1, ensembles.BINS)])
    found = rows.agg(*[F.percentile_approx(F.col(c).cast("double"), shares, 10_000).alias(c) for c in columns]).first()
    return [np.unique(np.array(found[c] or [], float)) for c in columns]


def learn(family: Family, candidates: list[dict], rows: InOneTask | Spread, edges: list[np.ndarray], left_out: int = -1,
          share: range | None = None) -> list[Model]:
    """Fit every candidate on the rows outside a fold; of a forest, all trees or a share of them."""
    if isinstance(rows, InOneTask):
        rows = InOneTask(rows.block.only(rows.block.fold != left_out))
    negatives, positives = rows.total(partial(label_counts, left_out=left_out))
    weights = class_weights(family.weighting, positives, negatives)
    if family.name == "logistic":
        strength = np.array([1 / c["C"] for c in candidates])
        absolute = np.array([c["penalty"] == "l1" for c in candidates])

        def inputs(block: Block) -> list[tuple[np.ndarray, np.ndarray]]:
            weight = np.where(block.label == 1, weights[1], weights[0]) * (block.fold != left_out)
            return [(block.x, weight)] * len(candidates)

        found = logistic.fit(rows, inputs, strength * absolute, strength * ~absolute, len(family.columns))
        return [Model(family.name, *pair) for pair in zip(candidates, found, strict=True)]
    kinds = {grown_alike(family, c): c for c in candidates}
    most, total = max(c["n_estimators"] for c in candidates), int(positives + negatives)
    if family.name == "boosted":
        trees = dict(zip(kinds, ensembles.boosted(rows, edges, list(kinds.values()), most, left_out, weights), strict=True))
    else:
        numbers, depth = range(most) if share is None else share, max(map(tree_depth, candidates))
        trees = {kind: forest_trees(rows, ensembles.Forest(edges, left_out, weights, kind[0], depth, kind[1], total), numbers) for kind in kinds}
    return [Model(family.name, c, trees[grown_alike(family, c)]) for c in candidates]


def forest_trees(rows: InOneTask | Spread, forest: ensembles.Forest, numbers: range) -> ensembles.Trees:
    """Trees of a forest. Over spread rows, only their tops grow from all rows together; once a node's
    rows fit in one task, they are brought together, and the branch grows there."""
    step = TREES_IN_STEP if isinstance(rows, Spread) else max(1, ENTRIES_IN_MEMORY // max(forest.row_count, 1))
    parts = [numbers[low:low + step] for low in range(0, len(numbers), step)]
    if isinstance(rows, InOneTask):
        return ensembles.joined([forest.trees(rows, part)[0] for part in parts])
    return ensembles.joined([with_branches(rows, forest, part, *forest.trees(rows, part, ROWS_PER_BRANCH)) for part in parts])


def with_branches(rows: Spread, forest: ensembles.Forest, numbers: range, top: ensembles.Trees, waiting: ensembles.Waiting) -> ensembles.Trees:
    """Trees of these numbers with what grows from the nodes that wait, each in one task."""
    if not len(waiting.node):
        return top
    known = rows.rdd.context.broadcast((top, waiting))

    def dealt(block: Block) -> Iterator[tuple[int, bytes]]:
        for node, own in forest.rows_by_node(block, numbers, *known.value):
            yield node, own.tobytes()

    def grown(node: int, parts: Iterator[bytes]) -> tuple[int, ensembles.Trees]:
        waiting = known.value[1]
        own = np.frombuffer(b"".join(parts), np.uint8).reshape(-1, 2 + len(forest.edges))
        return node, forest.branch(own, numbers[waiting.tree[node]], int(waiting.level[node]), int(waiting.path[node]))

    branches = dict(rows.rdd.flatMap(dealt).groupByKey(min(len(waiting.node), BRANCH_TASKS * rows.rdd.getNumPartitions())).map(lambda one: grown(*one)).collect())
    return ensembles.with_branches(top, waiting.node, [branches[i] for i in range(len(waiting.node))])


def held_out_rows(ids: pd.DataFrame, x: np.ndarray, models: dict[int, Model]) -> Iterator[pd.DataFrame]:
    """Scores of a fold's rows (``ticker, year, target``) by models that didn't learn from it."""
    for i, found in zip(models, scores_of(list(models.values()), x), strict=True):
        yield ids.assign(candidate=i, score=found)[["candidate", "ticker", "year", "target", "score"]]


def cross_validate(family: Family, folded: DataFrame, candidates: list[dict], path: str, k: int = spec.FOLDS, most: int | None = None) -> DataFrame:
    """Held-out scores of every training row by every candidate: ``candidate, fold, ticker, year, target, score``.

    ``folded`` has a ``fold`` column. The scores of each fold are written under ``path``; those
    already there are not made again. Of candidates that can't differ, only the first has rows
    (see ``fold_metrics``).
    """
    spark = folded.sparkSession
    missing = [fold for fold in range(k) if not tables._exists(spark, f"{path}/fold={fold}/_SUCCESS")]
    if missing:
        if own := not (folded.storageLevel.useMemory or folded.storageLevel.useDisk):
            folded = folded.coalesce(4 * spark.sparkContext.defaultParallelism).persist()  # read for the blocks, the bins and each fold's scores
        firsts = {same_result(family, c): i for i, c in reversed(list(enumerate(candidates)))}
        wanted = {i: candidates[i] for i in sorted(firsts.values())}
        rows = packed(folded, family.columns, "fold", **({"most": most} if most is not None else {}))
        edges = bin_edges(folded, family.columns) if family.name != "logistic" else []
        make = partial(_scores_in_tasks, spark, spark.sparkContext.broadcast(rows)) if isinstance(rows, InOneTask) else partial(_scores_in_step, spark, rows, folded)
        with ThreadPoolExecutor(k if isinstance(rows, InOneTask) else WAVES) as pool:
            list(pool.map(lambda fold: make(family, wanted, edges, fold).write.mode("overwrite").parquet(f"{path}/fold={fold}"), missing))
        rows.release()
        if own:
            folded.unpersist()
    parts = [spark.read.schema(SCORES).parquet(f"{path}/fold={fold}").withColumn("fold", F.lit(fold)) for fold in range(k)]
    return parts[0] if k == 1 else _union(parts)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _scores_in_tasks(spark: SparkSession, rows, family: Family, wanted: dict[int, dict], edges: list[np.ndarray], fold: int) -> DataFrame:
    """One task for each set of candidates that share their trees."""
    kinds: dict[tuple, list[int]] = {}
    for i, c in wanted.items():
        kinds.setdefault(grown_alike(family, c), []).append(i)
    shares = list(kinds.values())

    def fit_share(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block = rows.value.block
        held_out = block.fold == fold
        ids = block.ids[held_out].assign(target=block.label[held_out].astype(int))
        for batch in batches:
            for share in batch["id"]:
                models = learn(family, [wanted[i] for i in shares[share]], rows.value, edges, fold)
                yield from held_out_rows(ids, block.x[held_out], dict(zip(shares[share], models, strict=True)))

    return spark.range(0, len(shares), 1, len(shares)).mapInPandas(fit_share, SCORES)


def _scores_in_step(spark: SparkSession, rows: Spread, folded: DataFrame, family: Family, wanted: dict[int, dict], edges: list[np.ndarray], fold: int) -> DataFrame:
    """All candidates together, over all blocks of rows."""
    models = spark.sparkContext.broadcast(dict(zip(wanted, learn(family, list(wanted.values()), rows, edges, fold), strict=True)))

    def score_rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield from held_out_rows(frame[["ticker", "year", "target"]], frame[family.columns].to_numpy(float), models.value)

    return folded.where(F.col("fold") == fold).select(
        "ticker", "year", "target", *[F.col(c).cast("double").alias(c) for c in family.columns]).mapInPandas(score_rows, SCORES)


def fold_metrics(family: Family, candidates: list[dict], scores: DataFrame, cut: float = spec.DEFAULT_CUT) -> DataFrame:
    """Per candidate and fold: F2 at ``cut`` and AUC, all measured by one grouped job."""
    by = ["candidate", "fold"]
    sc = scores.withColumnRenamed("target", "label")
    found = metrics.confusion(sc, by, cut=cut).join(metrics.roc_auc(sc, by), by).select(F.col("candidate").alias("made"), "fold", "f2", "auc")
    firsts: dict[str, int] = {}
    made = [(i, firsts.setdefault(same_result(family, c), i)) for i, c in enumerate(candidates)]
    return scores.sparkSession.createDataFrame(made, "candidate int, made int").join(found, "made").drop("made")


def made_by(family: Family, candidates: list[dict], which: int) -> int:
    """The candidate whose held-out scores are those of ``which``."""
    return next(i for i, c in enumerate(candidates) if same_result(family, c) == same_result(family, candidates[which]))


def pick_best(cv: DataFrame) -> tuple[int, float]:
    """Best mean fold F2; the first candidate wins ties."""
    r = (cv.groupBy("candidate").agg(F.round(F.avg("f2"), 12).alias("m"))
         .orderBy(F.col("m").desc(), F.col("candidate").asc()).first())
    return int(r["candidate"]), float(r["m"])


def fit(family: Family, params: dict, train: DataFrame) -> Model:
    """Fit one candidate on all rows. If they fit in one task, it gets a task of its own, or a forest one for every few trees."""
    rows = packed(train, family.columns)
    edges = bin_edges(train, family.columns) if family.name != "logistic" else []
    if isinstance(rows, InOneTask):
        data = train.sparkSession.sparkContext.broadcast(rows)
        shares = [range(params["n_estimators"])[low:low + TREES_PER_TASK] for low in range(0, params["n_estimators"], TREES_PER_TASK)] if family.name == "forest" else [None]
        parts = train.sparkSession.sparkContext.parallelize(shares, len(shares)).map(lambda share: learn(family, [params], data.value, edges, share=share)[0]).collect()
        return parts[0] if len(parts) == 1 else replace(parts[0], body=ensembles.joined([part.body for part in parts]))
    model, = learn(family, [params], rows, edges)
    rows.release()
    return model


def score(model, df: DataFrame) -> DataFrame:
    """Add the probability of label 1 as ``score``, row by row.

    Also takes a fitted MLlib model: then the positive class's probability; failing that, the margin
    min-max scaled over the batch (0 when constant); failing that, the hard prediction.
    """
    if isinstance(model, Model):
        columns = [F.col(c).cast("double") for c in FAMILIES[model.family].columns]
        if model.family == "logistic":
            total = sum((c * float(b) for c, b in zip(columns, model.body, strict=False)), F.lit(float(model.body[-1])))
            return df.withColumn("score", 1 / (1 + F.exp(-total)))
        known = df.sparkSession.sparkContext.broadcast(model)
        by_trees = F.pandas_udf(lambda *x: pd.Series(known.value.score(np.column_stack(x))), "double")
        return df.withColumn("score", by_trees(*columns))
    out = model.transform(df)
    cols = out.columns
    if "probability" in cols:
        s = vector_to_array("probability")[1]
    elif "rawPrediction" in cols:
        m = vector_to_array("rawPrediction")[1]
        mm = out.agg(F.min(m).alias("lo"), F.max(m).alias("hi")).first()
        span = (mm["hi"] - mm["lo"]) if mm["hi"] is not None else 0.0
        s = (m - F.lit(mm["lo"])) / F.lit(span) if span else F.lit(0.0)
    else:
        s = F.col("prediction").cast("double")
    drop = [c for c in ("features", "rawPrediction", "probability", "prediction") if c in cols]
    return out.withColumn("score", s.cast("double")).drop(*drop)


def tune_cut(oof: DataFrame, cuts: list[float] | None = None) -> tuple[float, dict]:
    """Best cut on out-of-fold scores: F2, then recall, then precision, then the lowest."""
    cuts = spec.TUNING_CUTS if cuts is None else cuts
    sc = oof.select(F.lit("m").alias("model"), F.col("target").alias("label"), "score")
    best = metrics.best_cut(metrics.sweep(sc, ["model"], cuts), ["model"]).first()
    return float(best["cut"]), {k: float(best[k]) for k in ("f2", "recall", "precision")}


def save_model(model: Model, path: str, family: Family, threshold: float, extra: dict | None = None) -> None:
    """Save the fitted model and a metadata document (threshold, features, input kind)."""
    spark = SparkSession.getActiveSession()
    body = model.body.to_bytes() if isinstance(model.body, ensembles.Trees) else model.body.astype(float).tobytes()
    spark.createDataFrame([(model.family, json.dumps(model.params), body)], "family string, params string, body binary").coalesce(1) \
        .write.mode("overwrite").parquet(f"{path}/model")
    meta = {"family": family.name, "threshold": threshold, "features": list(spec.MODEL_FEATURES),
            "input_data": family.input_kind, **(extra or {})}
    spark.createDataFrame([(json.dumps(meta, sort_keys=True, default=str),)], "value string").coalesce(1) \
        .write.mode("overwrite").text(f"{path}/metadata")


def load_model(path: str, family_name: str | None = None) -> tuple[Model, dict]:
    """Load a saved model; missing metadata defaults to cut 0.5, the six inputs and the
    family's input kind."""
    s = SparkSession.getActiveSession()
    saved = s.read.parquet(f"{path}/model").first()
    body = np.frombuffer(saved.body) if saved.family == "logistic" else ensembles.Trees.from_bytes(bytes(saved.body))
    model = Model(saved.family, json.loads(saved.params), body)
    try:
        meta = json.loads("\n".join(r.value for r in s.read.text(f"{path}/metadata").collect()))
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        meta = {}
    fam = FAMILIES.get(meta.get("family") or family_name or saved.family)
    meta.setdefault("threshold", spec.DEFAULT_CUT)
    meta.setdefault("features", list(spec.MODEL_FEATURES))
    meta.setdefault("input_data", fam.input_kind if fam else "unscaled")
    return model, meta
