"""Evaluation of scored tables ``(model, label, score)``: confusion metrics, exact ROC
AUC, threshold sweeps and tuning, ROC, precision-recall and calibration curves.

Rows are reduced first (per score or per grid cut, per model) and every curve
is built from cumulative counts, so no step holds a model's scores in one task.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelrisk import spec
from panelrisk.functions import stats as sf
from panelrisk.operators import ranks


def metric_columns(tp, fp, fn, tn, beta: float = spec.F_BETA) -> dict:
    """Accuracy, precision, recall, F1, F-beta and specificity from confusion counts.

    A zero divisor gives 0, except specificity, which is null without negatives.
    """
    total = tp + fp + fn + tn
    prec = sf.safe_ratio(tp, tp + fp)
    rec = sf.safe_ratio(tp, tp + fn)
    return {
        "accuracy": sf.safe_ratio(tp + tn, total),
        "precision": prec,
        "recall": rec,
        "f1": sf.f_beta(tp, fp, fn, 1.0),
        "f2": sf.f_beta(tp, fp, fn, beta),
        "specificity": sf.safe_ratio(tn, tn + fp, None),
    }


def confusion(scored: DataFrame, by: list[str], label: str = "label", score: str = "score",
              cut=spec.DEFAULT_CUT) -> DataFrame:
    """Confusion counts and metrics per group at ``score >= cut`` (cut a number or column)."""
    cut_col = F.col(cut) if isinstance(cut, str) else F.lit(float(cut))
    pred = F.col(score) >= cut_col
    pos = F.col(label) == 1
    c = scored.groupBy(*by).agg(
        F.count_if(pred & pos).alias("tp"), F.count_if(pred & ~pos).alias("fp"),
        F.count_if(~pred & pos).alias("fn"), F.count_if(~pred & ~pos).alias("tn"))
    m = metric_columns(F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn"))
    return c.select(*by, "tp", "fp", "fn", "tn", *[v.alias(k) for k, v in m.items()])


def score_counts(scored: DataFrame, by: list[str], label: str = "label", score: str = "score") -> DataFrame:
    """Positives and negatives per group and distinct score."""
    return ranks.value_counts(scored, by, score, {
        "pos": F.count_if(F.col(label) == 1), "neg": F.count_if(F.col(label) != 1)})


def roc_auc(scored: DataFrame, by: list[str], label: str = "label", score: str = "score") -> DataFrame:
    """Exact ROC AUC per group: P(positive outscores negative), ties counted half;
    null with a single class."""
    largest = scored.groupBy(*by).count().agg(F.max("count")).first()[0] or 0
    cum = ranks.cumulate(score_counts(scored, by, label, score), by, score, ["pos", "neg"],
                         rows_bound=largest)
    agg = cum.groupBy(*by).agg(
        F.sum(F.col("pos").cast("double") * (F.col("neg_below") + F.col("neg") / 2.0)).alias("_u"),
        F.max("pos_total").alias("_p"), F.max("neg_total").alias("_n"))
    return agg.select(*by, F.when((F.col("_p") > 0) & (F.col("_n") > 0),
                                  F.col("_u") / (F.col("_p").cast("double") * F.col("_n"))).alias("auc"))


def sweep(scored: DataFrame, by: list[str], cuts: list[float], label: str = "label",
          score: str = "score") -> DataFrame:
    """Metrics at every cut of a grid (predicted 1 when score >= cut), in one pass.

    Each row is counted once under the number of cuts it passes; a cumulative
    sum over that small table (groups by cuts) gives the confusion counts at
    every cut. ``by`` names the group columns (at least the model).
    """
    grid = F.array(*[F.lit(float(c)) for c in cuts])
    passed = F.size(F.filter(grid, lambda c: c <= F.col(score)))
    counts = scored.groupBy(*by, passed.alias("passed")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg"))
    totals = counts.groupBy(*by).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    levels = F.explode(F.array(*[F.struct(F.lit(i + 1).alias("passed"), F.lit(float(c)).alias("cut"))
                                 for i, c in enumerate(cuts)]))
    g = totals.select(*by, "P", "N", levels.alias("c")).select(*by, "P", "N", "c.passed", "c.cut")
    j = g.join(counts, [*by, "passed"], "left")
    # the cut passed as the k-th predicts 1 for every row that passed k or more cuts
    w = Window.partitionBy(*by).orderBy(F.col("passed").desc()).rowsBetween(Window.unboundedPreceding, 0)
    tpfp = j.select(*by, "cut", "P", "N",
                    F.sum(F.coalesce("pos", F.lit(0))).over(w).alias("tp"),
                    F.sum(F.coalesce("neg", F.lit(0))).over(w).alias("fp"))
    tp, fp = F.col("tp"), F.col("fp")
    fn, tn = F.col("P") - tp, F.col("N") - fp
    m = metric_columns(tp, fp, fn, tn)
    return tpfp.select(*by, "cut", "tp", "fp", fn.alias("fn"), tn.alias("tn"), *[v.alias(k) for k, v in m.items()])


def best_cut(swept: DataFrame, by: list[str]) -> DataFrame:
    """Best F-beta, then recall, then precision (exact), then the lowest cut."""
    w = Window.partitionBy(*by).orderBy(F.col("f2").desc(), F.col("recall").desc(),
                                        F.col("precision").desc(), F.col("cut").asc())
    return swept.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")


def _curve_points(scored: DataFrame, by: list[str], label: str, score: str) -> DataFrame:
    """Per distinct score, descending: cumulative tp and fp at score >= it, its position
    among distinct scores, and the class totals."""
    counts = score_counts(scored, by, label, score).withColumn("one", F.lit(1))
    cum = ranks.cumulate(counts, by, score, ["pos", "neg", "one"], descending=True, rows_bound=scored.count())
    return cum.select(*by, score, "pos", "neg",
                      (F.col("pos_below") + F.col("pos")).alias("tp"),
                      (F.col("neg_below") + F.col("neg")).alias("fp"),
                      F.col("one_below").alias("idx"),
                      F.col("pos_total").alias("P"), F.col("neg_total").alias("N"),
                      F.col("one_total").alias("m"))


def roc_curve(scored: DataFrame, by: list[str], label: str = "label", score: str = "score") -> DataFrame:
    """ROC points from (0, 0) through each distinct score (descending), dropping points
    collinear with both neighbours; endpoints stay. No rows for a single class.

    Neighbours come from an equi-join on the distinct-score position, not a window
    over the whole curve.
    """
    pts = _curve_points(scored, by, label, score).where((F.col("P") > 0) & (F.col("N") > 0))
    start = pts.where(F.col("idx") == 0).select(
        *by, F.lit(float("inf")).alias(score), F.lit(0).cast("bigint").alias("tp"),
        F.lit(0).cast("bigint").alias("fp"), F.lit(-1).cast("bigint").alias("idx"), "P", "N", "m")
    seq = pts.select(*by, score, "tp", "fp", "idx", "P", "N", "m").unionByName(start)
    nxt = seq.select(*by, (F.col("idx") - 1).alias("idx"), F.col("tp").alias("tp_n"), F.col("fp").alias("fp_n"))
    prv = seq.select(*by, (F.col("idx") + 1).alias("idx"), F.col("tp").alias("tp_p"), F.col("fp").alias("fp_p"))
    j = seq.join(nxt, [*by, "idx"], "left").join(prv, [*by, "idx"], "left")
    cross = ((F.col("fp") - F.col("fp_p")) * (F.col("tp_n") - F.col("tp"))
             - (F.col("tp") - F.col("tp_p")) * (F.col("fp_n") - F.col("fp")))
    keep = F.col("tp_n").isNull() | F.col("tp_p").isNull() | (cross != 0)
    kept = j.where(keep).withColumn("one", F.lit(1))
    # step = kept points before this one, from the distributed prefix sum
    numbered = ranks.cumulate(kept, by, "idx", ["one"], rows_bound=scored.count())
    return numbered.select(
        *by, F.col("one_below").cast("int").alias("step"), F.col(score).alias("threshold"),
        (F.col("fp") / F.col("N").cast("double")).alias("fpr"), (F.col("tp") / F.col("P").cast("double")).alias("tpr"))


def pr_curve(scored: DataFrame, by: list[str], label: str = "label", score: str = "score") -> DataFrame:
    """Precision and recall at each distinct score, plus the end point (recall 0,
    precision 1, threshold null). No rows for a single class."""
    pts = _curve_points(scored, by, label, score).where((F.col("P") > 0) & (F.col("N") > 0))
    main = pts.select(*by, F.col(score).alias("threshold"),
                      (F.col("tp") / (F.col("tp") + F.col("fp")).cast("double")).alias("precision"),
                      (F.col("tp") / F.col("P").cast("double")).alias("recall"))
    end = pts.where(F.col("idx") == 0).select(*by, F.lit(None).cast("double").alias("threshold"),
                                              F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall"))
    return main.unionByName(end)


CALIBRATION_EDGES = [float(x) for x in np.linspace(0.0, 1.0, 11)[1:-1]]


def calibration_curve(scored: DataFrame, by: list[str], label: str = "label", score: str = "score",
                      edges: list[float] | None = None) -> DataFrame:
    """Mean score, positive share and rows per non-empty bin; a bin is the number of
    inner edges strictly below the score. No rows for a single class."""
    edges = CALIBRATION_EDGES if edges is None else edges
    grid = F.array(*[F.lit(e) for e in edges])
    b = F.size(F.filter(grid, lambda e: e < F.col(score)))
    classes = scored.groupBy(*by).agg(F.count_if(F.col(label) == 1).alias("_p"),
                                      F.count_if(F.col(label) != 1).alias("_n"))
    ok = classes.where((F.col("_p") > 0) & (F.col("_n") > 0)).select(*by)
    d = scored.join(F.broadcast(ok), by, "left_semi")
    return d.groupBy(*by, b.cast("int").alias("bin")).agg(
        F.avg(score).alias("mean_score"), F.avg((F.col(label) == 1).cast("double")).alias("positive_share"),
        F.count("*").alias("rows"))
