"""Bootstrap intervals against plain resampling of made-up scores."""

import numpy as np
import pytest
from panelrisk.plans import evaluation, training

SCORED = "model string, ticker string, year int, label int, score double, cut double"


def made_up(n, positives=0.3):
    """Scores of two models on the same rows, rounded so that many tie; made up for the test."""
    pick = np.random.default_rng(4)
    label = (pick.random(n) < positives).astype(int)
    return label, {"good": np.round(label * 0.3 + pick.random(n) * 0.7, 2), "rule": np.round(label * 0.1 + pick.random(n) * 0.9, 1)}


def table(spark, label, scores):
    return spark.createDataFrame([(m, f"T{i}", 2020, int(label[i]), float(s[i]), 0.5) for m, s in scores.items() for i in range(len(label))], SCORED)


def measured(label, score):
    pos, neg = score[label == 1], score[label == 0]
    tp, fp = (pos >= 0.5).sum(), (neg >= 0.5).sum()
    return (np.sign(pos[:, None] - neg).mean() + 1) / 2, 5 * tp / (5 * tp + 4 * (len(pos) - tp) + fp)


def test_saved_models_next_to_the_rule_baseline(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = {(r.model, r.metric): r for r in training.model_lead_intervals(spark, folder, ["logistic"]).collect()}
    rule = evaluation.altman_metrics(spark, folder).first()
    assert {m for m, _ in rows} == {"altman_z_score", "logistic_regression"}
    for metric in {m for _, m in rows}:
        assert rows["altman_z_score", metric].value == pytest.approx(rule[metric])
    assert all(r.low <= r.high and r.lead_low <= r.lead_high for r in rows.values())
