"""Toxicity on made-up texts and on held-out labels."""

import random

import numpy as np
from pyspark.sql import functions as F

from panelrisk.llm import toxicity
from panelrisk.llm.store import read


def test_features_join_words_and_skip_one():
    three = set(toxicity.features("One two, three!"))
    assert len(three) == 6 and set(toxicity.features("two")) < three
    assert set(toxicity.features("ONE x three")) & three >= set(toxicity.features("one")) and toxicity.features("").size == 0


def test_weights_are_sparse_and_find_the_words_that_matter():
    # invented words stand for insults
    pick = random.Random(4)
    words = [f"w{i}" for i in range(300)]
    labels = np.array([i % 5 == 0 for i in range(1500)], float)
    rows = [toxicity.features(" ".join([*pick.choices(words, k=40), pick.choice(["grumbold", "snarfle"]) if bad else "kind"])) for bad in labels]
    model = toxicity.fit(rows, labels)
    score = lambda text: toxicity.probability(model.base + model.dense()[toxicity.features(text)].sum())
    assert len(model.slots) < 60 and score("w1 w2 snarfle w3") > 0.5 > score("w1 w2 w3") and score("") < 0.5
    assert toxicity.fit([], np.array([])).base == 0 and toxicity.fit(rows, np.zeros(1500)).slots.size == 0


def test_every_row_has_a_score(spark):
    rows = [(1, None), (2, ""), (2, ""), (None, "a b"), (4, "word " * 60_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("score", F.lit("clash"))
    got = toxicity.score_toxicity(docs, toxicity.SparseModel(base=-1.0)).collect()
    assert len(got) == 5 and all(0 < r.score < 0.5 for r in got)
    assert toxicity.score_toxicity(docs.limit(0), toxicity.SparseModel()).count() == 0


def test_held_out_labels_are_ranked(spark, data_root):
    folder = f"{data_root}/sf0.1"
    scored = toxicity.toxicity_scores(spark, folder).join(read(spark, folder, "labels"), "doc_id").filter("held_out").select("score", "toxic").toPandas()
    bad, good = (scored.score[scored.toxic == label].to_numpy() for label in (1, 0))
    assert (bad[:, None] > good[None]).mean() > 0.95
    assert (bad >= 0.5).mean() > 0.7 and (good >= 0.5).mean() < 0.01
