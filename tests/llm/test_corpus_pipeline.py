"""All stages of the pipeline on small made-up documents."""

import random

import corpus_pipeline

NAMES = ["row_key", "lost_chunks", "n_removed", "kept", "n_words", "lines_left", "segment", "tree"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{n} string" for n in NAMES)


def prose(n, seed):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefghij", k=6)) for _ in range(n))


def test_columns_with_the_stages_names_stay_as_they_are(spark, tmp_path):
    rows = [(i, f"{prose(120, i)}.", "en", None, 5, *(f"{n} {i}" for n in NAMES)) for i in range(12)]
    rows += [(20, rows[3][1], "en", None, 5, *["copy"] * len(NAMES)), (21, None, None, None, None, *[None] * len(NAMES))]
    spark.createDataFrame([(1, prose(30, 900))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame(rows, SCHEMA)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == [f.split()[0] for f in SCHEMA.split(", ")]
        docs = docs.checkpoint()
    left = {r.doc_id: r for r in docs.collect()}
    assert sorted(left) == list(range(12))
    assert all(left[i][n] == f"{n} {i}" for i in left for n in NAMES)


def test_pipeline_on_documents_and_on_none(spark, tmp_path):
    for name, rows in (("some", [(i, f"{prose(120, i)}.", "en", None, 5, *NAMES) for i in range(5)]), ("none", [])):
        folder = f"{tmp_path}/{name}"
        spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
        spark.createDataFrame([], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
        assert {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()} == {r[0] for r in rows}
