"""Quantiles over several range buckets, exact small tails and stage keys."""

import math
import os
import shutil

from pyspark.sql import functions as F

from panelrisk.functions.stats import mann_whitney_exact_p
from panelrisk.operators import ranks
from panelrisk.sources import tables


def test_null_group_is_kept_in_several_buckets(spark):
    df = spark.range(200).select(F.when(F.col("id") % 2 == 0, "a").alias("g"), F.col("id").cast("double").alias("v"))
    one, many = (sorted(map(str, ranks.quantiles(df, ["g"], "v", {"q": 0.25}, buckets=b).collect())) for b in (1, 5))
    assert one == many
    assert len(one) == 2


def test_exact_p_at_the_extreme():
    assert math.isclose(mann_whitney_exact_p(8000, 8, 1000), 2 / math.comb(1008, 8), rel_tol=1e-12)
    assert math.isclose(mann_whitney_exact_p(12, 3, 4), 2 / 35)
    assert mann_whitney_exact_p(6, 3, 4) == 1.0


def test_fingerprint_sees_new_files_behind_a_uri(spark, tmp_path):
    folder = f"file://{tmp_path}"
    spark.range(3).write.parquet(f"{folder}/export_files.parquet")
    before = tables.input_fingerprint(spark, folder, ["export_files"])
    assert before == tables.input_fingerprint(spark, folder, ["export_files"])
    part = next(f for f in os.listdir(tmp_path / "export_files.parquet") if f.endswith(".parquet"))
    shutil.copy(tmp_path / "export_files.parquet" / part, tmp_path / "export_files.parquet" / "more.parquet")
    assert before != tables.input_fingerprint(spark, folder, ["export_files"])
