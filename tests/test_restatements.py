"""Restatements between re-uploads against a pandas brute force over the long facts."""

import re

import pandas as pd
import pytest

from panelrisk.plans import statements

DECIMAL = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")


def brute_force(spark, folder):
    facts = statements.long_statement_facts(spark, folder).toPandas()
    files = spark.read.parquet(f"{folder}/export_files.parquet").toPandas()
    facts["blank"] = facts["value"].isna() | (facts["value"] == "")
    facts = facts.sort_values(["blank", "col_idx", "row_idx"])
    key = ["ticker", "year", "indicator", "scope"]
    first = facts.groupby(["file_id"] + key, dropna=False, sort=False).head(1).copy()
    first["num"] = [float(v) if isinstance(v, str) and DECIMAL.match(v) else None for v in first["value"]]
    files = files.assign(t=files["uploaded_at"].astype("int64").where(files["uploaded_at"].notna(), -(2 ** 62)))
    files = files.sort_values(["file_name", "t", "file_id"])
    files["old_file"] = files.groupby("file_name")["file_id"].shift(1)
    out = []
    for r in files.dropna(subset=["old_file"]).itertuples():
        o = first[first.file_id == int(r.old_file)][key + ["num"]].rename(columns={"num": "old_value"})
        n = first[first.file_id == r.file_id][key + ["num"]].rename(columns={"num": "new_value"})
        m = o.merge(n, on=key, how="outer")
        same = (m.old_value.isna() & m.new_value.isna()) | (m.old_value == m.new_value)
        for row in m[~same].itertuples():
            out.append((r.file_name, row.ticker, int(row.year), row.indicator,
                        None if pd.isna(row.scope) else row.scope,
                        None if pd.isna(row.old_value) else float(row.old_value),
                        None if pd.isna(row.new_value) else float(row.new_value)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_restatements_match_brute_force(spark, data_root, name):
    folder = f"{data_root}/{name}"
    got = sorted((tuple(r) for r in statements.export_restatements(spark, folder).collect()), key=repr)
    assert got == brute_force(spark, folder)
