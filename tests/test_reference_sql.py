"""Every job with reference SQL returns what the SQL returns (DuckDB over the same tables)."""

import importlib

import pytest

from panelrisk.plans.sql import available, reference_sql
from comparison import compare, duckdb_frame

MODULES = ["panelrisk.plans.statements", "panelrisk.plans.featured", "panelrisk.plans.studies",
           "panelrisk.plans.bundle", "panelrisk.plans.evaluation", "panelrisk.plans.histories"]
TABLES = ["sheet_cells", "export_files", "finance_tickers"]


def job(name):
    for m in MODULES:
        mod = importlib.import_module(m)
        if hasattr(mod, name):
            return getattr(mod, name)
    raise LookupError(name)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", available())
def test_job_matches_reference_sql(spark, data_root, folder, name):
    path = f"{data_root}/{folder}"
    got = job(name)(spark, path)
    ref = duckdb_frame(reference_sql(name), path, TABLES)
    assert compare(got, ref) == []
