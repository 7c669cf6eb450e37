"""Forecasts, backtest and bundle checks on the smallest tables and on small made-up rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelrisk import spec
from panelrisk.operators import prep
from panelrisk.plans import bundle, featured


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def panel(spark):
    # made-up firm-years: a low return tends to stay low
    pick = random.Random(2)
    rows = [(f"T{i:03d}", y, "HNX" if i % 3 else "HOSE", False, *(pick.uniform(0.1, 2) for _ in range(4)), ros := pick.gauss(0.05, 0.05),
             int(ros + pick.gauss(0, 0.03) < 0.05)) for i in range(60) for y in range(2015, 2021)]
    return spark.createDataFrame(rows, "ticker string, year int, exchange string, is_finance boolean, cr double, ds double, tat double, size double, "
                                       "ros double, target int").withColumn("ros_next", F.lit(0.0)).cache()


def test_preparation_by_year_equals_one_fit_per_year(panel):
    frame = prep.model_frame(panel)
    for year, got in prep.fit_by_year(frame, [2016, 2019]).items():
        alone = prep.fit(frame.where(F.col("year") < year))
        assert got.log == alone.log and got.negatives == alone.negatives
        for name in ("mean", "scale"):
            assert getattr(got, name) == pytest.approx(getattr(alone, name))
        assert {c: pytest.approx(b) for c, b in got.clip.items()} == alone.clip


def test_bundle_refuses_repeated_firm_years_and_unlabelled_input(panel):
    with pytest.raises(ValueError, match="repeated ticker-years: T000 2015"):
        bundle.build_bundle(panel.unionByName(panel.where("ticker = 'T000' AND year = 2015")), 2018, 2019)
    with pytest.raises(ValueError, match="no target"):
        bundle.build_bundle(panel.drop("target"), 2018, 2019)
    current = bundle.build_bundle(panel.drop("target"), 2018, 2019, label_by_current=True).data
    wanted = panel.where("year <= 2019 AND ros < 0.05").count()
    assert current.where("target = 1").count() == wanted


def test_each_split_year_can_be_set_alone(panel):
    with pytest.raises(ValueError, match=f"empty test split .*{spec.TEST_YEAR}"):
        bundle.build_bundle(panel, train_cutoff=2018)
    sizes = bundle.build_bundle(panel, test_year=2020).manifest["sizes"]
    assert sizes == {"train": 360, "test": 60}
