"""Exchange comparison against a direct pandas computation of the Mann-Whitney test."""

import math

import numpy as np
import pandas as pd
import pytest

from panelrisk import spec
from panelrisk.operators import stats
from panelrisk.plans import stages, studies


def brute_force(pdf, feature):
    a = pdf.loc[pdf.exchange == "HNX", feature].to_numpy(float)
    b = pdf.loc[pdf.exchange == "HOSE", feature].to_numpy(float)
    both = np.concatenate([a, b])
    r = pd.Series(both).rank(method="average").to_numpy()
    n1, n2 = len(a), len(b)
    n = n1 + n2
    u = r[:n1].sum() - n1 * (n1 + 1) / 2
    _, counts = np.unique(both, return_counts=True)
    ties = float(((counts ** 3) - counts).sum())
    sigma = math.sqrt(n1 * n2 / 12.0 * ((n + 1) - ties / (n * (n - 1))))
    z = (abs(u - n1 * n2 / 2.0) - 0.5) / sigma
    p = min(1.0, math.erfc(z / math.sqrt(2)))
    return {"n_hnx": n1, "n_hose": n2, "mean_hnx": a.mean(), "mean_hose": b.mean(),
            "sd_hnx": a.std(ddof=1), "sd_hose": b.std(ddof=1), "median_hnx": float(np.median(a)),
            "median_hose": float(np.median(b)), "u": u, "z": z, "p": p,
            "effect": 2 * u / (n1 * n2) - 1, "significant": p < 0.05}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_compare_by_exchange_matches_direct_computation(spark, data_root, name):
    folder = f"{data_root}/{name}"
    got = {r.feature: r.asDict() for r in studies.compare_by_exchange(spark, folder).collect()}
    cohort = stats.exchange_cohort(stats.complete_cohort(stages.supervised(spark, folder)))
    pdf = cohort.select("exchange", *spec.FEATURES).toPandas()
    assert set(got) == set(spec.FEATURES)
    for f in spec.FEATURES:
        want = brute_force(pdf, f)
        for k, v in want.items():
            assert got[f][k] == pytest.approx(v, rel=1e-9, abs=1e-12), (f, k)
