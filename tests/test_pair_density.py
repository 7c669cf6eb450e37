"""Pair densities against a direct NumPy 2-D histogram of the same cohort."""

import numpy as np

from panelrisk import spec
from panelrisk.operators import stats
from panelrisk.plans import stages, studies


def test_pair_density_matches_histogram2d(spark, data_root):
    folder = f"{data_root}/sf0.001"
    got = {(r.feature_a, r.feature_b, r.target, r.bin_a, r.bin_b): r["count"]
           for r in studies.pair_density(spark, folder).collect()}
    pdf = stats.complete_cohort(stages.supervised(spark, folder)).toPandas()
    feats = list(spec.FEATURES)
    want = {}
    for i, a in enumerate(feats):
        for b in feats[i + 1:]:
            edges = []
            for f in (a, b):
                lo, hi = float(pdf[f].min()), float(pdf[f].max())
                if lo == hi:
                    lo, hi = lo - 0.5, hi + 0.5
                edges.append(np.linspace(lo, hi, 21))
            for t in (0, 1):
                part = pdf[pdf[spec.LABEL] == t]
                h, _, _ = np.histogram2d(part[a].to_numpy(float), part[b].to_numpy(float), bins=edges)
                for (ia, ib), n in np.ndenumerate(h):
                    if n:
                        want[(a, b, t, ia + 1, ib + 1)] = int(n)
    assert got == want
