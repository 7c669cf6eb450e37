"""Model-input preparation: time split and transforms fitted on training rows only.

``fit`` runs a few small aggregates on the training split (percentiles, a
negative count, means and population spreads) and returns a ``FittedTransform``
whose ``transform`` is a pure projection with the fitted numbers as literals,
so applying it to test rows can never move a parameter. Order: winsorize
(clip ros and tat to the train 1st/99th percentiles), conditional log1p (cr and
tat, each only if its winsorized train column has no negative value), then
standardize all six inputs by train mean and population std (0 becomes 1).
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelrisk import spec
from panelrisk.functions import ratios
from panelrisk.operators import ranks


def model_frame(df: DataFrame, features: list[str] | None = None, label: str = spec.LABEL) -> DataFrame:
    """Add ``is_hnx`` (1 for HNX, else 0) and keep complete rows with a 0/1 label."""
    features = spec.FEATURES if features is None else features
    out = df.withColumn("is_hnx", (F.col("exchange") == F.lit("HNX")).cast("int"))
    out = out.withColumn("is_hnx", F.coalesce("is_hnx", F.lit(0)))
    cond = F.col(label).isin(0, 1)
    for f in features:
        cond = cond & F.col(f).isNotNull()
    return out.where(cond)


def time_split(df: DataFrame, train_cutoff: int = spec.TRAIN_CUTOFF, test_year: int = spec.TEST_YEAR,
               period: str = "year") -> DataFrame:
    """Tag rows ``train`` (period <= cutoff) and ``test`` (period == test year); a row in
    both (overlapping settings) appears twice, so the overlap stays visible."""
    tags = F.array_compact(F.array(
        F.when(F.col(period) <= train_cutoff, F.lit("train")),
        F.when(F.col(period) == test_year, F.lit("test"))))
    return df.withColumn("split", F.explode(tags))


@dataclass
class FittedTransform:
    """Fitted winsorize bounds, log plan and scaler, applied as a projection."""

    clip: dict[str, tuple[float, float]] = field(default_factory=dict)
    log: dict[str, bool] = field(default_factory=dict)
    negatives: dict[str, int] = field(default_factory=dict)
    mean: dict[str, float] = field(default_factory=dict)
    scale: dict[str, float] = field(default_factory=dict)
    features: list[str] = field(default_factory=lambda: list(spec.MODEL_FEATURES))

    def winsorized(self, df: DataFrame) -> DataFrame:
        return df.withColumns({c: ratios.clip(F.col(c), lo, hi) for c, (lo, hi) in self.clip.items()})

    def logged(self, df: DataFrame) -> DataFrame:
        return df.withColumns({c: F.log1p(F.col(c)) for c, on in self.log.items() if on})

    def unscaled(self, df: DataFrame) -> DataFrame:
        """Winsorized and logged inputs, not standardized."""
        return self.logged(self.winsorized(df))

    def scaled_columns(self) -> dict[str, object]:
        return {f"{c}_scaled": (F.col(c).cast("double") - F.lit(self.mean[c])) / F.lit(self.scale[c])
                for c in self.features}

    def transform(self, df: DataFrame) -> DataFrame:
        """Unscaled inputs plus ``<feature>_scaled`` columns."""
        return self.unscaled(df).withColumns(self.scaled_columns())

    def inputs(self, x: np.ndarray) -> np.ndarray:
        """The standardized inputs of raw feature rows, in the order of ``features``; a missing value counts as the mean."""
        out = np.array(x, float)
        for i, c in enumerate(self.features):
            if c in self.clip:
                out[:, i] = np.clip(out[:, i], *self.clip[c])
            if self.log.get(c):
                out[:, i] = np.log1p(out[:, i])
            out[:, i] = (out[:, i] - self.mean[c]) / self.scale[c]
        return np.nan_to_num(out)

    def restore(self, df: DataFrame) -> DataFrame:
        """Undo the log (expm1) where it was applied; winsorizing stays."""
        return df.withColumns({c: F.expm1(F.col(c)) for c, on in self.log.items() if on})

    def to_json(self) -> str:
        return json.dumps(asdict(self), sort_keys=True)

    @classmethod
    def from_json(cls, text: str) -> "FittedTransform":
        d = json.loads(text)
        d["clip"] = {k: tuple(v) for k, v in d.get("clip", {}).items()}
        return cls(**d)


def fit(train: DataFrame, winsor: list[str] | None = None, quantiles: tuple[float, float] = spec.WINSOR_QUANTILES,
        log_candidates: list[str] | None = None, features: list[str] | None = None) -> FittedTransform:
    """Fit the transforms on the training rows (three small aggregates)."""
    winsor = spec.WINSOR_FEATURES if winsor is None else winsor
    log_candidates = spec.LOG_CANDIDATES if log_candidates is None else log_candidates
    features = spec.MODEL_FEATURES if features is None else features
    ft = FittedTransform(features=list(features))
    if winsor:
        lf = train.select(*[F.col(c).cast("double").alias(c) for c in winsor]).unpivot(
            [], winsor, "feature", "value")
        q = ranks.quantiles(lf, ["feature"], "value", {"lo": quantiles[0], "hi": quantiles[1]}).collect()
        ft.clip = {r["feature"]: (float(r["lo"]), float(r["hi"])) for r in q}
    w = ft.winsorized(train)
    negs = w.agg(*[F.count_if(F.col(c) < 0).alias(c) for c in features]).first()
    ft.negatives = {c: int(negs[c]) for c in features}
    ft.log = {c: ft.negatives[c] == 0 for c in log_candidates}
    u = ft.logged(w)
    mom = u.agg(*[x for c in features for x in (F.avg(F.col(c).cast("double")).alias(f"m_{c}"),
                                                F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}"))]).first()
    ft.mean = {c: float(mom[f"m_{c}"]) for c in features}
    ft.scale = {c: (float(mom[f"s_{c}"]) if mom[f"s_{c}"] else 1.0) for c in features}
    ft.scale = {c: (s if s != 0 else 1.0) for c, s in ft.scale.items()}
    return ft


def fit_by_year(rows: DataFrame, years: list[int]) -> dict[int, FittedTransform]:
    """For each of the years, the transforms fitted on the rows of all years before it.

    Every row counts for each later year, so two grouped jobs fit all years together.
    """
    later = F.explode(F.filter(F.array(*map(F.lit, years)), lambda y: y > F.col("year"))).alias("before")
    known = rows.select(later, *[F.col(c).cast("double").alias(c) for c in spec.MODEL_FEATURES])
    long = known.unpivot(["before"], spec.WINSOR_FEATURES, "feature", "value")
    found = {y: FittedTransform() for y in years}
    for r in ranks.quantiles(long, ["before", "feature"], "value", dict(zip(("lo", "hi"), spec.WINSOR_QUANTILES, strict=True))).collect():
        found[r["before"]].clip[r["feature"]] = (float(r["lo"]), float(r["hi"]))
    clipped = winsorized_by_year(known, found, "before")
    moments = []
    for c in spec.MODEL_FEATURES:
        moments += [F.count_if(F.col(c) < 0).alias(f"n_{c}"), F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
        if c in spec.LOG_CANDIDATES:
            moments += [F.avg(F.log1p(c)).alias(f"lm_{c}"), F.stddev_pop(F.log1p(c)).alias(f"ls_{c}")]
    for r in clipped.groupBy("before").agg(*moments).collect():
        ft = found[r["before"]]
        ft.negatives = {c: int(r[f"n_{c}"]) for c in ft.features}
        ft.log = {c: ft.negatives[c] == 0 for c in spec.LOG_CANDIDATES}
        prefix = {c: "l" if ft.log.get(c) else "" for c in ft.features}
        ft.mean = {c: float(r[f"{prefix[c]}m_{c}"]) for c in ft.features}
        ft.scale = {c: float(r[f"{prefix[c]}s_{c}"]) or 1.0 for c in ft.features}
    return found


def winsorized_by_year(rows: DataFrame, fitted: dict[int, FittedTransform], year: str = "year") -> DataFrame:
    """Clip each row to the bounds fitted for its year."""
    def bound(feature: str, side: int):
        return F.create_map(*[F.lit(x) for y, ft in fitted.items() for x in (y, ft.clip[feature][side])])[F.col(year)]

    features = set.intersection(*(set(ft.clip) for ft in fitted.values())) if fitted else set()
    return rows.withColumns({c: F.when(F.col(c).isNotNull(), F.least(F.greatest(F.col(c), bound(c, 0)), bound(c, 1))) for c in features})
