"""Correlation, collinearity and two-sample tests over feature tables.

Multi-feature operators unpivot to ``(feature, value)`` once and aggregate per
feature, instead of running one job per feature. Rank-based statistics use the
exact distributed ranks of ``operators.ranks``.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelrisk import spec
from panelrisk.functions import stats as sf
from panelrisk.functions import text
from panelrisk.operators import ranks


def complete_cohort(df: DataFrame, features: list[str] | None = None, label: str = spec.LABEL) -> DataFrame:
    """Rows with every feature present and a 0/1 label."""
    features = spec.FEATURES if features is None else features
    cond = F.col(label).isin(0, 1)
    for f in features:
        cond = cond & F.col(f).isNotNull()
    return df.where(cond)


def exchange_cohort(df: DataFrame, exchanges: list[str] | None = None) -> DataFrame:
    """Rows on the listed exchanges after normalising the exchange text."""
    exchanges = spec.EXCHANGES if exchanges is None else exchanges
    return df.withColumn("exchange", text.normalize_exchange(F.col("exchange"))).where(
        F.col("exchange").isin(*exchanges))


def long_features(df: DataFrame, ids: list[str], features: list[str]) -> DataFrame:
    """Unpivot feature columns to ``(ids..., feature, value)``, nulls dropped."""
    return (df.select(*ids, *[F.col(f).cast("double").alias(f) for f in features])
            .unpivot(ids, features, "feature", "value").where(F.col("value").isNotNull()))


def pearson(df: DataFrame, features: list[str] | None = None, out: str = "r") -> DataFrame:
    """Pearson r of every ordered pair (diagonal included) in one aggregate; null if constant."""
    features = spec.FEATURES if features is None else features
    aggs = []
    for a in features:
        aggs.append(F.stddev_samp(a).alias(f"sd_{a}"))
        for b in features:
            aggs.append(F.covar_samp(a, b).alias(f"cov_{a}_{b}"))
    row = df.agg(*aggs)
    pairs = F.array(*[
        F.struct(F.lit(a).alias("feature_a"), F.lit(b).alias("feature_b"),
                 F.try_divide(F.col(f"cov_{a}_{b}"),
                              F.when((F.col(f"sd_{a}") * F.col(f"sd_{b}")) != 0,
                                     F.col(f"sd_{a}") * F.col(f"sd_{b}"))).alias(out))
        for a in features for b in features])
    return row.select(F.explode(pairs).alias("p")).select("p.*")


def rank_columns(df: DataFrame, key: list[str], features: list[str]) -> DataFrame:
    """Replace each feature by its average rank over all rows (ties share the mean)."""
    lf = long_features(df, key, features)
    rk = ranks.average_ranks(lf, ["feature"], "value").select("feature", "value", "rank")
    joined = lf.join(rk, ["feature", "value"])
    return joined.groupBy(*key).pivot("feature", features).agg(F.first("rank"))


def spearman(df: DataFrame, key: list[str], features: list[str] | None = None) -> DataFrame:
    """Spearman rho of every ordered pair: Pearson r of average ranks."""
    features = spec.FEATURES if features is None else features
    return pearson(rank_columns(df, key, features), features, out="rho")


_VIF_SCHEMA = T.StructType([T.StructField("feature", T.StringType()),
                            T.StructField("vif", T.DoubleType()),
                            T.StructField("high", T.BooleanType())])


def vif(df: DataFrame, features: list[str] | None = None, limit: float = 5.0) -> DataFrame:
    """Variance inflation factors without an intercept: G[i,i] * inv(G)[i,i] with G = X'X.

    The Gram matrix is one aggregate (k^2 sums); the k-by-k inverse runs in a
    task over that single row. A singular G gives infinity for every feature.
    """
    features = spec.FEATURES if features is None else features
    gram = df.agg(*[F.sum(F.col(a).cast("double") * F.col(b).cast("double")).alias(f"g_{i}_{j}")
                    for i, a in enumerate(features) for j, b in enumerate(features)])
    k = len(features)

    def invert(batches):
        for pdf in batches:
            for _, row in pdf.iterrows():
                g = np.array([[float(row[f"g_{i}_{j}"]) for j in range(k)] for i in range(k)])
                try:
                    if np.linalg.matrix_rank(g) < k:
                        raise np.linalg.LinAlgError
                    inv = np.linalg.inv(g)
                    vals = [float(g[i, i] * inv[i, i]) for i in range(k)]
                except np.linalg.LinAlgError:
                    vals = [float("inf")] * k
                yield pd.DataFrame({"feature": features, "vif": vals,
                                    "high": [v > limit for v in vals]})

    return gram.mapInPandas(invert, _VIF_SCHEMA)


def collinearity(pearson_df: DataFrame, vif_df: DataFrame, features: list[str] | None = None,
                 high: float = 0.7, medium: float = 0.5, vif_limit: float = 5.0) -> DataFrame:
    """Unordered pairs by absolute r with a level, and one keep-all verdict on every row."""
    features = spec.FEATURES if features is None else features
    order = {f: i for i, f in enumerate(features)}
    pos_a = F.element_at(F.create_map(*[x for f, i in order.items() for x in (F.lit(f), F.lit(i))]),
                         F.col("feature_a"))
    pos_b = F.element_at(F.create_map(*[x for f, i in order.items() for x in (F.lit(f), F.lit(i))]),
                         F.col("feature_b"))
    pairs = pearson_df.where(pos_a < pos_b).select(
        "feature_a", "feature_b", F.abs("r").alias("abs_r"))
    pairs = pairs.withColumn("level", F.when(F.col("abs_r") >= high, "high")
                             .when(F.col("abs_r") >= medium, "medium").otherwise("low"))
    any_high = pairs.agg(F.bool_or(F.col("level") == "high").alias("any_high"))
    any_vif = vif_df.agg(F.bool_or(F.col("vif") > vif_limit).alias("any_vif"))
    verdict = any_high.join(any_vif, how="inner").select(
        (~F.coalesce("any_high", F.lit(False)) & ~F.coalesce("any_vif", F.lit(False))).alias("keep_all"))
    return pairs.join(F.broadcast(verdict), how="inner").select(
        "feature_a", "feature_b", "abs_r", "level", "keep_all")


@F.pandas_udf(T.DoubleType())
def _exact_p(u: pd.Series, n1: pd.Series, n2: pd.Series, use: pd.Series) -> pd.Series:
    # Spark evaluates the UDF on every row, so the flag decides where the work is done
    return pd.Series([sf.mann_whitney_exact_p(float(a), int(b), int(c)) if ok else float("nan")
                      for a, b, c, ok in zip(u, n1, n2, use)])


def mann_whitney(df: DataFrame, group: str, first, second, features: list[str] | None = None,
                 exact_max: int = 8) -> DataFrame:
    """Two-sided Mann-Whitney U per feature, ``first`` group as the first sample.

    Ranks are exact average ranks over both samples. U1 = R1 - n1(n1+1)/2; the
    normal approximation is tie-corrected with continuity 0.5 and
    p = min(1, erfc(z / sqrt 2)); with no ties and a sample of at most
    ``exact_max`` values, p is exact. Output per feature: n1, n2, u, z, p,
    effect = 2 U1 / (n1 n2) - 1.
    """
    features = spec.FEATURES if features is None else features
    d = df.where(F.col(group).isin(first, second)).withColumn("_first", F.col(group) == F.lit(first))
    lf = long_features(d, ["_first"], features)
    rk = ranks.average_ranks(lf, ["feature"], "value", extra={"cnt1": F.count_if("_first")})
    agg = rk.groupBy("feature").agg(
        F.sum(F.col("cnt1") * F.col("rank")).alias("r1"),
        F.sum("cnt1").alias("n1"),
        F.sum("cnt").alias("n"),
        F.sum(F.pow(F.col("cnt").cast("double"), 3) - F.col("cnt").cast("double")).alias("ties"),
        F.max("cnt").alias("max_tie"),
    )
    n1 = F.col("n1").cast("double")
    n = F.col("n").cast("double")
    n2 = n - n1
    u1 = F.col("r1") - n1 * (n1 + 1) / 2
    var = n1 * n2 / 12 * ((n + 1) - F.col("ties") / (n * (n - 1)))
    out = agg.select(
        "feature", F.col("n1").cast("bigint").alias("n1"), (F.col("n") - F.col("n1")).cast("bigint").alias("n2"),
        u1.alias("u"), F.col("max_tie"),
        F.try_divide(F.abs(u1 - n1 * n2 / 2) - 0.5, F.when(var > 0, F.sqrt(var))).alias("z"),
    )
    approx_p = F.least(F.lit(1.0), sf.erfc(F.col("z") / F.lit(float(np.sqrt(2.0)))))
    use_exact = (F.col("max_tie") <= 1) & (F.least("n1", "n2") <= exact_max) & (F.least("n1", "n2") > 0)
    out = out.withColumn("_use_exact", F.coalesce(use_exact, F.lit(False)))
    out = out.withColumn("p", F.when(F.col("_use_exact"),
                                     _exact_p(F.col("u"), F.col("n1"), F.col("n2"), F.col("_use_exact")))
                         .otherwise(approx_p)).drop("_use_exact")
    return out.withColumn("effect", F.try_divide(2 * F.col("u"), (F.col("n1") * F.col("n2")).cast("double"))
                          - 1).drop("max_tie")


def group_moments(df: DataFrame, group: str, features: list[str] | None = None) -> DataFrame:
    """Per feature and group value: mean, sample std and linear median."""
    features = spec.FEATURES if features is None else features
    lf = long_features(df, [group], features)
    mom = lf.groupBy("feature", group).agg(F.avg("value").alias("mean"), F.stddev_samp("value").alias("sd"))
    med = ranks.quantiles(lf, ["feature", group], "value", {"median": 0.5}).drop("n")
    return mom.join(med, ["feature", group], "left")


def require_groups(df: DataFrame, group: str, first, second) -> None:
    """Raise when either sample is empty."""
    got = {r[0] for r in df.where(F.col(group).isin(first, second)).select(group).distinct().collect()}
    missing = [g for g in (first, second) if g not in got]
    if missing:
        raise ValueError(f"empty sample for {group} = {missing}")


def rank_by(df: DataFrame, order_cols, name: str = "rank") -> DataFrame:
    """Dense 1-based position over a small result table (one row per feature)."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order_cols)).cast("int"))
