"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelrisk.llm.store import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` for every end of a link (columns ``a`` and ``b``, long).

    Each round every node moves to its smallest neighbour and the links are drawn anew
    between the places reached. Only nodes smaller than all their neighbours, or chosen by
    one, keep links, so with hashed ids the linked nodes shrink by a steady share; ids
    that ascend along a path would take a round each.
    """
    edges = stored(links.select("a", "b").union(links.select("b", "a")).filter("a <> b").distinct(), "links")
    labels = None
    while labels is None or not edges.isEmpty():
        parents = stored(edges.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("parent")), "parents")
        if labels is None:
            labels = parents.select(F.col("a").alias("node"), F.col("parent").alias("component"))
        else:
            moved = labels.join(parents, F.col("component") == F.col("a"), "left")
            labels = stored(moved.select("node", F.coalesce("parent", "component").alias("component")), "components")
        ends = parents.select(F.col("a").alias("b"), F.col("parent").alias("end"))
        edges = stored(edges.join(parents, "a").join(ends, "b").filter("parent <> end")
                       .select(F.col("parent").alias("a"), F.col("end").alias("b")).distinct(), "links")
    return labels
