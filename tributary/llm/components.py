"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.storage import stored


def _to_smallest(edges: DataFrame) -> DataFrame:
    """For every node ``a``, its neighbours ``b`` with the smallest of both, ``low``."""
    lows = edges.groupBy("a").agg(F.min("b").alias("low"))
    return edges.join(lows, "a").withColumn("low", F.least("a", "low"))


def _state(edges: DataFrame) -> tuple:
    """A number of edges and a checksum that tell whether a pass changed any."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; a component's id is its smallest node.

    Links may repeat and run either way; links with a null end and links of a
    node to itself are ignored. Each pass first ties every node's larger
    neighbours to its smallest neighbour, then does the same for the smaller
    ones, until nothing changes: the trees are then stars. Passes grow with
    the logarithm of the longest chain, and no node's neighbours are ever
    gathered in one place, so hubs are split like any skewed join key.
    """
    edges = stored(
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct(),
        "links",
    )
    before = _state(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        small = _to_smallest(large)
        edges = stored(
            small.select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(small.select("a", "low"))
            .where("a > b")
            .distinct(),
            "links",
        )
        before, last = _state(edges), before
        if before == last:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct()
    )
