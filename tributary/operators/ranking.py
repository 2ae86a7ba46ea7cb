"""Ranking of the nodes of a weighted graph by the attention they get."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.streaming.workspace import checkpointed

#: Steps between two checkpoints, which also test whether the scores still change.
STEPS = 5


def attention_scores(nodes: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 1e-4) -> DataFrame:
    """``(node, score)``: PageRank of ``nodes(node)`` over ``links(source, target, weight)``; the scores sum to 1.

    A node passes on its score in proportion to the weights of its links; one
    without links passes it to all nodes alike. What all nodes get alike only
    scales the scores, so it is left out of the steps and made up for at the
    end. Steps go on until no score changes by more than ``tolerance`` of
    itself. Both ends of every link must be in ``nodes``, each node once; no nodes give no rows.
    """
    totals = links.groupBy("source").agg(F.sum("weight").alias("total"))
    shares = links.join(totals, "source").select("source", "target", (F.col("weight") / F.col("total")).alias("share"))
    # A link of no weight from each node to itself keeps nodes that nobody links to.
    shares = checkpointed(shares.unionByName(nodes.select(F.col("node").alias("source"), F.col("node").alias("target"), F.lit(0.0).alias("share"))))
    scores = checkpointed(nodes.select("node", F.lit(1.0).alias("score")))
    change = 1.0
    while change > tolerance:
        after = scores
        for _ in range(STEPS):
            passed = shares.join(after.withColumnRenamed("node", "source"), "source")
            after = passed.groupBy(F.col("target").alias("node")).agg((1 + damping * F.sum(F.col("share") * F.col("score"))).alias("score"))
        after = checkpointed(after)
        before = scores.withColumnRenamed("score", "before")
        change = after.join(before, "node").agg(F.max(F.abs(F.col("score") / F.col("before") - 1))).first()[0] or 0.0
        scores = after
    total = scores.agg(F.sum("score")).first()[0]
    return scores.withColumn("score", F.col("score") / F.lit(total))
