"""Iterative graph algorithms as Spark jobs: PageRank over finishing orders and
connected components over shared memberships.

Both iterate with a driver-side loop that only ever collects one number per round (the
change since the previous round); every round's table is checkpointed into the shared
checkpoint folder so the lineage stays one round long and a lost executor costs one
round, not the whole run.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.sources.workspace import written


def _scalar(df: DataFrame) -> float:
    value = df.collect()[0][0]
    return float(value) if value is not None else 0.0


def pagerank_over_orders(placed: DataFrame, group: str, node: str, order: str,
                         damping: float = 0.85, tolerance: float = 1e-10) -> DataFrame:
    """PageRank where, in every group, each node links to every node placed ahead of it.

    ``placed`` has one row per (group, node) with a numeric ``order`` (smaller is ahead).
    Edge weights add up over groups.  The flow into a node in one group is the sum, over
    nodes placed strictly behind it, of their score divided by their total out-weight: a
    running sum over the group's order, so no pair of nodes is ever materialised.  Nodes
    with no out-edge spread their score evenly.  Iterates until the sum of absolute
    changes is below ``tolerance``.  Every round shrinks that sum by ``damping`` at least, so
    the rounds it can take are known; needing more is an error.  Returns (node, score).

    The entries are hash-partitioned by group once and checkpointed, so each round's
    window reuses that layout.  Each round's scores are checkpointed to the shared folder:
    a round reads the previous scores twice, so an uncut lineage would double per round.
    """
    ahead = F.rank().over(Window.partitionBy(group).orderBy(order)) - 1
    entries = (placed.select(group, node, order, ahead.alias("ahead"))
               .repartition(group).checkpoint(eager=True))
    out_weight = entries.groupBy(node).agg(F.sum("ahead").alias("out_w"))
    n = out_weight.count()
    if n == 0:
        return out_weight.select(node, F.lit(0.0).alias("score"))
    scores = out_weight.select(node, "out_w", F.lit(1.0 / n).alias("score")).checkpoint(eager=True)
    behind = (Window.partitionBy(group).orderBy(F.desc(order))
              .rangeBetween(Window.unboundedPreceding, -1))
    dangling = _scalar(scores.where(F.col("out_w") == 0).agg(F.sum("score")))
    for _ in range(math.ceil(math.log(tolerance / 2) / math.log(damping)) + 2):
        share = scores.select(node, F.when(F.col("out_w") > 0, F.col("score") / F.col("out_w"))
                              .otherwise(F.lit(0.0)).alias("share"))
        inflow = (entries.join(share, node)
                  .withColumn("flow", F.coalesce(F.sum("share").over(behind), F.lit(0.0)))
                  .groupBy(node).agg(F.sum("flow").alias("inflow")))
        base = (1.0 - damping) / n + damping * dangling / n
        step = (scores.join(inflow, node, "left")
                .select(node, "out_w", (F.lit(base) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0)))
                        .alias("score"), F.col("score").alias("previous"))
                .persist())
        # Cached first, so writing the checkpoint reads the round's result instead of
        # computing it a second time.
        new = step.checkpoint(eager=True)
        step.unpersist()
        stats = new.agg(F.sum(F.abs(F.col("score") - F.col("previous"))),
                        F.sum(F.when(F.col("out_w") == 0, F.col("score")))).collect()[0]
        scores = new.drop("previous")
        dangling = float(stats[1] or 0.0)
        if float(stats[0]) < tolerance:
            return scores.select(node, "score")
    raise ArithmeticError(f"scores still change by {stats[0]}; the tolerance is too small for this many nodes")


def linked_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Label every node named in ``links`` with the smallest node it can reach.

    Each round first attaches every node's larger neighbours to its smallest one, then
    every node's smaller neighbours to the smallest of them, until every component is a
    star around its smallest node; links that come as such stars need no round.  The number of links
    never grows, and rounds grow with the logarithm of the longest chain.  Links with a
    NULL end are ignored.  Returns (node, component).
    """
    edges = written(links.select(F.greatest(left, right).alias("high"), F.least(left, right).alias("low"))
                    .where((F.col(left) != F.col(right))).distinct(), "links")
    while not _only_stars(edges):
        near = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).unionByName(
            edges.select(F.col("low").alias("node"), F.col("high").alias("other")))
        # Smallest neighbours are stored before they are joined back: the join can then split
        # the rows of a node that a large part of all links share.
        nearest = written(near.groupBy("node").agg(F.min("other").alias("least")), "links")
        raised = (near.where("other > node").join(nearest, "node")
                  .select(F.col("other").alias("high"), F.least("node", "least").alias("low")).distinct())
        raised = written(raised, "links")
        floor = written(raised.groupBy("high").agg(F.min("low").alias("least")), "links")
        lowered = (raised.join(floor, "high")
                   .select(F.explode(F.array(F.struct("high", F.col("least").alias("low")),
                                             F.struct(F.col("low").alias("high"), F.col("least").alias("low"))))
                           .alias("link"))
                   .select("link.*").where("high != low").distinct())
        edges = written(lowered, "links")
    return (edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
            .unionByName(edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()))


def _only_stars(edges: DataFrame) -> bool:
    """Whether every node has either one smaller neighbour and no larger one, or larger ones only."""
    ends = (edges.select(F.explode(F.array(F.struct(F.col("high").alias("node"), F.lit(1).alias("smaller")),
                                           F.struct(F.col("low").alias("node"), F.lit(0).alias("smaller")))).alias("end"))
            .select("end.*").groupBy("node").agg(F.sum("smaller").alias("smaller"), F.count("*").alias("links")))
    return ends.agg(F.count_if(F.expr("smaller > 0 AND links > 1"))).collect()[0][0] == 0


def connected_components(membership: DataFrame, node: str, group_cols: list[str],
                         nodes: DataFrame | None = None) -> DataFrame:
    """Label every node with the smallest node of its connected component.

    Two nodes are linked when they share a group (one row of ``membership`` per node and
    group): each member is linked to its group's smallest one.  ``nodes`` may add nodes
    without any group (they stay alone).  Returns (node, component).
    """
    first = membership.groupBy(*group_cols).agg(F.min(node).alias("first"))
    links = membership.select(node, *group_cols).join(first, group_cols)
    found = linked_components(links, node, "first")
    every = membership.select(node)
    if nodes is not None:
        every = every.unionByName(nodes.select(node))
    return (every.distinct().join(found, F.col(node) == found["node"], "left")
            .select(node, F.coalesce("component", node).alias("component")))
