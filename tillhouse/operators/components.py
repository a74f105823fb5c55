"""Groups of nodes that links join directly or through others.

Alternating large-star and small-star steps (Kiveris et al., "Connected Components in
MapReduce and Beyond") re-point every link at a smaller neighbour until each node hangs
on the smallest node of its group.  The number of links never grows, no node's
neighbours are gathered in one task, and a chain of n nodes takes a number of steps that
grows with the logarithm of n.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.tables import stored


def connected_groups(links: DataFrame) -> DataFrame:
    """``node, root`` for every linked node; ``root`` is the smallest node it can reach.

    ``links`` has two columns of one orderable type.  NULL ends and loops are ignored, so
    a node without links to others has no row.
    """
    a, b = links.columns
    edges = stored(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
        .distinct(),
        "links",
    )
    before = None
    while True:
        # Equal link tables have equal counts and hash sums; a step that changes nothing is the last.
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges
        before = state
        edges = _small_star(_large_star(edges))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = edges.union(edges.select("root", "node")).toDF("node", "near")
    least = stored(both.groupBy("node").agg(F.least("node", F.min("near")).alias("root")), "least")
    larger = both.where("near > node").join(least, "node")
    return stored(larger.select(F.col("near").alias("node"), "root").distinct(), "links")


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = stored(edges.groupBy("node").agg(F.min("root").alias("least")), "least")
    moved = edges.join(least, "node").where("root > least").select("root", "least")
    return stored(moved.union(least).toDF("node", "root").distinct(), "links")
