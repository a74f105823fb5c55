"""Connected components of a link table, by alternating large-star and small-star steps.

Each step only re-points links at a smaller neighbour (Kiveris et al., "Connected
Components in MapReduce and Beyond"), so links never grow in number and no node's
neighbours are gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.shared import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every linked node; ``root`` is the smallest node it can reach.

    ``links`` has two columns of one orderable type.  NULL ends and loops are ignored.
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
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges
        before = state
        edges = _small_star(_large_star(edges))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = edges.union(edges.select("root", "node")).toDF("node", "near")
    least = stored(both.groupBy("node").agg(F.least("node", F.min("near")).alias("root")), "least")
    return stored(
        both.where("near > node").join(least, "node").select(F.col("near").alias("node"), "root").distinct(), "links"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = stored(edges.groupBy("node").agg(F.min("root").alias("least")), "least")
    moved = edges.join(least, "node").where("root > least").select(F.col("root").alias("node"), F.col("least").alias("root"))
    return stored(moved.union(least).distinct(), "links")
