"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm.storage import stored


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)`` for every node of an edge that joins two different nodes.

    The component is the smallest node that can be reached. Every pass links
    the larger neighbours of each node to its smallest one, then its smaller
    neighbours, which ends after about log(n) passes whatever the shape of the
    graph. A node's neighbours are never gathered: only their minimum is
    aggregated and joined back, and the join may split a hot node.
    """
    cols = F.col(a).cast("long"), F.col(b).cast("long")
    links = edges.select(F.greatest(*cols).alias("u"), F.least(*cols).alias("v"))
    links = stored(links.where("u > v").distinct(), "components")
    before = None
    while True:
        now = links.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
        ).first()
        if now == before or not now[0]:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                links.select("v", "v").distinct()
            )
        before = now
        both = links.union(links.select("v", "u"))
        least = both.groupBy("u").agg(F.min(F.least("u", "v")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array(
            F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v"))
        )).alias("e")).select("e.*").where("u > v")
        links = stored(small.distinct(), "components")
