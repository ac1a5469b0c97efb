"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wareflow.llm.shared import stored


def _to_least(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of each node to the least node around it: all its larger
    neighbours, or the node itself and its smaller ones."""
    if larger_only:
        around = links.union(links.select("b", "a")).toDF("node", "other")
    else:
        around = links.toDF("other", "node")
    least = around.groupBy("node").agg(F.min("other").alias("least"))
    least = least.withColumn("least", F.least("node", "least"))
    moved = around.join(least, "node")
    if larger_only:
        moved = moved.where("other > node").select(F.col("least").alias("a"), F.col("other").alias("b"))
    else:
        moved = moved.select(F.col("least").alias("a"), F.col("other").alias("b")).union(
            least.select(F.col("least").alias("a"), F.col("node").alias("b")))
    return moved.where("a != b").distinct()


def connected(links: DataFrame) -> DataFrame:
    """The component of every node of ``links``: ``node`` and ``component``, the least
    node that it is connected to.  The least nodes themselves are left out.

    ``links`` has two columns of ids.  Each pass rewrites the links until all are stars
    around least nodes, which takes a number of passes that grows with the logarithm of
    the number of nodes; no pass gathers a node's neighbours in one place.
    """
    a, b = links.columns
    links = links.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).where("a != b").distinct()
    links, before = stored(links, "components"), None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return links.select(F.col("b").alias("node"), F.col("a").alias("component"))
        links, before = stored(_to_least(_to_least(links, True), False), "components"), now
