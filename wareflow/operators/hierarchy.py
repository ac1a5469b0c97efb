"""Hierarchies in which each node names the one above it, however deep they are.

Steps upwards are doubled: once every node knows the node 2^k steps above it, one join
gives the node 2^(k+1) steps above.  So the number of joins grows with the logarithm of the
depth, and no join lists all pairs of a node and those above it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wareflow.session import work_dir


def _kept(df: DataFrame) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back.  Unlike a checkpoint
    this also gives Spark its true size, from which it plans the next join."""
    path = work_dir(df.sparkSession, "hierarchy")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _linked(nodes: DataFrame, node: str, above: str) -> DataFrame:
    """Each node (``node``) and the node above it (``above``), null where that is none of ``nodes``."""
    known = nodes.select(F.col(node).alias("above"), F.lit(True).alias("known"))
    links = nodes.select(F.col(node).alias("node"), F.col(above).alias("above")).join(known, "above", "left")
    return links.select("node", F.when(F.col("known"), F.col("above")).alias("above"))


def chain_ends(nodes: DataFrame, node: str, above: str) -> DataFrame:
    """Where the way up from each node ends: ``node``, ``top`` and ``steps``.

    ``nodes`` has one row per ``node``, whose column ``above`` names the next node.  The way
    ends at a node that names none of ``nodes``; that node's own ``steps`` are 0.  ``top`` and
    ``steps`` are null where the way runs into a circle and never ends.
    """
    links = _linked(nodes, node, above)
    done = links.where("above is null").select("node", F.col("node").alias("top"), F.lit(0).cast("long").alias("steps"))
    ways = _kept(done.withColumn("ended", F.lit(True)).union(
        links.where("above is not null").select("node", "above", F.lit(1).cast("long"), F.lit(False))))
    left = before = None
    while left is None or left and left != before:
        # Some node of a way that still has to end does so in every pass, so once a pass ends
        # none, only circles are left.
        open_ = ways.where("not ended")
        on = ways.select(F.col("node").alias("top"), F.col("top").alias("next"), F.col("steps").alias("more"), F.col("ended").alias("ends"))
        ways = _kept(ways.where("ended").union(
            open_.join(on, "top").select("node", F.col("next"), F.col("steps") + F.col("more"), "ends")))
        left, before = ways.where("not ended").count(), left
    return ways.select("node", *(F.when(F.col("ended"), F.col(c)).alias(c) for c in ("top", "steps")))


def circles(nodes: DataFrame, node: str, above: str) -> DataFrame:
    """The nodes that come back to themselves on their way up: ``node`` and ``circle``, the
    least node of their circle."""
    endless = chain_ends(nodes, node, above).where("top is null").select("node")
    links = _linked(nodes, node, above).join(endless, "node")
    ways = _kept(links.select("node", F.col("above").alias("top"), F.least("node", "above").alias("circle")))
    # After as many steps as there are such nodes, every way is within its circle and has been round it.
    for _ in range(ways.count().bit_length()):
        on = ways.select(F.col("node").alias("top"), F.col("top").alias("next"), F.col("circle").alias("other"))
        ways = _kept(ways.join(on, "top").select("node", F.col("next").alias("top"), F.least("circle", "other").alias("circle")))
    return ways.join(ways.select(F.col("top").alias("node")).distinct(), "node", "left_semi").select("node", "circle")


def team_totals(nodes: DataFrame, node: str, above: str, values: Sequence[str]) -> DataFrame:
    """Sums over each node's team: the node itself and all whose way up reaches it.

    Returns ``node``, ``members`` and the sum of each of ``values``, in its own type; nulls
    count as zero.  Nodes of one circle all have the same team, in which everyone counts once.
    """
    values = list(values)
    types = {c: nodes.schema[c].dataType for c in values} | {"members": "long"}
    group = _kept(nodes.select(F.col(node).alias("node")).join(circles(nodes, node, above), "node", "left")
                  .select("node", F.coalesce("circle", "node").alias("group")))
    merged = (_linked(nodes, node, above).join(nodes.select(F.col(node).alias("node"), *values), "node")
              .join(group, "node").join(group.toDF("above", "above_group"), "above", "left"))
    # A circle becomes one node.  The ways of its members stay inside, so it has none above it.
    outside = F.when(F.col("above_group") != F.col("group"), F.col("above_group"))
    sums = _kept(merged.groupBy(F.col("group").alias("node")).agg(
        F.max(outside).alias("above"), F.count("*").alias("members"),
        *(F.coalesce(F.sum(c), F.lit(0)).cast(types[c]).alias(c) for c in values)))
    # Each sum covers the nodes fewer than 2^k steps below; those that are 2^k steps below add
    # their own sums, which doubles the reach.
    while not sums.where("above is not null").isEmpty():
        more = sums.where("above is not null").groupBy(F.col("above").alias("node")).agg(*(F.sum(c).alias(f"more_{c}") for c in types))
        on = sums.select(F.col("node").alias("above"), F.col("above").alias("next"))
        sums = _kept(sums.join(more, "node", "left").join(on, "above", "left").select("node", F.col("next").alias("above"), *(
            (F.col(c) + F.coalesce(f"more_{c}", F.lit(0))).cast(kind).alias(c) for c, kind in types.items())))
    return group.join(sums.withColumnRenamed("node", "group"), "group").select("node", "members", *values)
