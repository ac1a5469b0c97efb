"""Assigning documents to storage shards by a tree of weighted hash draws.

A document descends from the root through regions and racks to a shard.  At each level
every child draws a number from the document's key and the child's name, scaled by the
child's weight; the largest draw wins.  Raising a child's weight therefore only moves
documents into it, and subtrees whose weights did not change keep theirs.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wareflow.llm.shared import running_offsets


class Shard(NamedTuple):
    """A leaf of the tree."""

    region: str
    rack: str
    shard: int
    weight: float = 1.0


def even_tree(shards: int, per_rack: int = 2, per_region: int = 4) -> list[Shard]:
    """Shards 0 to ``shards - 1`` of equal weight in racks and regions of fixed size.
    One more shard after full regions opens a region of its own."""
    return [Shard(f"region{i // per_region}", f"rack{i // per_rack}", i) for i in range(shards)]


def _winner(key: Column, children: Column) -> Column:
    """The name of the child with the largest weighted draw for ``key``."""
    def draw(child: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, child["name"]), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        return F.struct((F.log(uniform) / child["weight"]).alias("draw"), child["name"].alias("name"))
    return F.array_max(F.transform(children, draw))["name"]


def _children(weights: dict[str, float]) -> Column:
    return F.array(*(F.struct(F.lit(n).alias("name"), F.lit(float(w)).alias("weight")) for n, w in sorted(weights.items())))


def shard_of(key: Column, tree: list[Shard]) -> Column:
    """The shard that ``key`` belongs to.  All null keys share one shard."""
    levels: list[dict[str, dict[str, float]]] = [{}, {}, {}]
    for s in tree:
        if s.weight <= 0:
            raise ValueError("weights must be positive")
        path = ["", s.region, f"{s.region}/{s.rack}", f"{s.region}/{s.rack}/{s.shard}"]
        for level, (parent, child) in zip(levels, zip(path, path[1:])):
            weights = level.setdefault(parent, {})
            weights[child] = weights.get(child, 0.0) + s.weight
    at = _winner(key, _children(levels[0][""]))
    for level in levels[1:]:
        branches = F.create_map(*(c for parent, weights in level.items() for c in (F.lit(parent), _children(weights))))
        at = _winner(key, branches[at])
    return F.element_at(F.split(at, "/"), -1).cast("int")


def write_shards(docs: DataFrame, path: str, tree: list[Shard], key: str = "doc_id", splits: int = 64) -> None:
    """Write all rows of ``docs`` to one folder per shard.

    Each row is kept whole in the struct ``document``, so its columns may have any
    names.  A shard is spread over up to ``splits`` tasks; its size is not bounded by one.
    """
    spread = F.pmod(F.xxhash64(key), F.lit(splits))
    (docs.select(shard_of(F.col(key), tree).alias("shard"), spread.alias("spread"), F.struct("*").alias("document"))
     .repartition("shard", "spread").drop("spread").sortWithinPartitions("shard")
     .withColumn("row", F.monotonically_increasing_id())
     .write.partitionBy("shard").parquet(path))


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """The rows written to ``path``: ``document``, its ``shard``, and its ``slot``, which
    numbers the rows of a shard from 0 without gaps.  An empty table gives no row."""
    rows = spark.read.parquet(path)
    rows = rows.withColumn("shard", F.col("shard").cast("int")).withColumn("part", F.shiftright("row", 33))
    files = rows.groupBy("shard", "part").agg(F.min("row").alias("first"), F.count("*").alias("size"))
    starts = running_offsets(files, ["shard"], "part", "size", "before").drop("size")
    # One row per file, which the driver lists anyway: small enough to broadcast.
    return rows.join(F.broadcast(starts), ["shard", "part"]).select(
        "document", "shard", (F.col("row") - F.col("first") + F.col("before")).alias("slot"))
