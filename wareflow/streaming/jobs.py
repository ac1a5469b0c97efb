"""Streaming jobs.

* :func:`stream_upsert` applies a stream of staged rows to a raw table.  Spark's state
  store keeps the smallest row per key over the whole stream; each micro-batch merges
  only the keys whose row changed into the table as it is then, so rows that other jobs
  load meanwhile stay.  The keys that the stream inserted are recorded: their
  insert-only columns still follow the smallest row, and the end state is the one a
  single batch load would give, however the stream was split.
* :func:`stream_extract` lands each micro-batch's rows past the mark as CSV in its
  own folder and advances the stored mark after each landing.  The filter keeps the
  mark the stream started with (recorded next to the checkpoint), so a restart never
  loses rows to a mark it advanced itself.
* :func:`stream_fact` keeps the smallest line per key in Spark's state store (a
  streaming ``min`` aggregation) and upserts each batch's changed lines, joined to
  their cleaned orders, into the fact table.
* :func:`stream_key_counts` keeps a count per key in the state store and logs each
  batch's changed counts; running totals come from the log.

Work each micro-batch writes goes to a per-batch folder that is marked committed
once complete; a replayed batch whose output is already committed skips the write.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wareflow.model import FACT_SALES, ORDER_HEADERS, TableSpec
from wareflow.operators import watermarks
from wareflow.operators.clean import all_present, any_missing, clean
from wareflow.operators.incremental import mark_text, parse_mark, past_mark
from wareflow.operators.joins import lines_with_orders
from wareflow.operators.merge import upsert
from wareflow.functions.scalars import line_total
from wareflow.sources import fs
from wareflow.sources.landing import read_landing, write_landing
from wareflow.sources.monthly import month_of
from wareflow.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

COMMITTED = "_COMMITTED"


def _run(stream_writer, checkpoint: str):
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def commit_once(spark: SparkSession, base: str, batch_id: int, write) -> str:
    """Run ``write(path)`` for ``batch_id`` unless an earlier attempt committed; return
    the committed attempt's path.  Attempts never overwrite one another."""
    return fs.write_once(spark, f"{base}/batch={batch_id}/{COMMITTED}", f"{base}/batch={batch_id}/attempt",
                         write)


def committed_paths(spark: SparkSession, base: str) -> list[str]:
    """Paths of every committed batch attempt under ``base``, in batch order."""
    out = []
    names = [n for n in fs.list_names(spark, base) if n.startswith("batch=")]
    for name in sorted(names, key=lambda n: int(n.split("=", 1)[1])):
        marker = f"{base}/{name}/{COMMITTED}"
        if fs.exists(spark, marker):
            out.append(fs.read_text(spark, marker).strip())
    return out


def _remember(spark: SparkSession, path: str, value: str) -> str:
    """``value`` recorded at ``path`` the first time; the recorded value afterwards."""
    if fs.exists(spark, path):
        return fs.read_text(spark, path)
    fs.touch(spark, path, value)
    return value


# ---------------------------------------------------------------- upsert

def stream_upsert(spark: SparkSession, stream: DataFrame, wh: Warehouse, zone: str, spec: TableSpec,
                  checkpoint: str) -> DataFrame:
    """Apply a stream of staged rows to ``zone.<spec.name>`` and return the final table."""
    keys = list(spec.keys)
    run = _remember(spark, f"{checkpoint}/_stream_id", uuid.uuid4().hex[:12])
    rank = [*spec.merge_order, *(c for c in spec.non_key_columns if c not in spec.merge_order)]
    best = (stream.where(all_present(keys)).groupBy(*keys).agg(F.min(smallest_struct(rank)).alias("best"))
            .select(*keys, *[F.col(f"best.{c}").alias(c) for c in rank]).select(*spec.columns))

    def apply(kind: str, changed: DataFrame, batch_id: int) -> None:
        tag = f"{run}-{kind}{batch_id}"
        if wh.has_tag(zone, spec.name, tag):
            log.info("stream upsert %s: batch %d was applied before", spec.name, batch_id)
            return
        path = commit_once(spark, f"{checkpoint}/{kind}", batch_id, lambda p: changed.select(*spec.columns).write.parquet(p))
        rows = spark.read.schema(spec.schema).parquet(path)
        target = wh.read(zone, spec.name) if wh.exists(zone, spec.name) else spark.createDataFrame([], spec.schema)
        source = rows.where(all_present(keys)).select(*keys)
        if kind == "keyed":
            held = target.select(*keys).join(source, keys, "left_semi").distinct()
            commit_once(spark, f"{checkpoint}/inserted", batch_id,
                        lambda p: source.join(held, keys, "left_anti").write.parquet(p))
        paths = committed_paths(spark, f"{checkpoint}/inserted")
        own = spark.read.parquet(*paths) if paths else source.limit(0)
        months = None
        if wh.stored_by_month(zone, spec.name):
            month = month_of(wh.month_partitioned[spec.name]).alias("month")
            touched = target.join(source, keys, "left_semi").select(month).unionByName(rows.select(month))
            months = sorted({r["month"] for r in touched.distinct().collect()}, key=lambda m: (m is None, m or ""))
            target = wh.read(zone, spec.name, months=months)
        # The stream's own insertions follow the smallest row in every column.
        corrected = upsert(target, rows.join(own, keys, "left_semi"), keys, on_duplicate="unique")
        merged = upsert(corrected, rows.join(own, keys, "left_anti"), keys, spec.update_columns, on_duplicate="unique")
        wh.write(zone, spec.name, merged, tag=tag, months=months)
        log.info("stream upsert %s: batch %d applied", spec.name, batch_id)

    _run(best.writeStream.outputMode("update").foreachBatch(partial(apply, "keyed")), f"{checkpoint}/stream")
    # Rows without a whole key match nothing and are all appended.
    unkeyed = stream.where(any_missing(keys))
    _run(unkeyed.writeStream.foreachBatch(partial(apply, "unkeyed")), f"{checkpoint}/unkeyed")
    return wh.read(zone, spec.name)


# ---------------------------------------------------------------- extract

def stream_extract(spark: SparkSession, stream: DataFrame, wh: Warehouse, control_zone: str, table: str,
                   cursor: str, landing: str, checkpoint: str) -> DataFrame:
    """Land each micro-batch's rows past the stored mark as CSV (one folder per batch)
    and advance the mark after each landing.  Returns every row as read back from its
    landing, with ``final_mark``, the greatest landed cursor value."""
    _, stored = watermarks.lookup(wh.read(control_zone, "load_marks"), table, "incremental")
    start = parse_mark(_remember(spark, f"{checkpoint}/_start_mark", mark_text(stored) or ""))

    def land(batch: DataFrame, batch_id: int) -> None:
        csv = commit_once(spark, f"{landing}/csv", batch_id, lambda p: write_landing(past_mark(batch, cursor, start), p))
        newest = read_landing(spark, csv, batch.schema).agg(F.max(cursor)).collect()[0][0]
        if newest is not None:
            control = wh.read(control_zone, "load_marks")
            wh.write(control_zone, "load_marks", watermarks.advance(control, {table: mark_text(newest)}))
        log.info("stream extract %s: batch %d landed at %s, newest %s", table, batch_id, csv, newest)

    _run(stream.writeStream.foreachBatch(land), f"{checkpoint}/stream")
    paths = committed_paths(spark, f"{landing}/csv")
    schema = stream.schema
    if not paths:
        return spark.createDataFrame([], schema).withColumn("final_mark", F.lit(None).cast("string"))
    landed = read_landing(spark, paths, schema)
    _, final = watermarks.lookup(wh.read(control_zone, "load_marks"), table, "incremental")
    return landed.withColumn("final_mark", F.lit(mark_text(final)).cast("string"))


# ---------------------------------------------------------------- fact

LINE_RANK = ("orderLineNumber", "quantityOrdered", "priceEach", "orderDate")


def smallest_struct(columns: Sequence[str]):
    """A struct whose natural ordering is "ascending by ``columns``, nulls last"."""
    parts = []
    for c in columns:
        parts += [F.col(c).isNull().alias(f"{c}__null"), F.col(c).alias(c)]
    return F.struct(*parts)


def stream_fact(spark: SparkSession, lines: DataFrame, orders: DataFrame, wh: Warehouse, zone: str,
                checkpoint: str) -> DataFrame:
    """Build the sales fact from a stream of order lines against a static orders table.
    The smallest line per key is kept in the state store whatever batch it came in."""
    best = (lines.where(all_present(["orderNumber", "productCode"]))
            .groupBy("orderNumber", "productCode")
            .agg(F.min(smallest_struct(LINE_RANK)).alias("best"))
            .select("orderNumber", "productCode", *[F.col(f"best.{c}").alias(c) for c in LINE_RANK[:3]]))
    kept_orders = clean(orders, ORDER_HEADERS)

    def apply(changed: DataFrame, batch_id: int) -> None:
        rows = lines_with_orders(changed.withColumn("totalPrices", line_total()), kept_orders)
        rows = rows.select(*FACT_SALES.columns)
        if wh.exists(zone, FACT_SALES.name):
            # A micro-batch changes few keys: the fact is probed against them (a
            # broadcast when small) instead of being joined in full.
            rows = upsert(wh.read(zone, FACT_SALES.name), rows, FACT_SALES.keys, FACT_SALES.update_columns,
                          on_duplicate="unique")
        wh.write(zone, FACT_SALES.name, rows)
        log.info("stream fact: batch %d applied", batch_id)

    _run(best.writeStream.outputMode("update").foreachBatch(apply), f"{checkpoint}/stream")
    if not wh.exists(zone, FACT_SALES.name):
        return spark.createDataFrame([], FACT_SALES.schema)
    return wh.read(zone, FACT_SALES.name)


# ---------------------------------------------------------------- counts

def stream_key_counts(spark: SparkSession, stream: DataFrame, keys: Sequence[str], log_dir: str,
                      checkpoint: str) -> DataFrame:
    """Running quality counts of a keyed stream: ``total_rows``, ``null_key_rows`` and
    ``duplicated_keys`` (distinct keys held by two or more rows, null parts grouping
    together).  Per-key counts live in the state store; each batch logs its changed
    counts, and counts only grow, so the latest count of a key is its largest."""
    keys = list(keys)
    counts = stream.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))

    def record(changed: DataFrame, batch_id: int) -> None:
        commit_once(spark, log_dir, batch_id, lambda p: changed.write.parquet(p))

    _run(counts.writeStream.outputMode("update").foreachBatch(record), f"{checkpoint}/stream")
    paths = committed_paths(spark, log_dir)
    if not paths:
        return spark.createDataFrame([(0, 0, 0)], "total_rows bigint, null_key_rows bigint, duplicated_keys bigint")
    latest = spark.read.parquet(*paths).groupBy(*keys).agg(F.max("n").alias("n"))
    return latest.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.coalesce(F.sum(F.when(any_missing(keys), F.col("n"))), F.lit(0)).cast("bigint").alias("null_key_rows"),
        F.count_if(F.col("n") > 1).cast("bigint").alias("duplicated_keys"),
    )


