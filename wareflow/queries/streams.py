"""Streaming jobs over input tables read as file streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wareflow.model import CONTROL_ZONE, ORDER_HEADERS, ORDER_LINES, RAW_ZONE, PROCESSED_ZONE
from wareflow.plans.jobs import open_warehouse
from wareflow.queries.extracts import ORDERS_LANDED_SQL
from wareflow.queries.inputs import STAGED_SCHEMAS, table
from wareflow.session import work_dir
from wareflow.sources import fs
from wareflow.sources.tables import table_path
from wareflow.streaming import jobs

# Orders past the mark as read back from their landing, with the final mark.
ORDERS_STREAMED_PAST_MARK_SQL = ORDERS_LANDED_SQL.replace("new_mark", "final_mark")

# Running counts of order lines: rows, rows with a null key part, repeated keys.
STREAMED_LINE_COUNTS_SQL = """
SELECT (SELECT count(*) FROM order_lines) AS total_rows,
       (SELECT count(*) FROM order_lines WHERE orderNumber IS NULL OR productCode IS NULL) AS null_key_rows,
       (SELECT count(*) FROM (SELECT orderNumber, productCode FROM order_lines
                              GROUP BY orderNumber, productCode HAVING count(*) > 1)) AS duplicated_keys
"""


def table_stream(spark: SparkSession, folder: str, name: str, schema, max_files: int | None = None) -> DataFrame:
    """The input table ``name`` of ``folder``, one file or a folder of them, as a file stream."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    if fs.is_folder(spark, table_path(folder, name)):
        return reader.parquet(table_path(folder, name))
    return reader.option("pathGlobFilter", table_path("", name).lstrip("/")).parquet(folder)


def stream_load_raw_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Staged orders applied to raw orders as a stream; ends as one batch load would."""
    wh = open_warehouse(spark, work_dir(spark, "stream-load-orders"), folder)
    stream = table_stream(spark, folder, "staged_orders", STAGED_SCHEMAS["staged_orders"])
    return jobs.stream_upsert(spark, stream, wh, RAW_ZONE, ORDER_HEADERS, f"{wh.root}/checkpoints/load")


def stream_extract_past_mark(spark: SparkSession, folder: str) -> DataFrame:
    """Orders past the mark landed continuously, the mark kept in step."""
    wh = open_warehouse(spark, work_dir(spark, "stream-extract-orders"), folder)
    stream = table_stream(spark, folder, "order_headers", ORDER_HEADERS.schema)
    return jobs.stream_extract(spark, stream, wh, CONTROL_ZONE, "order_headers", "orderDate",
                               f"{wh.root}/landing/order_headers", f"{wh.root}/checkpoints/extract")


def stream_fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The sales fact built continuously from order lines read as a stream."""
    wh = open_warehouse(spark, work_dir(spark, "stream-fact"), folder)
    lines = table_stream(spark, folder, "order_lines", ORDER_LINES.schema)
    return jobs.stream_fact(spark, lines, table(spark, folder, "order_headers"), wh, PROCESSED_ZONE,
                            f"{wh.root}/checkpoints/fact")


def stream_dq_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running quality counts of order lines read as a stream."""
    root = work_dir(spark, "stream-dq")
    stream = table_stream(spark, folder, "order_lines", ORDER_LINES.schema)
    return jobs.stream_key_counts(spark, stream, ["orderNumber", "productCode"], f"{root}/counts",
                                  f"{root}/checkpoints/counts")
