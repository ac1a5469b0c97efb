"""Reading a source table from a relational database over JDBC, in parallel ranges.

Spark splits the read into ``num_partitions`` range queries on a numeric key column
and appends any ``predicates`` to each range query's ``WHERE`` clause, so the mark
filter runs inside the database and only new rows cross the network.  Rows whose
key is null fall into the first range (Spark adds ``OR key IS NULL`` there), so every
row is read exactly once.  The key bounds only shape the ranges; they never filter.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def range_options(table: str, key: str, lower: int, upper: int, num_partitions: int) -> dict[str, str]:
    """Options for a partitioned JDBC read of ``table`` on ``key``."""
    if num_partitions < 1:
        raise ValueError("num_partitions must be at least 1")
    if upper < lower:
        lower, upper = upper, lower
    return {
        "dbtable": table,
        "partitionColumn": key,
        "lowerBound": str(lower),
        "upperBound": str(upper + 1),
        "numPartitions": str(num_partitions),
    }


def key_bounds(spark: SparkSession, url: str, table: str, key: str, props: dict[str, str]) -> tuple[int, int]:
    """Smallest and greatest ``key`` in the source table, asked of the database."""
    q = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) bounds"
    row = spark.read.format("jdbc").options(url=url, dbtable=q, **props).load().collect()[0]
    lo, hi = row[0], row[1]
    return (0, 0) if lo is None else (int(lo), int(hi))


def read_past_mark(
    spark: SparkSession,
    url: str,
    table: str,
    key: str,
    cursor: str,
    mark: dt.date | None,
    num_partitions: int = 8,
    props: dict[str, str] | None = None,
) -> DataFrame:
    """Rows of ``table`` with ``cursor > mark`` (all rows when the mark is null), read
    in ``num_partitions`` parallel ranges of ``key``.  The comparison is a DataFrame
    filter on a typed literal, which Spark's JDBC source compiles into each range
    query, so it is evaluated by the database."""
    props = dict(props or {})
    lo, hi = key_bounds(spark, url, table, key, props)
    df = (spark.read.format("jdbc")
          .options(url=url, **props, **range_options(table, key, lo, hi, num_partitions))
          .load())
    if mark is not None:
        df = df.where(F.col(cursor) > F.lit(mark))
    return df
