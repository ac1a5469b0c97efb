"""Incremental extraction past a high-water mark.

The mark is compared in the cursor's own type (a date), so the predicate reaches the
Parquet or JDBC scan as a pushed filter and whole row groups are skipped.  A null
mark means nothing has been extracted yet: every row is taken, null cursors
included.  A strict ``>`` is the default; a lookback re-reads a window before the
mark to catch late rows without ever lowering the mark.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def parse_mark(value: str | None) -> dt.date | None:
    """A stored mark (``YYYY-MM-DD`` text, possibly with a time part) as a date."""
    if value is None or str(value).strip() == "":
        return None
    return dt.date.fromisoformat(str(value).strip()[:10])


def mark_text(value) -> str | None:
    """A cursor value as stored mark text, ``YYYY-MM-DD``."""
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        value = value.date()
    return value.isoformat()


def past_mark(df: DataFrame, cursor: str, mark: dt.date | None, lookback_days: int = 0) -> DataFrame:
    """Rows whose ``cursor`` is strictly after ``mark`` minus ``lookback_days``."""
    if mark is None:
        return df
    bound = mark - dt.timedelta(days=lookback_days)
    return df.where(F.col(cursor) > F.lit(bound))


def up_to(df: DataFrame, cursor: str, mark: dt.date | None, cut: dt.date) -> DataFrame:
    """Rows with ``mark < cursor <= cut`` (no lower bound while the mark is null)."""
    cond = F.col(cursor) <= F.lit(cut)
    if mark is not None:
        cond = cond & (F.col(cursor) > F.lit(mark))
    return df.where(cond)


def child_past_mark(child: DataFrame, parent: DataFrame, key: str, cursor: str,
                    mark: dt.date | None) -> DataFrame:
    """Child rows whose parent's ``cursor`` is after ``mark``, stamped with it.

    The child's own copy of the cursor is ignored; a child row pairs with every
    parent row of its key, and a child without a parent drops out.  The parent is
    filtered first, and Spark's runtime bloom filter can then prune the child scan."""
    p = past_mark(parent.select(key, cursor), cursor, mark)
    c = child.drop(cursor) if cursor in child.columns else child
    return c.join(p, key, "inner").select(*c.columns, cursor)


def cursor_rank(df: DataFrame, cursor: str, rank_column: str = "cursor_rank") -> DataFrame:
    """``df`` plus a dense rank of ``cursor``, newest first (rows sharing a value share
    a rank).

    Only the distinct cursor values are ranked, and never in one task: they are
    range-partitioned newest first (pinned with a reliable checkpoint so each value
    keeps its range), ranked within each range, and offset by the sizes of the ranges
    before it, a table of one row per partition.  How the ranked values are joined back
    is Spark's choice; adaptive execution splits a hot value."""
    from wareflow.session import shared_dir

    spark = df.sparkSession
    shared_dir(spark)
    values = df.select(cursor).where(F.col(cursor).isNotNull()).distinct()
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (values.repartitionByRange(parts, F.col(cursor).desc())
              .withColumn("__part", F.spark_partition_id())
              .checkpoint(eager=True))
    local = ranged.withColumn("__local", F.row_number().over(
        Window.partitionBy("__part").orderBy(F.col(cursor).desc())))
    sizes = ranged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.select("__part", (F.sum("__n").over(Window.orderBy("__part")) - F.col("__n")).alias("__offset"))
    ranked = local.join(F.broadcast(offsets), "__part").select(
        cursor, (F.col("__offset") + F.col("__local")).cast(T.IntegerType()).alias(rank_column))
    return df.join(ranked, cursor, "left").select(*df.columns, rank_column)
