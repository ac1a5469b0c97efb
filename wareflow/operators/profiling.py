"""Reconciliation checks between tables: orphans, unknown references, late rows,
values a merge will never apply, and how a full extract differs from the raw zone.

Each is a join or aggregate planned by Spark; sides are reduced to distinct keys (or
pre-aggregated) before they are joined, so a key held by many rows moves once per
map task rather than once per row.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wareflow.operators.clean import all_present


def orphans(child: DataFrame, parent: DataFrame, key: str, count_name: str = "line_rows") -> DataFrame:
    """Distinct non-null ``key`` values of ``child`` absent from ``parent``, with the
    number of child rows holding each."""
    counts = (child.where(F.col(key).isNotNull()).groupBy(key)
              .agg(F.count(F.lit(1)).alias(count_name)))
    parent_keys = parent.select(key).where(F.col(key).isNotNull()).distinct()
    return counts.join(parent_keys, key, "left_anti")


def unknown_references(df: DataFrame, reference: DataFrame, column: str) -> DataFrame:
    """Rows of ``df`` whose ``column`` is null or equals no non-null value of
    ``reference[column]`` exactly."""
    known = reference.select(column).where(F.col(column).isNotNull()).distinct()
    return df.join(known, column, "left_anti")


def new_rows_behind_mark(staged: DataFrame, existing: DataFrame, key: str, cursor: str,
                         mark: dt.date | None) -> DataFrame:
    """Staged rows with a key the target lacks and a cursor on or before the mark:
    rows a strict past-the-mark extract never picks up."""
    new = staged.where(F.col(key).isNotNull())
    if mark is None:
        return new.limit(0)
    new = new.where(F.col(cursor) <= F.lit(mark))
    # Existing keys are probed against the (small) staged candidates rather than
    # aggregated in full.
    held = existing.select(key).where(F.col(key).isNotNull()).join(new.select(key), key, "left_semi").distinct()
    return new.join(held, key, "left_anti")


def insert_only_drift(staged: DataFrame, existing: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Distinct (key, existing value, staged value, ...) tuples for matched keys where
    any of ``columns`` differs (null differs from a value; two nulls are equal)."""
    s = staged.where(F.col(key).isNotNull()).select(key, *[F.col(c).alias(f"staged_{c}") for c in columns]).distinct()
    e = existing.where(F.col(key).isNotNull()).select(key, *[F.col(c).alias(f"raw_{c}") for c in columns]).distinct()
    differs = F.lit(False)
    for c in columns:
        differs = differs | ~F.col(f"raw_{c}").eqNullSafe(F.col(f"staged_{c}"))
    out = [key]
    for c in columns:
        out += [f"raw_{c}", f"staged_{c}"]
    return e.join(s, key, "inner").where(differs).select(*out)


CHANGE_CLASSES = ("added", "source_missing", "changed", "unchanged")


def full_load_changes(existing: DataFrame, extract: DataFrame, key: str) -> DataFrame:
    """Per key (non-null, in either table), how a full extract differs from the
    existing table, comparing each side's set of distinct whole rows.

    Returns ``key, change`` with ``change`` one of ``added`` (only in the extract),
    ``source_missing`` (only existing), ``unchanged`` (equal sets) or ``changed``."""
    cols = existing.columns
    sides = (existing.where(F.col(key).isNotNull()).select(*cols).distinct().withColumn("side", F.lit(1))
             .unionByName(extract.where(F.col(key).isNotNull()).select(*cols).distinct()
                          .withColumn("side", F.lit(2))))
    # Rows present on one side have side 1 or 2, on both sides 3 (nulls group together).
    per_row = sides.groupBy(*cols).agg(F.sum("side").alias("sides"))
    per_key = per_row.groupBy(key).agg(
        F.max(F.when(F.col("sides") != 2, 1).otherwise(0)).alias("in_existing"),
        F.max(F.when(F.col("sides") != 1, 1).otherwise(0)).alias("in_extract"),
        F.min("sides").alias("min_sides"),
    )
    change = (F.when(F.col("in_existing") == 0, "added")
              .when(F.col("in_extract") == 0, "source_missing")
              .when(F.col("min_sides") == 3, "unchanged")
              .otherwise("changed"))
    return per_key.select(key, change.alias("change"))


def change_summary(changes: DataFrame, count_name: str) -> DataFrame:
    """Number of keys per change class, every class listed (zero when empty)."""
    classes = changes.sparkSession.createDataFrame([(c,) for c in CHANGE_CLASSES], "change string")
    counts = changes.groupBy("change").agg(F.count(F.lit(1)).alias(count_name))
    return (classes.join(counts, "change", "left")
            .select("change", F.coalesce(F.col(count_name), F.lit(0)).cast("bigint").alias(count_name)))


def missing_parents(child: DataFrame, child_column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """How many distinct non-null ``child_column`` values match no ``parent_column``
    value exactly, and how many child rows hold them: ``missing_keys, orphan_rows``.
    The child is counted per key map-side first, then anti-joined to distinct parent keys."""
    per_key = (child.where(F.col(child_column).isNotNull()).groupBy(F.col(child_column).alias("__k"))
               .agg(F.count(F.lit(1)).alias("__n")))
    known = parent.select(F.col(parent_column).alias("__k")).where(F.col("__k").isNotNull()).distinct()
    return (per_key.join(known, "__k", "left_anti")
            .agg(F.count(F.lit(1)).cast("bigint").alias("missing_keys"),
                 F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("orphan_rows")))
