"""Cleaning: drop rows with a null key part, keep one deterministic row per key.

Deduplication is ``row_number() = 1`` over the key ordered by the table's ranking
columns, ascending with nulls last; the remaining columns break ties so the survivor
is always one whole input row, whatever the row order or partitioning.  Spark plans
this as a partial ``WindowGroupLimit`` before the shuffle and a final one after it, so
a key holding a large share of all rows is cut to one row per map task before it
moves: a hot key never lands in one task whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wareflow.functions.scalars import line_total, smallest_first
from wareflow.model import TableSpec


def all_present(keys: Sequence[str]) -> Column:
    """True when every key column is non-null."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def any_missing(keys: Sequence[str]) -> Column:
    """True when at least one key column is null (an empty string is not null)."""
    cond = F.lit(False)
    for k in keys:
        cond = cond | F.col(k).isNull()
    return cond


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose key columns are all non-null; everything else unchanged."""
    return df.where(all_present(keys))


def dedup(df: DataFrame, keys: Sequence[str], order: Sequence[str] = ()) -> DataFrame:
    """One whole row per key: the smallest by ``order`` (ascending, nulls last).

    Columns not named in ``keys`` or ``order`` are appended to the ordering so ties
    resolve the same way on every run.  Rows with a null key form one group.
    """
    keys = list(keys)
    rank = list(order) + [c for c in df.columns if c not in keys and c not in order]
    w = Window.partitionBy(*keys).orderBy(*smallest_first(rank))
    return (df.withColumn("__rank", F.row_number().over(w))
            .where(F.col("__rank") == 1)
            .drop("__rank"))


def clean(df: DataFrame, spec: TableSpec) -> DataFrame:
    """The cleaned relation of a raw table: null keys dropped, one row per key, the
    table's processed columns in order.  Values are never trimmed, recased or filled."""
    # Only output and ranking columns are read: rows equal in all of them give the same
    # output row, so nothing else is needed to break ties.
    needed = list(dict.fromkeys([*spec.keys, *spec.clean_order, *spec.clean_columns]))
    out = dedup(drop_null_keys(df.select(*needed), spec.keys), spec.keys, spec.clean_order)
    return out.select(*spec.clean_columns)


def clean_with_totals(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Cleaned order lines plus ``totalPrices`` (price times quantity).

    Lines are dealt to tasks by order once, which serves their cleaning as well as a join
    with their orders or sums by order; dealt by whole key, they would move twice."""
    return clean(lines.repartition(spec.keys[0]), spec).withColumn("totalPrices", line_total("priceEach", "quantityOrdered"))
