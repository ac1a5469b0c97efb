"""High-water marks kept in a small control table.

The control table has one row per loaded table: ``table_name``, ``load_column`` (the
cursor column, null for a full load) and ``last_extracted_value`` (the mark as
``YYYY-MM-DD`` text, null before the first incremental load).  Only single control
rows ever reach the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wareflow.model import DEFAULT_LOAD_MARKS, LOAD_MARKS
from wareflow.operators.incremental import parse_mark
from wareflow.operators.merge import upsert


class MarkError(ValueError):
    """A load that the control table cannot serve (unknown table, no cursor column)."""


def defaults(spark: SparkSession, rows: Sequence[tuple[str, str | None]] = DEFAULT_LOAD_MARKS) -> DataFrame:
    return spark.createDataFrame([(t, c, None) for t, c in rows], LOAD_MARKS.schema)


def seed(control: DataFrame | None, default_rows: DataFrame) -> DataFrame:
    """The control table with a default row added for every table that has none.
    Existing rows, marks included, are kept unchanged."""
    if control is None:
        return default_rows
    control = control.select(*LOAD_MARKS.columns)
    missing = default_rows.join(control.select("table_name"), "table_name", "left_anti")
    return control.unionByName(missing.select(*LOAD_MARKS.columns))


def lookup_all(control: DataFrame) -> DataFrame:
    """Every control row with its mark as a date and the load type it implies."""
    return control.select(
        "table_name", "load_column",
        F.to_date(F.substring("last_extracted_value", 1, 10), "yyyy-MM-dd").alias("mark"),
        F.when(F.col("load_column").isNotNull(), F.lit("incremental")).otherwise(F.lit("full")).alias("load_type"),
    )


def lookup(control: DataFrame, table: str, load_type: str | None = None) -> tuple[str | None, dt.date | None]:
    """``(cursor column, mark)`` for ``table``.  An incremental load of a table with no
    row or no cursor column is an error."""
    rows = control.where(F.col("table_name") == F.lit(table)).select("load_column", "last_extracted_value").take(2)
    if not rows:
        if load_type == "incremental":
            raise MarkError(f"no load mark row for table {table!r}")
        return None, None
    if len(rows) > 1:
        raise MarkError(f"several load mark rows for table {table!r}")
    column, value = rows[0]["load_column"], rows[0]["last_extracted_value"]
    if load_type == "incremental" and column is None:
        raise MarkError(f"table {table!r} has no cursor column for an incremental load")
    return column, parse_mark(value)


def advance(control: DataFrame, new_marks: Mapping[str, str | None]) -> DataFrame:
    """The control table with ``last_extracted_value`` set for each table in
    ``new_marks`` whose new mark is not None; other rows and all cursor columns are
    unchanged.  A mark never moves backwards."""
    updates = [(t, m) for t, m in new_marks.items() if m is not None]
    if not updates:
        return control
    spark = control.sparkSession
    current = {r["table_name"]: r for r in control.where(F.col("table_name").isin([t for t, _ in updates])).collect()}
    rows = []
    for t, m in updates:
        row = current.get(t)
        if row is None:
            raise MarkError(f"no load mark row for table {t!r}")
        old = parse_mark(row["last_extracted_value"])
        if old is not None and parse_mark(m) is not None and parse_mark(m) < old:
            m = row["last_extracted_value"]
        rows.append((t, row["load_column"], m))
    source = spark.createDataFrame(rows, LOAD_MARKS.schema)
    return upsert(control, source, ["table_name"], ["last_extracted_value"], on_duplicate="unique")
