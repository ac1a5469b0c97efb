"""Scalar column expressions, all built from JVM-side Spark functions.

* dates render as ``YYYY-MM-DD`` text when a batch is landed;
* each carriage return and each line feed in text becomes one space (so CRLF gives
  two), keeping the character count and every other character;
* a line total is ``priceEach * quantityOrdered`` stored as ``decimal(10,2)`` and fails
  loudly instead of rounding or nulling when it does not fit.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY_LIMIT = 10 ** 8  # decimal(10,2) holds values strictly below 10^8 in magnitude


def normalize_newlines(c: Column | str) -> Column:
    """Replace every CR and every LF with one space each; null stays null."""
    return F.translate(F.col(c) if isinstance(c, str) else c, "\r\n", "  ")


def date_text(c: Column | str) -> Column:
    """Render a date (or the date part of a timestamp) as ``YYYY-MM-DD``."""
    return F.date_format(F.to_date(F.col(c) if isinstance(c, str) else c), "yyyy-MM-dd")


def hex_text(c: Column | str) -> Column:
    """Binary as lowercase hex text, two digits per byte; null stays null."""
    return F.lower(F.hex(F.col(c) if isinstance(c, str) else c))


def landing_text(field: T.StructField) -> Column:
    """The text a landing file holds for one column, chosen by the column's type.

    Null and empty text both land as the empty string; dates as ``YYYY-MM-DD``;
    binary as hex; numbers in their plain form.
    """
    c = F.col(field.name)
    dt = field.dataType
    if isinstance(dt, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        text = date_text(c)
    elif isinstance(dt, T.StringType):
        text = normalize_newlines(c)
    elif isinstance(dt, T.BinaryType):
        text = hex_text(c)
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit("")).alias(field.name)


def normalize_dates(df: DataFrame) -> DataFrame:
    """Every date or timestamp column of ``df`` as ``YYYY-MM-DD`` text, others unchanged."""
    out = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DateType, T.TimestampType, T.TimestampNTZType)):
            out.append(date_text(f.name).alias(f.name))
        else:
            out.append(F.col(f.name))
    return df.select(out)


def line_total(price: Column | str = "priceEach", quantity: Column | str = "quantityOrdered") -> Column:
    """``price * quantity`` as ``decimal(10,2)``; null if either is null; error on overflow.

    The product of a ``decimal(10,2)`` and an ``int`` is exact in ``decimal(21,2)``; the
    range check raises rather than relying on the session's ANSI setting.
    """
    p = F.col(price) if isinstance(price, str) else price
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    exact = p.cast(T.DecimalType(10, 2)) * q.cast(T.IntegerType())
    return (
        F.when(exact.isNull(), F.lit(None).cast(T.DecimalType(10, 2)))
        .when(F.abs(exact) < F.lit(MONEY_LIMIT), exact.cast(T.DecimalType(10, 2)))
        .otherwise(F.raise_error(F.concat(F.lit("line total does not fit decimal(10,2): "),
                                          exact.cast("string"))).cast(T.DecimalType(10, 2)))
    )


def smallest_first(columns: Iterable[str]) -> list[Column]:
    """Ascending sort keys with nulls last, column by column.

    Strings compare by UTF-8 bytes, which is code-point order, and binary by unsigned
    bytes, so "smallest row" is the same on every engine that compares that way.
    """
    return [F.col(c).asc_nulls_last() for c in columns]
