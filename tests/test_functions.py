"""Scalar functions: line totals, newline and date rendering."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from wareflow.functions.scalars import line_total, normalize_dates, normalize_newlines


def test_line_total_exact_and_null(spark):
    df = spark.createDataFrame([(Decimal("12.34"), 3), (Decimal("1.00"), None), (None, 2)],
                               "priceEach decimal(10,2), quantityOrdered int")
    got = [r[0] for r in df.select(line_total()).collect()]
    assert got == [Decimal("37.02"), None, None]


def test_line_total_overflow_is_an_error(spark):
    df = spark.createDataFrame([(Decimal("99999999.99"), 2)], "priceEach decimal(10,2), quantityOrdered int")
    with pytest.raises(Exception):
        df.select(line_total()).collect()


def test_newlines_become_one_space_each(spark):
    df = spark.createDataFrame([("a\r\nb",), ("x\ry\nz",), (None,), ("  pad ",)], "s string")
    got = [r[0] for r in df.select(normalize_newlines("s")).collect()]
    assert got == ["a  b", "x y z", None, "  pad "]
    twice = [r[0] for r in df.select(normalize_newlines(normalize_newlines(F.col("s")))).collect()]
    assert twice == got


def test_dates_render_and_parse_back(spark):
    df = spark.createDataFrame([(dt.date(2024, 2, 9), None)], "d date, e date")
    out = normalize_dates(df)
    assert out.collect()[0] == ("2024-02-09", None)
    assert out.select(F.to_date("d")).collect()[0][0] == dt.date(2024, 2, 9)
