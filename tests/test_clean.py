"""Cleaning and deduplication laws."""

import random

from helpers import rows
from wareflow.model import ORDER_HEADERS, ORDER_LINES
from wareflow.operators.clean import clean, dedup, drop_null_keys
from wareflow.plans import star


def test_composite_key_with_one_null_part_is_dropped(spark):
    df = spark.createDataFrame([(1, "a"), (None, "b"), (2, None), (3, "")], "k1 bigint, k2 string")
    assert rows(drop_null_keys(df, ["k1", "k2"])) == rows([(1, "a"), (3, "")])


def test_dedup_keeps_the_same_whole_row_whatever_the_order(spark):
    data = [(1, "b", None), (1, "a", "z"), (1, "a", "y"), (1, None, "x"), (None, "q", "w"), (None, "p", "v"),
            (2, "c", "c")]
    schema = "k bigint, s string, t string"
    expected = rows([(1, "a", "y"), (None, "p", "v"), (2, "c", "c")])
    for seed in range(4):
        shuffled = data[:]
        random.Random(seed).shuffle(shuffled)
        df = spark.createDataFrame(shuffled, schema).repartition(1 + seed)
        out = dedup(df, ["k"], ["s"])
        assert rows(out) == expected
        assert rows(dedup(out, ["k"], ["s"])) == expected


def test_nulls_sort_last_and_text_by_code_point(spark):
    schema = "k bigint, s string"
    df = spark.createDataFrame([(1, None), (1, "é"), (1, "z"), (1, "Z")], schema)
    assert rows(dedup(df, ["k"], ["s"])) == [(1, "Z")]
    df = spark.createDataFrame([(1, None), (1, "é"), (1, "z")], schema)
    assert rows(dedup(df, ["k"], ["s"])) == [(1, "z")]


def test_clean_orders_does_not_trim_or_recase(spark):
    df = spark.createDataFrame([(1, None, None, None, "shipped ", None, 5)], ORDER_HEADERS.schema)
    assert rows(clean(df, ORDER_HEADERS))[0][4] == "shipped "


def test_fact_keeps_orphan_lines_with_null_order_columns(spark):
    import datetime as dt
    from decimal import Decimal
    lines = spark.createDataFrame([(7, "P1", 2, Decimal("1.50"), 1, None), (8, "P2", 1, Decimal("2.00"), 1, None)],
                                  ORDER_LINES.schema)
    orders = spark.createDataFrame([(7, dt.date(2024, 1, 1), dt.date(2024, 1, 8), None, "Shipped", None, 3)],
                                   ORDER_HEADERS.schema)
    got = {r["orderNumber"]: r for r in star.fact_sales(lines, orders).collect()}
    assert got[7]["customerNumber"] == 3 and got[7]["totalPrices"] == Decimal("3.00")
    assert got[8]["customerNumber"] is None and got[8]["status"] is None
