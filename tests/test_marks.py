"""High-water marks and incremental extraction."""

import datetime as dt

import pytest

from helpers import rows
from wareflow.model import LOAD_MARKS
from wareflow.operators import watermarks
from wareflow.operators.incremental import child_past_mark, cursor_rank, past_mark, up_to


def control(spark, data):
    return spark.createDataFrame(data, LOAD_MARKS.schema)


def test_rows_before_on_after_the_mark_and_null_cursor(spark):
    df = spark.createDataFrame([(1, dt.date(2024, 1, 1)), (2, dt.date(2024, 1, 2)), (3, dt.date(2024, 1, 3)),
                                (4, None)], "id int, d date")
    assert rows(past_mark(df, "d", dt.date(2024, 1, 2))) == [(3, dt.date(2024, 1, 3))]
    assert past_mark(df, "d", None).count() == 4


def test_lookup_errors(spark):
    c = control(spark, [("orders", "orderDate", "2024-01-01"), ("customers", None, None)])
    assert watermarks.lookup(c, "orders", "incremental") == ("orderDate", dt.date(2024, 1, 1))
    with pytest.raises(watermarks.MarkError):
        watermarks.lookup(c, "customers", "incremental")
    with pytest.raises(watermarks.MarkError):
        watermarks.lookup(c, "unknown", "incremental")
    assert watermarks.lookup(c, "customers", "full") == (None, None)


def test_advance_never_lowers_and_skips_empty(spark):
    c = control(spark, [("a", "d", "2024-05-01"), ("b", "d", None), ("c", None, None)])
    out = watermarks.advance(c, {"a": "2024-04-01", "b": "2024-02-02", "c": None})
    assert rows(out) == rows([("a", "d", "2024-05-01"), ("b", "d", "2024-02-02"), ("c", None, None)])


def test_seed_adds_only_missing_tables(spark):
    c = control(spark, [("order_headers", "orderDate", "2024-09-30")])
    out = {r["table_name"]: r for r in watermarks.seed(c, watermarks.defaults(spark)).collect()}
    assert len(out) == 6
    assert out["order_headers"]["last_extracted_value"] == "2024-09-30"
    assert out["payments"]["load_column"] == "paymentDate" and out["products"]["load_column"] is None


def test_child_extract_uses_parent_date(spark):
    lines = spark.createDataFrame([(1, "a", dt.date(2000, 1, 1)), (2, "b", dt.date(2030, 1, 1)), (9, "c", None)],
                                  "orderNumber bigint, productCode string, orderDate date")
    orders = spark.createDataFrame([(1, dt.date(2024, 3, 1)), (2, dt.date(2023, 1, 1)), (1, dt.date(2024, 4, 1))],
                                   "orderNumber bigint, orderDate date")
    out = child_past_mark(lines, orders, "orderNumber", "orderDate", dt.date(2024, 1, 1))
    assert rows(out) == rows([(1, "a", dt.date(2024, 3, 1)), (1, "a", dt.date(2024, 4, 1))])


def test_two_incremental_runs_equal_one_full_run(spark):
    data = [(i, dt.date(2024, 1, 1) + dt.timedelta(days=i % 40)) for i in range(200)]
    df = spark.createDataFrame(data, "id int, d date")
    cut = dt.date(2024, 1, 20)
    first = up_to(df, "d", None, cut)
    second = up_to(df, "d", cut, dt.date(2030, 1, 1))
    assert rows(first.unionByName(second)) == rows(df)


def test_cursor_rank_is_dense_and_newest_first(spark):
    df = spark.createDataFrame([(1, dt.date(2024, 1, 3)), (2, dt.date(2024, 1, 1)), (3, dt.date(2024, 1, 3)),
                                (4, dt.date(2024, 1, 2))], "id int, d date")
    got = {r["id"]: r["cursor_rank"] for r in cursor_rank(df, "d").collect()}
    assert got == {1: 1, 3: 1, 4: 2, 2: 3}


def test_cursor_rank_across_many_ranges_equals_dense_rank(spark):
    import random
    rnd = random.Random(5)
    base = dt.date(2020, 1, 1)
    data = [(i, base + dt.timedelta(days=rnd.randint(0, 700)) if i % 50 else None) for i in range(3000)]
    data += [(3000 + i, base) for i in range(1000)]  # one hot date holding a quarter of the rows
    df = spark.createDataFrame(data, "id int, d date").repartition(7)
    got = {r["id"]: r["cursor_rank"] for r in cursor_rank(df, "d").collect()}
    distinct_desc = sorted({d for _, d in data if d is not None}, reverse=True)
    rank = {d: i + 1 for i, d in enumerate(distinct_desc)}
    assert got == {i: (rank[d] if d is not None else None) for i, d in data}
