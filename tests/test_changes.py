"""Differences between two states of a table, and tables stored by month that take them over."""

import datetime as dt
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from helpers import rows
from wareflow.model import PROCESSED_ZONE, RAW_ZONE
from wareflow.operators.changes import changed_rows, differing_months, in_months
from wareflow.plans import star
from wareflow.plans.jobs import MONTH_PARTITIONED, load_raw_table, merge_batch_into_raw, open_warehouse, published_changes, update_processed_table
from wareflow.plans.jobs import extract_changed_months
from wareflow.queries.inputs import table
from wareflow.sources import fs
from wareflow.sources.monthly import MonthlyTable

SCHEMA = "id int, day date, a string, b string"
MAY, JUNE, JULY = dt.date(2024, 5, 3), dt.date(2024, 6, 30), dt.date(2024, 7, 1)


def number(day):
    return day.year * 12 + day.month - 1


def frame(spark, data):
    return spark.createDataFrame(data, SCHEMA)


def test_months_differ_by_whole_rows_and_their_counts(spark):
    left = [(1, MAY, "x", None), (2, JUNE, "x", "y"), (3, JULY, "x", "y"), (3, JULY, "x", "y"), (4, None, "x", "y")]
    same = frame(spark, list(reversed(left)))
    assert differing_months(frame(spark, left), same, "day") == []
    # A value in the other column, a repeated row less, a changed row without a date.
    right = [(1, MAY, None, "x"), (2, JUNE, "x", "y"), (3, JULY, "x", "y"), (4, None, "x", "z")]
    assert set(differing_months(frame(spark, left), frame(spark, right), "day")) == {number(MAY), number(JULY), None}
    assert differing_months(frame(spark, left[:1]), frame(spark, []), "day") == [number(MAY)]


def test_neighbouring_months_become_one_pushed_range(spark, small):
    orders = table(spark, small, "order_headers")
    months = [2022 * 12 + 11, 2023 * 12, 2023 * 12 + 1, 2024 * 12 + 5]
    got = orders.where(in_months("orderDate", months))
    expected = orders.where(F.date_format("orderDate", "yyyy-MM").isin("2022-12", "2023-01", "2023-02", "2024-06"))
    assert rows(got) == rows(expected) != []
    plan = got._jdf.queryExecution().toString()
    assert "GreaterThanOrEqual(orderDate,2022-12-01)" in plan and "LessThan(orderDate,2023-03-01)" in plan
    assert orders.where(in_months("orderDate", [])).count() == 0


def test_changed_rows_compare_nulls(spark):
    old = frame(spark, [(1, MAY, "x", None), (2, JUNE, None, None), (3, JULY, "x", "y")])
    new = frame(spark, [(1, MAY, "x", None), (2, None, None, None), (4, JULY, None, None)])
    got = changed_rows(old, new, ["id"], ["day"])
    assert rows(got) == rows([(2, None, None, None, "changed", JUNE), (4, JULY, None, None, "added", None)])


@pytest.fixture()
def monthly(spark, scratch):
    stored = MonthlyTable(spark, f"{scratch}/t", frame(spark, []).schema, "day")
    stored.replace(frame(spark, [(1, MAY, "x", "y"), (2, JUNE, "x", "y"), (3, None, "x", "y")]))
    return stored


def files(stored):
    return {(m, f) for m in fs.list_names(stored.spark, stored.rows) if "=" in m
            for f in fs.list_names(stored.spark, f"{stored.rows}/{m}") if f.startswith("part-")}


def test_an_update_replaces_its_months_alone(spark, monthly):
    before = files(monthly)
    # The row without a date gets one, so its old month is left empty.
    monthly.replace(monthly.read(["2024-05", None]).withColumn("day", F.lit(MAY)), ["2024-05", None], tag="run")
    assert rows(monthly.read()) == rows([(1, MAY, "x", "y"), (2, JUNE, "x", "y"), (3, MAY, "x", "y")])
    assert {f for f in before if "2024-06" in f[0]} == {f for f in files(monthly) if "2024-06" in f[0]}
    assert monthly.read([None]).count() == 0 and monthly.read(["2024-05"]).count() == 2
    assert monthly.updates()[-1].endswith("_run")
    monthly.replace(frame(spark, []))
    assert monthly.read().count() == 0


def test_first_rows_are_written_once(spark, monthly):
    assert not fs.exists(spark, f"{monthly.path}/staged") and len(monthly.updates()) == 1


def test_a_failed_first_write_can_be_repeated(spark, scratch):
    stored = MonthlyTable(spark, f"{scratch}/t", frame(spark, []).schema, "day")
    good = frame(spark, [(1, MAY, "x", "y"), (2, JUNE, "x", "y")])
    with pytest.raises(Exception, match="made-up failure"):
        stored.replace(good.withColumn("a", F.when(F.col("id") == 2, F.raise_error(F.lit("made-up failure"))).otherwise(F.col("a"))))
    assert not stored.updates()
    stored.replace(good)
    assert rows(stored.read()) == rows(good)


def test_stored_tables_are_smaller_than_files_written_for_speed(spark, scratch):
    many = spark.range(50_000).selectExpr("id * 7919 % 50000 AS id", "date'2024-05-03' AS day", "concat('S', id * 31 % 9973) AS code").coalesce(1)
    many.write.parquet(f"{scratch}/fast", compression="snappy")
    stored = MonthlyTable(spark, f"{scratch}/small", many.schema, "day")
    stored.replace(many)
    size = lambda folder: sum(f.stat().st_size for f in Path(folder.removeprefix("file:")).rglob("*.parquet"))
    assert 0 < size(stored.rows) < 0.9 * size(f"{scratch}/fast")
    assert stored.read().exceptAll(many).isEmpty() and stored.read().count() == 50_000


def test_a_failed_write_keeps_the_table(spark, monthly):
    before = rows(monthly.read())
    bad = monthly.read().withColumn("a", F.when(F.col("id") == 2, F.raise_error(F.lit("made-up failure"))).otherwise(F.col("a")))
    with pytest.raises(Exception, match="made-up failure"):
        monthly.replace(bad)
    assert rows(monthly.read()) == before


def test_a_stopped_update_is_carried_out_later(spark, monthly, monkeypatch):
    def stop(self, update):
        raise RuntimeError("simulated stop")

    with monkeypatch.context() as patched:
        patched.setattr(MonthlyTable, "_carry_out", stop)
        with pytest.raises(RuntimeError):
            monthly.replace(frame(spark, [(9, JULY, "x", "y")]), ["2024-06", "2024-07"])
    again = MonthlyTable(spark, monthly.path, frame(spark, []).schema, "day")
    assert rows(again.read().select("id")) == rows([(1,), (3,), (9,)])


def test_a_late_order_moves_its_lines_and_leaves_other_months_alone(spark, small, scratch):
    wh = open_warehouse(spark, scratch, small, month_partitions=True)
    lines, orders = table(spark, small, "order_lines"), table(spark, small, "order_headers")
    update_processed_table(spark, wh, "fact_sales")
    orphan = wh.read(PROCESSED_ZONE, "fact_sales").where("orderDate is null").first()["orderNumber"]
    before = files(wh.monthly(PROCESSED_ZONE, "fact_sales"))
    late = orders.where("orderNumber is not null").limit(1).withColumns(
        {"orderNumber": F.lit(orphan), "orderDate": F.lit(JUNE)})  # a made-up order for lines that had none
    merge_batch_into_raw(spark, wh, "order_headers", late)
    fact = update_processed_table(spark, wh, "fact_sales", {"order_headers": late.select("orderNumber")})
    assert rows(fact) == rows(star.fact_sales(lines, wh.read(RAW_ZONE, "order_headers")))
    assert fact.groupBy("orderNumber", "productCode").count().where("count > 1").isEmpty()
    changed = {m for m, _ in before ^ files(wh.monthly(PROCESSED_ZONE, "fact_sales"))}
    assert changed == {"orderDate_month=2024-06", "orderDate_month=__HIVE_DEFAULT_PARTITION__"}
    assert {(r["orderNumber"], r["change"]) for r in published_changes(spark, wh, "fact_sales").collect()} == {(orphan, "changed")}
    update_processed_table(spark, wh, "fact_sales", {"order_headers": late.select("orderNumber")})
    assert published_changes(spark, wh, "fact_sales").isEmpty()
    assert "fact_sales" in MONTH_PARTITIONED


def test_an_old_order_changed_at_its_source_is_found_and_loads(spark, small, scratch):
    wh = open_warehouse(spark, scratch, small)
    orders = table(spark, small, "order_headers")
    oldest = orders.where("orderNumber is not null").orderBy("orderDate", "orderNumber").first()
    source = orders.withColumn("status", F.when(F.col("orderNumber") == oldest["orderNumber"], "Reopened").otherwise(F.col("status")))
    landed = extract_changed_months(spark, wh, "order_headers", source).landing
    month = F.date_format("orderDate", "yyyy-MM") == oldest["orderDate"].strftime("%Y-%m")
    assert landed.rows == orders.where(month).count() < orders.count()
    loaded = load_raw_table(spark, wh, "order_headers", landed.path)
    assert {r["status"] for r in loaded.where(F.col("orderNumber") == oldest["orderNumber"]).collect()} == {"Reopened"}
    assert extract_changed_months(spark, wh, "order_headers", wh.read(RAW_ZONE, "order_headers")).landing.rows == 0


def test_payments_settle_the_oldest_orders_first(spark):
    sales = spark.createDataFrame(
        [(1, 7, MAY, "Shipped", Decimal(60)), (1, 7, MAY, "Shipped", Decimal(40)), (2, 7, JUNE, None, Decimal(50)),
         (3, 7, JULY, "Shipped", Decimal(30)), (4, 7, MAY, " Cancelled", Decimal(9)), (5, 8, MAY, "Shipped", Decimal(5)),
         (6, None, MAY, "Shipped", Decimal(5)), (7, 8, MAY, "Shipped", None)],
        "orderNumber long, customerNumber long, orderDate date, status string, totalPrices decimal(10,2)")
    # Paid 170 in all, 10 of it undated; a refund follows the day on which the second order was covered.
    payments = spark.createDataFrame(
        [(7, MAY, Decimal(100)), (7, JUNE, Decimal(70)), (7, JULY, Decimal(-10)), (7, None, Decimal(10)), (7, JULY, None)],
        "customerNumber long, paymentDate date, amount decimal(10,2)")
    got = {r["orderNumber"]: (int(r["paid"]), int(r["owed"]), r["settledOn"]) for r in star.settled_orders(sales, payments).collect()}
    assert got == {1: (100, 0, MAY), 2: (50, 0, JUNE), 3: (20, 10, None), 5: (0, 5, None)}


def test_a_refund_never_unsettles_an_order(spark):
    sales = spark.createDataFrame([(n, 1, day, "Shipped", Decimal(10)) for n, day in ((1, MAY), (2, JUNE), (3, JULY), (4, None))],
                                  "orderNumber long, customerNumber long, orderDate date, status string, totalPrices decimal(10,2)")
    paid = [(MAY, 12), (JUNE, -5), (JULY, 3), (dt.date(2024, 8, 1), 20), (None, 10)]
    payments = spark.createDataFrame([(1, day, Decimal(n)) for day, n in paid], "customerNumber long, paymentDate date, amount decimal(10,2)")
    settled = star.settled_orders(sales, payments)
    assert {r["orderNumber"]: r["settledOn"] for r in settled.collect()} == {1: MAY, 2: dt.date(2024, 8, 1), 3: dt.date(2024, 8, 1), 4: None}
    # No order carries the list of all days on which its customer paid.
    assert "collect_list" not in settled._jdf.queryExecution().optimizedPlan().toString()
