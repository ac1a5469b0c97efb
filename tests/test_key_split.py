"""Keeping rows that a batch cannot match out of joins and shuffles."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import rows
from wareflow.operators.joins import split_by_keys
from wareflow.operators.merge import upsert
from wareflow.sources import fs, monthly
from wareflow.sources.monthly import MonthlyTable


@pytest.fixture()
def large(spark):
    return spark.range(20_000).select(F.when(F.col("id") > 4, F.col("id")).alias("k"), F.col("id").cast("string").alias("p"), F.lit("old").alias("v"))


def test_a_split_loses_no_match_and_no_row(spark, large):
    batch = large.where("k % 1000 = 7").select("k", "p").union(spark.createDataFrame([(None, "x"), (-1, None)], "k bigint, p string"))
    near, far = split_by_keys(large, batch, ["k", "p"])
    assert near.columns == far.columns == large.columns
    assert near.count() < 60 and near.join(batch, ["k", "p"]).count() == 20
    assert rows(near.union(far)) == rows(large)


def test_keys_of_another_type_are_not_split(spark, large):
    near, far = split_by_keys(large, large.select(F.col("k").cast("int")), ["k"])
    assert near.count() == 20_000 and far.count() == 0


@pytest.mark.parametrize("unique", [False, True])
def test_a_partial_upsert_is_an_upsert(spark, large, unique):
    large = large.where("k is not null") if unique else large.union(large.where("k = 7"))
    batch = spark.createDataFrame([(7, "7", "new"), (8, "other", "new"), (None, "x", "new")], "k bigint, p string, v string")
    whole = upsert(large, batch, ["k", "p"], unique_target=unique)
    assert rows(upsert(large, batch, ["k", "p"], unique_target=unique, partial=True)) == rows(whole)


def test_rows_that_stay_in_their_months_are_not_shuffled(spark, scratch, monkeypatch):
    day = dt.date(2024, 5, 3)
    new = lambda *ids: spark.createDataFrame([(i, day) for i in ids], "id bigint, day date")
    stored = MonthlyTable(spark, f"{scratch}/t", new(1).schema, "day")
    stored.replace(new(1, 2))
    files = lambda: [f for f in fs.list_names(spark, f"{stored.rows}/day_month=2024-05") if f.startswith("part-")]
    stored.replace(new(3), ["2024-05"], staying=stored.read())
    assert rows(stored.read().select("id")) == [(1,), (2,), (3,)]
    # From time to time the files of a month are merged.
    monkeypatch.setattr(monthly, "UPDATES_PER_MERGE", 1)
    stored.replace(new(4), ["2024-05"], staying=stored.read())
    assert rows(stored.read().select("id")) == [(1,), (2,), (3,), (4,)] and len(files()) == 1


def test_only_the_first_rows_of_a_table_are_not_grouped_by_month(spark, scratch):
    many = spark.range(60).select("id", F.lit("2024-05-03").cast("date").alias("day")).repartition(3)
    stored = MonthlyTable(spark, f"{scratch}/first", many.schema, "day")
    files = lambda: [f for f in fs.list_names(spark, f"{stored.rows}/day_month=2024-05") if f.startswith("part-")]
    stored.replace(many)
    assert len(files()) == 3 and stored.read().count() == 60
    stored.replace(many, ["2024-05"])
    assert len(files()) == 1 and stored.read().count() == 60
