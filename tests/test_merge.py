"""Keyed upsert semantics on small hand-built tables."""

import pytest

from helpers import rows
from wareflow.operators.merge import MergeConflictError, source_conflicts, upsert

SCHEMA = "k bigint, a string, b string"


def test_update_insert_and_untouched(spark):
    target = spark.createDataFrame([(1, "old", "keep"), (2, "t2", "t2b")], SCHEMA)
    source = spark.createDataFrame([(1, "new", "src"), (3, "ins", "insb")], SCHEMA)
    out = upsert(target, source, ["k"], ["a"])
    assert rows(out) == rows([(1, "new", "keep"), (2, "t2", "t2b"), (3, "ins", "insb")])


def test_matched_null_update_becomes_null(spark):
    target = spark.createDataFrame([(1, "old", "x")], SCHEMA)
    source = spark.createDataFrame([(1, None, "y")], SCHEMA)
    assert rows(upsert(target, source, ["k"], ["a", "b"])) == [(1, None, "y")]


def test_null_keys_never_match_and_both_remain(spark):
    target = spark.createDataFrame([(None, "t", "t")], SCHEMA)
    source = spark.createDataFrame([(None, "s", "s")], SCHEMA)
    assert rows(upsert(target, source, ["k"])) == rows([(None, "t", "t"), (None, "s", "s")])


def test_repeated_target_rows_are_each_updated(spark):
    target = spark.createDataFrame([(1, "a1", "b1"), (1, "a2", "b2")], SCHEMA)
    source = spark.createDataFrame([(1, "new", "z")], SCHEMA)
    assert rows(upsert(target, source, ["k"], ["a"])) == rows([(1, "new", "b1"), (1, "new", "b2")])


def test_duplicate_source_rows_first_mode_keeps_smallest(spark):
    target = spark.createDataFrame([(1, "old", "x")], SCHEMA)
    source = spark.createDataFrame([(1, "zz", "p"), (1, "aa", "q"), (2, "n2", "r"), (2, "n1", "s")], SCHEMA)
    out = upsert(target, source, ["k"], ["a", "b"], source_order=["a"])
    assert rows(out) == rows([(1, "aa", "q"), (2, "n1", "s")])


def test_duplicate_source_rows_error_mode(spark):
    target = spark.createDataFrame([(1, "old", "x")], SCHEMA)
    source = spark.createDataFrame([(1, "a", "p"), (1, "b", "q")], SCHEMA)
    with pytest.raises(MergeConflictError):
        upsert(target, source, ["k"], on_duplicate="error")
    assert rows(source_conflicts(target, source, ["k"])) == [(1, 2)]


def test_two_source_rows_for_a_new_key_are_not_a_conflict(spark):
    target = spark.createDataFrame([(1, "old", "x")], SCHEMA)
    source = spark.createDataFrame([(2, "a", "p"), (2, "b", "q")], SCHEMA)
    assert source_conflicts(target, source, ["k"]).count() == 0
    assert rows(upsert(target, source, ["k"], on_duplicate="error")) == rows(
        [(1, "old", "x"), (2, "a", "p"), (2, "b", "q")])


def test_insert_only_column_keeps_old_value(spark):
    target = spark.createDataFrame([(1, "old", "first")], SCHEMA)
    source = spark.createDataFrame([(1, "new", "changed")], SCHEMA)
    assert rows(upsert(target, source, ["k"], ["a"])) == [(1, "new", "first")]


def test_composite_key_with_null_part_is_appended(spark):
    schema = "k1 bigint, k2 string, v int"
    target = spark.createDataFrame([(1, "x", 1)], schema)
    source = spark.createDataFrame([(1, None, 2), (1, "x", 3)], schema)
    assert rows(upsert(target, source, ["k1", "k2"])) == rows([(1, "x", 3), (1, None, 2)])


def test_unique_target_path_equals_general_path(spark):
    target = spark.createDataFrame([(1, "a", "b"), (2, "c", "d"), (4, "e", "f")], SCHEMA)
    source = spark.createDataFrame([(1, None, "z"), (3, "n", "m")], SCHEMA)
    general = upsert(target, source, ["k"], ["a"], on_duplicate="unique")
    single = upsert(target, source, ["k"], ["a"], on_duplicate="unique", unique_target=True)
    assert rows(general) == rows(single)


def test_merging_unique_batch_twice_equals_once(spark):
    target = spark.createDataFrame([(1, "a", "b"), (2, "c", "d")], SCHEMA)
    source = spark.createDataFrame([(2, "x", "y"), (5, "p", "q")], SCHEMA)
    once = upsert(target, source, ["k"])
    twice = upsert(once, source, ["k"])
    assert rows(once) == rows(twice)
