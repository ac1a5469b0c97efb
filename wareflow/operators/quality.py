"""Data-quality checks.

Two kinds:

* stored rules: free-form SQL queries whose single cell is an issue count, run
  against tables by name.  Each rule runs on its own, so one broken rule becomes one
  failed row while the rest still run, and findings never stop a load.  Rules are
  submitted concurrently from a small thread pool: they are independent Spark jobs
  and the scheduler interleaves their tasks.
* built-in checks over a table's spec (null keys, repeated keys, out-of-range values,
  over-long text, approximate key cardinality), each a single aggregate per table so
  every table is scanned once per check with only the columns it needs.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wareflow.model import PROCESSED_TABLES
from wareflow.operators.clean import all_present, any_missing

log = logging.getLogger(__name__)

RULE_REPORT_SCHEMA = T.StructType([
    T.StructField("rule_id", T.LongType()),
    T.StructField("stage", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("rule", T.StringType()),
    T.StructField("issue_count", T.LongType()),
    T.StructField("failed", T.BooleanType()),
    T.StructField("error", T.StringType()),
])

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def read_rules(spark: SparkSession, path: str) -> DataFrame:
    """The rules of a JSON file as a rule table.

    The file holds one object: each member is named for a table and lists its rules in
    order, as objects with ``rule`` (a label) and ``sql`` (which may be missing).  Rules of
    processed tables are checked after a build, all others before it.  Fails on a file that
    is missing or holds anything else; warns about a table whose list is empty.
    """
    rules = "map<string, array<struct<rule: string, sql: string>>>"
    text = spark.read.text(path, wholetext=True)
    listed = text.select(F.explode(F.from_json("value", rules, {"mode": "FAILFAST"})).alias("table_name", "rules"))
    placed = listed.select("table_name", F.posexplode_outer("rules").alias("place", "item"))
    for row in placed.where("item is null").collect():  # a rule file is a small control file
        log.warning("no rules for table %s", row["table_name"])
    return placed.where("item is not null").select(
        # One file is one partition, in which these ids count up.
        (F.monotonically_increasing_id() + 1).alias("rule_id"), "table_name",
        F.when(F.col("table_name").isin(list(PROCESSED_TABLES)), "after").otherwise("before").alias("stage"),
        (F.col("place") + 1).alias("position"), "item.rule", "item.sql")


def _run_one(spark: SparkSession, sql: str) -> tuple[int | None, bool, str | None]:
    """Issue count of one rule, or a failure with its reason."""
    try:
        result = spark.sql(sql)
        fields = result.schema.fields
        if len(fields) != 1 or not isinstance(fields[0].dataType, _INTEGRAL):
            return None, True, "result is not one integer column"
        rows = result.take(2)
        if len(rows) != 1:
            return None, True, f"result has {len(rows)} rows, not one"
        value = rows[0][0]
        return (None if value is None else int(value)), False, None
    except Exception as exc:  # a broken rule is reported, never raised
        return None, True, f"{type(exc).__name__}: {exc}"


def run_rules(
    spark: SparkSession,
    rules: DataFrame,
    tables: Mapping[str, DataFrame],
    stages: Sequence[str] | None = None,
    parallelism: int = 4,
) -> DataFrame:
    """Run stored quality rules and return one report row per rule that has SQL.

    ``rules`` has columns ``rule_id, table_name, stage, position, rule, sql``; rules
    run in ``table_name, position`` order (concurrently, reported in that order).
    ``tables`` maps the names rules refer to onto DataFrames, registered as temp
    views.  A rule without SQL is skipped.  If the rule set cannot be read, every
    check is skipped with a warning and the report is empty.
    """
    try:
        chosen = rules
        if stages is not None:
            chosen = chosen.where(F.col("stage").isin(list(stages)))
        # The rule set is a small control table; only its rows reach the driver.
        specs = chosen.orderBy("table_name", "position", "rule_id").collect()
    except Exception as exc:
        log.warning("quality rules unreadable, skipping all checks: %s", exc)
        return spark.createDataFrame([], RULE_REPORT_SCHEMA)
    if not specs:
        log.warning("no quality rules to run")
    for name in sorted(set(tables) - {r["table_name"] for r in specs}):
        log.warning("no quality rules for table %s", name)
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    runnable = [r for r in specs if r["sql"] is not None]
    for r in specs:
        if r["sql"] is None:
            log.info("rule %s (%s) has no query; skipped", r["rule_id"], r["rule"])
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        results = list(pool.map(lambda r: _run_one(spark, r["sql"]), runnable))
    for name in tables:  # a later rule must not read this run's tables by accident
        spark.catalog.dropTempView(name)
    rows = []
    for r, (count, failed, error) in zip(runnable, results):
        if failed:
            log.warning("rule %s on %s failed: %s", r["rule_id"], r["table_name"], error)
        else:
            log.info("rule %s on %s: %s issue(s)", r["rule_id"], r["table_name"], count)
        rows.append((int(r["rule_id"]), r["stage"], r["table_name"], r["rule"], count, failed, error))
    return spark.createDataFrame(rows, RULE_REPORT_SCHEMA)


def _union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def null_key_rows(tables: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Per table, rows in which any key column is null: ``table_name, null_key_rows``."""
    return _union_all([
        df.agg(F.count_if(any_missing(keys)).cast("bigint").alias("null_key_rows"))
        .select(F.lit(name).alias("table_name"), "null_key_rows")
        for name, (df, keys) in tables.items()
    ])


def duplicate_key_list(df: DataFrame, keys: Sequence[str], count_name: str = "row_count") -> DataFrame:
    """Every key value held by two or more rows, with its row count.  Null key parts
    group with nulls in the same places; the count aggregates map-side first."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
            .where(F.col(count_name) > 1))


def duplicated_keys(tables: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Per table, the number of distinct key values held by two or more rows."""
    return _union_all([
        duplicate_key_list(df.select(*keys), keys)
        .agg(F.count(F.lit(1)).alias("duplicated_keys"))
        .select(F.lit(name).alias("table_name"), "duplicated_keys")
        for name, (df, keys) in tables.items()
    ])


def _unpivot(df: DataFrame, labels: Sequence[tuple[str, Column]], label: str, value: str) -> DataFrame:
    """One row per (label, aggregate) pair from a single-pass aggregate of ``df``."""
    agg = df.agg(*[c.alias(f"v{i}") for i, (_, c) in enumerate(labels)])
    arr = F.array(*[F.struct(F.lit(n).alias(label), F.col(f"v{i}").alias(value))
                    for i, (n, _) in enumerate(labels)])
    return agg.select(F.explode(arr).alias("r")).select("r.*")


# The three range rules on products: report label and predicate.
PRODUCT_RANGE_RULES = [
    ("quantityInStock < 0", "quantityInStock < 0"),
    ("buyPrice <= 0", "buyPrice <= 0"),
    ("MSRP <= 0", "MSRP <= 0"),
]


def range_violations(df: DataFrame, rules: Sequence[tuple[str, str | Column]] = PRODUCT_RANGE_RULES) -> DataFrame:
    """Rows where each predicate is true (null is never a violation), in one scan."""
    preds = [(n, F.expr(p) if isinstance(p, str) else p) for n, p in rules]
    return _unpivot(df, [(n, F.count_if(p).cast("bigint")) for n, p in preds], "rule", "violations")


def text_length_violations(tables: Mapping[str, tuple[DataFrame, Mapping[str, int]]]) -> DataFrame:
    """Per checked column, values with more characters than the declared limit.

    Length is in Unicode code points, spaces counted, nothing trimmed; null is never a
    violation.  One aggregate per table."""
    frames = []
    for name, (df, limits) in tables.items():
        agg = df.agg(*[F.count_if(F.char_length(c) > n).cast("bigint").alias(f"v{i}")
                       for i, (c, n) in enumerate(limits.items())])
        arr = F.array(*[F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"),
                                 F.lit(n).cast("int").alias("max_length"), F.col(f"v{i}").alias("violations"))
                        for i, (c, n) in enumerate(limits.items())])
        frames.append(agg.select(F.explode(arr).alias("r")).select("r.*"))
    return _union_all(frames)


def approx_distinct_keys(tables: Mapping[str, tuple[DataFrame, Sequence[str]]], lg_config_k: int = 16) -> DataFrame:
    """Per table, a HyperLogLog estimate of distinct non-null keys.

    Uses the DataSketches HLL aggregate: sketches merge map-side, so the cost is one
    scan of the key columns and a few kilobytes of shuffle per partition whatever the
    table size.  With ``lg_config_k`` = 16 (65,536 buckets) the relative standard error
    is about 0.4%.  A single integer key is sketched as it is; others (the sketch
    would skip empty text) are first hashed to 64 bits (collisions are negligible below billions of keys)."""
    frames = []
    for name, (df, keys) in tables.items():
        single = len(keys) == 1 and isinstance(df.schema[keys[0]].dataType, (T.LongType, T.IntegerType))
        key = F.col(keys[0]) if single else F.xxhash64(*keys)
        frames.append(df.where(all_present(keys))
                      .agg(F.hll_sketch_estimate(F.hll_sketch_agg(key, lg_config_k)).cast("double")
                           .alias("approx_keys"))
                      .select(F.lit(name).alias("table_name"), "approx_keys"))
    return _union_all(frames)
