"""The stored-rule runner: skips, failures and unreadable rule sets never stop a run."""

from wareflow.model import PROCESSED_ZONE, QUALITY_RULES_SCHEMA
from wareflow.operators.quality import run_rules
from wareflow.plans.jobs import build_processed_table, open_warehouse, rule_set
from wareflow.session import work_dir


def rules(spark, data):
    return spark.createDataFrame(data, QUALITY_RULES_SCHEMA)


def test_no_rules_gives_an_empty_report(spark):
    t = spark.createDataFrame([(1,)], "k int")
    assert run_rules(spark, rules(spark, []), {"t": t}).count() == 0


def test_skip_failures_and_counts(spark):
    t = spark.createDataFrame([(1,), (None,), (None,), (2,)], "k int")
    report = run_rules(spark, rules(spark, [
        (1, "t", "before", 1, "nulls", "SELECT COUNT(*) FROM t WHERE k IS NULL"),
        (2, "t", "before", 2, "no query yet", None),
        (3, "t", "before", 3, "missing column", "SELECT COUNT(*) FROM t WHERE nope > 1"),
        (4, "t", "before", 4, "listing", "SELECT k, COUNT(*) FROM t GROUP BY k"),
        (5, "t", "before", 5, "two rows", "SELECT 1 UNION ALL SELECT 2"),
        (6, "t", "before", 6, "runtime error", "SELECT CAST('x' AS INT)"),
    ]), {"t": t})
    got = {r["rule_id"]: (r["issue_count"], r["failed"]) for r in report.collect()}
    assert got == {1: (2, False), 3: (None, True), 4: (None, True), 5: (None, True), 6: (None, True)}


def test_unreadable_rule_set_skips_checks(spark, small):
    wh = open_warehouse(spark, work_dir(spark, "no-rules"), small)
    wh.origins[("control", "quality_rules")] = f"{wh.root}/missing/quality_rules.parquet"
    assert rule_set(wh) is None
    result, report = build_processed_table(spark, wh, "dim_customers", rule_set(wh))
    assert report.count() == 0
    assert wh.exists(PROCESSED_ZONE, "dim_customers") and result.count() > 0
