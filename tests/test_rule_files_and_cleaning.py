"""Rule files and builds with cleaning queries of the caller's own."""

import json
import logging
from concurrent.futures import ThreadPoolExecutor

import pytest

from helpers import rows
from wareflow.operators.quality import read_rules
from wareflow.plans.jobs import build_processed_table, open_warehouse, rule_set
from wareflow.session import work_dir


def rule_file(tmp_path, content):
    path = tmp_path / "rules.json"
    path.write_text(content if isinstance(content, str) else json.dumps(content, indent=2))
    return str(path)


def test_rules_keep_their_place_and_text(spark, tmp_path, caplog):
    path = rule_file(tmp_path, {
        "fact_sales": [{"rule": "a \"quoted\"\nlabel", "sql": "SELECT 1"}, {"rule": "later"}],
        "products": [{"sql": "SELECT COUNT(*) FROM products", "rule": "é"}], "offices": []})
    with caplog.at_level(logging.WARNING):
        got = read_rules(spark, path).collect()
    assert sorted(tuple(r)[1:] for r in got) == [
        ("fact_sales", "after", 1, "a \"quoted\"\nlabel", "SELECT 1"), ("fact_sales", "after", 2, "later", None),
        ("products", "before", 1, "é", "SELECT COUNT(*) FROM products")]
    assert len({r["rule_id"] for r in got}) == 3
    assert "offices" in caplog.text


def test_builds_with_different_queries_run_at_once(spark, small):
    spark.sql("SELECT 'caller' AS productCode").createOrReplaceTempView("products")
    query = "SELECT min(productCode) AS productCode, '{0}' AS productName, productLine, NULL AS productScale, NULL AS productVendor, " \
            "NULL AS productDescription, CAST(count(*) AS INT) AS quantityInStock, max(buyPrice) AS buyPrice, max(MSRP) AS MSRP " \
            "FROM products WHERE productCode IS NOT NULL GROUP BY productLine"

    def build(label):
        wh = open_warehouse(spark, work_dir(spark, label), small)
        result, report = build_processed_table(spark, wh, "dim_products", rule_set(wh), cleaning={"products": query.format(label)})
        return {r["productName"] for r in result.collect()}, report.count()

    with ThreadPoolExecutor(2) as pool:
        first, second = pool.map(build, ["one", "two"])
    assert first[0] == {"one"} and second[0] == {"two"} and first[1] == second[1] > 5
    assert [r[0] for r in spark.sql("SELECT * FROM products").collect()] == ["caller"]
    spark.catalog.dropTempView("products")


def test_query_for_a_table_that_is_no_input(spark, small):
    wh = open_warehouse(spark, work_dir(spark, "wrong"), small)
    with pytest.raises(ValueError, match="not built from"):
        build_processed_table(spark, wh, "dim_products", cleaning={"customers": "SELECT 1"})
