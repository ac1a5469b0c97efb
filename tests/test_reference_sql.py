"""Each job against its reference SQL, run by DuckDB over the same input tables."""

import pytest

from helpers import rows
from wareflow.queries import  landing, quality


@pytest.fixture(scope="module")
def dirty(data_root):
    """A small copy of the tables with nulls, repeated rows and repeated keys, when present."""
    import os

    import duckdb
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no dirty copy of the tables")
    con = duckdb.connect()
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return folder, con


def test_stored_rules_match_running_them_in_duckdb(spark, small, duck):
    report = {r["rule_id"]: r for r in quality.dq_run_rules(spark, small).collect()}
    rules = duck.execute("SELECT rule_id, sql FROM quality_rules WHERE stage = 'before'").fetchall()
    for rule_id, sql in rules:
        if sql is None:
            assert rule_id not in report
            continue
        try:
            expected = duck.execute(sql).fetchall()
            ok = len(expected) == 1 and len(expected[0]) == 1
        except Exception:
            ok = False
        got = report[rule_id]
        assert got["failed"] is (not ok)
        if ok:
            assert got["issue_count"] == expected[0][0]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_approx_distinct_keys_within_three_percent(spark, data_root, scale):
    import os

    import duckdb
    folder = os.path.join(data_root, scale)
    duck = duckdb.connect()
    for name in ("customers", "products", "product_lines", "order_headers", "order_lines", "payments"):
        duck.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    small = folder
    exact = dict(duck.execute("""
        SELECT 'customers', count(DISTINCT customerNumber) FROM customers
        UNION ALL SELECT 'products', count(DISTINCT productCode) FROM products
        UNION ALL SELECT 'product_lines', count(DISTINCT productLine) FROM product_lines
        UNION ALL SELECT 'order_headers', count(DISTINCT orderNumber) FROM order_headers
        UNION ALL SELECT 'order_lines', count(*) FROM (SELECT DISTINCT orderNumber, productCode FROM order_lines
                                                     WHERE orderNumber IS NOT NULL AND productCode IS NOT NULL)
        UNION ALL SELECT 'payments', count(*) FROM (SELECT DISTINCT customerNumber, checkNumber FROM payments
                                                   WHERE customerNumber IS NOT NULL AND checkNumber IS NOT NULL)
    """).fetchall())
    got = {r["table_name"]: r["approx_keys"] for r in quality.approx_distinct_keys(spark, small).collect()}
    assert set(got) == set(exact)
    for name, n in exact.items():
        assert abs(got[name] - n) <= 0.03 * n, name


def test_rejected_landing_records(spark, small, duck):
    rejected = landing.landing_rejects(spark, small)
    assert rejected.count() == duck.execute(landing.ORDERS_REJECTED_COUNT_SQL).fetchone()[0]
    assert rejected.where("reason = '' OR line_no < 2").count() == 0
