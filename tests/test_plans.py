"""Plan shape: pushed-down cursor filters, map-side dedup, no Python in the plans."""

from wareflow.queries import extracts


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cursor_filter_reaches_the_scan(spark, small):
    text = plan(extracts.extract_incremental(spark, small))
    assert "PushedFilters: [IsNotNull(orderDate), GreaterThan(orderDate," in text


def test_dedup_limits_each_key_before_the_shuffle(spark, small):
    from wareflow.queries import cleaning
    df = cleaning.dedup_by_key(spark, small)
    text = df._jdf.queryExecution().sparkPlan().toString() + plan(df)
    assert "WindowGroupLimit" in text


def test_small_batch_merge_does_not_shuffle_the_target(spark, small):
    from wareflow.model import ORDER_LINES
    from wareflow.plans.jobs import merge_into_raw
    from wareflow.queries.inputs import table
    df = merge_into_raw(table(spark, small, "order_lines"), table(spark, small, "staged_order_lines"), ORDER_LINES)
    text = df._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastHashJoin" in text and "LeftSemi" in text
    # The only shuffles are of the batch (its deduplication) and of matched batch keys.
    assert "SortMergeJoin" not in text


def test_order_lines_move_once_for_the_fact(spark, small):
    from wareflow.plans import star
    from wareflow.queries.inputs import table
    fact = star.fact_sales(table(spark, small, "order_lines").hint("merge"), table(spark, small, "order_headers"))
    assert plan(fact).count("Exchange hashpartitioning") == 2  # lines and orders


def test_customers_join_monthly_sums_not_orders(spark, small):
    from wareflow.queries import reports
    text = reports.sales_by_month(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    below = text[text.index("Join LeftOuter, (customerNumber"):]
    group = below[below.index("Aggregate ["):].split("]")[0]
    assert "customerNumber" in group and "orderNumber" not in group


def test_upsert_of_whole_rows_reads_a_unique_target_once(spark):
    from wareflow.operators.merge import upsert
    target = spark.range(5).selectExpr("id", "id AS v")
    batch = spark.createDataFrame([(4, 40), (9, 90), (None, 1)], "id bigint, v bigint")
    merged = upsert(target, batch, ["id"], unique_target=True)
    assert {tuple(r) for r in merged.collect()} == {(0, 0), (1, 1), (2, 2), (3, 3), (4, 40), (9, 90), (None, 1)}
    optimized = merged._jdf.queryExecution().optimizedPlan().toString()
    assert "FullOuter" not in optimized and optimized.count("Range (0, 5") == 1
