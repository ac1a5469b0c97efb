"""Refresh runs on disk: recovery after a stop, reruns and empty extracts."""

from helpers import rows
from pyspark.sql import functions as F

from wareflow.model import CONTROL_ZONE, PROCESSED_ZONE, RAW_ZONE, STAGED_BATCHES
from wareflow.operators import watermarks
from wareflow.plans.jobs import (
    extract_to_landing,
    land_staged_batches,
    open_warehouse,
    pending_runs,
    refresh_warehouse,
)
from wareflow.queries.inputs import table
from wareflow.session import work_dir

TABLES = [(RAW_ZONE, t) for t in ("order_headers", "order_lines", "customers", "products", "product_lines")] + [
    (PROCESSED_ZONE, t) for t in ("dim_customers", "dim_products", "fact_sales")] + [(CONTROL_ZONE, "load_marks")]


def batches(spark, folder):
    return {raw: table(spark, folder, staged) for raw, staged in STAGED_BATCHES.items()}


def snapshot(wh):
    return {t: rows(wh.read(*t)) for t in TABLES}


def test_resumed_refresh_equals_uninterrupted(spark, small):
    straight = open_warehouse(spark, work_dir(spark, "straight"), small)
    refresh_warehouse(spark, straight, batches(spark, small))
    expected = snapshot(straight)

    resumed = open_warehouse(spark, work_dir(spark, "resumed"), small)
    marks_before = rows(resumed.read(CONTROL_ZONE, "load_marks"))
    run_id = land_staged_batches(spark, resumed, batches(spark, small), batch_id="day 1")
    # The attempt stops here: nothing but the landing is visible, marks unchanged.
    assert pending_runs(spark, resumed) == [run_id]
    assert rows(resumed.read(CONTROL_ZONE, "load_marks")) == marks_before
    assert not resumed.exists(PROCESSED_ZONE, "fact_sales")
    result = refresh_warehouse(spark, resumed, batches(spark, small), batch_id="day 1")
    assert result.run_id == run_id
    assert snapshot(resumed) == expected
    assert pending_runs(spark, resumed) == []


def test_marks_advance_to_greatest_staged_order_date(spark, small, duck):
    wh = open_warehouse(spark, work_dir(spark, "marks"), small)
    refresh_warehouse(spark, wh, batches(spark, small))
    marks = {r["table_name"]: r["last_extracted_value"] for r in wh.read(CONTROL_ZONE, "load_marks").collect()}
    newest = duck.execute("SELECT strftime(max(orderDate), '%Y-%m-%d') FROM staged_orders").fetchone()[0]
    assert marks["order_headers"] == newest
    assert marks["payments"] is None


def test_second_refresh_changes_no_processed_row(spark, small):
    wh = open_warehouse(spark, work_dir(spark, "twice"), small)
    first = refresh_warehouse(spark, wh, batches(spark, small), resume=False)
    once = {t: rows(first.__getattribute__(t)) for t in ("fact_sales", "dim_customers", "dim_products")}
    second = refresh_warehouse(spark, wh, batches(spark, small), resume=False)
    assert {t: rows(second.__getattribute__(t)) for t in once} == once


def test_empty_incremental_extract_keeps_the_mark(spark, small):
    wh = open_warehouse(spark, work_dir(spark, "empty"), small)
    orders = table(spark, small, "order_headers")
    first = extract_to_landing(spark, wh, "order_headers", {"order_headers": orders})
    assert first.landing.rows > 0 and first.new_mark is not None
    again = extract_to_landing(spark, wh, "order_headers", {"order_headers": orders})
    assert again.landing.rows == 0 and again.new_mark is None
    _, mark = watermarks.lookup(wh.read(CONTROL_ZONE, "load_marks"), "order_headers")
    assert mark.isoformat() == first.new_mark


def test_staging_is_emptied_only_for_runs_landed_by_the_same_call(spark, small):
    from wareflow.sources import fs
    wh = open_warehouse(spark, work_dir(spark, "purge"), small)
    first = refresh_warehouse(spark, wh, batches(spark, small), resume=False)
    run = f"{wh.root}/landing/{first.run_id}"
    assert [n for n in fs.list_names(spark, run) if not n.startswith("_")] == []
    assert fs.exists(spark, f"{run}/_LOADED")

    other = open_warehouse(spark, work_dir(spark, "kept"), small)
    landed = land_staged_batches(spark, other, batches(spark, small))
    refresh_warehouse(spark, other, batches(spark, small), resume=True)
    kept = [n for n in fs.list_names(spark, f"{other.root}/landing/{landed}") if not n.startswith("_")]
    assert sorted(kept) == sorted(STAGED_BATCHES)


def test_incremental_build_equals_full_build(spark, small):
    from pyspark.sql import functions as F
    from wareflow.plans import star
    wh = open_warehouse(spark, work_dir(spark, "incremental"), small)
    full = batches(spark, small)
    # A first refresh with part of each batch, then a second with all of it: the second
    # rebuilds only what its batches touch.
    part = {t: df.where(F.hash(*df.columns[:1]) % 3 == 0) for t, df in full.items()}
    refresh_warehouse(spark, wh, part, resume=False)
    second = refresh_warehouse(spark, wh, full, resume=False)
    raw = {t: wh.read(RAW_ZONE, t) for t in ("order_headers", "order_lines", "customers", "products",
                                             "product_lines")}
    assert rows(second.fact_sales) == rows(star.fact_sales(raw["order_lines"], raw["order_headers"]))
    assert rows(second.dim_customers) == rows(star.dim_customers(raw["customers"]))
    assert rows(second.dim_products) == rows(star.dim_products(raw["products"], raw["product_lines"]))


def test_changes_of_a_run_stopped_before_its_build_reach_the_next_build(spark, small):
    from pyspark.sql import functions as F
    from wareflow.plans import star
    from wareflow.plans.jobs import load_landed_run, unbuilt_runs
    wh = open_warehouse(spark, work_dir(spark, "unbuilt"), small)
    full = batches(spark, small)
    refresh_warehouse(spark, wh, {t: df.limit(0) for t, df in full.items()}, resume=False)
    half = {t: df.where(F.hash(*df.columns[:1]) % 2 == 0) for t, df in full.items()}
    other = {t: df.where(F.hash(*df.columns[:1]) % 2 != 0) for t, df in full.items()}
    stopped = land_staged_batches(spark, wh, half)
    load_landed_run(spark, wh, stopped)  # merged into raw, then the run stops before its build
    assert unbuilt_runs(spark, wh) == [stopped]
    result = refresh_warehouse(spark, wh, other, resume=False)
    raw = {t: wh.read(RAW_ZONE, t) for t in ("order_headers", "order_lines")}
    assert rows(result.fact_sales) == rows(star.fact_sales(raw["order_lines"], raw["order_headers"]))
    assert unbuilt_runs(spark, wh) == []


def test_zone_tables_are_queryable_by_name(spark, small):
    wh = open_warehouse(spark, work_dir(spark, "views"), small)
    refresh_warehouse(spark, wh, batches(spark, small))
    frames = wh.register_views(PROCESSED_ZONE)
    assert sorted(frames) == ["dim_customers", "dim_products", "fact_sales"]
    assert spark.sql("SELECT count(*) FROM fact_sales").collect()[0][0] == frames["fact_sales"].count()
    assert "order_headers" in wh.tables(RAW_ZONE)


def test_failure_during_raw_merges_then_resume_equals_uninterrupted(spark, small, monkeypatch):
    import wareflow.plans.jobs as jobs
    straight = open_warehouse(spark, work_dir(spark, "straight2"), small)
    refresh_warehouse(spark, straight, batches(spark, small))
    expected = snapshot(straight)

    wh = open_warehouse(spark, work_dir(spark, "broken"), small)
    real = jobs.merge_into_raw

    def failing(target, batch, spec):
        if spec.name == "order_lines":
            raise RuntimeError("simulated executor loss during the order-lines merge")
        return real(target, batch, spec)

    monkeypatch.setattr(jobs, "merge_into_raw", failing)
    try:
        refresh_warehouse(spark, wh, batches(spark, small), batch_id="day 1")
        raise AssertionError("the refresh should have failed")
    except RuntimeError as exc:
        assert "simulated" in str(exc)
    monkeypatch.setattr(jobs, "merge_into_raw", real)
    # Marks have not moved and nothing was built.
    assert rows(wh.read(CONTROL_ZONE, "load_marks")) == rows(table(spark, small, "load_marks"))
    assert not wh.exists(PROCESSED_ZONE, "fact_sales")
    refresh_warehouse(spark, wh, batches(spark, small), batch_id="day 1")
    assert snapshot(wh) == expected


def test_an_uncommitted_version_is_never_read(spark, small):
    from wareflow.sources import fs
    wh = open_warehouse(spark, work_dir(spark, "versions"), small)
    first = wh.write(RAW_ZONE, "customers", table(spark, small, "customers").limit(3))
    # A newer version folder without a commit marker, as a write that died halfway leaves.
    fs.touch(spark, f"{wh.table_dir(RAW_ZONE, 'customers')}/v99999999999999999999/part-0.parquet")
    assert wh.current_path(RAW_ZONE, "customers") == first
    assert wh.read(RAW_ZONE, "customers").count() == 3


def test_each_refresh_keeps_its_quality_report(spark, small):
    from wareflow.plans.jobs import quality_history
    wh = open_warehouse(spark, work_dir(spark, "reports"), small)
    first = refresh_warehouse(spark, wh, batches(spark, small), resume=False)
    second = refresh_warehouse(spark, wh, batches(spark, small), resume=False)
    history = quality_history(spark, wh)
    assert {r["run_id"] for r in history.select("run_id").distinct().collect()} == {first.run_id, second.run_id}
    assert history.where(history.run_id == first.run_id).count() == first.report.count() > 0


def test_a_merge_committed_but_not_recorded_is_not_applied_twice(spark, small):
    from wareflow.model import RAW_TABLES
    from wareflow.plans.jobs import merge_into_raw

    def with_null_key():
        # A made-up customer row without a number: appended on every merge, so a
        # batch applied twice would show it twice.
        b = batches(spark, small)
        extra = spark.createDataFrame([(None, "Nameless", "Doe", "Jo", "555", "1 Way", None, "Town", None, None,
                                        "Nowhere", None, None)], RAW_TABLES["customers"].schema)
        b["customers"] = b["customers"].unionByName(extra)
        return b

    straight = open_warehouse(spark, work_dir(spark, "straight3"), small)
    refresh_warehouse(spark, straight, with_null_key())
    expected = snapshot(straight)

    wh = open_warehouse(spark, work_dir(spark, "unrecorded"), small)
    run_id = land_staged_batches(spark, wh, with_null_key(), batch_id="day 1")
    # The customers merge commits, then the run stops before recording it.
    run = f"{wh.root}/landing/{run_id}"
    spec = RAW_TABLES["customers"]
    batch = spark.read.schema(spec.schema).parquet(f"{run}/customers")
    wh.write(RAW_ZONE, "customers", merge_into_raw(wh.read(RAW_ZONE, "customers"), batch, spec), tag=run_id)
    refresh_warehouse(spark, wh, with_null_key(), batch_id="day 1")
    assert snapshot(wh) == expected


def test_initial_load_resumes_without_applying_a_batch_twice(spark, small, monkeypatch):
    import wareflow.plans.jobs as jobs
    from wareflow.model import RAW_TABLES
    from wareflow.operators import watermarks as marks

    def fresh(label):
        wh = open_warehouse(spark, work_dir(spark, label))
        wh.origins[(CONTROL_ZONE, "quality_rules")] = f"{small}/quality_rules.parquet"
        wh.write(CONTROL_ZONE, "load_marks", marks.seed(None, marks.defaults(spark)))
        return wh

    source = {name: table(spark, small, name) for name in RAW_TABLES}
    straight = fresh("initial-straight")
    jobs.load_from_source(spark, straight, source)
    expected = snapshot(straight)

    wh = fresh("initial-broken")
    real = jobs.load_raw_table

    def failing(spark_, wh_, t, path, tag=None):
        if t == "order_lines":
            raise RuntimeError("simulated stop while loading order lines")
        return real(spark_, wh_, t, path, tag=tag)

    touch = jobs.fs.touch

    def stopping(spark_, path, text=""):
        if path.endswith("_EXTRACTED_products"):
            raise RuntimeError("simulated stop after landing products, before noting it")
        touch(spark_, path, text)

    monkeypatch.setattr(jobs, "load_raw_table", failing)
    monkeypatch.setattr(jobs.fs, "touch", stopping)
    with __import__("pytest").raises(RuntimeError):
        jobs.load_from_source(spark, wh, source)
    monkeypatch.setattr(jobs, "load_raw_table", real)
    monkeypatch.setattr(jobs.fs, "touch", touch)
    assert rows(wh.read(CONTROL_ZONE, "load_marks")) == rows(marks.seed(None, marks.defaults(spark)))
    jobs.load_from_source(spark, wh, source)
    assert snapshot(wh) == expected


def test_month_partitioned_raw_tables_match_and_rewrite_only_touched_months(spark, small):
    from pyspark.sql import functions as F
    from wareflow.sources import fs
    full = batches(spark, small)
    part = {t: df.where(F.hash(*df.columns[:1]) % 3 == 0) for t, df in full.items()}
    plain = open_warehouse(spark, work_dir(spark, "plain"), small)
    monthly = open_warehouse(spark, work_dir(spark, "monthly"), small, month_partitions=True)

    def files(name):
        months = monthly.monthly(RAW_ZONE, name).rows
        return {(m, f) for m in fs.list_names(spark, months) if "=" in m for f in fs.list_names(spark, f"{months}/{m}")}

    before = {}
    for batch in (part, full):
        refresh_warehouse(spark, plain, batch, resume=False)
        before = {name: files(name) for name in ("order_headers", "order_lines")}
        refresh_warehouse(spark, monthly, batch, resume=False)
    assert snapshot(monthly) == snapshot(plain)
    for name, earlier in before.items():
        assert earlier & files(name) and earlier - files(name)


def test_month_partitioned_stream_load_matches(spark, small):
    from wareflow.model import ORDER_HEADERS
    from wareflow.plans.jobs import merge_into_raw
    from wareflow.queries.streams import table_stream
    from wareflow.queries.inputs import STAGED_SCHEMAS
    from wareflow.streaming import jobs as streams
    wh = open_warehouse(spark, work_dir(spark, "monthly-stream"), small, month_partitions=True)
    wh.write(RAW_ZONE, "order_headers", table(spark, small, "order_headers"))
    stream = table_stream(spark, small, "staged_orders", STAGED_SCHEMAS["staged_orders"])
    out = streams.stream_upsert(spark, stream, wh, RAW_ZONE, ORDER_HEADERS, f"{wh.root}/ck")
    expected = merge_into_raw(table(spark, small, "order_headers"), table(spark, small, "staged_orders"),
                              ORDER_HEADERS)
    assert rows(out) == rows(expected)


def test_a_new_batch_is_loaded_after_an_unfinished_one(spark, small):
    def day(status):
        order = table(spark, small, "order_headers").where("orderNumber is not null").orderBy("orderNumber").limit(1)
        return {"order_headers": order.withColumn("status", F.lit(status))}

    wh = open_warehouse(spark, work_dir(spark, "two-days"), small)
    land_staged_batches(spark, wh, day("day 1"), batch_id="day 1")  # the first day's run stops after landing
    refresh_warehouse(spark, wh, day("day 2"), batch_id="day 2")
    number = day("")["order_headers"].first()["orderNumber"]
    status = lambda: {r["status"] for r in wh.read(RAW_ZONE, "order_headers").where(F.col("orderNumber") == number).collect()}
    assert status() == {"day 2"}
    refresh_warehouse(spark, wh, day("day 1"), batch_id="day 1")  # repeated later: already loaded
    assert status() == {"day 2"}
