"""Loads that go on after others stopped: nothing old comes back, nothing is loaded twice."""

from pyspark.sql import functions as F

from helpers import rows
from wareflow.model import RAW_TABLES, RAW_ZONE
from wareflow.plans import jobs
from wareflow.plans.jobs import land_staged_batches, load_from_source, load_landed_run, open_warehouse
from wareflow.queries.inputs import table
from wareflow.session import work_dir


def test_stopped_load_never_restores_old_rows(spark, small, monkeypatch):
    wh = open_warehouse(spark, work_dir(spark, "old-rows"), small)
    source = {name: table(spark, small, name) for name in RAW_TABLES}

    def named(name):
        return source | {"customers": source["customers"].withColumn("customerName", F.lit(name))}

    def names():
        return {r[0] for r in wh.read(RAW_ZONE, "customers").where("customerNumber is not null").select("customerName").distinct().collect()}

    def stop(*args, **options):
        raise RuntimeError("stopped before loading")

    with monkeypatch.context() as patched:
        patched.setattr(jobs, "load_raw_table", stop)
        try:
            load_from_source(spark, wh, named("old"))
        except RuntimeError:
            pass
    load_from_source(spark, wh, named("new"), resume=False)
    assert names() == {"new"}
    load_from_source(spark, wh, named("newest"))
    assert names() == {"newest"}


def test_batch_is_merged_once_though_another_write_followed(spark, small, monkeypatch):
    wh = open_warehouse(spark, work_dir(spark, "merged-once"), small)
    run_id = land_staged_batches(spark, wh, {"customers": table(spark, small, "staged_customers")})
    touch = jobs.fs.touch

    def stop(spark, path, text=""):
        if path.endswith("_LOADED_customers"):
            raise RuntimeError("stopped between merge and marker")
        touch(spark, path, text)

    with monkeypatch.context() as patched:
        patched.setattr(jobs.fs, "touch", stop)
        try:
            load_landed_run(spark, wh, run_id)
        except RuntimeError:
            pass
    wh.write(RAW_ZONE, "customers", wh.read(RAW_ZONE, "customers").withColumn("city", F.lit("later")))
    before = rows(wh.read(RAW_ZONE, "customers"))
    load_landed_run(spark, wh, run_id)
    assert rows(wh.read(RAW_ZONE, "customers")) == before
