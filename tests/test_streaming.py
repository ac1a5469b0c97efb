"""Streams split into several micro-batches, stopped and restarted, end as the
batch jobs do."""

import os

from pyspark.sql import functions as F

from helpers import rows
from wareflow.model import CONTROL_ZONE, ORDER_HEADERS, ORDER_LINES, PROCESSED_ZONE, RAW_ZONE
from wareflow.plans import star
from wareflow.plans.jobs import merge_batch_into_raw, merge_into_raw, open_warehouse
from wareflow.queries import streams
from wareflow.queries.inputs import STAGED_SCHEMAS, table
from wareflow.queries.streams import ORDERS_STREAMED_PAST_MARK_SQL
from wareflow.session import work_dir
from wareflow.streaming import jobs


def split_into_files(spark, df, folder, parts):
    """Write ``df`` as ``parts`` separate files (one per micro-batch with one file per trigger)."""
    chunks = df.randomSplit([1.0] * parts, seed=7)
    for i, chunk in enumerate(chunks):
        chunk.coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
    return [os.path.join(folder, f"part{i}") for i in range(parts)]


def file_stream(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").option(
        "recursiveFileLookup", "true").parquet(folder)


def test_stream_upsert_equals_batch_load_across_batches_and_restart(spark, small, tmp_path):
    staged = table(spark, small, "staged_orders")
    src = str(tmp_path / "staged")
    split_into_files(spark, staged, str(tmp_path / "all"), 4)
    wh = open_warehouse(spark, work_dir(spark, "stream-upsert"), small)
    expected = rows(merge_into_raw(table(spark, small, "order_headers"), staged, ORDER_HEADERS))
    os.makedirs(src)
    for i in range(2):
        os.rename(str(tmp_path / "all" / f"part{i}"), os.path.join(src, f"part{i}"))
    ck = f"{wh.root}/ck"
    jobs.stream_upsert(spark, file_stream(spark, src, STAGED_SCHEMAS["staged_orders"]), wh, RAW_ZONE,
                       ORDER_HEADERS, ck)
    for i in range(2, 4):
        os.rename(str(tmp_path / "all" / f"part{i}"), os.path.join(src, f"part{i}"))
    out = jobs.stream_upsert(spark, file_stream(spark, src, STAGED_SCHEMAS["staged_orders"]), wh, RAW_ZONE,
                             ORDER_HEADERS, ck)
    assert rows(out) == expected


def test_stream_fact_equals_batch_build(spark, small, tmp_path):
    lines = table(spark, small, "order_lines")
    src = str(tmp_path / "lines")
    split_into_files(spark, lines, src, 3)
    wh = open_warehouse(spark, work_dir(spark, "stream-fact"), small)
    orders = table(spark, small, "order_headers")
    out = jobs.stream_fact(spark, file_stream(spark, src, ORDER_LINES.schema), orders, wh, PROCESSED_ZONE,
                           f"{wh.root}/ck")
    assert rows(out) == rows(star.fact_sales(lines, orders))


def test_stream_counts_equal_batch_counts_after_restart(spark, small, tmp_path, duck):
    lines = table(spark, small, "order_lines")
    split_into_files(spark, lines, str(tmp_path / "all"), 3)
    src = str(tmp_path / "lines")
    os.makedirs(src)
    os.rename(str(tmp_path / "all" / "part0"), os.path.join(src, "part0"))
    root = work_dir(spark, "stream-counts")
    jobs.stream_key_counts(spark, file_stream(spark, src, ORDER_LINES.schema), ["orderNumber", "productCode"],
                           f"{root}/log", f"{root}/ck")
    for i in (1, 2):
        os.rename(str(tmp_path / "all" / f"part{i}"), os.path.join(src, f"part{i}"))
    out = jobs.stream_key_counts(spark, file_stream(spark, src, ORDER_LINES.schema), ["orderNumber", "productCode"],
                                 f"{root}/log", f"{root}/ck")
    expected = duck.execute("""
        SELECT count(*), count(*) FILTER (WHERE orderNumber IS NULL OR productCode IS NULL),
               (SELECT count(*) FROM (SELECT 1 FROM order_lines GROUP BY orderNumber, productCode HAVING count(*) > 1))
        FROM order_lines""").fetchall()
    assert rows(out) == rows(expected)


def test_stream_extract_lands_each_row_once_and_keeps_mark_in_step(spark, small, tmp_path, duck):
    orders = table(spark, small, "order_headers")
    split_into_files(spark, orders, str(tmp_path / "all"), 3)
    src = str(tmp_path / "orders")
    os.makedirs(src)
    os.rename(str(tmp_path / "all" / "part0"), os.path.join(src, "part0"))
    wh = open_warehouse(spark, work_dir(spark, "stream-extract"), small)
    args = (wh, CONTROL_ZONE, "order_headers", "orderDate", f"{wh.root}/landing", f"{wh.root}/ck")
    jobs.stream_extract(spark, file_stream(spark, src, ORDER_HEADERS.schema), *args)
    for i in (1, 2):
        os.rename(str(tmp_path / "all" / f"part{i}"), os.path.join(src, f"part{i}"))
    out = jobs.stream_extract(spark, file_stream(spark, src, ORDER_HEADERS.schema), *args)
    expected = duck.execute(ORDERS_STREAMED_PAST_MARK_SQL).fetchall()
    assert rows(out) == rows(expected)


def test_streamed_rows_are_what_their_landing_holds(spark, small, tmp_path):
    # A made-up order with line breaks and one with an empty comment.
    order = table(spark, small, "order_headers").limit(1).withColumn("orderDate", F.lit("2999-01-31").cast("date"))
    odd = order.withColumns({"orderNumber": F.lit(-1).cast("bigint"), "comments": F.lit("a\r\nb")}).unionByName(
        order.withColumns({"orderNumber": F.lit(-2).cast("bigint"), "comments": F.lit("")}))
    odd.coalesce(1).write.parquet(str(tmp_path / "orders" / "part0"))
    wh = open_warehouse(spark, work_dir(spark, "stream-odd"), small)
    out = jobs.stream_extract(spark, file_stream(spark, str(tmp_path / "orders"), ORDER_HEADERS.schema), wh, CONTROL_ZONE,
                              "order_headers", "orderDate", f"{wh.root}/landing", f"{wh.root}/ck")
    got = {r["orderNumber"]: (r["comments"], r["final_mark"]) for r in out.collect()}
    assert got == {-1: ("a  b", "2999-01-31"), -2: (None, "2999-01-31")}


def test_month_partitioned_stream_upsert_across_batches_and_restart(spark, small, tmp_path):
    staged = table(spark, small, "staged_orders")
    split_into_files(spark, staged, str(tmp_path / "all"), 4)
    src = str(tmp_path / "staged")
    os.makedirs(src)
    wh = open_warehouse(spark, work_dir(spark, "stream-monthly"), small, month_partitions=True)
    wh.write(RAW_ZONE, "order_headers", table(spark, small, "order_headers"))
    expected = rows(merge_into_raw(table(spark, small, "order_headers"), staged, ORDER_HEADERS))
    ck = f"{wh.root}/ck"
    for first, last in ((0, 2), (2, 4)):
        for i in range(first, last):
            os.rename(str(tmp_path / "all" / f"part{i}"), os.path.join(src, f"part{i}"))
        out = jobs.stream_upsert(spark, file_stream(spark, src, STAGED_SCHEMAS["staged_orders"]), wh, RAW_ZONE,
                                 ORDER_HEADERS, ck)
    assert rows(out) == expected


def test_rows_of_other_jobs_survive_between_stream_runs(spark, small, tmp_path):
    staged = table(spark, small, "staged_orders")
    split_into_files(spark, staged, str(tmp_path / "all"), 2)
    src = tmp_path / "staged"
    os.makedirs(src)
    wh = open_warehouse(spark, work_dir(spark, "stream-shared"), small)

    def stream(part):
        os.rename(tmp_path / "all" / part, src / part)
        return jobs.stream_upsert(spark, file_stream(spark, str(src), STAGED_SCHEMAS["staged_orders"]), wh, RAW_ZONE,
                                  ORDER_HEADERS, f"{wh.root}/ck")

    stream("part0")
    # A made-up order that a batch job loads while the stream is stopped.
    other = wh.read(RAW_ZONE, "order_headers").limit(1).withColumn("orderNumber", F.lit(-5).cast("bigint"))
    merge_batch_into_raw(spark, wh, "order_headers", other)
    assert stream("part1").where("orderNumber = -5").count() == 1


def test_streams_read_files_and_folders_of_files(spark, small, tmp_path):
    single = streams.stream_dq_counts(spark, small).collect()
    table(spark, small, "order_lines").repartition(3).write.parquet(str(tmp_path / "order_lines.parquet"))
    assert streams.stream_dq_counts(spark, str(tmp_path)).collect() == single
    assert single[0]["total_rows"] == table(spark, small, "order_lines").count()
