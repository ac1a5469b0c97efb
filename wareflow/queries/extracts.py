"""Extract and high-water-mark jobs over the source tables."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wareflow.model import CONTROL_ZONE, CUSTOMERS, ORDER_HEADERS, ORDER_LINES, PRODUCT_LINES, SOURCE_TABLES
from wareflow.operators import watermarks
from wareflow.operators.incremental import cursor_rank, mark_text, past_mark, up_to
from wareflow.plans.jobs import extract_changed_months as land_changed_months
from wareflow.plans.jobs import extract_rows, extract_to_landing, open_warehouse
from wareflow.queries.inputs import table
from wareflow.queries.merges import UPSERT_ALL_COLUMNS_SQL, merge_upsert
from wareflow.session import work_dir
from wareflow.sources.landing import read_landing, write_exact

log = logging.getLogger(__name__)

INCREMENTAL_SOURCES = ("order_headers", "order_lines", "payments")


def _sources(spark: SparkSession, folder: str, names=INCREMENTAL_SOURCES) -> dict[str, DataFrame]:
    out = {n: table(spark, folder, n) for n in names}
    if "order_lines" in out and "order_headers" not in out:
        out["order_headers"] = table(spark, folder, "order_headers")
    return out


# Every products row as stored.
ALL_PRODUCTS_SQL = "SELECT * FROM products"

# Orders dated strictly after the stored orders mark.
ORDERS_PAST_MARK_SQL = """
SELECT * FROM order_headers
WHERE orderDate > (SELECT CAST(last_extracted_value AS DATE) FROM load_marks WHERE table_name = 'order_headers')
"""

# Order lines whose order is dated after the order-lines mark, with the order's date.
LINES_PAST_MARK_SQL = """
SELECT l.orderNumber, l.productCode, l.quantityOrdered, l.priceEach, l.orderLineNumber, o.orderDate
FROM order_lines l JOIN order_headers o ON l.orderNumber = o.orderNumber
WHERE o.orderDate > (SELECT CAST(last_extracted_value AS DATE) FROM load_marks WHERE table_name = 'order_lines')
"""

# Payments past the payments mark (all rows while it is null) with the next mark.
PAYMENTS_PAST_MARK_SQL = """
WITH m AS (SELECT CAST(last_extracted_value AS DATE) AS mark FROM load_marks WHERE table_name = 'payments'),
     r AS (SELECT p.* FROM payments p, m WHERE m.mark IS NULL OR p.paymentDate > m.mark)
SELECT r.*, (SELECT strftime(max(paymentDate), '%Y-%m-%d') FROM r) AS new_mark FROM r
"""

# Orders within a 7-day lookback of the mark, with a mark that never moves back.
ORDERS_WITH_LOOKBACK_SQL = """
WITH m AS (SELECT CAST(last_extracted_value AS DATE) AS mark FROM load_marks WHERE table_name = 'order_headers'),
     r AS (SELECT o.* FROM order_headers o, m WHERE o.orderDate > m.mark - INTERVAL 7 DAY)
SELECT r.*, strftime(greatest((SELECT mark FROM m), (SELECT max(orderDate) FROM r)), '%Y-%m-%d') AS new_mark FROM r
"""

# Orders past the mark ranked newest first (dense rank of the date).
ORDERS_RANKED_NEWEST_FIRST_SQL = """
SELECT *, CAST(dense_rank() OVER (ORDER BY orderDate DESC) AS INTEGER) AS cursor_rank FROM order_headers
WHERE orderDate > (SELECT CAST(last_extracted_value AS DATE) FROM load_marks WHERE table_name = 'order_headers')
"""

# The next mark of each incremental table.
NEXT_MARKS_SQL = """
WITH m AS (SELECT table_name, load_column, last_extracted_value, CAST(last_extracted_value AS DATE) AS mark
           FROM load_marks WHERE load_column IS NOT NULL),
     x AS (
       SELECT 'order_headers' AS table_name, max(orderDate) AS v FROM order_headers
       WHERE (SELECT mark FROM m WHERE table_name = 'order_headers') IS NULL
          OR orderDate > (SELECT mark FROM m WHERE table_name = 'order_headers')
       UNION ALL
       SELECT 'order_lines', max(o.orderDate) FROM order_lines l JOIN order_headers o ON l.orderNumber = o.orderNumber
       WHERE (SELECT mark FROM m WHERE table_name = 'order_lines') IS NULL
          OR o.orderDate > (SELECT mark FROM m WHERE table_name = 'order_lines')
       UNION ALL
       SELECT 'payments', max(paymentDate) FROM payments
       WHERE (SELECT mark FROM m WHERE table_name = 'payments') IS NULL
          OR paymentDate > (SELECT mark FROM m WHERE table_name = 'payments'))
SELECT m.table_name, m.load_column, coalesce(strftime(x.v, '%Y-%m-%d'), m.last_extracted_value) AS new_mark
FROM m JOIN x ON m.table_name = x.table_name
"""

# Each control row with its mark as a date and its load type.
MARKS_LOOKED_UP_SQL = """
SELECT table_name, load_column, CAST(last_extracted_value AS DATE) AS mark,
       CASE WHEN load_column IS NOT NULL THEN 'incremental' ELSE 'full' END AS load_type
FROM load_marks
"""

# The control table after seeding the default tables.
MARKS_SEEDED_SQL = """
SELECT table_name, load_column, last_extracted_value FROM load_marks
UNION ALL
SELECT d.table_name, d.load_column, CAST(NULL AS VARCHAR) FROM (VALUES
  ('order_headers', 'orderDate'), ('order_lines', 'orderDate'), ('payments', 'paymentDate'),
  ('customers', NULL), ('products', NULL), ('product_lines', NULL)) d(table_name, load_column)
WHERE d.table_name NOT IN (SELECT table_name FROM load_marks)
"""

# The control table after one incremental extract of each cursor table.
MARKS_ADVANCED_SQL = """
WITH n AS (""" + NEXT_MARKS_SQL + """)
SELECT c.table_name, c.load_column, coalesce(n.new_mark, c.last_extracted_value) AS last_extracted_value
FROM load_marks c LEFT JOIN n ON c.table_name = n.table_name
"""

# Landed orders past the mark as read back: line breaks as spaces, empty text null.
ORDERS_LANDED_SQL = """
WITH r AS (SELECT * FROM order_headers
  WHERE orderDate > (SELECT CAST(last_extracted_value AS DATE) FROM load_marks WHERE table_name = 'order_headers'))
SELECT orderNumber, orderDate, requiredDate, shippedDate,
       nullif(replace(replace(status, chr(13), ' '), chr(10), ' '), '') AS status,
       nullif(replace(replace(comments, chr(13), ' '), chr(10), ' '), '') AS comments,
       customerNumber, (SELECT strftime(max(orderDate), '%Y-%m-%d') FROM r) AS new_mark
FROM r
"""

# Landed order lines past the order-lines mark as read back.
LINES_LANDED_SQL = """
WITH r AS (""" + LINES_PAST_MARK_SQL + """)
SELECT orderNumber, nullif(replace(replace(productCode, chr(13), ' '), chr(10), ' '), '') AS productCode,
       quantityOrdered, priceEach, orderLineNumber, orderDate,
       (SELECT strftime(max(orderDate), '%Y-%m-%d') FROM r) AS new_mark
FROM r
"""

# Customers landed in full, as read back.
CUSTOMERS_LANDED_SQL = """
SELECT customerNumber,
  nullif(replace(replace(customerName, chr(13), ' '), chr(10), ' '), '') AS customerName,
  nullif(replace(replace(contactLastName, chr(13), ' '), chr(10), ' '), '') AS contactLastName,
  nullif(replace(replace(contactFirstName, chr(13), ' '), chr(10), ' '), '') AS contactFirstName,
  nullif(replace(replace(phone, chr(13), ' '), chr(10), ' '), '') AS phone,
  nullif(replace(replace(addressLine1, chr(13), ' '), chr(10), ' '), '') AS addressLine1,
  nullif(replace(replace(addressLine2, chr(13), ' '), chr(10), ' '), '') AS addressLine2,
  nullif(replace(replace(city, chr(13), ' '), chr(10), ' '), '') AS city,
  nullif(replace(replace(state, chr(13), ' '), chr(10), ' '), '') AS state,
  nullif(replace(replace(postalCode, chr(13), ' '), chr(10), ' '), '') AS postalCode,
  nullif(replace(replace(country, chr(13), ' '), chr(10), ' '), '') AS country,
  salesRepEmployeeNumber, creditLimit
FROM customers
"""

# Product lines landed in full, images as lowercase hex.
PRODUCT_LINES_LANDED_SQL = """
SELECT nullif(replace(replace(productLine, chr(13), ' '), chr(10), ' '), '') AS productLine,
       nullif(replace(replace(textDescription, chr(13), ' '), chr(10), ' '), '') AS textDescription,
       nullif(replace(replace(htmlDescription, chr(13), ' '), chr(10), ' '), '') AS htmlDescription,
       nullif(lower(hex(image)), '') AS image_hex
FROM product_lines
"""

# Orders landed quarter by quarter from 2021 Q1 to 2024 Q4, with the run that landed them.
ORDERS_BACKFILLED_SQL = """
SELECT *, CAST(CASE WHEN orderDate < DATE '2021-01-01' THEN 1
                    ELSE (year(orderDate) - 2021) * 4 + quarter(orderDate) END AS INTEGER) AS run_no
FROM order_headers WHERE orderDate IS NOT NULL AND orderDate <= DATE '2024-12-31'
"""


# Orders after all staged changes, in the months in which they differ from the raw table, as landed.
CHANGED_MONTHS_LANDED_SQL = f"""
WITH s AS ({UPSERT_ALL_COLUMNS_SQL}),
counted_source AS (SELECT *, count(*) AS n FROM s GROUP BY ALL),
counted_raw AS (SELECT *, count(*) AS n FROM order_headers GROUP BY ALL),
m AS (SELECT DISTINCT date_trunc('month', orderDate) AS month FROM (
        (SELECT * FROM counted_source EXCEPT SELECT * FROM counted_raw)
        UNION ALL (SELECT * FROM counted_raw EXCEPT SELECT * FROM counted_source)) d)
SELECT orderNumber, orderDate, requiredDate, shippedDate,
       nullif(replace(replace(status, chr(13), ' '), chr(10), ' '), '') AS status,
       nullif(replace(replace(comments, chr(13), ' '), chr(10), ' '), '') AS comments, customerNumber
FROM s WHERE EXISTS (SELECT 1 FROM m WHERE m.month IS NOT DISTINCT FROM date_trunc('month', s.orderDate))
"""


def extract_full(spark: SparkSession, folder: str) -> DataFrame:
    """Every products row and column as stored (a full load)."""
    return table(spark, folder, "products")


def _mark(spark: SparkSession, folder: str, name: str) -> dt.date | None:
    return watermarks.lookup(table(spark, folder, "load_marks"), name, "incremental")[1]


def extract_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Orders dated strictly after the stored orders mark."""
    rows, _, _ = extract_rows("order_headers", _sources(spark, folder, ("order_headers",)),
                              table(spark, folder, "load_marks"))
    return rows


def extract_incremental_child(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines whose order is dated after the order-lines mark, stamped with it."""
    rows, _, _ = extract_rows("order_lines", _sources(spark, folder, ("order_lines",)),
                              table(spark, folder, "load_marks"))
    return rows


def _with_mark(rows: DataFrame, value: str | None, name: str = "new_mark") -> DataFrame:
    return rows.withColumn(name, F.lit(value).cast(T.StringType()))


def extract_payments_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Payments past the payments mark (every row while none is stored) with the
    next mark."""
    control = table(spark, folder, "load_marks")
    rows, cursor, _ = extract_rows("payments", _sources(spark, folder, ("payments",)), control)
    newest = rows.agg(F.max(cursor)).collect()[0][0]
    return _with_mark(rows, mark_text(newest))


def extract_incremental_lookback(spark: SparkSession, folder: str, lookback_days: int = 7) -> DataFrame:
    """Orders within a lookback before the mark, to catch late rows; the next mark
    never falls below the stored one."""
    mark = _mark(spark, folder, "order_headers")
    rows = past_mark(table(spark, folder, "order_headers"), "orderDate", mark, lookback_days)
    newest = rows.agg(F.max("orderDate")).collect()[0][0]
    candidates = [d for d in (mark, newest) if d is not None]
    return _with_mark(rows, mark_text(max(candidates)) if candidates else None)


def sort_by_cursor_desc(spark: SparkSession, folder: str) -> DataFrame:
    """Orders past the mark with a dense newest-first rank of their date."""
    return cursor_rank(extract_incremental(spark, folder), "orderDate")


def newest_cursor_value(spark: SparkSession, folder: str) -> DataFrame:
    """The next mark of each incremental table: the newest cursor value among the rows
    an extract would land, or the current mark when there are none."""
    control = table(spark, folder, "load_marks")
    sources = _sources(spark, folder)
    newest = None
    for name in INCREMENTAL_SOURCES:
        rows, cursor, _ = extract_rows(name, sources, control)
        agg = rows.agg(F.max(cursor).alias("v")).select(F.lit(name).alias("table_name"), "v")
        newest = agg if newest is None else newest.unionByName(agg)
    marks = control.where(F.col("load_column").isNotNull())
    return (marks.join(newest, "table_name", "inner")
            .select("table_name", "load_column",
                    F.coalesce(F.date_format("v", "yyyy-MM-dd"), F.col("last_extracted_value")).alias("new_mark")))


def watermark_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Each table's cursor column, mark and load type."""
    return watermarks.lookup_all(table(spark, folder, "load_marks"))


def watermark_seed(spark: SparkSession, folder: str) -> DataFrame:
    """The control table after seeding default rows for tables that have none."""
    wh = open_warehouse(spark, work_dir(spark, "marks-seed"), folder)
    seeded = watermarks.seed(wh.read(CONTROL_ZONE, "load_marks"), watermarks.defaults(spark))
    wh.write(CONTROL_ZONE, "load_marks", seeded)
    return wh.read(CONTROL_ZONE, "load_marks")


def watermark_advance(spark: SparkSession, folder: str) -> DataFrame:
    """The control table after landing one incremental extract of every cursor table."""
    wh = open_warehouse(spark, work_dir(spark, "marks-advance"), folder)
    sources = _sources(spark, folder)
    for name in INCREMENTAL_SOURCES:
        extract_to_landing(spark, wh, name, sources)
    return wh.read(CONTROL_ZONE, "load_marks")


def _landed_typed(spark: SparkSession, folder: str, name: str, schema: T.StructType,
                  load_type: str = "incremental") -> DataFrame:
    wh = open_warehouse(spark, work_dir(spark, f"extract-{name}"), folder)
    ex = extract_to_landing(spark, wh, name, _sources(spark, folder, (name,)) if name in SOURCE_TABLES
                            else {}, load_type)
    rows = read_landing(spark, ex.landing.path, schema)
    return rows if load_type != "incremental" else _with_mark(rows, ex.new_mark)


def extract_orders_to_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Orders past the mark landed as CSV and read back, with the stored new mark."""
    return _landed_typed(spark, folder, "order_headers", ORDER_HEADERS.schema)


def extract_order_lines_to_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines past the order-lines mark, stamped with their order's date, landed
    as CSV and read back, with the stored new mark."""
    return _landed_typed(spark, folder, "order_lines", ORDER_LINES.schema)


def extract_customers_to_landing(spark: SparkSession, folder: str) -> DataFrame:
    """A full extract of customers landed as CSV and read back typed."""
    return _landed_typed(spark, folder, "customers", CUSTOMERS.schema, "full")


def extract_product_lines_to_landing(spark: SparkSession, folder: str) -> DataFrame:
    """A full extract of product lines landed as CSV, images as hex text."""
    wh = open_warehouse(spark, work_dir(spark, "extract-product_lines"), folder)
    ex = extract_to_landing(spark, wh, "product_lines", {"product_lines": table(spark, folder, "product_lines")},
                            "full")
    text = T.StructType([T.StructField(f.name, T.StringType(), True) for f in PRODUCT_LINES.schema.fields])
    return read_landing(spark, ex.landing.path, text).withColumnRenamed("image", "image_hex")


def extract_changed_months(spark: SparkSession, folder: str) -> DataFrame:
    """Orders of every month in which the source, here the raw orders with all staged changes,
    differs from the raw table; landed as CSV and read back."""
    wh = open_warehouse(spark, work_dir(spark, "extract-changed-months"), folder)
    landed = land_changed_months(spark, wh, "order_headers", merge_upsert(spark, folder)).landing
    return read_landing(spark, landed.path, ORDER_HEADERS.schema)


def quarter_ends(first_year: int, last_year: int) -> list[dt.date]:
    """Last day of every calendar quarter from ``first_year`` Q1 to ``last_year`` Q4."""
    ends = []
    for y in range(first_year, last_year + 1):
        for month, day in ((3, 31), (6, 30), (9, 30), (12, 31)):
            ends.append(dt.date(y, month, day))
    return ends


def backfill(spark: SparkSession, source: DataFrame, cursor: str, cuts: list[dt.date], root: str,
             table_name: str, wh=None) -> DataFrame:
    """Repeated incremental runs up to each cut, each landed in its own folder
    (``run_no=<i>``) and each advancing the mark after a non-empty run.  Returns every
    landed row with the run that landed it."""
    mark = None
    for i, cut in enumerate(cuts, start=1):
        landed = write_exact(up_to(source, cursor, mark, cut), f"{root}/run_no={i}", cursor)
        if landed.rows > 0:
            mark = landed.max_cursor
            if wh is not None:
                control = wh.read(CONTROL_ZONE, "load_marks")
                wh.write(CONTROL_ZONE, "load_marks", watermarks.advance(control, {table_name: mark_text(mark)}))
        log.info("backfill run %d to %s: %d row(s), mark %s", i, cut, landed.rows, mark)
    return spark.read.schema(source.schema).parquet(root).withColumn("run_no", F.col("run_no").cast("int"))


def incremental_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Orders backfilled by one incremental run per calendar quarter, 2021 to 2024."""
    wh = open_warehouse(spark, work_dir(spark, "backfill"), folder)
    control = wh.read(CONTROL_ZONE, "load_marks")
    reset = control.withColumn("last_extracted_value", F.when(F.col("table_name") == "order_headers", F.lit(None))
                               .otherwise(F.col("last_extracted_value")))
    wh.write(CONTROL_ZONE, "load_marks", reset)
    return backfill(spark, table(spark, folder, "order_headers"), "orderDate", quarter_ends(2021, 2024),
                    f"{wh.root}/landing/backfill/order_headers", "order_headers", wh)
