"""Landing-zone jobs: write batches as CSV, read them back strictly or with a
quarantine for malformed records, and preview a landed file."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wareflow.model import CUSTOMERS, ORDER_HEADERS
from wareflow.queries.inputs import table
from wareflow.session import work_dir
from wareflow.sources.landing import preview, read_landing, read_landing_quarantine, write_landing

log = logging.getLogger(__name__)

# The data lines a landing of all orders holds.
ORDERS_LANDING_LINES_SQL = """
SELECT '"' || coalesce(CAST(orderNumber AS VARCHAR), '') || '","'
    || coalesce(strftime(orderDate, '%Y-%m-%d'), '') || '","'
    || coalesce(strftime(requiredDate, '%Y-%m-%d'), '') || '","'
    || coalesce(strftime(shippedDate, '%Y-%m-%d'), '') || '","'
    || coalesce(replace(replace(replace(status, '"', '""'), chr(13), ' '), chr(10), ' '), '') || '","'
    || coalesce(replace(replace(replace(comments, '"', '""'), chr(13), ' '), chr(10), ' '), '') || '","'
    || coalesce(CAST(customerNumber AS VARCHAR), '') || '"' AS line
FROM order_headers
"""

# Customers as read back from their landing files.
CUSTOMERS_READ_BACK_SQL = """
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

# Staged orders accepted by a quarantining read: null numbers and empty statuses are rejected.
ORDERS_ACCEPTED_SQL = """
SELECT orderNumber, orderDate, requiredDate, shippedDate,
       nullif(replace(replace(status, chr(13), ' '), chr(10), ' '), '') AS status,
       nullif(replace(replace(comments, chr(13), ' '), chr(10), ' '), '') AS comments,
       customerNumber
FROM staged_orders
WHERE orderNumber IS NOT NULL AND orderDate IS NOT NULL AND requiredDate IS NOT NULL
  AND customerNumber IS NOT NULL AND coalesce(status, '') <> ''
"""


# Staged orders a quarantining read rejects: null numbers and empty statuses.
ORDERS_REJECTED_COUNT_SQL = """
SELECT count(*) AS rejected FROM staged_orders
WHERE orderNumber IS NULL OR coalesce(status, '') = ''
"""


def landing_write_csv(spark: SparkSession, folder: str) -> DataFrame:
    """All orders landed as CSV; returns the data lines of the landed files."""
    path = work_dir(spark, "landing-orders")
    write_landing(table(spark, folder, "order_headers"), path)
    header = ",".join(f'"{c}"' for c in ORDER_HEADERS.columns)
    return spark.read.text(path).where(F.col("value") != header).select(F.col("value").alias("line"))


def landing_read_csv(spark: SparkSession, folder: str) -> DataFrame:
    """All customers landed as CSV and loaded back by column position."""
    path = work_dir(spark, "landing-customers")
    write_landing(table(spark, folder, "customers"), path)
    return read_landing(spark, path, CUSTOMERS.schema)


def landing_read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Staged orders landed as CSV and loaded back, malformed records set aside."""
    base = work_dir(spark, "landing-quarantine")
    write_landing(table(spark, folder, "staged_orders"), f"{base}/landing")
    accepted, _ = read_landing_quarantine(
        spark, f"{base}/landing", ORDER_HEADERS.schema,
        required=("orderNumber", "orderDate", "requiredDate", "status", "customerNumber"),
        quarantine_path=f"{base}/quarantine")
    return accepted


def landing_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """The staged-order records a quarantining read sets aside, with file, line number
    and reason."""
    base = work_dir(spark, "landing-rejects")
    write_landing(table(spark, folder, "staged_orders"), f"{base}/landing")
    _, rejected = read_landing_quarantine(
        spark, f"{base}/landing", ORDER_HEADERS.schema,
        required=("orderNumber", "orderDate", "requiredDate", "status", "customerNumber"),
        quarantine_path=f"{base}/quarantine")
    return rejected


def landing_preview_of(spark: SparkSession, landed_path: str) -> DataFrame:
    """The first five lines (header and four records) of a landed file."""
    return preview(spark, landed_path, 5)
