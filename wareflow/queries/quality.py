"""Quality and reconciliation jobs over the raw and staged tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


from wareflow.model import PAYMENTS, PRODUCTS, RAW_TABLES, RELATIONS
from wareflow.operators import profiling, quality, watermarks
from wareflow.operators.clean import clean
from wareflow.queries.inputs import table

RAW_KEYED = ("customers", "products", "product_lines", "order_headers", "order_lines")


def _keyed_tables(spark: SparkSession, folder: str, names=RAW_KEYED, specs=RAW_TABLES):
    return {n: (table(spark, folder, n), list(specs[n].keys)) for n in names}


# Rows with a missing key column per raw table.
NULL_KEY_ROWS_SQL = """
SELECT 'customers' AS table_name, count(*) FILTER (WHERE customerNumber IS NULL) AS null_key_rows FROM customers
UNION ALL SELECT 'products', count(*) FILTER (WHERE productCode IS NULL) FROM products
UNION ALL SELECT 'product_lines', count(*) FILTER (WHERE productLine IS NULL) FROM product_lines
UNION ALL SELECT 'order_headers', count(*) FILTER (WHERE orderNumber IS NULL) FROM order_headers
UNION ALL SELECT 'order_lines', count(*) FILTER (WHERE orderNumber IS NULL OR productCode IS NULL) FROM order_lines
"""

# Key values held by two or more rows per raw table (null is a value).
DUPLICATED_KEYS_SQL = """
SELECT 'customers' AS table_name, (SELECT count(*) FROM (SELECT customerNumber FROM customers GROUP BY customerNumber HAVING count(*) > 1)) AS duplicated_keys
UNION ALL SELECT 'products', (SELECT count(*) FROM (SELECT productCode FROM products GROUP BY productCode HAVING count(*) > 1))
UNION ALL SELECT 'product_lines', (SELECT count(*) FROM (SELECT productLine FROM product_lines GROUP BY productLine HAVING count(*) > 1))
UNION ALL SELECT 'order_headers', (SELECT count(*) FROM (SELECT orderNumber FROM order_headers GROUP BY orderNumber HAVING count(*) > 1))
UNION ALL SELECT 'order_lines', (SELECT count(*) FROM (SELECT orderNumber, productCode FROM order_lines GROUP BY orderNumber, productCode HAVING count(*) > 1))
"""

# Order-line keys held by more than one row.
REPEATED_LINE_KEYS_SQL = """
SELECT orderNumber, productCode, count(*) AS row_count FROM order_lines
GROUP BY orderNumber, productCode HAVING count(*) > 1
"""

# Products breaking each range rule.
PRODUCT_RANGE_VIOLATIONS_SQL = """
SELECT 'quantityInStock < 0' AS rule, count(*) FILTER (WHERE quantityInStock < 0) AS violations FROM products
UNION ALL SELECT 'buyPrice <= 0', count(*) FILTER (WHERE buyPrice <= 0) FROM products
UNION ALL SELECT 'MSRP <= 0', count(*) FILTER (WHERE MSRP <= 0) FROM products
"""

# Raw order-line numbers with no raw order, with their line counts.
ORPHAN_LINE_ORDERS_SQL = """
SELECT orderNumber, count(*) AS line_rows FROM order_lines
WHERE orderNumber IS NOT NULL AND orderNumber NOT IN (SELECT orderNumber FROM order_headers WHERE orderNumber IS NOT NULL)
GROUP BY orderNumber
"""

# Cleaned products whose line is null or not a known product line.
PRODUCTS_WITHOUT_LINE_SQL = """
WITH p AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY productCode ORDER BY
      productName ASC NULLS LAST, productLine ASC NULLS LAST, productScale ASC NULLS LAST,
      productVendor ASC NULLS LAST, productDescription ASC NULLS LAST,
      quantityInStock ASC NULLS LAST, buyPrice ASC NULLS LAST, MSRP ASC NULLS LAST) AS rn
    FROM products WHERE productCode IS NOT NULL) t WHERE rn = 1)
SELECT productCode, productLine FROM p
WHERE productLine IS NULL
   OR productLine NOT IN (SELECT productLine FROM product_lines WHERE productLine IS NOT NULL)
"""

# Staged new orders dated on or before the orders mark.
LATE_NEW_ORDERS_SQL = """
SELECT s.orderNumber, s.orderDate FROM staged_orders s
WHERE s.orderNumber IS NOT NULL
  AND s.orderNumber NOT IN (SELECT orderNumber FROM order_headers WHERE orderNumber IS NOT NULL)
  AND s.orderDate <= (SELECT CAST(last_extracted_value AS DATE) FROM load_marks WHERE table_name = 'order_headers')
"""

# Staged orders whose insert-only columns differ from the raw rows of the same number.
INSERT_ONLY_DRIFT_SQL = """
SELECT DISTINCT r.orderNumber, r.orderDate AS raw_orderDate, s.orderDate AS staged_orderDate,
       r.customerNumber AS raw_customerNumber, s.customerNumber AS staged_customerNumber
FROM staged_orders s JOIN order_headers r ON s.orderNumber = r.orderNumber
WHERE r.orderDate IS DISTINCT FROM s.orderDate OR r.customerNumber IS DISTINCT FROM s.customerNumber
"""

# How many customers a full extract adds, misses, changes or leaves unchanged.
CUSTOMER_CHANGE_SUMMARY_SQL = """
WITH r AS (SELECT DISTINCT * FROM customers WHERE customerNumber IS NOT NULL),
     s AS (SELECT DISTINCT * FROM staged_customers WHERE customerNumber IS NOT NULL),
     keys AS (SELECT customerNumber FROM r UNION SELECT customerNumber FROM s),
     only_r AS (SELECT * FROM r EXCEPT SELECT * FROM s),
     only_s AS (SELECT * FROM s EXCEPT SELECT * FROM r),
     cls AS (
       SELECT k.customerNumber,
         CASE WHEN k.customerNumber NOT IN (SELECT customerNumber FROM r) THEN 'added'
              WHEN k.customerNumber NOT IN (SELECT customerNumber FROM s) THEN 'source_missing'
              WHEN k.customerNumber IN (SELECT customerNumber FROM only_r)
                OR k.customerNumber IN (SELECT customerNumber FROM only_s) THEN 'changed'
              ELSE 'unchanged' END AS change
       FROM keys k),
     classes AS (SELECT * FROM (VALUES ('added'), ('source_missing'), ('changed'), ('unchanged')) v(change))
SELECT c.change, count(cls.customerNumber) AS customers
FROM classes c LEFT JOIN cls ON c.change = cls.change GROUP BY c.change
"""

# Over-long text values per checked column.
TEXT_LENGTH_VIOLATIONS_SQL = """
SELECT 'customers' AS table_name, 'customerName' AS column_name, 50 AS max_length, count(*) FILTER (WHERE length(customerName) > 50) AS violations FROM customers
UNION ALL SELECT 'customers', 'contactLastName', 50, count(*) FILTER (WHERE length(contactLastName) > 50) FROM customers
UNION ALL SELECT 'customers', 'contactFirstName', 50, count(*) FILTER (WHERE length(contactFirstName) > 50) FROM customers
UNION ALL SELECT 'customers', 'phone', 50, count(*) FILTER (WHERE length(phone) > 50) FROM customers
UNION ALL SELECT 'customers', 'addressLine1', 50, count(*) FILTER (WHERE length(addressLine1) > 50) FROM customers
UNION ALL SELECT 'customers', 'addressLine2', 50, count(*) FILTER (WHERE length(addressLine2) > 50) FROM customers
UNION ALL SELECT 'customers', 'city', 50, count(*) FILTER (WHERE length(city) > 50) FROM customers
UNION ALL SELECT 'customers', 'state', 50, count(*) FILTER (WHERE length(state) > 50) FROM customers
UNION ALL SELECT 'customers', 'postalCode', 15, count(*) FILTER (WHERE length(postalCode) > 15) FROM customers
UNION ALL SELECT 'customers', 'country', 50, count(*) FILTER (WHERE length(country) > 50) FROM customers
UNION ALL SELECT 'products', 'productCode', 15, count(*) FILTER (WHERE length(productCode) > 15) FROM products
UNION ALL SELECT 'products', 'productName', 70, count(*) FILTER (WHERE length(productName) > 70) FROM products
UNION ALL SELECT 'products', 'productLine', 50, count(*) FILTER (WHERE length(productLine) > 50) FROM products
UNION ALL SELECT 'products', 'productScale', 10, count(*) FILTER (WHERE length(productScale) > 10) FROM products
UNION ALL SELECT 'products', 'productVendor', 50, count(*) FILTER (WHERE length(productVendor) > 50) FROM products
UNION ALL SELECT 'product_lines', 'productLine', 50, count(*) FILTER (WHERE length(productLine) > 50) FROM product_lines
UNION ALL SELECT 'order_headers', 'status', 15, count(*) FILTER (WHERE length(status) > 15) FROM order_headers
UNION ALL SELECT 'order_lines', 'productCode', 15, count(*) FILTER (WHERE length(productCode) > 15) FROM order_lines
UNION ALL SELECT 'payments', 'checkNumber', 50, count(*) FILTER (WHERE length(checkNumber) > 50) FROM payments
"""


# Per declared relation: distinct child values with no parent, and the rows holding them.
REFERENTIAL_MISSES_SQL = """
SELECT 'order_headers.customerNumber -> customers.customerNumber' AS relation,
       count(*) AS missing_keys, coalesce(sum(n), 0) AS orphan_rows
FROM (SELECT customerNumber k, count(*) n FROM order_headers WHERE customerNumber IS NOT NULL GROUP BY 1) c
WHERE k NOT IN (SELECT customerNumber FROM customers WHERE customerNumber IS NOT NULL)
UNION ALL
SELECT 'staged_orders.customerNumber -> customers.customerNumber', count(*), coalesce(sum(n), 0)
FROM (SELECT customerNumber k, count(*) n FROM staged_orders WHERE customerNumber IS NOT NULL GROUP BY 1) c
WHERE k NOT IN (SELECT customerNumber FROM customers WHERE customerNumber IS NOT NULL)
UNION ALL
SELECT 'payments.customerNumber -> customers.customerNumber', count(*), coalesce(sum(n), 0)
FROM (SELECT customerNumber k, count(*) n FROM payments WHERE customerNumber IS NOT NULL GROUP BY 1) c
WHERE k NOT IN (SELECT customerNumber FROM customers WHERE customerNumber IS NOT NULL)
UNION ALL
SELECT 'order_lines.orderNumber -> order_headers.orderNumber', count(*), coalesce(sum(n), 0)
FROM (SELECT orderNumber k, count(*) n FROM order_lines WHERE orderNumber IS NOT NULL GROUP BY 1) c
WHERE k NOT IN (SELECT orderNumber FROM order_headers WHERE orderNumber IS NOT NULL)
UNION ALL
SELECT 'order_lines.productCode -> products.productCode', count(*), coalesce(sum(n), 0)
FROM (SELECT productCode k, count(*) n FROM order_lines WHERE productCode IS NOT NULL GROUP BY 1) c
WHERE k NOT IN (SELECT productCode FROM products WHERE productCode IS NOT NULL)
UNION ALL
SELECT 'products.productLine -> product_lines.productLine', count(*), coalesce(sum(n), 0)
FROM (SELECT productLine k, count(*) n FROM products WHERE productLine IS NOT NULL GROUP BY 1) c
WHERE k NOT IN (SELECT productLine FROM product_lines WHERE productLine IS NOT NULL)
"""


def referential_misses(spark: SparkSession, folder: str) -> DataFrame:
    """For every declared relation between the tables, the distinct child values that
    match no parent row and the child rows holding them."""
    out = None
    for child, ccol, parent, pcol in RELATIONS:
        one = profiling.missing_parents(table(spark, folder, child), ccol, table(spark, folder, parent), pcol)
        one = one.select(F.lit(f"{child}.{ccol} -> {parent}.{pcol}").alias("relation"), "missing_keys", "orphan_rows")
        out = one if out is None else out.unionByName(one)
    return out


def dq_null_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with a missing key column, per raw table."""
    return quality.null_key_rows(_keyed_tables(spark, folder))


def dq_duplicate_key_count(spark: SparkSession, folder: str) -> DataFrame:
    """Key values held by two or more rows, per raw table."""
    return quality.duplicated_keys(_keyed_tables(spark, folder))


def dq_duplicate_key_list(spark: SparkSession, folder: str) -> DataFrame:
    """Every order-line key held by more than one raw row, with its row count."""
    return quality.duplicate_key_list(table(spark, folder, "order_lines"), ["orderNumber", "productCode"])


def dq_range_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Raw products breaking each range rule (stock, buy price, list price)."""
    return quality.range_violations(table(spark, folder, "products"))


def dq_run_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The stored "before" quality rules run on the raw tables, one report row each."""
    views = {n: table(spark, folder, n) for n in RAW_KEYED}
    report = quality.run_rules(spark, table(spark, folder, "quality_rules"), views, stages=["before"])
    return report.select("rule_id", "table_name", "rule", "issue_count", "failed")


def validate_text_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Text values longer than the source's declared column lengths."""
    specs = {**RAW_TABLES, "payments": PAYMENTS}
    names = ("customers", "products", "product_lines", "order_headers", "order_lines", "payments")
    return quality.text_length_violations({n: (table(spark, folder, n), specs[n].text_limits) for n in names})


def approx_distinct_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct non-null keys per raw table (HyperLogLog sketches, ~0.4% error)."""
    names = RAW_KEYED + ("payments",)
    return quality.approx_distinct_keys(_keyed_tables(spark, folder, names, {**RAW_TABLES, "payments": PAYMENTS}))


def orphan_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw order-line numbers that match no raw order, with their line counts."""
    return profiling.orphans(table(spark, folder, "order_lines"), table(spark, folder, "order_headers"),
                             "orderNumber", "line_rows")


def products_without_line(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned products whose product line is null or unknown."""
    products = clean(table(spark, folder, "products"), PRODUCTS)
    return profiling.unknown_references(products, table(spark, folder, "product_lines"),
                                        "productLine").select("productCode", "productLine")


def late_rows_behind_mark(spark: SparkSession, folder: str) -> DataFrame:
    """Staged new orders dated on or before the orders mark."""
    _, mark = watermarks.lookup(table(spark, folder, "load_marks"), "order_headers")
    return profiling.new_rows_behind_mark(table(spark, folder, "staged_orders"),
                                          table(spark, folder, "order_headers"),
                                          "orderNumber", "orderDate", mark).select("orderNumber", "orderDate")


def insert_only_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Staged orders whose insert-only columns differ from the raw zone."""
    return profiling.insert_only_drift(table(spark, folder, "staged_orders"), table(spark, folder, "order_headers"),
                                       "orderNumber", ["orderDate", "customerNumber"])


def full_load_change_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Customers added, missing from the source, changed or unchanged by the extract."""
    changes = profiling.full_load_changes(table(spark, folder, "customers"),
                                          table(spark, folder, "staged_customers"), "customerNumber")
    return profiling.change_summary(changes, "customers")


