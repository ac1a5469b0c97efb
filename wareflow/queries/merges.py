"""Upsert jobs: raw-zone loads of staged batches and processed-zone merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wareflow.model import (
    CUSTOMERS,
    DIM_CUSTOMERS,
    DIM_PRODUCTS,
    FACT_SALES,
    ORDER_HEADERS,
    PROCESSED_ZONE,
    RAW_ZONE,
    STAGED_BATCHES,
)
from wareflow.operators.clean import clean
from wareflow.operators.merge import source_conflicts, upsert
from wareflow.plans import star
from wareflow.plans.jobs import (
    changed_keys,
    land_staged_batches,
    load_landed_run,
    open_warehouse,
    published_changes,
    purge_staging,
    update_processed_table,
)
from wareflow.queries.cleaning import CLEANED_STAGED_CUSTOMERS_SQL
from wareflow.queries.inputs import table
from wareflow.session import work_dir
from wareflow.sources.warehouse import Warehouse

# Staged orders merged into raw orders, every non-key column updated, source cut to
# its smallest row per key (written as a left join plus appended new rows).
UPSERT_ALL_COLUMNS_SQL = """
WITH s AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY orderNumber ORDER BY
      orderDate ASC NULLS LAST, requiredDate ASC NULLS LAST, shippedDate ASC NULLS LAST,
      status ASC NULLS LAST, comments ASC NULLS LAST, customerNumber ASC NULLS LAST) AS rn
    FROM staged_orders WHERE orderNumber IS NOT NULL) t WHERE rn = 1)
SELECT t.orderNumber,
       CASE WHEN s.orderNumber IS NULL THEN t.orderDate ELSE s.orderDate END AS orderDate,
       CASE WHEN s.orderNumber IS NULL THEN t.requiredDate ELSE s.requiredDate END AS requiredDate,
       CASE WHEN s.orderNumber IS NULL THEN t.shippedDate ELSE s.shippedDate END AS shippedDate,
       CASE WHEN s.orderNumber IS NULL THEN t.status ELSE s.status END AS status,
       CASE WHEN s.orderNumber IS NULL THEN t.comments ELSE s.comments END AS comments,
       CASE WHEN s.orderNumber IS NULL THEN t.customerNumber ELSE s.customerNumber END AS customerNumber
FROM order_headers t LEFT JOIN s ON t.orderNumber = s.orderNumber
UNION ALL
SELECT orderNumber, orderDate, requiredDate, shippedDate, status, comments, customerNumber FROM s
WHERE orderNumber NOT IN (SELECT orderNumber FROM order_headers WHERE orderNumber IS NOT NULL)
UNION ALL
SELECT * FROM staged_orders WHERE orderNumber IS NULL
"""

# Staged orders loaded into raw orders: orderDate and customerNumber are insert-only.
RAW_ORDERS_AFTER_LOAD_SQL = """
WITH s AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY orderNumber ORDER BY
      orderDate ASC NULLS LAST, requiredDate ASC NULLS LAST, shippedDate ASC NULLS LAST,
      status ASC NULLS LAST, comments ASC NULLS LAST, customerNumber ASC NULLS LAST) AS rn
    FROM staged_orders WHERE orderNumber IS NOT NULL) t WHERE rn = 1)
SELECT t.orderNumber, t.orderDate,
       CASE WHEN s.orderNumber IS NULL THEN t.requiredDate ELSE s.requiredDate END AS requiredDate,
       CASE WHEN s.orderNumber IS NULL THEN t.shippedDate ELSE s.shippedDate END AS shippedDate,
       CASE WHEN s.orderNumber IS NULL THEN t.status ELSE s.status END AS status,
       CASE WHEN s.orderNumber IS NULL THEN t.comments ELSE s.comments END AS comments,
       t.customerNumber
FROM order_headers t LEFT JOIN s ON t.orderNumber = s.orderNumber
UNION ALL
SELECT orderNumber, orderDate, requiredDate, shippedDate, status, comments, customerNumber FROM s
WHERE orderNumber NOT IN (SELECT orderNumber FROM order_headers WHERE orderNumber IS NOT NULL)
UNION ALL
SELECT * FROM staged_orders WHERE orderNumber IS NULL
"""

# Staged order lines loaded into raw order lines: orderDate is insert-only.
RAW_ORDER_LINES_AFTER_LOAD_SQL = """
WITH s AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY orderNumber, productCode ORDER BY
      quantityOrdered ASC NULLS LAST, priceEach ASC NULLS LAST, orderLineNumber ASC NULLS LAST,
      orderDate ASC NULLS LAST) AS rn
    FROM staged_order_lines WHERE orderNumber IS NOT NULL AND productCode IS NOT NULL) t WHERE rn = 1)
SELECT t.orderNumber, t.productCode,
       CASE WHEN s.orderNumber IS NULL THEN t.quantityOrdered ELSE s.quantityOrdered END AS quantityOrdered,
       CASE WHEN s.orderNumber IS NULL THEN t.priceEach ELSE s.priceEach END AS priceEach,
       CASE WHEN s.orderNumber IS NULL THEN t.orderLineNumber ELSE s.orderLineNumber END AS orderLineNumber,
       t.orderDate
FROM order_lines t LEFT JOIN s ON t.orderNumber = s.orderNumber AND t.productCode = s.productCode
UNION ALL
SELECT s.orderNumber, s.productCode, s.quantityOrdered, s.priceEach, s.orderLineNumber, s.orderDate FROM s
WHERE NOT EXISTS (SELECT 1 FROM order_lines t WHERE t.orderNumber = s.orderNumber AND t.productCode = s.productCode)
UNION ALL
SELECT * FROM staged_order_lines WHERE orderNumber IS NULL OR productCode IS NULL
"""

# Staged customers loaded into raw customers: the sales rep is insert-only.
RAW_CUSTOMERS_AFTER_LOAD_SQL = """
WITH s AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customerNumber ORDER BY
      customerName ASC NULLS LAST, contactLastName ASC NULLS LAST, contactFirstName ASC NULLS LAST,
      phone ASC NULLS LAST, addressLine1 ASC NULLS LAST, addressLine2 ASC NULLS LAST, city ASC NULLS LAST,
      state ASC NULLS LAST, postalCode ASC NULLS LAST, country ASC NULLS LAST,
      salesRepEmployeeNumber ASC NULLS LAST, creditLimit ASC NULLS LAST) AS rn
    FROM staged_customers WHERE customerNumber IS NOT NULL) t WHERE rn = 1)
SELECT t.customerNumber,
       CASE WHEN s.customerNumber IS NULL THEN t.customerName ELSE s.customerName END,
       CASE WHEN s.customerNumber IS NULL THEN t.contactLastName ELSE s.contactLastName END,
       CASE WHEN s.customerNumber IS NULL THEN t.contactFirstName ELSE s.contactFirstName END,
       CASE WHEN s.customerNumber IS NULL THEN t.phone ELSE s.phone END,
       CASE WHEN s.customerNumber IS NULL THEN t.addressLine1 ELSE s.addressLine1 END,
       CASE WHEN s.customerNumber IS NULL THEN t.addressLine2 ELSE s.addressLine2 END,
       CASE WHEN s.customerNumber IS NULL THEN t.city ELSE s.city END,
       CASE WHEN s.customerNumber IS NULL THEN t.state ELSE s.state END,
       CASE WHEN s.customerNumber IS NULL THEN t.postalCode ELSE s.postalCode END,
       CASE WHEN s.customerNumber IS NULL THEN t.country ELSE s.country END,
       t.salesRepEmployeeNumber,
       CASE WHEN s.customerNumber IS NULL THEN t.creditLimit ELSE s.creditLimit END
FROM customers t LEFT JOIN s ON t.customerNumber = s.customerNumber
UNION ALL
SELECT customerNumber, customerName, contactLastName, contactFirstName, phone, addressLine1, addressLine2,
       city, state, postalCode, country, salesRepEmployeeNumber, creditLimit FROM s
WHERE customerNumber NOT IN (SELECT customerNumber FROM customers WHERE customerNumber IS NOT NULL)
UNION ALL
SELECT * FROM staged_customers WHERE customerNumber IS NULL
"""

# Staged products loaded into raw products: every non-key column updated.
RAW_PRODUCTS_AFTER_LOAD_SQL = """
WITH s AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY productCode ORDER BY
      productName ASC NULLS LAST, productLine ASC NULLS LAST, productScale ASC NULLS LAST,
      productVendor ASC NULLS LAST, productDescription ASC NULLS LAST, quantityInStock ASC NULLS LAST,
      buyPrice ASC NULLS LAST, MSRP ASC NULLS LAST) AS rn
    FROM staged_products WHERE productCode IS NOT NULL) t WHERE rn = 1)
SELECT t.productCode,
       CASE WHEN s.productCode IS NULL THEN t.productName ELSE s.productName END,
       CASE WHEN s.productCode IS NULL THEN t.productLine ELSE s.productLine END,
       CASE WHEN s.productCode IS NULL THEN t.productScale ELSE s.productScale END,
       CASE WHEN s.productCode IS NULL THEN t.productVendor ELSE s.productVendor END,
       CASE WHEN s.productCode IS NULL THEN t.productDescription ELSE s.productDescription END,
       CASE WHEN s.productCode IS NULL THEN t.quantityInStock ELSE s.quantityInStock END,
       CASE WHEN s.productCode IS NULL THEN t.buyPrice ELSE s.buyPrice END,
       CASE WHEN s.productCode IS NULL THEN t.MSRP ELSE s.MSRP END
FROM products t LEFT JOIN s ON t.productCode = s.productCode
UNION ALL
SELECT productCode, productName, productLine, productScale, productVendor, productDescription,
       quantityInStock, buyPrice, MSRP FROM s
WHERE productCode NOT IN (SELECT productCode FROM products WHERE productCode IS NOT NULL)
UNION ALL
SELECT * FROM staged_products WHERE productCode IS NULL
"""

# Product lines merged back into themselves: each keyed row takes its key's smallest
# values, and null-key rows appear twice.
PRODUCT_LINES_RELOADED_SQL = """
WITH s AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY productLine ORDER BY
      textDescription ASC NULLS LAST, htmlDescription ASC NULLS LAST, image ASC NULLS LAST) AS rn
    FROM product_lines WHERE productLine IS NOT NULL) t WHERE rn = 1)
SELECT t.productLine, s.textDescription, s.htmlDescription, s.image
FROM product_lines t JOIN s ON t.productLine = s.productLine
UNION ALL
SELECT * FROM product_lines WHERE productLine IS NULL
UNION ALL
SELECT * FROM product_lines WHERE productLine IS NULL
"""

# Staged payments loaded into raw payments: date and amount updated.
RAW_PAYMENTS_AFTER_LOAD_SQL = """
WITH s AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customerNumber, checkNumber ORDER BY
      paymentDate ASC NULLS LAST, amount ASC NULLS LAST) AS rn FROM staged_payments) t WHERE rn = 1)
SELECT t.customerNumber, t.checkNumber,
       CASE WHEN s.checkNumber IS NULL THEN t.paymentDate ELSE s.paymentDate END AS paymentDate,
       CASE WHEN s.checkNumber IS NULL THEN t.amount ELSE s.amount END AS amount
FROM payments t LEFT JOIN s ON t.customerNumber = s.customerNumber AND t.checkNumber = s.checkNumber
UNION ALL
SELECT customerNumber, checkNumber, paymentDate, amount FROM s
WHERE NOT EXISTS (SELECT 1 FROM payments t WHERE t.customerNumber = s.customerNumber AND t.checkNumber = s.checkNumber)
"""

# Raw order numbers matched by two or more staged rows.
MERGE_CONFLICT_KEYS_SQL = """
SELECT orderNumber, count(*) AS source_rows FROM staged_orders
WHERE orderNumber IS NOT NULL
  AND orderNumber IN (SELECT orderNumber FROM order_headers WHERE orderNumber IS NOT NULL)
GROUP BY orderNumber HAVING count(*) > 1
"""


def merge_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Staged orders merged into raw orders by number, every non-key column updated."""
    return upsert(table(spark, folder, "order_headers"), table(spark, folder, "staged_orders"),
                  ORDER_HEADERS.keys, ORDER_HEADERS.non_key_columns, ORDER_HEADERS.merge_order)


def merge_source_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Raw order numbers that several staged rows would match in a plain merge."""
    return source_conflicts(table(spark, folder, "order_headers"), table(spark, folder, "staged_orders"),
                            ["orderNumber"])


def _warehouse(spark: SparkSession, folder: str, label: str) -> Warehouse:
    return open_warehouse(spark, work_dir(spark, label), folder)


def _load(spark: SparkSession, folder: str, raw_table: str, batch: DataFrame) -> DataFrame:
    wh = _warehouse(spark, folder, f"load-{raw_table}")
    run_id = land_staged_batches(spark, wh, {raw_table: batch})
    load_landed_run(spark, wh, run_id)
    purge_staging(spark, wh, run_id)
    return wh.read(RAW_ZONE, raw_table)


def _load_staged(spark: SparkSession, folder: str, raw_table: str) -> DataFrame:
    return _load(spark, folder, raw_table, table(spark, folder, STAGED_BATCHES[raw_table]))


def load_raw_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The raw orders table after loading the staged orders batch."""
    return _load_staged(spark, folder, "order_headers")


def load_raw_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The raw order-lines table after loading the staged order-lines batch."""
    return _load_staged(spark, folder, "order_lines")


def load_raw_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The raw customers table after loading the staged full customers extract."""
    return _load_staged(spark, folder, "customers")


def load_raw_products(spark: SparkSession, folder: str) -> DataFrame:
    """The raw products table after loading the staged full products extract."""
    return _load_staged(spark, folder, "products")


def load_raw_payments(spark: SparkSession, folder: str) -> DataFrame:
    """The raw payments table after loading the staged payments batch."""
    return _load(spark, folder, "payments", table(spark, folder, "staged_payments"))


def load_raw_product_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Product lines extracted in full, landed with their images as hex text, and merged back into themselves."""
    return _load(spark, folder, "product_lines", table(spark, folder, "product_lines"))


def merge_dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned staged customers upserted into the dimension built from raw customers."""
    wh = _warehouse(spark, folder, "merge-dim_customers")
    wh.write(PROCESSED_ZONE, "dim_customers", star.dim_customers(table(spark, folder, "customers")))
    source = clean(table(spark, folder, "staged_customers"), CUSTOMERS)
    merged = upsert(wh.read(PROCESSED_ZONE, "dim_customers"), source, DIM_CUSTOMERS.keys,
                    DIM_CUSTOMERS.update_columns, on_duplicate="unique", unique_target=True)
    wh.write(PROCESSED_ZONE, "dim_customers", merged)
    return wh.read(PROCESSED_ZONE, "dim_customers")


def merge_dim_products(spark: SparkSession, folder: str) -> DataFrame:
    """The product dimension built from staged products upserted into the one built
    from raw products."""
    wh = _warehouse(spark, folder, "merge-dim_products")
    lines = table(spark, folder, "product_lines")
    wh.write(PROCESSED_ZONE, "dim_products", star.dim_products(table(spark, folder, "products"), lines))
    source = star.dim_products(table(spark, folder, "staged_products"), lines)
    merged = upsert(wh.read(PROCESSED_ZONE, "dim_products"), source, DIM_PRODUCTS.keys,
                    DIM_PRODUCTS.update_columns, on_duplicate="unique", unique_target=True)
    wh.write(PROCESSED_ZONE, "dim_products", merged)
    return wh.read(PROCESSED_ZONE, "dim_products")


def _load_into_fact(spark: SparkSession, folder: str, wh: Warehouse) -> DataFrame:
    """The fact after the staged order batches, brought up to date from the fact before them."""
    update_processed_table(spark, wh, "fact_sales")
    run_id = land_staged_batches(spark, wh, {
        "order_headers": table(spark, folder, "staged_orders"),
        "order_lines": table(spark, folder, "staged_order_lines"),
    })
    load_landed_run(spark, wh, run_id)
    # Upserting the rebuilt rows of the orders the batches touched gives the same table
    # as upserting a rebuild of the whole fact: no other fact row can change.
    return update_processed_table(spark, wh, "fact_sales", changed_keys(spark, wh, [run_id]))


def merge_fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The fact rebuilt after loading the staged order batches, upserted into the fact
    built before the load; lines whose order arrived late get its attributes."""
    return _load_into_fact(spark, folder, _warehouse(spark, folder, "merge-fact_sales"))


def _monthly_warehouse(spark: SparkSession, folder: str, label: str) -> Warehouse:
    return open_warehouse(spark, work_dir(spark, label), folder, month_partitions=True)


def publish_fact_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The fact rows that loading the staged order batches added or changed, for systems that
    keep a copy of the fact."""
    wh = _monthly_warehouse(spark, folder, "publish-fact_sales")
    _load_into_fact(spark, folder, wh)
    return published_changes(spark, wh, "fact_sales").select(*FACT_SALES.columns, "change")


def update_fact_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Bring the fact, stored by order month, up to date with the staged order batches, and
    report each month's rows before and after, and whether its files were written again."""
    wh = _monthly_warehouse(spark, folder, "months-fact_sales")
    fact = _load_into_fact(spark, folder, wh)
    changes = published_changes(spark, wh, "fact_sales")
    month = lambda date: F.trunc(date, "month").alias("orderMonth")
    # Rows before are rows after, less those that came, plus those that left.
    moves = (fact.groupBy(month("orderDate")).agg(F.count("*").alias("after")).withColumns({"came": F.lit(0), "changed": F.lit(False)})
             .union(changes.select(month("orderDate"), F.lit(0), F.lit(1), F.lit(True)))
             .union(changes.where("change = 'changed'").select(month("previous_orderDate"), F.lit(0), F.lit(-1), F.lit(True))))
    return moves.groupBy("orderMonth").agg((F.sum("after") - F.sum("came")).alias("rowsBefore"), F.sum("after").alias("rowsAfter"),
                                           F.bool_or("changed").alias("rewritten"))


# The customer dimension from raw customers, upserted with cleaned staged customers.
DIM_CUSTOMERS_AFTER_MERGE_SQL = """
WITH d AS (""" + CLEANED_STAGED_CUSTOMERS_SQL.replace("FROM staged_customers", "FROM customers") + """),
     s AS (""" + CLEANED_STAGED_CUSTOMERS_SQL + """)
SELECT * FROM s
UNION ALL
SELECT * FROM d WHERE customerNumber NOT IN (SELECT customerNumber FROM s)
"""

# The product dimension built from raw products, upserted with the one built from
# staged products.
DIM_PRODUCTS_AFTER_MERGE_SQL = """
WITH p AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY productCode ORDER BY
      productName ASC NULLS LAST, productLine ASC NULLS LAST, productScale ASC NULLS LAST,
      productVendor ASC NULLS LAST, productDescription ASC NULLS LAST,
      quantityInStock ASC NULLS LAST, buyPrice ASC NULLS LAST, MSRP ASC NULLS LAST) AS rn
    FROM products WHERE productCode IS NOT NULL) t WHERE rn = 1),
sp AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY productCode ORDER BY
      productName ASC NULLS LAST, productLine ASC NULLS LAST, productScale ASC NULLS LAST,
      productVendor ASC NULLS LAST, productDescription ASC NULLS LAST,
      quantityInStock ASC NULLS LAST, buyPrice ASC NULLS LAST, MSRP ASC NULLS LAST) AS rn
    FROM staged_products WHERE productCode IS NOT NULL) t WHERE rn = 1),
pl AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY productLine ORDER BY textDescription ASC NULLS LAST) AS rn
    FROM product_lines WHERE productLine IS NOT NULL) t WHERE rn = 1),
d AS (SELECT p.productCode, p.productName, p.productLine, p.productScale, p.productVendor, p.productDescription,
             p.quantityInStock, p.buyPrice, p.MSRP, pl.textDescription AS textDescriptionProductLine
      FROM p LEFT JOIN pl ON p.productLine = pl.productLine),
s AS (SELECT sp.productCode, sp.productName, sp.productLine, sp.productScale, sp.productVendor,
             sp.productDescription, sp.quantityInStock, sp.buyPrice, sp.MSRP,
             pl.textDescription AS textDescriptionProductLine
      FROM sp LEFT JOIN pl ON sp.productLine = pl.productLine)
SELECT * FROM s
UNION ALL
SELECT * FROM d WHERE productCode NOT IN (SELECT productCode FROM s)
"""


def fact_sales_over(orders: str, lines: str) -> str:
    """Reference SQL of the sales fact over the named order and order-line relations."""
    from wareflow.queries.warehouse import FACT_SALES_SQL
    return (FACT_SALES_SQL.replace("FROM order_headers WHERE", f"FROM {orders} WHERE")
            .replace("FROM order_lines WHERE", f"FROM {lines} WHERE"))


# The sales fact rebuilt after loading the staged order batches, upserted into the
# fact built before the load.
FACT_SALES_AFTER_MERGE_SQL = """
WITH merged_orders AS (""" + RAW_ORDERS_AFTER_LOAD_SQL + """),
merged_lines AS (""" + RAW_ORDER_LINES_AFTER_LOAD_SQL + """),
before AS (""" + fact_sales_over("order_headers", "order_lines") + """),
after AS (""" + fact_sales_over("merged_orders", "merged_lines") + """)
SELECT * FROM after
UNION ALL
SELECT * FROM before b WHERE NOT EXISTS (
  SELECT 1 FROM after a WHERE a.orderNumber = b.orderNumber AND a.productCode = b.productCode)
"""

_FACT_BEFORE_AND_AFTER = """
WITH merged_orders AS (""" + RAW_ORDERS_AFTER_LOAD_SQL + """),
merged_lines AS (""" + RAW_ORDER_LINES_AFTER_LOAD_SQL + """),
before AS (""" + fact_sales_over("order_headers", "order_lines") + """),
after AS (""" + fact_sales_over("merged_orders", "merged_lines") + """)"""

# Fact rows that the staged order batches added or changed.
FACT_CHANGES_SQL = _FACT_BEFORE_AND_AFTER + """
SELECT a.*, CASE WHEN EXISTS (SELECT 1 FROM before b WHERE b.orderNumber = a.orderNumber AND b.productCode = a.productCode)
                 THEN 'changed' ELSE 'added' END AS change
FROM (SELECT * FROM after EXCEPT SELECT * FROM before) a
"""

# Rows of each order month in the fact before and after the staged batches, and whether they differ.
FACT_MONTHS_UPDATED_SQL = _FACT_BEFORE_AND_AFTER + """,
r AS (SELECT orderDate, 1 AS old, 0 AS new, false AS differs FROM before
      UNION ALL SELECT orderDate, 0, 1, false FROM after
      UNION ALL SELECT orderDate, 0, 0, true FROM (SELECT * FROM before EXCEPT SELECT * FROM after) x
      UNION ALL SELECT orderDate, 0, 0, true FROM (SELECT * FROM after EXCEPT SELECT * FROM before) y)
SELECT CAST(date_trunc('month', orderDate) AS DATE) AS orderMonth, CAST(sum(old) AS BIGINT) AS rowsBefore,
       CAST(sum(new) AS BIGINT) AS rowsAfter, bool_or(differs) AS rewritten
FROM r GROUP BY 1
"""
