"""Cleaning, projection, scalar and join jobs over single raw or staged tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


from wareflow.functions.scalars import line_total as line_total_expr
from wareflow.functions.scalars import normalize_dates as render_dates
from wareflow.functions.scalars import normalize_newlines as flatten_newlines
from wareflow.model import CUSTOMERS, ORDER_HEADERS, ORDER_LINES, PRODUCT_LINES, PRODUCTS
from wareflow.operators.clean import clean, clean_with_totals, dedup, drop_null_keys
from wareflow.operators.joins import lines_with_order_date, lines_with_orders, products_with_line
from wareflow.queries.inputs import table

# Order lines whose composite key has no null part.
ORDER_LINES_WITH_KEYS_SQL = """
SELECT * FROM order_lines WHERE orderNumber IS NOT NULL AND productCode IS NOT NULL
"""

# One whole order row per orderNumber (null numbers form one group), smallest first.
ORDER_HEADERS_ONE_PER_KEY_SQL = """
SELECT orderNumber, orderDate, requiredDate, shippedDate, status, comments, customerNumber
FROM (SELECT *, row_number() OVER (PARTITION BY orderNumber ORDER BY
        orderDate ASC NULLS LAST, requiredDate ASC NULLS LAST, shippedDate ASC NULLS LAST,
        status ASC NULLS LAST, comments ASC NULLS LAST, customerNumber ASC NULLS LAST) AS rn
      FROM order_headers) t
WHERE rn = 1
"""

# Cleaned staged customers: one row per customer number, sales rep dropped.
CLEANED_STAGED_CUSTOMERS_SQL = """
SELECT customerNumber, customerName, contactLastName, contactFirstName, phone, addressLine1,
       addressLine2, city, state, postalCode, country, creditLimit
FROM (SELECT *, row_number() OVER (PARTITION BY customerNumber ORDER BY
        customerName ASC NULLS LAST, contactLastName ASC NULLS LAST, contactFirstName ASC NULLS LAST,
        phone ASC NULLS LAST, addressLine1 ASC NULLS LAST, addressLine2 ASC NULLS LAST,
        city ASC NULLS LAST, state ASC NULLS LAST, postalCode ASC NULLS LAST,
        country ASC NULLS LAST, creditLimit ASC NULLS LAST) AS rn
      FROM staged_customers WHERE customerNumber IS NOT NULL) t
WHERE rn = 1
"""

# Cleaned staged products: one row per product code.
CLEANED_STAGED_PRODUCTS_SQL = """
SELECT productCode, productName, productLine, productScale, productVendor, productDescription,
       quantityInStock, buyPrice, MSRP
FROM (SELECT *, row_number() OVER (PARTITION BY productCode ORDER BY
        productName ASC NULLS LAST, productLine ASC NULLS LAST, productScale ASC NULLS LAST,
        productVendor ASC NULLS LAST, productDescription ASC NULLS LAST,
        quantityInStock ASC NULLS LAST, buyPrice ASC NULLS LAST, MSRP ASC NULLS LAST) AS rn
      FROM staged_products WHERE productCode IS NOT NULL) t
WHERE rn = 1
"""

# Cleaned product lines: one row per line name with its smallest text description.
CLEANED_PRODUCT_LINES_SQL = """
SELECT productLine, textDescription
FROM (SELECT *, row_number() OVER (PARTITION BY productLine ORDER BY textDescription ASC NULLS LAST) AS rn
      FROM product_lines WHERE productLine IS NOT NULL) t
WHERE rn = 1
"""

# Cleaned staged orders: one row per order number.
CLEANED_STAGED_ORDERS_SQL = """
SELECT orderNumber, orderDate, requiredDate, shippedDate, status, comments, customerNumber
FROM (SELECT *, row_number() OVER (PARTITION BY orderNumber ORDER BY
        orderDate ASC NULLS LAST, requiredDate ASC NULLS LAST, shippedDate ASC NULLS LAST,
        status ASC NULLS LAST, comments ASC NULLS LAST, customerNumber ASC NULLS LAST) AS rn
      FROM staged_orders WHERE orderNumber IS NOT NULL) t
WHERE rn = 1
"""

# Cleaned staged order lines with their line totals.
CLEANED_STAGED_ORDER_LINES_SQL = """
SELECT orderNumber, productCode, orderLineNumber, quantityOrdered, priceEach,
       CAST(priceEach * quantityOrdered AS DECIMAL(10,2)) AS totalPrices
FROM (SELECT *, row_number() OVER (PARTITION BY orderNumber, productCode ORDER BY
        orderLineNumber ASC NULLS LAST, quantityOrdered ASC NULLS LAST, priceEach ASC NULLS LAST) AS rn
      FROM staged_order_lines WHERE orderNumber IS NOT NULL AND productCode IS NOT NULL) t
WHERE rn = 1
"""

# Each raw order line's total price.
LINE_TOTALS_SQL = """
SELECT orderNumber, productCode, CAST(priceEach * quantityOrdered AS DECIMAL(10,2)) AS totalPrices
FROM order_lines
"""

# Order dates rendered as YYYY-MM-DD text.
ORDER_DATES_AS_TEXT_SQL = """
SELECT orderNumber, strftime(orderDate, '%Y-%m-%d') AS orderDate,
       strftime(requiredDate, '%Y-%m-%d') AS requiredDate, strftime(shippedDate, '%Y-%m-%d') AS shippedDate
FROM order_headers
"""

# Product text with each CR and each LF replaced by one space.
PRODUCT_TEXT_ONE_LINE_SQL = """
SELECT productCode,
       replace(replace(productName, chr(13), ' '), chr(10), ' ') AS productName,
       replace(replace(productDescription, chr(13), ' '), chr(10), ' ') AS productDescription
FROM products
"""

# Order lines stamped with their order's date (inner join).
LINES_WITH_ORDER_DATE_SQL = """
SELECT l.orderNumber, l.productCode, l.quantityOrdered, l.priceEach, l.orderLineNumber, o.orderDate
FROM order_lines l JOIN order_headers o ON l.orderNumber = o.orderNumber
"""

# Raw products with their product line's description (left join).
PRODUCTS_WITH_LINE_SQL = """
SELECT p.productCode, p.productName, p.productLine, p.productScale, p.productVendor,
       p.productDescription, p.quantityInStock, p.buyPrice, p.MSRP,
       pl.textDescription AS textDescriptionProductLine
FROM products p LEFT JOIN product_lines pl ON p.productLine = pl.productLine
"""

# Raw order lines with their order's attributes (left join).
LINES_WITH_ORDERS_SQL = """
SELECT l.orderNumber, l.orderLineNumber, o.customerNumber, l.productCode, o.orderDate,
       o.requiredDate, o.shippedDate, o.status, o.comments, l.quantityOrdered, l.priceEach
FROM order_lines l LEFT JOIN order_headers o ON l.orderNumber = o.orderNumber
"""


def filter_not_null_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines whose (orderNumber, productCode) has no null part, unchanged."""
    return drop_null_keys(table(spark, folder, "order_lines"), ORDER_LINES.keys)


def dedup_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """One whole order row per orderNumber, the smallest by its other columns."""
    return dedup(table(spark, folder, "order_headers"), ORDER_HEADERS.keys, ORDER_HEADERS.clean_order)


def clean_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The staged customers batch cleaned as the customer dimension expects."""
    return clean(table(spark, folder, "staged_customers"), CUSTOMERS)


def clean_products(spark: SparkSession, folder: str) -> DataFrame:
    """The staged products batch cleaned: null codes dropped, one row per code."""
    return clean(table(spark, folder, "staged_products"), PRODUCTS)


def clean_product_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Product lines cleaned: null names dropped, one row per exact name."""
    return clean(table(spark, folder, "product_lines"), PRODUCT_LINES)


def clean_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The staged orders batch cleaned: null numbers dropped, one row per order."""
    return clean(table(spark, folder, "staged_orders"), ORDER_HEADERS)


def clean_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The staged order lines cleaned, with line totals."""
    return clean_with_totals(table(spark, folder, "staged_order_lines"), ORDER_LINES)


def line_total(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw order line's total price (price times quantity, exact)."""
    lines = table(spark, folder, "order_lines")
    return lines.select("orderNumber", "productCode", line_total_expr().alias("totalPrices"))


def normalize_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Order dates as the landing step writes them."""
    return render_dates(table(spark, folder, "order_headers").select(
        "orderNumber", "orderDate", "requiredDate", "shippedDate"))


def normalize_newlines(spark: SparkSession, folder: str) -> DataFrame:
    """Product text with line breaks flattened as the landing step does."""
    p = table(spark, folder, "products")
    return p.select("productCode", flatten_newlines("productName").alias("productName"),
                    flatten_newlines("productDescription").alias("productDescription"))


def join_lines_orders_inner(spark: SparkSession, folder: str) -> DataFrame:
    """Every order line with its order's date; lines without an order drop out."""
    return lines_with_order_date(table(spark, folder, "order_lines"), table(spark, folder, "order_headers"))


def join_products_lines_left(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw product with its product line's description, null when unknown."""
    return products_with_line(table(spark, folder, "products"), table(spark, folder, "product_lines"))


def join_lines_orders_left(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw order line with its order's attributes; orphan lines keep nulls."""
    return lines_with_orders(table(spark, folder, "order_lines"), table(spark, folder, "order_headers"))


