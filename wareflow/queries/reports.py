"""Reports over the star schema, and dimensions beside the refreshed ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wareflow.model import CUSTOMERS, DIM_CUSTOMERS, PAYMENTS, PROCESSED_ZONE
from wareflow.operators.clean import clean, dedup
from wareflow.plans import star
from wareflow.plans.jobs import open_warehouse
from wareflow.queries.inputs import table
from wareflow.queries.warehouse import DIM_CUSTOMERS_SQL, DIM_PRODUCTS_SQL, FACT_SALES_SQL
from wareflow.queries.cleaning import CLEANED_STAGED_CUSTOMERS_SQL
from wareflow.session import work_dir

TOTAL = "decimal(20,2)"

# Every day from the first to the last date of any order.
DIM_DATES_SQL = """
WITH d AS (SELECT unnest([orderDate, requiredDate, shippedDate]) AS d FROM order_headers)
SELECT CAST(g AS DATE) AS calendarDate, year(g)::INT, quarter(g)::INT, month(g)::INT, day(g)::INT, isodow(g)::INT,
       week(g)::INT, isoyear(g)::INT
FROM (SELECT unnest(generate_series(min(d)::TIMESTAMP, max(d)::TIMESTAMP, INTERVAL 1 DAY)) AS g FROM d) t
"""

# Orders, lines, units and sales by order month, product line and country.
SALES_BY_MONTH_SQL = f"""
SELECT CAST(date_trunc('month', f.orderDate) AS DATE) AS orderMonth, p.productLine, c.country,
       count(DISTINCT f.orderNumber) AS orders, count(*) AS lines,
       CAST(coalesce(sum(f.quantityOrdered), 0) AS BIGINT) AS units, CAST(coalesce(sum(f.totalPrices), 0) AS DECIMAL(20,2)) AS sales
FROM ({FACT_SALES_SQL}) f LEFT JOIN ({DIM_PRODUCTS_SQL}) p ON f.productCode = p.productCode
LEFT JOIN ({DIM_CUSTOMERS_SQL}) c ON f.customerNumber = c.customerNumber GROUP BY 1, 2, 3
"""

# What each customer ordered (without cancelled orders), paid and owes.
CUSTOMER_BALANCES_SQL = f"""
WITH o AS (SELECT customerNumber, sum(totalPrices) AS n FROM ({FACT_SALES_SQL}) f
           WHERE lower(trim(status)) IS DISTINCT FROM 'cancelled' GROUP BY 1),
p AS (SELECT customerNumber, sum(amount) AS n FROM (
        SELECT *, row_number() OVER (PARTITION BY customerNumber, checkNumber ORDER BY paymentDate ASC NULLS LAST,
          amount ASC NULLS LAST) AS rn FROM payments) t WHERE rn = 1 GROUP BY 1),
b AS (SELECT c.customerNumber, c.customerName, c.creditLimit, CAST(coalesce(o.n, 0) AS DECIMAL(20,2)) AS ordered,
             CAST(coalesce(p.n, 0) AS DECIMAL(20,2)) AS paid
      FROM ({DIM_CUSTOMERS_SQL}) c LEFT JOIN o USING (customerNumber) LEFT JOIN p USING (customerNumber))
SELECT *, CAST(ordered - paid AS DECIMAL(20,2)) AS balance, ordered - paid > creditLimit AS overLimit FROM b
"""

# The customer dimension with a version for each state that a customer had.
CUSTOMER_HISTORY_SQL = f"""
WITH o AS ({DIM_CUSTOMERS_SQL}), n AS ({CLEANED_STAGED_CUSTOMERS_SQL}),
fresh AS (SELECT * FROM n EXCEPT SELECT * FROM o)
SELECT o.*, DATE '2024-12-31' AS validFrom,
       CASE WHEN customerNumber IN (SELECT customerNumber FROM fresh) THEN DATE '2025-01-31' END AS validTo,
       customerNumber NOT IN (SELECT customerNumber FROM fresh) AS isCurrent FROM o
UNION ALL SELECT fresh.*, DATE '2025-01-31', NULL, true FROM fresh
"""


# Each order's paid and owed parts and the day it was paid in full, oldest orders first.
SETTLED_ORDERS_SQL = f"""
WITH o AS (SELECT orderNumber, customerNumber, orderDate, CAST(sum(totalPrices) AS DECIMAL(20,2)) AS total
           FROM ({FACT_SALES_SQL}) f
           WHERE customerNumber IS NOT NULL AND lower(trim(status)) IS DISTINCT FROM 'cancelled' GROUP BY 1, 2, 3
           HAVING sum(totalPrices) > 0),
d AS (SELECT *, sum(total) OVER (PARTITION BY customerNumber ORDER BY orderDate ASC NULLS LAST, orderNumber) AS due FROM o),
p AS (SELECT customerNumber, paymentDate, coalesce(amount, 0) AS amount FROM (
        SELECT *, row_number() OVER (PARTITION BY customerNumber, checkNumber ORDER BY paymentDate ASC NULLS LAST,
          amount ASC NULLS LAST) AS rn FROM payments) t WHERE rn = 1),
days AS (SELECT DISTINCT customerNumber, paymentDate,
                sum(amount) OVER (PARTITION BY customerNumber ORDER BY paymentDate) AS reached
         FROM p WHERE paymentDate IS NOT NULL),
s AS (SELECT d.*, CAST(greatest(0, least(total, coalesce(a.n, 0) - (due - total))) AS DECIMAL(20,2)) AS paid
      FROM d LEFT JOIN (SELECT customerNumber, sum(amount) AS n FROM p GROUP BY 1) a USING (customerNumber)),
f AS (SELECT s.orderNumber, min(days.paymentDate) AS day
      FROM s JOIN days ON days.customerNumber = s.customerNumber AND days.reached >= s.due GROUP BY 1)
SELECT orderNumber, customerNumber, orderDate, total, paid, CAST(total - paid AS DECIMAL(20,2)) AS owed,
       CASE WHEN total = paid THEN f.day END AS settledOn
FROM s LEFT JOIN f USING (orderNumber)
"""

# Employees cleaned to one row per number.
KEPT_EMPLOYEES_SQL = """
SELECT employeeNumber, lastName, firstName, extension, email, officeCode, reportsTo, jobTitle
FROM (SELECT *, row_number() OVER (PARTITION BY employeeNumber ORDER BY lastName ASC NULLS LAST,
        firstName ASC NULLS LAST, extension ASC NULLS LAST, email ASC NULLS LAST, officeCode ASC NULLS LAST,
        reportsTo ASC NULLS LAST, jobTitle ASC NULLS LAST) AS rn FROM employees WHERE employeeNumber IS NOT NULL) t
WHERE rn = 1
"""

# Every pair of an employee and someone on their way up the chain of command, themselves
# included, with the steps between them; a circle is gone round once.
_CHAINS_SQL = f"""
e AS ({KEPT_EMPLOYEES_SQL}),
up AS (
  SELECT employeeNumber AS low, employeeNumber AS high, 0 AS steps, [employeeNumber] AS way FROM e
  UNION ALL
  SELECT up.low, m.employeeNumber, up.steps + 1, list_append(up.way, m.employeeNumber)
  FROM up JOIN e ON e.employeeNumber = up.high JOIN e m ON m.employeeNumber = e.reportsTo
  WHERE NOT list_contains(up.way, m.employeeNumber))
"""

# Employees with their office and the head of their chain of command.
DIM_EMPLOYEES_SQL = f"""
WITH RECURSIVE {_CHAINS_SQL},
ends AS (SELECT up.low, up.high, up.steps FROM up JOIN e ON e.employeeNumber = up.high
         WHERE e.reportsTo IS NULL OR e.reportsTo NOT IN (SELECT employeeNumber FROM e)),
o AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY officeCode ORDER BY city ASC NULLS LAST, phone ASC NULLS LAST,
        addressLine1 ASC NULLS LAST, addressLine2 ASC NULLS LAST, state ASC NULLS LAST, country ASC NULLS LAST,
        postalCode ASC NULLS LAST, territory ASC NULLS LAST) AS rn FROM offices WHERE officeCode IS NOT NULL) t WHERE rn = 1)
SELECT e.*, o.city, o.country, o.territory, ends.high, ends.steps
FROM e LEFT JOIN o ON e.officeCode = o.officeCode LEFT JOIN ends ON ends.low = e.employeeNumber
"""

# Sales of every employee's own customers and of their whole team.
SALES_BY_TEAM_SQL = f"""
WITH RECURSIVE {_CHAINS_SQL},
c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customerNumber ORDER BY
        customerName ASC NULLS LAST, contactLastName ASC NULLS LAST, contactFirstName ASC NULLS LAST,
        phone ASC NULLS LAST, addressLine1 ASC NULLS LAST, addressLine2 ASC NULLS LAST, city ASC NULLS LAST,
        state ASC NULLS LAST, postalCode ASC NULLS LAST, country ASC NULLS LAST, creditLimit ASC NULLS LAST,
        salesRepEmployeeNumber ASC NULLS LAST) AS rn FROM customers WHERE customerNumber IS NOT NULL) t WHERE rn = 1),
own AS (SELECT e.employeeNumber, coalesce(sum(f.totalPrices), 0) AS n
        FROM e LEFT JOIN c ON c.salesRepEmployeeNumber = e.employeeNumber
        LEFT JOIN ({FACT_SALES_SQL}) f ON f.customerNumber = c.customerNumber GROUP BY 1)
SELECT h.employeeNumber, CAST(h.n AS DECIMAL(20,2)), count(*), CAST(sum(own.n) AS DECIMAL(20,2))
FROM own h JOIN up ON up.high = h.employeeNumber JOIN own ON own.employeeNumber = up.low GROUP BY 1, 2
"""


def _saved(spark: SparkSession, folder: str, name: str, df: DataFrame) -> DataFrame:
    """``df`` committed as processed table ``name`` of a new warehouse over ``folder``."""
    wh = open_warehouse(spark, work_dir(spark, f"build-{name}"), folder)
    wh.write(PROCESSED_ZONE, name, df)
    return wh.read(PROCESSED_ZONE, name)


def _fact(spark: SparkSession, folder: str) -> DataFrame:
    return star.fact_sales(table(spark, folder, "order_lines"), table(spark, folder, "order_headers"))


def build_dim_dates(spark: SparkSession, folder: str) -> DataFrame:
    """The date dimension: every calendar day that the orders' dates span."""
    return _saved(spark, folder, "dim_dates", star.dim_dates(table(spark, folder, "order_headers")))


def build_dim_employees(spark: SparkSession, folder: str) -> DataFrame:
    """The employee dimension: cleaned employees, their office and their chain of command."""
    return _saved(spark, folder, "dim_employees", star.dim_employees(table(spark, folder, "employees"), table(spark, folder, "offices")))


def sales_by_team(spark: SparkSession, folder: str) -> DataFrame:
    """What each employee sold, and what their whole team sold, all levels below included."""
    return star.sales_by_team(table(spark, folder, "employees"), table(spark, folder, "customers"), _fact(spark, folder))


def sales_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, lines, units and sales by order month, product line and country."""
    products = star.dim_products(table(spark, folder, "products"), table(spark, folder, "product_lines"))
    customers = star.dim_customers(table(spark, folder, "customers"))
    sales = _fact(spark, folder).join(products.select("productCode", "productLine"), "productCode", "left")
    # Lines are summed per order first, so counting orders needs no second pass over them, then
    # per customer: so the lines of one large customer never meet in one task.
    group = [F.trunc("orderDate", "month").alias("orderMonth"), "productLine", "customerNumber"]
    orders = sales.groupBy("orderNumber", *group).agg(
        F.count("*").alias("lines"), F.sum("quantityOrdered").alias("units"), F.sum("totalPrices").alias("sales"))
    buyers = orders.groupBy("orderMonth", "productLine", "customerNumber").agg(
        F.count("*").alias("orders"), *(F.sum(c).alias(c) for c in ("lines", "units", "sales")))
    return buyers.join(customers.select("customerNumber", "country"), "customerNumber", "left").groupBy("orderMonth", "productLine", "country").agg(
        F.sum("orders").alias("orders"), F.sum("lines").alias("lines"), F.coalesce(F.sum("units"), F.lit(0)).alias("units"),
        F.coalesce(F.sum("sales"), F.lit(0)).cast(TOTAL).alias("sales"))


def customer_balances(spark: SparkSession, folder: str) -> DataFrame:
    """What each customer has ordered, paid and still owes, and whether that exceeds the
    credit limit.  Cancelled orders do not count."""
    ordered = _fact(spark, folder).where(star.not_cancelled()).groupBy("customerNumber").agg(F.sum("totalPrices").alias("ordered"))
    kept = dedup(table(spark, folder, "payments"), list(PAYMENTS.keys), PAYMENTS.merge_order)
    paid = kept.groupBy("customerNumber").agg(F.sum("amount").alias("paid"))
    customers = star.dim_customers(table(spark, folder, "customers")).select("customerNumber", "customerName", "creditLimit")
    sums = customers.join(ordered, "customerNumber", "left").join(paid, "customerNumber", "left").withColumns(
        {c: F.coalesce(c, F.lit(0)).cast(TOTAL) for c in ("ordered", "paid")})
    balance = (F.col("ordered") - F.col("paid")).cast(TOTAL)
    return sums.withColumns({"balance": balance, "overLimit": balance > F.col("creditLimit")})


def settle_orders(spark: SparkSession, folder: str) -> DataFrame:
    """What each order still owes and when it was paid in full, payments covering a customer's
    oldest orders first."""
    return star.settled_orders(_fact(spark, folder), dedup(table(spark, folder, "payments"), list(PAYMENTS.keys), PAYMENTS.merge_order))


def build_customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """The customer dimension of 2024-12-31 with the changes of the full extract of
    2025-01-31 as new versions."""
    first = star.first_versions(star.dim_customers(table(spark, folder, "customers")), "2024-12-31")
    changes = clean(table(spark, folder, "staged_customers"), CUSTOMERS)
    return _saved(spark, folder, "customer_history", star.next_versions(first, changes, DIM_CUSTOMERS.keys, "2025-01-31"))
