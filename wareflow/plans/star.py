"""The star schema: customer and product dimensions and the sales fact.

Each builder is one Catalyst plan over raw tables: clean (null keys dropped, one
deterministic row per key), join, project.  The fact reads neither dimension.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wareflow.model import CUSTOMERS, EMPLOYEES, FACT_SALES, OFFICES, ORDER_HEADERS, ORDER_LINES, PRODUCT_LINES, PRODUCTS, RAW_TABLES
from wareflow.operators.clean import clean, clean_with_totals, dedup, drop_null_keys
from wareflow.operators.hierarchy import chain_ends, team_totals
from wareflow.operators.joins import lines_with_orders, products_with_line


def cleaned(table: str, df: DataFrame) -> DataFrame:
    """A raw table as the star schema takes it: null keys dropped, one row per key; order
    lines with their totals."""
    return clean_with_totals(df, ORDER_LINES) if table == ORDER_LINES.name else clean(df, RAW_TABLES[table])


def assemble(name: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """The processed table ``name`` from cleaned raw tables."""
    if name == "dim_customers":
        return tables["customers"]
    if name == "dim_products":
        return products_with_line(tables["products"], tables["product_lines"])
    return lines_with_orders(tables["order_lines"], tables["order_headers"]).select(*FACT_SALES.columns)


def dim_customers(customers: DataFrame) -> DataFrame:
    """One row per customer number: the smallest row by the customer's columns, the
    sales rep column dropped."""
    return clean(customers, CUSTOMERS)


def dim_products(products: DataFrame, product_lines: DataFrame) -> DataFrame:
    """One row per product code with its product line's text description (null when
    the line is unknown; names compare exactly)."""
    return assemble("dim_products", {"products": clean(products, PRODUCTS), "product_lines": clean(product_lines, PRODUCT_LINES)})


def fact_sales(order_lines: DataFrame, order_headers: DataFrame) -> DataFrame:
    """One row per cleaned order line with its cleaned order's attributes and the line
    total; lines whose order is unknown keep null order columns."""
    return assemble("fact_sales", {"order_lines": clean_with_totals(order_lines, ORDER_LINES), "order_headers": clean(order_headers, ORDER_HEADERS)})


def dim_employees(employees: DataFrame, offices: DataFrame) -> DataFrame:
    """One row per employee with their office's place, the head of their chain of command
    (``topManager``, themselves if they report to nobody known) and the steps up to it
    (``level``).  Both are null for a chain that runs into a circle."""
    people = clean(employees, EMPLOYEES)
    places = clean(offices, OFFICES).select("officeCode", F.col("city").alias("officeCity"), F.col("country").alias("officeCountry"), "territory")
    chains = chain_ends(people, "employeeNumber", "reportsTo").select(
        F.col("node").alias("employeeNumber"), F.col("top").alias("topManager"), F.col("steps").cast("int").alias("level"))
    return people.join(places, "officeCode", "left").join(chains, "employeeNumber").select(
        *EMPLOYEES.columns, "officeCity", "officeCountry", "territory", "topManager", "level")


def sales_by_team(employees: DataFrame, customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Sales to each employee's own customers (``ownSales``) and to those of their whole team
    (``teamSales``): everyone below them at any depth and themselves, ``teamSize`` in all.

    A customer's rep is that of the row the customer dimension keeps.  Sales without a
    customer, rep or known employee count for nobody."""
    money = "decimal(20,2)"
    reps = dedup(drop_null_keys(customers, CUSTOMERS.keys), CUSTOMERS.keys, CUSTOMERS.clean_order).select("customerNumber", "salesRepEmployeeNumber")
    own = sales.groupBy("customerNumber").agg(F.sum("totalPrices").alias("total")).join(reps, "customerNumber")
    own = own.groupBy(F.col("salesRepEmployeeNumber").alias("employeeNumber")).agg(F.sum("total").alias("ownSales"))
    people = clean(employees, EMPLOYEES).select("employeeNumber", "reportsTo").join(own, "employeeNumber", "left").select(
        "employeeNumber", "reportsTo", F.coalesce("ownSales", F.lit(0)).cast(money).alias("ownSales"))
    teams = team_totals(people, "employeeNumber", "reportsTo", ["ownSales"]).toDF("employeeNumber", "teamSize", "teamSales")
    return people.join(teams, "employeeNumber").select("employeeNumber", "ownSales", "teamSize", "teamSales")


def not_cancelled():
    return ~F.coalesce(F.lower(F.trim("status")) == "cancelled", F.lit(False))


def settled_orders(sales: DataFrame, payments: DataFrame) -> DataFrame:
    """What is paid of each order and when it was paid in full, if a customer's payments (one
    row each) cover their orders from the oldest on, each in full before the next.

    Sums run over a customer's orders within a month, then over months, and payments are
    summed by day, so the orders of one large customer spread over many tasks."""
    money = "decimal(20,2)"
    orders = (sales.where(not_cancelled() & F.col("customerNumber").isNotNull()).groupBy("orderNumber", "customerNumber", "orderDate")
              .agg(F.sum("totalPrices").cast(money).alias("total")).where("total > 0")
              .withColumn("month", F.coalesce(F.trunc("orderDate", "month"), F.lit("9999-12-01").cast("date"))))
    in_month = Window.partitionBy("customerNumber", "month").orderBy("orderDate", "orderNumber").rowsBetween(Window.unboundedPreceding, 0)
    by_month = Window.partitionBy("customerNumber").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = orders.groupBy("customerNumber", "month").agg(F.sum("total").alias("in_month")).select(
        "customerNumber", "month", "in_month", F.coalesce(F.sum("in_month").over(by_month), F.lit(0)).alias("earlier"))

    by_day = Window.partitionBy("customerNumber").orderBy("paymentDate")
    days = payments.groupBy("customerNumber", "paymentDate").agg(F.sum(F.coalesce("amount", F.lit(0))).alias("amount"))
    paid = days.groupBy("customerNumber").agg(F.sum("amount").cast(money).alias("all_paid"))
    # A day settles what is due above the greatest sum paid before it, up to the sum paid by then.
    sums = days.where("paymentDate is not null").withColumn("upto", F.sum("amount").over(by_day.rowsBetween(Window.unboundedPreceding, 0)).cast(money))
    sums = sums.withColumn("above", F.coalesce(F.max("upto").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).where("upto > above")
    # Each month of orders meets only the days that settle some of it.
    settling = months.join(sums, "customerNumber").where("upto > earlier and above < earlier + in_month").select(
        "customerNumber", "month", "above", "upto", "paymentDate")

    due = orders.withColumn("due", F.sum("total").over(in_month)).join(months.join(paid, "customerNumber", "left"), ["customerNumber", "month"]).withColumn(
        "due", (F.col("due") + F.col("earlier")).cast(money))
    o, d = due.alias("o"), settling.alias("d")
    dated = o.join(d, (F.col("o.customerNumber") == F.col("d.customerNumber")) & (F.col("o.month") == F.col("d.month"))
                   & (F.col("due") > F.col("above")) & (F.col("due") <= F.col("upto")), "left").select("o.*", "d.paymentDate")
    covered = F.coalesce("all_paid", F.lit(0)) - (F.col("due") - F.col("total"))
    return (dated.withColumn("paid", F.greatest(F.lit(0), F.least("total", covered)).cast(money))
            .withColumn("owed", (F.col("total") - F.col("paid")).cast(money))
            .withColumn("settledOn", F.when(F.col("owed") == 0, F.col("paymentDate")))
            .select("orderNumber", "customerNumber", "orderDate", "total", "paid", "owed", "settledOn"))


def dim_dates(order_headers: DataFrame) -> DataFrame:
    """One row per calendar day from the first to the last date of any order."""
    dates = order_headers.select(F.explode(F.array("orderDate", "requiredDate", "shippedDate")).alias("day"))
    span = dates.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null")
    days = span.select(F.explode(F.sequence("first", "last")).alias("calendarDate"))
    day = F.col("calendarDate")
    # The Thursday of a week is in the year that the week belongs to.
    thursday = F.date_add(day, 3 - F.weekday(day))
    return days.select(
        "calendarDate", F.year(day).alias("year"), F.quarter(day).alias("quarter"), F.month(day).alias("month"),
        F.dayofmonth(day).alias("dayOfMonth"), (F.weekday(day) + 1).alias("dayOfWeek"), F.weekofyear(day).alias("isoWeek"),
        F.year(thursday).alias("isoYear"))


def first_versions(dimension: DataFrame, day: str) -> DataFrame:
    """The history of a dimension that begins on ``day``: one open version per row."""
    return dimension.withColumns({"validFrom": F.lit(day).cast("date"), "validTo": F.lit(None).cast("date"), "isCurrent": F.lit(True)})


def next_versions(history: DataFrame, state: DataFrame, keys: Sequence[str], day: str) -> DataFrame:
    """``history`` after the dimension was seen as ``state`` on ``day``.

    A row whose values differ closes its open version and opens another; equal rows, and
    rows that ``state`` lacks, keep theirs.  Applying a state again changes nothing."""
    keys = list(keys)
    now = state.select(*keys, F.struct(*state.columns).alias("now"))
    current = history.where("isCurrent").select(*keys, F.struct(*state.columns).alias("was"))
    fresh = now.join(current, keys, "left").where(~F.col("now").eqNullSafe(F.col("was"))).select(*keys, "now")
    changed = F.col("now").isNotNull() & F.col("isCurrent")
    closed = history.join(fresh, keys, "left").withColumns({
        "validTo": F.when(changed, F.lit(day).cast("date")).otherwise(F.col("validTo")),
        "isCurrent": F.col("isCurrent") & ~changed})
    return closed.select(*history.columns).unionByName(first_versions(fresh.select("now.*"), day))
