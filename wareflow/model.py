"""The sales warehouse model as data: table specs, zones and control defaults.

Every operator in the package is generic (``DataFrame -> DataFrame``); what makes it
the sales warehouse is the table specs below.  A spec names a table's columns and
types, its key, the column order that picks a deterministic survivor among rows that
share a key, the columns a raw-zone upsert updates and those it only inserts.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)

RAW_ZONE = "raw_zone"
PROCESSED_ZONE = "processed_zone"
CONTROL_ZONE = "control"


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


@dataclass(frozen=True)
class TableSpec:
    """Shape and keys of one warehouse table.

    ``merge_order`` ranks duplicate source rows before a raw upsert (the smallest row
    per key wins); ``clean_order`` ranks duplicates when a table is cleaned for the
    processed zone.  ``update_columns`` are overwritten on a keyed match; every other
    non-key column is insert-only.
    """

    name: str
    schema: T.StructType
    keys: tuple[str, ...]
    merge_order: tuple[str, ...] = ()
    clean_order: tuple[str, ...] = ()
    update_columns: tuple[str, ...] = ()
    clean_columns: tuple[str, ...] = ()
    cursor: str | None = None
    text_limits: dict[str, int] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def non_key_columns(self) -> list[str]:
        return [c for c in self.columns if c not in self.keys]

    @property
    def insert_only_columns(self) -> list[str]:
        return [c for c in self.non_key_columns if c not in self.update_columns]


ORDER_HEADERS = TableSpec(
    name="order_headers",
    schema=_schema(
        ("orderNumber", T.LongType()),
        ("orderDate", T.DateType()),
        ("requiredDate", T.DateType()),
        ("shippedDate", T.DateType()),
        ("status", T.StringType()),
        ("comments", T.StringType()),
        ("customerNumber", T.LongType()),
    ),
    keys=("orderNumber",),
    merge_order=("orderDate", "requiredDate", "shippedDate", "status", "comments", "customerNumber"),
    clean_order=("orderDate", "requiredDate", "shippedDate", "status", "comments", "customerNumber"),
    update_columns=("requiredDate", "shippedDate", "status", "comments"),
    clean_columns=("orderNumber", "orderDate", "requiredDate", "shippedDate", "status", "comments",
                   "customerNumber"),
    cursor="orderDate",
    text_limits={"status": 15},
)

ORDER_LINES = TableSpec(
    name="order_lines",
    schema=_schema(
        ("orderNumber", T.LongType()),
        ("productCode", T.StringType()),
        ("quantityOrdered", T.IntegerType()),
        ("priceEach", MONEY),
        ("orderLineNumber", T.IntegerType()),
        ("orderDate", T.DateType()),
    ),
    keys=("orderNumber", "productCode"),
    merge_order=("quantityOrdered", "priceEach", "orderLineNumber", "orderDate"),
    clean_order=("orderLineNumber", "quantityOrdered", "priceEach"),
    update_columns=("quantityOrdered", "priceEach", "orderLineNumber"),
    clean_columns=("orderNumber", "productCode", "orderLineNumber", "quantityOrdered", "priceEach"),
    cursor="orderDate",
    text_limits={"productCode": 15},
)

CUSTOMERS = TableSpec(
    name="customers",
    schema=_schema(
        ("customerNumber", T.LongType()),
        ("customerName", T.StringType()),
        ("contactLastName", T.StringType()),
        ("contactFirstName", T.StringType()),
        ("phone", T.StringType()),
        ("addressLine1", T.StringType()),
        ("addressLine2", T.StringType()),
        ("city", T.StringType()),
        ("state", T.StringType()),
        ("postalCode", T.StringType()),
        ("country", T.StringType()),
        ("salesRepEmployeeNumber", T.LongType()),
        ("creditLimit", MONEY),
    ),
    keys=("customerNumber",),
    merge_order=("customerName", "contactLastName", "contactFirstName", "phone", "addressLine1",
                 "addressLine2", "city", "state", "postalCode", "country", "salesRepEmployeeNumber",
                 "creditLimit"),
    clean_order=("customerName", "contactLastName", "contactFirstName", "phone", "addressLine1",
                 "addressLine2", "city", "state", "postalCode", "country", "creditLimit"),
    update_columns=("customerName", "contactLastName", "contactFirstName", "phone", "addressLine1",
                    "addressLine2", "city", "state", "postalCode", "country", "creditLimit"),
    clean_columns=("customerNumber", "customerName", "contactLastName", "contactFirstName", "phone",
                   "addressLine1", "addressLine2", "city", "state", "postalCode", "country",
                   "creditLimit"),
    # Declared source lengths (characters) of the text columns.
    text_limits={"customerName": 50, "contactLastName": 50, "contactFirstName": 50, "phone": 50,
                 "addressLine1": 50, "addressLine2": 50, "city": 50, "state": 50, "postalCode": 15,
                 "country": 50},
)

PRODUCTS = TableSpec(
    name="products",
    schema=_schema(
        ("productCode", T.StringType()),
        ("productName", T.StringType()),
        ("productLine", T.StringType()),
        ("productScale", T.StringType()),
        ("productVendor", T.StringType()),
        ("productDescription", T.StringType()),
        ("quantityInStock", T.IntegerType()),
        ("buyPrice", MONEY),
        ("MSRP", MONEY),
    ),
    keys=("productCode",),
    merge_order=("productName", "productLine", "productScale", "productVendor", "productDescription",
                 "quantityInStock", "buyPrice", "MSRP"),
    clean_order=("productName", "productLine", "productScale", "productVendor", "productDescription",
                 "quantityInStock", "buyPrice", "MSRP"),
    update_columns=("productName", "productLine", "productScale", "productVendor", "productDescription",
                    "quantityInStock", "buyPrice", "MSRP"),
    clean_columns=("productCode", "productName", "productLine", "productScale", "productVendor",
                   "productDescription", "quantityInStock", "buyPrice", "MSRP"),
    # Declared source lengths (characters) of the text columns.
    text_limits={"productCode": 15, "productName": 70, "productLine": 50, "productScale": 10,
                 "productVendor": 50},
)

PRODUCT_LINES = TableSpec(
    name="product_lines",
    schema=_schema(
        ("productLine", T.StringType()),
        ("textDescription", T.StringType()),
        ("htmlDescription", T.StringType()),
        ("image", T.BinaryType()),
    ),
    keys=("productLine",),
    merge_order=("textDescription", "htmlDescription", "image"),
    clean_order=("textDescription",),
    update_columns=("textDescription", "htmlDescription", "image"),
    clean_columns=("productLine", "textDescription"),
    text_limits={"productLine": 50},
)

PAYMENTS = TableSpec(
    name="payments",
    schema=_schema(
        ("customerNumber", T.LongType()),
        ("checkNumber", T.StringType()),
        ("paymentDate", T.DateType()),
        ("amount", MONEY),
    ),
    keys=("customerNumber", "checkNumber"),
    merge_order=("paymentDate", "amount"),
    clean_order=("paymentDate", "amount"),
    update_columns=("paymentDate", "amount"),
    cursor="paymentDate",
    text_limits={"checkNumber": 50},
)

_OFFICE_TEXTS = ("city", "phone", "addressLine1", "addressLine2", "state", "country", "postalCode", "territory")

OFFICES = TableSpec(
    name="offices",
    schema=_schema(("officeCode", T.StringType()), *((c, T.StringType()) for c in _OFFICE_TEXTS)),
    keys=("officeCode",),
    merge_order=_OFFICE_TEXTS,
    clean_order=_OFFICE_TEXTS,
    update_columns=_OFFICE_TEXTS,
    clean_columns=("officeCode", *_OFFICE_TEXTS),
)

EMPLOYEES = TableSpec(
    name="employees",
    schema=_schema(
        ("employeeNumber", T.LongType()),
        ("lastName", T.StringType()),
        ("firstName", T.StringType()),
        ("extension", T.StringType()),
        ("email", T.StringType()),
        ("officeCode", T.StringType()),
        ("reportsTo", T.LongType()),
        ("jobTitle", T.StringType()),
    ),
    keys=("employeeNumber",),
    merge_order=("lastName", "firstName", "extension", "email", "officeCode", "reportsTo", "jobTitle"),
    clean_order=("lastName", "firstName", "extension", "email", "officeCode", "reportsTo", "jobTitle"),
    update_columns=("lastName", "firstName", "extension", "email", "officeCode", "reportsTo", "jobTitle"),
    clean_columns=("employeeNumber", "lastName", "firstName", "extension", "email", "officeCode", "reportsTo", "jobTitle"),
)

DIM_CUSTOMERS = TableSpec(
    name="dim_customers",
    schema=T.StructType([f for f in CUSTOMERS.schema.fields if f.name != "salesRepEmployeeNumber"]),
    keys=("customerNumber",),
    update_columns=CUSTOMERS.update_columns,
)

DIM_PRODUCTS = TableSpec(
    name="dim_products",
    schema=T.StructType(list(PRODUCTS.schema.fields)
                        + [T.StructField("textDescriptionProductLine", T.StringType(), True)]),
    keys=("productCode",),
    update_columns=PRODUCTS.update_columns + ("textDescriptionProductLine",),
)

FACT_SALES = TableSpec(
    name="fact_sales",
    schema=_schema(
        ("orderNumber", T.LongType()),
        ("orderLineNumber", T.IntegerType()),
        ("customerNumber", T.LongType()),
        ("productCode", T.StringType()),
        ("orderDate", T.DateType()),
        ("requiredDate", T.DateType()),
        ("shippedDate", T.DateType()),
        ("status", T.StringType()),
        ("comments", T.StringType()),
        ("quantityOrdered", T.IntegerType()),
        ("priceEach", MONEY),
        ("totalPrices", MONEY),
    ),
    keys=("orderNumber", "productCode"),
    update_columns=("orderLineNumber", "customerNumber", "orderDate", "requiredDate", "shippedDate",
                    "status", "comments", "quantityOrdered", "priceEach", "totalPrices"),
)

LOAD_MARKS = TableSpec(
    name="load_marks",
    schema=_schema(
        ("table_name", T.StringType()),
        ("load_column", T.StringType()),
        ("last_extracted_value", T.StringType()),
    ),
    keys=("table_name",),
    update_columns=("load_column", "last_extracted_value"),
)

QUALITY_RULES_SCHEMA = _schema(
    ("rule_id", T.LongType()),
    ("table_name", T.StringType()),
    ("stage", T.StringType()),
    ("position", T.IntegerType()),
    ("rule", T.StringType()),
    ("sql", T.StringType()),
)

RAW_TABLES: dict[str, TableSpec] = {
    s.name: s for s in (ORDER_HEADERS, ORDER_LINES, CUSTOMERS, PRODUCTS, PRODUCT_LINES)
}
PROCESSED_TABLES: dict[str, TableSpec] = {s.name: s for s in (DIM_CUSTOMERS, DIM_PRODUCTS, FACT_SALES)}
SOURCE_TABLES: dict[str, TableSpec] = {**RAW_TABLES, **{s.name: s for s in (PAYMENTS, OFFICES, EMPLOYEES)}}

# Staged batch table for each raw table a refresh loads (product lines are not reloaded).
STAGED_BATCHES = {
    "order_headers": "staged_orders",
    "order_lines": "staged_order_lines",
    "customers": "staged_customers",
    "products": "staged_products",
}

# Default load-mark rows: (table_name, cursor column or None for a full load).
DEFAULT_LOAD_MARKS = [
    ("order_headers", "orderDate"),
    ("order_lines", "orderDate"),
    ("payments", "paymentDate"),
    ("customers", None),
    ("products", None),
    ("product_lines", None),
]

# Incremental child tables: child -> (parent table, join key, parent cursor column).
INCREMENTAL_PARENTS = {"order_lines": ("order_headers", "orderNumber", "orderDate")}

# Declared relations between source tables (child table, child column, parent table,
# parent column).  None is enforced; each may have misses.
RELATIONS = [
    ("order_headers", "customerNumber", "customers", "customerNumber"),
    ("staged_orders", "customerNumber", "customers", "customerNumber"),
    ("payments", "customerNumber", "customers", "customerNumber"),
    ("order_lines", "orderNumber", "order_headers", "orderNumber"),
    ("order_lines", "productCode", "products", "productCode"),
    ("products", "productLine", "product_lines", "productLine"),
]
