"""Typed access to the input tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wareflow.model import LOAD_MARKS, QUALITY_RULES_SCHEMA, SOURCE_TABLES
from wareflow.sources.tables import read_table

STAGED_SCHEMAS = {
    "staged_orders": SOURCE_TABLES["order_headers"].schema,
    "staged_order_lines": SOURCE_TABLES["order_lines"].schema,
    "staged_customers": SOURCE_TABLES["customers"].schema,
    "staged_payments": SOURCE_TABLES["payments"].schema,
    "staged_products": SOURCE_TABLES["products"].schema,
}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """An input table read with its declared schema."""
    if name in SOURCE_TABLES:
        schema = SOURCE_TABLES[name].schema
    elif name in STAGED_SCHEMAS:
        schema = STAGED_SCHEMAS[name]
    elif name == "load_marks":
        schema = LOAD_MARKS.schema
    elif name == "quality_rules":
        schema = QUALITY_RULES_SCHEMA
    else:
        schema = None
    return read_table(spark, folder, name, schema)
