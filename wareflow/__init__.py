"""wareflow: batch warehouse loading on Spark.

Extract source tables in full or past a high-water mark, land them as CSV, upsert
them into a raw zone, check them with declarative quality rules, and clean,
deduplicate and join them into a star schema of customer and product dimensions and
a sales fact table.  Every step is a DataFrame operator that Spark plans and runs.
"""

__version__ = "0.1.0"
