"""A warehouse of zones and tables stored as versioned Parquet folders.

Layout: ``<root>/<zone>/<table>/v<time>[_<tag>]/``.  A write goes to a new version folder
and counts only once Spark's job commit has written ``_SUCCESS`` there; readers take
the newest committed version.  So a write that fails halfway leaves the previous
version current and no partial table is ever visible.  Older versions are kept
(retention belongs to operations, not to a load).  A table may start from an
existing dataset (its *origin*), read in place until the first write.  Large tables can
be stored by month instead (:mod:`wareflow.sources.monthly`).

When the zone exists as a database in Spark's catalog and the table is registered
there, each commit also repoints the catalog table at the new version, so SQL users
reading ``raw_zone.order_headers`` see the same state.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from wareflow.sources import fs
from wareflow.sources.monthly import COMPRESSION, MonthlyTable

log = logging.getLogger(__name__)

SUCCESS = "_SUCCESS"


class Warehouse:
    """Versioned tables under ``root``; ``origins`` maps ``(zone, table)`` to a Parquet
    path that stands for the table until it is first written.

    ``month_partitioned`` maps table names to a date column: once written, such tables are
    stored by month of that column, and a write may replace only some months."""

    def __init__(self, spark: SparkSession, root: str,
                 origins: Mapping[tuple[str, str], str] | None = None,
                 schemas: Mapping[str, T.StructType] | None = None,
                 month_partitioned: Mapping[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.origins = dict(origins or {})
        self.schemas = dict(schemas or {})
        self.month_partitioned = dict(month_partitioned or {})
        self._monthly: dict[tuple[str, str], MonthlyTable] = {}

    def monthly(self, zone: str, table: str) -> MonthlyTable | None:
        """The month storage of ``table``, if it has one."""
        if table not in self.month_partitioned:
            return None
        stored = MonthlyTable(self.spark, self.table_dir(zone, table), self.schemas[table], self.month_partitioned[table])
        return self._monthly.setdefault((zone, table), stored)

    def stored_by_month(self, zone: str, table: str) -> bool:
        """Whether ``table`` has month storage and was written to it."""
        monthly = self.monthly(zone, table)
        return monthly is not None and bool(monthly.updates())

    def table_dir(self, zone: str, table: str) -> str:
        return f"{self.root}/{zone}/{table}"

    def current_path(self, zone: str, table: str) -> str | None:
        """The newest committed version (newest first, stopping at the first commit
        found, so reads stay cheap however many versions are kept), else the origin."""
        if self.stored_by_month(zone, table):
            return self.monthly(zone, table).rows
        base = self.table_dir(zone, table)
        for v in reversed(fs.list_names(self.spark, base)):
            if v.startswith("v") and fs.exists(self.spark, f"{base}/{v}/{SUCCESS}"):
                return f"{base}/{v}"
        return self.origins.get((zone, table))

    def exists(self, zone: str, table: str) -> bool:
        return self.current_path(zone, table) is not None

    def read(self, zone: str, table: str, months=None) -> DataFrame:
        """The table's current state; for a month-partitioned table, optionally only the
        given months."""
        if self.stored_by_month(zone, table):
            return self.monthly(zone, table).read(months)
        schema = self.schemas.get(table)
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        path = self.current_path(zone, table)
        if path is None:
            raise KeyError(f"{zone}.{table} has no committed version")
        return reader.parquet(path)

    def has_tag(self, zone: str, table: str, tag: str) -> bool:
        """Whether a committed write carried ``tag``, however many followed."""
        if self.stored_by_month(zone, table):
            return any(u.endswith(f"_{tag}") for u in self.monthly(zone, table).updates())
        base = self.table_dir(zone, table)
        return any(v.endswith(f"_{tag}") and fs.exists(self.spark, f"{base}/{v}/{SUCCESS}")
                   for v in fs.list_names(self.spark, base))

    def write(self, zone: str, table: str, df: DataFrame, tag: str | None = None, months=None,
              staying: DataFrame | None = None) -> str:
        """Write ``df`` as the table's next version and return its path.

        The new version is computed fully (it may read the current one) before it is
        committed, so a table can be rewritten from itself.  ``tag`` (for example the
        id of the run writing it) becomes part of the version's name, so the commit
        itself records who wrote it.  For a table stored by month, ``months`` names
        the months ``df`` replaces (``df`` must hold every row of them, but for unchanged
        rows given as ``staying``); without it the whole table is replaced."""
        if months is not None and not self.stored_by_month(zone, table):
            raise ValueError(f"{zone}.{table} is not stored by month and cannot be updated in part")
        if table in self.month_partitioned:
            self.monthly(zone, table).replace(df, months, tag, staying)
            return self.monthly(zone, table).rows
        path = f"{self.table_dir(zone, table)}/v{time.time_ns():020d}" + (f"_{tag}" if tag else "")
        df.write.mode("errorifexists").parquet(path, compression=COMPRESSION)
        if not fs.exists(self.spark, f"{path}/{SUCCESS}"):
            raise RuntimeError(f"write of {zone}.{table} did not commit")
        self._repoint_catalog(zone, table, path)
        log.info("committed %s.%s at %s", zone, table, path)
        return path

    def _repoint_catalog(self, zone: str, table: str, path: str) -> None:
        if not self.spark.catalog.databaseExists(zone):
            return
        # The database may belong to another warehouse, whose tables must not move.
        own = fs.qualify(self.spark, f"{self.root}/{zone}").rstrip("/")
        if self.spark.catalog.getDatabase(zone).locationUri.rstrip("/") != own:
            return
        if not self.spark.catalog.tableExists(f"{zone}.{table}"):
            return
        self.spark.sql(f"ALTER TABLE `{zone}`.`{table}` SET LOCATION '{fs.qualify(self.spark, path)}'")
        self.spark.catalog.refreshTable(f"`{zone}`.`{table}`")

    def tables(self, zone: str) -> list[str]:
        """Tables of ``zone`` that have a committed version or an origin."""
        names = set(fs.list_names(self.spark, f"{self.root}/{zone}")) | {t for z, t in self.origins if z == zone}
        return sorted(t for t in names if self.exists(zone, t))

    def register_views(self, zone: str) -> dict[str, DataFrame]:
        """Register the current version of every table of ``zone`` as a temp view under
        its own name, so SQL (quality rules, ad-hoc queries) can refer to it; returns
        the DataFrames by name."""
        frames = {t: self.read(zone, t) for t in self.tables(zone)}
        for name, df in frames.items():
            df.createOrReplaceTempView(name)
        return frames

    def create_table(self, zone: str, table: str, schema: T.StructType) -> bool:
        """Create the zone (a catalog database) and an empty typed table in it, if
        absent.  Returns True when the table was created, False when it existed."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{zone}` LOCATION '{fs.qualify(self.spark, self.root + '/' + zone)}'")
        if self.spark.catalog.tableExists(f"{zone}.{table}"):
            return False
        path = self.current_path(zone, table)
        if path is None:
            path = self.write(zone, table, self.spark.createDataFrame([], schema))
        self.spark.catalog.createTable(f"{zone}.{table}", path=fs.qualify(self.spark, path),
                                       source="parquet", schema=schema)
        return True
