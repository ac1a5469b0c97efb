"""Tables stored by calendar month, updated in whole months.

Layout below the table's path::

    months/<date>_month=YYYY-MM/   the rows; those without a date are in Spark's null partition
    staged/<update>/               the new contents of the months that an update replaces
    updates/<update>               the update is staged completely and will be carried out
    done/<update>                  it has been

An update is first computed and written in full, so a write that fails leaves the table as
it was.  Only then does Spark overwrite the partitions it names; all other months keep their
files.  The first rows of a table replace nothing and are written in place; they count once
they are complete.  An update that stops in between is carried out again before the table is next used.
Replaced files are gone: read a table again after updating it.  One writer at a time.
"""

from __future__ import annotations

import json
import threading
import time
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wareflow.sources import fs

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# A month's first rows lie in a file per task that held some, and rows that stay keep apart from
# new ones; every so many updates, files are merged.
UPDATES_PER_MERGE = 8

# Tables are written once for each update and kept, so small files matter more than fast ones.
COMPRESSION = "zstd"


def month_of(date: str):
    """The month (``YYYY-MM``, null for a null date) of column ``date``."""
    return F.date_format(F.col(date), "yyyy-MM")


class MonthlyTable:
    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, date: str):
        self.spark = spark
        self.path = path
        self.rows = f"{path}/months"
        self.columns = schema.fieldNames()
        self.date = date
        self.month = f"{date}_month"
        self.schema = T.StructType([*schema.fields, T.StructField(self.month, T.StringType())])
        self.lock = threading.RLock()

    def updates(self) -> list[str]:
        """Completely staged updates, oldest first."""
        return fs.list_names(self.spark, f"{self.path}/updates")

    def finish(self) -> None:
        """Carry out what an earlier process staged but did not complete."""
        with self.lock:
            done = set(fs.list_names(self.spark, f"{self.path}/done"))
            for update in self.updates():
                if update not in done:
                    self._carry_out(update)

    def read(self, months: Iterable[str | None] | None = None) -> DataFrame:
        """The table's rows, or those of some ``months`` (None: rows without a date)."""
        self.finish()
        rows = self.spark.read.schema(self.schema).parquet(self.rows)
        if months is not None:
            rows = rows.where(F.coalesce(self.month, F.lit("")).isin([m or "" for m in months]))
        return rows.select(*self.columns)

    def replace(self, rows: DataFrame, months: Iterable[str | None] | None = None, tag: str | None = None,
                staying: DataFrame | None = None) -> None:
        """Make ``rows`` the whole contents of ``months`` (of the table, if not given).

        ``rows`` may be computed from this table.  ``tag`` becomes part of the update's name.
        ``staying`` are more rows for these months: unchanged rows of this table, whose files
        hold them by month already, so that they are not shuffled."""
        with self.lock:
            self.finish()
            update = f"{time.time_ns():020d}" + (f"_{tag}" if tag else "")
            staged = f"{self.path}/staged/{update}"
            first = not fs.exists(self.spark, self.rows)
            # A table's first rows are written by the tasks that hold them, so that a large table
            # is not shuffled once more.  Later ones are grouped by month, for about one file a
            # month; adaptive execution splits months that are too large for one task.
            by_month = lambda df: df.select(*self.columns).withColumn(self.month, month_of(self.date))
            if staying is not None and len(self.updates()) % UPDATES_PER_MERGE == 0:
                rows, staying = rows.select(*self.columns).unionByName(staying.select(*self.columns)), None
            contents = by_month(rows) if first else by_month(rows).hint("rebalance", self.month)
            if staying is not None:
                contents = contents.unionByName(by_month(staying))
            (contents.write.mode("errorifexists").partitionBy(self.month)
             .parquet(self.rows if first else staged, compression=COMPRESSION))
            if first:
                fs.touch(self.spark, f"{self.path}/done/{update}")
                fs.touch(self.spark, f"{self.path}/updates/{update}")
                return
            fs.touch(self.spark, f"{staged}/_MONTHS", json.dumps(None if months is None else list(months)))
            fs.touch(self.spark, f"{self.path}/updates/{update}")
            self._carry_out(update)
            fs.delete(self.spark, staged)

    def _partitions(self, folder: str) -> set[str]:
        return {n for n in fs.list_names(self.spark, folder) if n.startswith(f"{self.month}=")}

    def _carry_out(self, update: str) -> None:
        staged = f"{self.path}/staged/{update}"
        months = json.loads(fs.read_text(self.spark, f"{staged}/_MONTHS"))
        emptied = self._partitions(self.rows) - self._partitions(staged)
        if months is not None:
            emptied &= {f"{self.month}={m or NULL_PARTITION}" for m in months}
        (self.spark.read.schema(self.schema).parquet(staged).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(self.month).parquet(self.rows, compression=COMPRESSION))
        # Spark leaves partitions alone for which there are no new rows.
        nothing = self.spark.createDataFrame([], T.StructType(self.schema.fields[:-1]))
        for partition in emptied:
            nothing.write.mode("overwrite").parquet(f"{self.rows}/{partition}")
        fs.touch(self.spark, f"{self.path}/done/{update}")
