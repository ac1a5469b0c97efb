"""Helpers that several of the training-data operators use."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wareflow.session import work_dir

LIBC = ctypes.CDLL(None)


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The input table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


@contextmanager
def small_batches(spark: SparkSession, most_bytes: int = 4 << 20) -> Iterator[None]:
    """Jobs run inside pass rows to Python in batches of about ``most_bytes``.  Both the
    JVM and the worker hold a batch more than once, which long texts would make costly."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, f"{most_bytes}b")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to a new folder under the cluster's shared folder and read
    back, so later steps neither recompute it nor depend on any executor's disk."""
    path = work_dir(df.sparkSession, label)
    with small_batches(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bounded_rows(df: DataFrame, most: int, what: str) -> list:
    """The rows of a table that must be small, such as one row per language.  Fails
    beyond ``most`` rows instead of growing the Spark driver's memory or cutting rows."""
    with small_batches(df.sparkSession):
        rows = df.limit(most + 1).collect()
    if len(rows) > most:
        raise ValueError(f"more than {most} {what}")
    return rows


def release_memory() -> None:
    """Give memory that a task freed back to the system.  Workers go on to other tasks, and
    allocators would otherwise keep the most that any of them ever needed."""
    pa.default_memory_pool().release_unused()
    if hasattr(LIBC, "malloc_trim"):  # only the GNU library has it
        LIBC.malloc_trim(0)


class WordHashes(dict):
    """Remembers the 64-bit hash of each lower-cased word.  It forgets everything when
    it holds ``most`` words, so its memory is bounded whatever the texts contain."""

    def __init__(self, most: int = 150_000):
        super().__init__()
        self.most = most

    def __missing__(self, word: str) -> int:
        if len(self) >= self.most:
            self.clear()
        self[word] = h = xxhash.xxh3_64_intdigest(word.lower().encode("utf-8", "surrogatepass"))
        return h

    def of(self, text: str | None) -> np.ndarray:
        """Hashes of the white-space separated words of ``text``, in order."""
        words = (text or "").split()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


WORD_HASHES = WordHashes()


def word_grams(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of every run of ``n`` words; empty if there are fewer words."""
    if len(words) < n:
        return np.empty(0, np.uint64)
    out = words[: len(words) - n + 1].copy()
    for i in range(1, n):
        out *= np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
        out += words[i : len(words) - n + 1 + i]
    return mix(out)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """An Arrow list column from flat values and the length of each list."""
    offsets = np.zeros(len(lengths) + 1, np.int32)
    np.cumsum(lengths, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def slices(batch: pa.RecordBatch, column: str, most_bytes: int = 500_000) -> Iterator[pa.RecordBatch]:
    """Cut a batch where its texts pass ``most_bytes``, so what a task derives from one
    slice stays small even if many texts are very long."""
    texts = batch.column(column)
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        base = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, base + most_bytes, side="right")))
        yield batch.slice(start, end - start)
        start = end


def running_offsets(totals: DataFrame, group: list[str], order: str, size: str, name: str) -> DataFrame:
    """Where each part of a group starts, given one row per part: the sum of ``size``
    over the group's earlier parts.  The table has a row per part, never per record."""
    before = Window.partitionBy(*group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return totals.withColumn(name, F.coalesce(F.sum(size).over(before), F.lit(0)))
