"""Documents as token ids in Parquet files made for selective reading.

Files hold a list column of ids with dictionary encoding and delta-encoded metadata,
in row groups and pages of controlled size, sorted by document id.  Parquet's page
indexes then let a reader fetch the tokens of a range of documents, or only the
metadata, without touching the rest.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wareflow.llm.shared import list_array, release_memory, running_offsets, slices, small_batches
from wareflow.llm.text_encoder import encoder

ENCODED = "doc_id long, queue string, part int, start_in_part long, n_tokens long, tokens "


def encoded(docs: DataFrame, tokenizer_file: str, end_id: int, queue: str | None = None, lists: bool = True) -> DataFrame:
    """Token ids of each document, followed by ``end_id``, as lists or else, for less work,
    as binary little-endian unsigned 32-bit integers.

    Rows keep the order of their partition; ``start_in_part`` counts the ids that the
    partition held before, in the same ``queue`` if a column is named.  Null texts count
    as empty.  Needs columns ``doc_id`` and ``text``; ignores all others.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        content = docs.sparkSession.sparkContext.broadcast(f.read())
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, part, done = encoder(content.value), TaskContext.get().partitionId(), defaultdict(int)
        for whole in batches:
            for batch in slices(whole, "text"):
                found = [ids.encode(text) + end for text in batch["text"].to_pylist()]
                lengths = np.array([len(x) // 4 for x in found], np.int64)
                starts = np.empty(len(found), np.int64)
                for i, (name, n) in enumerate(zip(batch["queue"].to_pylist(), lengths.tolist())):
                    starts[i] = done[name]
                    done[name] += n
                tokens = list_array(np.frombuffer(b"".join(found), "<i4"), lengths) if lists else pa.array(found, pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], batch["queue"], pa.array(np.full(len(found), part, np.int32)),
                     pa.array(starts), pa.array(lengths), tokens],
                    ["doc_id", "queue", "part", "start_in_part", "n_tokens", "tokens"])
        ids.clear()
        release_memory()

    named = F.col(queue).cast("string") if queue else F.lit(None).cast("string")
    return docs.select(F.col("doc_id").cast("long"), named.alias("queue"), "text").mapInArrow(
        encode, ENCODED + ("array<int>" if lists else "binary"))


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int,
                      row_group_bytes: int = 32 << 20, page_bytes: int = 256 << 10, page_rows: int = 1000) -> None:
    """Write all documents to ``path`` in ascending ``doc_id`` order (null first).

    Rows with the same id all stay, in any order.  An empty table gives empty files.
    """
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    with small_batches(docs.sparkSession):
        (encoded(ordered, tokenizer_file, end_id).drop("queue").write
         .option("parquet.writer.version", "PARQUET_2_0")
         .option("parquet.enable.dictionary", "true")
         .option("parquet.enable.dictionary#doc_id", "false")
         .option("parquet.enable.dictionary#start_in_part", "false")
         .option("parquet.block.size", row_group_bytes)
         .option("parquet.page.size", page_bytes)
         .option("parquet.page.row.count.limit", page_rows)
         .parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents written to ``path``: ``doc_id``, ``start`` (ids of all documents
    before it), ``n_tokens`` and ``tokens``.  Filters on ``doc_id`` skip row groups and
    pages; columns that are not selected are not read."""
    rows = spark.read.parquet(path)
    totals = rows.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    before = running_offsets(totals, [], "part", "total", "before").select("part", "before")
    # One row per file, which the driver lists anyway: small enough to broadcast.
    return rows.join(F.broadcast(before), "part").select(
        "doc_id", (F.col("before") + F.col("start_in_part")).alias("start"), "n_tokens", "tokens")


def with_checksums(df: DataFrame, column: str = "tokens", name: str = "ids_crc32") -> DataFrame:
    """Replace a list of ids by the unsigned CRC-32 of the ids as little-endian unsigned
    32-bit integers.  A null list counts as empty."""
    others = [c for c in df.columns if c != column]
    schema = ", ".join(f"`{c}` {df.schema[c].dataType.simpleString()}" for c in others) + f", {name} long"

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch[column]
            ends = np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)) * 4
            data, start, found = memoryview(np.asarray(lists.flatten(), "<u4").tobytes()), 0, []
            for end in ends.tolist():
                found.append(zlib.crc32(data[start:end]))
                start = end
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in others), pa.array(found, pa.int64())], [*others, name])

    return df.select(*others, column).mapInArrow(sums, schema)
