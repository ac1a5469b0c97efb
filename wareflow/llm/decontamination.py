"""Finding training documents that hold benchmark items, copied or edited.

Every run of a few words of a benchmark item is a seed.  Passages around seeds are joined
to the items and scored by Smith-Waterman alignment, which tolerates replaced, dropped and
inserted words.  A passage that lacks too many of an item's words to reach the least score
is not aligned with it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wareflow.llm.shared import WORD_HASHES, bounded_rows, slices, stored, word_grams

BITS = 24  # size of the filter that tasks get, whatever the size of the benchmark


def _filter(runs: DataFrame) -> Broadcast:
    """A bitmap of fixed size with a bit for every value of ``run``."""
    low = runs.select(F.col("run").bitwiseAND(F.lit((1 << BITS) - 1)).alias("low"))
    words = low.groupBy(F.shiftright("low", 5).alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(low & 31 as int)))").alias("bits"))
    bitmap = np.zeros(1 << (BITS - 5), np.uint32)
    for word, bits in bounded_rows(words, 1 << (BITS - 5), "words in a bitmap"):
        bitmap[word] = bits
    return runs.sparkSession.sparkContext.broadcast(bitmap)


def _known(bitmap: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """Positions of ``runs`` whose bit is set."""
    low = runs & np.uint64((1 << BITS) - 1)
    return np.flatnonzero((bitmap[low >> np.uint64(5)] >> (low & np.uint64(31)).astype(np.uint32)) & np.uint32(1))


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """Smith-Waterman: the best local score of two word sequences, with 1 for equal words
    and -1 for a replaced, dropped or inserted one, and where it ends in ``passage``."""
    steps = np.arange(len(passage) + 1)
    row, best, end = np.zeros(len(passage) + 1, np.int64), 0, 0
    for word in item:
        new = np.maximum(row - 1, 0)
        new[1:] = np.maximum(new[1:], row[:-1] + np.where(passage == word, 1, -1))
        row = np.maximum.accumulate(new + steps) - steps
        at = int(row.argmax())
        if row[at] > best:
            best, end = int(row[at]), at
    return best, end


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = [WORD_HASHES.of(t) for t in batch["text"].to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch["item_id"], pa.array([w.tobytes() for w in words], pa.binary())], ["item_id", "item_words"])


def _item_runs(run_words: int):
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, words in zip(batch["item_id"], batch["item_words"]):
                found = word_grams(np.frombuffer(words.as_buffer(), np.uint64), run_words).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([item.as_py()] * len(found), pa.int64()), pa.array(found)], ["item_id", "run"])
    return runs


def _passages(bitmap: Broadcast, run_words: int, margin: int):
    """Stretches of documents around seeds, with ``margin`` words on either side; near
    seeds share a stretch."""
    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                out: list[tuple] = []
                for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                    words = WORD_HASHES.of(text)
                    runs = word_grams(words, run_words)
                    hits = _known(bitmap.value, runs)
                    for near in np.split(hits, np.flatnonzero(np.diff(hits) > margin) + 1) if len(hits) else []:
                        first = max(0, int(near[0]) - margin)
                        out.append((doc_id, first, words[first : int(near[-1]) + run_words + margin].tobytes(),
                                    np.unique(runs[near]).view(np.int64).tolist()))
                columns = zip(*out) if out else ([], [], [], [])
                types = (pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                                 ["doc_id", "first", "words", "runs"])
    return passages


def _score(least: float):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, first, item_id, passage, item in zip(*(batch[c] for c in ("doc_id", "first", "item_id", "words", "item_words"))):
                passage, item = (np.frombuffer(x.as_buffer(), np.uint64) for x in (passage, item))
                if np.isin(item, passage).sum() < least * len(item):
                    continue  # no alignment scores more than the words in common
                best, end = align(item, passage)
                if best >= least * len(item):
                    _, back = align(item[::-1], passage[:end][::-1])
                    out.append((doc_id.as_py(), item_id.as_py(), best / len(item),
                                first.as_py() + end - back, first.as_py() + end))
            columns = zip(*out) if out else ([], [], [], [], [])
            types = (pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             ["doc_id", "item_id", "score", "first_word", "end_word"])
    return score


def contaminated(docs: DataFrame, benchmark: DataFrame, run_words: int = 4, least: float = 0.5) -> DataFrame:
    """Documents that hold benchmark items, one row for each document and item.

    Returns ``doc_id``, ``item_id``, ``score`` (alignment score as a share of the item's
    words; 1 is an exact copy), and the words ``first_word`` up to ``end_word`` of the
    document that it aligns with.  Pairs below ``least`` are no copies.  A copy is found if
    it keeps ``run_words`` neighbouring words of the item anywhere.

    Words are compared in lower case, as separated by white space.  Null and empty texts
    match nothing, and neither do items of fewer than ``run_words`` words.  Needs ``doc_id``
    and ``text``, and ``item_id`` and ``text``; ignores other columns.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    items = stored(benchmark.select(F.col("item_id").cast("long"), "text").where("item_id is not null")
                   .mapInArrow(_item_words, "item_id long, item_words binary"), "benchmark-items")
    seeds = stored(items.mapInArrow(_item_runs(run_words), "item_id long, run long").distinct(), "benchmark-seeds")

    longest = items.agg(F.max(F.octet_length("item_words"))).first()[0] or 0
    found = stored(texts.mapInArrow(_passages(_filter(seeds), run_words, longest // 8),
                                    "doc_id long, first long, words binary, runs array<long>"), "seed-passages")
    pairs = found.select("doc_id", "first", F.explode("runs").alias("run")).join(seeds, "run").select(
        "doc_id", "first", "item_id").distinct()
    scored = pairs.join(found.drop("runs"), ["doc_id", "first"]).join(items, "item_id").mapInArrow(
        _score(least), "doc_id long, item_id long, score double, first_word long, end_word long")
    best = scored.groupBy("doc_id", "item_id").agg(F.max(F.struct("score", -F.col("first_word"), "end_word")).alias("best"))
    return best.select("doc_id", "item_id", "best.score", (-F.col("best.col2")).alias("first_word"), "best.end_word")


def without_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``docs`` without those that hold a benchmark item."""
    found = stored(contaminated(docs, benchmark, **options).select("doc_id").distinct(), "contaminated")
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)
