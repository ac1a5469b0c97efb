"""Removes passages that earlier documents hold too.

A passage counts from a window of some number of words.  Hashing every such window of a
corpus and bringing all of them together would move more than the corpus itself, so windows
grow by levels.  Windows of half the size come first, and of those that lie in one full
window only the one with the least hash: equal full windows choose the same one.  Only where
it occurs in several documents is it extended to twice its length and looked up again.

Nothing is ever sent to all documents that share a window, of which there may be very many.
Instead, windows that a single document holds, and the first document of every other one,
are reported to that document alone; what was not reported is shared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wareflow.llm.shared import list_array, mix, slices, stored
from wareflow.llm.word_windows import least_of, split_texts, widen, word_hashes
from wareflow.operators.joins import split_by_keys


def _windows(texts: pa.Array, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All windows of the texts: the text and word number of each start, the least hash of
    a half window in it, and its own hash."""
    words, lengths = split_texts(texts)
    half, ends = -(-window // 2), np.cumsum(lengths)
    halves = widen(mix(word_hashes(words)), 1, half)
    least, whole = least_of(halves, window - half + 1), widen(halves, half, window)
    owner = np.repeat(np.arange(len(lengths)), lengths)
    number = np.arange(len(words)) - np.repeat(ends - lengths, lengths)
    inside = np.flatnonzero(number + window <= lengths[owner])
    return owner[inside], number[inside], least[inside], whole[inside]


def _halves(window: int):
    def halves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text")):
            owner, _, least, _ = _windows(batch["text"], window)
            new = np.flatnonzero(np.r_[True, (least[1:] != least[:-1]) | (owner[1:] != owner[:-1])]) if len(owner) else owner
            words = [text.split() if text else [] for text in batch["text"].cast(pa.binary()).to_pylist()]
            keys = [xxhash.xxh3_128_digest(b" ".join(w)) if len(w) >= window else None for w in words]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(keys, pa.binary()), pa.array([len(w) for w in words], pa.int64()),
                 list_array(least[new].view(np.int64), np.bincount(owner[new], minlength=len(batch)))],
                ["doc_id", "text_key", "n_words", "halves"])
    return halves


def _shared_windows(window: int):
    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text")):
            owner, number, least, whole = _windows(batch["text"], window)
            # A half window of one document alone is in no other one of this batch either.
            found = np.flatnonzero(~np.isin(least, batch["reported"].flatten().to_numpy().view(np.uint64)))
            sizes = np.bincount(owner[found], minlength=len(batch))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], list_array(number[found].astype(np.int32), sizes), list_array(whole[found].view(np.int64), sizes)],
                ["doc_id", "starts", "windows"]).filter(pa.array(sizes > 0))
    return shared


def _later_windows(window: int):
    def later(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for starts, windows, first in zip(batch["starts"], batch["windows"], batch["reported"]):
                first = first.values.to_numpy() if first.is_valid else np.empty(0, np.int64)
                cut = starts.values.to_numpy()[~np.isin(windows.values.to_numpy(), first)].astype(np.int64)
                begins = np.r_[True, cut[1:] > cut[:-1] + window] if len(cut) else np.empty(0, bool)
                ends = np.r_[begins[1:], True] if len(cut) else begins
                out.append(np.stack([cut[begins], cut[ends] + window], axis=1).ravel())
            flat, sizes = np.concatenate([*out, np.empty(0, np.int64)]), np.array([len(x) for x in out], np.int64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], list_array(flat.astype(np.int32), sizes)], ["doc_id", "cuts"])
    return later


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in slices(whole, "text")):
        texts, sizes, removed = [], [], []
        for text, cuts in zip(batch["text"].cast(pa.binary()).to_pylist(), batch["cuts"].to_pylist()):
            words, kept, at = text.split() if text else [], [], 0
            for start, end in zip((cuts or [])[::2], (cuts or [])[1::2]):
                kept += words[at:start]
                at = end
            kept += words[at:]
            texts.append(b" ".join(kept))
            sizes.append(len(words))
            removed.append(len(words) - len(kept))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())],
            ["doc_id", "n_words", "n_removed", "kept"])


def _reports(values: DataFrame, which: Callable) -> DataFrame:
    """Tells documents about values (``doc_id``, ``value``): ``which`` picks rows by the
    ``first`` and ``last`` document that holds a value, and the first one gets them."""
    held = values.groupBy("value").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    return held.where(which(F.col("first"), F.col("last"))).groupBy(F.col("first").alias("doc_id")).agg(
        F.collect_list("value").alias("reported"))


def without_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Each text without the passages that a document of smaller ``doc_id`` holds too.

    A word goes if any ``window`` consecutive words around it also stand, unchanged, in a
    document of smaller ``doc_id``; all texts are compared as they were given.  Returns
    ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the remaining words joined by
    single spaces.  Words are what stands between spaces, tabs and line breaks.

    A null or empty text has no words and an empty ``kept``; texts of fewer than ``window``
    words stay whole.  Repetitions within one document stay.  An empty table gives an empty
    result.  Needs unique ``doc_id``; other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    found = stored(texts.mapInArrow(_halves(window), "doc_id long, text_key binary, n_words long, halves array<long>"), "repeated-passages")
    keyed = found.where("text_key is not null")
    # A whole copy of an earlier text holds nothing new for others, however many there are.
    originals = stored(keyed.groupBy("text_key").agg(F.min("doc_id").alias("doc_id")).select("doc_id"), "repeated-passages")
    halves = keyed.join(originals, "doc_id", "left_semi").select("doc_id", F.array_distinct("halves").alias("halves"))
    alone = _reports(halves.select("doc_id", F.explode("halves").alias("value")), lambda first, last: first == last)
    reported = F.coalesce("reported", F.array().cast("array<long>"))
    open_ = stored(halves.join(alone, "doc_id", "left").where(F.size("halves") > F.size(reported)).select("doc_id", reported.alias("reported")),
                   "repeated-passages")
    # Most texts go no further, and are not shuffled.
    candidates = split_by_keys(texts, open_, ["doc_id"])[0].join(open_, "doc_id")
    shared = stored(candidates.mapInArrow(_shared_windows(window), "doc_id long, starts array<int>, windows array<long>"), "repeated-passages")
    first = _reports(shared.select("doc_id", F.explode("windows").alias("value")), lambda first, last: F.lit(True))
    later = shared.join(first, "doc_id", "left").mapInArrow(_later_windows(window), "doc_id long, cuts array<int>").where(F.size("cuts") > 0)
    copies = keyed.join(originals, "doc_id", "left_anti").select("doc_id", F.array(F.lit(0), F.col("n_words").cast("int")).alias("cuts"))
    cuts = stored(later.union(copies), "repeated-passages")
    some, whole = split_by_keys(texts, cuts, ["doc_id"])
    known = some.join(cuts, "doc_id", "left").unionByName(whole.withColumn("cuts", F.lit(None).cast("array<int>")))
    return known.mapInArrow(_cut, "doc_id long, n_words long, n_removed long, kept string")
