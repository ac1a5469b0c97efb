"""Runs of words that repeat with a fixed period, and texts without the repetitions.

Two places of a text that continue alike for ``l`` words, at a distance ``d`` of at most
``l``, start a stretch of period ``d``.  To find all such stretches without comparing all
places, suffixes are joined to classes by decreasing length of their common beginnings, as
Kruskal's algorithm joins trees by increasing weight.  Each class keeps its places in
order, and only places that become neighbours when two classes merge can start a run: a
place between them would mean a shorter period, found before.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wareflow.llm.shared import slices
from wareflow.llm.word_windows import split_texts, word_hashes

FOUND = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def common_beginnings(symbols: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbours in the order of suffixes that share ``least`` symbols or more, as places
    of the first, places of the second, and how many they share.

    Ranks of beginnings of 1, 2, 4 and more symbols are refined until all suffixes differ.
    The last symbol must be unique."""
    size = len(symbols)
    _, rank, counts = np.unique(symbols, return_inverse=True, return_counts=True)
    rank = (np.cumsum(counts) - counts)[rank]
    open_, levels, reach = np.flatnonzero(np.bincount(rank, minlength=size)[rank] > 1), [rank], 1
    start = open_
    while len(open_):
        # A beginning that is shared ends before the last symbol, so the next part exists.
        key = rank[open_] * size + rank[open_ + reach]
        order = np.argsort(key)
        open_, key = open_[order], key[order]
        old, place = rank[open_], np.arange(len(open_))
        group = np.maximum.accumulate(np.where(np.r_[True, old[1:] != old[:-1]], place, 0))
        same = np.maximum.accumulate(np.where(np.r_[True, key[1:] != key[:-1]], place, 0))
        rank = rank.copy()
        rank[open_] = old + same - group
        sizes = np.bincount(same, minlength=len(open_))[same]
        open_, reach = open_[sizes > 1], reach * 2
        levels.append(rank)
        if reach <= least:
            start = open_
    places = start[np.argsort(rank[start])]
    a, b = places[:-1], places[1:]
    shared = np.zeros(len(a), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        shared[levels[level][a + shared] == levels[level][b + shared]] += 1 << level
    far = shared >= least
    return a[far], b[far], shared[far]


def find_runs(symbols: np.ndarray, least_length: int, least_exponent: int) -> np.ndarray:
    """All maximal runs as rows of start, length and smallest period, by start and period.

    A run has ``least_length`` symbols and ``least_exponent`` (2 or more) periods at least."""
    periods = np.arange(1, least_length + 1)
    least = int(np.maximum(least_length - periods, (least_exponent - 1) * periods).min())
    a, b, shared = common_beginnings(symbols, least)
    classes, found = {place: [place] for place in np.union1d(a, b).tolist()}, []
    order = np.argsort(-shared, kind="stable")
    for one, other, length in zip(a[order].tolist(), b[order].tolist(), shared[order].tolist()):
        large, small = classes[one], classes[other]
        if len(large) < len(small):
            large, small = small, large
        before = -1
        for i, place in enumerate(small):
            after = small[i + 1] if i + 1 < len(small) else len(symbols)
            at = bisect(large, place)
            if at and large[at - 1] != before and place - large[at - 1] <= length:
                found.append((large[at - 1], length, place - large[at - 1]))
            if at < len(large) and large[at] < after and large[at] - place <= length:
                found.append((place, length, large[at] - place))
            large.insert(at, place)
            classes[place], before = large, place
    runs = np.array(found, np.int64).reshape(-1, 3)
    start, period = runs[:, 0], runs[:, 2]
    runs[:, 1] += period
    whole = (start == 0) | (symbols[start - 1] != symbols[start + period - 1])
    runs = runs[whole & (runs[:, 1] >= np.maximum(least_length, least_exponent * period))]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def periodic_runs(docs: DataFrame, least_length: int = 6, least_exponent: int = 4) -> DataFrame:
    """Every run of repeated words in each text, and the text with each repeated once.

    A run is a stretch of consecutive words in which words one period apart are equal, with
    the smallest such period, that no neighbouring word extends.  It counts from
    ``least_length`` words and ``least_exponent`` periods.  Returns ``doc_id``, ``n_words``,
    ``runs`` (word number of the start, length, period; by start, then period) and
    ``collapsed``: the words joined by single spaces, without those that any run holds after
    its first period.

    A null or empty text has no words, no runs and an empty ``collapsed``.  Repeated rows
    give repeated results, an empty table none.  Columns but ``doc_id`` and ``text`` are
    ignored.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text")):
            words, lengths = split_texts(batch["text"])
            texts, ends = len(lengths), np.cumsum(lengths)
            # Equal words count as equal within one text only, and a border of its own ends each.
            owner = np.repeat(np.arange(texts), lengths)
            kinds = np.unique(word_hashes(words), return_inverse=True)[1]
            symbols = np.full(len(words) + texts, -1, np.int64)
            at = np.arange(len(words)) + owner
            symbols[at] = owner * (len(words) + 1) + kinds
            borders = ends + np.arange(texts)
            symbols[borders] = -1 - np.arange(texts)
            runs = find_runs(symbols, least_length, least_exponent)
            cover = np.zeros(len(symbols) + 1, np.int64)
            np.add.at(cover, runs[:, 0] + runs[:, 2], 1)
            np.add.at(cover, runs[:, 0] + runs[:, 1], -1)
            keep = (np.cumsum(cover)[at] == 0).tolist()
            of = np.searchsorted(borders, runs[:, 0])
            first, collapsed = 0, []
            for end in ends.tolist():
                collapsed.append(b" ".join([w for w, k in zip(words[first:end], keep[first:end]) if k]))
                first = end
            starts = runs[:, 0] - np.r_[0, borders + 1][of]
            rows = pa.StructArray.from_arrays([pa.array(x) for x in (starts, runs[:, 1], runs[:, 2])], ["start", "length", "period"])
            offsets = pa.array(np.searchsorted(of, np.arange(texts + 1)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(lengths), pa.ListArray.from_arrays(offsets, rows),
                 pa.array(collapsed, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, FOUND)


def run_digests(found: DataFrame) -> DataFrame:
    """One line about each text of :func:`periodic_runs`: its number of runs, the run with
    most periods (of equal ones the first, then the one of least period; nulls if there is
    none) and digests of all runs and of the collapsed text."""
    lines = F.transform("runs", lambda r: F.concat(r.start, F.lit(","), r.length, F.lit(","), r.period, F.lit("\n")))
    strongest = F.reduce(
        "runs", F.lit(None).cast("struct<start: bigint, length: bigint, period: bigint>"),
        lambda best, run: F.when(best.isNull() | (run.length * best.period > best.length * run.period), run).otherwise(best))
    summed = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), strongest.alias("best"),
                          F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                          F.sha2("collapsed", 256).alias("collapsed_sha256"))
    return summed.select("doc_id", "n_runs", "best.*", F.expr("1000 * best.length div best.period").alias("exponent_milli"),
                         "runs_sha256", "collapsed_sha256")
