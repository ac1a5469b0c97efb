"""Near-duplicate documents by weighted MinHash signatures (BagMinHash).

A document is the multiset of its runs of five words.  Each run drives Poisson
processes over weight: one for weights 0 to 1, one for 1 to 2, one for 2 to 4 and so
on, and a document sees the points below its own count of that run.  The first point
to reach a signature component is the same for two documents with probability equal
to their weighted Jaccard similarity, and a run stops as soon as its next point comes
too late for every component, so long documents cost little more than reading them.

Signatures are cut into bands; documents that share a band are compared by their exact
multiset overlap, and links are joined to groups.  Two documents of each band are compared
with all of it first, which joins most large groups; only in bands that still hold several
groups is every document compared with every other one outside its group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wareflow.llm.components import connected
from wareflow.llm.shared import WORD_HASHES, list_array, mix, slices, stored, word_grams
from wareflow.operators.joins import split_by_keys

COMPONENTS = 128
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
# What a block of documents that are compared with each other holds at most, on average.
BLOCK_RUNS, BLOCK_DOCUMENTS = 500_000, 500


def bag_signatures(runs: np.ndarray, counts: np.ndarray, owner: np.ndarray, owners: int) -> np.ndarray:
    """BagMinHash signatures of several multisets at once, one row of 32-bit values each.

    Element ``i`` is ``runs[i]`` (a 64-bit hash), ``counts[i]`` times in ``owner[i]``.
    """
    low, level = np.zeros(len(runs)), 0
    state, rate, weight, of = mix(runs), np.ones(len(runs)), counts.astype(float), owner
    parts = [(state, low, rate, weight, of)]
    while (more := counts > (1 << level)).any():
        runs, counts, owner = runs[more], counts[more], owner[more]
        width, level = float(1 << level), level + 1
        parts.append((mix(runs + np.uint64(int(GOLDEN) * level % 2**64)), np.full(len(runs), width), np.full(len(runs), width),
                      counts.astype(float), owner))
    state, low, rate, weight, of = (np.concatenate(x) for x in zip(*parts))
    first = np.full(owners * COMPONENTS, np.inf)
    latest, time = np.full(owners, np.inf), np.zeros(len(state))
    while len(state):
        state = state + GOLDEN
        draw = mix(state)
        time = time - np.log(((draw >> np.uint64(11)) + 0.5) * 2.0**-53) / (COMPONENTS * rate)
        live = time < latest[of]
        state, low, rate, weight, of, time, draw = (x[live] for x in (state, low, rate, weight, of, time, draw))
        at = low + rate * ((mix(draw) >> np.uint64(11)) * 2.0**-53)  # the block of weights is as wide as its rate
        seen = at < weight
        np.minimum.at(first, of[seen] * COMPONENTS + (draw[seen] & np.uint64(COMPONENTS - 1)).astype(np.int64), time[seen])
        latest = first.reshape(owners, COMPONENTS).max(axis=1)
    return first.astype(np.float32).view(np.uint32).reshape(owners, COMPONENTS)


def band_hashes(signatures: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit hash for each band of ``rows`` components; differs between bands."""
    bands = signatures.shape[1] // rows
    parts = signatures[:, : bands * rows].astype(np.uint64).reshape(len(signatures), bands, rows)
    out = np.tile(np.arange(1, bands + 1, dtype=np.uint64), (len(signatures), 1))
    for i in range(rows):
        out = mix(out * GOLDEN + parts[:, :, i])
    return out.view(np.int64)


def runs_of(text: str | None, words: int) -> np.ndarray:
    """Hashes of the runs of ``words`` words; a shorter text is one run of all its words."""
    hashes = WORD_HASHES.of(text)
    return word_grams(hashes, min(words, len(hashes))) if len(hashes) else hashes


def _features(words: int, rows: int):
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                texts = batch["text"].to_pylist()
                found = [np.unique(runs_of(t, words), return_counts=True) for t in texts]
                sizes = np.array([len(r) for r, _ in found])
                signatures = bag_signatures(np.concatenate([r for r, _ in found]), np.concatenate([c for _, c in found]),
                                            np.repeat(np.arange(len(found)), sizes), len(found))
                bands = band_hashes(signatures, rows)
                keys = [xxhash.xxh3_128_digest(t.encode("utf-8", "surrogatepass")) if n else None for t, n in zip(texts, sizes)]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], pa.array(keys, pa.binary()), pa.array([int(c.sum()) for _, c in found], pa.int64()),
                     list_array(bands.ravel(), np.full(len(found), bands.shape[1]))],
                    ["doc_id", "text_key", "runs", "bands"])
    return features


def _multisets(words: int):
    """The distinct texts' multisets as sorted hashes; the k-th copy of a run is an
    element of its own, so overlap of sets is overlap of multisets."""
    def multisets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                out = []
                for text in batch["text"].to_pylist():
                    runs = np.sort(runs_of(text, words))
                    starts = np.flatnonzero(np.r_[True, runs[1:] != runs[:-1]])
                    copy = np.arange(len(runs)) - np.repeat(starts, np.diff(np.r_[starts, len(runs)]))
                    out.append((np.sort(mix(runs + GOLDEN * copy.astype(np.uint64))) >> np.uint64(32)).astype("<u4").tobytes())
                yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(out, pa.binary())], ["doc_id", "bag"])
    return multisets


def _bags(texts: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """The multisets of the ``wanted`` documents; the texts of others are not shuffled."""
    found = split_by_keys(texts, wanted, ["doc_id"])[0].join(wanted, "doc_id", "left_semi")
    return stored(found.mapInArrow(_multisets(words), "doc_id long, bag binary"), "near-duplicates")


def _overlap(least: float):
    def overlap(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch["bag_a"], batch["bag_b"]):
                a, b = np.frombuffer(a.as_buffer(), "<u4"), np.frombuffer(b.as_buffer(), "<u4")
                both = len(np.intersect1d(a, b))
                keep.append(both >= least * (len(a) + len(b) - both))
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], ["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return overlap


def _links_between_groups(least: float):
    """Links between the documents of two blocks, enough to join all groups that any pair
    of them links.  Pairs that are already joined, directly or through others, are skipped."""
    def links(table: pa.Table) -> pa.Table:
        bags = [np.frombuffer(b.as_buffer(), "<u4") for b in table["bag"]]
        sizes, ids = np.array([len(b) for b in bags]), table["doc_id"].to_numpy()
        left, right = (table[side].to_numpy() for side in ("left", "right"))
        group = np.unique(table["class_id"].to_numpy(), return_inverse=True)[1]
        _, element, often = np.unique(np.concatenate(bags), return_inverse=True, return_counts=True)
        owner, shared = np.repeat(np.arange(len(bags)), sizes), often[element] > 1
        # What many edited copies come from shares most with the others, so it goes first.
        common = np.bincount(owner, often[element], len(bags)) / sizes
        ends = np.r_[0, np.cumsum(np.bincount(owner[shared], minlength=len(bags)))]
        element, owner = element[shared], owner[shared]
        theirs, its_owner = element[right[owner]], owner[right[owner]]
        marked, out = np.zeros(len(often), bool), []
        for one in sorted(np.flatnonzero(left), key=lambda i: -common[i]):
            open_ = right & (group != group[one]) & (np.minimum(sizes, sizes[one]) >= least * np.maximum(sizes, sizes[one]))
            if not open_.any():
                continue
            mine = element[ends[one] : ends[one + 1]]
            marked[mine] = True
            both = np.bincount(its_owner[marked[theirs]], minlength=len(bags))
            marked[mine] = False
            found = np.flatnonzero(open_ & (both >= least * (sizes + sizes[one] - both)))
            found = found[np.unique(group[found], return_index=True)[1]]
            out += [(ids[one], ids[other]) for other in found]
            group[np.isin(group, group[found])] = group[one]
        return pa.table({"a": pa.array([a for a, _ in out], pa.int64()), "b": pa.array([b for _, b in out], pa.int64())})
    return links


def _remaining_links(texts: DataFrame, banded: DataFrame, groups: DataFrame, words: int, similarity: float) -> DataFrame:
    """Links between different ``groups`` (``doc_id``, ``class_id``) within the bands.

    A band is cut into blocks of bounded size, and each pair of blocks is a task of its own.
    Bands of three documents or fewer are left out: two compared with all are all pairs.
    """
    grouped = banded.join(groups, "doc_id", "left").withColumn("class_id", F.coalesce("class_id", "doc_id"))
    mixed = grouped.groupBy("band").agg(
        F.count("*").alias("members"), F.min("class_id").alias("least"), F.max("class_id").alias("most"),
        F.sum("runs").alias("all_runs"), F.sum(F.xxhash64("doc_id").cast("decimal(38,0)")).alias("same"))
    # Bands with the same documents need only one comparison.
    mixed = mixed.where("members > 3 and least != most").groupBy("members", "same").agg(
        F.min("band").alias("band"), F.any_value("all_runs").alias("all_runs"))
    blocks = F.ceil(F.greatest(F.col("all_runs") / BLOCK_RUNS, F.col("members") / BLOCK_DOCUMENTS))
    members = stored(grouped.join(mixed.select("band", blocks.alias("blocks")), "band"), "near-duplicates")
    bags = _bags(texts, members.select("doc_id").distinct(), words)
    block = F.pmod(F.xxhash64("doc_id"), "blocks")
    paired = members.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    paired = paired.select("band", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"),
                           "doc_id", "class_id", (F.col("block") <= F.col("other")).alias("left"),
                           (F.col("block") >= F.col("other")).alias("right"))
    return paired.join(bags, "doc_id").groupBy("band", "first", "second").applyInArrow(
        _links_between_groups(similarity), "a long, b long")


def near_duplicate_classes(docs: DataFrame, words: int = 5, similarity: float = 0.8, band_rows: int = 6) -> DataFrame:
    """The class of near-duplicates of every document.

    Returns ``doc_id``, ``class_id`` (the least ``doc_id`` of its class) and ``copies_of``
    (the least ``doc_id`` with exactly this text).  Two texts are linked if the weighted
    Jaccard similarity of their runs of ``words`` lower-cased words is ``similarity`` or
    more; a class holds all that is linked, directly or through others.  A null text or
    one without words is a class of its own; a text shorter than ``words`` words only
    matches texts with the same words.  Needs unique ``doc_id`` and ``text``; ignores
    other columns.

    Each band's documents are first compared with two of them, chosen at random in each
    band.  Where this leaves more than one group in a band, all pairs between its groups are
    compared, so no link within a band is missed; that work grows with the square of the
    band's documents, but not for groups of close copies, which are joined by then.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    features = stored(texts.mapInArrow(_features(words, band_rows), "doc_id long, text_key binary, runs long, bands array<long>"),
                      "near-duplicates")
    distinct = features.where("text_key is not null").groupBy("text_key").agg(
        F.min(F.struct("doc_id", "runs", "bands")).alias("one"))
    distinct = stored(distinct.select("text_key", "one.*"), "near-duplicates")

    banded = distinct.select("doc_id", "runs", F.explode("bands").alias("band"))
    order = F.xxhash64("band", "doc_id")
    ends = banded.groupBy("band").agg(
        F.min(F.struct(order, "doc_id", "runs")).alias("first"), F.max(F.struct(order, "doc_id", "runs")).alias("last"))
    ends = stored(ends.where("first.doc_id != last.doc_id"), "near-duplicates")
    pairs = banded.join(ends, "band").select("doc_id", "runs", F.explode(F.array(
        F.struct("first.doc_id", "first.runs"), F.struct("last.doc_id", "last.runs"))).alias("end"))
    near = F.least("runs", "end.runs") >= F.lit(similarity) * F.greatest("runs", "end.runs")
    pairs = stored(pairs.where(near & (F.col("doc_id") != F.col("end.doc_id"))).select(
        F.least("doc_id", "end.doc_id").alias("a"), F.greatest("doc_id", "end.doc_id").alias("b")).distinct(), "near-duplicates")

    bags = _bags(texts, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), words)
    links = (pairs.join(bags.toDF("a", "bag_a"), "a").join(bags.toDF("b", "bag_b"), "b")
             .select("a", "b", "bag_a", "bag_b").mapInArrow(_overlap(similarity), "a long, b long"))
    groups = connected(links).toDF("doc_id", "class_id")
    rest = _remaining_links(texts, banded, groups, words, similarity)
    groups = connected(groups.toDF("a", "b").union(rest)).toDF("copies_of", "class_id")

    copies = features.join(distinct.select("text_key", F.col("doc_id").alias("copies_of")), "text_key", "left")
    copies = copies.select("doc_id", F.coalesce("copies_of", "doc_id").alias("copies_of"))
    return copies.join(groups, "copies_of", "left").select(
        "doc_id", F.coalesce("class_id", "copies_of").alias("class_id"), "copies_of")


def without_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with only the document of least ``doc_id`` of each class."""
    classes = near_duplicate_classes(docs, **options)
    extra = stored(classes.where("doc_id != class_id").select("doc_id"), "near-duplicates")
    some, others = split_by_keys(docs, extra, ["doc_id"])
    return some.join(extra, "doc_id", "left_anti").select(docs.columns).unionByName(others)
