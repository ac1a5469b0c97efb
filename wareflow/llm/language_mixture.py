"""Language identification by inferring each document's mixture of languages.

Every language is a distribution of runs of four bytes.  A document is cut into short
segments, whose likelihood under each language comes from these runs; expectation
maximisation then estimates what share of the segments each language wrote.  Larger
sets of languages always fit better, so the set is chosen by likelihood less a penalty
for each language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wareflow.llm.shared import bounded_rows, slices

BITS = 16
RUN = 4
SEGMENT = 64
# Everything in ASCII but letters counts as a space.
SPACED = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in range(256))
MIXTURE = "doc_id long, lang_pred string, score double, languages map<string,double>"


def run_buckets(data: bytes) -> np.ndarray:
    """The bucket of the run of four bytes at each position; runs without any letter
    are in bucket 0, which carries no information."""
    b = np.frombuffer(data.translate(SPACED) + b"   ", np.uint8).astype(np.uint32)
    runs = b[:-3] | b[1:-2] << np.uint32(8) | b[2:-1] << np.uint32(16) | b[3:] << np.uint32(24)
    out = (runs * np.uint32(2654435761)) >> np.uint32(32 - BITS)
    out[runs == 0x20202020] = 0
    return out


def language_profiles(labelled: DataFrame, most_languages: int = 250) -> dict[str, np.ndarray]:
    """Log-probability of each bucket of runs in each language, from all rows of
    ``labelled`` (``text`` and ``lang``) where neither is null.

    The counts are summed in Spark; the driver gets one array of fixed size for each
    language, and fails beyond ``most_languages``.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            by_language: dict[str, list[bytes]] = {}
            for text, lang in zip(batch["text"].to_pylist(), batch["lang"].to_pylist()):
                by_language.setdefault(lang, []).append(text.lower().encode("utf-8", "surrogatepass"))
            for lang, texts in by_language.items():
                if lang not in counts:
                    counts[lang] = np.zeros(1 << BITS, np.int64)
                for i in range(0, len(texts), 500):
                    counts[lang] += np.bincount(run_buckets(b"    ".join(texts[i : i + 500])), minlength=1 << BITS)
        for lang, found in counts.items():
            at = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(at), pa.array(found[at])],
                                             ["lang", "bucket", "n"])

    def profile(found: pa.Table) -> pa.Table:
        counts = np.zeros(1 << BITS)
        counts[found["bucket"].to_numpy()] = found["n"].to_numpy()
        counts[0] = 0
        logs = np.log((counts + 0.5) / (counts.sum() + 0.5 * len(counts))).astype("<f4")
        return pa.table({"lang": found["lang"][:1], "logs": pa.array([logs.tobytes()], pa.binary())})

    known = labelled.where("text is not null and lang is not null").select("text", "lang")
    counts = known.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    rows = bounded_rows(counts.groupBy("lang").applyInArrow(profile, "lang string, logs binary"), most_languages, "languages")
    return {r["lang"]: np.frombuffer(r["logs"], "<f4") for r in sorted(rows, key=lambda r: r["lang"])}


def _shares(fit: np.ndarray, doc: np.ndarray, starts: np.ndarray, allowed: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Expectation maximisation for many documents at once: each one's share of every
    allowed language, and its log-likelihood.  ``fit`` is segments by languages."""
    share = allowed / allowed.sum(axis=1, keepdims=True)
    segments = np.diff(np.r_[starts, len(fit)])[:, None]
    for _ in range(rounds):
        joint = fit * share[doc]
        joint /= joint.sum(axis=1, keepdims=True)
        share = np.add.reduceat(joint, starts, axis=0) / segments
    return share, np.add.reduceat(np.log((fit * share[doc]).sum(axis=1)), starts)


def infer_mixtures(texts: list[bytes], logs: np.ndarray, penalty: float = 3.0, rounds: int = 12) -> np.ndarray:
    """The share of each language (a row of ``logs``) in each of ``texts``.

    Languages are tried in the order of their share in the full mixture; each one after
    the first must raise the log-likelihood by more than ``penalty`` plus half the logarithm
    of the number of segments.  A text is done when no larger set could make up for that.
    """
    pieces = np.array([-(-max(len(t), 1) // SEGMENT) for t in texts])
    data = b"".join(t.ljust(n * SEGMENT) for t, n in zip(texts, pieces))
    buckets, cuts = run_buckets(data), np.arange(0, len(data), SEGMENT)
    # Neighbouring runs overlap, so each position adds a fraction of its run's evidence.
    fit = np.stack([np.add.reduceat(table[buckets], cuts) for table in logs], axis=1).astype(float) / RUN
    top = fit.max(axis=1, keepdims=True)
    fit = np.maximum(np.exp(fit - top), 1e-30)
    doc, starts = np.repeat(np.arange(len(texts)), pieces), np.r_[0, np.cumsum(pieces)[:-1]]
    everything = np.ones((len(texts), len(logs)))
    share, _ = _shares(fit, doc, starts, everything, rounds)
    rank = np.argsort(np.argsort(-share, axis=1, kind="stable"), axis=1, kind="stable")
    best, worth = np.zeros_like(share), np.full(len(texts), -np.inf)
    cost = penalty + 0.5 * np.log(pieces)
    for k in range(1, len(logs) + 1):
        # No segment fits better than its best language, whose fit is 1, so 0 is the highest log-likelihood.
        left = np.flatnonzero(worth < -(k - 1) * cost)
        if not len(left):
            break
        share, found = _shares(fit[np.isin(doc, left)], np.repeat(np.arange(len(left)), pieces[left]),
                               np.r_[0, np.cumsum(pieces[left])[:-1]], (rank[left] < k).astype(float), rounds if k > 1 else 1)
        found -= (k - 1) * cost[left]
        better = found > worth[left]
        best[left[better]], worth[left[better]] = share[better], found[better]
    return best


def identify_languages(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """The languages of every document: ``doc_id``, ``lang_pred`` (the one with the
    largest share), ``score`` (that share) and ``languages`` (all shares above 0).

    A null text, or one without a letter, is ``und`` with score 0; so is every text if no
    language was learned.  Needs ``doc_id`` and ``text``; ignores other columns.
    """
    names = list(profiles)
    logs = docs.sparkSession.sparkContext.broadcast(np.stack(list(profiles.values())) if names else None)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                texts = batch["text"].to_pylist()
                real = [i for i, t in enumerate(texts) if names and t and any(map(str.isalpha, t))]
                lang, score, mixed = ["und"] * len(texts), [0.0] * len(texts), [[]] * len(texts)
                if real:
                    lowered = [texts[i].lower().encode("utf-8", "surrogatepass") for i in real]
                    for i, shares in zip(real, infer_mixtures(lowered, logs.value)):
                        at = int(shares.argmax())
                        lang[i], score[i] = names[at], min(1.0, float(shares[at]))
                        mixed[i] = [(names[k], float(shares[k])) for k in np.flatnonzero(shares > 1e-3)]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], pa.array(lang), pa.array(score), pa.array(mixed, pa.map_(pa.string(), pa.float64()))],
                    ["doc_id", "lang_pred", "score", "languages"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(identify, MIXTURE)


def held_out(key: str = "doc_id", folds: int = 5):
    """True for the fifth of the documents that is kept for measuring accuracy."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % folds == 0


def languages_of(docs: DataFrame) -> DataFrame:
    """``identify_languages`` for all of ``docs``, learned from those of its labelled
    documents that are not held out."""
    return identify_languages(docs, language_profiles(docs.where(~held_out())))
