"""Runs of repeated words against a search of all periods and places."""

import hashlib
import random

import numpy as np

from wareflow.llm.periodic_runs import find_runs, periodic_runs, run_digests

SCHEMA = "doc_id long, text string, runs string, collapsed string"


def all_runs(words, least_length=6, least_exponent=4):
    found, n = [], len(words)
    for q in range(1, n):
        start = 0
        while start + q < n:
            end = start
            while end + q < n and words[end] == words[end + q]:
                end += 1
            length = end - start + q
            shorter = any(all(words[i] == words[i + p] for i in range(start, start + length - p)) for p in range(1, q))
            if end > start and length >= max(least_length, least_exponent * q) and not shorter:
                found.append((start, length, q))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def random_words(rng):
    """Made-up words with stretches that repeat."""
    words = []
    while len(words) < 60:
        block = [rng.choice("abc") for _ in range(rng.randrange(1, 7))]
        words += block * rng.choice([1, 1, 2, 3, 4, 6]) + block[: rng.randrange(len(block))]
    return words


def test_runs_equal_a_search_of_all_periods():
    rng = random.Random(4)
    for case in range(400):
        words = random_words(rng)
        symbols = np.array([ord(w) for w in words] + [-1])
        for length, exponent in ((6, 4), (2, 2), (9, 3)):
            assert [tuple(r) for r in find_runs(symbols, length, exponent)] == all_runs(words, length, exponent), (case, words)


def test_texts_collapse_to_one_copy_of_each_run(spark):
    rng = random.Random(5)
    texts = [None, "", " \n\t", "word", "no no no no no no no", "A a A a A a A a A", "x y " * 8, "one\x1ftwo three " * 5, "a " * 30_000, "a b c " * 9_000 + "d"]
    texts += [" \n".join(random_words(rng)) for _ in range(60)]
    rows = [(i, t, "x", None) for i, t in enumerate(texts)]
    rows.append((3, "word", "y", "y"))
    got = {r["doc_id"]: r for r in periodic_runs(spark.createDataFrame(rows, SCHEMA)).collect()}
    digests = {r["doc_id"]: r for r in run_digests(periodic_runs(spark.createDataFrame(rows, SCHEMA))).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = [(0, 30_000, 1)] if i == 8 else [(0, 27_000, 3)] if i == 9 else all_runs(words)
        dropped = {k for start, length, q in runs for k in range(start + q, start + length)}
        kept = b" ".join(w for k, w in enumerate(words) if k not in dropped)
        assert (got[i]["n_words"], [tuple(r) for r in got[i]["runs"]], got[i]["collapsed"].encode()) == (len(words), runs, kept)
        best = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=(None,) * 3)
        line = digests[i]
        assert (line["n_runs"], line["start"], line["length"], line["period"]) == (len(runs), *best)
        assert line["exponent_milli"] == (1000 * best[1] // best[2] if runs else None)
        assert line["runs_sha256"] == hashlib.sha256("".join(f"{s},{n},{q}\n" for s, n, q in runs).encode()).hexdigest()
        assert line["collapsed_sha256"] == hashlib.sha256(kept).hexdigest()


def test_empty_table(spark):
    assert run_digests(periodic_runs(spark.createDataFrame([], SCHEMA))).count() == 0
