"""Weighted MinHash classes against brute force, and connected components."""

import random
from collections import Counter

import numpy as np

from wareflow.llm import near_duplicates
from wareflow.llm.components import connected
from wareflow.llm.near_duplicates import bag_signatures, near_duplicate_classes, without_near_duplicates

SCHEMA = "doc_id long, text string, band string, runs string"


def words(seed, n):
    return [f"w{random.Random(seed * 7919 + i).randrange(10**6)}" for i in range(n)]


def edited(text, every):
    return [f"x{i}" if i % every == every // 2 else w for i, w in enumerate(text)]


def test_signature_agreement_estimates_weighted_similarity():
    rng = np.random.default_rng(1)
    runs = rng.integers(0, 2**63, 400).astype(np.uint64)
    a, b = rng.integers(1, 9, 400), rng.integers(1, 9, 400)
    true = np.minimum(a, b).sum() / np.maximum(a, b).sum()
    signs = [bag_signatures(np.r_[runs + np.uint64(k), runs + np.uint64(k)], np.r_[a, b], np.repeat([0, 1], 400), 2) for k in range(40)]
    assert abs(np.mean([s[0] == s[1] for s in signs]) - true) < 0.03


def test_classes_equal_brute_force(spark):
    base = [words(s, 120) for s in range(6)]
    texts = [*base, *(edited(base[0], 110) for _ in range(3)), edited(base[1], 100), edited(base[2], 12), base[3], base[4] * 2,
             edited(edited(base[5], 90), 80)]
    rows = [(i, " ".join(t), "x", None) for i, t in enumerate(texts)]
    rows += [(100, None, None, None), (101, "", "x", "x"), (102, "", "x", "x"), (103, "One two", "x", "x"), (104, "one  two", "x", "x"),
             (105, "one three", "x", "x"), (106, " ".join(words(9, 20_000)), "x", "x")]
    bags = {i: Counter(zip(*(t.lower().split()[k:] for k in range(min(5, len(t.split())))))) for i, t, *_ in rows if t}
    expected = {i: i for i, *_ in rows}
    for a in sorted(bags):
        for b in sorted(bags):
            both = (bags[a] & bags[b]).total()
            if a < b and both >= 0.8 * (bags[a].total() + bags[b].total() - both):
                old, new = sorted((expected[a], expected[b]))[::-1]
                expected = {i: new if c == old else c for i, c in expected.items()}
    docs = spark.createDataFrame(rows, SCHEMA)
    assert {r["doc_id"]: r["class_id"] for r in near_duplicate_classes(docs).collect()} == expected
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(expected.values()))


def test_large_group_of_copies_is_one_class(spark):
    base = words(3, 150)
    rows = [(i, " ".join([*base[:140], f"end{i}"] if i % 3 else base), "x", "x") for i in range(600)]
    assert {r["class_id"] for r in near_duplicate_classes(spark.createDataFrame(rows, SCHEMA)).collect()} == {0}


def test_copies_linked_only_through_their_original_are_one_class(spark):
    base = words(5, 500)
    rows = [(0, " ".join(base), "x", "x")]
    for i in range(1, 501):
        changed = set(random.Random(i).sample(range(500), 8))
        rows.append((i, " ".join(f"x{i}" if k in changed else w for k, w in enumerate(base)), "x", "x"))
    bags = [Counter(zip(*(t.split()[k:] for k in range(5)))) for _, t, *_ in rows]
    linked = {i for i, bag in enumerate(bags) if (both := (bags[0] & bag).total()) >= 0.8 * (bags[0].total() + bag.total() - both)}
    got = {r["doc_id"]: r["class_id"] for r in near_duplicate_classes(spark.createDataFrame(rows, SCHEMA)).collect()}
    lost = [i for i in linked if got[i] != 0]
    assert len(linked) > 450 and len(lost) <= 5  # bands miss a few links at 0.8 to 0.9


def test_blocks_find_the_links_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_RUNS", 2_000)
    test_copies_linked_only_through_their_original_are_one_class(spark)


def test_empty_table(spark):
    assert near_duplicate_classes(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(10, 30)] + [(50, i) for i in range(40, 60)] + [(99, 99)]
    got = {r["node"]: r["component"] for r in connected(spark.createDataFrame(links, "x long, y long")).collect()}
    assert got == {i: 10 for i in range(11, 31)} | {i: 40 for i in range(41, 60)}
