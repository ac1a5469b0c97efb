"""A key holding a third of all rows: results stay whole and equal a brute-force
computation in plain Python."""

import random

from helpers import rows
from wareflow.operators.clean import dedup
from wareflow.operators.merge import upsert
from wareflow.operators.quality import duplicate_key_list


def make_rows(n=3000, seed=3):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        key = 7 if i % 3 == 0 else (None if i % 97 == 0 else rnd.randint(100, 400))
        out.append((key, rnd.choice(["b", "a", None, "c"]), rnd.randint(0, 5), i))
    return out


SCHEMA = "k bigint, s string, n int, id int"


def smallest(group):
    return min(group, key=lambda r: (r[1] is None, r[1] or "", r[2], r[3]))


def test_dedup_with_a_hot_key(spark):
    data = make_rows()
    got = dedup(spark.createDataFrame(data, SCHEMA).repartition(6), ["k"], ["s", "n", "id"])
    groups = {}
    for r in data:
        groups.setdefault(r[0], []).append(r)
    assert rows(got) == rows([smallest(g) for g in groups.values()])


def test_upsert_with_a_hot_target_key(spark):
    data = make_rows()
    target = spark.createDataFrame(data, SCHEMA).repartition(6)
    batch = [(7, "new", 1, -1), (1000, "ins", 2, -2), (None, "nk", 3, -3)]
    out = upsert(target, spark.createDataFrame(batch, SCHEMA), ["k"], ["s"])
    expected = [(k, "new" if k == 7 else s, n, i) for k, s, n, i in data]
    expected += [(1000, "ins", 2, -2), (None, "nk", 3, -3)]
    assert rows(out) == rows(expected)


def test_repeated_key_counts_with_a_hot_key(spark):
    data = make_rows()
    got = duplicate_key_list(spark.createDataFrame(data, SCHEMA), ["k"])
    counts = {}
    for r in data:
        counts[r[0]] = counts.get(r[0], 0) + 1
    assert rows(got) == rows([(k, c) for k, c in counts.items() if c > 1])
