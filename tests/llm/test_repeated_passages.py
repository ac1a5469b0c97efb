"""Removal of repeated passages against a lookup of all windows."""

import random

from wareflow.llm.repeated_passages import without_repeated_passages

SCHEMA = "doc_id long, text string, kept string, reported string"


def expected(texts, window):
    first, words = {}, {i: (t or "").encode().split() for i, t in texts}
    for i in sorted(words):
        for k in range(len(words[i]) - window + 1):
            first.setdefault(tuple(words[i][k : k + window]), i)
    out = {}
    for i, w in words.items():
        gone = {k + j for k in range(len(w) - window + 1) if first[tuple(w[k : k + window])] < i for j in range(window)}
        out[i] = (len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode())
    return out


def result(df):
    return {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept"]) for r in df.collect()}


def test_equal_to_a_lookup_of_all_windows(spark):
    rng = random.Random(1)
    passages = [[rng.choice("abcdefgh") + str(rng.randrange(3)) for _ in range(rng.randrange(5, 90))] for _ in range(12)]
    rows = [(1000 - i, " \n".join(w for _ in range(rng.randrange(1, 6)) for w in rng.choice(passages))) for i in range(150)]
    rows += [(0, None), (1, ""), (2, " \t"), (3, "a"), (2000, rows[5][1]), (2001, rows[5][1].replace("\n", " ")), (-7, rows[9][1])]
    docs = spark.createDataFrame([(i, t, "x", None) for i, t in rows], SCHEMA)
    for window in (50, 7, 2, 1):
        assert result(without_repeated_passages(docs, window)) == expected(rows, window)


def test_passage_of_very_many_documents_stays_in_the_first(spark):
    shared = [f"s{i}" for i in range(60)]
    rows = [(i, " ".join([f"a{i}", *shared, f"b{i}"])) for i in range(3000)]
    got = result(without_repeated_passages(spark.createDataFrame([(i, t, None, None) for i, t in rows], SCHEMA)))
    assert got.pop(0) == (62, 0, rows[0][1])
    assert all(line == (62, 60, f"a{i} b{i}") for i, line in got.items())


def test_empty_table(spark):
    assert without_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0
