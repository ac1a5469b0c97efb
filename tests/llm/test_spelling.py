"""Near words and their forms against a comparison of all pairs."""

import random
from collections import Counter

from wareflow.llm.spelling import spelling_forms, word_counts

SCHEMA = "doc_id long, text string, word string, n string"


def near(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(counts, times=2):
    out = {}
    for word, n in counts.items():
        around = [o for o in counts if near(word, o)]
        best = min(around, key=lambda o: (-counts[o], o), default=None)
        out[word] = [best if best and counts[best] >= times * n else None, n, len(around)]
    for word, line in out.items():
        root = word
        while out[root][0]:
            root = out[root][0]
        line.append(root)
    return {w: tuple(line) for w, line in out.items()}


def test_forms_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    counts = Counter()
    for _ in range(60):  # made-up words, each with a family of edits
        word = "".join(rng.choice("abcéÿ") for _ in range(rng.randrange(5, 10)))
        for _ in range(8):
            counts[word] += rng.choice([1, 2, 3, 5, 12, 40])
            at = rng.randrange(len(word))
            word = rng.choice([word[:at] + word[at + 1 :], word[:at] + rng.choice("abc") + word[at:], word[:at] + "é" + word[at + 1 :]])
    words = [w for w, n in counts.items() for _ in range(n)]
    rng.shuffle(words)
    rows = [(i, " ".join(words[i::50]), "x", None) for i in range(50)] + [(50, None, None, None), (51, "", None, "x")]
    got = {r["word"]: (r["form"], r["n"], r["n_near"], r["root"]) for r in spelling_forms(spark.createDataFrame(rows, SCHEMA)).collect()}
    kept = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    assert got == expected(kept) and any(line[3] not in (w, line[0]) for w, line in got.items())


def test_words_are_runs_of_latin_letters(spark):
    texts = ["Straße-STRAßE straße_x", "ÉCOLE École école", None, "", "naïve 12three45 Ābcdef", "x" * 30_000]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], SCHEMA)
    for most in (200_000, 1):
        got = {r["word"]: r["n"] for r in word_counts(docs, 5, 1, most).collect()}
        assert got == {"straße": 3, "École": 2, "école": 1, "naïve": 1, "three": 1, "bcdef": 1, "x" * 30_000: 1}


def test_empty_table(spark):
    assert spelling_forms(spark.createDataFrame([], SCHEMA)).count() == 0
