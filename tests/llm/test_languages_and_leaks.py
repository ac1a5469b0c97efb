"""Language mixtures on held-out texts, and benchmark leaks against known copies."""

import random

import numpy as np
from pyspark.sql import functions as F

from wareflow.llm.decontamination import align, contaminated, without_contaminated
from wareflow.llm.language_mixture import held_out, identify_languages, language_profiles, languages_of
from wareflow.llm.shared import read

DOCS = "doc_id long, text string, lang string, words string"


def test_held_out_documents_get_their_language(spark, data_root):
    documents = read(spark, f"{data_root}/sf0.01", "documents")
    got = languages_of(documents).join(documents.where(held_out()).select("doc_id", "lang"), "doc_id").where("lang is not null")
    assert got.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98


def made_up(alphabet, n, seed=0):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(alphabet) for _ in range(6)) for _ in range(n))


def test_mixtures_and_texts_without_language(spark):
    known = spark.createDataFrame([(1, made_up("abcd", 3000), "x", ""), (2, made_up("klmn", 3000), "y", ""), (3, None, "z", ""),
                                   (4, "word", None, "")], DOCS)
    half = made_up("abcd", 200, 1) + " " + made_up("klmn", 100, 2)
    asked = [(1, half, None, ""), (2, made_up("klmn", 50, 3), "x", ""), (3, None, None, ""), (4, "", None, ""), (5, "123 !? ²", None, ""), (6, "a", None, "")]
    got = {r["doc_id"]: r for r in identify_languages(spark.createDataFrame(asked, DOCS), language_profiles(known)).collect()}
    assert got[1]["lang_pred"] == "x" and abs(got[1]["languages"]["x"] - 2 / 3) < 0.05 and set(got[1]["languages"]) == {"x", "y"}
    assert got[2]["lang_pred"] == "y" and got[2]["score"] > 0.99
    assert [got[i]["lang_pred"] for i in (3, 4, 5)] == ["und"] * 3 and got[6]["lang_pred"] in "xy"


def test_all_languages_of_a_text_have_their_share(spark):
    alphabets = ["abcd", "efgh", "ijkl", "mnop", "qrst", "uvwx"]
    known = spark.createDataFrame([(i, made_up(a, 3000), a, "") for i, a in enumerate(alphabets)], DOCS)
    mixed = spark.createDataFrame([(1, " ".join(made_up(a, 100, 1) for a in alphabets), None, "")], DOCS)
    shares = identify_languages(mixed, language_profiles(known)).first()["languages"]
    assert set(shares) == set(alphabets) and all(abs(share - 1 / 6) < 0.03 for share in shares.values())


def test_nothing_learned_means_no_language(spark):
    docs = spark.createDataFrame([(1, "some text", None, "")], DOCS)
    assert [r["lang_pred"] for r in languages_of(docs).collect()] == ["und"]
    assert languages_of(docs.limit(0)).count() == 0


def brute_force(item, passage):
    table = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, a in enumerate(item, 1):
        for j, b in enumerate(passage, 1):
            table[i, j] = max(0, table[i - 1, j - 1] + (1 if a == b else -1), table[i - 1, j] - 1, table[i, j - 1] - 1)
    return table.max()


def test_alignment_equals_the_full_table():
    rng = np.random.default_rng(2)
    for _ in range(60):
        item, passage = (rng.integers(0, 4, rng.integers(1, 25)).astype(np.uint64) for _ in range(2))
        assert align(item, passage)[0] == brute_force(item, passage)


def test_leaks_copied_edited_and_hot(spark):
    text = {k: [f"{k}{i}" for i in range(40)] for k in "abcz"}
    common = ["of", "the", "and", "to"] * 3
    edited = [w for i, w in enumerate(text["b"]) if i % 11 != 5]
    edited[20] = "other"
    rows = [(1, [*text["z"], *text["a"], *text["z"]]), (2, edited), (3, [*common, *text["z"]]), (4, text["c"][:12]), (5, None), (6, [])]
    rows += [(i, [f"n{i}", *text["c"]]) for i in range(100, 400)]
    docs = spark.createDataFrame([(i, None if t is None else " ".join(t).upper(), None, "x") for i, t in rows], DOCS)
    items = [(1, " ".join(text["a"])), (2, " ".join(text["b"])), (3, " ".join([*text["c"], *common])), (4, "of the"), (5, None), (None, "x"), (6, "")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]): r for r in contaminated(docs, benchmark).collect()}
    assert set(got) == {(1, 1), (2, 2), *((i, 3) for i in range(100, 400))}
    assert (got[1, 1]["score"], got[1, 1]["first_word"], got[1, 1]["end_word"]) == (1.0, 40, 80)
    assert sorted(r["doc_id"] for r in without_contaminated(docs, benchmark).collect()) == [3, 4, 5, 6]
    assert contaminated(docs.limit(0), benchmark).count() == contaminated(docs, benchmark.limit(0)).count() == 0


def test_copies_with_every_sixth_to_ninth_word_changed(spark):
    items, rows = [], []
    for item, (length, every) in enumerate((n, k) for n in (20, 38, 59) for k in (6, 7, 8, 9)):
        text = [f"i{item}w{i}" for i in range(length)]
        items.append((item, " ".join(text)))
        rows.append((item, " ".join("other" if i % every == every - 1 else w for i, w in enumerate(text)), None, "x"))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    exact = [(100 + item, text, None, "x") for item, text in items]
    for docs in (rows, rows + exact):
        got = {(r["doc_id"], r["item_id"]) for r in contaminated(spark.createDataFrame(docs, DOCS), benchmark).collect()}
        assert got == {(doc_id, doc_id % 100) for doc_id, *_ in docs}
