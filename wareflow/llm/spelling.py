"""Groups words that are spelled almost alike under their most frequent spelling.

One edit changes a letter, drops one or adds one.  Of two disjoint chunks of a word, an edit
leaves one as it was, moved by one place at most.  Each word contributes its two halves; since
very many words share half of their letters, the half that may hold the edit is cut in two
again, and one of these chunks must have stayed as well.  Every other word contributes its grams
at the places where such chunks can be, unmoved before the edit and moved behind it by the
difference in length.  Words that agree in both are compared exactly.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wareflow.llm.shared import slices, stored
from wareflow.operators.hierarchy import chain_ends

# What becomes of each Latin-1 character: A to Z are lower-cased, a to z and U+00C0 to U+00FF
# stay, and all others separate words.
LETTERS = bytes(c if chr(c).islower() and c < 128 or c >= 0xC0 else c + 32 if 65 <= c <= 90 else 32 for c in range(256))


def word_counts(docs: DataFrame, least_length: int = 5, least_count: int = 3, most_words: int = 200_000) -> DataFrame:
    """Words of the texts (``word``) and how often each occurs in all of them (``n``).

    Words are runs of Latin letters; only A to Z are lower-cased.  Those under
    ``least_length`` letters or ``least_count`` occurrences are left out.  A task hands its
    counts on when it holds ``most_words``, which bounds its memory but changes no result.
    """
    def rows(counts: Counter) -> pa.RecordBatch:
        words = pa.array([word.decode("latin-1") for word in counts], pa.string())
        return pa.RecordBatch.from_arrays([words, pa.array(counts.values(), pa.int64())], ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in (part for whole in batches for part in slices(whole, "text")):
            for text in batch["text"].drop_null().to_pylist():
                counts.update(text.encode("latin-1", "replace").translate(LETTERS).split())
            if len(counts) > most_words:
                yield rows(counts)
                counts.clear()
        yield rows(counts)

    found = docs.select("text").mapInArrow(count, "word string, n long").where(F.char_length("word") >= least_length)
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _chunks(word: str, length: Column) -> Column:
    """What ``word`` has in common with words of ``length`` letters that are one edit away:
    for each quarter, a hash of the letters before it and those after it, counted from the end."""
    half = F.floor(length / 2)
    borders = [F.lit(0), F.floor(half / 2), half, half + F.floor((length - half + 1) / 2), length]
    return F.array(*(F.xxhash64(
        length.cast("int"), F.lit(quarter), F.substring(word, F.lit(1), start.cast("int")), F.right(F.col(word), (length - end).cast("int")))
        for quarter, (start, end) in enumerate(zip(borders, borders[1:]))))


def near_words(words: DataFrame) -> DataFrame:
    """All ordered pairs of different words one edit apart: ``word``, ``other`` and ``other_n``."""
    length = F.char_length("word")
    chunks = words.select("word", F.explode(_chunks("word", length)).alias("chunk"))
    grams = words.select(F.col("word").alias("other"), F.col("n").alias("other_n")).withColumn(
        "length", F.explode(F.array(*(F.char_length("other") + shift for shift in (-1, 0, 1)))))
    grams = grams.select("other", "other_n", F.explode(_chunks("other", F.col("length"))).alias("chunk"))
    one_edit = F.levenshtein("word", "other", 1) == 1
    return chunks.join(grams, "chunk").where(one_edit).select("word", "other", "other_n").distinct()


def spelling_forms(docs: DataFrame, least_length: int = 5, least_count: int = 3, times: int = 2) -> DataFrame:
    """Every word of the texts with the more usual spelling that it may stand for.

    Two words are near if one inserted, deleted or replaced letter turns one into the other.
    A word's ``form`` is its most frequent near word (of equal ones the first in order of code
    points) if that is ``times`` as frequent at least, else null; ``root`` is where following
    forms ends, the word itself if it has none.  Also returns the counts ``n``, ``n_near`` (near
    words) and ``form_n``.  Words are those of :func:`word_counts`.

    Null and empty texts have no words, repeated rows count each time, and an empty table
    gives no row.  Columns but ``text`` are ignored.
    """
    words = stored(word_counts(docs, least_length, least_count), "spelling")
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("other_n"), "other")).alias("best"))
    formed = words.join(best, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(
        -F.col("best.col1") >= times * F.col("n"), F.struct(F.col("best.other").alias("form"), (-F.col("best.col1")).alias("form_n"))).alias("to"))
    formed = stored(formed.select("word", "to.form", "n", "n_near", "to.form_n"), "spelling")
    roots = chain_ends(formed, "word", "form").select(F.col("node").alias("word"), F.col("top").alias("root"))
    return formed.join(roots, "word").select("word", "form", "root", "n", "n_near", "form_n")
