"""Prepares a corpus of documents for training a language model.

Each stage takes (spark, docs, folder) and returns the documents that it keeps, with
their columns; the last one returns packed token sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wareflow.llm.decontamination import without_contaminated
from wareflow.llm.language_mixture import languages_of
from wareflow.llm.near_duplicates import without_near_duplicates
from wareflow.llm.packing import pack
from wareflow.llm.queries import tokenizer_file
from wareflow.llm.shared import read, stored


def in_one_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a letter and those that no language dominates."""
    rejected = languages_of(docs).where("lang_pred = 'und' or score < 0.4").select("doc_id")
    return docs.join(stored(rejected, "rejected"), "doc_id", "left_anti").select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of near-duplicates."""
    return without_near_duplicates(docs)


def off_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    return without_contaminated(docs, read(spark, folder, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack all documents into sequences in the corpus's mixture of sources."""
    return pack(docs, tokenizer_file("word_bpe_49k.json"), end_id=1)


STAGES = [
    ("language identification", in_one_language),
    ("near-duplicate removal", one_of_each),
    ("benchmark decontamination", off_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``folder``."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
