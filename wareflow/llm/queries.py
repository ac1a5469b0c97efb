"""Jobs over a folder of tables, each applying one operator to its whole table.

Each function takes the session and the folder and returns a DataFrame.  The tokenizer
files come from the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wareflow.llm.decontamination import contaminated
from wareflow.llm.language_mixture import held_out, languages_of
from wareflow.llm.near_duplicates import near_duplicate_classes
from wareflow.llm.packing import pack
from wareflow.llm.repeated_passages import without_repeated_passages
from wareflow.llm.shard_tree import even_tree, read_shards, shard_of, write_shards
from wareflow.llm.shared import read
from wareflow.llm.token_files import read_token_files, with_checksums, write_token_files
from wareflow.llm.url_filter import Rule, judge_pages
from wareflow.llm.vector_search import nearest_vectors
from wareflow.session import work_dir

URL_RULES = [Rule("allow", "org"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"),
             Rule("allow", "com", "/fr/"), Rule("block", "com", "/de/")]


def tokenizer_file(name: str) -> str:
    """A tokenizer file of the installation."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page allowed or blocked, by rule or by the links of its host."""
    return judge_pages(read(spark, folder, "pages"), URL_RULES)


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written as token files; where each one's tokens are, and their checksum."""
    path = work_dir(spark, "token-files")
    write_token_files(read(spark, folder, "documents"), path, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return with_checksums(read_token_files(spark, path))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The main language of every document, and whether it was held out from learning."""
    documents = read(spark, folder, "documents")
    return languages_of(documents).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "languages")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, copied or edited."""
    return contaminated(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written to eight shards; each one's place there, and its shard if a
    ninth were added."""
    path = work_dir(spark, "shards")
    write_shards(read(spark, folder, "documents").select("doc_id", "text"), path, even_tree(8))
    text = F.coalesce("document.text", F.lit(""))
    return read_shards(spark, path).select(
        "document.doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"), "shard", "slot",
        shard_of(F.col("document.doc_id"), even_tree(9)).alias("grown_shard"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, in the corpus's mixture of sources."""
    pieces = pack(read(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=1)
    return pieces.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens")


def first_occurrences(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 50 words that earlier ones hold."""
    kept = without_repeated_passages(read(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return nearest_vectors(read(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates of every document."""
    return near_duplicate_classes(read(spark, folder, "documents"))
