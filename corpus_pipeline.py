"""From raw documents to token ids: one training corpus in five stages.

Toxic documents go first, then lines that repeat across documents, then near
duplicates of what is left. The rest is mixed to the target weights of its
sources and encoded. Every stage reads what the one before it wrote.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm import bpe, line_dedup, mixing, simhash, toxicity
from tributary.llm.queries import SOURCE_WEIGHTS, learned_lexicon
from tributary.sources.tables import read_table
from tributary.streaming.workspace import new_run_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a lexicon learned from the labelled ones does not call toxic."""
    return toxicity.without_toxic(docs, learned_lexicon(docs, read_table(spark, tables_dir, "labels")))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that an earlier one has; documents that lose all their words go."""
    left = line_dedup.without_repeated_lines(docs)
    left = left.where((F.col("lines_removed") == 0) | F.col("text").rlike(r"\S")).drop("lines_removed")
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every group of near duplicates: the one with the smallest id."""
    return simhash.without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of documents that make up a mix of the sources, one and a half times as long as the corpus."""
    return mixing.mixed_texts(docs, SOURCE_WEIGHTS)


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every piece, four little-endian bytes each."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    ids = docs.select("doc_id", "source", bpe.encode(F.col("text"), file, words_alone=True).alias("ids"))
    return ids.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES = [
    ("toxicity", remove_toxic),
    ("line dedup", remove_repeated_lines),
    ("near dedup", remove_near_duplicates),
    ("mixing", mix_sources),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages applied to the documents of ``tables_dir``, each result written to the shared folder and read again."""
    docs = read_table(spark, tables_dir, "documents")
    folder = new_run_folder(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
