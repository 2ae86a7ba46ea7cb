"""The operators of this package applied to whole tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm import alignment, bpe, chat, line_dedup, mixing, page_text, personal_data, prefix_trie, quality, simhash, token_files, toxicity, vectors
from tributary.llm.storage import stored
from tributary.sources.tables import read_table
from tributary.streaming.workspace import new_run_folder

#: Weights that the sources of a corpus take in turn.
SOURCE_WEIGHTS = (3.0, 1.0, 2.0)


def _tokenizer(name: str) -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _held_out(doc_id: str = "doc_id"):
    """A fixed fifth of the documents, by checksum of their id, that no model learns from."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(5)) == 0


def learned_lexicon(docs: DataFrame, labels: DataFrame) -> toxicity.Lexicon:
    """The toxicity lexicon learned from the labelled documents outside the held-out fifth."""
    known = labels.where(~_held_out()).select("doc_id", "toxic")
    return toxicity.learn_lexicon(docs.select("doc_id", "text").join(known, "doc_id"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document: ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from a score of one half)."""
    docs = read_table(spark, tables_dir, "documents")
    lexicon = learned_lexicon(docs, read_table(spark, tables_dir, "labels"))
    scored = docs.select("doc_id", _held_out().alias("held_out"), toxicity.toxicity_score(F.col("text"), lexicon).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its SimHash fingerprint in hexadecimal and the smallest id of its near-duplicate group."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that repeat, or nearly repeat, an earlier line of the corpus."""
    return line_dedup.without_repeated_lines(read_table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of every document, whether it fails the rules on single texts, and whether it is kept."""
    return quality.quality_verdicts(read_table(spark, tables_dir, "documents")).drop("source")


def word_token_checksums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded with the word-end tokenizer and decoded again: number of ids, checksums of ids and text."""
    docs = read_table(spark, tables_dir, "documents")
    decoded = bpe.round_trip(docs, _tokenizer("word_bpe_49k.json"), words_alone=True)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def conversation_texts(turns: DataFrame) -> DataFrame:
    """Checksums of the training texts of conversations stored one turn per row, read back from those texts."""
    return chat.conversation_checksums(chat.format_turn_rows(turns))


def tokenizer_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece tokenizer match in every document, and how common these matches are."""
    docs = read_table(spark, tables_dir, "documents")
    aligned = alignment.aligned_documents(docs, _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model"))
    checksum = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = stored(aligned.withColumn("groups_sha256", checksum).drop("groups"), "aligned")
    # Stored, so that Spark knows whether the counts are small enough to broadcast.
    counts = stored(alignment.linked_documents(aligned), "linked-ids")
    found = aligned.drop("links").join(alignment.link_strength(aligned, counts), "row", "left")
    sums = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")]
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", *sums, "groups_sha256")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: how much of each kind with a fixed pattern, a checksum of these spans, and all spans."""
    found = personal_data.listed_spans(personal_data.personal_spans(read_table(spark, tables_dir, "documents")))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2("fixed", 256).alias("base_sha256"), "spans")


def conversation_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every node of the trie of ``turns``, with a checksum of the ids of the conversations that end there."""
    trie = prefix_trie.prefix_trie(turns, conversations)
    nodes = trie.nodes.join(prefix_trie.list_checksums(trie.ends), ["a", "b"], "left")
    counts = ["parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    return nodes.select("conv_id", F.col("depth").cast("long").alias("depth"), *counts, F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"))


def page_main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page and its length."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", page_text.main_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def token_file_checksums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents written to token files and read back: start, number and checksum of each document's ids."""
    path = new_run_folder(spark, "token-files")
    token_files.write_token_files(read_table(spark, tables_dir, "documents"), path, _tokenizer("byte_bpe_50k.json"))
    return token_files.token_checksums(token_files.read_token_files(spark, path))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links, group and verdict of every embedding at a cosine of 0.9."""
    return vectors.near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its source's target in a mix of one and a half times all words, and the words the mix takes of it."""
    placed, spans = mixing.mix(read_table(spark, tables_dir, "documents"), SOURCE_WEIGHTS)
    place = ["source", "doc_start"]
    taken = spans.groupBy(*(F.col(c).alias(f"taken_{c}") for c in place)).agg(F.sum("n_words").alias("taken"))
    same = (F.col("size") > 0) & F.col("source").eqNullSafe(F.col("taken_source")) & (F.col("doc_start") == F.col("taken_doc_start"))
    return placed.join(taken, same, "left").select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
