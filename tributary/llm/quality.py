"""Quality rules for documents, with DataFrame functions only.

Two kinds of rule decide which documents stay. Rules on a single text reject
very short and very repetitive ones. The other rule looks across documents:
lines that many documents of one host share are page furniture, so they are
taken out, and documents that consisted mostly of such lines are rejected.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.llm.storage import stored

#: White space of the word rules: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = r"\x20\x09-\x0D"
SYMBOLS = "#*$%&|<>"
WINDOW = 5


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, computing ``value`` once however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    """All runs of anything but ASCII white space."""
    return F.array_remove(F.split(text, f"[{SPACE}]+"), "")


def _covered(starts: Column) -> Column:
    """Words that lie in windows with the given ascending ``starts``."""
    step = F.transform(starts, lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - at, F.lit(WINDOW))))
    return F.aggregate(step, F.lit(0), lambda total, n: total + n)


def _repeat_starts(hashes: Column) -> Column:
    """Ascending positions of those hashes that occur more than once."""
    ranked = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
    repeated = lambda r: F.filter(
        r, lambda x, i: x["h"].eqNullSafe(F.get(r, i + 1)["h"]) | x["h"].eqNullSafe(F.get(r, i - 1)["h"])
    )
    return F.sort_array(F.transform(_with(ranked, repeated), lambda x: x["at"]))


def n_repeated_words(words: Column) -> Column:
    """Words inside windows of five words that occur at least twice in the text, first occurrences included."""
    windows = F.transform(F.sequence(F.lit(1), F.size(words) - WINDOW + 1), lambda i: F.xxhash64(F.slice(words, i, WINDOW)))
    counted = lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(_with(_repeat_starts(h), _covered))
    return F.when(F.size(words) < WINDOW, 0).otherwise(_with(windows, counted)).cast("long")


def text_measures(docs: DataFrame, *kept: str) -> DataFrame:
    """``(doc_id, source, *kept, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)`` of every row of ``docs``.

    ``word_chars`` counts code points in words, ``n_symbols`` the characters
    ``#*$%&|<>``, and ``n_dup_lines`` the lines with a word that equal an
    earlier line of the text. A null text has no words and no lines.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
    return docs.select(
        "doc_id",
        "source",
        *kept,
        _with(
            words_of(text),
            lambda w: F.struct(F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"), n_repeated_words(w).alias("n_repeat_words")),
        ).alias("words"),
        F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        _with(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines"),
    ).select("doc_id", "source", *kept, "words.n_words", "words.word_chars", "n_symbols", "n_dup_lines", "words.n_repeat_words")


def _line_key(source: Column, line: Column) -> Column:
    """Hash of a host and a line in lower case with single spaces; null for a line without a word."""
    normal = F.lower(F.trim(F.regexp_replace(line, rf"[{SPACE}]+", " ")))
    return _with(normal, lambda found: F.when(found != "", F.xxhash64(F.coalesce(source, F.lit("")), source.isNull(), found)))


def _common_lines(docs: DataFrame, max_documents: int, max_share: float) -> DataFrame:
    """``(common_id, common)``: keys of the lines of each document that too many documents of its host share."""
    keys = F.array_distinct(F.transform(F.split("text", "\n"), lambda line: _line_key(F.col("source"), line)))
    host = F.xxhash64(F.coalesce("source", F.lit("")), F.col("source").isNull())
    lines = docs.select("doc_id", host.alias("host"), F.xxhash64("text").alias("text_hash"), F.explode(keys).alias("line_key"))
    lines = stored(lines.where("line_key IS NOT NULL"), "document-lines")
    # Equal texts count once, or each copy of a text would make its lines common.
    hosts = lines.select("host", "text_hash").distinct().groupBy("host").agg(F.count("*").alias("host_documents"))
    counts = lines.select("host", "line_key", "text_hash").distinct().groupBy("host", "line_key").agg(F.count("*").alias("documents"))
    common = counts.where(F.col("documents") > max_documents).join(hosts, "host").where(F.col("documents") > max_share * F.col("host_documents")).select("line_key")
    return lines.join(common, "line_key").groupBy(F.col("doc_id").alias("common_id")).agg(F.collect_set("line_key").alias("common"))


def without_common_lines(docs: DataFrame, max_documents: int = 5, max_share: float = 0.1) -> DataFrame:
    """``docs(doc_id, text, source)`` with the lines taken out of ``text`` that many documents of a host share.

    These are lines in more than ``max_documents`` documents and more than
    ``max_share`` of all documents of the host. Equal texts count as one
    document. Lines are compared in lower case with single spaces. All rows and other
    columns are kept. A null ``source`` is a host of its own, and a null text
    stays null.
    """
    common = _common_lines(docs.select("doc_id", "source", "text"), max_documents, max_share)
    both = docs.join(common, docs["doc_id"].eqNullSafe(common["common_id"]), "left")
    own = F.filter(F.split(docs["text"], "\n"), lambda line: ~F.coalesce(F.array_contains(common["common"], _line_key(docs["source"], line)), F.lit(False)))
    left = F.when(common["common"].isNull(), docs["text"]).otherwise(F.array_join(own, "\n"))
    return both.select(*(left.alias("text") if c == "text" else docs[c] for c in docs.columns))


def quality_verdicts(docs: DataFrame, max_documents: int = 5, min_left: float = 0.5, max_share: float = 0.1) -> DataFrame:
    """The measures of every row of ``docs(doc_id, text, source)`` with ``base_failed``, ``furniture`` and ``kept``.

    A document fails the base rules with fewer than 10 words or with over 20 %
    of its words in repeated windows. It is kept if it passes them and
    ``without_common_lines`` leaves at least ``min_left`` of its words;
    ``furniture`` is the number of words that go.
    """
    left = without_common_lines(text_measures(docs, "text"), max_documents, max_share)
    left = left.withColumn("left", F.size(words_of(F.coalesce("text", F.lit(""))))).drop("text")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (
        left.withColumn("furniture", F.col("n_words") - F.col("left"))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("left") >= min_left * F.col("n_words")))
        .drop("left")
    )
