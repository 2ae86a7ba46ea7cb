"""Tokenising and counting lines of text.

All operators work on a batch table or a stream alike: they are made of
``explode``, ``where``, ``select`` and ``groupBy``. Tokens are the pieces
between U+0020 spaces (see ``tributary.functions.text``).

Scale notes: a long line becomes many rows inside the task that read it;
counts per token use a partial hash aggregate before the shuffle, so a token
making up a third of the feed sends one partial count per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tributary.functions.text import (
    ends_with_digit,
    is_unsigned_integer,
    nonspace_length,
    split_on,
    split_tokens,
    unsigned_integer_value,
    vowel_count,
)


def line_tokens(df: DataFrame, text: str = "value", keep: tuple[str, ...] = ("ts",)) -> DataFrame:
    """One row per token of every line: the ``keep`` columns, ``position`` and ``token``.

    Position 0 is the first token. Joining a line's tokens in position order
    with single spaces gives the line back.
    """
    return df.select(
        *keep, F.posexplode(split_tokens(text)).alias("position", "token")
    ).withColumn("position", F.col("position").cast("int"))


def tokens(df: DataFrame, text: str = "value", keep: tuple[str, ...] = (), drop_empty: bool = False) -> DataFrame:
    """One row per token occurrence with the ``keep`` columns."""
    out = df.select(*keep, F.explode(split_tokens(text)).alias("token"))
    if drop_empty:
        out = out.where(F.col("token") != "")
    return out


def digit_suffix_tokens(df: DataFrame, text: str = "value", keep: tuple[str, ...] = ("ts",)) -> DataFrame:
    """Every token whose last character is a Unicode decimal digit, repeats kept."""
    return tokens(df, text, keep).where(ends_with_digit("token"))


def nonspace_line_length(df: DataFrame, text: str = "value", keep: tuple[str, ...] = ("ts",)) -> DataFrame:
    """Each line with ``n_chars``, its number of characters other than U+0020."""
    return df.select(*keep, F.col(text), nonspace_length(text).alias("n_chars"))


def vowel_histogram(df: DataFrame, text: str = "value") -> DataFrame:
    """Token occurrences grouped by their number of plain vowels.

    On a stream this is a running histogram (``complete`` or ``update`` mode).
    """
    return (
        tokens(df, text)
        .groupBy(vowel_count("token").alias("n_vowels"))
        .agg(F.count(F.lit(1)).alias("n_words"))
    )


def token_counts(df: DataFrame, text: str = "value", drop_empty: bool = False) -> DataFrame:
    """Occurrences of each distinct token, compared exactly (``token``, ``n``)."""
    return tokens(df, text, drop_empty=drop_empty).groupBy("token").agg(F.count(F.lit(1)).alias("n"))


def top_tokens(df: DataFrame, text: str = "value", k: int = 20) -> DataFrame:
    """The ``k`` most frequent non-empty tokens with ``position`` (1 = most frequent).

    Ties go to the token that sorts first by code point (Spark compares
    strings by their UTF-8 bytes, which is code-point order).
    """
    order = [F.col("n").desc(), F.col("token").asc()]
    top = token_counts(df, text, drop_empty=True).orderBy(*order).limit(k)
    # The window only numbers the k rows left after the limit.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"), "token", "n"
    )


def numeric_tokens(df: DataFrame, text: str = "value", keep: tuple[str, ...] = ("ts",)) -> DataFrame:
    """Every all-digit token (at most 38 digits) with its value as ``decimal(38,0)``."""
    # The digit test runs first, so the conversion runs only on number tokens.
    return (
        tokens(df, text, keep)
        .where(is_unsigned_integer("token"))
        .select(*keep, "token", unsigned_integer_value("token").alias("number"))
    )


def delimited_piece_counts(df: DataFrame, text: str, delimiter: str = ",", name: str = "word") -> DataFrame:
    """Occurrences of each piece of ``text`` split at ``delimiter``.

    Pieces keep their spaces and punctuation; an empty text gives one empty
    piece and a null text none.
    """
    pieces = df.select(F.explode(split_on(text, delimiter)).alias(name))
    return pieces.groupBy(name).agg(F.count(F.lit(1)).alias("n"))
