"""Column expressions over free text.

Every function here returns a ``Column`` built from Spark's built-in
expressions, so it runs inside whole-stage code generation and never leaves
the JVM. Tokens are the pieces of a line between U+0020 spaces: repeated,
leading and trailing spaces give empty tokens, and tabs or punctuation stay
inside the token they touch.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = " "

# Java regular expressions: \p{Nd} is the Unicode "decimal digit" category and
# \A / \z anchor the whole input (unlike $, which also matches before a final
# line break).
ENDS_WITH_DIGIT = r"\p{Nd}\z"
MAX_INTEGER_DIGITS = 38
ALL_DIGITS = r"\A\p{Nd}{1,%d}\z" % MAX_INTEGER_DIGITS
PLAIN_VOWELS = "[aeiou]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_tokens(text: Column | str) -> Column:
    """Array of the space-separated tokens of ``text``, empty tokens kept.

    A line with k spaces gives k + 1 tokens and an empty line one empty
    token, so joining the tokens with single spaces gives the line back.
    """
    return F.split(_col(text), SPACE, -1)


def split_on(text: Column | str, delimiter: str) -> Column:
    """Split on a literal delimiter, empty pieces kept.

    The delimiter is quoted with \\Q...\\E because Spark's ``split`` takes a
    Java regular expression.
    """
    return F.split(_col(text), "\\Q" + delimiter + "\\E", -1)


def ends_with_digit(token: Column | str) -> Column:
    """True when the last character is a Unicode decimal digit (category Nd).

    "42", "abc12" and "a٣" match; "x9,", "²" and a digit followed
    by a tab do not.
    """
    return _col(token).rlike(ENDS_WITH_DIGIT)


def is_unsigned_integer(token: Column | str) -> Column:
    """True for 1 to 38 Unicode decimal digits and nothing else."""
    return _col(token).rlike(ALL_DIGITS)


@lru_cache(maxsize=1)
def _digit_translation() -> tuple[str, str]:
    """Every decimal digit code point paired with its ASCII digit.

    Built from the Unicode database by rule (category Nd), so scripts such as
    Arabic-Indic or Devanagari digits parse to the same integers.
    """
    source, target = [], []
    for cp in range(sys.maxunicode + 1):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd" and not ch.isascii():
            source.append(ch)
            target.append(str(unicodedata.decimal(ch)))
    return "".join(source), "".join(target)


def ascii_digits(token: Column | str) -> Column:
    """Rewrite every decimal digit of any script as its ASCII digit."""
    source, target = _digit_translation()
    return F.translate(_col(token), source, target)


def unsigned_integer_value(token: Column | str) -> Column:
    """The integer a digit token spells, as ``decimal(38,0)``; null otherwise.

    Leading zeros are allowed ("007" is 7). Signs, points, superscripts and
    tokens longer than 38 digits give null.
    """
    tok = _col(token)
    return F.when(is_unsigned_integer(tok), ascii_digits(tok).try_cast("decimal(38,0)"))


def vowel_count(token: Column | str) -> Column:
    """Number of plain vowels a, e, i, o, u in the lower-cased token.

    Accented vowels do not count, so "São" has one and "" has none.
    """
    return F.regexp_count(F.lower(_col(token)), F.lit(PLAIN_VOWELS)).cast("bigint")


def nonspace_length(text: Column | str) -> Column:
    """Number of code points of ``text`` other than U+0020 (tabs count)."""
    return F.length(F.replace(_col(text), F.lit(SPACE), F.lit(""))).cast("bigint")


def contains_ignoring_case(token: Column | str, keyword: str) -> Column:
    """True when the upper-cased token contains the upper-cased keyword."""
    return F.upper(_col(token)).contains(keyword.upper())


def in_vocabulary_ignoring_case(token: Column | str, vocabulary) -> Column:
    """True when the lower-cased token is one of ``vocabulary`` (lower-cased)."""
    words = sorted({w.lower() for w in vocabulary})
    return F.lower(_col(token)).isin(words)


def hashtags(text: Column | str) -> Column:
    """Distinct hashtags of a text in lower case, without their ``#``: letters, marks, digits and underscores after it."""
    found = F.regexp_extract_all(_col(text), F.lit(r"#([\p{L}\p{M}\p{Nd}_]+)"), F.lit(1))
    return F.array_distinct(F.transform(found, F.lower))


def mentions(text: Column | str) -> Column:
    """Distinct authors mentioned in a text in lower case, without their ``@``: letters, marks, digits and underscores after it."""
    found = F.regexp_extract_all(_col(text), F.lit(r"@([\p{L}\p{M}\p{Nd}_]+)"), F.lit(1))
    return F.array_distinct(F.transform(found, F.lower))
