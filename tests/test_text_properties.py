"""Property tests: the text expressions agree with small Python models on generated text.

Each property draws a batch of made-up strings with hypothesis (spaces, tabs, line
breaks, digits of several scripts, superscripts, accented vowels, signs and points) and
checks all of them in one Spark job.
"""

import unicodedata

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tributary.functions import text

ALPHABET = list(" \t\n aeiouAEIOUãéíõúbcxyz0123456789٣٤०۹²³½.,-+")
texts = st.lists(st.text(alphabet=ALPHABET, max_size=30), min_size=1, max_size=60)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _evaluate(spark, values, expression):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    return [r.out for r in df.select("i", expression(F.col("s")).alias("out")).orderBy("i").collect()]


def _python_number(token):
    if token and len(token) <= 38 and all(unicodedata.category(c) == "Nd" for c in token):
        return int("".join(str(unicodedata.decimal(c)) for c in token))
    return None


@SETTINGS
@given(values=texts)
def test_split_matches_python_split_on_spaces(spark, values):
    assert _evaluate(spark, values, text.split_tokens) == [v.split(" ") for v in values]


@SETTINGS
@given(values=texts)
def test_ends_with_digit_matches_unicode_category(spark, values):
    expected = [bool(v) and unicodedata.category(v[-1]) == "Nd" for v in values]
    assert _evaluate(spark, values, text.ends_with_digit) == expected


@SETTINGS
@given(values=texts)
def test_unsigned_integer_value_matches_python(spark, values):
    got = _evaluate(spark, values, text.unsigned_integer_value)
    assert [None if g is None else int(g) for g in got] == [_python_number(v) for v in values]


@SETTINGS
@given(values=texts)
def test_vowel_count_counts_plain_vowels(spark, values):
    expected = [sum(v.lower().count(c) for c in "aeiou") for v in values]
    assert _evaluate(spark, values, text.vowel_count) == expected


@SETTINGS
@given(values=texts)
def test_nonspace_length_leaves_out_spaces_only(spark, values):
    assert _evaluate(spark, values, text.nonspace_length) == [len(v.replace(" ", "")) for v in values]


@SETTINGS
@given(values=texts)
def test_keyword_match_ignores_case(spark, values):
    expected = ["INFO" in v.upper() for v in values]
    assert _evaluate(spark, values, lambda c: text.contains_ignoring_case(c, "info")) == expected
