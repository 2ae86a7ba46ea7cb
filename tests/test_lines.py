import datetime as dt
import time
import unicodedata
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.conftest import tables
from tributary.functions import text as tf
from tributary.operators import text, windows
from tributary.plans import lines

EXACT = [
    "line_tokens",
    "digit_suffix_tokens",
    "nonspace_line_length",
    "vowel_histogram",
    "running_word_counts",
    "top_tokens",
    "ingest_text_lines",
    "club_window_counts",
    "club_window_counts_with_zeros",
    "info_window_counts",
    "info_window_counts_with_zeros",
    "info_window_total",
]


def _feed_rows(scale):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    return con.execute(
        f"SELECT value, epoch_us(ts) FROM read_parquet('{tables(scale)}/text_lines.parquet')"
    ).fetchall()


def _python_number(token):
    if token and len(token) <= 38 and all(unicodedata.category(c) == "Nd" for c in token):
        return int("".join(str(unicodedata.decimal(c)) for c in token))
    return None


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_numeric_tokens_match_python_model(spark, scale):
    expected = Counter()
    for value, _ in _feed_rows(scale):
        for tok in value.split(" "):
            num = _python_number(tok)
            if num is not None:
                expected[(tok, num)] += 1
    got = Counter((r.token, int(r.number)) for r in lines.numeric_tokens(spark, tables(scale)).collect())
    assert got == expected and sum(expected.values()) > 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_number_window_mean_matches_python_model(spark, scale):
    sums, counts = defaultdict(int), defaultdict(int)
    for value, us in _feed_rows(scale):
        pane = us // 3_000_000
        for tok in value.split(" "):
            num = _python_number(tok)
            if num is None:
                continue
            for i in range(1, 6):
                end = (pane + i) * 3
                sums[end] += num
                counts[end] += 1
    got = {
        int(r.window_end.replace(tzinfo=dt.timezone.utc).timestamp()): r
        for r in lines.number_window_mean(spark, tables(scale)).collect()
    }
    assert set(got) == set(sums)
    for end, r in got.items():
        assert r.n_numbers == counts[end]
        assert int(r.sum_value) == sums[end]
        # Python's integer division is correctly rounded: the nearest double.
        assert r.mean_value == sums[end] / counts[end]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_heavy_tokens_within_bounds(spark, scale):
    counts = Counter()
    for value, _ in _feed_rows(scale):
        counts.update(t for t in value.split(" ") if t)
    total = sum(counts.values())
    got = {r.token: r.n for r in lines.approx_heavy_tokens(spark, tables(scale)).collect()}
    for tok, n in counts.items():
        if n >= 0.01 * total:
            assert tok in got
    for tok, n in got.items():
        assert counts[tok] >= 0.005 * total
        assert abs(n - counts[tok]) <= 0.001 * total


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_tokens_by_window_within_bounds(spark, scale):
    per_window = defaultdict(list)
    for value, us in _feed_rows(scale):
        per_window[us // 60_000_000 * 60].extend(t for t in value.split(" ") if t)
    got = lines.approx_distinct_tokens_by_window(spark, tables(scale)).collect()
    assert len(got) == len([w for w, t in per_window.items() if t])
    for r in got:
        toks = per_window[int(r.window_start.replace(tzinfo=dt.timezone.utc).timestamp())]
        assert r.n_tokens == len(toks)
        exact = len(set(toks))
        assert abs(r.n_distinct - exact) <= 0.05 * exact


# Hand-built lines covering the documented token rules.
def _line_df(spark, rows):
    return spark.createDataFrame(
        [(v, dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=s)) for v, s in rows],
        "value string, ts timestamp",
    )


def test_tokens_keep_empties_and_round_trip(spark):
    values = ["", "a  b ", "x\ty", " "]
    df = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "value string, ts bigint")
    by_line = defaultdict(list)
    for r in text.line_tokens(df).collect():
        by_line[r.ts].append((r.position, r.token))
    for i, v in enumerate(values):
        assert " ".join(t for _, t in sorted(by_line[i])) == v
    assert by_line[0] == [(0, "")] and len(by_line[3]) == 2


def test_digit_suffix_rules(spark):
    df = _line_df(spark, [("qwe4 des11 cvb0", 0), ("a1b 42 x9, a٣ 42 ² 7\t", 0)])
    got = [r.token for r in text.digit_suffix_tokens(df).collect()]
    assert sorted(got) == sorted(["qwe4", "des11", "cvb0", "42", "a٣", "42"])


def test_nonspace_length_example(spark):
    df = _line_df(spark, [("bom  dia\tx", 0), ("", 0), ("Streaming de dados", 0), ("a😀", 0)])
    got = {r.value: r.n_chars for r in text.nonspace_line_length(df).collect()}
    assert got == {"bom  dia\tx": 8, "": 0, "Streaming de dados": 16, "a😀": 2}


def test_vowel_histogram_examples(spark):
    df = _line_df(spark, [("casa árvore Uí", 0)])
    assert {r.n_vowels: r.n_words for r in text.vowel_histogram(df).collect()} == {1: 1, 2: 2}
    df = _line_df(spark, [("São  grêmio", 0)])
    assert {r.n_vowels: r.n_words for r in text.vowel_histogram(df).collect()} == {0: 1, 1: 1, 2: 1}


def test_unsigned_integer_rules(spark):
    toks = ["007", "٤٢", "1.5", "-5", "+7", "12,5", "1e3", "²", "9" * 38, "9" * 39, ""]
    df = spark.createDataFrame([(t,) for t in toks], "token string")
    got = {r.token: r.v for r in df.select("token", tf.unsigned_integer_value("token").alias("v")).collect()}
    assert int(got["007"]) == 7 and int(got["٤٢"]) == 42 and int(got["9" * 38]) == int("9" * 38)
    assert all(got[t] is None for t in ["1.5", "-5", "+7", "12,5", "1e3", "²", "9" * 39, ""])


def test_info_windows_example_with_zeros(spark):
    df = _line_df(spark, [("INFO info", 0), ("INFO information warn", 3)])
    hits = text.tokens(df, keep=("ts",)).where(tf.contains_ignoring_case("token", "INFO"))
    counts = windows.sliding_counts_panes(hits, "ts", ["token"], 20, 2)
    rows = {(int(r.window_end.replace(tzinfo=dt.timezone.utc).timestamp()) - 1704067200, r.token): r.n for r in counts.collect()}
    assert rows[(2, "INFO")] == 1 and rows[(4, "INFO")] == 2 and rows[(22, "INFO")] == 1
    assert (22, "info") not in rows and rows[(22, "information")] == 1
    assert len(rows) == 31
    filled = windows.fill_missing_windows(counts, "token", 2).collect()
    assert len(filled) == 32
    zero = [r for r in filled if r.n == 0]
    assert len(zero) == 1 and zero[0].token == "info"


def test_club_vocabulary_case_kept(spark):
    df = _line_df(spark, [("Flamengo flamengo são paulo atletico-mg GRÊMIO santos,", 0)])
    got = Counter(r.token for r in text.tokens(df).where(tf.in_vocabulary_ignoring_case("token", lines.CLUB_NAMES)).collect())
    assert got == Counter({"Flamengo": 1, "flamengo": 1, "GRÊMIO": 1})


def test_nearest_double_quotient_is_correctly_rounded(spark):
    from decimal import Decimal

    from tributary.functions.money import nearest_double_quotient

    # Made-up totals and counts: large, tiny, exact, negative and near-tie quotients.
    pairs = [(16, 3), (1, 3), (2, 3), (10**17 + 1, 7), (99999999999999999, 3), (10**37 + 123456789, 9),
             (2**53 + 1, 2), (2**54 + 3, 2), (-7, 2), (0, 5), (123456789012345678901234567890, 97),
             (9007199254740993, 1), (45, 6), (10**38 - 1, 1), (10**38 - 1, 3), (10**38 - 1, 9223372036854775807),
             (12345678901234567890123456789012345678, 1234567)]
    df = spark.createDataFrame([(Decimal(t), n) for t, n in pairs], "t decimal(38,0), n bigint")
    got = [r.q for r in df.select(nearest_double_quotient(F.col("t"), F.col("n")).alias("q")).collect()]
    assert got == [t / n for t, n in pairs]


def test_lines_are_stamped_with_the_time_of_their_batch(spark):
    start = time.time()
    found = lines.stamp_arrival_time(spark, tables("odd")).collect()
    assert all(start - 1 <= r["received_at"].timestamp() <= time.time() + 1 for r in found)
    assert sorted(r["value"] for r in found) == sorted(r["value"] for r in lines.ingest_text_lines(spark, tables("odd")).collect())
