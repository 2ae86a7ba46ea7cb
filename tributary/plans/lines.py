"""Queries and stream jobs over a feed of text lines (``value``, ``ts``).

The feed is what a socket receiver or a folder of text files delivers: one
row per line with its arrival time. Tables queries read the ``text_lines``
table; the ``*_job`` functions are the stream entry points, taking a line
source (``host:port`` or a folder) and output locations, and the queries that
are stream jobs run them to the end of the table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tributary.functions.money import nearest_double_quotient
from tributary.functions.text import contains_ignoring_case, in_vocabulary_ignoring_case
from tributary.functions.timing import tumbling_start
from tributary.operators import sketches, text, windows
from tributary.sources import streams as stream_sources
from tributary.sources.streams import read_line_feed
from tributary.sources.tables import read_table, stream_source
from tributary.streaming import sinks
from tributary.streaming.workspace import checkpointed, run_folders

TABLE = "text_lines"

# Football club names matched by club_window_counts, lower-cased, with and
# without accents; two-word names can never equal a single token.
CLUB_NAMES = (
    "américa-mg", "america-mg", "atlético", "atletico", "atlético-go", "atletico-go",
    "atlético-mg", "bahia", "bragantino", "ceará", "ceara", "chapecoense", "corinthians",
    "cuiabá", "cuiaba", "flamengo", "fortaleza", "fluminense", "grêmio", "gremio",
    "internacional", "juventude", "palmeiras", "santos", "são paulo", "sao paulo", "sport",
)
CLUB_WINDOW = (30, 2)  # seconds: window size, slide
INFO_KEYWORD = "INFO"
INFO_WINDOW = (20, 2)
NUMBER_WINDOW = (15, 3)
MINUTE = 60


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TABLE)


def _table_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    src, glob = stream_source(spark, tables_dir, TABLE)
    return read_line_feed(spark, src, file_format="parquet", file_glob=glob)


def _feed(spark: SparkSession, source: str, file_format: str, file_glob: str | None) -> DataFrame:
    return read_line_feed(spark, source, file_format=file_format, file_glob=file_glob)


# ---------------------------------------------------------------- tokens

def line_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per space-separated token of every line, with its position."""
    return text.line_tokens(_lines(spark, tables_dir))


def numeric_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every all-digit token with the integer it spells."""
    return text.numeric_tokens(_lines(spark, tables_dir))


def top_tokens(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k most frequent non-empty tokens."""
    return text.top_tokens(_lines(spark, tables_dir), k=k)


def approx_heavy_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens making up at least 1% of all non-empty tokens, with estimated counts."""
    toks = text.tokens(_lines(spark, tables_dir), drop_empty=True)
    return sketches.heavy_hitters(toks, "token", min_share=0.01)


def approx_distinct_tokens_by_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per one-minute window: exact token count and estimated distinct tokens."""
    toks = text.tokens(_lines(spark, tables_dir), keep=("ts",), drop_empty=True)
    return toks.groupBy(tumbling_start("ts", MINUTE).alias("window_start")).agg(
        F.count(F.lit(1)).alias("n_tokens"),
        sketches.distinct_sketch_estimate("token").alias("n_distinct"),
    )


# ---------------------------------------------------------------- windows

def _club_tokens(df: DataFrame) -> DataFrame:
    return text.tokens(df, keep=("ts",)).where(in_vocabulary_ignoring_case("token", CLUB_NAMES))


def _info_tokens(df: DataFrame, keyword: str = INFO_KEYWORD) -> DataFrame:
    return text.tokens(df, keep=("ts",)).where(contains_ignoring_case("token", keyword))


def _number_tokens(df: DataFrame) -> DataFrame:
    return text.numeric_tokens(df).select("ts", "number")


def club_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Club-name token counts over 30-second windows every 2 seconds."""
    size, slide = CLUB_WINDOW
    return windows.sliding_counts_panes(_club_tokens(_lines(spark, tables_dir)), "ts", ["token"], size, slide)


def club_window_counts_with_zeros(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Club window counts plus 0 rows for windows a name skips after first appearing."""
    counts = checkpointed(club_window_counts(spark, tables_dir))
    return windows.fill_missing_windows(counts, "token", CLUB_WINDOW[1])


def info_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts per spelling of tokens containing INFO, 20-second windows every 2 seconds."""
    size, slide = INFO_WINDOW
    return windows.sliding_counts_panes(_info_tokens(_lines(spark, tables_dir)), "ts", ["token"], size, slide)


def info_window_counts_with_zeros(spark: SparkSession, tables_dir: str) -> DataFrame:
    """INFO window counts plus 0 rows for windows a spelling skips after first appearing."""
    counts = checkpointed(info_window_counts(spark, tables_dir))
    return windows.fill_missing_windows(counts, "token", INFO_WINDOW[1])


def info_window_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens containing INFO per 20-second window every 2 seconds, spellings summed."""
    size, slide = INFO_WINDOW
    return windows.sliding_counts_panes(_info_tokens(_lines(spark, tables_dir)), "ts", [], size, slide)


def number_window_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, exact sum and mean of integer tokens per 15-second window every 3 seconds."""
    size, slide = NUMBER_WINDOW
    sums = windows.sliding_sum_panes(_number_tokens(_lines(spark, tables_dir)), "ts", "number", size, slide)
    return _number_means(sums)


def _number_means(sums: DataFrame) -> DataFrame:
    total = F.col("total").cast("decimal(38,0)")
    return sums.select(
        "window_end",
        F.col("n").alias("n_numbers"),
        total.alias("sum_value"),
        nearest_double_quotient(total, F.col("n")).alias("mean_value"),
    )


# ---------------------------------------------------------------- stream jobs

def digit_suffix_tokens_job(
    spark: SparkSession, source: str, output: str, checkpoint: str,
    trigger: str | None = "available-now", file_format: str = "text", file_glob: str | None = None,
) -> StreamingQuery:
    """Stream job: append every token ending in a digit (with its line's ts) to files."""
    rows = text.digit_suffix_tokens(_feed(spark, source, file_format, file_glob))
    return sinks.append_files(rows, output, checkpoint, trigger=trigger)


def nonspace_line_length_job(
    spark: SparkSession, source: str, output: str, checkpoint: str,
    trigger: str | None = "available-now", file_format: str = "text", file_glob: str | None = None,
) -> StreamingQuery:
    """Stream job: append each line with its count of non-space characters to files."""
    rows = text.nonspace_line_length(_feed(spark, source, file_format, file_glob))
    return sinks.append_files(rows, output, checkpoint, trigger=trigger)


def vowel_histogram_job(
    spark: SparkSession, source: str, output: str, checkpoint: str,
    trigger: str | None = "available-now", file_format: str = "text", file_glob: str | None = None,
) -> StreamingQuery:
    """Stream job: running vowel histogram, written anew after each batch; ``sinks.read_replaced_table`` reads the current one."""
    hist = text.vowel_histogram(_feed(spark, source, file_format, file_glob))
    return sinks.replaced_table(hist, output, checkpoint, trigger=trigger)


def batch_preview_job(
    spark: SparkSession, source: str, output: str, checkpoint: str,
    trigger: str | None = "available-now", file_format: str = "text", file_glob: str | None = None,
    rows: int = 10,
) -> StreamingQuery:
    """Stream job: show the first tokens ending in a digit of every batch on the console, and keep them."""
    found = text.digit_suffix_tokens(_feed(spark, source, file_format, file_glob))
    return sinks.preview_table(found, output, checkpoint, rows=rows, trigger=trigger)


def print_digit_suffix_tokens_job(
    spark: SparkSession, source: str, checkpoint: str,
    trigger: str | None = "5 seconds", file_format: str = "text", file_glob: str | None = None,
    rows: int = 10,
) -> StreamingQuery:
    """Stream job: only print the first tokens ending in a digit of every batch."""
    return sinks.console(text.digit_suffix_tokens(_feed(spark, source, file_format, file_glob)), checkpoint, rows, trigger)


def running_word_counts_job(
    spark: SparkSession, source: str, output: str, checkpoint: str,
    trigger: str | None = "available-now", file_format: str = "text", file_glob: str | None = None,
) -> StreamingQuery:
    """Stream job: running count per token, each batch's changed counts to a changelog."""
    counts = text.token_counts(_feed(spark, source, file_format, file_glob))
    return sinks.changelog_table(counts, output, checkpoint, output_mode="update", trigger=trigger)


def ingest_text_lines_job(
    spark: SparkSession, source: str, table_path: str, checkpoint: str,
    trigger: str | None = "available-now", file_format: str = "text", file_glob: str | None = None,
) -> StreamingQuery:
    """Stream job: append every line, unchanged, to a parquet table, exactly once."""
    return sinks.append_files(_feed(spark, source, file_format, file_glob), table_path, checkpoint, trigger=trigger)


def _timed_feed(
    spark: SparkSession, source: str, file_format: str, file_glob: str | None, lateness: str | None
) -> DataFrame:
    """The line feed with its event-time watermark set on every line.

    Without ``lateness`` every line counts, however late, and the state keeps
    all windows. With it, windows that far behind the newest line are dropped
    from the state, and so are lines that come later. The watermark sits before
    any filter, so lines that match nothing still move the clock forward.
    """
    feed = _feed(spark, source, file_format, file_glob)
    return feed.withWatermark("ts", lateness) if lateness else feed


def _pane_job(panes: Callable[[DataFrame], DataFrame], feed: DataFrame, output: str, checkpoint: str, trigger: str | None) -> StreamingQuery:
    """Keep what ``panes`` gives for each micro-batch in its own ``batch_id=N`` folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        panes(batch).write.mode("overwrite").parquet(f"{output}/{sinks.BATCH_COLUMN}={batch_id}")

    return sinks.write_batches(feed, write, checkpoint, trigger)


def club_window_counts_job(
    spark: SparkSession, source: str, output: str, checkpoint: str,
    trigger: str | None = "2 seconds", file_format: str = "text", file_glob: str | None = None,
) -> StreamingQuery:
    """Stream job: club-name counts per slide, late lines included; ``read_club_window_counts`` gives the current windows."""
    panes = lambda lines: windows.pane_counts(_club_tokens(lines), "ts", ["token"], CLUB_WINDOW[1])
    return _pane_job(panes, _feed(spark, source, file_format, file_glob), output, checkpoint, trigger)


def read_club_window_counts(spark: SparkSession, output: str, zeros: bool = False) -> DataFrame:
    """Current window counts of ``club_window_counts_job``, with ``zeros`` also for windows a name skips after first appearing."""
    counts = windows.window_counts(spark.read.parquet(output), ["token"], *CLUB_WINDOW)
    return windows.fill_missing_windows(counts, "token", CLUB_WINDOW[1]) if zeros else counts


def info_window_counts_job(
    spark: SparkSession, source: str, output: str, checkpoint: str,
    trigger: str | None = "2 seconds", file_format: str = "text", file_glob: str | None = None,
    keyword: str = INFO_KEYWORD,
) -> StreamingQuery:
    """Stream job: keyword counts per spelling and slide, late lines included; ``read_info_window_counts`` gives the current windows."""
    panes = lambda lines: windows.pane_counts(_info_tokens(lines, keyword), "ts", ["token"], INFO_WINDOW[1])
    return _pane_job(panes, _feed(spark, source, file_format, file_glob), output, checkpoint, trigger)


def read_info_window_counts(spark: SparkSession, output: str, zeros: bool = False) -> DataFrame:
    """Current window counts of ``info_window_counts_job``, with ``zeros`` also for windows a spelling skips after first appearing."""
    counts = windows.window_counts(spark.read.parquet(output), ["token"], *INFO_WINDOW)
    return windows.fill_missing_windows(counts, "token", INFO_WINDOW[1]) if zeros else counts


def number_window_mean_job(
    spark: SparkSession, source: str, output: str, checkpoint: str,
    trigger: str | None = "3 seconds", file_format: str = "text", file_glob: str | None = None,
) -> StreamingQuery:
    """Stream job: count and exact sum of integer tokens per slide; ``read_number_window_mean`` gives the current windows."""
    panes = lambda lines: windows.pane_sums(_number_tokens(lines), "ts", "number", NUMBER_WINDOW[1])
    return _pane_job(panes, _feed(spark, source, file_format, file_glob), output, checkpoint, trigger)


def read_number_window_mean(spark: SparkSession, output: str) -> DataFrame:
    """Current window means of ``number_window_mean_job``."""
    return _number_means(windows.window_sums(spark.read.parquet(output), *NUMBER_WINDOW))


def service_error_rates_job(
    spark: SparkSession, source: str, output: str, checkpoint: str,
    trigger: str | None = "5 seconds", file_format: str = "text", file_glob: str | None = None,
    lateness: str | None = None,
) -> StreamingQuery:
    """Stream job: log lines, errors and warnings per service and five minutes, updated after each batch.

    A log line is a level, a clock time and a service, separated by spaces.
    """
    pieces = F.split("value", " ")
    logs = _timed_feed(spark, source, file_format, file_glob, lateness).select(
        "ts", F.upper(F.get(pieces, F.lit(0))).alias("level"), F.get(pieces, F.lit(1)).alias("clock"), F.get(pieces, F.lit(2)).alias("service")
    )
    logs = logs.where(F.col("clock").rlike(r"\A[0-9]{2}:[0-9]{2}:[0-9]{2}\z") & (F.col("service") != ""))
    rates = logs.groupBy(F.window("ts", "5 minutes").alias("w"), "service").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("level").contains("ERROR")).alias("n_errors"),
        F.count_if(F.col("level").contains("WARN")).alias("n_warnings"),
    )
    rates = rates.select(F.col("w.start").alias("window_start"), "service", "n_lines", "n_errors", "n_warnings")
    rates = rates.withColumn("error_share", F.col("n_errors") / F.col("n_lines"))
    return sinks.changelog_table(rates, output, checkpoint, output_mode="update", trigger=trigger)


def watermarked_window_counts_job(
    spark: SparkSession, source: str, output: str, checkpoint: str,
    trigger: str | None = "2 seconds", file_format: str = "text", file_glob: str | None = None,
    lateness: str = "1 minute",
) -> StreamingQuery:
    """Stream job: club-name window counts emitted once per window, in append mode.

    A window is written once the watermark (newest event time minus
    ``lateness``) passes its end; lines arriving later than that are dropped
    and the window's state is evicted, so state stays bounded.
    """
    rows = _club_tokens(_timed_feed(spark, source, file_format, file_glob, lateness))
    counts = windows.closed_window_counts(rows, "ts", ["token"], *CLUB_WINDOW)
    return sinks.append_files(counts, output, checkpoint, trigger=trigger)


# ---------------------------------------------------------------- stream queries over the table

def digit_suffix_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens ending in a decimal digit, via the stream job over the whole feed."""
    out, ckpt = run_folders(spark, "digit_suffix_tokens")
    src, glob = stream_source(spark, tables_dir, TABLE)
    sinks.run_to_end(digit_suffix_tokens_job(spark, src, out, ckpt, file_format="parquet", file_glob=glob))
    return spark.read.parquet(out)


def nonspace_line_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line's non-space character count, via the stream job."""
    out, ckpt = run_folders(spark, "nonspace_line_length")
    src, glob = stream_source(spark, tables_dir, TABLE)
    sinks.run_to_end(nonspace_line_length_job(spark, src, out, ckpt, file_format="parquet", file_glob=glob))
    return spark.read.parquet(out)


def vowel_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running vowel histogram over the whole feed, via the stream job."""
    out, ckpt = run_folders(spark, "vowel_histogram")
    src, glob = stream_source(spark, tables_dir, TABLE)
    sinks.run_to_end(vowel_histogram_job(spark, src, out, ckpt, file_format="parquet", file_glob=glob))
    return sinks.read_replaced_table(spark, out)


def running_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running count of every distinct token, via the stream job."""
    out, ckpt = run_folders(spark, "running_word_counts")
    src, glob = stream_source(spark, tables_dir, TABLE)
    sinks.run_to_end(running_word_counts_job(spark, src, out, ckpt, file_format="parquet", file_glob=glob))
    return sinks.read_changelog_latest(spark, out, ["token"])


def ingest_text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table written by the exactly-once ingest job over the whole feed."""
    out, ckpt = run_folders(spark, "ingest_text_lines")
    src, glob = stream_source(spark, tables_dir, TABLE)
    sinks.run_to_end(ingest_text_lines_job(spark, src, out, ckpt, file_format="parquet", file_glob=glob))
    return spark.read.parquet(out)


def service_error_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log lines, errors, warnings and share of errors per service and five minutes, via the stream job."""
    out, ckpt = run_folders(spark, "service_error_rates")
    src, glob = stream_source(spark, tables_dir, TABLE)
    sinks.run_to_end(service_error_rates_job(spark, src, out, ckpt, trigger="available-now", file_format="parquet", file_glob=glob))
    return sinks.read_changelog_latest(spark, out, ["window_start", "service"])


def watermarked_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Club-name window counts emitted once per closed window, late lines dropped.

    Windows that the newest line has not closed yet are not part of the result.
    """
    out, ckpt = run_folders(spark, "watermarked_window_counts")
    src, glob = stream_source(spark, tables_dir, TABLE)
    sinks.run_to_end(
        watermarked_window_counts_job(
            spark, src, out, ckpt, trigger="available-now", file_format="parquet", file_glob=glob
        )
    )
    return spark.read.parquet(out)


def stamp_arrival_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the feed stamped with the time this stream received them."""
    out, ckpt = run_folders(spark, "stamp_arrival_time")
    feed = _table_feed(spark, tables_dir).select("value")
    stamped = stamp_arrival_time_columns(feed)
    sinks.run_to_end(sinks.append_files(stamped, out, ckpt))
    return spark.read.parquet(out)


def stamp_arrival_time_columns(df: DataFrame) -> DataFrame:
    """``value`` and ``received_at``, the processing time of the row's micro-batch."""
    return stream_sources.stamp_arrival_time(df, "received_at")


def batch_preview(spark: SparkSession, tables_dir: str, rows: int = 10) -> DataFrame:
    """The first ``rows`` rows of each micro-batch of the digit-suffix stream job.

    Each micro-batch's preview is also printed to the driver's console.
    """
    out, ckpt = run_folders(spark, "batch_preview")
    src, glob = stream_source(spark, tables_dir, TABLE)
    sinks.run_to_end(batch_preview_job(spark, src, out, ckpt, file_format="parquet", file_glob=glob, rows=rows))
    return spark.read.parquet(out)
