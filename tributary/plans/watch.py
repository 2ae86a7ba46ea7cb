"""Watching the line feed for words of a list that people edit while the job runs.

The list is a file or folder of JSON lines, ``{"word": ..., "from": ..., "until": ...}``: a word in lower
case and the time in which it is watched. Every micro-batch reads it again. Counts are kept
per slide, so the windows, those without an occurrence included, can be made
at any time and late lines still count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tributary.functions.timing import pane_index
from tributary.operators import text, windows
from tributary.sources.streams import read_line_feed
from tributary.sources.tables import stream_source
from tributary.streaming import sinks
from tributary.streaming.workspace import new_run_folder, run_folders

WATCHED = "word string, `from` timestamp, until timestamp"
WINDOW = (30, 2)  # seconds: window size, slide
WORDS = (
    ("flamengo", "2024-05-06T09:00:00Z", "2024-05-06T11:00:00Z"),
    ("gol", "2024-05-06T09:30:00Z", "2024-05-06T10:30:00Z"),
    ("grêmio", "2024-05-06T10:00:00Z", "2024-05-06T11:00:00Z"),
)


def read_watch_list(spark: SparkSession, path: str) -> DataFrame:
    """The watch list as it is now; lines that can't be read are left out."""
    return spark.read.schema(WATCHED).json(path).where("word IS NOT NULL AND `from` < until")


def watched_word_counts_job(
    spark: SparkSession, source: str, watch_list: str, output: str, checkpoint: str,
    trigger: str | None = "2 seconds", file_format: str = "text", file_glob: str | None = None,
    rows: int = 10, view: str = "watched_word_counts",
) -> StreamingQuery:
    """Stream job: count the words of a watch list in sliding windows, zeros included.

    A change of the list holds for the lines that arrive after it. After each
    batch the newest ``rows`` counts are printed, and ``global_temp.<view>`` has all of them for the
    session's queries; ``read_watched_word_counts`` reads them anywhere.
    """
    feed = read_line_feed(spark, source, file_format, file_glob)

    def write(batch: DataFrame, batch_id: int) -> None:
        watched = read_watch_list(batch.sparkSession, watch_list)
        tokens = text.tokens(batch, keep=("ts",)).select("ts", F.lower("token").alias("word"))
        during = (tokens["word"] == watched["word"]) & (tokens["ts"] >= watched["from"]) & (tokens["ts"] < watched["until"])
        panes = windows.pane_counts(tokens.join(watched, during, "left_semi"), "ts", ["word"], WINDOW[1])
        folder = f"{sinks.BATCH_COLUMN}={batch_id}"
        panes.write.mode("overwrite").parquet(f"{output}/counts/{folder}")
        batch.agg(F.max("ts").alias("newest")).write.mode("overwrite").parquet(f"{output}/clock/{folder}")
        counts = read_watched_word_counts(batch.sparkSession, output, watch_list)
        counts.createOrReplaceGlobalTempView(view)
        counts.orderBy(F.desc("window_end"), "word").show(rows, truncate=False)

    return sinks.write_batches(feed, write, checkpoint, trigger)


def read_watched_word_counts(spark: SparkSession, output: str, watch_list: str) -> DataFrame:
    """``(window_end, word, n)`` for every watched word and window that ends while it is watched, up to the newest line's first one."""
    size, slide = WINDOW
    newest = spark.read.parquet(f"{output}/clock").agg(F.max(pane_index("newest", slide))).first()[0]
    first, last = pane_index("from", slide) + 1, F.least(pane_index("until", slide), F.lit(newest) + 1)
    ends = read_watch_list(spark, watch_list).where(first <= last).select("word", F.explode(F.sequence(first, last)).alias("end"))
    grid = ends.select(F.timestamp_seconds(F.col("end") * slide).alias("window_end"), "word").distinct()
    counts = windows.window_counts(spark.read.parquet(f"{output}/counts"), ["word"], size, slide)
    return grid.join(counts, ["window_end", "word"], "left").select("window_end", "word", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def watched_word_counts(spark: SparkSession, tables_dir: str, words: tuple[tuple[str, str, str], ...] = WORDS) -> DataFrame:
    """Counts of three watched words per 30-second window every 2 seconds, zeros included, via the stream job."""
    out, ckpt = run_folders(spark, "watched_word_counts")
    watch_list = new_run_folder(spark, "watch-list")
    spark.createDataFrame(words, "word string, `from` string, until string").write.json(watch_list)
    src, glob = stream_source(spark, tables_dir, "text_lines")
    sinks.run_to_end(watched_word_counts_job(spark, src, watch_list, out, ckpt, trigger="available-now", file_format="parquet", file_glob=glob))
    return read_watched_word_counts(spark, out, watch_list)
