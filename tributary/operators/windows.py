"""Tumbling and sliding time-window aggregates.

Windows are aligned to the epoch and half open. A sliding window of
``size`` seconds ends at every multiple of ``slide`` seconds.

Rows are always counted per slide-wide pane first. The partial results are
then copied to the ``size / slide`` windows that hold the pane and summed
again. So the copying happens after the data has shrunk to one row per pane and
key, and the fan-out costs little however many rows there are.

* ``*_panes`` do both steps on tables.
* A stream may keep what ``pane_counts`` or ``pane_sums`` give for each of its
  micro-batches. ``window_counts`` and ``window_sums`` make windows of these
  at any time, late rows included, and the stream needs no state.
* ``closed_window_counts`` chains two aggregates in the stream itself and gives
  each window once, when a watermark has passed it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.functions.timing import pane_index, pane_window_ends


def _seconds(n: int) -> str:
    return f"{int(n)} seconds"


def pane_counts(df: DataFrame, ts: str, keys: Sequence[str], slide: int) -> DataFrame:
    """Rows per slide-wide pane and key: ``pane``, keys, ``n``."""
    return df.select(pane_index(ts, slide).alias("pane"), *keys).groupBy("pane", *keys).agg(F.count(F.lit(1)).alias("n"))


def window_counts(panes: DataFrame, keys: Sequence[str], size: int, slide: int, name: str = "n") -> DataFrame:
    """Rows per sliding window and key, from any number of ``pane_counts`` tables together."""
    spread = panes.select(F.explode(pane_window_ends("pane", size, slide)).alias("window_end"), *keys, F.col("n").alias("_n"))
    return spread.groupBy("window_end", *keys).agg(F.sum("_n").cast("bigint").alias(name))


def sliding_counts_panes(
    df: DataFrame,
    ts: str,
    keys: Sequence[str],
    size: int,
    slide: int,
    name: str = "n",
) -> DataFrame:
    """Rows per sliding window and key: ``window_end``, keys, ``name`` (> 0)."""
    return window_counts(pane_counts(df, ts, keys, slide), keys, size, slide, name)


def pane_sums(df: DataFrame, ts: str, value: str, slide: int, keys: Sequence[str] = ()) -> DataFrame:
    """Per pane and key: how many ``value`` aren't null, ``n``, and their sum, ``total``."""
    rows = df.where(F.col(value).isNotNull()).select(pane_index(ts, slide).alias("pane"), *keys, value)
    return rows.groupBy("pane", *keys).agg(F.count(F.lit(1)).alias("n"), F.try_sum(value).alias("total"))


def window_sums(panes: DataFrame, size: int, slide: int, keys: Sequence[str] = ()) -> DataFrame:
    """Count and sum per sliding window and key, from any number of ``pane_sums`` tables together."""
    spread = panes.select(F.explode(pane_window_ends("pane", size, slide)).alias("window_end"), *keys, F.col("n").alias("_n"), F.col("total").alias("_s"))
    return spread.groupBy("window_end", *keys).agg(
        F.sum("_n").cast("bigint").alias("n"), F.when(F.count("_s") == F.count(F.lit(1)), F.try_sum("_s")).alias("total")
    )


def sliding_sum_panes(
    df: DataFrame,
    ts: str,
    value: str,
    size: int,
    slide: int,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Per sliding window (and keys): count of non-null ``value`` and its exact sum.

    Returns ``window_end``, keys, ``n`` and ``total`` (same type as ``value``'s
    sum, so decimals stay exact); a sum too large for it is null.
    """
    return window_sums(pane_sums(df, ts, value, slide, keys), size, slide, keys)


def closed_window_counts(df: DataFrame, ts: str, keys: Sequence[str], size: int, slide: int, name: str = "n") -> DataFrame:
    """Rows per sliding window and key of a stream with a watermark on ``ts``, each window once after the watermark has passed it."""
    panes = df.groupBy(F.window(ts, _seconds(slide)).alias("_pane"), *keys).agg(F.count(F.lit(1)).alias("_n"))
    windows = panes.groupBy(F.window("_pane", _seconds(size), _seconds(slide)).alias("_w"), *keys).agg(F.sum("_n").alias(name))
    return windows.select(F.col("_w.end").alias("window_end"), *keys, name)


def fill_missing_windows(counts: DataFrame, key: str, slide: int, value: str = "n") -> DataFrame:
    """Add ``value`` = 0 rows for every window end a key skips after it first appears.

    For each key the ends run from its first ``window_end`` to the last
    ``window_end`` of the whole table, every ``slide`` seconds. The last end
    is one scalar, computed first; the grid of (key, end) pairs is exactly
    the output's size, and a left join of the grid with the counts fills the
    zeros.
    """
    last_end_us = counts.agg(F.max(F.unix_micros("window_end"))).first()[0]
    if last_end_us is None:
        return counts
    firsts = counts.groupBy(key).agg(F.min("window_end").alias("_first"))
    grid = firsts.select(
        key,
        F.explode(
            F.sequence(F.col("_first"), F.timestamp_micros(F.lit(last_end_us)), F.expr(f"INTERVAL {int(slide)} SECONDS"))
        ).alias("window_end"),
    )
    joined = grid.join(counts, ["window_end", key], "left")
    return joined.select("window_end", key, F.coalesce(F.col(value), F.lit(0)).cast("bigint").alias(value))


def sliding_totals_panes(
    df: DataFrame,
    ts: str,
    keys: Sequence[str],
    size: int,
    slide: int,
    metrics: dict[str, Column],
) -> DataFrame:
    """Per sliding window and key: the sum of each metric expression.

    ``metrics`` maps output names to per-row expressions (use ``F.lit(1)`` for
    a row count). Sums are taken per pane first, then per window, and only
    windows holding at least one row appear.
    """
    pane_cols = [F.sum(expr).alias("_p_" + name) for name, expr in metrics.items()]
    panes = df.groupBy(pane_index(ts, slide).alias("_pane"), *keys).agg(*pane_cols)
    spread = panes.select(
        F.explode(pane_window_ends("_pane", size, slide)).alias("window_end"),
        *keys,
        *["_p_" + name for name in metrics],
    )
    return spread.groupBy("window_end", *keys).agg(
        *[F.sum("_p_" + name).alias(name) for name in metrics]
    )
