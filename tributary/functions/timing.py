"""Time arithmetic for tumbling and sliding windows.

Windows are aligned to the Unix epoch and half open, ``[start, end)``. A
sliding window of ``size`` seconds ending at every multiple of ``slide``
seconds holds a row with time ``t`` when ``end - size <= t < end``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MILLIS_PER_SECOND = 1_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_millis_to_timestamp(millis: Column | str) -> Column:
    """A ``timestamp`` from epoch milliseconds."""
    return F.timestamp_millis(_col(millis))


def tumbling_start_millis(millis: Column | str, seconds: int) -> Column:
    """Start of the epoch-aligned ``seconds`` window holding epoch-ms ``millis``."""
    width = seconds * MILLIS_PER_SECOND
    m = _col(millis)
    return F.timestamp_millis(m - F.pmod(m, F.lit(width)))


def tumbling_start(ts: Column | str, seconds: int) -> Column:
    """Start of the epoch-aligned ``seconds`` window holding timestamp ``ts``."""
    width = seconds * MICROS_PER_SECOND
    us = F.unix_micros(_col(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(width)))


def pane_index(ts: Column | str, slide_seconds: int) -> Column:
    """Index of the ``slide``-wide pane holding ``ts`` (floor of time / slide)."""
    width = slide_seconds * MICROS_PER_SECOND
    us = F.unix_micros(_col(ts))
    return F.floor(us / F.lit(width)).cast("bigint")


def pane_window_ends(pane: Column | str, size_seconds: int, slide_seconds: int) -> Column:
    """Array of the ends (as timestamps) of every sliding window holding a pane.

    A pane ``p`` covers ``[p*slide, (p+1)*slide)``; it lies in the windows
    ending at ``(p+1)*slide, (p+2)*slide, ..., p*slide + size``. ``size`` must
    be a multiple of ``slide``.
    """
    if size_seconds % slide_seconds:
        raise ValueError("window size must be a multiple of the slide")
    k = size_seconds // slide_seconds
    p = _col(pane)
    return F.transform(
        F.sequence(p + 1, p + k),
        lambda e: F.timestamp_seconds(e * slide_seconds),
    )


def utc_text(ts: Column | str, session_time_zone: str) -> Column:
    """The instant written in UTC as ``yyyy-MM-dd HH:mm:ss[.fraction]``.

    The fraction of a second is printed without trailing zeros and left out
    when it is zero, which is how Spark casts timestamps to text.
    ``session_time_zone`` is the session's ``spark.sql.session.timeZone``.
    """
    col = _col(ts)
    if session_time_zone not in ("UTC", "Etc/UTC", "Z", "+00:00", "GMT"):
        col = F.to_utc_timestamp(col, session_time_zone)
    return col.cast("string")
