"""Operators over sensor readings identified by device and reading counter.

Readings are uploaded more than once; ``distinct_readings`` keeps one row
per (Device, Index). Several operators order each user's readings in time.
A user can hold a large share of all readings, so nothing here puts one
user's readings into one task:

* ``latest_per_key`` is a hash aggregate with ``max_by`` (partial per map
  task, then merged).
* ``activity_bouts`` finds runs of equal labels in two levels. Readings are
  cut into short time buckets per user and runs are found inside each
  bucket by a window partitioned by (user, bucket). The second level joins
  runs across bucket edges with a window partitioned by user over one
  summary row per bucket, so its size follows the time span, never the
  number of readings or label changes; the runs then take their bout
  numbers by a join on (user, bucket).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tributary.streaming.workspace import checkpointed

READING_KEY = ("Device", "Index")
DEFAULT_BUCKET_MS = 1_000


def distinct_readings(
    df: DataFrame,
    key: Sequence[str] = READING_KEY,
    columns: Sequence[str] | None = None,
    copies_identical: bool = True,
) -> DataFrame:
    """One row per reading identity, with ``columns`` (all by default; must include the key).

    A reading uploaded again is an identical row, so keeping the needed
    columns and then ``distinct`` leaves one row per reading. Spark plans that
    as a hash aggregate over the row, about twice as fast as keeping the first
    row per key, which needs a sort-based aggregate because its buffers hold
    strings. With ``copies_identical=False`` the first row per ``key`` is kept.
    """
    if columns is not None:
        missing = [k for k in key if k not in columns]
        if missing:
            raise ValueError(f"columns must include the reading key, missing {missing}")
        df = df.select(*columns)
    return df.distinct() if copies_identical else df.dropDuplicates(list(key))


def latest_per_key(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    values: Sequence[str],
) -> DataFrame:
    """For each ``key``, the ``values`` of the row greatest by ``order`` (compared left to right).

    Rows with a null key are left out. A row with a smaller ``order`` never
    replaces a greater one, whatever order the rows arrive in, so applying it
    to a snapshot plus new rows is an upsert.
    """
    ranked = F.max_by(F.struct(*[F.col(v) for v in values]), F.struct(*[F.col(o) for o in order]))
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(ranked.alias("_latest"))
        .select(key, *[F.col("_latest." + v).alias(v) for v in values])
    )


def _local_runs(
    df: DataFrame, user: str, label: str, time_ms: str, tiebreak: Sequence[str], bucket_ms: int
) -> DataFrame:
    """Runs of equal labels inside each (user, time bucket), one row per run.

    ``_run`` numbers the runs of a bucket from 1, and ``_prev_in_bucket`` is
    the label of the run before (null for a bucket's first run).
    """
    bucket = F.floor(F.col(time_ms) / F.lit(bucket_ms)).cast("bigint")
    order = [F.col(time_ms), *[F.col(c) for c in tiebreak]]
    in_bucket = Window.partitionBy(user, "_bucket").orderBy(*order)
    flagged = (
        df.select(user, label, time_ms, *tiebreak)
        .withColumn("_bucket", bucket)
        .withColumn("_prev", F.lag(label).over(in_bucket))
        .withColumn("_starts", F.when(F.col("_prev").isNull() | (F.col("_prev") != F.col(label)), 1).otherwise(0))
        .withColumn("_run", F.sum("_starts").over(in_bucket.rowsBetween(Window.unboundedPreceding, 0)))
    )
    return flagged.groupBy(user, "_bucket", "_run").agg(
        F.first(label).alias(label),
        F.min(time_ms).alias("_start"),
        F.max(time_ms).alias("_end"),
        F.count(F.lit(1)).alias("_n"),
        F.max(F.when(F.col("_starts") == 1, F.col("_prev"))).alias("_prev_in_bucket"),
    )


def _checkpointed_runs(
    df: DataFrame, user: str, label: str, time_ms: str, tiebreak: Sequence[str], bucket_ms: int
) -> DataFrame:
    """Local runs of the readings with a user and a label, computed once.

    Both the per-bucket summaries and the runs themselves are read from the
    checkpoint, so the sort behind the runs is done once.
    """
    clean = df.where(F.col(user).isNotNull() & F.col(label).isNotNull())
    return checkpointed(_local_runs(clean, user, label, time_ms, tiebreak, bucket_ms))


def _numbered_runs(local: DataFrame, user: str, label: str) -> DataFrame:
    """Local runs with their bout number per user and the label of the run before.

    Consecutive runs inside a bucket always differ, so only a bucket's first
    run can continue the bout of the previous bucket. One summary row per
    (user, bucket) - its run count and first and last labels - is enough to
    number the bouts: a window per user over these summaries (one row per
    bucket, however many readings the user has) gives each bucket the number
    of bouts started before it, and the runs take their numbers from their
    bucket's row.
    """
    summary = local.groupBy(user, "_bucket").agg(
        F.count(F.lit(1)).alias("_n_runs"),
        F.min_by(label, "_run").alias("_first_label"),
        F.max_by(label, "_run").alias("_last_label"),
    )
    along = Window.partitionBy(user).orderBy("_bucket")
    before = F.lag("_last_label").over(along)
    summary = summary.withColumn("_before", before).withColumn(
        "_continues", F.col("_before").isNotNull() & (F.col("_before") == F.col("_first_label"))
    )
    opened = F.col("_n_runs") - F.when(F.col("_continues"), 1).otherwise(0)
    summary = summary.withColumn(
        "_offset",
        F.coalesce(F.sum(opened).over(along.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select(user, "_bucket", "_before", "_continues", "_offset")

    first_run = F.col("_run") == 1
    bout = F.col("_offset") + F.col("_run") - F.when(F.col("_continues"), 1).otherwise(0)
    return local.join(summary, [user, "_bucket"]).select(
        user,
        label,
        "_start",
        "_end",
        "_n",
        bout.cast("bigint").alias("_bout"),
        (~first_run | ~F.col("_continues")).alias("_opens"),
        F.when(first_run, F.col("_before")).otherwise(F.col("_prev_in_bucket")).alias("_prev_label"),
    )


def activity_bouts(
    df: DataFrame,
    user: str = "User",
    label: str = "gt",
    time_ms: str = "Arrival_Time",
    tiebreak: Sequence[str] = READING_KEY,
    bucket_ms: int = DEFAULT_BUCKET_MS,
) -> DataFrame:
    """Maximal runs of consecutive readings with the same label, per user.

    Runs a job when called: the local runs are checkpointed. Readings are
    ordered by ``time_ms`` then ``tiebreak``; rows with a null
    user or label are left out. Returns the user, label, ``bout_start`` and
    ``bout_end`` (first and last time) and ``n_readings``, plus ``bout_no``
    (1, 2, ... per user in time order).

    ``bucket_ms`` sets the first-level buckets: small enough that one user's
    readings in one bucket fit a task; the per-user numbering then works on
    one row per bucket.
    """
    runs = _numbered_runs(_checkpointed_runs(df, user, label, time_ms, tiebreak, bucket_ms), user, label)
    return runs.groupBy(user, "_bout").agg(
        F.first(label).alias(label),
        F.min("_start").alias("bout_start"),
        F.max("_end").alias("bout_end"),
        F.sum("_n").cast("bigint").alias("n_readings"),
    ).select(user, label, "bout_start", "bout_end", "n_readings", F.col("_bout").alias("bout_no"))


def activity_transitions(
    df: DataFrame,
    user: str = "User",
    label: str = "gt",
    time_ms: str = "Arrival_Time",
    tiebreak: Sequence[str] = READING_KEY,
    bucket_ms: int = DEFAULT_BUCKET_MS,
) -> DataFrame:
    """Counts of label changes between consecutive bouts of the same user.

    The run that opens a bout knows the label of the run before it, which is
    the previous bout's label, so transitions come straight from the
    numbered runs without a join of bouts. Returns ``from_gt``, ``to_gt``,
    ``n_transitions`` and ``n_users``.
    """
    runs = _numbered_runs(_checkpointed_runs(df, user, label, time_ms, tiebreak, bucket_ms), user, label)
    changes = runs.where(F.col("_opens") & F.col("_prev_label").isNotNull())
    return changes.groupBy(F.col("_prev_label").alias("from_gt"), F.col(label).alias("to_gt")).agg(
        F.count(F.lit(1)).alias("n_transitions"), F.count_distinct(user).alias("n_users")
    )


def dwell_times(bouts: DataFrame, user: str = "User", label: str = "gt") -> DataFrame:
    """Time spent per user and label, from the bouts of ``activity_bouts``.

    A bout lasts from its first reading until the next bout of the same user
    starts; a user's last bout lasts until its own last reading. Each bout is
    paired with its successor by a join on (user, ``bout_no`` + 1), so no
    user's bouts are gathered in one task. Returns ``n_bouts``,
    ``n_readings``, ``dwell_ms`` (total) and ``longest_bout_ms``.
    """
    successors = bouts.select(
        F.col(user), (F.col("bout_no") - 1).alias("bout_no"), F.col("bout_start").alias("_next_start")
    )
    timed = bouts.join(successors, [user, "bout_no"], "left").withColumn(
        "_dwell", F.coalesce(F.col("_next_start"), F.col("bout_end")) - F.col("bout_start")
    )
    return timed.groupBy(user, label).agg(
        F.count(F.lit(1)).alias("n_bouts"),
        F.sum("n_readings").cast("bigint").alias("n_readings"),
        F.sum("_dwell").cast("bigint").alias("dwell_ms"),
        F.max("_dwell").cast("bigint").alias("longest_bout_ms"),
    )


def arrival_lag(arrival_ms: str = "Arrival_Time", creation_ns: str = "Creation_Time") -> Column:
    """Delay from taking to receiving a reading, in milliseconds, as a double.

    The difference is taken in integer nanoseconds first: a nanosecond epoch
    time has more digits than a double holds, so dividing it before
    subtracting would lose up to a quarter of a microsecond.
    """
    lag_ns = F.col(arrival_ms) * F.lit(1_000_000) - F.col(creation_ns)
    return lag_ns.cast("double") / F.lit(1_000_000.0)


def unset_clock(arrival_ms: str = "Arrival_Time", creation_ns: str = "Creation_Time", max_ms: int = 86_400_000) -> Column:
    """True when the device time is more than ``max_ms`` before arrival (an unset clock).

    Compared in integer nanoseconds, so there is no rounding.
    """
    return F.col(creation_ns) < (F.col(arrival_ms) - F.lit(max_ms)) * F.lit(1_000_000)


def magnitude(x: str = "x", y: str = "y", z: str = "z") -> Column:
    """Length of the acceleration vector, which does not depend on how the phone is held."""
    return F.sqrt(F.col(x) * F.col(x) + F.col(y) * F.col(y) + F.col(z) * F.col(z))


def acceleration_outliers(readings: DataFrame, deviations: float = 3.0) -> DataFrame:
    """Readings whose acceleration is over ``deviations`` standard deviations from the mean of their label and phone model.

    ``readings`` are distinct. Those without a label, a model or three finite
    axes are left out. Means and population standard deviations cover the
    outliers too; groups without any deviation have none. The statistics are
    one row per label and model, joined back to the readings.
    """
    finite = [F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")) for c in ("x", "y", "z")]
    usable = readings.where(F.col("gt").isNotNull() & F.col("Model").isNotNull() & finite[0] & finite[1] & finite[2])
    sized = usable.select("Device", "Index", "User", "gt", "Model", magnitude().alias("magnitude"))
    usual = sized.groupBy("gt", "Model").agg(F.avg("magnitude").alias("_mean"), F.stddev_pop("magnitude").alias("_deviation"))
    scored = sized.join(usual.where("_deviation > 0"), ["gt", "Model"]).withColumn("score", (F.col("magnitude") - F.col("_mean")) / F.col("_deviation"))
    return scored.where(F.abs("score") > deviations).select("Device", "Index", "User", "gt", "Model", "magnitude", "score")


def active_stretches(df: DataFrame, user: str, time_ms: str, pause_ms: int) -> DataFrame:
    """Readings per user and stretch of ``pause_ms``: ``stretch``, ``first``, ``last`` and ``n_readings``.

    No pause within a stretch can be long enough to end a session, so only its first and last reading matter.
    """
    known = df.where(F.col(user).isNotNull())
    stretch = F.floor(F.col(time_ms) / pause_ms).alias("stretch")
    return known.groupBy(user, stretch).agg(F.min(time_ms).alias("first"), F.max(time_ms).alias("last"), F.count(F.lit(1)).alias("n_readings"))


def sessions(stretches: DataFrame, user: str, pause_ms: int) -> DataFrame:
    """Sessions of each user, from any number of ``active_stretches`` tables together: a pause of over ``pause_ms`` ends one."""
    whole = stretches.groupBy(user, "stretch").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n_readings").alias("n_readings"))
    order = Window.partitionBy(user).orderBy("stretch")
    opens = F.coalesce(F.col("first") - F.lag("last").over(order) > pause_ms, F.lit(True))
    numbered = whole.withColumn("opens", opens.cast("int")).withColumn("session", F.sum("opens").over(order))
    return numbered.groupBy(user, "session").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("n_readings").alias("n_readings")
    ).drop("session")
