"""Queries and stream jobs over phone accelerometer readings.

Readings land as files in a folder (a file drop); each carries the arrival
time in epoch milliseconds, the device clock in nanoseconds, the device and
its reading counter, phone model, user, activity label and acceleration on
three axes. The same reading may be uploaded more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tributary.functions.timing import tumbling_start, tumbling_start_millis
from tributary.operators import activity, learning, sketches
from tributary.sources import json_files
from tributary.sources.schemas import ACTIVITY
from tributary.sources.streams import infer_file_schema, read_file_drop
from tributary.sources.tables import read_table, stream_source
from tributary.streaming import sinks
from tributary.streaming.workspace import checkpointed, new_run_folder, run_folders, run_table_name

TABLE = "activity_readings"
USER = "a"
ACTIVITIES = ("walk", "stand")
MINUTE = 60
TEN_SECONDS = 10
LATEST = ("Device", "gt", "Arrival_Time")
LATEST_ORDER = ("Arrival_Time", "Creation_Time", "Index", "Device")
SESSION_PAUSE = 60_000  # milliseconds; a longer pause between readings ends a session
HOLD_OUT_EVERY = 5  # readings whose Index is a multiple of this are held out


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TABLE)


BOUT_COLUMNS = ("User", "gt", "Arrival_Time", "Device", "Index")


def _distinct(spark: SparkSession, tables_dir: str, columns=None) -> DataFrame:
    return activity.distinct_readings(_readings(spark, tables_dir), columns=columns)


# ---------------------------------------------------------------- batch queries

def infer_activity_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns of the readings as stored: position, name and Spark SQL type name."""
    src, glob = stream_source(spark, tables_dir, TABLE)
    schema = infer_file_schema(spark, src, "parquet", glob)
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(rows, "position int, name string, type string")


def activity_json_lines_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings written as JSON-lines files and read back with an inferred schema."""
    folder = new_run_folder(spark, "activity_json_lines")
    json_files.write_json_lines(_readings(spark, tables_dir), folder)
    back = json_files.read_json_lines(spark, folder)
    return json_files.align_to_schema(back, ACTIVITY)


def dedup_activity_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (Device, Index), written by the dedup stream job."""
    out, ckpt = run_folders(spark, "dedup_activity_readings")
    src, glob = stream_source(spark, tables_dir, TABLE)
    sinks.run_to_end(dedup_readings_job(spark, src, out, ckpt, file_format="parquet", file_glob=glob))
    return spark.read.parquet(out).drop(sinks.BATCH_COLUMN)


def activity_counts_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct readings per (User, gt) as stored."""
    return _readings(spark, tables_dir).groupBy("User", "gt").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.col("Device"), F.col("Index")).alias("n_readings"),
    )


def activity_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct readings per activity label and one-minute window of arrival time."""
    return _distinct(spark, tables_dir, ("Arrival_Time", "gt", "Device", "Index")).groupBy(
        tumbling_start_millis("Arrival_Time", MINUTE).alias("window_start"), "gt"
    ).agg(F.count(F.lit(1)).alias("n_readings"))


def accelerometer_window_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean acceleration per axis, per user and ten-second window of arrival time."""
    columns = ("Arrival_Time", "User", "x", "y", "z", "Device", "Index")
    readings = _distinct(spark, tables_dir, columns).where(F.col("User").isNotNull() & F.col("x").isNotNull())
    return readings.groupBy(
        tumbling_start_millis("Arrival_Time", TEN_SECONDS).alias("window_start"), "User"
    ).agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.avg("x").alias("mean_x"),
        F.avg("y").alias("mean_y"),
        F.avg("z").alias("mean_z"),
    )


def approx_distinct_users_by_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per one-minute window: rows and estimated distinct users."""
    readings = _readings(spark, tables_dir).where(F.col("User").isNotNull())
    return readings.groupBy(tumbling_start_millis("Arrival_Time", MINUTE).alias("window_start")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        sketches.distinct_sketch_estimate("User").alias("n_users"),
    )


def arrival_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device: readings kept, unset clocks, and approximate median and p99 lag."""
    readings = _distinct(spark, tables_dir, ("Device", "Index", "Arrival_Time", "Creation_Time")).select(
        "Device", activity.unset_clock().alias("_bad"), activity.arrival_lag().alias("_lag")
    )
    return readings.groupBy("Device").agg(
        F.count_if(~F.col("_bad")).alias("n_readings"),
        F.count_if(F.col("_bad")).alias("n_bad_clock"),
        F.percentile_approx(
            F.when(~F.col("_bad"), F.col("_lag")), F.array(F.lit(0.5), F.lit(0.99)), sketches.QUANTILE_ACCURACY
        ).alias("_q"),
    ).select(
        "Device", "n_readings", "n_bad_clock",
        F.col("_q").getItem(0).alias("p50"), F.col("_q").getItem(1).alias("p99"),
    )


def activity_bouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of consecutive readings with the same label, per user."""
    bouts = activity.activity_bouts(_distinct(spark, tables_dir, BOUT_COLUMNS))
    return bouts.drop("bout_no")


def activity_dwell_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time each user spent in each activity, a bout lasting until the next one starts."""
    return activity.dwell_times(activity.activity_bouts(_distinct(spark, tables_dir, BOUT_COLUMNS)))


def acceleration_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings whose acceleration is far from what is usual for their activity and phone model."""
    columns = ("Device", "Index", "User", "gt", "Model", "x", "y", "z")
    return activity.acceleration_outliers(_distinct(spark, tables_dir, columns))


def activity_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of switches between consecutive activity bouts, and users making them."""
    return activity.activity_transitions(_distinct(spark, tables_dir, BOUT_COLUMNS))


def labelled_readings(df: DataFrame) -> DataFrame:
    """Distinct readings with a label and all three axes, plus their magnitude."""
    columns = ("Device", "Index", "gt", "x", "y", "z", "Model")
    labelled = activity.distinct_readings(df, columns=columns).where(
        F.col("gt").isNotNull() & F.col("x").isNotNull() & F.col("y").isNotNull() & F.col("z").isNotNull()
    )
    return labelled.withColumn("magnitude", activity.magnitude())


def activity_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted activity of held-out readings from acceleration and phone model.

    Labelled readings whose Index is a multiple of 5 are held out; a random
    forest learns from the rest. Features are x, y, z, the magnitude of the
    acceleration and the phone model - never the user, the label or times.
    The device name is left out: its count grows with the fleet and a
    categorical feature must fit the forest's bins.
    """
    features = ("Device", "Index", "gt", "x", "y", "z", "magnitude", "Model")
    labelled = checkpointed(labelled_readings(_readings(spark, tables_dir)).select(*features))
    held_out = (F.col("Index") % HOLD_OUT_EVERY) == 0
    model, to_text = learning.label_classifier(
        labelled.where(~held_out), "gt", ["x", "y", "z", "magnitude"], ["Model"]
    )
    predicted = to_text.transform(model.transform(labelled.where(held_out)))
    return predicted.select("Device", "Index", "predicted")


def latest_activity_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current activity of each user, kept by the upsert stream job."""
    out, ckpt = run_folders(spark, "latest_activity_per_user")
    src, glob = stream_source(spark, tables_dir, TABLE)
    sinks.run_to_end(latest_activity_job(spark, src, out, ckpt, file_format="parquet", file_glob=glob))
    return read_latest_activity(spark, out)


def live_activity_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct readings per activity label and minute, kept by the monitoring stream job."""
    out, ckpt = run_folders(spark, "live_activity_window_counts")
    src, glob = stream_source(spark, tables_dir, TABLE)
    sinks.run_to_end(live_activity_counts_job(spark, src, out, ckpt, file_format="parquet", file_glob=glob))
    return read_live_activity_counts(spark, out)


def filter_activity_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User a's walk and stand readings, via the file-drop stream into a named table."""
    out, ckpt = run_folders(spark, "filter_activity_stream")
    table = run_table_name("activity")
    src, glob = stream_source(spark, tables_dir, TABLE)
    sinks.run_to_end(
        filter_activity_job(spark, src, table, out, ckpt, file_format="parquet", file_glob=glob)
    )
    return spark.table(table)


# ---------------------------------------------------------------- stream jobs

def select_activity(df: DataFrame, user: str = USER, activities=ACTIVITIES) -> DataFrame:
    """Rows of one user (exact match) doing one of ``activities``, renamed for reporting."""
    return (
        df.select("User", "gt", "Model", "Arrival_Time")
        .where((F.col("User") == user) & F.col("gt").isin(list(activities)))
        .select("User", F.col("gt").alias("activity"), F.col("Model").alias("model"), "Arrival_Time")
    )


def filter_activity_job(
    spark: SparkSession,
    folder: str,
    table: str,
    table_path: str,
    checkpoint: str,
    trigger: str | None = "available-now",
    file_format: str = "json",
    file_glob: str | None = None,
    user: str = USER,
    activities=ACTIVITIES,
    sampling_ratio: float | None = None,
    files_per_batch: int | None = 1,
    archive: str | None = None,
) -> StreamingQuery:
    """Stream job: ``files_per_batch`` files per micro-batch from ``folder`` into table ``table``.

    One file per batch by default, as the drop is consumed; ``None`` takes
    every new file in one batch, which suits a backlog of many files. The
    schema is taken from the files already in the folder (from a sample of
    their records when ``sampling_ratio`` is given), then fixed for the
    stream. The table's files sit at ``table_path``. With ``archive``, files that
    are done move there; the columns are then those of the readings, as the
    folder may be empty at a restart.
    """
    schema = ACTIVITY if archive else infer_file_schema(spark, folder, file_format, file_glob, sampling_ratio)
    stream = read_file_drop(spark, folder, schema, file_format, file_glob, files_per_batch, archive)
    return sinks.named_table(select_activity(stream, user, activities), table, table_path, checkpoint, trigger=trigger)


def dedup_readings_job(
    spark: SparkSession,
    folder: str,
    output: str,
    checkpoint: str,
    trigger: str | None = "available-now",
    file_format: str = "json",
    file_glob: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Stream job: append each reading once, however many times and how late it is uploaded.

    Readings are told apart by device and index; an upload is compared with
    all readings before it.
    """
    stream = read_file_drop(spark, folder, ACTIVITY, file_format, file_glob, max_files_per_trigger=files_per_batch)
    return sinks.append_once(stream, ["Device", "Index"], output, checkpoint, trigger)


def latest_activity_job(
    spark: SparkSession,
    folder: str,
    output: str,
    checkpoint: str,
    trigger: str | None = "available-now",
    file_format: str = "json",
    file_glob: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Stream job: keep each user's latest reading, updated as readings arrive.

    A late reading never replaces a later one. Every micro-batch writes the
    users it had readings of; ``read_latest_activity`` reads the current ones.
    """
    stream = read_file_drop(spark, folder, ACTIVITY, file_format, file_glob, max_files_per_trigger=files_per_batch)
    latest = activity.latest_per_key(stream, "User", LATEST_ORDER, LATEST)
    return sinks.changelog_table(latest, output, checkpoint, output_mode="update", trigger=trigger)


def read_latest_activity(spark: SparkSession, output: str) -> DataFrame:
    """Current activity of each user, from the output of ``latest_activity_job``."""
    return sinks.read_changelog_latest(spark, output, ["User"]).select("User", *LATEST)


def live_activity_counts_job(
    spark: SparkSession,
    folder: str,
    output: str,
    checkpoint: str,
    trigger: str | None = "available-now",
    file_format: str = "json",
    file_glob: str | None = None,
    lateness: str = "3 hours",
    files_per_batch: int | None = 100,
    view: str = "live_activity_counts",
) -> StreamingQuery:
    """Stream job: keep the number of distinct readings per activity label and minute up to date.

    Readings that arrive more than ``lateness`` behind the newest one of the
    batches before are dropped, which bounds the keys held to tell repeated
    uploads. Each micro-batch writes what it adds to the counts into its own
    ``batch_id=N`` folder, replaced if the batch runs again, and prints the
    newest windows. While the job runs, the session's queries find the counts
    in ``global_temp.<view>``; ``read_live_activity_counts`` reads them anywhere.
    """
    stream = read_file_drop(spark, folder, ACTIVITY, file_format, file_glob, max_files_per_trigger=files_per_batch)
    arrived = stream.select("Device", "Index", "gt", F.timestamp_millis("Arrival_Time").alias("arrived"))
    # The watermark also drops what is late by exactly its delay, hence one more millisecond.
    new = arrived.withWatermark("arrived", f"{lateness} 1 millisecond").dropDuplicates(["Device", "Index", "arrived"])

    def write(batch: DataFrame, batch_id: int) -> None:
        added = batch.groupBy(tumbling_start("arrived", MINUTE).alias("window_start"), "gt").agg(F.count(F.lit(1)).alias("n_readings"))
        added.write.mode("overwrite").parquet(f"{output}/{sinks.BATCH_COLUMN}={batch_id}")
        counts = read_live_activity_counts(batch.sparkSession, output)
        counts.createOrReplaceGlobalTempView(view)
        counts.orderBy(F.desc("window_start"), "gt").show(10, truncate=False)

    return sinks.write_batches(new, write, checkpoint, trigger)


def read_live_activity_counts(spark: SparkSession, output: str) -> DataFrame:
    """Current counts of ``live_activity_counts_job``."""
    return spark.read.parquet(output).groupBy("window_start", "gt").agg(F.sum("n_readings").alias("n_readings"))


def recording_sessions_job(
    spark: SparkSession,
    folder: str,
    output: str,
    checkpoint: str,
    trigger: str | None = "available-now",
    file_format: str = "json",
    file_glob: str | None = None,
    files_per_batch: int | None = 100,
    view: str = "recording_sessions",
) -> StreamingQuery:
    """Stream job: keep the sessions in which each person's phones sent readings, open ones included.

    Each micro-batch writes the stretches of time in which its new readings
    lie; sessions are made of these when they are read, so a late reading may
    lengthen or join them. The session's queries find them in ``global_temp.<view>`` while the
    job runs; ``read_recording_sessions`` reads them anywhere.
    """
    stream = read_file_drop(spark, folder, ACTIVITY, file_format, file_glob, max_files_per_trigger=files_per_batch)
    new = stream.select("User", "Device", "Index", "Arrival_Time").dropDuplicates(["Device", "Index"])

    def write(batch: DataFrame, batch_id: int) -> None:
        stretches = activity.active_stretches(batch, "User", "Arrival_Time", SESSION_PAUSE)
        stretches.write.mode("overwrite").parquet(f"{output}/{sinks.BATCH_COLUMN}={batch_id}")
        read_recording_sessions(batch.sparkSession, output).createOrReplaceGlobalTempView(view)

    return sinks.write_batches(new, write, checkpoint, trigger)


def read_recording_sessions(spark: SparkSession, output: str) -> DataFrame:
    """Current sessions of ``recording_sessions_job``."""
    return activity.sessions(spark.read.parquet(output), "User", SESSION_PAUSE)


def recording_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of time in which each person's phones kept sending readings, via the stream job."""
    out, ckpt = run_folders(spark, "recording_sessions")
    src, glob = stream_source(spark, tables_dir, TABLE)
    sinks.run_to_end(recording_sessions_job(spark, src, out, ckpt, file_format="parquet", file_glob=glob))
    return read_recording_sessions(spark, out)
