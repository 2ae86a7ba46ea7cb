"""Streaming sources: line feeds, file drops and broker subscriptions.

Each function returns a streaming ``DataFrame``; transformations from
``tributary.operators`` apply to it unchanged, and the sinks in
``tributary.streaming`` start it.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tributary.sources.schemas import BROKER_RECORD, LINES
from tributary.sources.tables import committed


def parse_socket_address(source: str) -> tuple[str, int] | None:
    """``(host, port)`` for a ``host:port`` or ``socket://host:port`` source."""
    text = source[len("socket://"):] if source.startswith("socket://") else source
    host, sep, port = text.rpartition(":")
    if sep and host and port.isdigit() and "/" not in text:
        return host, int(port)
    return None


def stamp_arrival_time(df: DataFrame, column: str = "ts") -> DataFrame:
    """Add the time each row was received, for sources that carry no time.

    In a stream every row of a micro-batch gets the batch's processing time,
    which is what a receiver clock gives; it cannot be replayed, so results
    keyed on it depend on when the data arrived.
    """
    return df.withColumn(column, F.current_timestamp())


def read_line_feed(
    spark: SparkSession,
    source: str,
    file_format: str = "text",
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of ``value string, ts timestamp`` lines.

    ``source`` is either ``host:port`` of a socket that sends lines (no replay
    after a failure, so for trials only) or a folder of files. Text files get
    their arrival time stamped; parquet or JSON files must hold ``value`` and
    ``ts`` and are read with that declared schema.
    """
    address = parse_socket_address(source)
    if address is not None:
        host, port = address
        raw = spark.readStream.format("socket").option("host", host).option("port", port).load()
        return stamp_arrival_time(raw.select(F.col("value").cast("string")))
    if file_format == "text":
        reader = spark.readStream.format("text")
        if file_glob:
            reader = reader.option("pathGlobFilter", file_glob)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return stamp_arrival_time(reader.load(source))
    return read_file_drop(spark, source, LINES, file_format, file_glob, max_files_per_trigger)


def read_file_drop(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    file_format: str = "json",
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    archive: str | None = None,
) -> DataFrame:
    """Stream the files that land in ``folder``, with a declared schema.

    ``max_files_per_trigger`` limits each micro-batch to that many new files.
    ``file_glob`` keeps only matching file names, so several tables may share
    a folder. Spark moves files to the folder ``archive``, if given, after the
    batch that follows theirs has begun, so that the drop and its listings stay small.
    """
    reader = spark.readStream.format(file_format).schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if archive:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive)
    return reader.load(folder)


def infer_file_schema(
    spark: SparkSession,
    folder: str,
    file_format: str = "json",
    file_glob: str | None = None,
    sampling_ratio: float | None = None,
) -> StructType:
    """Schema of the files already in ``folder``, inferred by a batch read.

    Parquet keeps its schema in file footers, so nothing is scanned. JSON
    inference reads every record unless ``sampling_ratio`` (0 to 1) limits it
    to a sample, which is much cheaper on a large folder but may miss a field
    that only rare records carry.
    """
    reader = spark.read.format(file_format)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if sampling_ratio is not None and file_format == "json":
        reader = reader.option("samplingRatio", sampling_ratio)
    return reader.load(folder).schema


def _start_time(starting_offsets: str) -> datetime | None:
    """The point in time that ``starting_offsets`` names, in UTC unless it says otherwise; None for other forms."""
    if starting_offsets in ("earliest", "latest") or starting_offsets.lstrip().startswith("{"):
        return None
    time = datetime.fromisoformat(starting_offsets)
    return time if time.tzinfo else time.replace(tzinfo=timezone.utc)


def subscribe(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: list[str] | str,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to broker topics through Spark's Kafka source.

    ``starting_offsets`` is ``earliest``, ``latest``, an ISO time or offsets as
    JSON. Only the listed topics are read, so unwanted topics cost nothing. Rows
    have the broker record shape of ``BROKER_RECORD`` (plus headers when
    asked). Needs the ``spark-sql-kafka`` package on the classpath.
    """
    names = topics if isinstance(topics, str) else ",".join(topics)
    time = _start_time(starting_offsets)
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", names)
    )
    if time is None:
        reader = reader.option("startingOffsets", starting_offsets)
    else:
        reader = reader.option("startingTimestamp", int(time.timestamp() * 1000)).option("startingOffsetsByTimestampStrategy", "latest")
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load()


def read_broker_export(
    spark: SparkSession,
    folder: str,
    file_glob: str | None = None,
    topics: list[str] | None = None,
    file_format: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream broker records exported as files, as if subscribed to ``topics``.

    The files hold rows of the broker record shape; keeping only ``topics``
    stands in for the subscription, and the filter reaches the file scan.
    """
    df = read_file_drop(spark, folder, BROKER_RECORD, file_format, file_glob, max_files_per_trigger)
    if topics is not None:
        df = df.where(F.col("topic").isin(list(topics)))
    return df


def first_offsets(records: DataFrame, starting_offsets: str) -> DataFrame:
    """``(topic, partition, first_offset)``: where reading starts in each partition of ``records``, as a broker decides it.

    For a time that is the smallest offset with a timestamp at or after it.
    Partitions without such a record start after their last one, as all do for
    ``latest``. In JSON offsets, -1 stands for latest and -2 for earliest; partitions
    that they leave out start at the earliest.
    """
    end = F.max("offset") + 1
    time = _start_time(starting_offsets)
    if time is not None:
        reached = F.col("timestamp") >= F.timestamp_micros(F.lit(int(time.timestamp() * 1_000_000)))
        start = F.coalesce(F.min(F.when(reached, F.col("offset"))), end)
    elif starting_offsets == "latest":
        start = end
    elif starting_offsets == "earliest":
        start = F.lit(0).cast("bigint")
    else:
        start = F.lit(-2).cast("bigint")
        for topic, partitions in json.loads(starting_offsets).items():
            for partition, offset in partitions.items():
                start = F.when((F.col("topic") == topic) & (F.col("partition") == int(partition)), F.lit(int(offset)).cast("bigint")).otherwise(start)
        start = F.when(start == -1, end).when(start == -2, 0).otherwise(start)
    return records.groupBy("topic", "partition").agg(start.alias("first_offset"))


def replay_broker_export(
    spark: SparkSession,
    folder: str,
    topics: Sequence[str],
    starting_offsets: str,
    start_path: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream exported records of ``topics`` from a starting point on.

    The first offsets are taken from the files present at the first start and
    kept at ``start_path``, so that a restart uses the same ones. Partitions
    that appear later are read whole.
    """
    if not committed(spark, start_path):
        reader = spark.read.schema(BROKER_RECORD)
        present = (reader.option("pathGlobFilter", file_glob) if file_glob else reader).parquet(folder)
        first_offsets(present.where(F.col("topic").isin(list(topics))), starting_offsets).write.mode("overwrite").parquet(start_path)
    starts = spark.read.parquet(start_path)
    stream = read_broker_export(spark, folder, file_glob, list(topics), max_files_per_trigger=max_files_per_trigger)
    return stream.join(starts, ["topic", "partition"], "left").where("first_offset IS NULL OR offset >= first_offset").select(*BROKER_RECORD.names)


def broker_source(
    spark: SparkSession,
    source: str,
    topics: Sequence[str] | None,
    file_glob: str | None = None,
    file_format: str = "parquet",
    max_per_trigger: int | None = None,
    starting_offsets: str = "earliest",
) -> DataFrame:
    """A broker stream from ``kafka://host:port[,host:port]`` or an export folder.

    ``max_per_trigger`` limits each micro-batch: to that many offsets for a
    subscription, or that many files for an export folder.
    """
    if source.startswith("kafka://"):
        if topics is None:
            raise ValueError("a broker subscription needs its topics")
        return subscribe(spark, source[len("kafka://"):], list(topics), starting_offsets, max_per_trigger)
    return read_broker_export(spark, source, file_glob, topics, file_format, max_per_trigger)
