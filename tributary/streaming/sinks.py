"""Streaming sinks with exactly-once results across restarts.

A streaming query records which input it has taken in its checkpoint before
it runs a micro-batch, and which batches it has committed after. The sinks
here make the output agree with that log:

* ``append_files`` uses Spark's file sink, whose metadata log lists only the
  files of committed batches, so readers never see a batch twice.
* ``changelog_table`` writes each micro-batch of an ``update`` or
  ``complete`` aggregate to its own ``batch_id=N`` folder, replacing it if the
  batch is run again; ``read_changelog_latest`` then keeps the newest row of
  every key.
* ``append_once`` appends rows whose key no earlier row had, and
  ``write_batches`` hands every micro-batch to a function that writes it to
  folders of its own.
* ``replaced_table`` keeps the whole result of a small aggregate and drops the
  older ones.
* ``named_table`` keeps the rows in a catalog table that can be queried with
  SQL while the stream runs.
* ``publish_table`` writes broker rows with Spark's Kafka sink (at least once;
  readers deduplicate on the record identity).
* ``preview_table`` shows and keeps the first rows of every micro-batch, and
  ``console`` only shows them.

Running counts and the keys of rows seen so far are kept by Spark's RocksDB
state store: on the executors' disks, with changes saved to the checkpoint, so
state that never expires doesn't have to fit in memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

BATCH_COLUMN = "batch_id"
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB; the session's own settings come back afterwards.

    A query copies the settings when it starts and notes them in its checkpoint.
    """
    before = {name: spark.conf.get(name, None) for name in STATE_STORE}
    for name, value in STATE_STORE.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def with_trigger(writer: DataStreamWriter, trigger: str | None) -> DataStreamWriter:
    """Apply a trigger: ``available-now``, ``once`` or a processing interval.

    ``available-now`` takes everything present now, over as many batches as
    the source's rate limits ask for, and stops. An interval such as
    ``"5 seconds"`` runs a micro-batch that often, like a receiver's batch
    clock. ``None`` starts each batch as soon as the previous one ends.
    """
    if trigger is None:
        return writer
    if trigger == "available-now":
        return writer.trigger(availableNow=True)
    if trigger == "once":
        return writer.trigger(once=True)
    return writer.trigger(processingTime=trigger)


def append_files(
    df: DataFrame,
    path: str,
    checkpoint: str,
    file_format: str = "parquet",
    trigger: str | None = "available-now",
    query_name: str | None = None,
) -> StreamingQuery:
    """Append every new row to files under ``path`` (exactly once)."""
    writer = (
        df.writeStream.format(file_format)
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    if query_name:
        writer = writer.queryName(query_name)
    with state_on_disk(df.sparkSession):
        return with_trigger(writer, trigger).start()


def append_once(df: DataFrame, keys: Sequence[str], path: str, checkpoint: str, trigger: str | None = "available-now") -> StreamingQuery:
    """Append every row once to files under ``path``, however often and late it is delivered. Rows with equal ``keys`` must be copies."""
    return append_files(df.dropDuplicates(list(keys)), path, checkpoint, trigger=trigger)


def write_batches(
    df: DataFrame,
    write: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: str | None = "available-now",
    output_mode: str = "append",
    query_name: str | None = None,
) -> StreamingQuery:
    """Run ``write(batch, batch_id)`` for every micro-batch.

    A batch that runs again after a failure has the same rows and number, so
    ``write`` should replace what it wrote for that number.
    """
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(write)
    if query_name:
        writer = writer.queryName(query_name)
    with state_on_disk(df.sparkSession):
        return with_trigger(writer, trigger).start()


def _write_batch_folder(path: str, file_format: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").format(file_format).save(f"{path}/{BATCH_COLUMN}={batch_id}")

    return write


def changelog_table(
    df: DataFrame,
    path: str,
    checkpoint: str,
    output_mode: str = "update",
    file_format: str = "parquet",
    trigger: str | None = "available-now",
    query_name: str | None = None,
) -> StreamingQuery:
    """Write each micro-batch's changed rows to ``path/batch_id=N``.

    A batch run again after a failure overwrites its own folder with the same
    rows, so the table holds each committed batch once.
    """
    return write_batches(df, _write_batch_folder(path, file_format), checkpoint, trigger, output_mode, query_name)


def read_changelog_latest(
    spark: SparkSession, path: str, keys: Sequence[str], file_format: str = "parquet"
) -> DataFrame:
    """Newest value of every key in a changelog table written by ``changelog_table``."""
    log = spark.read.format(file_format).load(path)
    values = [c for c in log.columns if c not in set(keys) and c != BATCH_COLUMN]
    latest = F.max_by(F.struct(*[F.col(c) for c in values]), F.col(BATCH_COLUMN)).alias("_latest")
    return log.groupBy(*keys).agg(latest).select(*keys, *[F.col("_latest." + c).alias(c) for c in values])


def _delete(spark: SparkSession, folder: str) -> None:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def replaced_table(df: DataFrame, path: str, checkpoint: str, trigger: str | None = "available-now", keep: int = 2) -> StreamingQuery:
    """Keep the whole current result of a small aggregate at ``path``, written anew by every micro-batch.

    Each result has its own ``batch_id=N`` folder. The last ``keep`` ones stay, so a reader can finish; of
    older ones, those that this run wrote are deleted. The table's size so doesn't depend on the number of batches.
    """
    written: list[str] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        folder = f"{path}/{BATCH_COLUMN}={batch_id}"
        batch.coalesce(1).write.mode("overwrite").parquet(folder)
        written.append(folder)
        while len(written) > keep:
            _delete(batch.sparkSession, written.pop(0))

    return write_batches(df, write, checkpoint, trigger, "complete")


def read_replaced_table(spark: SparkSession, path: str) -> DataFrame:
    """The newest result in a table written by ``replaced_table``."""
    results = spark.read.parquet(path)
    newest = results.agg(F.max(BATCH_COLUMN)).first()[0]
    return results.where(F.col(BATCH_COLUMN) == newest).drop(BATCH_COLUMN)


def console(df: DataFrame, checkpoint: str, rows: int = 10, trigger: str | None = "available-now", output_mode: str = "append") -> StreamingQuery:
    """Print the first ``rows`` rows of every micro-batch to the console of the job, and keep nothing."""
    writer = df.writeStream.format("console").outputMode(output_mode).option("checkpointLocation", checkpoint)
    with state_on_disk(df.sparkSession):
        return with_trigger(writer.option("numRows", rows).option("truncate", False), trigger).start()


def named_table(
    df: DataFrame,
    table: str,
    path: str,
    checkpoint: str,
    trigger: str | None = "available-now",
    query_name: str | None = None,
) -> StreamingQuery:
    """Append the stream to catalog table ``table`` stored as parquet at ``path``.

    The table can be queried with ``spark.sql`` while the stream runs (run
    ``REFRESH TABLE`` to see files added since the last query). Unlike the
    in-memory sink it does not hold the rows on the driver.
    """
    spark = df.sparkSession
    if not spark.catalog.tableExists(table):
        spark.catalog.createTable(table, path=path, source="parquet", schema=df.schema)
    writer = df.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    with state_on_disk(spark):
        return with_trigger(writer, trigger).toTable(table)


def preview_table(
    df: DataFrame,
    path: str,
    checkpoint: str,
    rows: int = 10,
    trigger: str | None = "available-now",
    output_mode: str = "append",
) -> StreamingQuery:
    """Print and keep the first ``rows`` rows of every micro-batch.

    Each batch's preview is shown on the driver's console and written to
    ``path/batch_id=N``, so it can be read back after the stream stops.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        # Show the rows that were written: a limit evaluated twice may pick others.
        folder = f"{path}/{BATCH_COLUMN}={batch_id}"
        batch.limit(rows).write.mode("overwrite").parquet(folder)
        batch.sparkSession.read.parquet(folder).show(rows, truncate=False)

    return write_batches(df, write, checkpoint, trigger, output_mode)


KAFKA_COLUMNS = ("key", "value", "topic")


def publish_table(df: DataFrame, bootstrap_servers: str) -> None:
    """Publish a table of ``key``, ``value``, ``topic`` rows once, from all partitions in parallel."""
    df.select(*KAFKA_COLUMNS).write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).save()


def publish_stream(df: DataFrame, bootstrap_servers: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Publish every new ``key``, ``value``, ``topic`` row of a stream."""
    writer = df.select(*KAFKA_COLUMNS).writeStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
    return with_trigger(writer.option("checkpointLocation", checkpoint), trigger).start()


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for a bounded (``available-now``) query and raise its error if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
    return query
