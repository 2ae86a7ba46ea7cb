"""Intermediate tables that survive the loss of an executor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tributary.streaming.workspace import new_run_folder


_written: dict[str, str] = {}


def stored(df: DataFrame, name: str, compression: str = "snappy", free: bool = False) -> DataFrame:
    """``df`` written once as Parquet to the shared checkpoint folder and read back.

    Later steps read only the columns they need, and a lost executor costs a
    re-read rather than a recomputation. The files stay until the shared
    folder is emptied, because the returned DataFrame reads them lazily. With
    ``free``, the shuffle files of finished steps are deleted afterwards.
    """
    path = new_run_folder(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    _written[path.rsplit("/", 1)[1]] = path
    if free:
        free_shuffles(df.sparkSession)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_shuffles(spark: SparkSession) -> None:
    """Have the shuffle files of finished steps deleted.

    Spark deletes them once nothing refers to their step any more, which it
    only notices when the driver's memory is tidied; so that is asked for.
    """
    spark.sparkContext._jvm.System.gc()


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``stored`` wrote in this run, and the shuffle files of finished steps.

    All that was made of the tables must be stored itself.
    """
    free_shuffles(tables[0].sparkSession)
    for table in tables:
        for folder in {file.rsplit("/", 2)[1] for file in table.inputFiles()} & _written.keys():
            path = table.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(_written.pop(folder))
            path.getFileSystem(table.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
