"""Batch reads of named tables stored as parquet files in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The parquet table ``name`` under ``tables_dir``.

    Parquet keeps its schema in the file footer, so nothing is inferred, and
    filters and column selections reach the scan.
    """
    return spark.read.parquet(table_path(tables_dir, name))


def stream_source(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str | None]:
    """Where a stream reads table ``name``: a folder and a file-name filter (or None).

    A table stored as a folder of part files, as large tables are, is
    streamed from that folder; a table stored as a single file is streamed
    from its parent folder, keeping only that file name.
    """
    path = table_path(tables_dir, name)
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hadoop_path).isDirectory():
        return path, None
    return tables_dir.rstrip("/"), f"{name}.parquet"


def committed(spark: SparkSession, path: str) -> bool:
    """Whether a Spark job has written a whole table to ``path``."""
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    return done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(done)
