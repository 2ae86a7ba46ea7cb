"""Where jobs keep checkpoints and intermediate tables.

Checkpoints and written tables must live in storage every executor and a
restarted driver can reach. The cluster names that folder in
``spark.checkpoint.dir``; jobs read it from the session. Only where driver and
executors are one process does an unset folder become a temporary one.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def _configured_folder(spark: SparkSession) -> str | None:
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
    return folder or None


def shared_folder(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    In ``local`` mode, where driver and executors share one machine, an unset
    folder is replaced by a new temporary one. On a cluster an unset folder
    raises, because a machine-local fallback would be lost with the machine.
    """
    folder = _configured_folder(spark)
    if not folder and re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tributary-checkpoints-"))
        folder = _configured_folder(spark)
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder that every "
            "executor can reach (for example on HDFS or object storage)"
        )
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder under the shared checkpoint folder for one run."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def run_table_name(prefix: str) -> str:
    """A catalog table name for one run, unique in the session: ``prefix_<12 hex digits>``."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def run_folders(spark: SparkSession, name: str) -> tuple[str, str]:
    """A fresh output folder and checkpoint folder for one run of stream job ``name``."""
    folder = new_run_folder(spark, name)
    return f"{folder}/output", f"{folder}/checkpoint"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the shared checkpoint folder.

    The returned DataFrame reads the written rows, so plans that use it more
    than once do not recompute it, and a lost executor costs a re-read rather
    than a recomputation of the lineage behind it.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)
