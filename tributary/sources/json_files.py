"""JSON documents and JSON-lines folders.

Spark writes JSON as JSON lines, one object per line, split over many files
that are read back in parallel. Some producers instead hand over JSON
documents holding a top-level array. A multi-line JSON file cannot be split,
so one document is written and read by one task; a table is therefore kept
as a folder of such documents of bounded size, so that the work stays spread
over the cluster.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_json_document(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read multi-line JSON documents (an object or an array of objects per file).

    With ``schema`` nothing is inferred; without it Spark infers one in an
    extra pass over the files.
    """
    reader = spark.read.option("multiLine", True)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def write_json_array_documents(df: DataFrame, path: str, rows_per_document: int = 100_000) -> None:
    """Write the rows as JSON array documents of up to ``rows_per_document`` objects each in folder ``path``.

    Each file is a single JSON document: a top-level array spread over many
    lines, one object per line. A reader turns a whole document into rows at
    once, so their limit keeps a task's memory bounded however large a
    partition is. The objects are made by ``to_json`` in the JVM; a step per
    partition only adds the brackets and commas. Columns whose value is null
    are left out of an object, as Spark's JSON writer does.
    """

    def bracket(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Every document takes one line more than it has objects, the closing
        # bracket; files are cut after as many lines.
        written = 0
        for batch in batches:
            lines = []
            for text in batch["j"]:
                lines.append(("," if written % rows_per_document else "[") + text)
                written += 1
                if written % rows_per_document == 0:
                    lines.append("]")
            yield pd.DataFrame({"value": lines}, dtype=object)
        if written % rows_per_document or not written:
            yield pd.DataFrame({"value": ["]" if written else "[]"]})

    objects = df.select(F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("j"))
    lines = objects.mapInPandas(bracket, "value string")
    lines.write.mode("error").option("maxRecordsPerFile", rows_per_document + 1).text(path)


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write the rows as a folder of JSON-lines files, one file per partition."""
    df.write.mode("error").json(path)


def read_json_lines(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a folder of JSON-lines files, inferring the schema unless given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Columns of ``schema`` in its order; a column absent from ``df`` is null.

    Schema inference sorts JSON fields by name and drops fields that are null
    in every record; this puts such a read back into the declared shape.
    """
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)
