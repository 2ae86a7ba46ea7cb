"""Token ids of documents in ORC files, made for reading by position and by document.

ORC stores integers run-length encoded in stripes that can be read in
parallel. Rows are in ascending ``doc_id`` order over all files, with row
indexes and Bloom filters on ``doc_id``, so a reader that looks for some
documents skips most stripes and row groups by their metadata.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from tributary.llm.byte_level import byte_level_tokenizer

ORC_OPTIONS = {
    "compression": "zstd",
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.stripe.size": str(32 << 20),
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}
FILE_SCHEMA = "part int, doc_id long, start long, n_tokens int, ids array<int>"


def _encode_sorted(batches: Iterator[pa.RecordBatch], tokenizer_file: str, end_id: int, rows: int = 256) -> Iterator[pa.RecordBatch]:
    """Ids of the rows of one range of documents, each with its start within the range."""
    tokenizer, part, start = byte_level_tokenizer(tokenizer_file), TaskContext.get().partitionId(), 0
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            piece = batch.slice(at, rows)
            ids = [np.append(tokenizer.ids(t), end_id).astype(np.int32) for t in ((t or "") for t in piece.column(1).to_pylist())]
            sizes = np.array([len(x) for x in ids])
            ends = np.cumsum([0, *sizes])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(len(ids), part, dtype=np.int32)),
                    piece.column(0),
                    pa.array(start + ends[:-1], pa.int64()),
                    pa.array(sizes, pa.int32()),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids))),
                ],
                names=["part", "doc_id", "start", "n_tokens", "ids"],
            )
            start += int(ends[-1])


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0) -> None:
    """Write the ids of every row of ``docs(doc_id, text)`` to new ORC files at ``path``, in ``doc_id`` order.

    Every document ends with ``end_id``; a null or empty text has no other id.
    A null ``doc_id`` comes first, and rows with the same one are ordered by
    text. Other columns are left out. The tokenizer file must be at the same
    path on all executors.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    encoded = rows.mapInArrow(partial(_encode_sorted, tokenizer_file=tokenizer_file, end_id=end_id), FILE_SCHEMA)
    encoded.write.options(**ORC_OPTIONS).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` of token files; ``start`` counts the ids of all documents before."""
    files = spark.read.schema(FILE_SCHEMA).orc(path)
    # One row per file range, so the running total over them is small enough to broadcast.
    totals = files.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    before = F.coalesce(F.sum("total").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return files.join(F.broadcast(totals.select("part", before.alias("before"))), "part").select(
        "doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids"
    )


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(2)
        flat, ends = ids.values.to_numpy(), ids.offsets.to_numpy()
        sums = [zlib.crc32(flat[a:b].astype("<u4")) for a, b in zip(ends, ends[1:])]
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(np.diff(ends), pa.int64()), pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])


def token_checksums(tokens: DataFrame) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)``: number and checksum of the ids of each row, as 32-bit integers."""
    return tokens.select("doc_id", "start", "ids").mapInArrow(_sums, "doc_id long, start long, n_tokens long, ids_crc32 long")
