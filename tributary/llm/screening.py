"""A count-min sketch that tells which keys surely occur once.

Its counters only tell none, one and more apart, so a byte holds one and tasks
can merge what they counted. An estimate is never too low: a key whose smallest
counter is one occurs once. The sketch has a fixed greatest size. Beyond
it fewer keys are proven single, which costs work but changes no result that
checks the rest exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Counters a key adds to, and the most counters of each of these rows.
ROWS, MOST_COUNTERS = 2, 1 << 25
BLOCK = 1 << 16


def counters_for(keys: int, most: int = MOST_COUNTERS) -> int:
    """Counters in each row for this many keys: a power of two, at least four a key up to ``most``."""
    return min(most, max(BLOCK, 1 << (4 * keys).bit_length()))


def _slots(a: np.ndarray, b: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """Where keys count in each row. ``a`` and ``b`` are two hashes of each key."""
    a, b = a.astype(np.int64).view(np.uint64), b.astype(np.int64).view(np.uint64)
    for row in range(ROWS):
        yield ((a + np.uint64(row) * b) % np.uint64(width)).astype(np.int64) + row * width


def count_keys(keys: DataFrame, width: int) -> np.ndarray:
    """Counters of all rows of ``keys(a, b)``, each 0, 1 or 2 for more. Tasks count apart and send blocks that aren't empty."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(ROWS * width, dtype=np.uint8)
        for batch in batches:
            for slots in _slots(*(c.to_numpy(zero_copy_only=False) for c in batch.columns), width):
                found, times = np.unique(slots, return_counts=True)
                counters[found] = np.minimum(counters[found] + np.minimum(times, 2), 2)
        for at in range(0, len(counters), BLOCK):
            if (block := counters[at : at + BLOCK]).any():
                yield pa.RecordBatch.from_arrays([pa.array([at // BLOCK], pa.int32()), pa.array([block.tobytes()], pa.binary())], names=["block", "counters"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, total = None, None
        row = lambda: pa.RecordBatch.from_arrays([pa.array([at], pa.int32()), pa.array([total.tobytes()], pa.binary())], names=["block", "counters"])
        for batch in batches:
            for block, part in zip(*(c.to_pylist() for c in batch.columns)):
                part = np.frombuffer(part, dtype=np.uint8)
                if block == at:
                    total = np.minimum(total + part, 2)
                else:
                    if at is not None:
                        yield row()
                    at, total = block, part
        if at is not None:
            yield row()

    schema = "block int, counters binary"
    parts = keys.select("a", "b").mapInArrow(count, schema)
    whole = np.zeros(ROWS * width, dtype=np.uint8)
    for block, part in parts.repartition("block").sortWithinPartitions("block").mapInArrow(merge, schema).collect():
        whole[block * BLOCK : (block + 1) * BLOCK] = np.frombuffer(part, dtype=np.uint8)
    return whole


def may_repeat(keys: DataFrame, a: Column, b: Column, most: int = MOST_COUNTERS) -> Column:
    """False where key ``(a, b)`` surely occurs once in ``keys(a, b)``; true for all others and a few more."""
    width = counters_for(keys.count(), most)
    sent = keys.sparkSession.sparkContext.broadcast(count_keys(keys, width))

    @F.pandas_udf("boolean")
    def repeated(a: pd.Series, b: pd.Series) -> pd.Series:
        counters = sent.value
        return pd.Series(np.minimum.reduce([counters[s] for s in _slots(a.to_numpy(), b.to_numpy(), width)]) > 1)

    return repeated(a, b)
