"""Near-duplicate documents by 64-bit SimHash fingerprints.

Fingerprints that differ in at most three bits are found by equality joins.
A fingerprint is cut into two halves of 32 bits: three differing bits leave
at least one half with at most one. Each half is therefore indexed once per
bit with that bit blanked out, so two halves that differ in one bit meet
under the key that blanks it. Members of a key are then compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.llm.components import connected_components
from tributary.llm.storage import stored

HALF_BITS = 32
LINKS = pa.schema([("a", pa.int64()), ("b", pa.int64())])

_shingle_hash = partial(xxhash.xxh64_intdigest, seed=42)


def text_fingerprint(text: str | None, words: int = 3) -> int:
    """The SimHash of ``text`` as an unsigned number.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    A bit is set if it is set in over half of the XXH64 hashes of all shingles
    of ``words`` words, repeats included. A text with fewer words is one
    shingle; a null text or one without words gives 0.
    """
    found = (text or "").encode("utf-8").lower().split()
    if not found:
        return 0
    if len(found) < words:
        shingles = [b" ".join(found)]
    else:
        shingles = list(map(b" ".join, zip(*(found[i:] for i in range(words)))))
    hashes = np.fromiter(map(_shingle_hash, shingles), dtype="<u8", count=len(shingles))
    ones = np.zeros(64, dtype=np.int64)
    for block in range(0, len(hashes), 1 << 16):
        part = hashes[block : block + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, words: int = 3) -> Column:
    """The SimHash of a text column as a signed 64-bit integer."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        values = np.array([text_fingerprint(t, words) for t in texts], dtype=np.uint64)
        return pd.Series(values.view(np.int64))

    return of(text)


def _blanked_halves(value: Column) -> Column:
    """All index keys of a fingerprint: half, blanked bit and the other 31 bits of that half."""
    keys = []
    for half in range(2):
        bits = F.shiftrightunsigned(value, HALF_BITS * half).bitwiseAND(F.lit((1 << HALF_BITS) - 1))
        for bit in range(HALF_BITS):
            tag = (half * HALF_BITS + bit) << HALF_BITS
            kept = ((1 << HALF_BITS) - 1) & ~(1 << bit)
            keys.append(bits.bitwiseAND(F.lit(kept)).bitwiseOR(F.lit(tag)))
    return F.array(*keys)


def linking_pairs(values: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join the fingerprints of one key as all links within ``distance`` would.

    A search from one member takes every member near it out of the rest, so
    there are fewer links than members, however many pairs are near.
    """
    rest = np.unique(values)
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            at = reached.pop()
            near = np.bitwise_count(rest ^ at) <= distance
            found, rest = rest[near], rest[~near]
            if len(found):
                yield np.full(len(found), at), found
                reached.extend(found)


def _links_of_keys(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Links within each run of equal keys; rows come sorted by key."""

    def links(keys: np.ndarray, values: np.ndarray) -> Iterator[pa.RecordBatch]:
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        ends = np.r_[starts[1:], len(keys)]
        several = ends - starts > 1
        found = [pair for s, e in zip(starts[several], ends[several]) for pair in linking_pairs(values[s:e], distance)]
        if found:
            a, b = (np.concatenate(side).view(np.int64) for side in zip(*found))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], schema=LINKS)

    held: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in batches:
        keys, values = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(2))
        if not len(keys):
            continue
        values = values.view(np.uint64)
        last = int(np.searchsorted(keys, keys[-1]))
        if last or (held and held[0][0][0] != keys[-1]):
            yield from links(*(np.concatenate(x) for x in zip(*held, (keys[:last], values[:last]))))
            held = []
        held.append((keys[last:], values[last:]))
    if held:
        yield from links(*(np.concatenate(x) for x in zip(*held)))


def fingerprint_links(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Links ``(a, b)`` that connect the distinct values of ``fingerprint`` as all pairs within ``distance`` do."""
    if not 0 <= distance <= 3:
        raise ValueError("two halves with one blanked bit find up to three differing bits")
    parts = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Distinct fingerprints are few bytes that many tasks have to turn into keys.
    different = prints.select("fingerprint").distinct().repartition(parts)
    keys = different.select(F.explode(_blanked_halves(F.col("fingerprint"))).alias("key"), "fingerprint")
    return (
        keys.repartition(parts, "key")
        .sortWithinPartitions("key")
        .mapInArrow(partial(_links_of_keys, distance=distance), "a long, b long")
        .distinct()
    )


def near_duplicates(docs: DataFrame, words: int = 3, distance: int = 3) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs(doc_id, text)``.

    ``component_id`` is the smallest ``doc_id`` that is reachable over links
    between fingerprints at most ``distance`` bits apart. Texts without words
    share the fingerprint 0. Rows with a null ``doc_id`` are linked too, and
    name their group if nothing else does (``component_id`` is then null).
    Other columns are ignored.
    """
    prints = stored(docs.select("doc_id", fingerprint(F.col("text"), words).alias("fingerprint")), "fingerprints")
    groups = connected_components(fingerprint_links(prints, distance))
    firsts = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    placed = firsts.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    names = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    of_print = placed.join(names, "component").select("fingerprint", "component_id")
    return prints.join(of_print, "fingerprint").select("doc_id", "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, words: int = 3, distance: int = 3) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is the smallest of its group of near duplicates.

    All columns are kept. Rows that repeat a ``doc_id`` stay or go together;
    so do the rows of a group that has no ``doc_id`` at all.
    """
    first = near_duplicates(docs, words, distance).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    ids = first.select(F.col("doc_id").alias("first_id")).distinct()
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["first_id"]), "left_semi")
