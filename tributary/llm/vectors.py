"""Near-duplicate vectors by cosine, compared exactly in tiles over principal components.

Vectors are scaled to length one and turned so that their leading dimensions
hold most of what tells them apart. Tiles of vectors are compared pairwise.
Each comparison first adds up the products of the leading dimensions. What the
remaining ones can still add is at most the product of both remaining lengths,
so most pairs are given up early; only pairs that reach the end are links.
Pairs of tiles are shuffled in several passes, so that the disk space they take
grows with the number of vectors and not with its square. Vectors are stored and
shuffled as they came, with their length, and scaled where they are used: single
precision then takes half the space of the scaled double precision.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.llm.components import connected_components
from tributary.llm.storage import discard, free_shuffles, stored
from tributary.streaming.workspace import new_run_folder

TILE_ROWS, BLOCK_ROWS, DIMENSIONS_PER_STEP = 4096, 512, 16
#: Pairs of tiles that are shuffled at once, or half as many as there are tiles if that is more.
PAIRS_AT_ONCE = 64
#: Vectors from which the principal components are taken. They only set the order of the work, not its result.
SAMPLE_ROWS = 10_000


def principal_components(vectors: DataFrame) -> np.ndarray:
    """An orthogonal matrix of principal directions, strongest first, of about ``SAMPLE_ROWS`` of ``vectors(unit)``."""
    n = vectors.count()
    picked = vectors.where(F.pmod(F.xxhash64("unit"), F.lit(1_000_000)) < int(1_000_000 * min(1.0, SAMPLE_ROWS / max(n, 1))))
    rows = picked.select("unit").limit(2 * SAMPLE_ROWS).toArrow().column("unit").to_pylist()
    if not rows:
        first = vectors.select("unit").first()
        rows = [first["unit"]] if first else [[1.0]]
    sample = np.array(rows)
    return np.linalg.eigh(sample.T @ sample)[1][:, ::-1]


def local_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """At most one link per node that joins the same nodes as all pairs ``a``, ``b`` do."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = ends[: len(a)], ends[len(a) :]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[x], label[y])
        new = label.copy()
        np.minimum.at(new, x, low)
        np.minimum.at(new, y, low)
        new = new[new]
        if (new == label).all():
            break
        label = new
    tied = label != np.arange(len(nodes))
    return nodes[tied], nodes[label[tied]]


def near_pairs(a: np.ndarray, b: np.ndarray, basis: np.ndarray, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions in ``a`` and ``b`` of all pairs of unit vectors with a cosine of at least ``threshold``, block by block."""
    step, slack = DIMENSIONS_PER_STEP, 1e-4
    turned = [(v @ basis).astype(np.float32) for v in (a, b)]
    rest = [np.sqrt(np.maximum((t[:, ::-1] ** 2).cumsum(axis=1)[:, ::-1], 0)) for t in turned]
    left = lambda side, rows, dim: rest[side][rows, dim] if dim < a.shape[1] else 0.0
    for at in range(0, len(a), BLOCK_ROWS):
        rows = slice(at, at + BLOCK_ROWS)
        sums = turned[0][rows, :step] @ turned[1][:, :step].T
        if step < a.shape[1]:
            possible = sums + np.outer(left(0, rows, step), left(1, slice(None), step)) >= threshold - slack
        else:
            possible = sums >= threshold - slack
        i, j = np.nonzero(possible)
        sums, i = sums[i, j], i + at
        for part in range(0, len(i), 100_000):
            p, q, s = i[part : part + 100_000], j[part : part + 100_000], sums[part : part + 100_000]
            for dim in range(step, a.shape[1], step):
                s = s + np.einsum("ij,ij->i", turned[0][p, dim : dim + step], turned[1][q, dim : dim + step])
                keep = s + left(0, p, dim + step) * left(1, q, dim + step) >= threshold - slack
                p, q, s = p[keep], q[keep], s[keep]
            exact = np.einsum("ij,ij->i", a[p], b[q]) >= threshold
            if exact.any():
                yield p[exact], q[exact]


def _scaled(column: str = "vector", size: str = "size") -> Column:
    """A vector in double precision, scaled to length one."""
    return F.transform(column, lambda v: v.cast("double") / F.col(size))


def _tiles(vectors: DataFrame, basis: np.ndarray) -> DataFrame:
    """``(tile, low, high, ids, copies, sizes, values)``: up to ``TILE_ROWS`` vectors per row, ordered by their first component."""
    first = [float(x) for x in basis[:, 0]]
    lead = F.aggregate(F.zip_with(_scaled(), F.array(*map(F.lit, first)), lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, made, held = TaskContext.get().partitionId(), 0, []

        def tile(rows: pa.Table) -> pa.RecordBatch:
            column = lambda name: rows[name].combine_chunks()
            values = {
                "tile": (part << 32) + made, "low": column("lead")[0].as_py(), "high": column("lead")[-1].as_py(),
                "ids": column("class_id").to_numpy().astype("<i8").tobytes(), "copies": column("copies").to_numpy().astype("<i8").tobytes(),
                "sizes": column("size").to_numpy().astype("<f8").tobytes(), "values": column("vector").flatten().to_numpy().tobytes(),
            }
            return pa.RecordBatch.from_pylist([values])

        for batch in batches:
            held.append(batch)
            while sum(b.num_rows for b in held) >= TILE_ROWS:
                rows = pa.Table.from_batches(held)
                yield tile(rows.slice(0, TILE_ROWS))
                made, held = made + 1, rows.slice(TILE_ROWS).to_batches()
        if sum(b.num_rows for b in held):
            yield tile(pa.Table.from_batches(held))

    ordered = vectors.withColumn("lead", lead).repartitionByRange("lead", "class_id").sortWithinPartitions("lead", "class_id")
    return ordered.select("class_id", "copies", "size", "vector", "lead").mapInArrow(pack, "tile long, low double, high double, ids binary, copies binary, sizes binary, values binary")


def _tile_pairs(tiles: DataFrame, threshold: float) -> DataFrame:
    """Pairs of tiles that can hold links: first components of linked vectors are at most a chord apart."""
    bounds = sorted(tuple(r) for r in tiles.select("low", "high", "tile").collect())
    reach = np.sqrt(max(2 - 2 * threshold, 0)) + 1e-6
    lows = np.array([b[0] for b in bounds])
    rows = [(i, b[2], int(np.searchsorted(lows, b[1] + reach, side="right")) - 1) for i, b in enumerate(bounds)]
    numbered = tiles.sparkSession.createDataFrame(rows, "number int, tile long, last int")
    pairs = numbered.select(F.col("tile").alias("a"), F.explode(F.sequence("number", "last")).alias("number"))
    return pairs.join(numbered.select("number", F.col("tile").alias("b")), "number").select("a", "b")


def _compare(tiles: DataFrame, basis: np.ndarray, threshold: float, kind: str) -> DataFrame:
    """``(a, b, links)``: per class ``a``, how many vectors of other classes it links with (``b`` null), and links that tie it to ``b``.

    ``kind`` is the number type of the vectors, ``float`` or ``double``.
    """
    dims = len(basis)
    side = lambda name: tiles.select(F.col("tile").alias(name), *(F.col(c).alias(f"{name}_{c}") for c in ("ids", "copies", "sizes", "values")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = lambda value: np.frombuffer(value.as_py(), dtype="<i8")
        for batch in batches:
            for row in range(batch.num_rows):
                at = lambda name: batch.column(batch.schema.get_field_index(name))[row]
                ids, copies = [numbers(at(f"{s}_ids")) for s in "ab"], [numbers(at(f"{s}_copies")) for s in "ab"]
                values = [np.frombuffer(at(f"{s}_values").as_py(), dtype={"float": "<f4", "double": "<f8"}[kind]).reshape(-1, dims) for s in "ab"]
                units = [v.astype("<f8") / np.frombuffer(at(f"{s}_sizes").as_py(), dtype="<f8")[:, None] for s, v in zip("ab", values)]
                same, found = at("a").as_py() == at("b").as_py(), [np.zeros(len(x), dtype=np.int64) for x in ids]
                ties = []
                for p, q in near_pairs(*units, basis, threshold):
                    if same:
                        p, q = p[p < q], q[p < q]
                    np.add.at(found[0], p, copies[1][q])
                    np.add.at(found[1], q, copies[0][p])
                    if len(p):
                        ties.append(local_links(ids[0][p], ids[1][q]))
                for x, n in zip(ids, found):
                    yield pa.RecordBatch.from_arrays([pa.array(x[n > 0]), pa.nulls(int((n > 0).sum()), pa.int64()), pa.array(n[n > 0])], names=["a", "b", "links"])
                for a, b in ties:
                    yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(np.zeros(len(a), dtype=np.int64))], names=["a", "b", "links"])

    spark, path, schema = tiles.sparkSession, new_run_folder(tiles.sparkSession, "comparisons"), "a long, b long, links long"
    pairs = stored(_tile_pairs(tiles, threshold), "tile-pairs")
    passes = max(1, math.ceil(pairs.count() / max(PAIRS_AT_ONCE, tiles.count() // 2)))
    for number in range(passes):
        some = F.broadcast(pairs.where(F.pmod(F.xxhash64("a", "b"), F.lit(passes)) == number))
        rows = side("a").join(some, "a").join(side("b").join(some, "b"), ["a", "b"])
        rows.mapInArrow(compare, schema).write.mode("append").parquet(path)
        free_shuffles(spark)
    return spark.read.schema(schema).parquet(path)


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.9) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``vectors(vec_id, embedding)``.

    ``n_links`` counts the other vectors with a cosine of at least
    ``threshold``, ``component_id`` is the smallest ``vec_id`` that is
    reachable over such links, and ``kept`` marks the row that has it. Vectors that are
    null, empty, zero or hold a null or non-finite component have no links, nor
    have rows without a ``vec_id``.
    All others must have the same number of dimensions. Equal vectors are
    compared once and counted as often as they occur.
    """
    same = ["hash_a", "hash_b"]
    x = F.transform("embedding", lambda v: v.cast("double"))
    usable = F.coalesce(F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))), F.lit(False))
    size = F.sqrt(F.aggregate(x, F.lit(0.0), lambda total, v: total + v * v))
    kind = "float" if vectors.schema["embedding"].dataType.elementType.simpleString() == "float" else "double"
    kept = vectors.select("vec_id", F.col("embedding").cast(f"array<{kind}>").alias("vector"), F.when(F.col("vec_id").isNotNull() & usable & (size > 0), size).alias("size"))
    # Two hashes stand for a scaled vector wherever equal ones have to meet.
    rows = kept.select("*", *(F.when(F.col("size").isNotNull(), F.xxhash64(F.lit(salt), _scaled())).alias(name) for salt, name in enumerate(same)))
    grouped = rows.where("size IS NOT NULL").groupBy(*same).agg(F.min("vec_id").alias("class_id"), F.count("*").alias("copies"), F.first(F.struct("size", "vector")).alias("one"))
    classes = stored(grouped.select(*same, "class_id", "copies", "one.*"), "vectors", free=True)
    basis = principal_components(classes.select(_scaled().alias("unit")))
    tiles = stored(_tiles(classes, basis), "tiles", free=True)
    found = _compare(tiles, basis, threshold, kind)
    discard(tiles)
    counts = found.where("b IS NULL").groupBy(F.col("a").alias("class_id")).agg(F.sum("links").alias("links"))
    groups = connected_components(found.where("b IS NOT NULL").select("a", "b"))
    placed = (
        classes.join(counts, "class_id", "left")
        .join(groups.withColumnRenamed("node", "class_id"), "class_id", "left")
        .select(*same, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "class_id").alias("component_id"))
    )
    return (
        rows.select("vec_id", *same).join(placed, same, "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )
