"""Mixing the sources of a corpus to target weights, in blocks of words.

The documents of a source are laid end to end and cut into blocks of one size,
which is smaller for sources that give few words to the mix. The mix has
slots for blocks: every output shard draws how many of its slots each source
gets, and a source's slots run through its blocks in a pseudorandom order,
again from the start if there are more slots than blocks. Slots and blocks
then meet in a join on the block's index. Only totals per source and counts
per shard and source reach Spark's driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributary.llm.quality import SPACE, words_of
from tributary.llm.storage import stored

#: Documents per group within which running totals are taken.
GROUP = 10_000
#: Slots in a shard of the output, unless ``shards`` says otherwise.
SHARD_SLOTS = 1 << 20
#: Slots that a source fills at least, if its target has as many words.
LEAST_SLOTS = 16


def source_targets(sizes: Mapping[str | None, int], weights: tuple[float, ...], total: float, most: float = 2.0) -> dict[str | None, float]:
    """Words each source should give to a mix of ``total`` words.

    Sources take ``weights`` in turn, by code point with null last. No target
    exceeds ``most`` times its source's size; what is cut off is shared among
    the others by weight, until no target is above.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full: dict[str | None, float] = {}
    while True:
        rest = [s for s in order if s not in full]
        share = (total - sum(full.values())) / (sum(weight[s] for s in rest) or 1)
        above = {s: most * sizes[s] for s in rest if share * weight[s] > most * sizes[s]}
        if not above:
            return full | {s: share * weight[s] for s in rest}
        full |= above


def _row_hash() -> Column:
    """Tells rows with the same ``doc_id`` apart, unless their texts are equal too."""
    return F.xxhash64("doc_id", "source", "text")


def _laid_out(docs: DataFrame) -> DataFrame:
    """``(doc_id, source, row_hash, size, doc_start)``: every row with its first word's number within its source."""
    sized = stored(docs.select("doc_id", "source", _row_hash().alias("row_hash"), F.size(words_of(F.coalesce("text", F.lit("")))).cast("long").alias("size")), "sizes")
    groups = max(1, math.ceil(sized.count() / GROUP))
    sized = sized.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(groups)))
    in_group = Window.partitionBy("source", "part").orderBy("doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    over_groups = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = lambda name, window: F.coalesce(F.sum(name).over(window), F.lit(0))
    totals = sized.groupBy("source", "part").agg(F.sum("size").alias("words"))
    starts = totals.select(F.col("source").alias("s"), F.col("part").alias("p"), earlier("words", over_groups).alias("group_start"))
    rows = sized.withColumn("in_group", earlier("size", in_group))
    joined = rows.join(starts, rows["source"].eqNullSafe(starts["s"]) & (rows["part"] == starts["p"]))
    return joined.select("doc_id", "source", "row_hash", "size", (F.col("group_start") + F.col("in_group")).alias("doc_start"))


def _block_size(target: float, most: int) -> int:
    """Words in the blocks of a source: ``most``, or less if its ``target`` would not fill ``LEAST_SLOTS`` of them."""
    return max(1, min(most, int(target / LEAST_SLOTS)))


def shard_counts(slots: np.ndarray, shards: int, random: np.random.Generator) -> Iterator[np.ndarray]:
    """How many slots of each source every shard gets: multinomial draws, corrected so that all shards together use up ``slots``."""
    left = slots.astype(np.int64)
    for shard in range(shards):
        n, rest = int(left.sum()) // (shards - shard), int(left.sum())
        counts = np.minimum(random.multinomial(n, left / rest), left) if n < rest else left.copy()
        # What a draw took beyond a source's last slots comes from those that have most left.
        for s in np.argsort(counts - left, kind="stable"):
            if (missing := n - int(counts.sum())) <= 0:
                break
            counts[s] += min(missing, left[s] - counts[s])
        left = left - counts
        yield counts


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Where ``index`` goes in a pseudorandom permutation of the numbers below ``size``, another one for every ``key``.

    Both halves of a number's bits are mixed into each other in turn, which is
    a permutation of all numbers of as many bits. A result that is too large is put
    through it again until it isn't.
    """
    half = np.array([(max(int(n) - 1, 1).bit_length() + 1) // 2 for n in np.unique(size)], dtype=np.uint64)[np.unique(size, return_inverse=True)[1]]
    out, size, key = index.astype(np.uint64), size.astype(np.uint64), key.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        h, k, x = half[todo], key[todo], out[todo]
        mask = (np.uint64(1) << h) - np.uint64(1)
        high, low = x >> h, x & mask
        for turn in range(4):
            mixed = (low + k + np.uint64(turn)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            high, low = low, high ^ ((mixed >> np.uint64(32)) & mask)
        out[todo] = (high << h) | low
        todo = todo[out[todo] >= size[todo]]
    return out.astype(np.int64)


def _block(slot: Column, blocks: Column, key: Column) -> Column:
    """The block in a slot of a source. Every pass through the blocks has its own order."""

    @F.pandas_udf("long")
    def block(slot: pd.Series, blocks: pd.Series, key: pd.Series) -> pd.Series:
        slot, blocks = slot.to_numpy(), blocks.to_numpy()
        return pd.Series(permuted(slot % blocks, blocks, key.to_numpy() + slot // blocks * 7919))

    return block(slot, blocks, key)


def mix(docs: DataFrame, weights: tuple[float, ...], epochs: float = 1.5, block_words: int = 64, shards: int | None = None, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """Documents with their sizes and targets, and the spans of words that make up the mix.

    The first result is ``(doc_id, source, size, source_size, target, doc_start)``
    for every row of ``docs(doc_id, text, source)``. The second one is
    ``(shard, slot, source, doc_id, row_hash, doc_start, first_word, n_words)``, a row for
    each piece of a document in a slot. The mix has about ``epochs`` times all
    words. A shard's counts are a multinomial draw, the last shards take what is
    left, so each source is within a block of its target. Blocks have ``block_words`` words, or fewer in small sources. No word is taken more than twice. The same rows and ``seed`` give
    the same mix. A null text has no words; null is a source of its own.
    """
    spark = docs.sparkSession
    placed = stored(_laid_out(docs), "laid-out")
    sizes = {r["source"]: r["size"] for r in placed.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    targets = source_targets(sizes, weights, epochs * sum(sizes.values()))
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    lengths = [_block_size(targets[s], block_words) for s in names]
    blocks = [math.ceil(sizes[s] / length) for s, length in zip(names, lengths)]
    slots = [min(round(targets[s] / length), 2 * n) for s, n, length in zip(names, blocks, lengths)]

    random, drawn, first = np.random.default_rng(seed), [], np.zeros(len(names), dtype=np.int64)
    shards = shards or max(64, math.ceil(sum(slots) / SHARD_SLOTS))
    for shard, counts in enumerate(shard_counts(np.array(slots, dtype=np.int64), shards, random) if sum(slots) else ()):
        drawn += [(shard, int(s), int(first[s]), int(counts[s])) for s in np.flatnonzero(counts)]
        first += counts
    plan = spark.createDataFrame(drawn, "shard int, source_no int, first long, n long")
    facts = [(i, s, sizes[s], float(targets[s]), n, int(random.integers(1 << 40)), length) for i, (s, n, length) in enumerate(zip(names, blocks, lengths))]
    sources = spark.createDataFrame(facts, "source_no int, name string, source_size long, target double, blocks long, key long, length long")

    known = placed.join(F.broadcast(sources), placed["source"].eqNullSafe(sources["name"]))
    taken = (
        plan.join(F.broadcast(sources), "source_no")
        .repartition(shards, "shard", "source_no")
        .select("shard", "source_no", "blocks", "key", F.explode(F.sequence("first", F.col("first") + F.col("n") - 1)).alias("slot"))
        .select("shard", "source_no", "slot", _block(F.col("slot"), F.col("blocks"), F.col("key")).alias("block"))
    )
    end = F.col("doc_start") + F.col("size")
    pieces = known.where("size > 0").select(
        "source_no", "source", "doc_id", "row_hash", "doc_start", end.alias("doc_end"), "length", F.explode(F.sequence(F.floor(F.col("doc_start") / F.col("length")), F.floor((end - 1) / F.col("length")))).alias("block")
    )
    low = F.greatest("doc_start", F.col("block") * F.col("length"))
    high = F.least("doc_end", (F.col("block") + 1) * F.col("length"))
    # Spark takes the slots for as small as the plan they are made of, and would broadcast them all.
    spans = taken.hint("merge").join(pieces, ["source_no", "block"]).select(
        "shard", "slot", "source", "doc_id", "row_hash", "doc_start", (low - F.col("doc_start")).alias("first_word"), (high - low).alias("n_words")
    )
    return known.select("doc_id", "source", "size", "source_size", "target", "doc_start"), spans


def mixed_pieces(docs: DataFrame, weights: tuple[float, ...], block_words: int = 1024, **options) -> DataFrame:
    """The mix as rows with the columns of ``docs``, ``shard`` and ``slot``: one for each piece of a document in a slot.

    ``text`` is the piece with the white space between its words, and
    ``n_chars``, if ``docs`` has it, its length. Write the rows partitioned by shard and sorted
    by slot to train on them in the order of the mix. Of rows with equal id, source and text, the other columns are taken from any one.
    """
    _, spans = mix(docs, weights, block_words=block_words, **options)
    by_row = spans.groupBy("row_hash").agg(F.collect_list(F.struct("shard", "slot", "first_word", "n_words")).alias("spans"))
    both = docs.select(F.struct(*docs.columns).alias("doc"), _row_hash().alias("row_hash")).dropDuplicates(["row_hash"]).join(by_row, "row_hash")
    words = F.regexp_extract_all("doc.text", F.lit(f"[^{SPACE}]+[{SPACE}]*"), F.lit(0))
    piece = lambda w, s: F.struct(s["shard"].alias("shard"), s["slot"].alias("slot"), F.array_join(F.slice(w, s["first_word"].cast("int") + 1, s["n_words"].cast("int")), "").alias("text"))
    # A list of one list of words, so that these are found once for all pieces.
    cut = F.transform(F.array(words), lambda w: F.transform("spans", lambda s: piece(w, s)))[0]
    pieces = both.select("doc", F.explode(cut).alias("piece"))
    new = {"text": F.col("piece.text"), "n_chars": F.length("piece.text").cast("long")}
    return pieces.select(*(new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns), F.col("piece.shard").alias("shard"), F.col("piece.slot").alias("slot"))


def mixed_texts(docs: DataFrame, weights: tuple[float, ...], block_words: int = 1024, **options) -> DataFrame:
    """``mixed_pieces`` with the columns of ``docs`` only."""
    pieces = mixed_pieces(docs, weights, block_words, **options)
    return pieces.toDF(*docs.columns, "_shard", "_slot").drop("_shard", "_slot")
