"""Conversations as a trie of the beginnings that they share.

Conversations that start alike can be encoded, cached or trained on together.
A node is a distinct sequence of first turns. Most beginnings past the first
few turns belong to one conversation only, so a count-min sketch screens them:
what it proves single is written where it stands, and only beginnings that may
be shared are shuffled and grouped exactly. Beginnings are compared by 128
bits of hash.

Nodes are known by the smallest conversation that goes through them, their
owner. A conversation owns its nodes from some depth on, so sums over subtrees
need no walk over levels: each conversation adds up what its own nodes give,
from its end upwards, and every node sums over its conversations.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributary.llm.screening import MOST_COUNTERS, may_repeat
from tributary.llm.storage import stored

#: A parent with over one in this many of all nodes as children is joined apart, so there are never more such parents.
HOT_SHARE = 1000
#: Conversation ids in a row of a list that is hashed.
LISTED = 10_000


class Trie(NamedTuple):
    """``nodes(a, b, conv_id, depth, parent_conv_id, n_convs, n_ends, n_children, n_leaves, saved_tokens)`` and ``ends(conv_id, a, b)``.

    ``a`` and ``b`` are the hash of a node's turns. ``ends`` has the last node
    of every conversation.
    """

    nodes: DataFrame
    ends: DataFrame


def conversation_prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every beginning of every conversation, the empty one included.

    ``(conv_id, depth, a, b, parent_a, parent_b, words, ends)``: ``words`` counts those of its
    last text and ``ends`` is 1 for the whole conversation. Texts themselves aren't shuffled.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    said = turns.where("conv_id IS NOT NULL").select(
        "conv_id",
        "turn",
        F.xxhash64(role, text).alias("one"),
        F.xxhash64(text, F.lit(1), role).alias("two"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
    )
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "one", "two")
    placed = said.withColumn("depth", F.row_number().over(order)).withColumn("ends", F.lead("one").over(order).isNull())
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    one, two = F.xxhash64("depth", "one"), F.xxhash64("two", "depth")
    deeper = placed.withColumns({"h1": one, "h2": two}).select(
        "conv_id",
        "depth",
        F.bit_xor("h1").over(so_far).alias("a"),
        F.bit_xor("h2").over(so_far).alias("b"),
        F.coalesce(F.bit_xor("h1").over(before), F.lit(0)).alias("parent_a"),
        F.coalesce(F.bit_xor("h2").over(before), F.lit(0)).alias("parent_b"),
        "words",
        F.col("ends").cast("int").alias("ends"),
    )
    ids = turns.select("conv_id", F.lit(0).alias("ends"))
    if conversations is not None:
        ids = ids.union(conversations.select("conv_id", F.lit(1)))
    zero = F.lit(0).cast("long")
    tops = ids.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.min("ends").alias("ends"))
    return tops.select("conv_id", F.lit(0).alias("depth"), *(zero.alias(c) for c in ("a", "b", "parent_a", "parent_b", "words")), "ends").union(deeper)


def _with_parents(nodes: DataFrame) -> DataFrame:
    """``nodes`` with the owner of each one's parent. Parents with very many children are few and are broadcast."""
    parent = ["parent_a", "parent_b"]
    many = nodes.count() / HOT_SHARE
    parents = nodes.select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    hot, rest = (parents.where(c).drop("n_children") for c in (F.col("n_children") > many, F.col("n_children") <= many))
    below = nodes.where("depth > 0")
    # A parent that isn't among the nodes is in a tail, so it has the same owner.
    owner = F.coalesce("parent_conv_id", "conv_id").alias("parent_conv_id")
    other = below.join(F.broadcast(hot), parent, "left_anti").join(rest, parent, "left")
    return (
        nodes.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long"))
        .unionByName(below.join(F.broadcast(hot), parent))
        .unionByName(other.select(*nodes.columns, owner))
    )


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, most_counters: int = MOST_COUNTERS) -> Trie:
    """The trie of ``turns(conv_id, turn, role, text)``.

    Turns are ordered by ``turn``, null first, and equal numbers by a hash of
    role and text. Null roles and texts are empty; rows without ``conv_id``
    are left out, and so are other columns. ``conversations(conv_id)`` may name
    conversations that have no turns: they end at the root. Without any
    conversation there are no nodes.

    ``n_convs`` and ``n_ends`` count a node's conversations and those that end there, ``n_children``
    its children and ``n_leaves`` the childless nodes at or below it. ``saved_tokens`` is
    what sharing saves at or below it: a node's words, once for each conversation but the first.
    """
    prefixes = stored(conversation_prefixes(turns, conversations), "prefixes")
    shared = (F.col("depth") == 0) | may_repeat(prefixes.select("a", "b"), F.col("parent_a"), F.col("parent_b"), most_counters)
    screened = stored(prefixes.withColumn("exact", shared), "screened-prefixes")

    # A proven single parent: this beginning and all after it are the conversation's own.
    one, ends = F.lit(1).cast("long"), F.col("ends").cast("long")
    tails = screened.where("NOT exact").select(
        "a", "b", "conv_id", "depth", F.col("conv_id").alias("parent_conv_id"),
        one.alias("n_convs"), ends.alias("n_ends"), (1 - ends).alias("n_children"), one.alias("n_leaves"), F.lit(0).cast("long").alias("saved_tokens"),
    )

    members = screened.where("exact")
    grouped = members.groupBy("a", "b").agg(
        *(F.min(c).alias(c) for c in ("conv_id", "depth", "parent_a", "parent_b", "words")), F.count("*").alias("n_convs"), F.sum("ends").alias("n_ends")
    )
    grouped = stored(grouped, "prefix-groups")
    children = grouped.where("depth > 0").groupBy(F.col("parent_a").alias("a"), F.col("parent_b").alias("b")).agg(F.count("*").alias("found"))
    # The only child of a single node may be in a tail.
    n_children = F.when(F.col("n_convs") == 1, 1 - F.col("n_ends")).otherwise(F.coalesce("found", F.lit(0)))
    nodes = stored(grouped.join(children, ["a", "b"], "left").withColumn("n_children", n_children).drop("found"), "prefix-nodes")

    gives = nodes.select(
        "conv_id", "depth", F.lit(None).cast("long").alias("a"), F.lit(None).cast("long").alias("b"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved"), ((F.col("n_convs") == 1) | (F.col("n_children") == 0)).cast("long").alias("leaf"),
    )
    none = F.lit(0).cast("long")
    upwards = Window.partitionBy("conv_id").orderBy(F.col("depth").desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    sums = (
        members.select("conv_id", "depth", "a", "b", none.alias("saved"), none.alias("leaf")).union(gives)
        .select("a", "b", F.sum("saved").over(upwards).alias("saved"), F.max("leaf").over(upwards).alias("leaf"))
        .where("a IS NOT NULL").groupBy("a", "b").agg(F.sum("saved").alias("saved_tokens"), F.sum("leaf").alias("n_leaves"))
    )
    full = _with_parents(nodes).join(sums, ["a", "b"])
    return Trie(full.select(tails.columns).union(tails), screened.where("ends = 1").select("conv_id", "a", "b"))


def list_checksums(ends: DataFrame) -> DataFrame:
    """``(a, b, ends_sha256)``: SHA-256 of the ids of ``ends(conv_id, a, b)`` that share a node, in order, with commas between.

    Ids are joined in ranges of ``LISTED`` first. A list is then hashed as a stream of these, so it is never held whole.
    """
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    parts = ends.groupBy("a", "b", F.floor(F.col("conv_id") / LISTED).alias("part")).agg(ids.alias("ids"))
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("ends_sha256", pa.string())])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            out = []
            for a, b, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if (a, b) == node:
                    digest.update(b",")
                else:
                    if node:
                        out.append((*node, digest.hexdigest()))
                    node, digest = (a, b), hashlib.sha256()
                digest.update(ids.encode())
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)
        if node:
            yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip((*node, digest.hexdigest()), schema)], schema=schema)

    ordered = parts.repartition("a", "b").sortWithinPartitions("a", "b", "part").select("a", "b", "ids")
    return ordered.mapInArrow(hashed, "a long, b long, ends_sha256 string")
