"""The trie of conversation beginnings against one built in plain Python."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from tributary.llm import prefix_trie, queries, screening

TURNS = "conv_id long, turn long, role string, text string, depth int, words int"


def plain_trie(rows, ids):
    """Rows of ``conversation_trie`` for turns whose numbers are distinct within a conversation."""
    talks = {c: [] for c in ids}
    for conv_id, turn, role, text in sorted((r[:4] for r in rows if r[0] is not None), key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        talks.setdefault(conv_id, []).append((role or "", text or ""))
    members = {}
    for c, said in talks.items():
        for d in range(len(said) + 1):
            members.setdefault(tuple(said[:d]), []).append(c)
    found = []
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = lambda n: sum(1 for m in below if len(m) == len(n) + 1 and m[:-1] == n)
        saved = sum((len(members[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) for n in below if n)
        ends = ",".join(str(c) for c in sorted(convs) if len(talks[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        found.append((min(convs), len(node), parent, len(convs), children(node), sum(not children(n) for n in below), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(found, key=repr)


def made_up_turns(seed, conversations):
    """Made-up chat turns that often repeat, with nulls and gaps in their numbers."""
    rng, rows = random.Random(seed), []
    for c in range(conversations):
        numbers = [None, *range(rng.randrange(7))][rng.randrange(2) :]
        for turn in numbers:
            text = rng.choice(["hi", "hi there\n you", "", None, "a b c"]) if rng.random() < 0.9 else f"only {c} "
            rows.append((c, turn, rng.choice(["user", "user", "assistant", None]), text, 5, 5))
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_nodes_equal_those_of_a_plain_trie(spark, seed):
    rows = [*made_up_turns(seed, 150), (None, 1, "user", "nobody's", 0, 0), *((500 + i, 0, "user", "a copied question", 0, 0) for i in range(60))]
    silent = [1000, 1001]
    turns = spark.createDataFrame(rows, TURNS).repartition(5)
    found = queries.conversation_trie(turns, spark.createDataFrame([(c,) for c in silent], "conv_id long"))
    assert sorted(map(tuple, found.collect()), key=repr) == plain_trie(rows, silent)


def test_a_full_sketch_changes_no_node(spark, monkeypatch):
    monkeypatch.setattr(screening, "BLOCK", 16)
    turns = spark.createDataFrame(made_up_turns(3, 120), TURNS)
    exact, *fuller = (sorted(prefix_trie.prefix_trie(turns, None, most).nodes.collect(), key=repr) for most in (1 << 20, 512, 128, 16))
    assert fuller == [exact] * 3


def test_no_conversations_and_one_conversation(spark):
    none = spark.createDataFrame([], TURNS)
    assert prefix_trie.prefix_trie(none).nodes.collect() == []
    one = queries.conversation_trie(none, spark.createDataFrame([(3,)], "conv_id long")).first()
    assert tuple(one)[:7] == (3, 0, None, 1, 0, 1, 0)


def test_repeated_turn_numbers_and_long_texts_count_once_each(spark):
    rows = [(1, 0, "user", "long " * 200_000, 0, 0), (1, 0, "user", "b", 0, 0), (1, 0, "user", "b", 0, 0), (2, 0, "user", "long " * 200_000, 0, 0)]
    nodes = prefix_trie.prefix_trie(spark.createDataFrame(rows, TURNS)).nodes
    assert nodes.agg(F.max("depth"), F.sum(F.when(F.col("conv_id") == 1, 1))).first() == (3, 4)


def test_single_keys_are_proven_and_repeated_ones_never(spark):
    keys = spark.createDataFrame([(i, i * i) for i in [*range(2000), *range(0, 2000, 5)]], "a long, b long").select(F.xxhash64("a").alias("a"), F.xxhash64("b").alias("b"))
    marked = keys.withColumn("repeats", screening.may_repeat(keys, F.col("a"), F.col("b"))).groupBy("a", "b").agg(F.count("*").alias("n"), F.max("repeats").alias("repeats"))
    assert marked.where("n > 1 AND NOT repeats").count() == 0
    assert marked.where("n = 1 AND repeats").count() < 20
