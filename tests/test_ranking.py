"""Author ranking against a direct solution of its equations."""

from collections import Counter

import numpy as np
import pytest
import regex

from tests.conftest import tables
from tributary.plans import broker


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_scores_solve_the_equations(spark, scale):
    posts = {(r["topic"], r["partition"], r["offset"]): r for r in spark.read.parquet(f"{tables(scale)}/network_posts.parquet").collect()}
    text = lambda b: None if b is None else bytes(b).decode("utf-8", "replace").lower()
    nodes, weights = set(), Counter()
    for r in posts.values():
        if r["topic"] not in ("twitter", "facebook", "instagram"):
            continue
        author, handles = text(r["key"]), set(regex.findall(r"@([\p{L}\p{M}\p{Nd}_]+)", text(r["value"]) or ""))
        nodes |= handles | ({author} - {None})
        weights.update((author, h) for h in handles if author not in (None, h))
    names = sorted(nodes)
    at = {name: i for i, name in enumerate(names)}
    w = np.zeros((len(names), len(names)))
    for (u, v), n in weights.items():
        w[at[u], at[v]] = n
    out = w.sum(axis=1, keepdims=True)
    p = np.where(out > 0, w / np.maximum(out, 1), 1 / len(names))
    exact = np.linalg.solve(np.eye(len(names)) - 0.85 * p.T, np.full(len(names), 0.15 / len(names)))
    found = {r["author"]: r for r in broker.author_ranking(spark, tables(scale)).collect()}
    assert found.keys() == nodes and weights
    assert [found[n]["n_mentions"] for n in names] == list(w.sum(axis=0))
    assert np.allclose([found[n]["score"] for n in names], exact, rtol=1e-3, atol=0)


def test_no_posts_give_no_authors(spark):
    none = spark.createDataFrame([], "topic string, partition int, offset long, key binary, value binary")
    assert broker.rank_authors(none).count() == 0
