"""Groups of thousands of near copies: every link is counted, over several tasks."""

import numpy as np

from crawlframe.llm import embeddings


def test_all_links_of_a_dense_group(spark):
    rng = np.random.default_rng(3)
    group = rng.standard_normal(16) + rng.standard_normal((6000, 16)) * 0.15
    vectors = np.vstack([group, rng.standard_normal((1000, 16))])
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {r["vec_id"]: r["n_links"] for r in embeddings.similar_vectors(table, trees=4).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    exact = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    assert exact.sum() > 10**7
    assert sum(found.values()) >= 0.99 * exact.sum()
    assert all(found[i] <= n for i, n in enumerate(exact))


def test_nearly_all_links_share_a_leaf():
    rng = np.random.default_rng(5)
    centre = rng.standard_normal(64)
    group = centre / np.linalg.norm(centre) + rng.standard_normal((20_000, 64)) * 0.025
    vectors = np.vstack([group, rng.standard_normal((10_000, 64))])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    forest = embeddings.Forest(vectors[::3], trees=10, depth=7, spill=0.15, reach=0.1**0.5, seed=1)
    rows, leaves = forest.leaves(vectors[:2000])
    held = np.split(leaves, np.searchsorted(rows, np.arange(1, 2000)))
    pairs = [(i, j) for i, j in rng.integers(0, 2000, (5000, 2)) if i != j and vectors[i] @ vectors[j] >= 0.95]
    assert len(pairs) > 1000
    assert np.mean([bool(set(held[i]) & set(held[j])) for i, j in pairs]) >= 0.99
