"""Hard negatives against scoring every pair."""

import math

import numpy as np
from pyspark.sql import functions as F

from crawlframe.llm import hard_negatives as H


def brute_force(rows, anchors, positives=5, negatives=10):
    """Every anchor's triples, from all scores."""
    ids, labels = (np.array([r[k] for r in rows]) for k in (0, 2))
    whole = np.floor(256 * np.array([r[1] for r in rows])).astype(np.int64)
    found = set()
    for a in np.flatnonzero(np.isin(ids, anchors)):
        scores = whole @ whole[a]
        order = [i for i in np.lexsort((ids, -scores)) if i != a]
        for p in [i for i in order if labels[i] == labels[a]][:positives]:
            hits = [i for i in order if labels[i] != labels[a] and 30 * scores[p] <= 100 * scores[i] <= 90 * scores[p]][:negatives]
            found |= {(int(ids[a]), int(ids[p]), r, int(ids[i]), int(scores[p]), int(scores[i])) for r, i in enumerate(hits, 1)}
    return found


def test_same_triples_as_scoring_every_pair(spark):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((12, 9)) / 3
    rows = [(i, (centres[i % 12] + rng.standard_normal(9) / 9).tolist(), int(rng.integers(4))) for i in range(900)]
    rows += [(1000 + i, rows[0][1], i % 3) for i in range(300)]  # a third of all rows are copies
    rows += [(2000, [0.0] * 9, 1), (2010, [-x for x in rows[10][1]], 9)]
    odd = [(3000, None, 1), (3010, [math.nan] * 9, 1), (3020, [None] + [1.0] * 8, 1), (3030, [math.inf] * 9, 1), (3040, rows[1][1], None), (None, rows[1][1], 1)]
    table = spark.createDataFrame([(*r, 0) for r in rows + odd + [rows[5], rows[10]]], "vec_id long, embedding array<double>, label int, rank int")
    found = H.mine_hard_negatives(table, F.col("vec_id") % 10 == 0, codewords=4, sample_rows=300, rows_per_task=400, anchors_at_once=50)
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got))
    assert set(got) == brute_force(rows, [i for i, *_ in rows if i % 10 == 0])


def test_search_skips_cells_that_cannot_matter(monkeypatch):
    rng = np.random.default_rng(6)
    vectors = np.floor(256 * np.repeat(np.eye(8), 100, axis=0) + rng.integers(0, 3, (800, 8)))
    books = tuple(H.fit_codebook(x, 40, rng) for x in (vectors[:, :4], vectors[:, 4:]))
    cells = H.Cells(np.arange(800), np.zeros(800, np.int64), vectors, books)
    best = H.Best(5)
    seen = []
    cells.score = lambda anchor, same, wanted, parts: (seen.extend(parts), H.Cells.score(cells, anchor, same, wanted, parts))
    monkeypatch.setattr(H, "SCORED_ROWS", 50)
    cells.search(H.Anchor(0, 0, vectors[0]), True, [best])
    order = np.lexsort((np.arange(800), -(vectors @ vectors[0])))
    assert best.ids.tolist() == [i for i in order.tolist() if i][:5]
    assert sum(hi - lo for lo, hi in seen) < 400


def test_no_anchor_and_no_row(spark):
    table = spark.createDataFrame([(1, [1.0, 0.0], 0), (2, [], 1)], "vec_id long, embedding array<double>, label int")
    assert H.mine_hard_negatives(table, F.lit(None).cast("boolean")).collect() == []
    assert H.mine_hard_negatives(table.limit(0), F.lit(True)).collect() == []
    assert H.mine_hard_negatives(table, F.lit(True)).collect() == []
