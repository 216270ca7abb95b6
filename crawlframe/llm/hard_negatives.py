"""Hard negatives for contrastive training, found through an inverted multi-index.

Every vector is cut in two halves, each with its own small codebook; a pair
of codewords names a cell.  An anchor visits the cells from a heap, by the
highest inner product that any vector in them can have: the sum of both
halves' products with the codewords and of what the cells' radii allow.  It
stops when no cell left can change its results, so they are exact.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlframe.llm.batches import arrow_schema, map_slices
from crawlframe.session import materialize, ship_package

# Rows that a task searches at a time, and rows of visited cells that are scored at a time.
BLOCK_ROWS = 32_768
SCORED_ROWS = 2_048


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """A column of number lists as the rows of one matrix, shorter ones filled up with zeros."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(lengths), width))
    starts = np.cumsum(lengths) - lengths
    at = np.arange(lengths.sum()) - np.repeat(starts, lengths)
    out[np.repeat(np.arange(len(lengths)), lengths), at] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def fit_codebook(sample: np.ndarray, codewords: int, rng: np.random.Generator, rounds: int = 10) -> np.ndarray:
    """At most ``codewords`` means of the sample's rows (k-means)."""
    found = np.unique(sample, axis=0)
    means = found[rng.permutation(len(found))[:codewords]]
    for _ in range(rounds):
        own = nearest(sample, means)
        counts = np.bincount(own, minlength=len(means))
        sums = np.stack([np.bincount(own, column, len(means)) for column in sample.T], axis=1) if sample.shape[1] else means
        means = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], means)
    return means


def nearest(rows: np.ndarray, means: np.ndarray) -> np.ndarray:
    return ((means**2).sum(axis=1) - 2 * rows @ means.T).argmin(axis=1)


@dataclass
class Best:
    """The first ``size`` rows with a score from ``low`` to ``high``: higher scores first, then smaller ids."""

    size: int
    low: float = -np.inf
    high: float = np.inf
    scores: np.ndarray = field(default_factory=lambda: np.zeros(0))
    ids: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    def floor(self) -> float:
        """Rows with a lower score cannot enter."""
        return self.scores[-1] if len(self.scores) == self.size else self.low

    def settled(self, most: float) -> bool:
        """Whether rows that score ``most`` at best change nothing; of equal scores, a smaller id still would."""
        return most < self.low or (len(self.scores) == self.size and most < self.scores[-1])

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        fits = (scores >= self.floor()) & (scores <= self.high)
        if fits.any():
            scores, ids = np.concatenate([self.scores, scores[fits]]), np.concatenate([self.ids, ids[fits]])
            order = np.lexsort((ids, -scores))[: self.size]
            self.scores, self.ids = scores[order], ids[order]


@dataclass
class Anchor:
    id: int
    label: int
    vector: np.ndarray
    positives: list[tuple[int, int]] = field(default_factory=list)  # id and score


class Cells:
    """A block of rows, grouped by the codewords of their halves."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, codebooks: tuple[np.ndarray, np.ndarray]):
        self.half = codebooks[0].shape[1]
        halves = vectors[:, : self.half], vectors[:, self.half :]
        codes = [nearest(rows, book) for rows, book in zip(halves, codebooks)]
        order = np.lexsort(codes[::-1])
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.used, self.radii = [], []
        for rows, book, own in zip(halves, codebooks, codes):
            radii = np.zeros(len(book))
            np.maximum.at(radii, own, np.linalg.norm(rows - book[own], axis=1))
            used = np.unique(own)
            self.used.append(book[used])
            self.radii.append(radii[used])
            own[:] = np.searchsorted(used, own)
        cell = (codes[0] * len(self.radii[1]) + codes[1])[order]
        self.edges = np.searchsorted(cell, np.arange(len(self.radii[0]) * len(self.radii[1]) + 1)).tolist()

    def visits(self, vector: np.ndarray) -> Iterator[tuple[float, int]]:
        """Every cell once, the most promising first, with the highest score that it can hold."""
        bounds, orders = [], []
        for part, words, radii in zip((vector[: self.half], vector[self.half :]), self.used, self.radii):
            most = words @ part + np.linalg.norm(part) * radii
            order = np.argsort(-most)
            bounds.append(most[order].tolist())
            orders.append(order.tolist())
        (left, right), (left_order, right_order) = bounds, orders
        heap = [(-left[0] - right[0], 0, 0)]
        while heap:
            most, i, j = heapq.heappop(heap)
            yield -most, left_order[i] * len(right) + right_order[j]
            if j + 1 < len(right):
                heapq.heappush(heap, (-left[i] - right[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(left):
                heapq.heappush(heap, (-left[i + 1] - right[0], i + 1, 0))

    def search(self, anchor: Anchor, same_label: bool, wanted: list[Best]) -> None:
        """Add to ``wanted`` whatever of this block belongs there, visiting no more cells than it takes."""
        open_: list[tuple[int, int]] = []
        rows = 0
        for most, cell in self.visits(anchor.vector):
            # Scores are whole numbers, so half a step covers the rounding of the bounds.
            if all(best.settled(most + 0.5) for best in wanted):
                break
            lo, hi = self.edges[cell], self.edges[cell + 1]
            if lo < hi:
                open_.append((lo, hi))
                rows += hi - lo
            if rows >= SCORED_ROWS:
                self.score(anchor, same_label, wanted, open_)
                open_, rows = [], 0
        if open_:
            self.score(anchor, same_label, wanted, open_)

    def score(self, anchor: Anchor, same_label: bool, wanted: list[Best], parts: list[tuple[int, int]]) -> None:
        scores = np.concatenate([self.vectors[lo:hi] @ anchor.vector for lo, hi in parts])
        ids, labels = (np.concatenate([x[lo:hi] for lo, hi in parts]) for x in (self.ids, self.labels))
        fits = ((labels == anchor.label) == same_label) & (ids != anchor.id) & (scores >= min(best.floor() for best in wanted))
        if fits.any():
            for best in wanted:
                best.add(scores[fits], ids[fits])


def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The batches joined to tables of about ``BLOCK_ROWS`` rows."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= BLOCK_ROWS:
            yield pa.Table.from_batches(held)
            held = []
    if held:
        yield pa.Table.from_batches(held)


FOUND = "anchor_id long, positive_id long, positive_score long, found_id long, score long"


def found_in(index: DataFrame, anchors: list[Anchor], codebooks: tuple[np.ndarray, np.ndarray], size: int, shares: tuple[int, int] | None) -> DataFrame:
    """Each anchor's best rows over the whole index: of its own label, or in its positives' windows if ``shares`` are given."""
    spark = index.sparkSession
    shared = spark.sparkContext.broadcast((anchors, codebooks))
    fields = arrow_schema(FOUND)
    width = sum(book.shape[1] for book in codebooks)

    def run(batches):
        anchors, codebooks = shared.value
        if shares:
            low, high = shares
            wanted = [[Best(size, -(-low * p // 100), high * p // 100) for _, p in a.positives] for a in anchors]
        else:
            wanted = [[Best(size)] for _ in anchors]
        for table in blocks(batches):
            if table.num_rows:
                columns = [table.column(c).to_numpy() for c in ("id", "label")]
                cells = Cells(*columns, matrix(table.column("vector").combine_chunks(), width), codebooks)
                for anchor, own in zip(anchors, wanted):
                    if own:
                        cells.search(anchor, shares is None, own)
        for anchor, own in zip(anchors, wanted):
            for (positive, score), best in zip(anchor.positives or [(None, None)], own):
                n = len(best.ids)
                columns = [[anchor.id] * n, [positive] * n, [score] * n, best.ids, best.scores.astype(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, fields)], schema=fields)

    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "found_id")
    found = index.select("id", "label", "vector").mapInArrow(run, FOUND)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    positives: int = 5,
    negatives: int = 10,
    shares: tuple[int, int] = (30, 90),
    scale: int = 256,
    codewords: int = 16,
    sample_rows: int = 20_000,
    rows_per_task: int = 100_000,
    anchors_at_once: int = 5_000,
    seed: int = 3,
) -> DataFrame:
    """For each anchor and each of its positives, the hardest rows of another label that are not too close.

    A score is the inner product of two vectors whose components were
    multiplied by ``scale`` and rounded down; it is exact below 2^53.  An
    anchor's ``positives`` are the best other rows of its label.  Its
    negatives for one of them are the best ``negatives`` rows of other labels
    that score from ``shares[0]`` to ``shares[1]`` percent of that positive.
    Equal scores are ordered by id.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``.  Rows without id or label, or with a vector that is
    null or holds null or non-finite components, take no part; of rows that
    share an id, the one with the smallest label and vector counts; short
    vectors are filled up with zeros.

    The codebooks are fitted on about ``sample_rows`` rows, all rows are
    indexed.  Anchors are searched ``anchors_at_once``, each time against all
    rows, and only that many are ever on the driver.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    sound = "id is not null and label is not null and vector is not null and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), F.col(vector_col).cast("array<double>").alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("anchor"),
    ).where(sound)
    rows = materialize(rows.groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("r")).select("id", "r.*"))
    total, width, n_anchors = rows.agg(F.count("*"), F.max(F.size("vector")), F.count_if("anchor")).first()
    out = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if not n_anchors:
        return spark.createDataFrame([], out)

    def numbers(table: pa.Table) -> np.ndarray:
        return np.floor(scale * matrix(table.column("vector").combine_chunks(), width)) if table.num_rows else np.zeros((0, width))

    def part(parts: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(parts))

    sample = numbers(rows.where(part(max(1, total // sample_rows)) == 0).select("vector").toArrow())
    rng, half = np.random.default_rng(seed), width // 2
    sample = sample if len(sample) else np.zeros((1, width))
    codebooks = fit_codebook(sample[:, :half], codewords, rng), fit_codebook(sample[:, half:], codewords, rng)
    shared = spark.sparkContext.broadcast(codebooks)

    def place(piece: pa.RecordBatch) -> dict:
        whole = np.floor(scale * matrix(piece.column("vector"), width))
        left, right = (nearest(x, book) for x, book in zip((whole[:, :half], whole[:, half:]), shared.value))
        return {c: piece.column(c) for c in ("id", "label", "anchor")} | {"cell": left * codewords + right, "vector": list(whole)}

    placed = map_slices(rows, place, "id long, label long, anchor boolean, cell long, vector array<double>", 4096)
    # Neighbouring cells share a task; a full cell is spread over several by id.
    index = materialize(placed.repartitionByRange(-(-total // rows_per_task), "cell", "id"))

    parts = -(-n_anchors // anchors_at_once)
    mined = []
    for at in range(parts):
        own = index.where(F.col("anchor") & (part(parts) == at)).select("id", "label", "vector").toArrow()
        if not own.num_rows:
            continue
        whole = matrix(own.column("vector").combine_chunks(), width)
        anchors = {i: Anchor(i, label, v) for i, label, v in zip(own.column("id").to_pylist(), own.column("label").to_pylist(), whole)}
        for r in found_in(index, list(anchors.values()), codebooks, positives, None).collect():
            anchors[r["anchor_id"]].positives.append((r["found_id"], r["score"]))
        negative = found_in(index, [a for a in anchors.values() if a.positives], codebooks, negatives, shares)
        mined.append(materialize(negative))
    found = reduce(DataFrame.unionByName, mined)
    return found.select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
