"""Near-duplicate embeddings by a forest of random-projection trees.

Each tree halves the vectors again and again at the median of a random
projection; vectors near a cut go to both sides.  A node whose vectors are
about as close as linked ones is not cut any more, so dense groups stay
together.  Vectors are compared only with those that share a leaf in some
tree, exactly and in double precision, large leaves in pairs of blocks over
many tasks, and linked pairs are united into components.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlframe.llm.batches import arrow_schema, slices
from crawlframe.llm.components import connected_components
from crawlframe.session import materialize, ship_package

# Rows of a leaf that are compared with the rest of it at a time.
BLOCK_ROWS = 512
# Rows of a leaf that one task holds, about; larger leaves are dealt out.
TASK_ROWS = 4096


class Forest:
    """Trees fitted on a sample of unit vectors: per tree and level a direction, per node a cut and its margin.

    ``reach`` is the distance of vectors that are just linked, and so about
    how far their projections are apart.  Cuts leave half of it on both sides.
    """

    def __init__(self, sample: np.ndarray, trees: int, depth: int, spill: float, reach: float, seed: int):
        rng = np.random.default_rng(seed)
        self.trees, self.depth = trees, depth
        self.directions = rng.standard_normal((trees, depth, sample.shape[1]))
        self.cuts = np.zeros((trees, 2**depth))
        self.margins = np.zeros((trees, 2**depth))
        for tree in range(trees):
            node = np.ones(len(sample), dtype=np.int64)  # the root is 1, the children of n are 2n and 2n + 1
            for level in range(depth):
                at = sample @ self.directions[tree, level]
                for n in range(2**level, 2 ** (level + 1)):
                    own = at[node == n]
                    if self.cuts[tree, n // 2] == np.inf or (len(own) and own.std() < reach):
                        self.cuts[tree, n] = np.inf  # all go left, to the end
                    elif len(own):
                        self.cuts[tree, n] = np.median(own)
                        self.margins[tree, n] = max(reach / 2, np.quantile(np.abs(own - self.cuts[tree, n]), spill))
                node = 2 * node + (at >= self.cuts[tree, node])
        _, leaves = self.leaves(sample)
        self.names, counts = np.unique(leaves, return_counts=True)
        self.shares = counts / max(1, len(sample))

    def blocks(self, leaves: np.ndarray, total: int) -> np.ndarray:
        """Into how many blocks each leaf is cut when ``total`` vectors are dealt to the trees."""
        at = np.minimum(np.searchsorted(self.names, leaves), len(self.names) - 1)
        known = self.names[at] == leaves
        return np.where(known, np.ceil(self.shares[at] * total / TASK_ROWS), 1).astype(np.int64)

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``rows, leaves``: every leaf of every tree that each vector belongs to, in order of rows and leaves."""
        all_rows, all_leaves = [], []
        for tree in range(self.trees):
            rows, node = np.arange(len(vectors)), np.ones(len(vectors), dtype=np.int64)
            for level in range(self.depth):
                off = (vectors @ self.directions[tree, level])[rows] - self.cuts[tree, node]
                margin = self.margins[tree, node]
                left, right = off < margin, off >= -margin
                rows = np.concatenate([rows[left], rows[right]])
                node = np.concatenate([2 * node[left], 2 * node[right] + 1])
            all_rows.append(rows)
            all_leaves.append(node + tree * 2 ** (self.depth + 1))
        rows, found = np.concatenate(all_rows), np.concatenate(all_leaves)
        order = np.lexsort((found, rows))
        return rows[order], found[order]


def padded(vectors: list[list[float]], width: int) -> np.ndarray:
    """The vectors as unit rows of one matrix, shorter ones filled up with zeros."""
    out = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v
    out /= np.abs(out).max(axis=1, keepdims=True)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def leaf_links(leaf: int, units: np.ndarray, lengths: np.ndarray, blocks: np.ndarray, earlier: list[np.ndarray], least: float):
    """``left, right`` row numbers of the leaf's pairs with cosine at least ``least`` that share no earlier leaf.

    Of two blocks only the pairs between them are given, of a single one all.
    """
    across = blocks.min() != blocks.max()
    n = len(units)
    owner = np.repeat(np.arange(n), [len(x) for x in earlier])
    leaves = np.concatenate([*earlier, np.zeros(0, dtype=np.int64)])
    owner, leaves = owner[leaves < leaf], leaves[leaves < leaf]
    starts = np.searchsorted(owner, np.arange(n + 1))
    counts = np.diff(starts)
    span = np.int64(leaf + 1)
    known = np.sort(owner * span + leaves)
    for at in range(0, n, BLOCK_ROWS):
        left, right = np.nonzero(units[at : at + BLOCK_ROWS] @ units[at:].T >= least)
        left, right = left + at, right + at
        keep = (left < right) & (lengths[left] == lengths[right])
        if across:
            keep &= blocks[left] != blocks[right]
        left, right = left[keep], right[keep]
        new = np.ones(len(left), dtype=bool)
        for k in range(int(counts[left].max()) if len(left) and len(known) else 0):
            open_ = np.flatnonzero(new & (counts[left] > k))
            wanted = right[open_] * span + leaves[starts[left[open_]] + k]
            place = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
            new[open_[known[place] == wanted]] = False
        yield left[new], right[new]


def similar_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    least_cosine: float = 0.95,
    trees: int = 10,
    spill: float = 0.15,
    leaf_rows: int = 400,
    sample_rows: int = 50_000,
    seed: int = 7,
) -> DataFrame:
    """One row per vector: id, ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other vectors with cosine >= ``least_cosine``,
    ``component_id`` is the smallest id reachable over such links (the own id
    without any), ``kept`` marks the row that names its component.  Vectors
    that are null, empty, zero or hold null or non-finite values link with
    nothing, and vectors of different lengths never link.

    The cuts are fitted on at most ``sample_rows`` distinct vectors (a
    hash-ordered sample); every vector is indexed.  Equal vectors are
    compared once, and each linked pair is counted in the first leaf it
    shares, so groups of copies and dense clusters cost no pair table.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    sound = F.expr(
        "size(vector) > 0 and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
        " and exists(vector, x -> x <> 0)"
    )
    usable = rows.where(F.coalesce(sound, F.lit(False)))
    classes = materialize(usable.groupBy("vector").agg(F.min("id").alias("class_id"), F.count("*").alias("copies")))
    classes_named = classes.where("class_id is not null")
    stats = classes_named.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not stats[0]:
        return rows.select(
            F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept")
        )
    total, width = stats
    chosen = classes_named.select("class_id").orderBy(F.xxhash64("class_id"), "class_id").limit(sample_rows)
    sample = classes_named.join(chosen, "class_id", "left_semi").orderBy("class_id").select("vector").toArrow()
    depth = max(0, int(np.ceil(np.log2(min(total / leaf_rows, max(1, sample.num_rows / 16))))))
    forest = spark.sparkContext.broadcast(Forest(padded(sample.column(0).to_pylist(), width), trees, depth, spill, float(np.sqrt(2 - 2 * least_cosine)), seed))

    routed_ddl = "leaf long, first long, second long, block long, class_id long, copies long, vector array<double>, leaves array<long>"
    routed_fields = arrow_schema(routed_ddl)

    def route(batches):
        for piece in slices(batches, 2048):
            data = piece.select(["class_id", "copies", "vector"])
            at, leaves = forest.value.leaves(padded(data.column(2).to_pylist(), width))
            starts = np.searchsorted(at, np.arange(data.num_rows + 1))
            lists = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(leaves, pa.int64()))
            # A row meets every block of its leaf, its own one included.
            blocks = forest.value.blocks(leaves, total)
            own = (data.column(0).to_numpy()[at] * 0x9E3779B1 >> 16) % blocks
            meets = np.arange(blocks.sum()) - np.repeat(np.cumsum(blocks) - blocks, blocks)
            at, leaves, own = (np.repeat(x, blocks) for x in (at, leaves, own))
            taken = pa.array(at)
            places = [pa.array(x, pa.int64()) for x in (leaves, np.minimum(own, meets), np.maximum(own, meets), own)]
            columns = [*places, *[c.take(taken) for c in data.columns], lists.take(taken)]
            yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, routed_fields)], schema=routed_fields)

    met_ddl = "class_id long, links long, near_id long"
    met_fields = arrow_schema(met_ddl)

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("class_id")
        found = table.column("vector").to_pylist()
        ids, copies = table.column("class_id").to_numpy(), table.column("copies").to_numpy()
        earlier = [np.asarray(x, dtype=np.int64) for x in table.column("leaves").to_pylist()]
        lengths = np.array([len(x) for x in found])
        links, root = np.zeros(len(ids), dtype=np.int64), np.arange(len(ids))
        blocks = table.column("block").to_numpy()
        for left, right in leaf_links(table.column("leaf")[0].as_py(), padded(found, width), lengths, blocks, earlier, least_cosine):
            np.add.at(links, left, copies[right])
            np.add.at(links, right, copies[left])
            root = united(root, left, right)
        some = links > 0
        return pa.Table.from_arrays([pa.array(x[some], pa.int64()) for x in (ids, links, ids[root])], schema=met_fields)

    met = materialize(classes_named.mapInArrow(route, routed_ddl).groupBy("leaf", "first", "second").applyInArrow(compare, met_ddl))
    counts = met.groupBy("class_id").agg(F.sum("links").alias("links"))
    found = connected_components(met.select(F.col("class_id").alias("a"), F.col("near_id").alias("b")))
    named = (
        classes.join(counts, "class_id", "left")
        .join(found.withColumnRenamed("node", "class_id"), "class_id", "left")
        .select(
            "vector",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "class_id").alias("component_id"),
        )
    )
    return (
        rows.withColumn("vector", F.when(sound, F.col("vector")))
        .join(named, "vector", "left")
        .select("id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
        .select(F.col("id").alias(id_col), "n_links", "component_id", F.coalesce(F.col("id") == F.col("component_id"), F.lit(False)).alias("kept"))
    )


def united(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """``root`` (each row's smallest known partner) after joining the rows of every pair."""
    while True:
        a, b = root[left], root[right]
        apart = a != b
        if not apart.any():
            return root
        root = root.copy()
        np.minimum.at(root, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while (root[root] != root).any():
            root = root[root]
