"""Text quality scores: kernel ridge regression over document statistics, calibrated.

Random Fourier features turn a Gaussian kernel over a document's statistics
into a plain linear model.  Its normal equations are sums over rows, so each
partition adds up its own and the sums are added up by matrix row.  Isotonic
calibration then turns the raw value into a probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlframe.llm.batches import arrow_schema, keyed_text, map_slices
from crawlframe.llm.html_text import STOP_WORDS

STATISTICS = (
    "log_words word_chars distinct_words stop_words letters upper digits line_chars sentence_ends commas pipes exclamations other_marks non_ascii "
    "wordless_tokens longest_word"
).split()
STOPS = frozenset(w.encode() for w in STOP_WORDS)
ENDS, OTHER = b".?", b"#$%&*<>=@\\^_`{}~"
# Raw values are counted in steps of this size for calibration.
STEP = 0.001


def statistics(text: str | None) -> list[float]:
    """The document's statistics in the order of ``STATISTICS``; all zero for a null or blank text."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    if not words:
        return [0.0] * len(STATISTICS)
    seen = np.bincount(np.frombuffer(data, np.uint8), minlength=256).astype(float)
    n, size = len(words), len(data)
    upper, lower, wide = seen[65:91].sum(), seen[97:123].sum(), seen[128:].sum()
    marks = sum(seen[c] for c in OTHER)
    lengths = np.fromiter(map(len, words), np.int64, n)
    found = [
        float(np.log1p(n)) / 10,
        min(size / n, 30) / 10,
        len(set(words)) / n,
        sum(w in STOPS for w in words) / n,
        (upper + lower + wide) / size,
        upper / max(1.0, upper + lower),
        seen[48:58].sum() / size,
        float(np.log1p(size / (seen[10] + 1))) / 10,
        min(1.0, sum(seen[c] for c in ENDS) / n),
        min(1.0, seen[44] / n),
        min(1.0, seen[124] / n),
        min(1.0, seen[33] / n),
        min(1.0, marks / n),
        wide / size,
        float((lengths == 1).mean()),
        min(int(lengths.max()), 100) / 100,
    ]
    return [float(x) for x in found]


def document_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, stats`` for every row."""

    def work(piece: pa.RecordBatch) -> dict:
        return {"id": piece.column("id"), "stats": [statistics(t) for t in piece.column("text").to_pylist()]}

    return map_slices(keyed_text(docs, id_col, text_col), work, "id long, stats array<double>")


@dataclass
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    waves: np.ndarray
    shifts: np.ndarray
    weights: np.ndarray | None = None
    steps: np.ndarray | None = None  # raw values at which the calibrated score changes
    scores: np.ndarray | None = None

    def features(self, stats: np.ndarray) -> np.ndarray:
        scaled = np.clip((stats - self.mean) / self.scale, -8, 8)
        waves = np.cos(scaled @ self.waves + self.shifts) * np.sqrt(2 / len(self.shifts))
        return np.hstack([waves, np.ones((len(stats), 1))])

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return np.clip(self.features(stats) @ self.weights, -1, 2)

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(stats), self.steps, self.scores)


def fit_quality(labelled: DataFrame, features: int = 256, width: float = 4.0, ridge: float = 1e-3, seed: int = 11) -> QualityModel:
    """Fit on every row of ``stats, label`` (label 0 or 1); without rows all scores are 0.5."""
    rng = np.random.default_rng(seed)
    n = len(STATISTICS)
    each = [f(F.get("stats", F.lit(i))) for f in (F.avg, F.stddev_pop) for i in range(n)]
    moments = labelled.agg(*[m.alias(f"m{i}") for i, m in enumerate(each)], F.count("*").alias("rows")).first()
    if not moments["rows"]:
        moments = [0.0] * (2 * n)
    mean, scale = np.array(moments[:n]), np.maximum(np.array(moments[n : 2 * n]), 1e-3)
    model = QualityModel(mean, scale, rng.standard_normal((n, features)) / width, rng.uniform(0, 2 * np.pi, features))
    size = features + 1
    fields = arrow_schema("row int, sums array<double>")

    def part(batches):
        total = np.zeros((size, size + 1))
        for batch in batches:
            x = model.features(np.array(batch.column("stats").to_pylist()).reshape(-1, n))
            total += x.T @ np.column_stack([x, batch.column("label").to_numpy().astype(float)])
        yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), pa.array(list(total), pa.list_(pa.float64()))], schema=fields)

    def add(table: pa.Table) -> pa.Table:
        total = np.sum([np.array(r) for r in table.column("sums").to_pylist()], axis=0)
        return pa.Table.from_arrays([table.column("row")[:1], pa.array([total], pa.list_(pa.float64()))], schema=fields)

    rows = labelled.select("stats", "label").mapInArrow(part, "row int, sums array<double>")
    summed = rows.groupBy("row").applyInArrow(add, "row int, sums array<double>").collect()
    equations = np.zeros((size, size + 1))
    for r in summed:
        equations[r["row"]] = r["sums"]
    count = max(1.0, equations[-1, -2])
    model.weights = np.linalg.solve(equations[:, :-1] + ridge * count / features * np.eye(size), equations[:, -1])

    def raw(piece: pa.RecordBatch) -> dict:
        values = model.raw(np.array(piece.column("stats").to_pylist()).reshape(-1, n))
        return {"step": np.round(values / STEP).astype(np.int64), "label": piece.column("label")}

    steps = map_slices(labelled.select("stats", F.col("label").cast("long")), raw, "step long, label long", 4096)
    counted = steps.groupBy("step").agg(F.avg("label").alias("share"), F.count("*").alias("rows")).orderBy("step").collect()
    model.steps, model.scores = isotonic([r["step"] * STEP for r in counted], [r["share"] for r in counted], [r["rows"] for r in counted])
    return model


def isotonic(at: list[float], shares: list[float], rows: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """The rising step function nearest to the shares, as points to interpolate between."""
    pools: list[list[float]] = []  # first and last value, share, rows
    for x, share, n in zip(at, shares, rows):
        pools.append([x, x, share, n])
        while len(pools) > 1 and pools[-2][2] >= pools[-1][2]:
            first, last = pools[-2], pools.pop()
            total = first[3] + last[3]
            pools[-1] = [first[0], last[1], (first[2] * first[3] + last[2] * last[3]) / total, total]
    if not pools:
        return np.array([0.0]), np.array([0.5])
    return np.array([x for p in pools for x in p[:2]]), np.array([p[2] for p in pools for _ in range(2)])


def score_quality(stats: DataFrame, model: QualityModel) -> DataFrame:
    """``id, score`` for every row of ``id, stats``: the probability of label 1."""

    def work(piece: pa.RecordBatch) -> dict:
        return {"id": piece.column("id"), "score": model.score(np.array(piece.column("stats").to_pylist()).reshape(-1, len(STATISTICS)))}

    return map_slices(stats, work, "id long, score double", 4096)
