"""Language identification, word by word, with a linear-chain conditional random field.

Every word gets a score per language from its affixes, character n-grams and
itself (the lexicon); learned transitions link it to its neighbours, and
forward-backward gives each word's probabilities.  So text that switches
languages is told apart within a document; the document's language is the one
with the most probability over its words.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from crawlframe.llm.batches import keyed_text, map_slices, slices
from crawlframe.session import ship_package

WORD = re.compile(r"[^\W\d_]+")
UNKNOWN = "und"


def word_features(word: str) -> set[str]:
    """Lexicon entry, affixes of up to three characters and trigrams."""
    marked = f"^{word}$"
    grams = {marked[i : i + 3] for i in range(len(marked) - 2)}
    return grams | {"=" + word, "<" + word[:1], "<" + word[:2], ">" + word[-1:], ">" + word[-2:], ">" + word[-3:]}


def marginals(scores: np.ndarray, starts: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Each word's label probabilities by forward-backward over all chains at once.

    ``scores`` has a row per word, ``starts`` marks the first word of each
    chain.  The words are cut into about sqrt(n) equal runs.  Products of
    each run's step matrices carry the messages from run to run, and within
    the runs all are advanced together, so the result is exact.
    """
    n, labels = scores.shape
    if not n:
        return scores
    size = int(np.ceil(np.sqrt(n)))
    runs = -(-n // size)
    emit = np.ones((runs * size, labels))
    emit[:n] = np.exp(scores - scores.max(axis=1, keepdims=True))
    first = np.ones(runs * size, dtype=bool)
    first[:n] = starts
    emit, first = emit.reshape(runs, size, labels), first.reshape(runs, size)
    step = np.exp(transitions - transitions.max())
    free = np.ones_like(step)

    def scaled(x: np.ndarray) -> np.ndarray:
        return x / x.sum(axis=tuple(range(1, x.ndim)), keepdims=True)

    def moves(at: int) -> np.ndarray:
        return np.where(first[:, at, None, None], free, step) * emit[:, at, None, :]

    product = np.broadcast_to(np.eye(labels), (runs, labels, labels))
    for at in range(size):
        product = scaled(product @ moves(at))
    ahead, behind = np.ones((runs, labels)), np.ones((runs, labels))
    for r in range(1, runs):
        ahead[r] = ahead[r - 1] @ product[r - 1]
        ahead[r] /= ahead[r].sum()
        behind[-1 - r] = product[-r] @ behind[-r]
        behind[-1 - r] /= behind[-1 - r].sum()
    out = np.empty((runs, size, labels))
    for at in range(size):
        ahead = scaled((ahead[:, None, :] @ moves(at))[:, 0])
        out[:, at] = ahead
    for at in range(size - 1, -1, -1):
        out[:, at] *= behind
        behind = scaled((moves(at) @ behind[:, :, None])[:, :, 0])
    out = out.reshape(-1, labels)[:n]
    return out / out.sum(axis=1, keepdims=True)


@dataclass
class LanguageModel:
    languages: list[str]
    places: dict[str, int]  # of features in the weights
    weights: np.ndarray
    transitions: np.ndarray

    def scores(self, words: list[str]) -> np.ndarray:
        """One row of language scores per word."""
        found = [[self.places[f] for f in word_features(w) if f in self.places] for w in words]
        owner = np.repeat(np.arange(len(words)), [len(x) for x in found])
        rows = self.weights[np.array([p for x in found for p in x], dtype=np.int64)]
        return np.column_stack([np.bincount(owner, rows[:, k], len(words)) for k in range(len(self.languages))])


def labelled_sample(docs: DataFrame, text_col: str, lang_col: str, per_language: int) -> list[tuple[str, str]]:
    """``(text, language)`` of at most ``per_language`` whole documents of each language, in hash order."""
    rows = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text is not null and lang is not null")
    keyed = rows.withColumn("key", F.xxhash64("text"))
    order = Window.partitionBy("lang").orderBy("key")
    chosen = keyed.select("lang", "key").distinct().withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= per_language)
    found = keyed.join(chosen, ["lang", "key"], "left_semi").groupBy("lang", "key").agg(F.min("text").alias("text"))
    return sorted((r["text"], r["lang"]) for r in found.collect())


def fit_languages(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    per_language: int = 100,
    rounds: int = 60,
    seed: int = 5,
) -> LanguageModel | None:
    """Learn from at most ``per_language`` documents of each language (a bounded sample); None without any.

    Pieces of their whole texts are mixed across languages, so the transitions are learned from text that switches.
    """
    sample = labelled_sample(docs, text_col, lang_col, per_language)
    languages = sorted({lang for _, lang in sample})
    rng = np.random.default_rng(seed)
    pieces = []
    for text, lang in sample:
        words = WORD.findall(text.lower())
        pieces += [(words[c : c + 25], languages.index(lang)) for c in range(0, len(words), 25)]
    if not pieces:
        return None
    pieces = [pieces[i] for i in rng.permutation(len(pieces))]
    words = [w for p, _ in pieces for w in p]
    truth = np.repeat([k for _, k in pieces], [len(p) for p, _ in pieces])
    vocabulary = sorted(set(words))
    number = {w: i for i, w in enumerate(vocabulary)}
    own = np.array([number[w] for w in words])
    features = [word_features(w) for w in vocabulary]
    places = {f: i for i, f in enumerate(sorted(set().union(*features)))}
    owner = np.repeat(np.arange(len(vocabulary)), [len(f) for f in features])
    place = np.array([places[f] for fs in features for f in fs])
    k = len(languages)
    model = LanguageModel(languages, places, np.zeros((len(places), k)), np.zeros((k, k)))
    starts = np.zeros(len(words), dtype=bool)
    starts[0] = True
    target = np.eye(k)[truth]
    observed = np.zeros((k, k))
    np.add.at(observed, (truth[:-1], truth[1:]), 1)
    power = np.zeros_like(model.weights)
    for _ in range(rounds):
        word_scores = np.column_stack([np.bincount(owner, model.weights[place, j], len(vocabulary)) for j in range(k)])
        found = marginals(word_scores[own], starts, model.transitions)
        missing = np.column_stack([np.bincount(own, (target - found)[:, j], len(vocabulary)) for j in range(k)])
        slope = np.column_stack([np.bincount(place, missing[owner, j], len(places)) for j in range(k)]) - 0.1 * model.weights
        power += slope**2
        model.weights += 0.3 * slope / np.sqrt(power + 1e-6)
        # Transitions from expected neighbours, smoothed.
        expected = found[:-1].T @ found[1:]
        model.transitions += 0.5 * (np.log(observed + 1) - np.log(expected + 1))
    return model


def identify_languages(docs: DataFrame, model: LanguageModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``lang_pred`` and ``score``, the share of the text's words in it.

    ``und`` with score 0 stands for a null text, one without letters, and
    every text when there is no model.
    """
    label = labeller(docs, model)

    def work(piece: pa.RecordBatch) -> dict:
        names, scores = label(piece.column("text").to_pylist())
        return {"id": piece.column("id"), "lang_pred": names, "score": scores}

    return map_slices(keyed_text(docs, id_col, text_col), work, "id long, lang_pred string, score double").withColumnRenamed("id", id_col)


def add_languages(docs: DataFrame, model: LanguageModel | None, text_col: str = "text") -> DataFrame:
    """The documents row by row, whatever their ids, with ``lang_pred`` as in ``identify_languages``.

    An earlier column of that name is replaced.
    """
    ship_package(docs.sparkSession)
    label = labeller(docs, model)
    kept = docs.drop("lang_pred")
    place = kept.columns.index(text_col)

    def run(batches):
        for piece in slices(batches):
            names, _ = label(piece.column(place).to_pylist())
            yield pa.RecordBatch.from_arrays([*piece.columns, pa.array(names, pa.string())], names=[*piece.schema.names, "lang_pred"])

    return kept.mapInArrow(run, StructType([*kept.schema.fields, StructField("lang_pred", StringType())]))


def labeller(docs: DataFrame, model: LanguageModel | None) -> Callable[[list[str | None]], tuple[list[str], np.ndarray]]:
    """The task that names each text's language and the share of its words in it."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    known: dict[str, int] = {}  # per worker: words already scored
    table: list[np.ndarray] = []

    def word_rows(words: list[str]) -> np.ndarray:
        if len(known) > 1_000_000:
            known.clear()
            table.clear()
        new = list({w for w in words if w not in known})
        if new:
            for w in new:
                known[w] = len(known)
            scores = shared.value.scores(new)
            table[:] = [np.vstack([*table, scores])]
        return table[0][np.fromiter(map(known.__getitem__, words), np.int64, len(words))]

    def label(texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        found = [WORD.findall(t.lower()) if t and shared.value else [] for t in texts]
        counts = np.array([len(f) if any(c.isalpha() for w in f for c in w) else 0 for f in found])
        words = [w for f, n in zip(found, counts) if n for w in f]
        names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        if words:
            some = np.flatnonzero(counts)
            first = np.cumsum(counts[some]) - counts[some]
            starts = np.zeros(len(words), dtype=bool)
            starts[first] = True
            shares = np.add.reduceat(marginals(word_rows(words), starts, shared.value.transitions), first) / counts[some, None]
            scores[some] = np.minimum(shares.max(axis=1), 1.0)
            for i, best in zip(some, shares.argmax(axis=1)):
                names[i] = shared.value.languages[best]
        return names, scores

    return label
