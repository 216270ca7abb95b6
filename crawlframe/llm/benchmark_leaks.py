"""Benchmark items found inside documents, also with small edits.

A random walk over an item's words (CGK embedding) turns edit distance into
Hamming distance: at every step it writes the current word and moves on, or
not, by a random bit of the word.  Windows as long as an item are walked the
same way, and sampled positions of the walks serve as hash keys.  Windows
that share a key with an item are verified by exact edit distance.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlframe.llm.batches import arrow_schema, keyed_text, slices
from crawlframe.session import ship_package

WORD = re.compile(r"[^\W_]+")
# Item lengths are rounded down to a common window length within this factor.
WINDOW_STEP = 1.1
# Independent walks, and positions sampled from each.  A window and an item
# must agree at LEAST_AGREEING of the WALKS * SAMPLES positions.
WALKS, SAMPLES, LEAST_AGREEING = 8, 24, 12
# Walks of an item that start further on, for passages without its first words.
LATER_STARTS = 4


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def window_length(n: int) -> int:
    """The window length for an item of ``n`` words."""
    size = 5
    while int(size * WINDOW_STEP) + 1 <= n:
        size = int(size * WINDOW_STEP) + 1
    return size


@dataclass
class Walks:
    """Random bits and sampled positions for windows of one length."""

    length: int
    seed: int = 3

    def keys(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """A row of keys for the window at each start of a word-number array (with room behind the last window)."""
        rng = np.random.default_rng((self.seed, self.length))
        steps, count = self.length, len(starts)
        odd = rng.integers(1, 2**62, (WALKS, steps, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        picks = np.sort(rng.integers(0, self.length, (WALKS, SAMPLES)), axis=1)
        window = np.zeros((steps + 1, count), dtype=np.uint64)
        window[: self.length] = words[np.minimum(starts + np.arange(self.length)[:, None], len(words) - 1)]
        row = np.arange(count)
        at = np.zeros((WALKS, count), dtype=np.int64)
        written = np.empty((steps, WALKS, count), dtype=np.uint64)
        for step in range(steps):
            word = written[step] = window[at, row]
            at += ((word + np.uint64(1)) * odd[:, step] >> np.uint64(63)).astype(np.int64)
        sampled = written[picks, np.arange(WALKS)[:, None]].reshape(WALKS * SAMPLES, count)
        number = np.arange(WALKS * SAMPLES, dtype=np.uint64)[:, None]
        # A walk that met a word of no item gives no key.
        return np.where(sampled > 0, sampled * np.uint64(WALKS * SAMPLES) + number, np.uint64(0)).T


def best_match(item: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """``edits, start, end`` of the stretch of ``text`` with the least edit distance to ``item``."""
    n = len(text)
    place = np.arange(n + 1)
    cost, begin = np.zeros(n + 1, dtype=np.int64), place.copy()
    for word in item:
        # Costs and starts travel together in one number; ties take the later start.
        packed = cost * (n + 1) + (n - begin)
        changed = packed[:-1] + (text != word) * (n + 1)
        dropped = packed + (n + 1)
        best = dropped.copy()
        best[1:] = np.minimum(dropped[1:], changed)
        best = np.minimum.accumulate(best - place * (n + 1)) + place * (n + 1)
        cost, begin = best // (n + 1), n - best % (n + 1)
    end = int(cost.argmin())
    return int(cost[end]), int(begin[end]), end


@dataclass
class Items:
    """A block of benchmark items, ready to be looked up."""

    numbers: dict[str, int]  # of the words
    words: dict[int, np.ndarray]  # by item id
    triples: np.ndarray  # three words in a row of any item, as one number each, sorted
    keys: dict[int, tuple[np.ndarray, np.ndarray]]  # by window length: keys in order and the place of each one's item
    later: dict[int, tuple[np.ndarray, np.ndarray]]  # the same for later starts, the place times LATER_STARTS plus the start's number

    @classmethod
    def of(cls, rows: list[tuple[int, str]], least_words: int, similarity: float) -> Items:
        numbers: dict[str, int] = {}
        words = {}
        for item, text in rows:
            found = words_of(text)
            if len(found) >= least_words:
                words[item] = np.array([numbers.setdefault(w, len(numbers) + 1) for w in found], dtype=np.int64)
        triples = np.unique(np.concatenate([in_threes(w) for w in words.values()] or [np.zeros(0, np.uint64)]))
        found_keys, found_later = defaultdict(list), defaultdict(list)
        for item, own in enumerate(words.values()):
            size, edits = window_length(len(own)), allowed_edits(len(own), similarity)
            starts = np.unique(-(-np.arange(LATER_STARTS + 1) * edits // LATER_STARTS))
            first, *others = Walks(size).keys(own, starts)
            found_keys[size] += [(key, item) for key in np.unique(first[first > 0]).tolist()]
            for nth, keys in enumerate(others):
                found_later[size] += [(key, item * LATER_STARTS + nth) for key in np.unique(keys[keys > 0]).tolist()]
        in_order = lambda found: {size: (np.array([k for k, _ in sorted(f)], dtype=np.uint64), np.array([i for _, i in sorted(f)])) for size, f in found.items()}
        return cls(numbers, words, triples, in_order(found_keys), in_order(found_later))

    def windows(self, similarity: float) -> dict[int, tuple[int, int]]:
        """By window length: words of the longest item, and how many word triples a match always shares.

        An edit breaks at most three of an item's triples.
        """
        out: dict[int, tuple[int, int]] = {}
        for own in self.words.values():
            n, size = len(own), window_length(len(own))
            longest, fewest = out.get(size, (0, n))
            out[size] = max(longest, n), min(fewest, n - 2 - 3 * allowed_edits(n, similarity))
        return out

    def candidates(self, words: np.ndarray, similarity: float) -> list[tuple[int, int]]:
        """``(item, start)`` of windows that agree with an item's walks; ``words`` ends in a longest window of zeros."""
        triples = in_threes(words)
        known = np.flatnonzero((words[:-2] > 0) & (words[1:-1] > 0) & (words[2:] > 0))
        place = np.minimum(np.searchsorted(self.triples, triples[known]), len(self.triples) - 1)
        hits = np.zeros(len(triples), dtype=np.int64)
        hits[known] = self.triples[place] == triples[known]
        shared = np.concatenate([[0], np.cumsum(hits)])
        found: set[int] = set()
        opens = np.concatenate([[True], words[:-1] == 0])  # nothing known stands before these words
        for size, (longest, needed) in self.windows(similarity).items():
            reach = int(longest / similarity)
            starts = np.flatnonzero((shared[reach:] - shared[:-reach] >= needed) & (words[: len(shared) - reach] > 0))
            found.update(agreeing(size, words, starts, *self.keys[size]).tolist())
            if size in self.later:
                both = agreeing(size, words, starts[opens[starts]], *self.later[size])
                found.update((both // len(words) // LATER_STARTS * len(words) + both % len(words)).tolist())
        ids = list(self.words)
        return [(ids[x // len(words)], x % len(words)) for x in sorted(found)]


def agreeing(size: int, words: np.ndarray, starts: np.ndarray, keys: np.ndarray, places: np.ndarray) -> np.ndarray:
    """``place * len(words) + start`` of every window that shares enough keys with a place's walks."""
    found = [np.zeros(0, dtype=np.int64)]
    for at in range(0, len(starts), 5_000):
        own = Walks(size).keys(words, starts[at : at + 5_000])
        low, high = np.searchsorted(keys, own, "left"), np.searchsorted(keys, own, "right")
        row, column = np.nonzero(high > low)
        counts = high[row, column] - low[row, column]
        offset = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        place = places[np.repeat(low[row, column], counts) + offset]
        both, shared = np.unique(place * len(words) + starts[at + np.repeat(row, counts)], return_counts=True)
        found.append(both[shared >= LEAST_AGREEING])
    return np.concatenate(found)


def in_threes(words: np.ndarray) -> np.ndarray:
    """Every three words in a row as one hash."""
    w = words.astype(np.uint64)
    return ((w[:-2] * np.uint64(0x9E3779B97F4A7C15) ^ w[1:-1]) * np.uint64(0xC2B2AE3D27D4EB4F)) ^ w[2:]


def allowed_edits(words: int, similarity: float) -> int:
    return int((1 - similarity) * words + 1e-9)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    similarity: float = 0.8,
    least_words: int = 5,
    block_chars: int = 20_000_000,
) -> DataFrame:
    """One row per document and benchmark item found in it: id, ``item_id``, ``similarity``, ``start``, ``end``.

    Words are runs of letters and digits in lower case.  An item is found
    where a stretch of the text (word numbers ``start`` to ``end``) differs by
    at most ``1 - similarity`` edits per item word; the best stretch is
    returned.  Items under ``least_words`` words, null texts and rows with a
    null id find nothing.  The benchmark is read in blocks of about
    ``block_chars`` characters, counted once per start of its walks, each held by every task while it searches all
    documents.
    """
    spark = docs.sparkSession
    ship_package(spark)
    items = benchmark.select(F.col(item_col).cast("long").alias("item"), F.col(item_text_col).alias("text")).where("item is not null and text is not null")
    blocks = int(items.agg(F.sum(F.length("text"))).first()[0] or 0) * (1 + LATER_STARTS) // block_chars + 1
    known = keyed_text(docs, id_col, text_col).where("id is not null and text is not null")
    ddl = "id long, item_id long, similarity double, start long, end long"
    found = spark.createDataFrame([], ddl)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).distinct().collect()
        shared = spark.sparkContext.broadcast(Items.of([(r["item"], r["text"]) for r in rows], least_words, similarity))
        if shared.value.words:
            found = found.unionByName(known.mapInArrow(searcher(shared, similarity, ddl), ddl))
    best = found.groupBy("id", "item_id").agg(F.max_by(F.struct("similarity", "start", "end"), F.struct("similarity", -F.col("start"))).alias("best"))
    return best.select(F.col("id").alias(id_col), "item_id", "best.*")


def searcher(shared, similarity: float, ddl: str):
    """The task that searches its documents for one block of items."""
    fields = arrow_schema(ddl)

    def run(batches):
        items: Items = shared.value
        gap = int(max(len(w) for w in items.words.values()) / similarity) + 2
        nearby = np.zeros(len(items.numbers) + 1, dtype=bool)  # by word number
        for piece in slices(batches, 1024):
            numbers, owners, firsts = [], piece.column("id").to_pylist(), []
            for text in piece.column("text").to_pylist():
                firsts.append(len(numbers))
                numbers += map(items.numbers.get, words_of(text), repeat(0))
                numbers += [0] * gap
            words, firsts = np.array(numbers, dtype=np.int64), np.array(firsts)
            rows = []
            last, done = None, -1
            for item, start in items.candidates(words, similarity):
                if item == last and start < done:
                    continue
                own = items.words[item]
                doc = int(np.searchsorted(firsts, start, side="right")) - 1
                # One look covers every match that starts up to half an item further on.
                low = max(firsts[doc], start - len(own) // 4)
                high = min([start + len(own) // 2 + int(len(own) / similarity) + 1, *firsts[doc + 1 : doc + 2]])
                last, done = item, start + len(own) // 2
                allowed = allowed_edits(len(own), similarity)
                nearby[words[low:high]] = True
                present = np.count_nonzero(nearby[own])
                nearby[words[low:high]] = False
                if present < len(own) - allowed:
                    continue  # more of its words are missing than edits are allowed
                edits, begin, end = best_match(own, words[low:high])
                if edits <= allowed:
                    rows.append((owners[doc], item, 1 - edits / len(own), low + begin - firsts[doc], low + end - firsts[doc]))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), fields)], schema=fields)

    return run
