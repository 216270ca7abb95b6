"""Text rules, and a linear-chain conditional random field that marks each line as content or boilerplate.

The rules count words, symbols, repeated lines and repeated word sequences.
The field looks at how a line is written and at the label of the line before
it; Viterbi decoding finds the likeliest labels of all lines together, and a
text stays when enough of its words are in content lines.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlframe.llm.batches import keyed_text, map_slices
from crawlframe.llm.language import marginals

CONTENT, BOILERPLATE = 0, 1
LEAST_WORDS = 50
# Most repeated words in percent of all words.
MOST_REPEATED = 50
SEQUENCE_WORDS = 3

# What a byte is; the later bytes of a character stand apart, so characters can be counted.
SPACE, LOWER, UPPER, DIGIT, STOP, MARK, SYMBOL, WIDE, LATER = range(9)
BYTES = np.full(256, MARK, dtype=np.int64)
for kind, members in (
    (SPACE, b" \t\n\x0b\x0c\r"), (LOWER, bytes(range(97, 123))), (UPPER, bytes(range(65, 91))), (DIGIT, b"0123456789"),
    (STOP, b".?!:"), (SYMBOL, b"#*$%&|<>"), (WIDE, bytes(range(192, 256))), (LATER, bytes(range(128, 192))),
):
    BYTES[list(members)] = kind
FEATURES = (
    "always", "log_words", "few_words", "word_chars", "letters", "upper", "digits", "marks", "symbols", "symbols_per_word",
    "ends_in_stop", "distinct_words", "repeats_a_line",
)


@dataclass
class Lines:
    """A text's counts, and its lines with words: their number of words and how they are written."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    words: np.ndarray
    features: np.ndarray

    @property
    def failed(self) -> bool:
        return self.n_words < LEAST_WORDS or 100 * self.n_repeat_words > MOST_REPEATED * self.n_words


def repeated_words(ids: np.ndarray) -> int:
    """How many words lie in a sequence of ``SEQUENCE_WORDS`` words that the text holds twice or more."""
    count = len(ids) - SEQUENCE_WORDS + 1
    if count < 2:
        return 0
    keys = ids[:count]
    for k in range(1, SEQUENCE_WORDS):
        # Renumbered after each step, so the products stay small in texts of any length.
        _, keys = np.unique(keys * (ids.max() + 1) + ids[k : count + k], return_inverse=True)
    again = np.flatnonzero(np.bincount(keys)[keys] > 1)
    covered = np.zeros(len(ids), dtype=bool)
    for k in range(SEQUENCE_WORDS):
        covered[again + k] = True
    return int(covered.sum())


def read_lines(data: bytes) -> Lines:
    """Count and describe the lines of a UTF-8 text."""
    words = data.split()
    if not words:
        return Lines(0, 0, 0, 0, 0, np.zeros(0, np.int64), np.zeros((0, len(FEATURES))))
    codes = np.frombuffer(data, np.uint8)
    kinds = BYTES[codes]
    line = np.cumsum(codes == 10)
    line -= codes == 10
    lines = data.split(b"\n")
    of_line = np.bincount(line * 9 + kinds, minlength=9 * len(lines)).reshape(-1, 9)
    in_word = kinds != SPACE
    first = in_word.copy()
    first[1:] &= ~in_word[:-1]
    word_line = line[first]
    n_words = np.bincount(word_line, minlength=len(lines))
    numbers = {w: i for i, w in enumerate(set(words))}
    ids = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    distinct = np.bincount(np.unique(word_line * len(numbers) + ids) // len(numbers), minlength=len(lines))
    seen: set[bytes] = set()
    repeats = np.zeros(len(lines))
    some = np.flatnonzero(n_words)
    for i in some:
        repeats[i] = lines[i] in seen
        seen.add(lines[i])
    last = [BYTES[lines[i].rstrip()[-1]] == STOP for i in some]
    of_line, n, repeats = of_line[some], n_words[some], repeats[some]
    chars = of_line[:, 1:LATER].sum(axis=1)
    share = of_line / chars[:, None]
    letters = of_line[:, LOWER] + of_line[:, UPPER] + of_line[:, WIDE]
    features = np.column_stack([
        np.ones(len(n)), np.log1p(n) / 5, n <= 3, np.minimum(chars / n, 30) / 10, letters / chars, of_line[:, UPPER] / np.maximum(letters, 1),
        share[:, DIGIT], share[:, MARK] + share[:, STOP], share[:, SYMBOL], np.minimum(of_line[:, SYMBOL] / n, 1), last, distinct[some] / n, repeats,
    ])
    return Lines(len(words), int(chars.sum()), int(of_line[:, SYMBOL].sum()), int(repeats.sum()), repeated_words(ids), n, features)


@dataclass
class LineField:
    """Weights of the line features and of neighbouring labels; all zero marks every line as content."""

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray) -> np.ndarray:
        """The likeliest labels of a text's lines together (Viterbi); ties go to content."""
        (stay, leave), (back, remain) = self.transitions.tolist()
        scores = (features @ self.weights).tolist()
        content, boilerplate = scores[0] if scores else (0.0, 0.0)
        came_from = []  # per line but the first, and for both of its labels: whether the line before is boilerplate
        for a, b in scores[1:]:
            from_boilerplate = boilerplate + back > content + stay, boilerplate + remain > content + leave
            content, boilerplate = (
                a + (boilerplate + back if from_boilerplate[0] else content + stay),
                b + (boilerplate + remain if from_boilerplate[1] else content + leave),
            )
            came_from.append(from_boilerplate)
        labels = [boilerplate > content] * bool(scores)
        for before in reversed(came_from):
            labels.append(before[labels[-1]])
        return np.array(labels[::-1], dtype=bool)

    def content_share(self, lines: Lines) -> float:
        """The share of the text's words that are in content lines; 0 without words."""
        return float(lines.words[~self.decode(lines.features)].sum() / lines.n_words) if lines.n_words else 0.0


def train(features: np.ndarray, truth: np.ndarray, starts: np.ndarray, rounds: int, linked: int = 0) -> LineField:
    """The field under which the known labels are likeliest, after ``rounds`` line by line and ``linked`` with transitions."""
    field = LineField(np.zeros((features.shape[1], 2)), np.zeros((2, 2)))
    target, power = np.eye(2)[truth], np.zeros_like(field.weights)
    inner = np.flatnonzero(~starts)
    observed = np.ones((2, 2))
    np.add.at(observed, (truth[inner - 1], truth[inner]), 1)
    for at in range(rounds + linked):
        scores = features @ field.weights
        if at < rounds:
            found = np.exp(scores - np.logaddexp(scores[:, :1], scores[:, 1:]))
        else:
            found = marginals(scores, starts, field.transitions)
            expected = 1 + found[inner - 1].T @ found[inner]
            field.transitions += 0.3 * (np.log(observed) - np.log(expected))
        slope = features.T @ (target - found) - 0.1 * field.weights
        power += slope**2
        field.weights += 0.5 * slope / np.sqrt(power + 1e-6)
    return field


def fit_lines(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "good", sample_docs: int = 2000, rounds: int = 100) -> LineField:
    """Learn from whole texts marked good (1) or bad (0): at most ``sample_docs`` of each, in hash order.

    Bad texts hold good lines too.  So lines are first told apart by which
    kind of text such lines are found in; that labels the lines of the bad
    texts one by one, and the final field learns from those labels.
    Without both kinds of text every line counts as content.
    """
    named = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("good"))
    order = [F.xxhash64("id"), "id"]
    good, bad = (named.where(F.col("good") == k).orderBy(*order).limit(sample_docs) for k in (1, 0))
    chosen = F.broadcast(good.unionByName(bad))  # bounded by sample_docs

    def describe(piece: pa.RecordBatch) -> dict:
        found = [read_lines((t or "").encode("utf-8", "surrogatepass")).features for t in piece.column("text").to_pylist()]
        return {"id": piece.column("id"), "good": piece.column("good"), "features": [f.ravel() for f in found]}

    rows = keyed_text(docs, id_col, text_col).join(chosen, "id")
    sample = map_slices(rows, describe, "id long, good int, features array<double>").collect()
    texts = [(r["good"], np.array(r["features"]).reshape(-1, len(FEATURES))) for r in sorted(sample) if r["features"]]
    if {good for good, _ in texts} != {0, 1}:
        return LineField(np.zeros((len(FEATURES), 2)), np.zeros((2, 2)))
    features = np.concatenate([f for _, f in texts])
    bad = np.repeat([1 - good for good, _ in texts], [len(f) for _, f in texts])
    starts = np.zeros(len(bad), dtype=bool)
    starts[np.cumsum([0, *[len(f) for _, f in texts[:-1]]])] = True
    scores = features @ train(features, bad, starts, rounds).weights
    truth = np.where((bad == 1) & (scores[:, BOILERPLATE] > scores[:, CONTENT]), BOILERPLATE, CONTENT)
    return train(features, truth, starts, rounds, rounds // 2)


def judge_texts(docs: DataFrame, field: LineField, id_col: str = "doc_id", text_col: str = "text", least_content: float = 0.5) -> DataFrame:
    """One row per document: id, the rules' counts, ``base_failed``, ``content_share`` and ``kept``.

    Words are separated by ASCII white space.  ``n_dup_lines`` counts lines
    with a word that equal an earlier line, ``n_repeat_words`` the words in
    three-word sequences that the text holds more than once.  A text fails
    the rules with fewer than 50 words or when more than half of them are
    repeated; it is kept if it passes and at least ``least_content`` of its
    words are in content lines.  A null text counts as empty and fails.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

    def work(piece: pa.RecordBatch) -> dict:
        found = [read_lines((t or "").encode("utf-8", "surrogatepass")) for t in piece.column("text").to_pylist()]
        shares = [shared.value.content_share(lines) for lines in found]
        out = {"id": piece.column("id"), "base_failed": [lines.failed for lines in found], "content_share": shares}
        out["kept"] = [not lines.failed and share >= least_content for lines, share in zip(found, shares)]
        return out | {c: [getattr(lines, c) for lines in found] for c in counts}

    ddl = f"id long, {', '.join(f'{c} long' for c in counts)}, base_failed boolean, content_share double, kept boolean"
    return map_slices(keyed_text(docs, id_col, text_col), work, ddl).withColumnRenamed("id", id_col)
