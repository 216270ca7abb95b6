"""Personal data in texts: fixed patterns, extended by a skip-chain conditional random field.

Patterns find e-mail addresses, IP addresses, card and phone numbers that are
written in full.  The field labels everything that looks similar, such as a
number without its country code.  Each candidate is linked to the next one
and, over any distance, to the next one with the same ending or name; loopy
message passing makes the labels of a document agree.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice, takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlframe.llm.batches import keyed_text, map_slices

KINDS = ("email", "ip", "card", "phone")
NONE = len(KINDS)
PATTERNS = (
    re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)"),
    re.compile(r"[0-9]([\x20-]?[0-9])+"),
    re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
)
IP, CARD = PATTERNS[:2]
# An address is found from its @ outwards: the name before it, read backwards, and the host after it.
NAME, HOST = re.compile(r"[A-Za-z0-9._%+-]+"), re.compile(r"[A-Za-z0-9-]++(\.[A-Za-z0-9-]++)+")
LOOSE_NAME, LOOSE_HOST = re.compile(r"[\w.%+-]+"), re.compile(r"[\w.-]*\w")
DIGIT = re.compile(r"[0-9]")
NUMBER = re.compile(r"(?<![\w.])[+(]?[0-9](?:[\x20().-]{0,2}[0-9]){6,}(?!\w)")
LEAST_DIGITS = 7
SHORT = re.compile(r"[0-9](?:[\x20().-]{0,2}[0-9]){6}$")
# Message passing stops when no message moves by more than this.
SETTLED = 1e-4

Span = tuple[int, int, int]  # start, kind, end


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def holds(kind: int, text: str) -> bool:
    """Whether a pattern's match is what it looks like."""
    if kind == 1:
        parts = [p.lstrip("0") or "0" for p in text.split(".")]
        return all(len(p) <= 3 and int(p) <= 255 for p in parts)
    digits = re.sub("[^0-9]", "", text)
    return kind == 0 or (10 <= len(digits) <= 15 if kind == 3 else 14 <= len(digits) <= 19 and luhn(digits))


def name_start(text: str, lo: int, at: int, name: re.Pattern) -> int:
    """Where the name that ends at ``at`` begins, ``lo`` at the earliest; ``at`` if there is none."""
    run = name.match(text[lo:at][::-1])
    return at - run.end() if run else at


def addresses(text: str) -> Iterator[tuple[int, int]]:
    """E-mail addresses from left to right; every character is read a bounded number of times."""
    lo, at = 0, text.find("@")
    while at >= 0:
        start, host = name_start(text, lo, at, NAME), HOST.match(text, at + 1)
        lo = at + 1
        if start < at and host:
            yield start, host.end()
            lo = host.end()
        at = text.find("@", lo)


def base_spans(text: str) -> list[Span]:
    """Every match of the patterns that holds, by start and kind; kinds may overlap."""
    found = [(start, 0, end) for start, end in addresses(text)]
    if DIGIT.search(text):
        found += [(m.start(), k, m.end()) for k, p in enumerate(PATTERNS, 1) for m in p.finditer(text) if holds(k, m[0])]
    return sorted(found)


def lookalikes(text: str) -> list[tuple[int, int]]:
    """Everything written like a long number or an address, from left to right without overlaps."""
    found: list[tuple[int, int]] = []
    lo, number = 0, NUMBER.search(text)
    at = text.find("@")
    while at >= 0:
        start = name_start(text, lo, at, LOOSE_NAME)
        host = LOOSE_HOST.match(text, at + 1) if start < at else None
        if number and number.start() <= (start if host else at):
            found.append(number.span())
            lo = number.end()
            number = NUMBER.search(text, lo)
            at = at if at >= lo else text.find("@", lo)
            continue
        lo = at + 1
        if host:
            found.append((start, host.end()))
            lo = host.end()
            if number and number.start() < lo:
                number = NUMBER.search(text, lo)
        at = text.find("@", lo)
    while number:
        found.append(number.span())
        number = NUMBER.search(text, number.end())
    return found


def features(text: str) -> np.ndarray:
    """What a candidate looks like, apart from its neighbours."""
    digits = sum(c.isdigit() for c in text)
    at = "@" in text
    groups = len(re.findall("[0-9]+", text))
    return np.array(
        [1, at, at and "." in text.split("@")[-1], not at and digits < 10, not at and 10 <= digits <= 13, not at and digits > 13, text.startswith("+"),
         "(" in text, "-" in text, " " in text, not at and text.count(".") == 3 and groups == 4, groups == 1], dtype=float
    )


def likeness(text: str) -> str:
    """Candidates with the same value are linked: the name before an @, or the last seven digits."""
    return text.split("@")[0].lower() if "@" in text else re.sub("[^0-9]", "", text)[-LEAST_DIGITS:]


@dataclass
class Document:
    """The candidates of a text, their features, known labels (-1: open) and links.

    An address or card number that fails its check is known to be neither.
    """

    spans: list[tuple[int, int]]
    features: np.ndarray
    labels: np.ndarray
    chain: np.ndarray
    skips: np.ndarray


def candidates(text: str, base: list[Span]) -> Document | None:
    found = lookalikes(text) if base or "@" in text or DIGIT.search(text) else []
    if not found:
        return None
    labels = np.full(len(found), -1)
    texts = [text[start:end] for start, end in found]
    at = 0
    for i, ((start, end), own) in enumerate(zip(found, texts)):
        refuted = IP.fullmatch(own) or (CARD.fullmatch(own) and len(re.sub("[^0-9]", "", own)) >= 14)
        while at < len(base) and base[at][2] <= start:
            at += 1
        near = takewhile(lambda b: b[0] < end, islice(base, at, None))
        labels[i] = next((k for _, k, e in near if start < e), NONE if refuted else -1)
    last: dict[str, int] = {}
    skips = []
    for i, own in enumerate(texts):
        key = likeness(own)
        if key in last:
            skips.append((last[key], i))
        last[key] = i
    chain = [(i, i + 1) for i in range(len(found) - 1)]
    as_links = lambda x: np.array(x, dtype=np.int64).reshape(-1, 2)
    return Document(found, np.array([features(own) for own in texts]), labels, as_links(chain), as_links(skips))


@dataclass
class EntityField:
    unary: np.ndarray  # features by label
    chain: np.ndarray  # label by label
    skip: np.ndarray


def fit_entities(docs: DataFrame, text_col: str = "text", sample_docs: int = 2000, rounds: int = 300, seed: int = 9) -> EntityField:
    """Learn from the pattern matches of at most ``sample_docs`` whole texts with candidates.

    Every candidate learns from its own look and its neighbours' labels
    (pseudo-likelihood).  Looks are blanked at random, so that the links
    carry weight where a candidate's own look does not tell.  Known numbers
    also teach as a short repeat of themselves, and that the short form alone,
    which could be a date or an amount, says nothing.  Open candidates count as no
    personal data only when nothing else in the text is like them.
    """
    rows = docs.select(F.col(text_col).alias("text")).where(F.col("text").rlike("@|[0-9]{4}"))
    keyed = rows.withColumn("key", F.xxhash64("text"))
    chosen = keyed.select("key").distinct().orderBy("key").limit(sample_docs)  # texts follow once they are chosen
    sample = keyed.join(chosen, "key", "left_semi").groupBy("key").agg(F.min("text").alias("text"))
    texts = sorted(r["text"] for r in sample.collect())
    graphs = [(t, g) for t, g in ((t, candidates(t, base_spans(t))) for t in texts) if g]
    k = NONE + 1
    looks, near, far, truth = [np.zeros((0, len(features(""))))], [np.zeros((0, k))], [np.zeros((0, k))], [np.zeros(0, np.int64)]
    for text, g in graphs:
        known = g.labels >= 0
        labels = np.where(known, g.labels, NONE)
        alone = ~np.isin(np.arange(len(labels)), g.skips)
        short = [(i, SHORT.search(text[slice(*g.spans[i])])) for i in np.flatnonzero(known)]
        short = [(i, m[0]) for i, m in short if m]
        repeats = np.array([i for i, _ in short], dtype=np.int64)
        short_looks = np.array([features(m) for _, m in short]).reshape(-1, g.features.shape[1])
        looks += [g.features[known | alone], short_looks, short_looks]
        truth += [labels[known | alone], labels[repeats], np.full(len(repeats), NONE)]
        for links, out in ((g.chain, near), (g.skips, far)):
            seen = np.zeros((len(labels), k))
            links = links[known[links].all(axis=1)]
            np.add.at(seen, (links[:, 0], labels[links[:, 1]]), 1)
            np.add.at(seen, (links[:, 1], labels[links[:, 0]]), 1)
            linked = seen[repeats] if out is near else np.eye(k)[labels[repeats]]
            out += [seen[known | alone], linked, linked * (out is near)]
    look, near, far, truth = (np.concatenate(x) for x in (looks, near, far, truth))
    rng = np.random.default_rng(seed)
    weights = np.zeros((look.shape[1] + 2 * k, k))
    for _ in range(rounds if len(truth) else 0):
        x = np.hstack([look * (rng.random(look.shape) < 0.5), near, far])
        scores = x @ weights
        share = np.exp(scores - scores.max(axis=1, keepdims=True))
        share /= share.sum(axis=1, keepdims=True)
        weights += 0.5 * (x.T @ (np.eye(k)[truth] - share) / len(truth) - 1e-3 * weights)
    n = look.shape[1]
    chain, skip = weights[n : n + k], weights[n + k :]
    return EntityField(weights[:n], (chain + chain.T) / 2, (skip + skip.T) / 2)


def label_probabilities(graph: Document, field: EntityField) -> np.ndarray:
    """Each candidate's label probabilities by loopy message passing; known labels are fixed."""
    unary = np.exp(np.clip(graph.features @ field.unary, -30, 30))
    fixed = graph.labels >= 0
    unary[fixed] = np.eye(unary.shape[1])[graph.labels[fixed]] + 1e-12
    links = np.concatenate([graph.chain, graph.skips])
    pair = np.exp(np.concatenate([np.broadcast_to(m, (len(x), *m.shape)) for m, x in ((field.chain, graph.chain), (field.skip, graph.skips))]))
    source, target = np.concatenate([links, links[:, ::-1]]).T
    pair = np.concatenate([pair, pair])
    back = np.roll(np.arange(len(source)), len(links))
    messages = np.full((len(source), unary.shape[1]), 1 / unary.shape[1])

    def beliefs() -> np.ndarray:
        logs = np.log(unary)
        np.add.at(logs, target, np.log(messages))
        out = np.exp(logs - logs.max(axis=1, keepdims=True))
        return out / out.sum(axis=1, keepdims=True)

    # Halved steps settle; a document has few candidates, and each adds one round at most.
    for _ in range(50 + len(unary)):
        new = np.einsum("ij,ijk->ik", beliefs()[source] / messages[back], pair) + 1e-300
        new = (messages + new / new.sum(axis=1, keepdims=True)) / 2
        moved = np.abs(new - messages).max(initial=0)
        messages = new
        if moved < SETTLED:
            break
    return beliefs()


def added_spans(text: str, base: list[Span], field: EntityField) -> list[Span]:
    """Candidates outside the base spans that are more likely than not of one kind."""
    graph = candidates(text, base)
    if graph is None or (graph.labels >= 0).all():
        return []
    found = label_probabilities(graph, field)[:, :NONE]
    return [(s, int(p.argmax()), e) for (s, e), p, known in zip(graph.spans, found, graph.labels) if known < 0 and p.max() > 0.5]


def written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{s}:{e}" for s, k, e in sorted(spans))


def find_personal_data(docs: DataFrame, field: EntityField, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, pattern matches per kind, ``base`` and ``spans``.

    Spans are written ``kind:start:end`` in characters, the end exclusive,
    ordered by start and kind.  ``base`` holds the pattern matches, ``spans``
    those and what the field adds.  A null text counts as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)

    def work(piece: pa.RecordBatch) -> dict:
        texts = [t or "" for t in piece.column("text").to_pylist()]
        base = [base_spans(t) for t in texts]
        out = {"id": piece.column("id")}
        out |= {f"n_{kind}": [sum(x[1] == k for x in b) for b in base] for k, kind in enumerate(KINDS)}
        spans = [written(b + added_spans(t, b, shared.value)) for t, b in zip(texts, base)]
        return out | {"base": [written(b) for b in base], "spans": spans}

    counts = ", ".join(f"n_{kind} long" for kind in KINDS)
    return map_slices(keyed_text(docs, id_col, text_col), work, f"id long, {counts}, base string, spans string").withColumnRenamed("id", id_col)
