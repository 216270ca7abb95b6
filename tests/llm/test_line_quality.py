"""Text rules against a plain recount, the field's labels against all label sequences, and made-up good and bad texts."""

import random
import re
from collections import Counter
from itertools import product

import numpy as np

from crawlframe.llm import line_quality as Q

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def recount(text):
    """Words, their characters, symbols, repeated lines and repeated words, counted the slow way."""
    words = WORD.findall(text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = (text or "").split("\n")
    again = sum(bool(WORD.search(line)) and line in lines[:i] for i, line in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), again, len(repeated)


def sentence(rng):
    return " ".join(rng.choice("the river runs past old mills and over low stones near town".split()) + str(rng.randrange(90)) for _ in range(12)) + "."


def menu(rng):
    return " | ".join(rng.choice("HOME SHOP LOGIN CART #1 SALE TERMS".split()) + str(rng.randrange(90)) for _ in range(12))


def texts(rng, count):
    """Made-up texts: good ones of sentences, bad ones mostly of menus."""
    for i in range(count):
        bad = i % 2
        yield "\n".join((menu if bad and rng.random() < 0.8 else sentence)(rng) for _ in range(rng.randrange(6, 12))), 1 - bad


def test_counts_and_verdicts(spark):
    rng = random.Random(5)
    odd = [None, "", " \n\t", "one", "a b c a b c", "x\nx\n \n \nx", "é è \x85 漢字\x1f\x1cz", "same same " * 300, "#|<> " * 60, "word " * 200_000]
    odd += ["".join(rng.choice(["a", "b", " ", "\n", "é", "|", "\r"]) for _ in range(rng.randrange(80))) for _ in range(300)]
    rows = [(i, t, "own") for i, t in enumerate(odd)] + [(4, "again " * 60, "own"), (None, "x", "own")]
    marked = [(1000 + i, t, good) for i, (t, good) in enumerate(texts(rng, 200))]
    table = spark.createDataFrame(rows + [(i, t, "own") for i, t, _ in marked], "doc_id long, text string, kept string")
    labels = spark.createDataFrame([(i, good) for i, _, good in marked[:100]] + [(5, None)], "doc_id long, good int")
    field = Q.fit_lines(table, labels)
    found = Q.judge_texts(table, field).collect()
    counts = lambda r: (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"])
    key = lambda x: (x[0] is None, x[0] or 0, x[1])
    assert sorted(((r["doc_id"], counts(r)) for r in found), key=key) == sorted(((i, recount(t)) for i, t, _ in rows + marked), key=key)
    for r in found:
        assert r["base_failed"] == (r["n_words"] < 50 or 2 * r["n_repeat_words"] > r["n_words"])
        assert not (r["base_failed"] and r["kept"])
    kept = {r["doc_id"]: r["kept"] for r in found}
    fresh = marked[100:]
    assert sum(kept[i] == bool(good) for i, _, good in fresh) >= 0.95 * len(fresh)


def test_decoding_finds_the_best_sequence():
    rng = np.random.default_rng(2)
    for _ in range(50):
        field = Q.LineField(rng.standard_normal((3, 2)), rng.standard_normal((2, 2)))
        features = rng.standard_normal((rng.integers(1, 8), 3))
        scores = features @ field.weights

        def total(labels):
            return sum(scores[i, x] for i, x in enumerate(labels)) + sum(field.transitions[a, b] for a, b in zip(labels, labels[1:]))

        assert tuple(field.decode(features)) == max(product((0, 1), repeat=len(features)), key=total)


def test_no_labels_and_no_rows(spark):
    table = spark.createDataFrame([(1, "a line of words\n" + " ".join(f"w{i}" for i in range(60)))], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, good int")
    assert [r["kept"] for r in Q.judge_texts(table, Q.fit_lines(table, none)).collect()] == [True]
    assert Q.judge_texts(table.limit(0), Q.fit_lines(table.limit(0), none)).collect() == []
