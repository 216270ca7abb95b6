"""Small made-up tables with odd rows; results are held against brute force or an exact round trip."""

import math
import random
from importlib.resources import files

import numpy as np
import pytest

import corpus_pipeline
from crawlframe.llm import (
    benchmark_leaks,
    components,
    embeddings,
    html_text,
    language,
    licenses,
    line_dedup,
    personal_data,
    quality,
    simhash,
    tokens,
)

DOCS = "doc_id long, text string, n_lines string, id int"


def docs(spark, texts):
    """Documents numbered from 1, with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(texts, 1)], DOCS)


def grouped(nodes, linked):
    """The smallest reachable node of each node, by repeated merging."""
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_components_of_a_long_chain_and_a_hub(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(100, 100), (None, 1)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in found} == {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 130)}


def test_vectors_match_brute_force(spark):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((40, 8))
    rows = [(i, (centres[i % 40] + rng.standard_normal(8) * 0.12).tolist()) for i in range(600)]
    rows += [(600 + i, rows[0][1]) for i in range(5)]
    odd = [(700, None), (701, []), (702, [0.0] * 8), (703, [math.nan] + [1.0] * 7), (704, [None] + [1.0] * 7)]
    table = spark.createDataFrame([(*r, 0) for r in rows + odd], "vec_id long, embedding array<double>, links int")
    found = {r["vec_id"]: r for r in embeddings.similar_vectors(table, leaf_rows=60).collect()}
    unit = np.array([r[1] for r in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.95
    ids = [r[0] for r in rows]
    linked = [(ids[i], ids[j]) for i, j in zip(*np.nonzero(close)) if i < j]
    label = grouped(ids, linked)
    assert len(found) == len(rows) + len(odd)
    total = close.sum() - len(rows)
    assert 0.97 * total <= sum(r["n_links"] for r in found.values()) <= total
    assert sum(found[i]["component_id"] == label[i] for i in ids) >= 0.97 * len(ids)
    assert all((found[i]["n_links"], found[i]["component_id"], found[i]["kept"]) == (0, i, True) for i, _ in odd)


def test_simhash_groups_match_brute_force(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(60)]
    base = [" ".join(rng.choices(words, k=150)) for _ in range(15)]
    texts = [t.replace(" w1 ", f" n{i} ") for t in base for i in range(6)] + [None, "", " \t", "One", "one", base[0].upper()]
    found = {r["doc_id"]: r for r in simhash.simhash_groups(docs(spark, texts)).collect()}
    prints = {i: simhash.text_fingerprint(t) for i, t in enumerate(texts, 1)}
    linked = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    assert {i: r["component_id"] for i, r in found.items()} == grouped(prints, linked)
    assert all(r["fingerprint"] == f"{prints[i]:016x}" for i, r in found.items())


def test_repeated_lines_stay_in_the_first_document(spark):
    texts = ["A shared line here\nshort\nown line number one", " a SHARED line here \nshort\nshort", None, "", "a shared line here", "a shared line here\na shared line here"]
    kept = {r["doc_id"]: r for r in line_dedup.drop_repeated_lines(docs(spark, texts)).collect()}
    assert [kept[i]["text"] for i in range(1, 7)] == [texts[0], "short\nshort", "", "", "", ""]
    assert [(kept[i]["n_lines"], kept[i]["n_dropped"]) for i in range(1, 7)] == [(3, 0), (3, 1), (1, 0), (1, 0), (1, 1), (2, 2)]


def test_tokens_equal_the_model_and_decode_back(spark):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=tokens.default_model())
    rng = random.Random(2)
    texts = ["".join(rng.choices(["a", "the", " ", "  ", "\n", "é", "日本", "0", "=", "tion"], k=n)) for n in (1, 40, 300, 900)]
    texts += ["=" * 500, " " * 333, "", None, texts[-1]]
    encoded = tokens.encode_texts(docs(spark, texts), tokens.default_model(), chunk_chars=64)
    found = {r["doc_id"]: r for r in tokens.decode_tokens(encoded, tokens.default_model()).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts, 1):
        assert found[i]["tokens"] == (None if text is None else model.encode(text))
        assert found[i]["text"] == text


def test_licenses_ignore_case_punctuation_copyright_and_spelling(spark):
    texts = ["Copyright (c) 2020 Someone\nReleased under the M.I.T. licence", "released under the mit license!\nmore", "released under the mitten license", None, ""]
    known = spark.createDataFrame([("MIT", "Released under the M I T License.")], "license_id string, text string")
    known = known.union(spark.createDataFrame([("MIT", "Released under the MIT License.")], known.schema))
    found = {r["doc_id"]: (r["license_id"], r["whole_text"], r["n_lines"]) for r in licenses.find_licenses(docs(spark, texts), known).collect()}
    assert found == {1: ("MIT", True, 1), 2: ("MIT", False, 1)}


def test_full_license_texts_headers_and_identifiers(spark):
    folder = files("crawlframe.llm").joinpath("license_texts")
    full = {f.name.removesuffix(".txt"): f.read_text() for f in folder.iterdir()}
    header = (
        "/*\n * Copyright 2020 Someone\n *\n * Licensed under the Apache License, Version 2.0 (the \"License\");\n * you may not use this file except in"
        " compliance\n * with the License. You may obtain a copy of the License at\n *\n *     https://www.apache.org/licenses/LICENSE-2.0\n */\nint x;"
    )
    texts = [*full.values(), "The MIT License (MIT)\n\nCopyright (c) 2020 Someone\n\n" + full["MIT"], full["Apache-2.0"].replace("[yyyy] [name of copyright owner]", "2020 Someone")]
    texts += [header, "# SPDX-License-Identifier: GPL-2.0+\nx = 1", "// SPDX-License-Identifier: MIT\nint x;", "the license of this text is a secret"]
    found = {(r["doc_id"], r["license_id"], r["whole_text"]) for r in licenses.find_licenses(docs(spark, texts), licenses.known_statements(spark)).collect()}
    expected = [(name, True) for name in [*full, "MIT", "Apache-2.0"]] + [("Apache-2.0", False), ("GPL-2.0-or-later", False), ("MIT", False)]
    assert found == {(i, *e) for i, e in enumerate(expected, 1)}


def test_language_of_each_text_and_of_switching_text(spark):
    rng = random.Random(3)
    stock = {"en": "the of and that with from this have which".split(), "de": "der die und nicht mit einer auch sich".split()}
    rows = [(" ".join(rng.choices(words, k=30)), lang) for lang, words in stock.items() for _ in range(20)]
    model = language.fit_languages(spark.createDataFrame(rows + [(None, "en"), ("x", None)], "text string, lang string"))
    texts = ["that which have", "und nicht auch sich", "the and that with this " * 3 + "und der", None, "", "123 !"]
    found = {r["doc_id"]: r for r in language.identify_languages(docs(spark, texts), model).collect()}
    assert [found[i]["lang_pred"] for i in range(1, 7)] == ["en", "de", "en", "und", "und", "und"]
    assert all(0 <= r["score"] <= 1 for r in found.values())


def test_languages_are_learned_from_whole_texts(spark):
    late = {"en": "the of and that with", "de": "der die und nicht mit"}
    rows = [(f"{i} " + "la " * 500 + f"{words} " * 100, lang) for lang, words in late.items() for i in range(5)]
    model = language.fit_languages(spark.createDataFrame(rows, "text string, lang string"))
    found = {r["doc_id"]: r["lang_pred"] for r in language.identify_languages(docs(spark, late.values()), model).collect()}
    assert found == {1: "en", 2: "de"}


def test_corpus_keeps_documents_without_an_id_and_rows_that_share_one(spark):
    rng = random.Random(3)
    stock = {"en": "the of and that with from this have which".split(), "de": "der die und nicht mit einer auch sich".split()}
    rows = [(i, " ".join(rng.choices(stock[lang], k=30)), lang) for i, lang in enumerate(["en", "de"] * 10)]
    rows += [(None, "that which have from this and", None), (None, "123 !", None)] + [(50, "nicht auch sich und der die", "de")] * 3
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, table, "")
    assert sorted(map(str, kept.collect())) == sorted(map(str, table.where("text <> '123 !'").fillna("en", "lang").collect()))
    one = corpus_pipeline.keep_one_near_duplicate(spark, kept, "")
    assert [r["text"] for r in one.where("doc_id is null").collect()] == [rows[20][1]]


def test_marginals_match_enumeration():
    rng = np.random.default_rng(5)
    scores, moves = rng.standard_normal((5, 2)), rng.standard_normal((2, 2))
    starts = np.array([True, False, False, True, False])
    expected = np.zeros((5, 2))
    for path in np.ndindex(*[2] * 5):
        weight = sum(scores[i, k] for i, k in enumerate(path)) + sum(moves[path[i - 1], path[i]] for i in range(1, 5) if not starts[i])
        expected[range(5), path] += np.exp(weight)
    assert np.allclose(language.marginals(scores, starts, moves), expected / expected.sum(axis=1, keepdims=True))


def test_benchmark_items_are_found_with_edits(spark):
    rng = random.Random(6)
    item = [f"word{i}" for i in range(30)]
    edited = [w for i, w in enumerate(item) if i not in (7, 20)] + ["word99"]
    broken = [w if i % 2 else "x" for i, w in enumerate(item)]
    noise = [f"noise{rng.randrange(500)}" for _ in range(40)]
    texts = [" ".join(noise + item + noise), " ".join(noise + edited), " ".join(broken), " ".join(noise), None, ""]
    bench = spark.createDataFrame([(5, " ".join(item)), (6, "too short"), (7, None)], "item_id long, text string")
    found = benchmark_leaks.find_leaks(docs(spark, texts), bench).collect()
    assert {r["doc_id"]: r["item_id"] for r in found} == {1: 5, 2: 5}
    assert [(r["start"], r["end"]) for r in found if r["doc_id"] == 1] == [(40, 70)]


def test_benchmark_items_are_found_without_their_first_words(spark):
    rng = random.Random(7)
    items = [[f"w{rng.randrange(3000)}" for _ in range(rng.randrange(40, 60))] for _ in range(60)]
    bench = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items, 1)], "item_id long, text string")
    for share in (10, 5):
        cut = docs(spark, [" ".join(w[len(w) // share :]) for w in items])
        found = {(r["doc_id"], r["item_id"]) for r in benchmark_leaks.find_leaks(cut, bench).collect()}
        assert len(found & {(i, i) for i in range(1, 61)}) >= 57


def test_quality_separates_held_out_texts(spark):
    rng = random.Random(8)
    good = lambda: "The " + " ".join(rng.choices("of and that with story river house".split(), k=40)) + "."
    bad = lambda: " | ".join(rng.choices("AB CD $$ !! %%".split(), k=40))
    made = [(good(), 1) if i % 2 else (bad(), 0) for i in range(200)]
    rows = spark.createDataFrame([(quality.statistics(t), y) for t, y in made], "stats array<double>, label int")
    model = quality.fit_quality(rows)
    new = docs(spark, [good() for _ in range(10)] + [bad() for _ in range(10)] + [None, ""])
    found = {r["id"]: r["score"] for r in quality.score_quality(quality.document_statistics(new), model).collect()}
    assert len(found) == 22 and all(0 <= s <= 1 for s in found.values())
    assert min(found[i] for i in range(1, 11)) > max(found[i] for i in range(11, 21))


def test_main_text_leaves_out_the_rest_of_the_page():
    page = (
        "<html><head><title>T</title></head><body><nav><a href='/'>Home</a></nav><article><h1>A &amp; B</h1><p>The story of the\n river and the house"
        " that is on the hill with a view of it.<p>Short.</article><div class='comments'>Nice!</div><footer>Us</footer></body></html>"
    )
    text = "A & B\nThe story of the river and the house that is on the hill with a view of it.\nShort."
    assert html_text.main_text(page) == text
    assert html_text.main_text(None) == html_text.main_text("") == ""


@pytest.mark.parametrize(
    "text",
    [
        "Rzeka płynęła powoli przez dolinę, a nad jej brzegiem stał stary dom, w którym nikt już nie mieszkał.",
        "Река медленно текла через долину, и на её берегу стоял старый дом, в котором давно никто не жил.",
        "川は谷をゆっくりと流れ、その岸辺には長い間だれも住んでいない古い家が立っていた。",
    ],
)
def test_main_text_in_languages_without_stop_words(text):
    page = f"<body><div><a href='/'>Start</a></div><div><p>{text}</p><p>{text}</p></div><div><a href='/b'>B</a></div></body>"
    assert html_text.main_text(page) == f"{text}\n{text}"


@pytest.mark.parametrize("inner", ["<article>{}</article>", "<main>{}</main>", "<div>{}</div>", "<article class='post has-sidebar'>{}</article>"])
def test_main_text_inside_a_layout_named_after_its_sidebar(inner):
    text = "The story of the river and the house that is on the hill with a view of it."
    side = "<div class='sidebar'>All of the news of the day is in the list that you see on this side.</div>"
    thread = "<div class='comments'><article class='comment'>" + "It was on the hill and I was with her. " * 9 + "</article></div>"
    page = f"<body><div class='content-sidebar-wrap'>{inner.format(f'<p>{text}</p>' * 3)}{side}</div>"
    assert html_text.main_text(page) == "\n".join([text] * 3)
    assert html_text.main_text(f"<body><article><p>{text}</p></article>{side * 2}{thread}") == text


# Addresses and numbers below are made up for the test.
@pytest.mark.parametrize(
    "text, spans",
    [
        ("write to ann.b@mail.example.com now", "email:9:31"),
        ("host 10.2.3.4 and 10.2.3.999", "ip:5:13"),
        ("card 4111 1111 1111 1111, not 4111 1111 1111 1112", "card:5:24"),
        ("call +1 (555) 010-9999", "phone:5:22"),
        ("", ""),
    ],
)
def test_personal_data_patterns(text, spans):
    assert personal_data.written(personal_data.base_spans(text)) == spans


def test_personal_data_rows(spark):
    texts = ["call +1 (555) 010-9999 or a@b.example", None, "nothing"]
    table = docs(spark, texts)
    found = {r["doc_id"]: r for r in personal_data.find_personal_data(table, personal_data.fit_entities(table)).collect()}
    assert (found[1]["n_phone"], found[1]["n_email"], found[2]["spans"], found[3]["base"]) == (1, 1, "", "")


def test_short_repeat_of_a_full_number_is_added(spark):
    rng = random.Random(4)
    pairs = [(rng.randrange(200, 999), f"{rng.randrange(200, 999)}-{rng.randrange(1000, 9999)}") for _ in range(100)]  # made up
    table = docs(spark, [f"call +1 {area} {number} or {number}, since 2020-10-{10 + i % 20}" for i, (area, number) in enumerate(pairs)])
    found = personal_data.find_personal_data(table, personal_data.fit_entities(table)).collect()
    assert {r["spans"] for r in found} == {"phone:5:20,phone:24:32"}
    without = docs(spark, [f"call +1 {area} {number} or {number}" for area, number in pairs])
    dates = docs(spark, ["since 2020-10-11", "call +1 555 010-9999 since 2020-10-11"])
    found = personal_data.find_personal_data(dates, personal_data.fit_entities(without)).collect()
    assert {r["spans"] for r in found} == {"", "phone:5:20"}


def test_empty_tables(spark):
    none = docs(spark, ["x"]).where("doc_id < 0")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    bench = spark.createDataFrame([], "item_id long, text string")
    model = quality.fit_quality(spark.createDataFrame([], "stats array<double>, label int"))
    results = [
        embeddings.similar_vectors(vectors),
        simhash.simhash_groups(none),
        line_dedup.drop_repeated_lines(none),
        tokens.encode_texts(none, tokens.default_model()),
        benchmark_leaks.find_leaks(none, bench),
        language.identify_languages(none, language.fit_languages(none.withColumn("lang", none["text"]))),
        quality.score_quality(quality.document_statistics(none), model),
        personal_data.find_personal_data(none, personal_data.fit_entities(none)),
    ]
    assert all(r.count() == 0 for r in results)
