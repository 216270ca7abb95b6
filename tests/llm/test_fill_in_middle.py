"""Fill-in-middle texts against a plain construction from units, and exact round trips."""

import hashlib
import re

from crawlframe.llm.fill_in_middle import fill_in_middle, restore_texts

TEXTS = [
    "One two, three.", "", None, "x", "a<P>b", "ends with <", ">starts", "déjà vu 漢字 \U0001f600\U0001f600 end", "same", "same", "\n\t ", "<S", "word " * 40_000,
]


def plainly(doc_id, text):
    """The rearranged text put together from its units."""
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    low, high = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return len(units), "plain", None, None, text
    if h4 % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_matches_plain_construction_and_comes_back(spark):
    rows = [(None if i == 5 else i, TEXTS[i % len(TEXTS)], "own", 1) for i in range(1000)] + [(7, "again", "own", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string, n int")
    made = fill_in_middle(docs)
    found = [tuple(r) for r in made.collect()]
    expected = [(i, *plainly(i, t)) for i, t, *_ in rows]
    order = lambda r: (r[0] is None, r[0] or 0, r[5])
    assert sorted(found, key=order) == sorted(expected, key=order)
    assert {r[2] for r in found} == {"plain", "psm", "spm"}
    back = sorted((r["doc_id"] or -1, r["text"]) for r in restore_texts(made).collect())
    assert back == sorted((i or -1, t or "") for i, t, *_ in rows)


def test_empty_table(spark):
    none = fill_in_middle(spark.createDataFrame([], "doc_id long, text string"))
    assert restore_texts(none).collect() == []
