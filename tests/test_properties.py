"""Properties: arbitrary markup never breaks parsing, and results ignore partitioning."""

import os

from hypothesis import given, settings
from hypothesis import strategies as st

from conftest import DATA_DIR
from crawlframe.jobs.profiles import directory_cards
from crawlframe.jobs.videos import current_details
from crawlframe.operators.dom import Document, css, follow
from crawlframe.sources.tables import crawled_pages
from oracle_compare import diff, spark_rows

PIECES = st.sampled_from(
    ["<li>", "</li>", "<p>", "</div>", "<div class='section' id=directory>", "<a href=/x>", "</a>", "<b>", "&amp;",
     "&bogus;", "<!--", "-->", "<script>", "</script>", "<title>", "</title>", "<", ">", "\"", "'", "text", " ", "\n",
     "<img src=a.jpg>", "<span class=rank>", "</span>", "<head>", "</head>", "<body>", "<![CDATA[", "<?x?>", "</ul>"]
)


@settings(max_examples=300, deadline=None)
@given(st.lists(PIECES, max_size=60), st.text(max_size=40))
def test_any_markup_parses_into_a_consistent_tree(pieces, noise):
    doc = Document("".join(pieces) + noise)
    n = len(doc.tags)
    for i in range(n):
        assert i <= doc.end[i] < n
        assert doc.text_lo[i] <= doc.text_hi[i] <= len(doc.texts)
        # Subtrees nest: a descendant's subtree lies inside its ancestor's.
        for j in doc.descendants(i, None):
            assert doc.end[j] <= doc.end[i]
    follow(doc, [-1], (css("div", "section"), css("li"), css("span", "rank")))


def test_results_do_not_depend_on_partitioning(spark):
    raw = crawled_pages(spark, os.path.join(DATA_DIR, "odd"))
    shuffled = raw.repartition(13).sortWithinPartitions("html")
    for build in (directory_cards, current_details):
        a_df, b_df = build(raw), build(shuffled)
        cols = [c for c in a_df.columns if c != "cast_c"]
        a, b = diff(spark_rows(a_df.select(cols)), spark_rows(b_df.select(cols)))
        assert not a and not b


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.text(max_size=30), st.from_regex(r"[0-9.,KMB%PTHS:/?&=-]{0,12}", fullmatch=True)),
                min_size=50, max_size=120))
def test_value_cleaners_never_fail_on_any_text(spark, texts):
    from pyspark.sql import functions as F

    from crawlframe.functions import normalize as N
    from crawlframe.functions import urls as U
    from crawlframe.plans.requests import form_encode

    df = spark.createDataFrame([(t,) for t in texts], "t string")
    t = F.col("t")
    out = df.select(
        N.abbreviated_count(N.first_token(t)).alias("a"), N.to_long(N.trim_ws(t)).alias("b"),
        N.percentage(t).alias("c"), N.duration_text(t).alias("d"), N.duration_seconds(t).alias("e"),
        N.calendar_date(t).alias("f"), N.grouped_count(t).alias("g"), U.page_kind(t).alias("h"),
        U.page_number(t).alias("i"), U.without_page(t).alias("j"), U.absolutize(t).alias("k"),
        *U.profile_identity(t), form_encode(t).alias("m"),
    ).collect()
    assert len(out) == len(texts)
    assert all(r["a"] is None or r["a"] >= 0 for r in out)
    assert all(r["h"] in U.PAGE_KINDS for r in out)
