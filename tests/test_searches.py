"""Requests get what reading their listing page by page would give."""

import os

import pytest

from conftest import DATA_DIR, page_table
from crawlframe.functions import urls as U
from crawlframe.jobs import searches as J
from crawlframe.jobs.listings import first_items
from crawlframe.operators import profiles as PR
from crawlframe.operators import videos as V
from crawlframe.sources import pages as S
from crawlframe.sources.tables import crawled_pages
from pyspark.sql import functions as F


def read_page_by_page(reqs, urls, cards):
    """Per request the cards of its pages in order, up to its quantity or the first missing page."""
    on_page = {}
    for url, *card in sorted(cards, key=lambda c: (c[0], c[1])):
        on_page.setdefault(url, []).append(card)
    out = []
    for r in reqs:
        page, seq = r["p"], 0
        while (url := f"{r['url_prefix']}{page}") in urls and seq < r["q"]:
            for card in on_page.get(url, [])[: r["q"] - seq]:
                seq += 1
                out.append((r["request_id"], seq, page, *card))
            page += 1
    return sorted(out, key=lambda r: r[:2])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "kind, parse, page_col, fields, job",
    [
        ("videos", V.video_cards, "url_page", V.VIDEO_CARD_FIELDS, J.run_video_searches),
        ("profiles", PR.profile_cards, "page_url", PR.PROFILE_FIELDS, J.run_profile_listings),
    ],
)
def test_requests_match_reading_page_by_page(spark, folder, kind, parse, page_col, fields, job):
    tables = os.path.join(DATA_DIR, folder)
    pages = S.current_pages(crawled_pages(spark, tables), S.kind_is(kind))
    cards = [tuple(r) for r in PR.complete(parse(pages), fields).select(page_col, "pos", *fields).collect()]
    urls = {r["url"] for r in pages.select("url").collect()}
    expected = read_page_by_page(J.requests_of_kind(spark, tables, kind).collect(), urls, cards)
    got = sorted((tuple(r) for r in job(spark, tables).collect()), key=lambda r: r[:2])
    assert got == expected and (got or folder == "odd")


def test_first_results_at_gaps_late_starts_and_large_quantities(spark):
    pages = spark.createDataFrame([(f"L?page={n}",) for n in (1, 2, 3, 5, 6)] + [("M?page=1",), ("L?page=07",)], "url string")
    items = [("L?page=1", 0), ("L?page=1", 4), ("L?page=3", 0), ("L?page=5", 0), ("L?page=5", 1), ("L?page=6", 0)]
    reqs = spark.createDataFrame(
        [(1, 1, 2, "L?page="), (2, 2, 100, "L?page="), (3, 4, 5, "L?page="), (4, 5, 2, "L?page="), (5, 1, 100, "L?page="),
         (6, 1, 9, "M?page="), (7, 1, 9, "N?page="), (8, 1, 2, "L?page=")],
        "request_id long, p int, q int, url_prefix string",
    )
    reached = J.requested_pages(reqs, pages)
    assert sorted(r["url"] for r in reached.collect()) == [f"L?page={n}" for n in (1, 2, 3, 5, 6)] + ["M?page=1"]
    got = J.first_results(reqs, reached, spark.createDataFrame(items, "url string, pos int"), ["pos"])
    assert sorted((r["request_id"], r["seq"], r["page_num"], r["pos"]) for r in got.collect()) == [
        (1, 1, 1, 0), (1, 2, 1, 4), (2, 1, 3, 0), (4, 1, 5, 0), (4, 2, 5, 1),
        (5, 1, 1, 0), (5, 2, 1, 4), (5, 3, 3, 0), (8, 1, 1, 0), (8, 2, 1, 4),
    ]


def test_listing_is_parsed_only_as_far_as_needed(spark):
    """Every fourth page holds two items, the others none; page 30 is missing."""
    base = "https://media.example.com/people?page="
    crawled = page_table(spark, [(n, f"{base}{n}", "a,b" if n % 4 == 1 else "") for n in range(1, 41) if n != 30])
    parsed = []

    def parse(pages):
        parsed.extend(r["page_num"] for r in pages.select(U.page_number("url").alias("page_num")).collect())
        items = pages.select(U.page_number("url").alias("page_num"), F.explode(F.split("html", ",")).alias("item"))
        return items.where("item != ''")

    def found(start, quantity):
        parsed.clear()
        items = first_items(crawled, "profiles", U.directory_page_number, parse, start, quantity, per_page=2)
        return sorted(tuple(r) for r in items.collect())

    assert found(1, 6) == [(n, i) for n in (1, 5, 9) for i in "ab"]
    assert len(parsed) == len(set(parsed)) and max(parsed) < 13
    assert found(2, 1000) == [(n, i) for n in range(5, 30, 4) for i in "ab"]
    assert sorted(parsed) == list(range(2, 30))
    assert found(30, 5) == [] and parsed == []


def test_top_profiles_sort_keys(spark):
    tables = os.path.join(DATA_DIR, "sf0.01")
    views = J.top_profiles(spark, tables, "Most Viewed", 50).orderBy("seq").collect()
    assert [r["seq"] for r in views] == list(range(1, len(views) + 1))
    keys = [(-r["views"], r["page_num"], r["pos"]) for r in views]
    assert keys == sorted(keys)
    alpha = [r["name"] for r in J.top_profiles(spark, tables, "alphabetical", 20).orderBy("seq").collect()]
    assert alpha == sorted(alpha)
    plain = J.top_profiles(spark, tables, None, 10).orderBy("seq").collect()
    assert [(r["page_num"], r["pos"]) for r in plain] == sorted((r["page_num"], r["pos"]) for r in plain)
    with pytest.raises(ValueError):
        J.top_profiles(spark, tables, "trending", 5)
