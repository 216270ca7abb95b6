"""Records kept while fetches arrive in any order, worked out by hand on made-up pages."""

import datetime
import os
import random

import pytest

from crawlframe.jobs import catalogue as CJ
from crawlframe.operators import catalogue as C
from crawlframe.sources.tables import CRAWLED_PAGES

BASE = "https://media.example.com"
DAY = lambda n, hour=0: datetime.datetime(2026, 11, n, hour, tzinfo=datetime.timezone.utc)


def listing(*cards):
    items = "".join(
        f'<li class="item video card"><a href="/watch.php?key={key}" title="{title}"><img src="x" data-thumb="https://i.cdn.example.com/videos/{key}.jpg"></a>'
        f'<var class="duration">1:00</var><div class="value">{rating}%</div></li>'
        for key, title, rating in cards
    )
    return f'<div class="section"><ul>{items}</ul></div>'


FETCHES = [
    (1, f"{BASE}/video?page=1", DAY(1), 200, None, listing(("a", " A card ", 10), ("b", "B card", 20))),
    (2, f"{BASE}/watch.php?key=a", DAY(2), 200, None, "<head><title> A page </title></head>"),
    (3, f"{BASE}/video?page=1", DAY(8), 200, None, listing(("a", "A later", 30), ("a", "A twice", 40))),
    (4, f"{BASE}/watch.php?key=a", DAY(1), 200, None, "<head><title>A old</title></head>"),
    (5, f"{BASE}/watch.php?key=c", DAY(3), 200, None, "<head><title>C page</title></head>"),
    (6, f"{BASE}/watch.php?key=b", DAY(3), 500, None, "<head><title>failed</title></head>"),
    (3, f"{BASE}/video?page=1", DAY(8), 200, None, listing(("a", "A later", 30), ("a", "A twice", 40))),
]
RECORDS = {
    ("a", "A page", 30, "https://i.cdn.example.com/videos/a.jpg", 3, 2), ("b", "B card", 20, "https://i.cdn.example.com/videos/b.jpg", 1, 0),
    ("c", "C page", None, None, 0, 1),
}


def test_hot_scores_halve_and_merge_in_any_order(spark, scratch_dir):
    table = spark.createDataFrame(FETCHES[:6], CRAWLED_PAGES).where("url like '%/video?%' and http_status = 200")
    expected = {"a": (1 + 0.5 ** (7 / 3), 2), "b": (0.5 ** (7 / 3), 1)}
    for name, order in (("forward", (1, 3)), ("backward", (3, 1, 3))):
        root = os.path.join(scratch_dir, name)
        for page_id in order:
            CJ.merge_sightings(spark, table.where(f"page_id = {page_id}"), root, half_life=3.0)
        got = {r["video_key"]: (r["score"], r["sightings"]) for r in CJ.hot_scores(C.read_catalogue(spark, root), 3.0).collect()}
        assert got == {k: (pytest.approx(s, abs=1e-12), n) for k, (s, n) in expected.items()}
