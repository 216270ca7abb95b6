"""Request planning on made-up search requests."""

import datetime as dt

from crawlframe.plans import requests as RQ
from crawlframe.sources.tables import PROFILE_REFS, SEARCH_REQUESTS, VIDEO_REFS

BASE = "https://media.example.com"
NOW = dt.datetime(2026, 11, 1)


def requests(spark, rows):
    return spark.createDataFrame([(*r, NOW) for r in rows], SEARCH_REQUESTS)


def test_video_search_urls(spark):
    df = requests(spark, [
        (1, "videos", ["pro", "red", "home", "ring"], "Most Viewed", 2, 5),
        (2, " Videos", None, "newest", -3, None),
        (3, "videos", ["pro"], None, None, 1),
        (4, "videos", ["a~b", "x*y", "é", None, " pad "], "rate", 1, 1),
        (4, "videos", ["a~b", "x*y", "é", None, " pad "], "rate", 1, 1),
    ])
    got = {r["request_id"]: r for r in RQ.video_search_requests(df).collect()}
    assert len(got) == 4
    assert got[1]["url"] == BASE + "/video/search?search=red+ring&p=homemade&o=mv&page=2"
    assert (got[1]["search"], got[1]["facet"], got[1]["sort_code"]) == ("red ring", "homemade", "mv")
    assert got[2]["url"] == BASE + "/video?o=cm&page=1"
    assert got[3]["url"] == BASE + "/video/search?search=&p=professional&page=1"
    assert got[4]["url"] == BASE + "/video/search?search=a~b+x%2Ay+%C3%A9++pad&o=tr&page=1"


def test_album_and_profile_urls(spark):
    df = requests(spark, [
        (1, "albums", ["city", "red", "food", "city"], None, 0, 3),
        (2, "Profiles", ["ignored"], "alphabetical", 3, 1),
        (3, "profiles", None, "rank", None, 1),
        (4, "other", None, "view", 1, 1),
    ])
    albums = RQ.album_search_requests(df).collect()
    assert [(r["url"], r["categories"], r["search"]) for r in albums] == [
        (BASE + "/albums/city-food-city?search=red+&page=1", "city-food-city", "red ")
    ]
    profiles = {r["request_id"]: r["url"] for r in RQ.profile_listing_requests(df).collect()}
    assert profiles == {2: BASE + "/people?o=a&page=3", 3: BASE + "/people?page=1"}
    sorts = {r["request_id"]: r["sort_code"] for r in RQ.resolve_sort(df).collect()}
    assert sorts == {1: None, 2: "a", 3: None, 4: None}
    pages = sorted((r["request_id"], r["page_num"]) for r in RQ.expand_pages(df, 2).collect())
    assert pages == [(1, 1), (1, 2), (2, 3), (2, 4), (3, 1), (3, 2)]


def test_profile_and_video_lookups(spark):
    refs = spark.createDataFrame(
        [(1, "ana", None, NOW), (2, "", "performer", NOW), (3, "bo", "Creator", NOW), (4, "cy", "fan", NOW), (5, None, None, NOW)],
        PROFILE_REFS,
    )
    got = {r["ref_id"]: (r["url"], r["error"]) for r in RQ.profile_video_requests(refs).collect()}
    assert got == {
        1: (BASE + "/performer/ana/videos", None),
        2: (None, "bad name"),
        3: (BASE + "/creator/bo/videos", None),
        4: (None, "bad type"),
        5: (None, "bad name"),
    }
    vids = spark.createDataFrame(
        [(1, BASE + "/watch.php?key=v2", "v9"), (2, "/albums/", "v3"), (3, None, None), (4, "/watch.php?key=v4", None)],
        VIDEO_REFS,
    )
    got = {r["ref_id"]: (r["url"], r["error"]) for r in RQ.video_detail_requests(vids).collect()}
    assert got == {
        1: (BASE + "/watch.php?key=v2", None),
        2: (BASE + "/watch.php?key=v3", None),
        3: (None, "no video"),
        4: ("/watch.php?key=v4", None),
    }


def test_planned_urls_parse_back(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st
    from pyspark.sql import functions as F

    from crawlframe.functions import urls as U

    words = st.lists(st.one_of(st.none(), st.text(min_size=0, max_size=8),
                               st.sampled_from(["pro", "home", "city", "food", "a&b", "x=y", "?", "page=3"])), max_size=5)

    @settings(max_examples=3, deadline=None)
    @given(st.lists(st.tuples(st.sampled_from(["videos", "albums", "profiles"]), words,
                              st.one_of(st.none(), st.integers(-3, 40))), min_size=20, max_size=40))
    def check(rows):
        df = requests(spark, [(i, k, kw, None, p, 1) for i, (k, kw, p) in enumerate(rows)])
        planned = RQ.planned(df).select(
            "request_id", "p", RQ.page_url("p").alias("url"), U.without_page(RQ.page_url("p")).alias("listing")
        )
        bad = planned.where(
            (U.page_number("url") != F.col("p"))
            | (U.without_page("url") != F.col("listing"))
            | (F.concat(F.col("listing"), F.when(F.col("listing").contains("?"), "&").otherwise("?"), F.lit("page="),
                        F.col("p").cast("string")) != F.col("url"))
        )
        assert planned.count() == len(rows)
        assert bad.count() == 0, bad.limit(3).collect()

    check()
