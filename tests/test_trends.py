"""Growth and freshness jobs against direct per-fetch computations."""

import os

from pyspark.sql import functions as F

from conftest import DATA_DIR
from crawlframe.functions import urls as U
from crawlframe.jobs import catalogue as CJ
from crawlframe.jobs import trends
from crawlframe.operators import videos as V
from crawlframe.sources.tables import crawled_pages

SRC = os.path.join(DATA_DIR, "sf0.01")


def test_video_view_growth_against_all_fetches(spark):
    fetches = CJ.detail_fetches(crawled_pages(spark, SRC))
    every = V.video_details(fetches.select("url", "html", "page_id", "fetched_at"), keep=("url", "page_id", "fetched_at"))
    rows = every.select(U.video_key("page_url").alias("k"), "page_id", "fetched_at", "accurate_views").collect()
    by_key = {}
    for r in rows:
        by_key.setdefault(r["k"], []).append(((r["fetched_at"], r["page_id"]), r["accurate_views"]))
    got = {r["video_key"]: r for r in trends.video_view_growth(spark, SRC).collect()}
    assert set(got) == set(by_key)
    grew = 0
    for k, items in by_key.items():
        items.sort()
        g = got[k]
        assert (g["fetches"], g["first_views"], g["last_views"]) == (len(items), items[0][1], items[-1][1])
        grew += g["fetches"] > 1
    assert grew > 0


def test_crawl_freshness_counts_every_current_url(spark):
    from crawlframe.jobs.pages import current_pages

    out = trends.crawl_freshness(spark, SRC).collect()
    assert sum(r["urls"] for r in out) == current_pages(spark, SRC).count()
    assert all(0 <= r["min_age_h"] <= r["p50_age_h"] <= r["p90_age_h"] <= r["max_age_h"] for r in out)


def test_profile_growth_has_one_row_per_profile(spark):
    out = trends.profile_growth(spark, SRC)
    assert out.count() == out.select("name").distinct().count() > 0
    assert out.where(F.col("first_seen") > F.col("last_seen")).count() == 0


def test_category_trends_counts(spark):
    from crawlframe.jobs.videos import key_details, list_rows

    det = key_details(crawled_pages(spark, SRC)).where(F.col("upload_date").isNotNull())
    rows = list_rows(det.select("video_key", "categories"), "categories", "category").select("video_key", "category").distinct()
    months = {r["video_key"]: r["upload_date"].replace(day=1) for r in det.select("video_key", "upload_date").collect()}
    views = {r["video_key"]: r["accurate_views"] for r in det.select("video_key", "accurate_views").collect()}
    expected = {}
    for r in rows.collect():
        expected.setdefault((r["category"], months[r["video_key"]]), []).append(views[r["video_key"]])
    got = {(r["category"], r["month"]): r for r in trends.category_trends(spark, SRC).collect()}
    assert set(got) == set(expected)
    for key, vals in expected.items():
        assert got[key]["videos"] == len(vals)
        known = sorted(v for v in vals if v is not None)
        if known:
            assert got[key]["median_views"] in known
