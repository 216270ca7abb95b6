"""Change over time from repeated fetches, and how fresh the snapshot is.

Detail and directory pages are fetched more than once; comparing the first
and the latest fetch of a video or profile shows how its counts grew.  Only
the two fetches that matter per key are parsed: they are chosen on narrow
columns first and semi-joined to the fetch table before the HTML step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.functions import normalize as N
from crawlframe.functions import urls as U
from crawlframe.jobs.catalogue import detail_fetches, directory_fetches
from crawlframe.jobs.videos import key_details
from crawlframe.operators import profiles as PR
from crawlframe.operators import videos as V
from crawlframe.session import materialize
from crawlframe.site import MEDIA_SITE, SiteConfig
from crawlframe.sources import pages as S
from crawlframe.sources.tables import crawled_pages


def video_view_growth(spark: SparkSession, tables_dir: str, site: SiteConfig = MEDIA_SITE) -> DataFrame:
    """Per video: exact views and likes at its first and latest successful detail fetch."""
    fetches = detail_fetches(crawled_pages(spark, tables_dir), site).withColumn("video_key", U.video_key("url"))
    order = F.struct("fetched_at", "page_id")
    ends = fetches.groupBy("video_key").agg(
        F.min_by("page_id", order).alias("first_id"),
        F.max_by("page_id", order).alias("last_id"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        F.count("*").alias("fetches"),
    )
    ends = materialize(ends)
    wanted = ends.select(F.col("first_id").alias("page_id")).unionByName(ends.select(F.col("last_id").alias("page_id")))
    pages = fetches.join(wanted.distinct(), "page_id", "left_semi")
    counts = materialize(
        V.video_details(pages.select("url", "html", "page_id"), site, keep=("url", "page_id")).select(
            "page_id", "accurate_views", "accurate_likes"
        )
    )
    first = counts.select(
        F.col("page_id").alias("first_id"),
        F.col("accurate_views").alias("first_views"),
        F.col("accurate_likes").alias("first_likes"),
    )
    last = counts.select(
        F.col("page_id").alias("last_id"),
        F.col("accurate_views").alias("last_views"),
        F.col("accurate_likes").alias("last_likes"),
    )
    out = ends.join(first, "first_id", "left").join(last, "last_id", "left")
    return out.select(
        "video_key", "fetches", "first_seen", "last_seen", "first_views", "last_views",
        (F.col("last_views") - F.col("first_views")).alias("view_growth"),
        "first_likes", "last_likes",
        (F.col("last_likes") - F.col("first_likes")).alias("like_growth"),
    )


def profile_growth(spark: SparkSession, tables_dir: str, site: SiteConfig = MEDIA_SITE) -> DataFrame:
    """Per profile: views and video count at its first and latest complete directory sighting."""
    fetches = directory_fetches(crawled_pages(spark, tables_dir), site)
    cards = PR.complete(PR.profile_cards(fetches, site, keep=("page_id", "fetched_at")), PR.PROFILE_FIELDS)
    # Of a name that stands twice on one page, the first card counts at both ends.
    first, last = F.struct("fetched_at", "page_id", "pos"), F.struct("fetched_at", "page_id", -F.col("pos"))
    return cards.groupBy("name").agg(
        F.count("*").alias("sightings"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        F.min_by("views", first).alias("first_views"),
        F.max_by("views", last).alias("last_views"),
        F.min_by("videos", first).alias("first_videos"),
        F.max_by("videos", last).alias("last_videos"),
    ).select(
        "name", "sightings", "first_seen", "last_seen", "first_views", "last_views",
        (F.col("last_views") - F.col("first_views")).alias("view_growth"),
        "first_videos", "last_videos",
    )


def crawl_freshness(spark: SparkSession, tables_dir: str, site: SiteConfig = MEDIA_SITE) -> DataFrame:
    """Per page kind: current URLs and the age of their snapshots against the newest fetch.

    Ages are hours between a URL's current fetch and the newest fetch in the
    table; the quantiles come from a mergeable summary.
    """
    crawled = crawled_pages(spark, tables_dir)
    # One scalar: the newest fetch time, read with a single aggregate.
    newest = crawled.agg(F.max(F.unix_seconds("fetched_at")).alias("t")).first()["t"]
    snap = S.current_snapshot(crawled).withColumn("page_kind", U.page_kind("url", site))
    aged = snap.withColumn("age_h", (F.lit(newest) - F.unix_seconds("fetched_at")) / 3600.0)
    q = F.percentile_approx("age_h", [0.5, 0.9], 10000)
    return aged.groupBy("page_kind").agg(
        F.count("*").alias("urls"),
        F.sum(F.when(F.col("fetches") > 1, 1).otherwise(0)).alias("refetched_urls"),
        F.min("age_h").alias("min_age_h"),
        q[0].alias("p50_age_h"),
        q[1].alias("p90_age_h"),
        F.max("age_h").alias("max_age_h"),
    )


def category_trends(spark: SparkSession, tables_dir: str, site: SiteConfig = MEDIA_SITE) -> DataFrame:
    """Per category and upload month: videos uploaded and their approximate median exact views.

    Built from the video table and its category rows (trimmed), each video
    counted once per distinct category; the median comes from a mergeable
    quantile summary, so a category holding most videos is no hot spot.
    """
    det = key_details(crawled_pages(spark, tables_dir), site).where(F.col("upload_date").isNotNull())
    categories = F.array_distinct(F.transform("categories", N.trim_ws))
    videos = det.select(F.explode(categories).alias("category"), F.trunc("upload_date", "month").alias("month"), "accurate_views")
    return videos.groupBy("category", "month").agg(
        F.count("*").alias("videos"),
        F.percentile_approx("accurate_views", 0.5, 10000).alias("median_views"),
    )
