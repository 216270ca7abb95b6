"""Catalogue upserts and the per-item reduction jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.functions import normalize as N
from crawlframe.functions import reduce as R
from crawlframe.functions import urls as U
from crawlframe.jobs.videos import key_details, listing_pages
from crawlframe.operators import catalogue as C
from crawlframe.operators import profiles as PR
from crawlframe.operators import videos as V
from crawlframe.operators.elements import select_elements
from crawlframe.session import materialize, work_dir
from crawlframe.site import MEDIA_SITE, SiteConfig
from crawlframe.sources import pages as S
from crawlframe.sources.tables import crawled_pages

VIDEO_VALUES = ["title", "accurate_views", "accurate_likes"]
PROFILE_VALUES = ["type", "rank", "videos", "views", "verified", "trophy", "photo"]


def detail_fetches(crawled: DataFrame, site: SiteConfig = MEDIA_SITE) -> DataFrame:
    """Every successful detail-page fetch, once per ``page_id``."""
    ok = crawled.where(S.is_success() & S.kind_is("video_detail", site=site)(F.col("url")))
    return S.distinct_fetches(ok.select("page_id", "url", "fetched_at", "html"))


def merge_video_fetches(spark: SparkSession, fetches: DataFrame, root: str, site: SiteConfig = MEDIA_SITE) -> int:
    """Merge detail fetches (``page_id, url, fetched_at, html``) into the video catalogue at ``root``.

    Only the winning fetch of each video in the batch is parsed.
    """
    batch = fetches.select(
        F.col("page_id").alias("fetch_id"), U.video_key("url").alias("video_key"), "fetched_at", "page_id"
    )

    def parse(winners: DataFrame) -> DataFrame:
        pages = fetches.join(winners.withColumnRenamed("fetch_id", "page_id"), "page_id")
        det = V.video_details(pages.select("url", "html", "video_key"), site, keep=("url", "video_key"))
        return det.select("video_key", N.trim_ws("title").alias("title"), "accurate_views", "accurate_likes")

    return C.merge(spark, root, batch, "video_key", ["fetched_at", "page_id"], VIDEO_VALUES, parse)


def video_catalogue_rows(catalogue: DataFrame) -> DataFrame:
    return catalogue.select("video_key", *VIDEO_VALUES, "first_seen", "last_seen", "fetches")


def upsert_video_catalogue(spark: SparkSession, tables_dir: str, site: SiteConfig = MEDIA_SITE) -> DataFrame:
    """Merge every detail fetch into a video catalogue and return it (newest fetch wins)."""
    root = work_dir(spark, "video-catalogue")
    fetches = detail_fetches(crawled_pages(spark, tables_dir), site)
    merge_video_fetches(spark, fetches, root, site)
    return video_catalogue_rows(C.read_catalogue(spark, root))


def directory_fetches(crawled: DataFrame, site: SiteConfig = MEDIA_SITE) -> DataFrame:
    """Every successful fetch of an exact directory URL, once per ``page_id``."""
    ok = crawled.where(S.is_success() & S.is_directory_url(site)(F.col("url")))
    return S.distinct_fetches(ok.select("page_id", "url", "fetched_at", "html"))


def merge_profile_fetches(spark: SparkSession, fetches: DataFrame, root: str, site: SiteConfig = MEDIA_SITE) -> int:
    """Merge directory fetches into the profile catalogue at ``root``; every complete card is a sighting."""
    cards = PR.complete(PR.profile_cards(fetches, site, keep=("page_id", "fetched_at")), PR.PROFILE_FIELDS)
    batch = materialize(cards).select(
        F.col("page_id").alias("fetch_id"), "name", "fetched_at", "page_id", (-F.col("pos")).alias("neg_pos"),
        *PROFILE_VALUES,
    )
    return C.merge(spark, root, batch, "name", ["fetched_at", "page_id", "neg_pos"], PROFILE_VALUES)


def profile_catalogue_rows(catalogue: DataFrame) -> DataFrame:
    return catalogue.select(
        "name", *PROFILE_VALUES, F.col("last_seen"), F.col("fetches").alias("sightings")
    )


def upsert_profile_catalogue(spark: SparkSession, tables_dir: str, site: SiteConfig = MEDIA_SITE) -> DataFrame:
    """Merge every directory card sighting into a profile catalogue and return it."""
    root = work_dir(spark, "profile-catalogue")
    merge_profile_fetches(spark, directory_fetches(crawled_pages(spark, tables_dir), site), root, site)
    return profile_catalogue_rows(C.read_catalogue(spark, root))


def sightings(fetches: DataFrame, site: SiteConfig = MEDIA_SITE, half_life: float = 7.0) -> DataFrame:
    """One row per listing fetch and video on a complete card there, weighed within its day.

    A later moment of the day weighs more: doubled after ``half_life`` days.
    Whole days are applied when the scores are read, so weights stay small
    and add up the same in any order.
    """
    cards = PR.complete(V.video_cards(fetches, site, keep=("page_id", "fetched_at")), V.VIDEO_CARD_FIELDS)
    seen = cards.select(F.col("page_id").alias("fetch_id"), "fetched_at", U.video_key("url").alias("video_key")).where("video_key is not null").distinct()
    days = F.unix_micros("fetched_at") / F.lit(86_400e6)
    return seen.select(
        "*", F.floor(days).alias("day"), F.concat_ws("\u0001", F.floor(days).cast("string"), "video_key").alias("cell"),
        F.pow(F.lit(2.0), (days - F.floor(days)) / half_life).alias("weight"),
    )


def merge_sightings(spark: SparkSession, fetches: DataFrame, root: str, site: SiteConfig = MEDIA_SITE, half_life: float = 7.0) -> int:
    """Merge listing fetches (``page_id, url, fetched_at, html``) into the table of sightings at ``root``, kept for one ``half_life``."""
    return C.merge(spark, root, sightings(fetches, site, half_life), "cell", ["fetched_at"], ["video_key", "day"], sums=("weight",))


def hot_scores(table: DataFrame, half_life: float = 7.0) -> DataFrame:
    """Per video, its sightings by age: each counts half after every ``half_life`` days before the newest one."""
    newest = table.agg(F.max(F.unix_micros("last_seen"))).first()[0] or 0
    age = F.lit(newest / 86_400e6) - F.col("day")
    aged = F.col("weight") * F.pow(F.lit(0.5), age / half_life)
    return table.groupBy("video_key").agg(
        F.sum(aged).alias("score"), F.sum("fetches").alias("sightings"), F.max("last_seen").alias("last_seen")
    )


def hot_videos(spark: SparkSession, tables_dir: str, half_life: float = 7.0, site: SiteConfig = MEDIA_SITE) -> DataFrame:
    """How hot each video is: how often and how recently listings showed it."""
    root = work_dir(spark, "hot-videos")
    ok = crawled_pages(spark, tables_dir).where(S.is_success() & S.kind_is("videos", site=site)(F.col("url")))
    merge_sightings(spark, S.distinct_fetches(ok.select("page_id", "url", "fetched_at", "html")), root, site, half_life)
    return hot_scores(C.read_catalogue(spark, root), half_life)


def keep_complete(spark: SparkSession, tables_dir: str, site: SiteConfig = MEDIA_SITE) -> DataFrame:
    """Profile and video cards with every field present."""
    crawled = crawled_pages(spark, tables_dir)
    profiles = PR.complete(PR.profile_cards(S.current_pages(crawled, S.is_directory_url(site)), site), PR.PROFILE_FIELDS)
    videos = PR.complete(V.video_cards(listing_pages(crawled, site), site), V.VIDEO_CARD_FIELDS)
    return profiles.select(F.lit("profile").alias("kind"), "page_url", "pos", F.col("name").alias("label")).unionByName(
        videos.select(F.lit("video").alias("kind"), F.col("url_page").alias("page_url"), "pos", F.col("title").alias("label"))
    )


def card_candidates(spark: SparkSession, tables_dir: str, site: SiteConfig = MEDIA_SITE) -> DataFrame:
    """Long table of profile-card candidates: ``page_url, item, field, pos, value``."""
    pages = S.current_pages(crawled_pages(spark, tables_dir), S.is_directory_url(site))
    items = select_elements(pages, PR.profile_card_selection(site), keep=("url",))

    def entries(field: str) -> Column:
        return F.transform(
            f"{field}_c", lambda c, i: F.struct(F.lit(field).alias("field"), i.alias("pos"), c["text"].alias("value"))
        )

    every = F.concat(*[entries(field) for field in ("rank", "videos", "views")])
    return items.select(F.col("url").alias("page_url"), F.col("pos").alias("item"), F.inline(every))


def pick_valid(spark: SparkSession, tables_dir: str, site: SiteConfig = MEDIA_SITE) -> DataFrame:
    """Per card and field, the first valid candidate (the last one for rank), from the long table."""
    is_rank = F.col("field") == "rank"
    long = card_candidates(spark, tables_dir, site)
    # The last rank is the first one when read backwards.
    long = long.withColumn("order", F.when(is_rank, -F.col("pos")).otherwise(F.col("pos")))
    number = (
        F.when(is_rank, N.to_long(N.trim_ws("value")))
        .when(F.col("field") == "videos", N.to_long(N.first_token("value")))
        .otherwise(N.abbreviated_count(N.first_token("value"), site))
    )
    return R.pick_valid(long, ["page_url", "item", "field"], "order", "value", number.isNotNull())


def collect_ordered(spark: SparkSession, tables_dir: str, site: SiteConfig = MEDIA_SITE) -> DataFrame:
    """Per detail page, its tags gathered in document order from a long table."""
    det = key_details(crawled_pages(spark, tables_dir), site)
    long = det.select("video_key", F.posexplode("tags").alias("pos", "tag"))
    return R.collect_ordered(long, ["video_key"], "pos", "tag")


def flag_any(spark: SparkSession, tables_dir: str, site: SiteConfig = MEDIA_SITE) -> DataFrame:
    """Per profile card, whether any verified badge exists, from a long table of badges."""
    pages = S.current_pages(crawled_pages(spark, tables_dir), S.is_directory_url(site))
    items = select_elements(pages, PR.profile_card_selection(site), keep=("url",))
    long = items.select(
        F.col("url").alias("page_url"), F.col("pos").alias("item"),
        F.explode_outer(F.transform("verified_c", lambda x: x["tag"])).alias("badge"),
    )
    return R.flag_any(long, ["page_url", "item"], F.col("badge").isNotNull(), "verified")
