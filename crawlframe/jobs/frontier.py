"""Pages that stored pages link to but that still have to be fetched."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.functions import urls as U
from crawlframe.jobs.links import absolute_links
from crawlframe.site import MEDIA_SITE, SiteConfig
from crawlframe.sources import pages as S
from crawlframe.sources.tables import crawled_pages


def link_targets(links: DataFrame, site: SiteConfig = MEDIA_SITE) -> DataFrame:
    """``page_url, kind, url`` of the links that lead to a video, album, photo or profile page of the site.

    A profile link leads to the first of the profile's video pages.
    """
    kind = (
        F.when(U.is_video("href", site), "video")
        .when(U.is_album("href", site), "album")
        .when(U.is_photo_preview("href", site), "photo")
        .when(U.is_profile("href", site), "profile")
    )
    profile_type, slug = U.profile_identity("href", site)
    first_page = F.concat(F.lit(site.base_url + "/"), profile_type, F.lit("/"), slug, F.lit(site.profile_videos_suffix + "?page=1"))
    own = links.where(F.col("absolute").startswith(site.base_url + "/")).withColumn("kind", kind)
    url = F.when(F.col("kind") == "profile", first_page).otherwise(F.col("absolute"))
    return own.select("page_url", "kind", url.alias("url")).where("kind is not null and url is not null")


def crawl_frontier(spark: SparkSession, tables_dir: str, site: SiteConfig = MEDIA_SITE) -> DataFrame:
    """Every linked page without a usable copy: how many pages link to it and how its fetches went."""
    crawled = crawled_pages(spark, tables_dir)
    targets = link_targets(absolute_links(S.current_pages(crawled), site), site)
    # Links from one page are reduced to one first, so a page linked from everywhere is counted in parts.
    linked = targets.distinct().groupBy("kind", "url").agg(F.count("*").alias("linked_from"))
    tried = crawled.groupBy("url").agg(
        F.count_distinct("page_id").alias("fetches"),
        F.max_by("http_status", F.struct("fetched_at", "page_id")).alias("last_status"),
        F.bool_or(S.is_success()).alias("usable"),
    )
    return linked.join(tried, "url", "left").where("usable is null or not usable").select(
        "kind", "url", "linked_from", F.coalesce("fetches", F.lit(0)).cast("long").alias("fetches"), "last_status"
    )
