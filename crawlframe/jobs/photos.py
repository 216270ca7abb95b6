"""Photo jobs: album links, preview links, image URLs and the photo listing."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.functions import urls as U
from crawlframe.jobs.listings import first_items
from crawlframe.operators import paging as P
from crawlframe.operators import photos as PH
from crawlframe.site import MEDIA_SITE, SiteConfig
from crawlframe.sources import pages as S
from crawlframe.sources.tables import crawled_pages


def extract_album_links(spark: SparkSession, tables_dir: str, site: SiteConfig = MEDIA_SITE) -> DataFrame:
    """First album link of each album block on every current album listing page."""
    pages = S.current_pages(crawled_pages(spark, tables_dir), S.kind_is("albums", site=site))
    return PH.album_links(pages, site).select(F.col("url").alias("page_url"), "pos", "album_url")


def extract_preview_links(spark: SparkSession, tables_dir: str, site: SiteConfig = MEDIA_SITE) -> DataFrame:
    """Every preview link on every current album page, repeats kept."""
    pages = S.current_pages(crawled_pages(spark, tables_dir), S.kind_is("album", site=site))
    return PH.preview_links(pages, site).select(F.col("url").alias("album_url"), "pos", "preview_url")


def extract_photo_urls(spark: SparkSession, tables_dir: str, site: SiteConfig = MEDIA_SITE) -> DataFrame:
    """The full image URL found on each current preview page."""
    pages = S.current_pages(crawled_pages(spark, tables_dir), S.kind_is("preview", site=site))
    return PH.photo_urls(pages, site).select(F.col("url").alias("preview_url"), "photo_url")


def plain_album_listing_page(url: Column | str, site: SiteConfig = MEDIA_SITE) -> Column:
    """Page number of ``<base>/albums/?search=&page=N``, else NULL."""
    pattern = "^" + re.escape(site.base_url + site.album_listing_prefix) + r"\?search=&page=([0-9]+)$"
    u = F.col(url) if isinstance(url, str) else url
    return F.when(u.rlike(pattern), F.regexp_extract(u, pattern, 1).try_cast("int"))


def list_photos(
    spark: SparkSession, tables_dir: str, quantity: int = 300, page: int = 1, site: SiteConfig = MEDIA_SITE
) -> DataFrame:
    """First ``quantity`` image URLs reached from the album listing from page ``page`` on."""
    quantity, page = max(quantity, 1), max(page, 1)
    crawled = crawled_pages(spark, tables_dir)

    def parse(pages: DataFrame) -> DataFrame:
        return PH.album_photos(pages, crawled, site).select(
            "*", U.without_page("url").alias("listing_id"), plain_album_listing_page("url", site).alias("page_num")
        )

    photos = first_items(crawled, "albums", lambda url: plain_album_listing_page(url, site), parse, page, quantity, site)
    top = P.first_n(photos, ["listing_id"], ["page_num", "album_pos", "preview_pos"], quantity)
    return top.select("seq", "album_url", "preview_pos", "preview_url", "photo_url")
