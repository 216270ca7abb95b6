"""Request-planning jobs over the request tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crawlframe.plans import requests as RQ
from crawlframe.site import MEDIA_SITE, SiteConfig
from crawlframe.sources.tables import profile_refs, search_requests, video_refs


def resolve_sort(spark: SparkSession, tables_dir: str, site: SiteConfig = MEDIA_SITE) -> DataFrame:
    """Each request's free-text sort wish mapped to the site's sort code."""
    return RQ.resolve_sort(search_requests(spark, tables_dir), site)


def profile_listing_requests(spark: SparkSession, tables_dir: str, site: SiteConfig = MEDIA_SITE) -> DataFrame:
    """The directory URL of every profile listing request."""
    return RQ.profile_listing_requests(search_requests(spark, tables_dir), site)


def video_search_requests(spark: SparkSession, tables_dir: str, site: SiteConfig = MEDIA_SITE) -> DataFrame:
    """The listing or search URL of every video request, with facet, search text and sort."""
    return RQ.video_search_requests(search_requests(spark, tables_dir), site)


def album_search_requests(spark: SparkSession, tables_dir: str, site: SiteConfig = MEDIA_SITE) -> DataFrame:
    """The album search URL of every album request."""
    return RQ.album_search_requests(search_requests(spark, tables_dir), site)


def profile_video_requests(spark: SparkSession, tables_dir: str, site: SiteConfig = MEDIA_SITE) -> DataFrame:
    """Each profile look-up validated, with the URL of its video pages."""
    return RQ.profile_video_requests(profile_refs(spark, tables_dir), site)


def video_detail_requests(spark: SparkSession, tables_dir: str, site: SiteConfig = MEDIA_SITE) -> DataFrame:
    """The detail-page URL of each video look-up."""
    return RQ.video_detail_requests(video_refs(spark, tables_dir), site)


def expand_pages(spark: SparkSession, tables_dir: str, n_pages: int = 3, site: SiteConfig = MEDIA_SITE) -> DataFrame:
    """The planned URLs of the first ``n_pages`` pages of every request."""
    return RQ.expand_pages(search_requests(spark, tables_dir), n_pages, site)
