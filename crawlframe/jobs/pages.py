"""Jobs over the stored fetches: scan, check, snapshot, attach and export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.operators.dom import Match
from crawlframe.operators.elements import Field, Selection, select_elements
from crawlframe.plans import requests as RQ
from crawlframe.session import work_dir
from crawlframe.site import MEDIA_SITE, SiteConfig
from crawlframe.sources import pages as S
from crawlframe.sources import sinks
from crawlframe.sources.tables import crawled_pages, profile_refs, search_requests, video_refs


def read_pages(spark: SparkSession, tables_dir: str, site: SiteConfig = MEDIA_SITE) -> DataFrame:
    """One row per stored fetch with page kind, listing id and page number."""
    return S.read_pages(spark, tables_dir, site)


def validate_pages(spark: SparkSession, tables_dir: str, site: SiteConfig = MEDIA_SITE) -> DataFrame:
    """Per fetch: whether it is usable, and the first reason when it is not."""
    return S.validate_fetches(crawled_pages(spark, tables_dir), site)


def write_validated_pages(spark: SparkSession, tables_dir: str, out_dir: str, site: SiteConfig = MEDIA_SITE) -> None:
    """Write usable fetches to ``out_dir/pages`` and the rest to ``out_dir/quarantine``."""
    base = out_dir.rstrip("/")
    S.write_validated(crawled_pages(spark, tables_dir), f"{base}/pages", f"{base}/quarantine", site)


def current_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current snapshot per URL with the number of distinct fetches of that URL."""
    return S.current_snapshot(crawled_pages(spark, tables_dir))


def write_current_pages(spark: SparkSession, tables_dir: str, path: str, buckets: int = 64) -> None:
    """Write the snapshot as a table keyed (bucketed and sorted) by URL."""
    snap = S.current_snapshot(crawled_pages(spark, tables_dir))
    snap.write.mode("errorifexists").option("path", path).bucketBy(buckets, "url").sortBy("url").saveAsTable(
        "current_pages_snapshot"
    )


def attach_pages(spark: SparkSession, tables_dir: str, site: SiteConfig = MEDIA_SITE) -> DataFrame:
    """The start-page URL of every request with the page id of its current page, if any."""
    planned = RQ.expand_pages(search_requests(spark, tables_dir), 1, site).select("request_id", "url")
    out = S.attach_pages(planned, crawled_pages(spark, tables_dir))
    return out.select("request_id", "url", "page_id", "missing")


def planned_urls(spark: SparkSession, tables_dir: str, site: SiteConfig = MEDIA_SITE) -> DataFrame:
    """Every URL some request or look-up plans: ``source, id, url``."""
    searches = RQ.expand_pages(search_requests(spark, tables_dir), 1, site).select(
        F.lit("search_requests").alias("source"), F.col("request_id").alias("id"), "url"
    )
    profiles = RQ.profile_video_requests(profile_refs(spark, tables_dir), site).select(
        F.lit("profile_refs").alias("source"), F.col("ref_id").alias("id"), F.concat("url", F.lit("?page=1")).alias("url")
    )
    videos = RQ.video_detail_requests(video_refs(spark, tables_dir), site).select(
        F.lit("video_refs").alias("source"), F.col("ref_id").alias("id"), "url"
    )
    return searches.unionByName(profiles).unionByName(videos).where(F.col("url").isNotNull())


def export_fetch_list(spark: SparkSession, tables_dir: str, site: SiteConfig = MEDIA_SITE) -> DataFrame:
    """Planned URLs without a current page, with how many requests want each."""
    planned = planned_urls(spark, tables_dir, site)
    have = S.current_urls(crawled_pages(spark, tables_dir))
    missing = planned.join(have, "url", "left_anti")
    return missing.groupBy("url").agg(F.count_distinct("source", "id").alias("requests"))


def write_fetch_list(spark: SparkSession, tables_dir: str, path: str, site: SiteConfig = MEDIA_SITE) -> None:
    """Write the fetch list as one folder of text files, one URL per line."""
    export_fetch_list(spark, tables_dir, site).select("url").write.mode("errorifexists").text(path)


LIST_ITEMS = Selection(
    item=(Match("li"),),
    fields=(
        ("item", Field((), ("text", "@class"))), ("links", Field((Match("a"),), ("text", "@href", "@title"))), ("images", Field((Match("img"),), ("@src", "@data-thumb"))),
    ),
)


def select_elements_job(spark: SparkSession, tables_dir: str, selection: Selection | None = None) -> DataFrame:
    """Generic element selection over the current pages.

    ``selection`` gives the scope, item and field specification; by default
    it is every list item with its text, links and images.
    """
    return select_elements(S.current_pages(crawled_pages(spark, tables_dir)), selection or LIST_ITEMS, keep=("url",))


def write_records_job(spark: SparkSession, tables_dir: str, fmt: str = "parquet", site: SiteConfig = MEDIA_SITE) -> DataFrame:
    """Persist the page classification in ``fmt`` under the session's work folder and read it back."""
    records = S.read_pages(spark, tables_dir, site)
    path = work_dir(spark, "records")
    sinks.write_records(records, path, fmt)
    return sinks.read_records(spark, path, records.schema, fmt)
