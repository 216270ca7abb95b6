"""Stored fetches: scanning, checking and choosing the current snapshot.

Nothing here touches the network.  A "request" for a page is a join against
the table of fetches, and the current snapshot of a URL is the latest
successful fetch of exactly that URL.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crawlframe.functions import urls as U
from crawlframe.site import MEDIA_SITE, SiteConfig
from crawlframe.sources.tables import CRAWLED_PAGES, crawled_pages


def distinct_fetches(crawled: DataFrame) -> DataFrame:
    """One row per ``page_id``: rows sharing an id are identical copies."""
    return crawled.dropDuplicates(["page_id"])


def is_success(crawled: DataFrame | None = None) -> Column:
    return (F.col("http_status") == 200) & F.col("html").isNotNull()


def read_pages(spark: SparkSession, tables_dir: str, site: SiteConfig = MEDIA_SITE) -> DataFrame:
    """Every stored fetch with its page kind, listing id and page number."""
    return classify_fetches(crawled_pages(spark, tables_dir), site)


def classify_fetches(crawled: DataFrame, site: SiteConfig = MEDIA_SITE) -> DataFrame:
    narrow = crawled.select("page_id", "url", "fetched_at", "http_status")
    kind = U.page_kind("url", site)
    return (
        distinct_fetches(narrow)
        .withColumn("page_kind", kind)
        .withColumn("listing_id", U.listing_id("url", F.col("page_kind")))
        .withColumn("page_num", U.page_number("url"))
    )


def validate_fetches(crawled: DataFrame, site: SiteConfig = MEDIA_SITE) -> DataFrame:
    """Per ``page_id``: whether the fetch is usable and, if not, the first reason.

    Reasons in order: ``bad_status`` (status not 200), ``no_body`` (NULL or
    empty html), ``truncated`` (no closing ``</html>``), ``bad_url`` (not under
    the site's base URL).  The body tests are computed before de-duplication,
    so the wide html column is never shuffled.
    """
    checked = crawled.select(
        "page_id",
        "url",
        F.when(F.col("http_status").isNull() | (F.col("http_status") != 200), F.lit("bad_status"))
        .when(F.col("html").isNull() | (F.col("html") == ""), F.lit("no_body"))
        .when(~F.lower(F.col("html")).contains("</html>"), F.lit("truncated"))
        .when(~F.col("url").startswith(site.base_host_prefix), F.lit("bad_url"))
        .alias("reason"),
    )
    return distinct_fetches(checked).select("page_id", "url", F.col("reason").isNull().alias("valid"), "reason")


def write_validated(crawled: DataFrame, pages_path: str, quarantine_path: str, site: SiteConfig = MEDIA_SITE) -> None:
    """Write usable fetches to a pages table and the rest, with reasons, to a quarantine folder."""
    checked = validate_fetches(crawled, site)
    good = distinct_fetches(crawled).join(checked.where("valid").select("page_id"), "page_id", "left_semi")
    good.write.mode("errorifexists").parquet(pages_path)
    checked.where(~F.col("valid")).write.mode("errorifexists").parquet(quarantine_path)


def current_snapshot(crawled: DataFrame) -> DataFrame:
    """Per exact URL: the current fetch and how many distinct fetches it has.

    The current fetch is the status-200 row with html and the latest
    ``fetched_at`` (ties: larger ``page_id``).  URLs without such a row are
    dropped.  Only narrow columns are shuffled; a URL polled very often is
    reduced map-side by the partial aggregate before the exchange.
    """
    ok = is_success()
    narrow = crawled.select("url", "page_id", "fetched_at", ok.alias("ok"))
    snap = narrow.groupBy("url").agg(
        F.max_by(
            F.struct("page_id", "fetched_at"),
            F.when(F.col("ok"), F.struct("fetched_at", "page_id")),
        ).alias("cur"),
        F.count_distinct("page_id").alias("fetches"),
    )
    return snap.where(F.col("cur").isNotNull()).select(
        "url", F.col("cur.page_id").alias("page_id"), F.col("cur.fetched_at").alias("fetched_at"), "fetches"
    )


def current_urls(crawled: DataFrame, where: Callable[[Column], Column] | None = None) -> DataFrame:
    """The set of URLs that have a current page (narrow, one row per URL).

    Pagination logic needs only which pages exist; computing that from this
    set keeps the wide html column out of those joins.
    """
    cond = is_success()
    if where is not None:
        cond = cond & where(F.col("url"))
    if isinstance(where, KindFilter) and "page_kind" in crawled.columns:
        cond = cond & F.col("page_kind").isin(*where.kinds)
    return crawled.where(cond).select("url").distinct()


class KindFilter:
    """URL predicate that also names the page kinds it can match.

    Without ``test`` it accepts URLs whose kind is one of ``kinds``; with
    ``test`` it accepts URLs passing that narrower test, all of which are of
    one of ``kinds``.  The kinds let a kind-partitioned store prune.
    """

    def __init__(self, kinds: tuple[str, ...], site: SiteConfig = MEDIA_SITE, test: Callable[[Column], Column] | None = None):
        self.kinds = kinds
        self.site = site
        self.test = test

    def __call__(self, url: Column) -> Column:
        if self.test is not None:
            return self.test(url)
        return U.page_kind(url, self.site).isin(*self.kinds)


def successful_fetches(crawled: DataFrame, where: Column | Callable[[Column], Column] | None = None) -> DataFrame:
    """Fetches with status 200 and html, for URLs passing ``where``."""
    cond = is_success()
    if where is not None:
        cond = cond & (where(F.col("url")) if callable(where) else where)
    if isinstance(where, KindFilter) and "page_kind" in crawled.columns:
        # A store partitioned by page kind reads only the wanted partitions.
        cond = cond & F.col("page_kind").isin(*where.kinds)
    return crawled.where(cond)


def current_pages(
    crawled: DataFrame,
    where: Column | Callable[[Column], Column] | None = None,
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """Current snapshot with its html, for URLs passing ``where``.

    Returns ``url, page_id, fetched_at, html`` (plus ``extra`` columns of the
    winning fetch).  Filtering by URL happens before the shuffle, so only the
    page kinds a job needs travel.  The winner is picked by a partial
    ``max_by`` aggregate: repeated polls of one URL collapse map-side.
    """
    cols = ["page_id", "fetched_at", "html", *extra]
    return (
        successful_fetches(crawled, where)
        .groupBy("url")
        .agg(F.max_by(F.struct(*cols), F.struct("fetched_at", "page_id")).alias("cur"))
        .select("url", *[F.col(f"cur.{c}").alias(c) for c in cols])
    )


def kind_is(*kinds: str, site: SiteConfig = MEDIA_SITE) -> KindFilter:
    """URL predicate: the page kind (from the path) is one of ``kinds``."""
    return KindFilter(kinds, site)


def write_fetch_store(crawled: DataFrame, path: str, files_per_kind: int = 64, site: SiteConfig = MEDIA_SITE) -> None:
    """Write fetches partitioned by page kind and clustered by URL.

    Jobs given the store (see :func:`read_fetch_store`) read only the
    partitions of the kinds they parse, so the wide html column of other
    kinds is never scanned.  Rows are spread over ``files_per_kind`` files
    per kind by a hash of the URL, so a kind holding most fetches is written
    by many tasks, and sorted by URL within each file so exact-URL look-ups
    can skip row groups.
    """
    kind = U.page_kind("url", site)
    spread = F.pmod(F.xxhash64("url"), F.lit(files_per_kind))
    (
        crawled.withColumn("page_kind", kind)
        .repartition(F.col("page_kind"), spread)
        .sortWithinPartitions("url")
        .write.mode("errorifexists")
        .partitionBy("page_kind")
        .parquet(path)
    )


def read_fetch_store(spark: SparkSession, path: str) -> DataFrame:
    """Fetches written by :func:`write_fetch_store`, with the ``page_kind`` partition column."""
    schema = T.StructType([*CRAWLED_PAGES.fields, T.StructField("page_kind", T.StringType())])
    return spark.read.schema(schema).parquet(path)


def write_fetch_table(
    crawled: DataFrame, name: str, path: str, buckets: int = 256, site: SiteConfig = MEDIA_SITE
) -> None:
    """Save fetches as a table partitioned by page kind and bucketed by URL.

    Reading it back with :func:`read_fetch_table` gives scans that Spark
    knows are hash-partitioned by URL, so the per-URL snapshot aggregate runs
    without any shuffle of the html column; kind filters prune partitions.
    """
    (
        crawled.withColumn("page_kind", U.page_kind("url", site))
        .write.mode("errorifexists")
        .option("path", path)
        .partitionBy("page_kind")
        .bucketBy(buckets, "url")
        .sortBy("url")
        .saveAsTable(name)
    )


def read_fetch_table(spark: SparkSession, name: str) -> DataFrame:
    """The fetch table saved by :func:`write_fetch_table`."""
    return spark.table(name)


def is_directory_url(site: SiteConfig = MEDIA_SITE) -> KindFilter:
    """URL predicate: exactly ``<base>/people?page=N``."""
    return KindFilter(("profiles",), site, lambda url: U.directory_page_number(url, site).isNotNull())


def attach_pages(planned: DataFrame, crawled: DataFrame, url_col: str = "url") -> DataFrame:
    """Give each planned URL the page id of its current page; flag the missing ones."""
    snap = current_snapshot(crawled).select(F.col("url").alias("_u"), "page_id")
    return (
        planned.join(snap, planned[url_col] == snap["_u"], "left")
        .drop("_u")
        .withColumn("missing", F.col("page_id").isNull())
    )
