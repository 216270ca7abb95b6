"""Video jobs: cards, detail records, look-ups, listings and relational loads."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.functions import normalize as N
from crawlframe.functions import urls as U
from crawlframe.jobs.listings import first_items
from crawlframe.operators import paging as P
from crawlframe.operators import videos as V
from crawlframe.operators.dom import Match, css
from crawlframe.operators.elements import Field, Selection, select_elements
from crawlframe.operators.profiles import complete, video_links
from crawlframe.plans import requests as RQ
from crawlframe.session import materialize
from crawlframe.site import MEDIA_SITE, SiteConfig
from crawlframe.sources import pages as S
from crawlframe.sources.tables import crawled_pages, video_refs


def listing_pages(crawled: DataFrame, site: SiteConfig = MEDIA_SITE) -> DataFrame:
    return S.current_pages(crawled, S.kind_is("videos", site=site))


def detail_pages(crawled: DataFrame, site: SiteConfig = MEDIA_SITE, extra: tuple[str, ...] = ()) -> DataFrame:
    return S.current_pages(crawled, S.kind_is("video_detail", site=site), extra=extra)


def current_details(crawled: DataFrame, site: SiteConfig = MEDIA_SITE) -> DataFrame:
    """Detail records of every current detail page, with ``video_key`` and ``fetched_at``."""
    pages = detail_pages(crawled, site)
    det = V.video_details(pages.select("url", "html", "fetched_at", "page_id"), site, keep=("url", "fetched_at", "page_id"))
    return det.withColumn("video_key", U.video_key("page_url"))


def key_details(crawled: DataFrame, site: SiteConfig = MEDIA_SITE) -> DataFrame:
    """Detail records keyed by video: one current detail page per ``video_key``.

    When several exact URLs (for example host spellings) hold current pages
    of one video, the latest fetch wins (ties: larger ``page_id``).  The choice
    is made before parsing, so each video is parsed once, and html is
    shuffled once: the latest fetch over all URLs of a video is also the
    latest of its own URL.
    """
    details = S.kind_is("video_detail", site=site)
    fetches = S.successful_fetches(crawled, details).withColumn("video_key", U.video_key("url"))
    latest = fetches.groupBy("video_key").agg(
        F.max_by(F.struct("url", "page_id", "fetched_at", "html"), F.struct("fetched_at", "page_id")).alias("c")
    )
    chosen = latest.select("video_key", "c.url", "c.page_id", "c.fetched_at", "c.html")
    det = V.video_details(chosen, site, keep=("url", "fetched_at", "page_id", "video_key"))
    return det


def extract_video_cards(spark: SparkSession, tables_dir: str, site: SiteConfig = MEDIA_SITE) -> DataFrame:
    """Every card of every current listing or search page; incomplete cards stay."""
    cards = V.video_cards(listing_pages(crawled_pages(spark, tables_dir), site), site)
    return cards.select("url_page", "listing_id", "page_num", "pos", *V.VIDEO_CARD_FIELDS)


def extract_json_ld(spark: SparkSession, tables_dir: str, site: SiteConfig = MEDIA_SITE) -> DataFrame:
    """Author, duration, upload date and exact views from each detail page's structured data."""
    det = current_details(crawled_pages(spark, tables_dir), site)
    return det.where(F.col("ld_text").isNotNull()).select(
        F.col("page_url").alias("url"), "author", "duration", "duration_s", "upload_date", "accurate_views"
    )


def extract_head(spark: SparkSession, tables_dir: str, site: SiteConfig = MEDIA_SITE) -> DataFrame:
    """Title, canonical and preload URL from the head of every current page."""
    head = Match("head", first=True)
    sel = Selection(
        fields=(
            ("title_c", Field((head, Match("title", first=True)))),
            ("canonical_c", Field((head, Match("link", tokens=(("rel", "canonical"),), first=True)), ("@href",))),
            ("preload_c", Field((head, Match("link", tokens=(("rel", "preload"),), first=True)), ("@href",))),
        )
    )
    pages = S.current_pages(crawled_pages(spark, tables_dir))
    items = select_elements(pages, sel, keep=("url", "page_id"))
    return items.select(
        "url",
        "page_id",
        F.get(F.col("title_c"), 0)["text"].alias("title"),
        F.get(F.col("canonical_c"), 0)["href"].alias("canonical"),
        F.get(F.col("preload_c"), 0)["href"].alias("preload"),
    )


def extract_engagement(spark: SparkSession, tables_dir: str, site: SiteConfig = MEDIA_SITE) -> DataFrame:
    """Display views, age, likes, exact likes and production of every detail page."""
    det = current_details(crawled_pages(spark, tables_dir), site)
    return det.select(F.col("page_url").alias("url"), "views", "loaded", "likes", "accurate_likes", "production")


def extract_video_details(spark: SparkSession, tables_dir: str, site: SiteConfig = MEDIA_SITE) -> DataFrame:
    """The full detail record of every current detail page, with seconds and an error note."""
    det = current_details(crawled_pages(spark, tables_dir), site)
    return det.select("page_url", *V.DETAIL_FIELDS)


def detail_errors(spark: SparkSession, tables_dir: str, site: SiteConfig = MEDIA_SITE) -> DataFrame:
    """Detail pages that lack a required part, with the sorted list of absent parts."""
    det = current_details(crawled_pages(spark, tables_dir), site)
    return det.where(F.col("error").isNotNull()).select("page_url", "missing")


def write_detail_errors(spark: SparkSession, tables_dir: str, quarantine_path: str, site: SiteConfig = MEDIA_SITE) -> None:
    detail_errors(spark, tables_dir, site).write.mode("errorifexists").parquet(quarantine_path)


def normalize_durations(spark: SparkSession, tables_dir: str, site: SiteConfig = MEDIA_SITE) -> DataFrame:
    """ISO 8601 durations of the detail pages as the site's colon text and as seconds."""
    det = current_details(crawled_pages(spark, tables_dir), site)
    raw = F.col("ld_duration")
    return det.where(raw.isNotNull()).select(
        "page_url", raw.alias("raw"), N.duration_text(raw).alias("text"), N.duration_seconds(raw).alias("seconds")
    )


def normalize_dates(spark: SparkSession, tables_dir: str, site: SiteConfig = MEDIA_SITE) -> DataFrame:
    """Upload timestamps of the detail pages as calendar dates, without time-zone shift."""
    det = current_details(crawled_pages(spark, tables_dir), site)
    raw = F.col("ld_upload")
    return det.where(raw.isNotNull()).select("page_url", raw.alias("raw"), N.calendar_date(raw).alias("value"))


def normalize_grouped_counts(spark: SparkSession, tables_dir: str, site: SiteConfig = MEDIA_SITE) -> DataFrame:
    """Exact view counts of the detail pages, thousands separators removed, as integers."""
    det = current_details(crawled_pages(spark, tables_dir), site)
    raw = F.col("ld_views")
    return det.where(raw.isNotNull()).select("page_url", raw.alias("raw"), N.grouped_count(raw).alias("value"))


def normalize_percentages(spark: SparkSession, tables_dir: str, site: SiteConfig = MEDIA_SITE) -> DataFrame:
    """Every rating element of the listing pages read as an integer percentage."""
    sel = Selection(item=(css("div", site.rating_class),), fields=(("t", Field((), ("text",))),))
    items = select_elements(listing_pages(crawled_pages(spark, tables_dir), site), sel, keep=("url",))
    raw = F.get(F.col("t"), 0)["text"]
    return items.select(F.col("url").alias("page_url"), "pos", raw.alias("raw"), N.percentage(raw).alias("value"))


def plain_listing_page(url: Column | str, site: SiteConfig = MEDIA_SITE) -> Column:
    """Page number of an exact plain listing URL ``<base>/video?page=N``, else NULL."""
    pattern = "^" + re.escape(site.base_url + site.video_listing_path) + r"\?page=([0-9]+)$"
    u = F.col(url) if isinstance(url, str) else url
    return F.when(u.rlike(pattern), F.regexp_extract(u, pattern, 1).try_cast("int"))


def list_video_cards(crawled: DataFrame, quantity: int, page: int, site: SiteConfig = MEDIA_SITE) -> DataFrame:
    quantity, page = max(quantity, 1), max(page, 1)
    cards = first_items(
        crawled,
        "videos",
        lambda url: plain_listing_page(url, site),
        lambda pages: complete(V.video_cards(pages, site), V.VIDEO_CARD_FIELDS),
        page,
        quantity,
        site,
    )
    return P.first_n(cards, ["listing_id"], ["page_num", "pos"], quantity)


def list_videos(
    spark: SparkSession, tables_dir: str, quantity: int = 500, page: int = 1, site: SiteConfig = MEDIA_SITE
) -> DataFrame:
    """First ``quantity`` complete cards of the plain video listing from page ``page`` on."""
    top = list_video_cards(crawled_pages(spark, tables_dir), quantity, page, site)
    return top.select("seq", "page_num", "pos", *V.VIDEO_CARD_FIELDS)


def with_details(cards: DataFrame, crawled: DataFrame, card_url: str, site: SiteConfig = MEDIA_SITE) -> DataFrame:
    """Each card replaced by the detail record of the current page at its URL.

    Only the detail pages the cards point to are parsed: the wanted URLs
    are semi-joined to the page snapshot before the HTML step.  A card
    without such a page keeps its keys, has NULL details and error
    ``missing page``.  ``cards`` is checkpointed first: it feeds both the
    semi-join and the final join.
    """
    cards = materialize(cards)
    wanted = cards.select(F.col(card_url).alias("url")).where(F.col("url").isNotNull()).distinct()
    pages = detail_pages(crawled, site).join(wanted, "url", "left_semi")
    det = V.video_details(pages.select("url", "html"), site)
    joined = cards.join(det, cards[card_url] == det["page_url"], "left")
    return joined.withColumn(
        "error", F.when(F.col("page_url").isNull(), F.lit("missing page")).otherwise(F.col("error"))
    )


def enrich_videos(cards: DataFrame, crawled: DataFrame, site: SiteConfig = MEDIA_SITE) -> DataFrame:
    """Replace each card (column ``url``) by the detail record of its video page.

    The card's own rating is dropped and ``url`` becomes the canonical URL of
    the detail page; ``card_url`` keeps the card's link.
    """
    keyed = cards.select(*[c for c in cards.columns if c not in V.VIDEO_CARD_FIELDS or c == "url"]).withColumnRenamed(
        "url", "card_url"
    )
    return with_details(keyed, crawled, "card_url", site)


def any_page_details(cards: DataFrame, crawled: DataFrame, card_url: str, site: SiteConfig = MEDIA_SITE) -> DataFrame:
    """Like :func:`with_details`, for URLs of any page kind (a look-up may name any URL)."""
    cards = materialize(cards)
    wanted = cards.select(F.col(card_url).alias("url")).where(F.col("url").isNotNull()).distinct()
    pages = S.current_pages(crawled).join(wanted, "url", "left_semi")
    det = V.video_details(pages.select("url", "html"), site)
    joined = cards.join(det, cards[card_url] == det["page_url"], "left")
    return joined.withColumn(
        "error", F.when(F.col("page_url").isNull(), F.lit("missing page")).otherwise(F.col("error"))
    )


def list_videos_detailed(
    spark: SparkSession, tables_dir: str, quantity: int = 500, page: int = 1, site: SiteConfig = MEDIA_SITE
) -> DataFrame:
    """The ``list_videos`` selection, each card replaced by its detail record."""
    crawled = crawled_pages(spark, tables_dir)
    top = list_video_cards(crawled, quantity, page, site).select("seq", F.col("url").alias("card_url"))
    out = with_details(top, crawled, "card_url", site)
    return out.select(
        "seq", "card_url", "title", "accurate_views", "duration", "duration_s", "upload_date", "accurate_likes",
        "author", "cast_names", "categories", "tags", "production", "url", "img_url", "error",
    )


def lookup_videos(spark: SparkSession, tables_dir: str, site: SiteConfig = MEDIA_SITE) -> DataFrame:
    """Detail record for every video look-up, by URL or by key; failures are error rows."""
    crawled = crawled_pages(spark, tables_dir)
    reqs = RQ.video_detail_requests(video_refs(spark, tables_dir), site).select(
        "ref_id", F.col("url").alias("request_url"), F.col("error").alias("request_error")
    )
    out = any_page_details(reqs, crawled, "request_url", site)
    return out.select(
        "ref_id", "request_url", "title", "accurate_views", "duration_s", "upload_date", "author", "cast_names",
        "tags", "production", "url",
        F.coalesce(F.col("request_error"), F.col("error")).alias("error"),
    )


def load_video_table(spark: SparkSession, tables_dir: str, site: SiteConfig = MEDIA_SITE) -> DataFrame:
    """Relational load: one typed row per video from its current detail page."""
    det = key_details(crawled_pages(spark, tables_dir), site)
    return video_rows(det)


def video_rows(det: DataFrame) -> DataFrame:
    return det.select(
        "video_key", N.trim_ws("title").alias("title"), "duration_s", "upload_date", "accurate_views",
        "accurate_likes", "author", "production", "url", "error", "fetched_at",
    )


def cast_rows(det: DataFrame, site: SiteConfig = MEDIA_SITE) -> DataFrame:
    """One row per cast anchor: ``video_key, pos, slug, type, name``."""
    exploded = det.select("video_key", F.posexplode("cast_c").alias("pos", "c"))
    segs = U.path_segments(F.col("c.href"))
    first = F.get(segs, 0)
    return exploded.select(
        "video_key",
        F.col("pos").cast("int").alias("pos"),
        F.try_element_at(segs, F.lit(-1)).alias("slug"),
        F.when(first.isin(*site.profile_types), first).alias("type"),
        N.trim_ws("c.text").alias("name"),
    )


def load_video_cast(spark: SparkSession, tables_dir: str, site: SiteConfig = MEDIA_SITE) -> DataFrame:
    """Relational load: one row per cast entry of each video, with slug and display name."""
    return cast_rows(key_details(crawled_pages(spark, tables_dir), site), site)


def list_rows(det: DataFrame, column: str, name: str) -> DataFrame:
    return det.select("video_key", F.posexplode(column).alias("pos", "v")).select(
        "video_key", F.col("pos").cast("int").alias("pos"), N.trim_ws("v").alias(name)
    )


def load_video_tags(spark: SparkSession, tables_dir: str, site: SiteConfig = MEDIA_SITE) -> DataFrame:
    """Relational load: one row per tag entry of each video, trimmed, repeats kept."""
    return list_rows(key_details(crawled_pages(spark, tables_dir), site), "tags", "tag")


def load_video_categories(spark: SparkSession, tables_dir: str, site: SiteConfig = MEDIA_SITE) -> DataFrame:
    """Relational load: one row per category entry of each video, trimmed, repeats kept."""
    return list_rows(key_details(crawled_pages(spark, tables_dir), site), "categories", "category")


def write_video_tables(spark: SparkSession, tables_dir: str, out_dir: str, site: SiteConfig = MEDIA_SITE) -> None:
    """Write the video, cast, tag and category tables from one parse of the detail pages."""
    det = materialize(key_details(crawled_pages(spark, tables_dir), site))
    base = out_dir.rstrip("/")
    video_rows(det).write.mode("errorifexists").parquet(f"{base}/videos")
    cast_rows(det, site).write.mode("errorifexists").parquet(f"{base}/video_cast")
    list_rows(det, "tags", "tag").write.mode("errorifexists").parquet(f"{base}/video_tags")
    list_rows(det, "categories", "category").write.mode("errorifexists").parquet(f"{base}/video_categories")


def detail_coverage(spark: SparkSession, tables_dir: str, site: SiteConfig = MEDIA_SITE) -> DataFrame:
    """Per video URL seen on a card or a profile link: occurrences and whether its page exists."""
    crawled = crawled_pages(spark, tables_dir)
    cards = V.video_cards(listing_pages(crawled, site), site).select(F.col("url").alias("video_url"))
    pv = S.current_pages(crawled, S.kind_is("profile_videos", site=site))
    links = video_links(pv, site).select("video_url")
    counts = (
        cards.where(F.col("video_url").isNotNull()).select("video_url", F.lit(1).alias("c"), F.lit(0).alias("l"))
        .unionByName(links.select("video_url", F.lit(0).alias("c"), F.lit(1).alias("l")))
        .groupBy("video_url")
        .agg(F.sum("c").cast("bigint").alias("cards"), F.sum("l").cast("bigint").alias("links"))
    )
    have = S.current_urls(crawled).select(F.col("url").alias("video_url"), F.lit(True).alias("has_detail"))
    return counts.join(have, "video_url", "left").select(
        "video_url", "cards", "links", F.coalesce("has_detail", F.lit(False)).alias("has_detail")
    )
