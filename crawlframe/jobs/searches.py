"""Request answering, ranking and search over the extracted catalogue.

Requests are answered from the stored pages: the gapless page runs that
requests start in are found per listing, their pages are parsed once however
many requests share them, and every request takes its range of the results
numbered through the run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crawlframe.functions import urls as U
from crawlframe.jobs.profiles import directory_cards
from crawlframe.functions import normalize as N
from crawlframe.jobs.videos import enrich_videos, key_details
from crawlframe.operators import paging as P
from crawlframe.operators import photos as PH
from crawlframe.operators import profiles as PR
from crawlframe.operators import videos as V
from crawlframe.plans import requests as RQ
from crawlframe.session import materialize
from crawlframe.site import MEDIA_SITE, SiteConfig
from crawlframe.sources import pages as S
from crawlframe.sources.tables import crawled_pages, search_requests


def requests_of_kind(spark: SparkSession, tables_dir: str, kind: str, site: SiteConfig = MEDIA_SITE) -> DataFrame:
    reqs = RQ.planned(search_requests(spark, tables_dir), site).where(F.col("kind") == kind)
    return reqs.select(
        "request_id",
        "p",
        F.greatest(F.coalesce(F.col("quantity"), F.lit(1)), F.lit(1)).alias("q"),
        "url_prefix",
    )


def requested_pages(reqs: DataFrame, pages: DataFrame) -> DataFrame:
    """The pages that requests reach, each once: from a start page to the first missing page.

    ``pages`` holds the ``url`` of every current page; a page belongs to a
    request when its URL is the request's ``url_prefix`` and the page number.
    Returns ``url_prefix, run, page_num, url``, where ``run`` numbers the
    gapless runs of a listing.
    """
    keyed = pages.select(
        "url", F.regexp_replace("url", "[0-9]+$", "").alias("url_prefix"), U.page_number("url").alias("page_num")
    ).where(F.col("url") == RQ.page_url("page_num"))
    keyed = materialize(keyed.join(reqs.select("url_prefix").distinct(), "url_prefix", "left_semi"))
    follows = keyed.select("url_prefix", (F.col("page_num") + 1).alias("page_num"), F.lit(0).alias("opens"))
    marked = keyed.join(follows, ["url_prefix", "page_num"], "left").fillna(1, ["opens"])
    runs = P.total_before(marked, ["url_prefix"], "opens", "run").withColumn("run", F.col("run") + F.col("opens"))
    starts = reqs.select("url_prefix", F.col("p").alias("page_num")).distinct().join(runs, ["url_prefix", "page_num"])
    first = starts.groupBy("url_prefix", "run").agg(F.min("page_num").alias("first"))
    reached = runs.join(first, ["url_prefix", "run"]).where(F.col("page_num") >= F.col("first"))
    return materialize(reached.select("url_prefix", "run", "page_num", "url"))


def first_results(reqs: DataFrame, pages: DataFrame, items: DataFrame, order: list[str]) -> DataFrame:
    """Per request its first ``q`` items, numbered ``seq``, from its start page to the end of that page's run.

    ``pages`` comes from :func:`requested_pages`, ``items`` carry the ``url``
    of their page and follow each other there by ``order``.  Items are
    numbered through each listing, so a request asks for a range of numbers
    and meets only the items it returns.
    """
    counts = items.groupBy("url").agg(F.count("*").alias("n"))
    counted = pages.join(counts, "url", "left").fillna(0, ["n"])
    counted = materialize(P.total_before(counted, ["url_prefix"], "n", "before"))
    ends = counted.groupBy("url_prefix", "run").agg(F.max(F.col("before") + F.col("n")).alias("end"))
    starts = counted.join(ends, ["url_prefix", "run"]).select("url_prefix", F.col("page_num").alias("p"), "before", "end")
    last = F.least(F.col("before") + F.col("q"), F.col("end"))
    wanted = reqs.join(starts, ["url_prefix", "p"]).where(last > F.col("before"))
    wanted = wanted.select("request_id", "url_prefix", F.posexplode(F.sequence(F.col("before") + 1, last)).alias("k", "nth"))
    on_page = Window.partitionBy("url").orderBy(*order)
    numbered = items.join(counted.select("url", "url_prefix", "page_num", "before"), "url")
    numbered = numbered.withColumn("nth", F.col("before") + F.row_number().over(on_page)).drop("url", "before")
    return wanted.join(numbered, ["url_prefix", "nth"]).withColumn("seq", F.col("k") + 1)


def answer_requests(
    reqs: DataFrame,
    crawled: DataFrame,
    kind: str,
    parse: Callable[[DataFrame], DataFrame],
    order: list[str],
    site: SiteConfig = MEDIA_SITE,
) -> DataFrame:
    """:func:`first_results` over the stored pages of a kind; every page is parsed once."""
    wanted = S.kind_is(kind, site=site)
    pages = requested_pages(reqs, S.current_urls(crawled, wanted))
    html = S.current_pages(crawled, wanted).join(pages.select("url"), "url", "left_semi")
    return first_results(reqs, pages, materialize(parse(html)), order)


def run_video_searches(spark: SparkSession, tables_dir: str, site: SiteConfig = MEDIA_SITE) -> DataFrame:
    """Every video request answered with its first ``quantity`` complete cards."""

    def parse(pages: DataFrame) -> DataFrame:
        cards = PR.complete(V.video_cards(pages, site), V.VIDEO_CARD_FIELDS)
        return cards.withColumnsRenamed({"url": "card_url", "url_page": "url"}).drop("page_num", "listing_id")

    reqs = requests_of_kind(spark, tables_dir, "videos", site)
    top = answer_requests(reqs, crawled_pages(spark, tables_dir), "videos", parse, ["pos"], site)
    return top.withColumnRenamed("card_url", "url").select("request_id", "seq", "page_num", "pos", *V.VIDEO_CARD_FIELDS)


def run_video_searches_detailed(spark: SparkSession, tables_dir: str, site: SiteConfig = MEDIA_SITE) -> DataFrame:
    """Every video request answered with the detail records of its first ``quantity`` videos.

    A video without a stored detail page keeps its place, with error ``missing page``.
    """
    cards = run_video_searches(spark, tables_dir, site).select("request_id", "seq", "url")
    out = enrich_videos(cards, crawled_pages(spark, tables_dir), site)
    return out.select(
        "request_id", "seq", "card_url", "title", "accurate_views", "duration", "duration_s", "upload_date",
        "accurate_likes", "author", "cast_names", "categories", "tags", "production", "url", "img_url", "error",
    )


def run_profile_listings(spark: SparkSession, tables_dir: str, site: SiteConfig = MEDIA_SITE) -> DataFrame:
    """Every profile directory request answered with its first ``quantity`` complete cards."""

    def parse(pages: DataFrame) -> DataFrame:
        cards = PR.complete(PR.profile_cards(pages, site), PR.PROFILE_FIELDS)
        return cards.withColumnsRenamed({"url": "card_url", "page_url": "url"}).drop("page_num", "listing_id")

    reqs = requests_of_kind(spark, tables_dir, "profiles", site)
    top = answer_requests(reqs, crawled_pages(spark, tables_dir), "profiles", parse, ["pos"], site)
    return top.withColumnRenamed("card_url", "url").select("request_id", "seq", "page_num", "pos", *PR.PROFILE_FIELDS)


def run_album_searches(spark: SparkSession, tables_dir: str, site: SiteConfig = MEDIA_SITE) -> DataFrame:
    """Every album request answered with its first ``quantity`` photo URLs."""
    crawled = crawled_pages(spark, tables_dir)
    reqs = requests_of_kind(spark, tables_dir, "albums", site)
    top = answer_requests(
        reqs, crawled, "albums", lambda pages: PH.album_photos(pages, crawled, site), ["album_pos", "preview_pos"], site
    )
    return top.select("request_id", "seq", "album_url", "preview_pos", "preview_url", "photo_url")


def _numbered_top(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows by ``order``, numbered ``seq`` from 1.

    ``orderBy().limit()`` plans as a distributed top-k; the numbering window
    then sees at most ``k`` rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("seq", F.row_number().over(Window.orderBy(*order)))


def profile_sort_order(sort_by: str | None, site: SiteConfig = MEDIA_SITE) -> list[Column]:
    """Ordering for a free-text profile sort wish; ties fall back to listing order."""
    text = (sort_by or "").lower()
    key = next((k for k, _ in site.profile_sorts if k in text), None) if sort_by else None
    tail = [F.col("page_num").asc(), F.col("pos").asc()]
    if key == "view":
        return [F.col("views").desc_nulls_last(), *tail]
    if key == "videos":
        return [F.col("videos").desc_nulls_last(), *tail]
    if key == "alpha":
        return [F.col("name").asc(), *tail]
    if key == "random":
        return [F.md5(F.concat(F.lit("0:"), F.col("name"))).asc(), *tail]
    if key in ("trend", "subs"):
        raise ValueError(f"sort {key!r} needs a score the profile cards do not carry")
    return tail


def top_profiles(
    spark: SparkSession, tables_dir: str, sort_by: str | None = "Most Viewed", k: int = 50, site: SiteConfig = MEDIA_SITE
) -> DataFrame:
    """Complete profile cards ordered by a free-text sort wish, top ``k``."""
    order = profile_sort_order(sort_by, site)
    cards = PR.complete(directory_cards(crawled_pages(spark, tables_dir), site), PR.PROFILE_FIELDS)
    first = cards.groupBy("name").agg(
        F.min_by(F.struct("views", "videos", "page_num", "pos"), F.struct("page_num", "pos")).alias("c")
    )
    profiles = first.select("name", "c.views", "c.videos", "c.page_num", "c.pos")
    return _numbered_top(profiles, order, k).select("seq", "name", "views", "videos", "page_num", "pos")


def video_catalogue(crawled: DataFrame, site: SiteConfig = MEDIA_SITE) -> DataFrame:
    """Videos of the current detail pages with tags, categories and a card rating."""
    det = key_details(crawled, site)
    cards = PR.complete(V.video_cards(S.current_pages(crawled, S.kind_is("videos", site=site)), site), V.VIDEO_CARD_FIELDS)
    ratings = cards.groupBy("url").agg(F.min_by("rating", F.struct("url_page", "pos")).alias("rating"))
    videos = det.select(
        "video_key", N.trim_ws("title").alias("title"), "accurate_views", "duration_s",
        "upload_date", "production", "tags", "categories", "url",
    )
    return videos.join(ratings, "url", "left")


def search_order(sort_by: str | None, site: SiteConfig = MEDIA_SITE) -> list[Column]:
    text = (sort_by or "").lower()
    key = next((k for k, _ in site.video_sorts_with_keywords if k in text), None) if sort_by else None
    column = {"recent": "upload_date", "view": "accurate_views", "rate": "rating", "long": "duration_s"}.get(key)
    tail = [F.col("video_key").asc()]
    return ([F.col(column).desc_nulls_last()] if column else []) + tail


def search_videos(
    spark: SparkSession,
    tables_dir: str,
    keywords: tuple[str, ...] = ("red", "pro"),
    sort_by: str | None = "most viewed",
    k: int = 100,
    site: SiteConfig = MEDIA_SITE,
) -> DataFrame:
    """Videos matching every keyword (and the production facet), ordered by a sort wish, top ``k``."""
    facets = dict(site.facet_words)
    words = [w for w in keywords if w is not None]
    facet = next((facets[w] for w in reversed(words) if w in facets), None)
    terms = [w.lower() for w in words if w not in facets]
    videos = video_catalogue(crawled_pages(spark, tables_dir), site)
    cond = F.lit(True)
    if facet is not None:
        cond = cond & (F.col("production") == facet)
    for t in terms:
        in_title = F.coalesce(F.lower("title").contains(t), F.lit(False))
        in_list = F.exists(
            F.concat(F.coalesce("tags", F.array().cast("array<string>")), F.coalesce("categories", F.array().cast("array<string>"))),
            lambda x: F.lower(x).contains(t),
        )
        cond = cond & (in_title | in_list)
    hits = videos.where(cond)
    top = _numbered_top(hits, search_order(sort_by, site), k)
    return top.select("seq", "video_key", "title", "accurate_views", "rating", "duration_s", "upload_date")
