"""Profile jobs over a folder of input tables.

Each job takes ``(spark, tables_dir, ...)``, reads the tables it needs with
their declared schemas and returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.functions import normalize as N
from crawlframe.functions import urls as U
from crawlframe.jobs.listings import first_items
from crawlframe.operators import paging as P
from crawlframe.operators import profiles as PR
from crawlframe.operators.dom import Match, css
from crawlframe.operators.elements import Field, Selection, select_elements
from crawlframe.plans import requests as RQ
from crawlframe.session import materialize
from crawlframe.site import MEDIA_SITE, SiteConfig
from crawlframe.sources import pages as S
from crawlframe.sources.sinks import write_records
from crawlframe.sources.tables import crawled_pages, profile_refs


def directory_pages(crawled: DataFrame, site: SiteConfig = MEDIA_SITE) -> DataFrame:
    """Current snapshots of the exact directory URLs ``<base>/people?page=N``."""
    return S.current_pages(crawled, S.is_directory_url(site))


def directory_cards(crawled: DataFrame, site: SiteConfig = MEDIA_SITE) -> DataFrame:
    return PR.profile_cards(directory_pages(crawled, site), site)


def extract_profile_cards(spark: SparkSession, tables_dir: str, site: SiteConfig = MEDIA_SITE) -> DataFrame:
    """Every card of every current directory page, with nine typed fields."""
    cards = directory_cards(crawled_pages(spark, tables_dir), site)
    return cards.select("listing_id", "page_num", "pos", *PR.PROFILE_FIELDS)


def first_profiles(crawled: DataFrame, quantity: int, start: int, site: SiteConfig = MEDIA_SITE) -> DataFrame:
    """The first ``quantity`` complete cards of the directory from page ``start`` on, numbered ``seq``."""
    cards = first_items(
        crawled,
        "profiles",
        lambda url: U.directory_page_number(url, site),
        lambda pages: PR.complete(PR.profile_cards(pages, site), PR.PROFILE_FIELDS),
        start,
        quantity,
        site,
    )
    return P.first_n(cards, ["listing_id"], ["page_num", "pos"], quantity)


def list_profiles(
    spark: SparkSession, tables_dir: str, quantity: int = 60, page: int = 1, site: SiteConfig = MEDIA_SITE
) -> DataFrame:
    """First ``quantity`` complete cards of the directory from page ``page`` on."""
    quantity, page = max(quantity, 1), max(page, 1)
    top = first_profiles(crawled_pages(spark, tables_dir), quantity, page, site)
    return top.select("seq", "page_num", "pos", *PR.PROFILE_FIELDS)


def top_profiles_video_links(
    spark: SparkSession, tables_dir: str, n_profiles: int = 11, site: SiteConfig = MEDIA_SITE
) -> DataFrame:
    """The first ``n_profiles`` complete profiles with every watch link of their video pages."""
    crawled = crawled_pages(spark, tables_dir)
    top = materialize(first_profiles(crawled, n_profiles, 1, site)).select(
        "name", "type", "rank", "page_num", "pos",
        F.concat(F.lit(site.base_url + "/"), "type", F.lit("/"), "name", F.lit(site.profile_videos_suffix)).alias(
            "videos_listing"
        ),
    )
    links = listing_links(crawled, top.select(F.col("videos_listing").alias("listing_id")), site)
    return top.join(links, top["videos_listing"] == links["listing_id"]).select(
        "name", "type", "rank", "page_num", "pos", "link_page", "link_pos", "video_url"
    )


def profile_video_pages(crawled: DataFrame, wanted: DataFrame | None = None, site: SiteConfig = MEDIA_SITE) -> DataFrame:
    """Current profile video pages with ``listing_id`` and ``page_num``.

    With ``wanted`` (a column ``listing_id``), pages of other listings are
    dropped by a semi-join before any HTML is parsed.
    """
    pages = S.current_pages(crawled, S.kind_is("profile_videos", site=site))
    pages = pages.withColumn("listing_id", U.without_page("url")).withColumn("page_num", U.page_number("url"))
    if wanted is not None:
        # Only the exact planned form <listing>?page=M answers a look-up.
        exact = F.col("url") == F.concat("listing_id", F.lit("?page="), F.col("page_num").cast("string"))
        pages = pages.where(exact).join(wanted.select("listing_id").distinct(), "listing_id", "left_semi")
    return pages.where(F.col("page_num").isNotNull())


def parsed_profile_video_pages(pages: DataFrame, site: SiteConfig = MEDIA_SITE) -> DataFrame:
    """One parse per page: ``url, listing_id, page_num, status`` and its watch hrefs.

    The result is checkpointed because it feeds both the end-marker run and
    the link output.
    """
    sel = Selection(
        fields=(
            ("title_c", Field((Match("head", first=True), Match("title", first=True)))),
            ("href_c", Field((Match("a", starts=(("href", site.watch_link_prefix),)),), ("@href",))),
        )
    )
    items = select_elements(pages.select("url", "html", "listing_id", "page_num"), sel, keep=("url", "listing_id", "page_num"))
    return materialize(
        items.select(
            "url",
            "listing_id",
            "page_num",
            PR.status_of(F.get(F.col("title_c"), 0)["text"], site).alias("status"),
            F.transform("href_c", lambda h: F.concat(F.lit(site.base_url), h["href"])).alias("links"),
        )
    )


def status_run(parsed: DataFrame) -> DataFrame:
    """Per listing: the pages kept before the end marker, and the page that stopped it.

    Returns the parsed rows with ``kept``; ``kept`` is false for the one page
    that ended the run (when it exists and is not ``ok``).
    """
    run = P.gapless_run(parsed, ["listing_id"], 1, F.col("status") == "ok").withColumn("kept", F.lit(True))
    stops = parsed.where(F.col("status") != "ok")
    ends = run.groupBy("listing_id").agg(F.max("page_num").alias("_last"))
    first_page_stop = stops.where(F.col("page_num") == 1).withColumn("kept", F.lit(False))
    later_stop = (
        stops.join(ends, "listing_id")
        .where(F.col("page_num") == F.col("_last") + 1)
        .drop("_last")
        .withColumn("kept", F.lit(False))
    )
    return run.unionByName(first_page_stop).unionByName(later_stop)


def kept_links(run: DataFrame) -> DataFrame:
    """``listing_id, link_page, link_pos, video_url`` of the kept pages."""
    return run.where("kept").select(
        "listing_id", F.col("page_num").alias("link_page"), F.posexplode("links").alias("link_pos", "video_url")
    )


def listing_links(crawled: DataFrame, wanted: DataFrame, site: SiteConfig = MEDIA_SITE) -> DataFrame:
    """Watch links of the kept pages of each wanted profile video listing."""
    parsed = parsed_profile_video_pages(profile_video_pages(crawled, wanted, site), site)
    return kept_links(status_run(parsed))


def page_status(spark: SparkSession, tables_dir: str, site: SiteConfig = MEDIA_SITE) -> DataFrame:
    """Each current profile video page labelled ok, end or unknown_profile from its title."""
    pages = S.current_pages(crawled_pages(spark, tables_dir), S.kind_is("profile_videos", site=site))
    return PR.page_status(pages, site)


def until_end_marker(spark: SparkSession, tables_dir: str, site: SiteConfig = MEDIA_SITE) -> DataFrame:
    """Per profile listing, the gapless ok pages from page 1 before the first stop."""
    parsed = parsed_profile_video_pages(profile_video_pages(crawled_pages(spark, tables_dir), None, site), site)
    run = P.gapless_run(parsed, ["listing_id"], 1, F.col("status") == "ok")
    return run.select("listing_id", "page_num", "url")


def profile_videos(spark: SparkSession, tables_dir: str, site: SiteConfig = MEDIA_SITE) -> DataFrame:
    """Every profile look-up answered with the watch links of its video pages.

    Invalid look-ups give one error row; a listing that turns out to be an
    unknown profile ends with an ``unknown profile`` row at that page.
    """
    crawled = crawled_pages(spark, tables_dir)
    refs = RQ.profile_video_requests_of(profile_refs(spark, tables_dir), site).withColumnRenamed("url", "listing_id")
    valid = refs.where(F.col("error").isNull())
    run = status_run(parsed_profile_video_pages(profile_video_pages(crawled, valid, site), site))
    link_rows = valid.join(kept_links(run), "listing_id").select(
        "ref_id", "name", "type", "link_page", "link_pos",
        "video_url", F.lit(None).cast("string").alias("error"),
    )
    unknown = run.where(~F.col("kept") & (F.col("status") == "unknown_profile"))
    unknown_rows = valid.join(unknown, "listing_id").select(
        "ref_id", "name", "type", F.col("page_num").alias("link_page"), F.lit(None).cast("int").alias("link_pos"),
        F.lit(None).cast("string").alias("video_url"), F.lit("unknown profile").alias("error"),
    )
    input_errors = refs.where(F.col("error").isNotNull()).select(
        "ref_id", "name", "type", F.lit(1).alias("link_page"), F.lit(None).cast("int").alias("link_pos"),
        F.lit(None).cast("string").alias("video_url"), "error",
    )
    return link_rows.unionByName(unknown_rows).unionByName(input_errors)


def normalize_abbreviated_counts(spark: SparkSession, tables_dir: str, site: SiteConfig = MEDIA_SITE) -> DataFrame:
    """Every view-count element of the directory pages with its exact value."""
    sel = Selection(item=(css("span", site.view_count_class),), fields=(("t", Field((), ("text",))),))
    items = select_elements(directory_pages(crawled_pages(spark, tables_dir), site), sel, keep=("url",))
    raw = F.get(F.col("t"), 0)["text"]
    return items.select(
        F.col("url").alias("page_url"), "pos", raw.alias("raw"), N.abbreviated_count(N.first_token(raw), site).alias("value")
    )


def normalize_integers(spark: SparkSession, tables_dir: str, site: SiteConfig = MEDIA_SITE) -> DataFrame:
    """Every rank and video-count element of the directory pages read as an integer."""
    sel = Selection(
        fields=(
            ("rank_c", Field((css("span", site.rank_class),))),
            ("videos_c", Field((css("span", site.video_count_class),))),
        ),
    )
    items = select_elements(directory_pages(crawled_pages(spark, tables_dir), site), sel, keep=("url",))

    def entries(field: str, digits: Callable[[Column], Column]) -> Column:
        return F.transform(
            f"{field}_c",
            lambda c, i: F.struct(
                F.lit(field).alias("field"), i.alias("pos"), c["text"].alias("raw"), N.to_long(digits(c["text"])).alias("value")
            ),
        )

    return items.select(
        F.col("url").alias("page_url"), F.inline(F.concat(entries("rank", N.trim_ws), entries("videos", N.first_token)))
    )


def derive_profile_identity(spark: SparkSession, tables_dir: str, site: SiteConfig = MEDIA_SITE) -> DataFrame:
    """Slug and type of every profile link on the current pages."""
    sel = Selection(
        item=(tuple(Match("a", contains=(("href", f"/{t}/"),)) for t in site.profile_types),),
        fields=(("h", Field((), ("@href",))),),
    )
    items = select_elements(S.current_pages(crawled_pages(spark, tables_dir)), sel, keep=("url",))
    href = F.get(F.col("h"), 0)["href"]
    kind, slug = U.profile_identity(href, site)
    return items.select(F.col("url").alias("page_url"), "pos", href.alias("href"), kind.alias("type"), slug.alias("slug"))


def extract_video_links(spark: SparkSession, tables_dir: str, site: SiteConfig = MEDIA_SITE) -> DataFrame:
    """Every watch link of every current profile video page, in document order with repeats."""
    pages = S.current_pages(crawled_pages(spark, tables_dir), S.kind_is("profile_videos", site=site))
    return PR.video_links(pages, site).select(F.col("url").alias("page_url"), "pos", "video_url")


def write_top_profiles_video_links(spark: SparkSession, tables_dir: str, path: str, fmt: str = "parquet") -> None:
    """Write the top profiles with their video links as a table at ``path``."""
    write_records(top_profiles_video_links(spark, tables_dir), path, fmt)
