"""Profile directory and profile video pages.

Directory pages list profile cards; each profile's video pages list watch
links and end with a "not found" page.  Card fields are read as candidates
by element selection and then validated, picked and typed in Spark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlframe.functions import normalize as N
from crawlframe.functions import reduce as R
from crawlframe.functions import urls as U
from crawlframe.operators.dom import Match, css
from crawlframe.operators.elements import Field, Selection, part_name, select_elements
from crawlframe.site import MEDIA_SITE, SiteConfig

PROFILE_FIELDS = ("name", "rank", "type", "videos", "views", "verified", "trophy", "url", "photo")


def profile_card_selection(site: SiteConfig = MEDIA_SITE) -> Selection:
    """Items: every ``li`` of the first directory container (``div.section#directory``)."""
    badges = css("span", site.badges_class)
    return Selection(
        scope=(css("div", site.directory_class, id=site.directory_id, first=True),),
        item=(css("li"),),
        fields=(
            ("rank_c", Field((css("span", site.rank_class),))),
            ("href_c", Field((Match("a", has=("href",)),), ("@href",))),
            ("thumb_c", Field((Match("img", has=("src", site.thumb_attr)),), ("@" + site.thumb_attr,))),
            ("videos_c", Field((css("span", site.video_count_class),))),
            ("views_c", Field((css("span", site.view_count_class),))),
            ("verified_c", Field((badges, css("i", site.verified_class)), ("tag",))),
            ("trophy_c", Field((badges, css("i", site.trophy_class)), ("tag",))),
        ),
    )


def first_non_null(values: Column) -> Column:
    return R.first_valid(values, lambda v: v.isNotNull())


def profile_card_columns(site: SiteConfig = MEDIA_SITE) -> list[Column]:
    """Typed card fields from the candidate columns of :func:`profile_card_selection`."""
    href = R.first_valid(F.col("href_c"), lambda x: U.is_profile(x["href"], site))["href"]
    kind, slug = U.profile_identity(href, site)
    ranks = F.transform(F.col("rank_c"), lambda x: N.to_long(N.trim_ws(x["text"])))
    part = part_name("@" + site.thumb_attr)
    thumb = R.first_valid(F.col("thumb_c"), lambda x: U.is_profile_photo(x[part], site))[part]
    videos = F.transform(F.col("videos_c"), lambda x: N.to_long(N.first_token(x["text"])))
    views = F.transform(F.col("views_c"), lambda x: N.abbreviated_count(N.first_token(x["text"]), site))
    return [
        slug.alias("name"),
        R.last_valid(ranks, lambda v: v.isNotNull()).alias("rank"),
        kind.alias("type"),
        first_non_null(videos).alias("videos"),
        first_non_null(views).alias("views"),
        R.any_present(F.col("verified_c")).alias("verified"),
        R.any_present(F.col("trophy_c")).alias("trophy"),
        U.absolutize(href, site).alias("url"),
        thumb.alias("photo"),
    ]


def profile_cards(pages: DataFrame, site: SiteConfig = MEDIA_SITE, keep: tuple[str, ...] = ()) -> DataFrame:
    """Directory pages -> one row per card: page_url, listing_id, page_num, pos and nine typed fields.

    ``pages`` must hold ``url`` and ``html``; ``keep`` names further columns
    to carry through (for example ``page_id`` or ``fetched_at``).
    """
    keep_cols = ("url", *[k for k in keep if k != "url"])
    items = select_elements(pages, profile_card_selection(site), keep=keep_cols)
    return items.select(
        F.col("url").alias("page_url"),
        *[F.col(k) for k in keep_cols if k != "url"],
        U.without_page("url").alias("listing_id"),
        U.page_number("url").alias("page_num"),
        "pos",
        *profile_card_columns(site),
    )


def complete(cards: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    """Keep cards whose every field is present; empty text, zero and false count."""
    return cards.na.drop(how="any", subset=list(fields))


def profile_video_link_selection(site: SiteConfig = MEDIA_SITE) -> Selection:
    """Items: every ``a`` whose href starts with the watch prefix, in document order."""
    return Selection(
        item=(Match("a", starts=(("href", site.watch_link_prefix),)),),
        fields=(("href_c", Field((), ("@href",))),),
    )


def video_links(pages: DataFrame, site: SiteConfig = MEDIA_SITE, keep: tuple[str, ...] = ("url",)) -> DataFrame:
    """Watch links of profile video pages: ``pos`` and ``video_url``, repeats kept.

    Hrefs are matched as written (absolute ones do not start with the
    prefix) and the base URL is put in front of each.
    """
    items = select_elements(pages, profile_video_link_selection(site), keep=keep)
    return items.select(
        *keep,
        "pos",
        F.concat(F.lit(site.base_url), F.get(F.col("href_c"), 0)["href"]).alias("video_url"),
    )


def title_selection() -> Selection:
    return Selection(fields=(("title_c", Field((Match("head", first=True), Match("title", first=True)))),))


def page_status(pages: DataFrame, site: SiteConfig = MEDIA_SITE) -> DataFrame:
    """Profile video pages labelled ``ok``, ``end`` or ``unknown_profile`` from the title."""
    items = select_elements(pages, title_selection(), keep=("url",))
    title = F.get(F.col("title_c"), 0)["text"]
    return items.select(
        "url",
        U.without_page("url").alias("listing_id"),
        U.page_number("url").alias("page_num"),
        status_of(title, site).alias("status"),
    )


def status_of(title: Column, site: SiteConfig = MEDIA_SITE) -> Column:
    return (
        F.when(title.isNull(), F.lit("ok"))
        .when(title.contains(site.end_title), F.lit("end"))
        .when(title.startswith(site.directory_title_prefix), F.lit("unknown_profile"))
        .otherwise(F.lit("ok"))
    )
