"""Video listing cards and video detail pages.

A detail page is parsed once into the candidates of every part (head links,
structured-data script, player block, containers); the 18-field record and
its error note are then pure column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crawlframe.functions import normalize as N
from crawlframe.functions import reduce as R
from crawlframe.functions import urls as U
from crawlframe.operators.dom import Match, css
from crawlframe.operators.elements import Field, Selection, part_name, select_elements
from crawlframe.site import MEDIA_SITE, SiteConfig

VIDEO_CARD_FIELDS = ("title", "url", "rating", "duration", "img_url")

# Schema of the structured-data script; counts may be JSON numbers or text.
JSON_LD = T.StructType(
    [
        T.StructField("author", T.StringType()),
        T.StructField("duration", T.StringType()),
        T.StructField("uploadDate", T.StringType()),
        T.StructField(
            "interactionStatistic",
            T.ArrayType(T.StructType([T.StructField("userInteractionCount", T.StringType())])),
        ),
    ]
)

DETAIL_PARTS = ("json_ld", "title", "canonical", "player", "production", "categories", "tags")


def video_card_selection(site: SiteConfig = MEDIA_SITE) -> Selection:
    """Items: ``li`` whose class contains ``video card`` inside the first ``div.section``."""
    return Selection(
        scope=(css("div", site.listing_class, first=True),),
        item=(Match("li", contains=(("class", site.video_card_phrase),)),),
        fields=(
            ("anchor_c", Field((Match("a", has=("href", "title")),), ("@href", "@title"))),
            ("thumb_c", Field((Match("img", has=("src", site.thumb_attr)),), ("@" + site.thumb_attr,))),
            ("duration_c", Field((css("var", site.duration_class, first=True),))),
            ("rating_c", Field((css("div", site.rating_class),))),
        ),
    )


def video_card_columns(site: SiteConfig = MEDIA_SITE) -> list[Column]:
    anchor = R.first_valid(F.col("anchor_c"), lambda a: U.is_video(a["href"], site))
    part = part_name("@" + site.thumb_attr)
    thumb = R.first_valid(F.col("thumb_c"), lambda x: U.is_video_photo(x[part], site))[part]
    ratings = F.transform(F.col("rating_c"), lambda x: N.percentage(x["text"]))
    return [
        anchor["title"].alias("title"),
        U.absolutize(anchor["href"], site).alias("url"),
        R.first_valid(ratings, lambda v: v.isNotNull()).alias("rating"),
        N.trim_ws(F.get(F.col("duration_c"), 0)["text"]).alias("duration"),
        thumb.alias("img_url"),
    ]


def video_cards(pages: DataFrame, site: SiteConfig = MEDIA_SITE, keep: tuple[str, ...] = ()) -> DataFrame:
    """Listing pages -> one row per card: url_page, listing_id, page_num, pos and five fields."""
    keep_cols = ("url", *[k for k in keep if k != "url"])
    items = select_elements(pages, video_card_selection(site), keep=keep_cols)
    return items.select(
        F.col("url").alias("url_page"),
        *[F.col(k) for k in keep_cols if k != "url"],
        U.without_page("url").alias("listing_id"),
        U.page_number("url").alias("page_num"),
        "pos",
        *video_card_columns(site),
    )


def detail_selection(site: SiteConfig = MEDIA_SITE) -> Selection:
    """One item per page: the candidates of every part of a detail record."""
    head = Match("head", first=True)
    player = css("div", site.player_class, first=True)
    production = css("div", site.production_class, first=True)
    categories = css("div", site.categories_class, first=True)
    tags = css("div", site.tags_class, first=True)
    item = css("a", site.item_class)
    return Selection(
        fields=(
            ("ld_c", Field((Match("script", equals=(("type", site.json_ld_type),), first=True),))),
            ("title_c", Field((head, Match("title", first=True)))),
            ("canonical_c", Field((head, Match("link", tokens=(("rel", "canonical"),), first=True)), ("@href",))),
            ("preload_c", Field((head, Match("link", tokens=(("rel", "preload"),), first=True)), ("@href",))),
            ("player_c", Field((player,), ("tag",))),
            ("count_c", Field((player, css("span", site.count_class, first=True)))),
            ("age_c", Field((player, css("span", site.age_class, first=True)))),
            ("likes_c", Field((player, css("span", site.likes_class, first=True)), ("text", "@" + site.likes_count_attr))),
            ("production_box_c", Field((production,), ("tag",))),
            ("production_c", Field((production, css("a", site.item_class, first=True)))),
            ("cast_c", Field((player, css("a", site.cast_class)), ("text", "@href"))),
            ("categories_box_c", Field((categories,), ("tag",))),
            ("categories_c", Field((categories, item))),
            ("tags_box_c", Field((tags,), ("tag",))),
            ("tags_c", Field((tags, item))),
        )
    )


def parse_details(pages: DataFrame, keep: tuple[str, ...] = ("url",), site: SiteConfig = MEDIA_SITE) -> DataFrame:
    """Detail pages -> one row per page with the raw candidates of every part."""
    return select_elements(pages, detail_selection(site), keep=keep).drop("pos")


def json_ld_columns() -> list[Column]:
    ld_text = F.get(F.col("ld_c"), 0)["text"]
    ld = F.from_json(ld_text, JSON_LD, {"allowSingleQuotes": "true", "mode": "PERMISSIVE"})
    count = F.get(ld["interactionStatistic"], 0)["userInteractionCount"]
    return [
        ld_text.alias("ld_text"),
        ld["author"].alias("author"),
        ld["duration"].alias("ld_duration"),
        ld["uploadDate"].alias("ld_upload"),
        count.alias("ld_views"),
    ]


def detail_columns(site: SiteConfig = MEDIA_SITE) -> list[Column]:
    """The typed detail record from the columns of :func:`parse_details` + :func:`json_ld_columns`."""
    likes = F.get(F.col("likes_c"), 0)
    present = {
        "json_ld": F.size("ld_c") > 0,
        "title": F.size("title_c") > 0,
        "canonical": F.size("canonical_c") > 0,
        "player": F.size("player_c") > 0,
        "production": F.size("production_box_c") > 0,
        "categories": F.size("categories_box_c") > 0,
        "tags": F.size("tags_box_c") > 0,
    }
    missing = F.filter(
        F.array(*[F.when(~present[p], F.lit(p)) for p in sorted(DETAIL_PARTS)]), lambda x: x.isNotNull()
    )
    return [
        F.get(F.col("title_c"), 0)["text"].alias("title"),
        F.get(F.col("count_c"), 0)["text"].alias("views"),
        N.grouped_count(F.col("ld_views")).alias("accurate_views"),
        F.lit(None).cast("bigint").alias("rating"),
        N.duration_text(F.col("ld_duration")).alias("duration"),
        N.duration_seconds(F.col("ld_duration")).alias("duration_s"),
        F.get(F.col("age_c"), 0)["text"].alias("loaded"),
        N.calendar_date(F.col("ld_upload")).alias("upload_date"),
        likes["text"].alias("likes"),
        N.to_long(likes[part_name("@" + site.likes_count_attr)]).alias("accurate_likes"),
        F.lit(None).cast("string").alias("favorite"),
        F.col("author"),
        F.transform("cast_c", lambda c: N.trim_ws(c["text"])).alias("cast_names"),
        F.when(present["categories"], R.ordered_values(F.col("categories_c"))).alias("categories"),
        F.when(present["tags"], R.ordered_values(F.col("tags_c"))).alias("tags"),
        F.get(F.col("production_c"), 0)["text"].alias("production"),
        F.get(F.col("canonical_c"), 0)["href"].alias("url"),
        F.get(F.col("preload_c"), 0)["href"].alias("img_url"),
        F.lit(None).cast("string").alias("embed_url"),
        F.when(F.size(missing) > 0, F.concat(F.lit("missing: "), F.array_join(missing, ", "))).alias("error"),
        missing.alias("missing"),
    ]


DETAIL_FIELDS = (
    "title", "views", "accurate_views", "rating", "duration", "duration_s", "loaded", "upload_date",
    "likes", "accurate_likes", "favorite", "author", "cast_names", "categories", "tags", "production",
    "url", "img_url", "embed_url", "error",
)


def video_details(pages: DataFrame, site: SiteConfig = MEDIA_SITE, keep: tuple[str, ...] = ("url",)) -> DataFrame:
    """Detail pages -> one typed record per page, keyed by ``page_url``.

    Besides the 18 record fields it carries ``duration_s``, ``error``,
    ``missing`` (the absent parts), ``cast_c`` (cast anchors with hrefs) and
    the ``keep`` columns.
    """
    raw = parse_details(pages, keep=keep, site=site)
    with_ld = raw.select("*", *json_ld_columns())
    extra = [k for k in keep if k != "url"]
    return with_ld.select(
        F.col("url").alias("page_url"), *extra, *detail_columns(site), "cast_c", "ld_text", "ld_duration", "ld_upload", "ld_views"
    )
