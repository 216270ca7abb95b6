"""Album listings, album pages and photo previews.

Photos are reached in three hops: listing page -> album page -> preview page
-> image URL.  Each hop is an equi-join of extracted links against the
current page snapshot; only pages that some link reaches are parsed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlframe.functions import urls as U
from crawlframe.operators.dom import Match, css
from crawlframe.operators.elements import Field, Selection, select_elements
from crawlframe.session import materialize
from crawlframe.site import MEDIA_SITE, SiteConfig
from crawlframe.sources import pages as S


def album_links(pages: DataFrame, site: SiteConfig = MEDIA_SITE, keep: tuple[str, ...] = ("url",)) -> DataFrame:
    """First album link of each ``div.album`` block; blocks without one take no position."""
    sel = Selection(
        item=(css("div", site.album_block_class),),
        fields=(("a_c", Field((Match("a", has=("href",), contains=(("href", site.album_marker),)),), ("@href",))),),
        require=("a_c",),
    )
    items = select_elements(pages, sel, keep=keep)
    return items.select(*keep, "pos", U.absolutize(F.get(F.col("a_c"), 0)["href"], site).alias("album_url"))


def preview_links(pages: DataFrame, site: SiteConfig = MEDIA_SITE, keep: tuple[str, ...] = ("url",)) -> DataFrame:
    """Every photo preview link of an album page, in document order, repeats kept."""
    sel = Selection(
        item=(Match("a", has=("href",), contains=(("href", site.photo_marker),)),),
        fields=(("h", Field((), ("@href",))),),
    )
    items = select_elements(pages, sel, keep=keep)
    return items.select(*keep, "pos", U.absolutize(F.get(F.col("h"), 0)["href"], site).alias("preview_url"))


def photo_urls(pages: DataFrame, site: SiteConfig = MEDIA_SITE, keep: tuple[str, ...] = ("url",)) -> DataFrame:
    """The full image URL of each preview page: first ``img`` src that passes the photo test."""
    sel = Selection(
        fields=(("img_c", Field((Match("img", has=("src",), contains=(("src", site.album_cdn_marker),)),), ("@src",))),),
    )
    items = select_elements(pages, sel, keep=keep)
    photo = F.get(F.filter("img_c", lambda x: U.is_photo(x["src"], site)), 0)["src"]
    return items.select(*keep, photo.alias("photo_url")).where(F.col("photo_url").isNotNull())


def photos_from_albums(albums: DataFrame, crawled: DataFrame, site: SiteConfig = MEDIA_SITE) -> DataFrame:
    """Follow album links to previews and images.

    ``albums`` holds ``album_url`` plus any ordering columns.  Returns those
    columns with ``preview_pos, preview_url, photo_url``; previews without a
    current page or a valid image give no row.  Each distinct album and
    preview page is parsed once, however many links reach it; the album and
    preview link tables are checkpointed because each feeds both the
    semi-join that picks pages to parse and the final join.
    """
    albums = materialize(albums)
    wanted_albums = albums.select(F.col("album_url").alias("url")).distinct()
    album_pages = S.current_pages(crawled, S.kind_is("album", site=site)).join(wanted_albums, "url", "left_semi")
    previews = materialize(
        preview_links(album_pages, site).select(
            F.col("url").alias("album_url"), F.col("pos").alias("preview_pos"), "preview_url"
        )
    )
    wanted_previews = previews.select(F.col("preview_url").alias("url")).distinct()
    preview_pages = S.current_pages(crawled, S.kind_is("preview", site=site)).join(wanted_previews, "url", "left_semi")
    images = photo_urls(preview_pages, site).select(F.col("url").alias("preview_url"), "photo_url")
    return albums.join(previews, "album_url").join(images, "preview_url")


def album_photos(listing_pages: DataFrame, crawled: DataFrame, site: SiteConfig = MEDIA_SITE) -> DataFrame:
    """Album listing pages -> albums -> previews -> image URLs, in listing order.

    ``listing_pages`` holds ``url`` and ``html`` of the listing pages to start
    from.  Returns ``url`` (the listing page), ``album_pos``, ``album_url``,
    ``preview_pos``, ``preview_url`` and ``photo_url``.
    """
    albums = album_links(listing_pages, site).select("url", F.col("pos").alias("album_pos"), "album_url")
    return photos_from_albums(albums, crawled, site)
