"""URL expressions: page kinds, listing keys, link tests and link repair.

All functions return native Spark ``Column`` expressions, so they stay inside
whole-stage code generation and push down wherever Catalyst can.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from crawlframe.site import MEDIA_SITE, SiteConfig

PAGE_KINDS = (
    "profiles",
    "videos",
    "albums",
    "profile_videos",
    "video_detail",
    "album",
    "preview",
    "other",
)
# Kinds whose pages form numbered listings.
LISTING_KINDS = ("profiles", "videos", "albums", "profile_videos")


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def url_path(url: Column | str) -> Column:
    """Path of an absolute URL: scheme, host, query and fragment removed."""
    return F.regexp_extract(_c(url), r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?(?://[^/?#]*)?([^?#]*)", 1)


def query_param(url: Column | str, name: str) -> Column:
    """Raw value of the first ``name`` query parameter, NULL when absent."""
    pattern = r"\?(?:[^#]*?&)?" + re.escape(name) + r"=([^&#]*)"
    return F.when(_c(url).rlike(pattern), F.regexp_extract(_c(url), pattern, 1))


def has_query_param(url: Column | str, name: str) -> Column:
    return _c(url).rlike(r"\?(?:[^#]*&)?" + re.escape(name) + r"(?:=|&|#|$)")


def page_number(url: Column | str) -> Column:
    """The ``page`` parameter as an int, NULL when absent or not an integer."""
    raw = query_param(url, "page")
    return F.when(raw.rlike(r"^[+-]?[0-9]+$"), raw.try_cast("int"))


def without_page(url: Column | str) -> Column:
    """The URL with its ``page`` parameter removed, and a then-trailing ``?``/``&`` dropped."""
    cut = F.regexp_replace(_c(url), r"(?<=[?&])page=[^&#]*(&|(?=#)|$)", "")
    return F.regexp_replace(cut, r"[?&](?=#|$)", "")


def page_kind(url: Column | str, site: SiteConfig = MEDIA_SITE) -> Column:
    """Kind of page a URL addresses, decided from its path only."""
    path = url_path(url)
    types = "|".join(re.escape(t) for t in site.profile_types)
    return (
        F.when(path == site.directory_path, F.lit("profiles"))
        .when(path.isin(site.video_listing_path, site.video_search_path), F.lit("videos"))
        .when(path.startswith(site.album_listing_prefix), F.lit("albums"))
        .when(
            path.rlike("^/(?:" + types + ")/[^/]+" + re.escape(site.profile_videos_suffix) + "$"),
            F.lit("profile_videos"),
        )
        .when((path == site.watch_path) & has_query_param(url, "key"), F.lit("video_detail"))
        .when(path.rlike("^" + re.escape(site.album_marker) + "[^/]+$"), F.lit("album"))
        .when(path.rlike("^" + re.escape(site.photo_marker) + "[^/]+$"), F.lit("preview"))
        .otherwise(F.lit("other"))
    )


def listing_id(url: Column | str, kind: Column) -> Column:
    return F.when(kind.isin(*LISTING_KINDS), without_page(url))


def directory_page_number(url: Column | str, site: SiteConfig = MEDIA_SITE) -> Column:
    """Page number of an exact directory URL ``<base>/people?page=N``, else NULL."""
    pattern = "^" + re.escape(site.directory_url) + r"\?page=([0-9]+)$"
    return F.when(_c(url).rlike(pattern), F.regexp_extract(_c(url), pattern, 1).try_cast("int"))


def video_key(url: Column | str) -> Column:
    """The ``key`` query parameter of a watch URL."""
    return query_param(url, "key")


def is_absolute(href: Column | str) -> Column:
    return F.lower(_c(href)).rlike(r"^https?://")


def absolutize(href: Column | str, site: SiteConfig = MEDIA_SITE) -> Column:
    """``href`` unchanged when absolute, else the base URL followed by it."""
    h = _c(href)
    return F.when(h.isNull(), F.lit(None)).when(is_absolute(h), h).otherwise(F.concat(F.lit(site.base_url), h))


def path_segments(href: Column | str) -> Column:
    """Non-empty ``/``-separated segments of the href's path."""
    return F.filter(F.split(url_path(href), "/"), lambda s: s != "")


def profile_identity(href: Column | str, site: SiteConfig = MEDIA_SITE) -> tuple[Column, Column]:
    """(type, slug) of a profile link: the first type segment and the one after it."""
    segs = path_segments(href)
    types = F.array(*[F.lit(t) for t in site.profile_types])
    idx = F.array_position(F.transform(segs, lambda s: F.array_contains(types, s)), F.lit(True))
    kind = F.when(idx > 0, F.get(segs, (idx - 1).cast("int")))
    slug = F.when(idx > 0, F.get(segs, idx.cast("int")))
    return kind, slug


# The site's seven URL tests, case-sensitive and not mutually exclusive.
def is_album(link: Column | str, site: SiteConfig = MEDIA_SITE) -> Column:
    return _c(link).contains(site.album_marker)


def is_photo_preview(link: Column | str, site: SiteConfig = MEDIA_SITE) -> Column:
    return _c(link).contains(site.photo_marker)


def is_photo(link: Column | str, site: SiteConfig = MEDIA_SITE) -> Column:
    return _c(link).contains(site.album_cdn_marker) & _c(link).endswith(site.image_suffix)


def is_profile(link: Column | str, site: SiteConfig = MEDIA_SITE) -> Column:
    return F.greatest(*[_c(link).contains(f"/{t}/") for t in site.profile_types])


def is_profile_photo(link: Column | str, site: SiteConfig = MEDIA_SITE) -> Column:
    return _c(link).contains(site.cdn_marker) & _c(link).endswith(site.image_suffix)


def is_video(link: Column | str, site: SiteConfig = MEDIA_SITE) -> Column:
    return _c(link).contains(site.watch_key_marker)


def is_video_photo(link: Column | str, site: SiteConfig = MEDIA_SITE) -> Column:
    return _c(link).contains(site.video_cdn_marker) & _c(link).endswith(site.image_suffix)


LINK_TESTS = {
    "is_album": is_album,
    "is_photo_preview": is_photo_preview,
    "is_photo": is_photo,
    "is_profile": is_profile,
    "is_profile_photo": is_profile_photo,
    "is_video": is_video,
    "is_video_photo": is_video_photo,
}
