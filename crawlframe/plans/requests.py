"""Request planning: user searches and look-ups become site URLs.

A table of requests turns into a table of URLs, ready to be joined to the
stored pages or exported to an outside fetcher.  Sort wishes map to the
site's sort codes by the first vocabulary key they contain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlframe.functions import normalize as N
from crawlframe.site import MEDIA_SITE, SiteConfig

REQUEST_KINDS = ("profiles", "videos", "albums")


def _vocab_code(text: Column, vocab: tuple[tuple[str, str], ...]) -> Column:
    code = F.lit(None).cast("string")
    for key, value in reversed(vocab):
        code = F.when(text.contains(key), F.lit(value)).otherwise(code)
    return code


def normalized_kind(kind: Column | str = "kind") -> Column:
    c = F.col(kind) if isinstance(kind, str) else kind
    return F.lower(N.trim_ws(c))


def has_keywords(keywords: Column | str = "keywords") -> Column:
    k = F.col(keywords) if isinstance(keywords, str) else keywords
    return F.coalesce(F.size(k) > 0, F.lit(False))


def sort_code(kind: Column, sort_by: Column, keywords: Column, site: SiteConfig = MEDIA_SITE) -> Column:
    """Site sort code of a free-text wish; NULL when nothing matches."""
    text = F.lower(sort_by)
    return (
        F.when(sort_by.isNull() | (sort_by == ""), F.lit(None).cast("string"))
        .when(kind == "profiles", _vocab_code(text, site.profile_sorts))
        .when((kind == "videos") & has_keywords(keywords), _vocab_code(text, site.video_sorts_with_keywords))
        .when(kind == "videos", _vocab_code(text, site.video_sorts_without_keywords))
    )


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request id (rows sharing an id are identical copies)."""
    return requests.dropDuplicates(["request_id"])


def with_plan_columns(requests: DataFrame, site: SiteConfig = MEDIA_SITE) -> DataFrame:
    """Add ``kind`` (normalised), ``p`` (start page >= 1), ``sort_code`` and ``url_prefix``.

    ``url_prefix`` is the planned URL without its page number, so the URL of
    page ``n`` is ``url_prefix || n``.  Video and album requests also get
    ``search``, ``facet`` and ``categories``.
    """
    kind = normalized_kind("kind")
    df = requests.withColumn("kind", kind).withColumn(
        "p", F.greatest(F.coalesce(F.col("page"), F.lit(1)), F.lit(1))
    )
    df = df.withColumn("sort_code", sort_code(F.col("kind"), F.col("sort_by"), F.col("keywords"), site))
    words = F.filter(F.coalesce(F.col("keywords"), F.array().cast("array<string>")), lambda w: w.isNotNull())
    facet_map = F.create_map(*[F.lit(x) for pair in site.facet_words for x in pair])
    facets = F.filter(F.transform(words, lambda w: F.try_element_at(facet_map, w)), lambda f: f.isNotNull())
    facet_words = F.array(*[F.lit(w) for w, _ in site.facet_words])
    video_search = N.trim_ws(F.array_join(F.filter(words, lambda w: ~F.array_contains(facet_words, w)), " "))
    cats = F.array(*[F.lit(c) for c in site.album_categories])
    album_cats = F.array_join(F.filter(words, lambda w: F.array_contains(cats, w)), "-")
    album_search = F.array_join(
        F.transform(F.filter(words, lambda w: ~F.array_contains(cats, w)), lambda w: F.concat(w, F.lit(" "))), ""
    )
    df = (
        df.withColumn("facet", F.when(F.col("kind") == "videos", F.try_element_at(facets, F.lit(-1))))
        .withColumn(
            "search",
            F.when((F.col("kind") == "videos") & has_keywords("keywords"), video_search)
            .when(F.col("kind") == "albums", album_search),
        )
        .withColumn("categories", F.when(F.col("kind") == "albums", album_cats))
        .withColumn("facet", F.when(F.col("kind") == "videos", F.when(has_keywords("keywords"), F.col("facet"))))
    )
    o_part = F.when(F.col("sort_code").isNotNull(), F.concat(F.lit("o="), "sort_code", F.lit("&"))).otherwise("")
    profiles = F.concat(F.lit(site.directory_url + "?"), o_part, F.lit("page="))
    listing = F.concat(F.lit(site.base_url + site.video_listing_path + "?"), o_part, F.lit("page="))
    search = F.concat(
        F.lit(site.base_url + site.video_search_path + "?search="),
        form_encode(F.col("search")),
        F.when(F.col("facet").isNotNull(), F.concat(F.lit("&p="), form_encode(F.col("facet")))).otherwise(""),
        F.when(F.col("sort_code").isNotNull(), F.concat(F.lit("&o="), "sort_code")).otherwise(""),
        F.lit("&page="),
    )
    albums = F.concat(
        F.lit(site.base_url + site.album_listing_prefix),
        F.col("categories"),
        F.lit("?search="),
        form_encode(F.col("search")),
        F.lit("&page="),
    )
    prefix = (
        F.when(F.col("kind") == "profiles", profiles)
        .when((F.col("kind") == "videos") & has_keywords("keywords"), search)
        .when(F.col("kind") == "videos", listing)
        .when(F.col("kind") == "albums", albums)
    )
    return df.withColumn("url_prefix", prefix)


def form_encode(c: Column) -> Column:
    """Form encoding: letters, digits and ``_.-~`` kept, space as ``+``, other bytes ``%XX``."""
    return F.replace(F.replace(F.url_encode(c), F.lit("%7E"), F.lit("~")), F.lit("*"), F.lit("%2A"))


def planned(requests: DataFrame, site: SiteConfig = MEDIA_SITE) -> DataFrame:
    """Distinct requests of the three kinds with their plan columns."""
    df = with_plan_columns(distinct_requests(requests), site)
    return df.where(F.col("kind").isin(*REQUEST_KINDS))


def page_url(page: Column | str = "p") -> Column:
    p = F.col(page) if isinstance(page, str) else page
    return F.concat(F.col("url_prefix"), p.cast("string"))


def resolve_sort(requests: DataFrame, site: SiteConfig = MEDIA_SITE) -> DataFrame:
    df = distinct_requests(requests)
    kind = normalized_kind("kind")
    return df.select("request_id", kind.alias("kind"), sort_code(kind, F.col("sort_by"), F.col("keywords"), site).alias("sort_code"))


def profile_listing_requests(requests: DataFrame, site: SiteConfig = MEDIA_SITE) -> DataFrame:
    df = planned(requests, site).where(F.col("kind") == "profiles")
    return df.select("request_id", page_url().alias("url"))


def video_search_requests(requests: DataFrame, site: SiteConfig = MEDIA_SITE) -> DataFrame:
    df = planned(requests, site).where(F.col("kind") == "videos")
    return df.select("request_id", page_url().alias("url"), "search", "facet", "sort_code")


def album_search_requests(requests: DataFrame, site: SiteConfig = MEDIA_SITE) -> DataFrame:
    df = planned(requests, site).where(F.col("kind") == "albums")
    return df.select("request_id", page_url().alias("url"), "categories", "search")


def expand_pages(requests: DataFrame, n_pages: int = 3, site: SiteConfig = MEDIA_SITE) -> DataFrame:
    """The planned URL of each of the first ``n_pages`` pages of every request."""
    df = planned(requests, site)
    pages = df.select(
        "request_id", "url_prefix", F.explode(F.sequence(F.col("p"), F.col("p") + (n_pages - 1))).alias("page_num")
    )
    return pages.select("request_id", F.col("page_num").cast("int").alias("page_num"), page_url("page_num").alias("url"))


def profile_video_requests_of(refs: DataFrame, site: SiteConfig = MEDIA_SITE) -> DataFrame:
    """Validated profile look-ups: ``ref_id, name, type, url, error``.

    ``type`` is in lower case, and performer where none was given, also on rows with an error.
    """
    df = refs.dropDuplicates(["ref_id"])
    t = F.coalesce(F.lower(F.col("type")), F.lit(site.profile_types[0]))
    error = (
        F.when(F.col("name").isNull() | (F.col("name") == ""), F.lit("bad name"))
        .when(~t.isin(*site.profile_types), F.lit("bad type"))
    )
    url = F.concat(F.lit(site.base_url + "/"), t, F.lit("/"), F.col("name"), F.lit(site.profile_videos_suffix))
    return df.select(
        "ref_id",
        "name",
        t.alias("type"),
        F.when(error.isNull(), url).alias("url"),
        error.alias("error"),
    )


def profile_video_requests(refs: DataFrame, site: SiteConfig = MEDIA_SITE) -> DataFrame:
    return profile_video_requests_of(refs, site).select("ref_id", "url", "error")


def video_detail_requests(refs: DataFrame, site: SiteConfig = MEDIA_SITE) -> DataFrame:
    """Detail-page URL of each video look-up: the given watch URL, else one built from the key."""
    url = (
        F.when(F.col("url").contains(site.watch_key_marker), F.col("url"))
        .when(F.col("key").isNotNull(), F.concat(F.lit(site.base_url + site.watch_key_marker), F.col("key")))
    )
    return refs.select("ref_id", url.alias("url"), F.when(url.isNull(), F.lit("no video")).alias("error"))
