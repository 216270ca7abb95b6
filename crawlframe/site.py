"""Site layout as configuration.

Everything that ties the jobs to one catalogue site — host, paths, markers,
vocabularies — lives in a :class:`SiteConfig`.  The shipped instance,
:data:`MEDIA_SITE`, describes the catalogue at ``https://media.example.com``.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class SiteConfig:
    base_url: str = "https://media.example.com"
    # Paths of the page kinds.
    directory_path: str = "/people"
    profile_types: tuple[str, ...] = ("performer", "creator")
    profile_videos_suffix: str = "/videos"
    video_listing_path: str = "/video"
    video_search_path: str = "/video/search"
    watch_path: str = "/watch.php"
    watch_key_marker: str = "/watch.php?key="
    watch_link_prefix: str = "/watch."
    album_listing_prefix: str = "/albums/"
    album_marker: str = "/album/"
    photo_marker: str = "/photo/"
    # Image address markers.
    cdn_marker: str = ".cdn.example.com/"
    video_cdn_marker: str = ".cdn.example.com/videos/"
    album_cdn_marker: str = "cdn.example.com/pics/albums/"
    image_suffix: str = ".jpg"
    # Album category words, in the order the site lists them.
    album_categories: tuple[str, ...] = ("nature", "city", "misc", "food", "sport")
    # Page titles that end a profile's video pages.
    end_title: str = "Page Not Found"
    directory_title_prefix: str = "Top Profiles"
    # Display-count suffixes and their multipliers (K = 10^3, M = 10^6, B = 10^9).
    count_suffixes: tuple[tuple[str, int], ...] = (("K", 3), ("M", 6), ("B", 9))
    # Production facet words: each accepted word and the facet value it sets.
    facet_words: tuple[tuple[str, str], ...] = (
        ("pro", "professional"),
        ("professional", "professional"),
        ("home", "homemade"),
        ("homemade", "homemade"),
    )
    # Sort vocabularies, in match order: key word -> site sort code.
    profile_sorts: tuple[tuple[str, str], ...] = (
        ("view", "mv"),
        ("trend", "t"),
        ("subs", "ms"),
        ("alpha", "a"),
        ("videos", "nv"),
        ("random", "r"),
    )
    video_sorts_with_keywords: tuple[tuple[str, str], ...] = (
        ("recent", "mr"),
        ("view", "mv"),
        ("rate", "tr"),
        ("long", "lg"),
    )
    video_sorts_without_keywords: tuple[tuple[str, str], ...] = (
        ("view", "mv"),
        ("rate", "tr"),
        ("hot", "ht"),
        ("long", "lg"),
        ("new", "cm"),
    )
    # Page layout: the classes, ids and attributes the extractors select on.
    directory_class: str = "section"
    directory_id: str = "directory"
    rank_class: str = "rank"
    video_count_class: str = "video-count"
    view_count_class: str = "view-count"
    badges_class: str = "badges"
    verified_class: str = "verified"
    trophy_class: str = "trophy"
    thumb_attr: str = "data-thumb"
    listing_class: str = "section"
    video_card_phrase: str = "video card"
    duration_class: str = "duration"
    rating_class: str = "value"
    player_class: str = "player"
    count_class: str = "count"
    age_class: str = "age"
    likes_class: str = "likes"
    likes_count_attr: str = "data-count"
    production_class: str = "production"
    item_class: str = "item"
    cast_class: str = "cast"
    categories_class: str = "categories"
    tags_class: str = "tags"
    album_block_class: str = "album"
    json_ld_type: str = "application/ld+json"

    @property
    def directory_url(self) -> str:
        return self.base_url + self.directory_path

    @property
    def base_host_prefix(self) -> str:
        return self.base_url.rstrip("/") + "/"


MEDIA_SITE = SiteConfig()
