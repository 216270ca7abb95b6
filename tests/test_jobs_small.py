"""Whole jobs over small made-up tables (every name, page and id is invented)."""

import datetime as dt
import os

from pyspark.sql import functions as F

from crawlframe.functions import normalize as N
from crawlframe.jobs import photos, profiles, videos
from crawlframe.site import SiteConfig
from crawlframe.sources.tables import CRAWLED_PAGES, PROFILE_REFS, VIDEO_REFS

BASE = "https://media.example.com"
T0 = dt.datetime(2026, 11, 1)


def page(title, body):
    return f"<!DOCTYPE html><html><head><title>{title}</title></head><body>{body}</body></html>"


def write_tables(spark, folder, fetches, profile_refs=(), video_refs=()):
    rows = [(pid, url, T0 + dt.timedelta(hours=pid), status, "text/html", html) for pid, url, status, html in fetches]
    spark.createDataFrame(rows, CRAWLED_PAGES).write.parquet(os.path.join(folder, "crawled_pages.parquet"))
    spark.createDataFrame([(*r, T0) for r in profile_refs], PROFILE_REFS).write.parquet(
        os.path.join(folder, "profile_refs.parquet")
    )
    spark.createDataFrame(list(video_refs), VIDEO_REFS).write.parquet(os.path.join(folder, "video_refs.parquet"))


def test_profile_videos_end_markers_and_errors(spark, scratch_dir):
    links = '<a href="/watch.php?key=v1">1</a><a href="/watch.php?key=v2">2</a>'
    fetches = [
        (1, BASE + "/performer/ana/videos?page=1", 200, page("Ana - Videos", links)),
        (2, BASE + "/performer/ana/videos?page=2", 200, page("Ana - Videos", '<a href="/watch.php?key=v3">3</a>')),
        (3, BASE + "/performer/ana/videos?page=3", 200, page("Page Not Found", "")),
        (4, BASE + "/performer/ana/videos?page=4", 200, page("Ana - Videos", '<a href="/watch.php?key=decoy">x</a>')),
        (5, BASE + "/creator/bo/videos?page=1", 200, page("Bo - Videos", links)),
        (6, BASE + "/creator/bo/videos?page=2", 200, page("Top Profiles - Page 1", "")),
        (7, BASE + "/performer/cy/videos?page=2", 200, page("Cy - Videos", links)),
        (8, BASE + "/performer/ana/videos?page=2", 500, None),
    ]
    refs = [(1, "ana", None), (2, "bo", "Creator"), (3, "cy", "performer"), (4, "", "performer"), (5, "dee", "fan"),
            (1, "ana", None)]
    write_tables(spark, scratch_dir, fetches, refs)
    out = profiles.profile_videos(spark, scratch_dir)
    got = sorted((r["ref_id"], r["link_page"], r["link_pos"], r["video_url"], r["error"]) for r in out.collect())
    assert got == sorted([
        (1, 1, 0, BASE + "/watch.php?key=v1", None),
        (1, 1, 1, BASE + "/watch.php?key=v2", None),
        (1, 2, 0, BASE + "/watch.php?key=v3", None),
        (2, 1, 0, BASE + "/watch.php?key=v1", None),
        (2, 1, 1, BASE + "/watch.php?key=v2", None),
        (2, 2, None, None, "unknown profile"),
        (4, 1, None, None, "bad name"),
        (5, 1, None, None, "bad type"),
    ])


def test_lookup_and_listing_beyond_available(spark, scratch_dir):
    card = '<li class="item video card"><a href="/watch.php?key={k}" title="T{k}"><img src="x" ' \
           'data-thumb="https://i.cdn.example.com/videos/{k}.jpg"></a><var class="duration">1:00</var>' \
           '<div class="value">5%</div></li>'
    listing = page("Videos", '<div class="section"><ul>' + "".join(card.format(k=k) for k in ("a", "b")) + "</ul></div>")
    detail = page("Video A", '<div class="player"><span class="count">1</span></div>')
    fetches = [
        (1, BASE + "/video?page=1", 200, listing),
        (2, BASE + "/video?page=3", 200, listing),
        (3, BASE + "/watch.php?key=a", 200, detail),
    ]
    vrefs = [(1, BASE + "/watch.php?key=a", None), (2, None, "zz"), (3, None, None), (4, "/albums/", "a")]
    write_tables(spark, scratch_dir, fetches, video_refs=vrefs)
    listed = videos.list_videos(spark, scratch_dir, quantity=500, page=0).orderBy("seq").collect()
    assert [(r["seq"], r["url"]) for r in listed] == [(1, BASE + "/watch.php?key=a"), (2, BASE + "/watch.php?key=b")]
    detailed = {r["seq"]: r for r in videos.list_videos_detailed(spark, scratch_dir, quantity=5, page=1).collect()}
    assert detailed[1]["title"] == "Video A" and detailed[1]["error"] is not None
    assert detailed[2]["error"] == "missing page" and detailed[2]["title"] is None
    looked = {r["ref_id"]: (r["request_url"], r["title"], r["error"]) for r in videos.lookup_videos(spark, scratch_dir).collect()}
    assert looked[1][1] == "Video A"
    assert looked[2] == (BASE + "/watch.php?key=zz", None, "missing page")
    assert looked[3] == (None, None, "no video")
    assert looked[4][0] == BASE + "/watch.php?key=a" and looked[4][1] == "Video A"


def test_photo_listing_limit(spark, scratch_dir):
    listing = page("Albums", '<div class="album"><a href="/album/1">1</a></div><div class="album"><a href="/album/2">2</a></div>')
    album = page("Album", "".join(f'<a href="/photo/{i}">p</a>' for i in range(3)))
    photo = page("Photo", '<img src="https://i.cdn.example.com/pics/albums/{i}.jpg">')
    fetches = [(1, BASE + "/albums/?search=&page=1", 200, listing), (2, BASE + "/album/1", 200, album),
               (3, BASE + "/album/2", 200, album)]
    fetches += [(10 + i, BASE + f"/photo/{i}", 200, photo.replace("{i}", str(i))) for i in range(3)]
    write_tables(spark, scratch_dir, fetches)
    got = photos.list_photos(spark, scratch_dir, quantity=4, page=1).orderBy("seq").collect()
    assert [(r["seq"], r["album_url"], r["preview_pos"]) for r in got] == [
        (1, BASE + "/album/1", 0), (2, BASE + "/album/1", 1), (3, BASE + "/album/1", 2), (4, BASE + "/album/2", 0)
    ]


def test_site_without_thousands_suffix_drops_k_counts(spark):
    site = SiteConfig(count_suffixes=(("M", 6), ("B", 9)))
    row = spark.range(1).select(
        N.abbreviated_count(F.lit("850K"), site).alias("k"), N.abbreviated_count(F.lit("1.5B"), site).alias("b")
    ).first()
    assert (row["k"], row["b"]) == (None, 1_500_000_000)


def test_album_searches_number_photos_across_pages(spark, scratch_dir):
    from crawlframe.jobs import searches
    from crawlframe.sources.tables import SEARCH_REQUESTS

    def listing(albums):
        return page("Albums", "".join(f'<div class="album"><a href="/album/{a}">{a}</a></div>' for a in albums))

    album = page("Album", "".join(f'<a href="/photo/{i}">p</a>' for i in range(2)))
    photo = page("Photo", '<img src="https://i.cdn.example.com/pics/albums/{i}.jpg">')
    fetches = [
        (1, BASE + "/albums/city?search=&page=1", 200, listing([1])),
        (2, BASE + "/albums/city?search=&page=2", 200, listing([2, 3])),
        (3, BASE + "/albums/city?search=&page=4", 200, listing([3])),
        (4, BASE + "/album/1", 200, album), (5, BASE + "/album/2", 200, album), (6, BASE + "/album/3", 200, album),
    ]
    fetches += [(10 + i, BASE + f"/photo/{i}", 200, photo.replace("{i}", str(i))) for i in range(2)]
    write_tables(spark, scratch_dir, fetches)
    reqs = [(1, "albums", ["city"], None, 1, 5), (2, "Albums", ["city"], None, 2, 100), (3, "albums", ["city"], None, 3, 9),
            (4, "albums", ["city", "red"], None, 1, 9)]
    spark.createDataFrame([(*r, T0) for r in reqs], SEARCH_REQUESTS).write.parquet(
        os.path.join(scratch_dir, "search_requests.parquet")
    )
    got = sorted((r["request_id"], r["seq"], r["album_url"], r["preview_pos"])
                 for r in searches.run_album_searches(spark, scratch_dir).collect())
    a = [BASE + f"/album/{i}" for i in (1, 2, 3)]
    assert got == [
        (1, 1, a[0], 0), (1, 2, a[0], 1), (1, 3, a[1], 0), (1, 4, a[1], 1), (1, 5, a[2], 0),
        (2, 1, a[1], 0), (2, 2, a[1], 1), (2, 3, a[2], 0), (2, 4, a[2], 1),
    ]
