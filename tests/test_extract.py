"""Record extraction from small made-up pages (all names and values invented)."""

import datetime as dt

from pyspark.sql import functions as F

from conftest import page_table
from crawlframe.operators import photos as PH
from crawlframe.operators import profiles as PR
from crawlframe.operators import videos as V

BASE = "https://media.example.com"

DIRECTORY = """<!DOCTYPE html><html><head><title>Top Profiles - Page 1</title>
<script>var cfg = {"sep": "</li>"};</script></head><body>
<ul><li><a href="/people">nav item, not a card</a></ul>
<div class="section" id="directory"><ul>
<li><span class="rank">3</span><span class="rank">x</span><span class="rank"> 9 </span>
  <a href="/performer/ana-one"><img src="x.gif" data-thumb="https://i.cdn.example.com/p/ana.jpg"></a>
  <span class="video-count">12 Videos</span><span class="view-count">850K views</span>
  <span class="badges"><i class="verified"></i></span>
<li><span class="rank">2</span><a href="https://media.example.com/creator/bo-two/">
  <img data-thumb="https://i.cdn.example.com/p/bo.jpg"></a>
  <span class="video-count">n/a</span><span class="video-count">7</span><span class="view-count">1,234 views</span>
  <span class="view-count">4.1M views</span><span class="badges"><i class="trophy"></i></span>
<li><span class="rank">1</span><a href="/creator/performer-fan"><img src="y.gif" data-thumb="https://i.cdn.example.com/p/c.png"></a>
  <span class="video-count">0 Videos</span><span class="view-count">12 views</span>
</ul></div></body></html>"""

LISTING = """<html><head><title>Videos</title></head><body><div class="section"><ul>
<li class="item video card"><a href="/watch.php?key=v1" class="pre">preview</a>
  <a href="/watch.php?key=v1" title="First &amp; best"><img src="x.gif" data-thumb="https://i.cdn.example.com/videos/v1.jpg"></a>
  <var class="duration"><b>1:40</b></var><div class="value">87</div><div class="value">87%</div></li>
<li class="item video card"><a href="https://media.example.com/watch.php?key=v2" title="Second"></a>
  <var class="duration"> 2:00 </var></li>
<li class="video"><a href="/watch.php?key=v9" title="not a card">x</a></li>
</ul></div><div class="section"><ul><li class="item video card"><a href="/watch.php?key=v3" title="other section">y</a></li></ul></div>
</body></html>"""

DETAIL = """<html><head><title>  A Title  </title>
<link rel="canonical" href="https://media.example.com/watch.php?key=v1">
<link rel="preload" href="https://i.cdn.example.com/videos/v1.jpg">
<script type="application/ld+json">{'author': "O'Neil", 'duration': 'PT1H02M03S', 'uploadDate': '2024-01-31T23:30:00-05:00',
 'interactionStatistic': [{'userInteractionCount': 1370}, {'userInteractionCount': '5'}]}</script></head>
<body><div class="player"><span class="count">1K</span><span class="age">3 years ago</span>
<span class="likes" data-count="30">30</span><div class="production"><a class="item">professional</a></div>
<a class="cast" href="/performer/ana-one"> Ana One </a><a class="cast" href="/creator/bo-two">Bo Two</a>
<div class="categories"><a class="item">
Travel
</a><a class="item">Art</a></div></div></body></html>"""


def test_profile_cards(spark):
    pages = page_table(spark, [(1, BASE + "/people?page=1", DIRECTORY)])
    rows = {r["pos"]: r for r in PR.profile_cards(pages).collect()}
    assert sorted(rows) == [0, 1, 2]
    a = rows[0]
    assert (a["name"], a["type"], a["rank"], a["videos"], a["views"]) == ("ana-one", "performer", 9, 12, 850_000)
    assert (a["verified"], a["trophy"], a["url"]) == (True, False, BASE + "/performer/ana-one")
    assert a["photo"] == "https://i.cdn.example.com/p/ana.jpg"
    assert (a["listing_id"], a["page_num"]) == (BASE + "/people", 1)
    b = rows[1]
    assert (b["name"], b["type"], b["videos"], b["views"], b["photo"]) == ("bo-two", "creator", 7, 4_100_000, None)
    assert b["url"] == "https://media.example.com/creator/bo-two/"
    assert (b["verified"], b["trophy"]) == (False, True)
    c = rows[2]
    assert (c["name"], c["type"], c["videos"], c["views"], c["photo"]) == ("performer-fan", "creator", 0, 12, None)
    complete = PR.complete(PR.profile_cards(pages), PR.PROFILE_FIELDS).collect()
    assert [r["pos"] for r in complete] == [0]


def test_video_cards(spark):
    pages = page_table(spark, [(1, BASE + "/video?page=2", LISTING)])
    rows = {r["pos"]: r for r in V.video_cards(pages).collect()}
    assert sorted(rows) == [0, 1]
    a = rows[0]
    assert (a["title"], a["url"], a["rating"], a["duration"]) == ("First & best", BASE + "/watch.php?key=v1", 87, "1:40")
    assert a["img_url"] == "https://i.cdn.example.com/videos/v1.jpg"
    assert (a["url_page"], a["page_num"]) == (BASE + "/video?page=2", 2)
    b = rows[1]
    assert (b["url"], b["rating"], b["duration"], b["img_url"]) == (BASE + "/watch.php?key=v2", None, "2:00", None)


def test_video_details(spark):
    missing_parts = "<html><head><title>x</title></head><body><p>gone</p></body></html>"
    pages = page_table(spark, [(1, BASE + "/watch.php?key=v1", DETAIL), (2, BASE + "/watch.php?key=v2", missing_parts)])
    rows = {r["page_url"]: r for r in V.video_details(pages).collect()}
    d = rows[BASE + "/watch.php?key=v1"]
    assert d["title"] == "  A Title  "
    assert (d["author"], d["duration"], d["duration_s"]) == ("O'Neil", "02:03", 3723)
    assert (d["upload_date"], d["accurate_views"]) == (dt.date(2024, 1, 31), 1370)
    assert (d["views"], d["loaded"], d["likes"], d["accurate_likes"]) == ("1K", "3 years ago", "30", 30)
    assert d["production"] == "professional"
    assert d["cast_names"] == ["Ana One", "Bo Two"]
    assert d["categories"] == ["\nTravel\n", "Art"]
    assert d["tags"] is None
    assert (d["url"], d["img_url"]) == (BASE + "/watch.php?key=v1", "https://i.cdn.example.com/videos/v1.jpg")
    assert d["rating"] is None and d["favorite"] is None and d["embed_url"] is None
    assert d["missing"] == ["tags"] and d["error"] is not None
    m = rows[BASE + "/watch.php?key=v2"]
    assert m["missing"] == ["canonical", "categories", "json_ld", "player", "production", "tags"]
    assert m["cast_names"] == [] and m["categories"] is None


def test_profile_video_links_and_status(spark):
    ok = '<html><head><title>Ana - Videos</title></head><body><a href="/watch.php?key=v1">a</a>' \
         '<a href="/watch.php?key=v1">again</a><a href="https://media.example.com/watch.php?key=v2">abs</a></body></html>'
    end = "<html><head><title>Page Not Found</title></head><body></body></html>"
    unknown = "<html><head><title>Top Profiles - Page 1</title></head><body></body></html>"
    url = BASE + "/performer/ana/videos?page="
    pages = page_table(spark, [(1, url + "1", ok), (2, url + "2", end), (3, url + "3", unknown)])
    rows = PR.video_links(pages).orderBy("url", "pos").collect()
    assert [(r["url"], r["pos"], r["video_url"]) for r in rows] == [
        (url + "1", 0, BASE + "/watch.php?key=v1"),
        (url + "1", 1, BASE + "/watch.php?key=v1"),
    ]
    status = {r["url"]: r["status"] for r in PR.page_status(pages).collect()}
    assert status == {url + "1": "ok", url + "2": "end", url + "3": "unknown_profile"}


def test_photo_chain(spark):
    listing = '<html><body><div class="album"><a href="/albums/city">city</a><a href="/album/1">one</a></div>' \
              '<div class="album"><a href="/albums/food">no album link</a></div>' \
              '<div class="album"><a href="/album/2">two</a></div></body></html>'
    album1 = '<html><body><a href="/albums/">all</a><a href="/photo/10">p</a><a href="/photo/11">q</a><a href="/photo/10">p</a></body></html>'
    album2 = '<html><body><a href="/photo/12">r</a></body></html>'
    photo10 = '<html><body><img src="https://media.example.com/static/logo.png"><img src="https://i.cdn.example.com/pics/albums/10.jpg"></body></html>'
    photo11 = '<html><body><img src="https://i.cdn.example.com/pics/albums/11.JPG"></body></html>'
    crawled = page_table(spark, [
        (1, BASE + "/albums/?search=&page=1", listing), (2, BASE + "/album/1", album1), (3, BASE + "/album/2", album2),
        (4, BASE + "/photo/10", photo10), (5, BASE + "/photo/11", photo11),
    ])
    albums = PH.album_links(crawled.where(F.col("page_id") == 1)).collect()
    assert [(r["pos"], r["album_url"]) for r in albums] == [(0, BASE + "/album/1"), (1, BASE + "/album/2")]
    chain = PH.photos_from_albums(
        spark.createDataFrame([(0, BASE + "/album/1"), (1, BASE + "/album/2")], "album_pos int, album_url string"), crawled
    )
    got = sorted((r["album_pos"], r["preview_pos"], r["photo_url"]) for r in chain.collect())
    assert got == [(0, 0, "https://i.cdn.example.com/pics/albums/10.jpg"), (0, 2, "https://i.cdn.example.com/pics/albums/10.jpg")]


def test_layout_comes_from_site_config(spark):
    from crawlframe.site import SiteConfig

    # A made-up site whose directory uses other class names, id and thumbnail attribute.
    site = SiteConfig(directory_class="grid", directory_id="people", rank_class="pos", video_count_class="n-videos",
                      view_count_class="n-views", thumb_attr="data-src")
    html = ('<div class="grid" id="people"><ul><li><span class="pos">4</span><a href="/performer/zed">'
            '<img src="x" data-src="https://i.cdn.example.com/p/zed.jpg"></a><span class="n-videos">3 Videos</span>'
            '<span class="n-views">2M views</span></li></ul></div>')
    pages = page_table(spark, [(1, BASE + "/people?page=1", html)])
    row = PR.profile_cards(pages, site).first()
    assert (row["name"], row["rank"], row["videos"], row["views"]) == ("zed", 4, 3, 2_000_000)
    assert row["photo"] == "https://i.cdn.example.com/p/zed.jpg"
    assert PR.profile_cards(pages).count() == 0
