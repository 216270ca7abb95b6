"""Link extraction cross-checked with an independent method.

DuckDB chooses the current snapshot and plain regular expressions read the
links of the site's simple markup; neither shares code with the jobs.
"""

import os
import re
from collections import Counter

import duckdb

from conftest import DATA_DIR
from crawlframe.jobs import photos, profiles

SRC = os.path.join(DATA_DIR, "sf0.01")
BASE = "https://media.example.com"
SCRIPT = re.compile(r"<script\b.*?</script\s*>", re.S | re.I)
COMMENT = re.compile(r"<!--.*?-->", re.S)
ANCHOR = re.compile(r"<a\b([^>]*)>", re.I)
HREF = re.compile(r"""\bhref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)


def current(path_regex):
    sql = f"""
        SELECT url, arg_max(html, (fetched_at, page_id)) AS html
        FROM read_parquet('{SRC}/crawled_pages.parquet')
        WHERE http_status = 200 AND html IS NOT NULL
          AND regexp_matches(regexp_extract(url, '^[a-zA-Z]+://[^/]*([^?#]*)', 1), '{path_regex}')
        GROUP BY url
    """
    return duckdb.connect().sql(sql).fetchall()


def hrefs(html):
    body = COMMENT.sub("", SCRIPT.sub("", html))
    out = []
    for m in ANCHOR.finditer(body):
        h = HREF.search(m.group(1))
        if h:
            out.append(next(g for g in h.groups() if g is not None))
    return out


def absolute(h):
    return h if re.match(r"(?i)https?://", h) else BASE + h


def test_watch_links_of_profile_video_pages(spark):
    expected = Counter()
    for url, html in current("^/(performer|creator)/[^/]+/videos$"):
        links = [h for h in hrefs(html) if h.startswith("/watch.")]
        for pos, h in enumerate(links):
            expected[(url, pos, BASE + h)] += 1
    got = Counter((r["page_url"], r["pos"], r["video_url"]) for r in profiles.extract_video_links(spark, SRC).collect())
    assert got == expected and len(got) > 0


def test_preview_links_of_album_pages(spark):
    expected = Counter()
    for url, html in current("^/album/[^/]+$"):
        links = [h for h in hrefs(html) if "/photo/" in h]
        for pos, h in enumerate(links):
            expected[(url, pos, absolute(h))] += 1
    got = Counter((r["album_url"], r["pos"], r["preview_url"]) for r in photos.extract_preview_links(spark, SRC).collect())
    assert got == expected and len(got) > 0


def test_photo_urls_of_preview_pages(spark):
    img = re.compile(r"""<img\b[^>]*\bsrc\s*=\s*"([^"]*)\"""", re.I)
    expected = {}
    for url, html in current("^/photo/[^/]+$"):
        srcs = [s for s in img.findall(SCRIPT.sub("", html)) if "cdn.example.com/pics/albums/" in s and s.endswith(".jpg")]
        if srcs:
            expected[url] = srcs[0]
    got = {r["preview_url"]: r["photo_url"] for r in photos.extract_photo_urls(spark, SRC).collect()}
    assert got == expected and len(got) > 0
