"""Related tags, category shares, the crawl frontier and connections, on small made-up rows with results worked out by hand."""

from conftest import page_table
from crawlframe.jobs import frontier
from crawlframe.site import MEDIA_SITE

BASE = MEDIA_SITE.base_url


def test_crawl_frontier_lists_linked_pages_without_a_copy(spark, scratch_dir):
    links = [
        "/watch.php?key=k1", "/watch.php?key=k1", BASE + "/watch.php?key=k2", "/album/7", "/photo/8",
        "/performer/ann", "/performer/ann/videos?page=1", "/about", "https://elsewhere.example.org/album/1",
    ]
    first = "".join(f'<a href="{link}">x</a>' for link in links)
    pages = page_table(spark, [
        (1, BASE + "/video?page=1", f"<html><body>{first}</body></html>"),
        (2, BASE + "/video?page=2", '<html><body><a href="/album/7">x</a></body></html>'),
        (3, BASE + "/watch.php?key=k2", "<html></html>"),
        (4, BASE + "/photo/8", None),
    ])
    pages.write.parquet(f"{scratch_dir}/crawled_pages.parquet")
    got = {tuple(r) for r in frontier.crawl_frontier(spark, scratch_dir).collect()}
    assert got == {
        ("video", BASE + "/watch.php?key=k1", 1, 0, None),
        ("album", BASE + "/album/7", 2, 0, None),
        ("photo", BASE + "/photo/8", 1, 1, 200),
        ("profile", BASE + "/performer/ann/videos?page=1", 1, 0, None),
    }
