"""Releases of linked tables: all or nothing, and the loads built on them, worked out by hand."""

import pytest

from conftest import page_table
from crawlframe.jobs import loads
from crawlframe.sources import releases as R

BASE = "https://media.example.com"


def detail(title, cast=(), tags=(), categories=()):
    anchors = "".join(f'<a class="cast" href="/performer/{c}">{c}</a>' for c in cast)
    items = lambda values: "".join(f'<a class="item">{v}</a>' for v in values)
    return (
        f'<head><title>{title}</title></head><body><div class="player">{anchors}'
        f'<div class="categories">{items(categories)}</div><div class="tags">{items(tags)}</div></div></body>'
    )


@pytest.fixture
def site_dir(spark, scratch_dir):
    card = (
        '<li><span class="rank">1</span><a href="/performer/ann"><img src="x" data-thumb="https://i.cdn.example.com/p/4.jpg"></a>'
        '<span class="video-count">9 Videos</span><span class="view-count">5M views</span></li>'
    )
    pages = [
        (1, f"{BASE}/people?page=1", f'<div class="section" id="directory"><ul>{card}</ul></div>'),
        (2, f"{BASE}/watch.php?key=a", detail("A", ["ann", "bob", "bob"], ["x", "x", " "], ["Art"])),
        (3, f"{BASE}/watch.php?key=b", detail("B", ["bob"], ["bob"], [])),
        (4, f"{BASE}/watch.php?key=c", detail("C")),
        (5, f"{BASE}/album/1", '<a href="/photo/1">p</a><a href="/photo/1">p</a><a href="/photo/2">p</a>'),
        (6, f"{BASE}/photo/1", '<img src="https://i.cdn.example.com/pics/albums/1.jpg">'),
    ]
    page_table(spark, pages).write.parquet(f"{scratch_dir}/crawled_pages.parquet")
    return scratch_dir


def test_relational_model(spark, site_dir):
    root = f"{site_dir}/model"
    got = {tuple(r) for r in loads.load_relational_model(spark, site_dir, root).collect()}
    assert got == {("videos", 3, 3), ("profiles", 2, 1), ("video_cast", 3, 0), ("video_tags", 2, 0), ("video_categories", 1, 0), ("photos", 2, 1)}
    before = {t: sorted(map(str, R.read_release(spark, root, t).collect())) for t, _, _ in got}
    assert {tuple(r) for r in loads.load_relational_model(spark, site_dir, root).collect()} == got
    assert {t: sorted(map(str, R.read_release(spark, root, t).collect())) for t, _, _ in got} == before
    assert R.releases(spark, root) == [1, 2]


def test_graph_model(spark, site_dir):
    got = {tuple(r) for r in loads.load_graph_model(spark, site_dir).collect()}
    assert got == {
        ("profile", "node", 2, 0), ("video", "node", 3, 1), ("category", "node", 1, 0), ("tag", "node", 2, 0),
        ("cast_in", "relationship", 3, 0), ("in_category", "relationship", 1, 0), ("tagged", "relationship", 2, 0), ("appears_with", "relationship", 1, 0),
    }


def test_broken_release_leaves_the_one_before(spark, scratch_dir):
    root = f"{scratch_dir}/r"
    people, pets = spark.createDataFrame([(1,)], "id int"), spark.createDataFrame([(1,), (None,)], "owner int")
    owner = (R.Reference("pets", "owner", "people", "id"),)
    assert R.publish(spark, root, {"people": people, "pets": pets}, owner) == 1
    with pytest.raises(R.BrokenReference):
        R.publish(spark, root, {"people": people, "pets": spark.createDataFrame([(2,)], "owner int")}, owner)
    assert {tuple(r) for r in R.read_release(spark, root).collect()} == {("people", 1, 0), ("pets", 2, 0)}
    assert R.publish(spark, root, {"people": people, "pets": pets}, owner) == 3
    assert R.read_release(spark, root, "people", 3).count() == 1
    with pytest.raises(FileNotFoundError):
        R.read_release(spark, root, number=2)
