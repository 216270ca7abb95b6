"""Catalogue merges do not depend on batch order and are idempotent."""

import datetime
import os

from pyspark.sql import functions as F

from conftest import DATA_DIR
from crawlframe.jobs import catalogue as CJ
from crawlframe.operators import catalogue as C
from crawlframe.sources.tables import crawled_pages
from oracle_compare import spark_rows

SRC = os.path.join(DATA_DIR, "sf0.01")


def test_video_catalogue_order_and_rerun(spark, scratch_dir):
    fetches = CJ.detail_fetches(crawled_pages(spark, SRC))
    cut = fetches.agg(F.percentile_approx("fetched_at", 0.5)).first()[0]
    early, late = fetches.where(F.col("fetched_at") <= cut), fetches.where(F.col("fetched_at") > cut)

    one = os.path.join(scratch_dir, "one")
    CJ.merge_video_fetches(spark, fetches, one)
    forward = os.path.join(scratch_dir, "forward")
    CJ.merge_video_fetches(spark, early, forward)
    CJ.merge_video_fetches(spark, late, forward)
    backward = os.path.join(scratch_dir, "backward")
    CJ.merge_video_fetches(spark, late, backward)
    CJ.merge_video_fetches(spark, early, backward)
    CJ.merge_video_fetches(spark, fetches, backward)

    def rows(root):
        return sorted(spark_rows(CJ.video_catalogue_rows(C.read_catalogue(spark, root))), key=repr)

    expected = rows(one)
    assert rows(forward) == expected
    assert rows(backward) == expected
    by_key = {r[0]: r for r in expected}
    multi = [r for r in expected if r[-1] > 1]
    assert multi, "the data holds re-fetched videos"
    assert all(r[4] <= r[5] for r in by_key.values())


def test_profile_catalogue_matches_direct_reduction(spark, scratch_dir):
    fetches = CJ.directory_fetches(crawled_pages(spark, SRC))
    root = os.path.join(scratch_dir, "profiles")
    CJ.merge_profile_fetches(spark, fetches, root)
    CJ.merge_profile_fetches(spark, fetches, root)
    got = {r["name"]: r for r in CJ.profile_catalogue_rows(C.read_catalogue(spark, root)).collect()}
    from crawlframe.operators import profiles as PR

    cards = PR.complete(PR.profile_cards(fetches, keep=("page_id", "fetched_at")), PR.PROFILE_FIELDS).collect()
    best = {}
    counts = {}
    for c in cards:
        counts[c["name"]] = counts.get(c["name"], 0) + 1
        key = (c["fetched_at"], c["page_id"], -c["pos"])
        if c["name"] not in best or key > best[c["name"]][0]:
            best[c["name"]] = (key, c)
    assert set(got) == set(best)
    for name, (key, c) in best.items():
        g = got[name]
        assert (g["rank"], g["views"], g["photo"], g["last_seen"], g["sightings"]) == (
            c["rank"], c["views"], c["photo"], key[0], counts[name]
        )


def test_small_batch_writes_only_its_buckets(spark, scratch_dir):
    root = os.path.join(scratch_dir, "few")
    made = lambda rows: spark.createDataFrame(rows, "fetch_id long, name string, fetched_at timestamp_ntz, size long")
    merge = lambda rows: C.merge(spark, root, made(rows), "name", ["fetched_at"], ["size"], buckets=8)
    day = lambda n: datetime.datetime(2026, 11, n)
    assert merge([(i, f"n{i}", day(1), i) for i in range(100)]) == 1
    assert merge([(200, "n5", day(2), 7), (201, "n5", day(1), 8)]) == 2
    version, held = C.latest(spark, root)
    assert version == 2 and sorted(held.values()) == [1] * 7 + [2]
    assert merge([(200, "n5", day(2), 7), (3, "n3", day(1), 3)]) == 2  # nothing new
    rows = {r["name"]: (r["fetches"], r["size"]) for r in C.read_catalogue(spark, root).collect()}
    assert rows == {f"n{i}": (1, i) for i in range(100)} | {"n5": (3, 7)}
