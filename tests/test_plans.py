"""Plan shape: no row-at-a-time Python, no cartesian products, filters at the scan."""

import os

from conftest import DATA_DIR
from crawlframe.jobs import pages, profiles, searches, videos

SRC = os.path.join(DATA_DIR, "sf0.01")


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_html_step_is_arrow_batched_and_no_cartesian(spark):
    for job in (profiles.top_profiles_video_links, videos.list_videos_detailed, searches.run_video_searches):
        text = plan(job(spark, SRC))
        assert "BatchEvalPython" not in text
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_filters_and_columns_reach_the_scan(spark):
    text = plan(pages.read_pages(spark, SRC))
    assert "html" not in text.split("ReadSchema:")[1].split("\n")[0]
    text = plan(profiles.extract_profile_cards(spark, SRC))
    assert "PushedFilters: [IsNotNull(http_status), EqualTo(http_status,200), IsNotNull(html)" in text
    assert "content_type" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_kind_partitioned_store_prunes_and_agrees(spark, scratch_dir):
    from crawlframe.jobs.profiles import directory_cards
    from crawlframe.jobs.videos import current_details
    from crawlframe.sources import pages as S
    from crawlframe.sources.tables import crawled_pages
    from oracle_compare import diff, spark_rows

    raw = crawled_pages(spark, SRC)
    store_path = os.path.join(scratch_dir, "store")
    S.write_fetch_store(raw, store_path, files_per_kind=4)
    store = S.read_fetch_store(spark, store_path)
    for build in (directory_cards, current_details):
        from_store = build(store)
        assert "PartitionFilters: [isnotnull(page_kind" in plan(from_store)
        cols = [c for c in from_store.columns if c not in ("cast_c",)]
        a, b = diff(spark_rows(from_store.select(cols)), spark_rows(build(raw).select(cols)))
        assert not a and not b


def test_snapshot_reduces_map_side_and_limits_before_shuffle(spark):
    lines = plan(profiles.extract_profile_cards(spark, SRC)).splitlines()
    partial = next(i for i, line in enumerate(lines) if "partial_max_by" in line)
    final = next(i for i, line in enumerate(lines) if "max_by" in line and "partial_max_by" not in line)
    # Printed root first: final aggregate, then the exchange on url, then the partial aggregate.
    assert any(final < i < partial and "Exchange hashpartitioning(url" in lines[i] for i in range(len(lines)))
    text = plan(videos.list_videos(spark, SRC))
    assert text.count("WindowGroupLimit") >= 2
    plan_lines = text.splitlines()
    limits = [i for i, line in enumerate(plan_lines) if "WindowGroupLimit" in line]
    exchanges = [i for i, line in enumerate(plan_lines) if "Exchange" in line]
    assert any(limits[0] < e < limits[-1] for e in exchanges)


def test_bucketed_fetch_table_snapshots_without_shuffle(spark, scratch_dir):
    from crawlframe.jobs.videos import current_details
    from crawlframe.sources import pages as S
    from crawlframe.sources.tables import crawled_pages
    from oracle_compare import diff, spark_rows

    raw = crawled_pages(spark, SRC)
    S.write_fetch_table(raw, "fetches_bucketed", os.path.join(scratch_dir, "bucketed"), buckets=8)
    table = S.read_fetch_table(spark, "fetches_bucketed")
    snapshot = S.current_pages(table, S.kind_is("video_detail"))
    text = plan(snapshot)
    assert "Exchange" not in text
    assert "PartitionFilters: [isnotnull(page_kind" in text
    a, b = diff(
        spark_rows(current_details(table).drop("cast_c")), spark_rows(current_details(raw).drop("cast_c"))
    )
    assert not a and not b
