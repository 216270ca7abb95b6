"""Every writer produces readable output equal to the job it persists."""

import os

from pyspark.sql import functions as F

from conftest import DATA_DIR
from crawlframe.jobs import pages, videos
from crawlframe.sources import sinks
from crawlframe.sources.tables import crawled_pages

SRC = os.path.join(DATA_DIR, "sf0.01")


def test_validated_pages_and_quarantine(spark, scratch_dir):
    pages.write_validated_pages(spark, SRC, scratch_dir)
    good = spark.read.parquet(os.path.join(scratch_dir, "pages"))
    bad = spark.read.parquet(os.path.join(scratch_dir, "quarantine"))
    checked = pages.validate_pages(spark, SRC)
    assert good.count() == checked.where("valid").count()
    assert bad.count() == checked.where("not valid").count()
    assert bad.where(F.col("reason").isNull()).count() == 0
    assert good.select("page_id").distinct().count() == good.count()


def test_snapshot_table_and_fetch_list(spark, scratch_dir):
    pages.write_current_pages(spark, SRC, os.path.join(scratch_dir, "snapshot"), buckets=4)
    assert spark.table("current_pages_snapshot").count() == pages.current_pages(spark, SRC).count()
    pages.write_fetch_list(spark, SRC, os.path.join(scratch_dir, "fetch_list"))
    listed = spark.read.text(os.path.join(scratch_dir, "fetch_list"))
    assert listed.count() == pages.export_fetch_list(spark, SRC).count()


def test_write_records_formats_round_trip(spark, scratch_dir):
    records = videos.extract_video_details(spark, SRC).select("page_url", "title", "duration_s", "tags")
    expected = sorted(records.collect(), key=str)
    for fmt in sinks.FORMATS:
        path = os.path.join(scratch_dir, fmt)
        sinks.write_records(records, path, fmt)
        assert sorted(sinks.read_records(spark, path, records.schema, fmt).collect(), key=str) == expected
    raw = crawled_pages(spark, SRC)
    assert raw.count() > 0


def test_top_profiles_video_links_table(spark, scratch_dir):
    from crawlframe.jobs import profiles

    path = os.path.join(scratch_dir, "top_links")
    profiles.write_top_profiles_video_links(spark, SRC, path)
    back = spark.read.parquet(path)
    assert back.columns == ["name", "type", "rank", "page_num", "pos", "link_page", "link_pos", "video_url"]
    assert back.count() == profiles.top_profiles_video_links(spark, SRC).count() > 0
    assert back.select("name").distinct().count() <= 11


def test_csv_keeps_awkward_values(spark, scratch_dir):
    from crawlframe.sources.sinks import read_records, write_records

    rows = [(1, "  padded  ", ["a", 'b"c']), (2, 'two\nlines, "quoted"', []), (3, "", None), (4, None, ["x"])]
    df = spark.createDataFrame(rows, "id int, text string, words array<string>")
    write_records(df, f"{scratch_dir}/csv", "csv")
    back = read_records(spark, f"{scratch_dir}/csv", df.schema, "csv").orderBy("id").collect()
    assert [tuple(r) for r in back] == rows
