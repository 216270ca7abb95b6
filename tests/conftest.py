"""Shared fixtures: one local Spark session and the test-data folder."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
sys.path.insert(0, ROOT)
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

DATA_DIR = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    scratch = tempfile.mkdtemp(prefix="crawlframe-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("crawlframe-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", "256")
        .config("spark.local.dir", os.path.join(scratch, "local"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(DATA_DIR, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(DATA_DIR, "odd")


@pytest.fixture
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="crawlframe-test-run-")


def page_table(spark, pages: list[tuple[int, str, str]], fetched_at: str = "2026-11-01 00:00:00"):
    """A crawled_pages table from (page_id, url, html) rows, all fetched OK at one time."""
    from pyspark.sql import functions as F

    from crawlframe.sources.tables import CRAWLED_PAGES

    rows = [(pid, url, None, 200, "text/html", html) for pid, url, html in pages]
    df = spark.createDataFrame(rows, CRAWLED_PAGES)
    return df.withColumn("fetched_at", F.to_timestamp(F.lit(fetched_at)))
