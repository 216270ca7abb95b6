"""Declared schemas of the input tables and their readers.

Tables are read with an explicit schema, so a file whose physical types
drift fails at the scan instead of deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CRAWLED_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("html", T.StringType()),
    ]
)

SEARCH_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("keywords", T.ArrayType(T.StringType())),
        T.StructField("sort_by", T.StringType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

PROFILE_REFS = T.StructType(
    [
        T.StructField("ref_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

VIDEO_REFS = T.StructType(
    [
        T.StructField("ref_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("key", T.StringType()),
    ]
)

SCHEMAS = {
    "crawled_pages": CRAWLED_PAGES,
    "search_requests": SEARCH_REQUESTS,
    "profile_refs": PROFILE_REFS,
    "video_refs": VIDEO_REFS,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one input table from ``tables_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).format(fmt).load(table_path(tables_dir, name))


def crawled_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "crawled_pages")


def search_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "search_requests")


def profile_refs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "profile_refs")


def video_refs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "video_refs")
