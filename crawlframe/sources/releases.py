"""Linked tables published together: readers see all tables of one release, or those of the release before.

A release is a numbered folder with one table per subfolder.  Its summary is
written last, after every reference between the tables was checked, and only
releases with a summary are read.  A run that breaks leaves earlier ones as
they were.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RELEASE = re.compile(r"^release=(\d{8})$")
SUMMARY = "summary"


@dataclass(frozen=True)
class Reference:
    """Every value of ``table.column`` must be a value of ``target.target_column``."""

    table: str
    column: str
    target: str
    target_column: str


class BrokenReference(ValueError):
    """A table names rows that the table it refers to does not have."""


def releases(spark: SparkSession, root: str, finished: bool = True) -> list[int]:
    """Numbers of the finished releases under ``root``, or of all that were begun."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(path):
        return []
    found = [(RELEASE.match(s.getPath().getName()), s.getPath()) for s in files.listStatus(path)]
    done = lambda folder: files.exists(jvm.org.apache.hadoop.fs.Path(folder, f"{SUMMARY}/_SUCCESS"))
    return sorted(int(m[1]) for m, folder in found if m and (not finished or done(folder)))


def release_folder(root: str, number: int) -> str:
    return f"{root.rstrip('/')}/release={number:08d}"


def publish(
    spark: SparkSession,
    root: str,
    tables: dict[str, DataFrame],
    references: tuple[Reference, ...] = (),
    counted: dict[str, Column] | None = None,
) -> int:
    """Write ``tables`` as the next release under ``root`` and return its number.

    Its summary has a row per table with ``table_name``, ``row_count`` and
    ``counted``, the number of rows that fulfil the table's condition in
    ``counted`` (0 without one).  Raises :class:`BrokenReference`, and publishes nothing, if a
    reference does not resolve; NULL refers to nothing.
    """
    number = max(releases(spark, root, finished=False), default=0) + 1
    folder = release_folder(root, number)
    for name, table in tables.items():
        table.write.mode("errorifexists").parquet(f"{folder}/{name}")
    written = {name: spark.read.schema(table.schema).parquet(f"{folder}/{name}") for name, table in tables.items()}
    for ref in references:
        known = written[ref.target].select(F.col(ref.target_column).alias(ref.column))
        lost = written[ref.table].where(F.col(ref.column).isNotNull()).join(known, ref.column, "left_anti").select(ref.column).first()
        if lost:
            raise BrokenReference(f"{ref.table}.{ref.column} {lost[0]!r} is not in {ref.target}")
    conditions = {name: F.lit(False) for name in tables} | (counted or {})
    rows = [
        table.agg(F.count("*").alias("row_count"), F.count_if(conditions[name]).alias("counted")).select(F.lit(name).alias("table_name"), "*")
        for name, table in written.items()
    ]
    reduce(DataFrame.unionByName, rows).coalesce(1).write.mode("errorifexists").parquet(f"{folder}/{SUMMARY}")
    return number


def read_release(spark: SparkSession, root: str, table: str = SUMMARY, number: int | None = None) -> DataFrame:
    """A table of the latest finished release, or of release ``number``; without a name, its summary."""
    finished = releases(spark, root)
    if not finished or number is not None and number not in finished:
        raise FileNotFoundError(f"no finished release under {root}")
    return spark.read.parquet(f"{release_folder(root, number or finished[-1])}/{table}")
