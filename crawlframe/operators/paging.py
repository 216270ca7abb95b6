"""Pagination as joins and windows: gapless page runs and first-n selection.

A listing is read from a start page while consecutive pages exist; the
first missing number (or a page that is not ``ok``) ends it.  The run is
found with an anti-join on ``page_num + 1`` and a grouped minimum, so no
single task has to see a whole listing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def gapless_run(
    pages: DataFrame,
    keys: list[str],
    start: Column | int = 1,
    ok: Column | None = None,
    page_col: str = "page_num",
) -> DataFrame:
    """Rows of ``pages`` whose page number lies in the gapless run from ``start``.

    ``pages`` holds one row per (``keys``, ``page_col``).  ``start`` is a
    literal or a column constant within each key; pages before it are
    ignored.  A page for which ``ok`` is false ends the run and is not kept;
    so does the first missing number.  When the start page itself is missing
    nothing is kept for that key.
    """
    start_col = F.lit(start) if isinstance(start, int) else start
    ok_col = F.lit(True) if ok is None else F.coalesce(ok, F.lit(False))
    marked = pages.withColumn("_start", start_col).withColumn("_ok", ok_col)
    nums = marked.select(*keys, page_col, "_start").where(F.col(page_col) >= F.col("_start") - 1)
    after = nums.select(*keys, (F.col(page_col) - 1).alias(page_col))
    gaps = nums.join(after, [*keys, page_col], "left_anti").select(
        *keys, (F.col(page_col) + 1).alias("_end"), "_start"
    )
    bad = marked.where(~F.col("_ok")).select(*keys, F.col(page_col).alias("_end"), "_start")
    ends = (
        gaps.unionByName(bad)
        .where(F.col("_end") >= F.col("_start"))
        .groupBy(*keys)
        .agg(F.min("_end").alias("_end"))
    )
    has_start = marked.where(F.col(page_col) == F.col("_start")).select(*keys).distinct()
    return (
        marked.join(has_start, keys, "left_semi")
        .join(ends, keys)
        .where((F.col(page_col) >= F.col("_start")) & (F.col(page_col) < F.col("_end")))
        .drop("_start", "_ok", "_end")
    )


def number_rows(df: DataFrame, keys: list[str], order: list[Column | str], name: str = "seq") -> DataFrame:
    """1-based position of each row within its key, by ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))


def first_n(df: DataFrame, keys: list[str], order: list[Column | str], n: Column | int, name: str = "seq") -> DataFrame:
    """The first ``n`` rows of each key by ``order``, numbered from 1.

    A literal ``n`` lets Spark plan a group limit before the shuffle.
    """
    limit = F.lit(n) if isinstance(n, int) else n
    return number_rows(df, keys, order, name).where(F.col(name) <= limit)


def total_before(
    pages: DataFrame, keys: list[str], value: str, name: str, page_col: str = "page_num", block: int = 1024
) -> DataFrame:
    """``pages`` with ``name``, the sum of ``value`` over the key's earlier pages.

    A two-level prefix sum: page numbers fall into blocks of ``block``; block
    totals are summed in order per key (one row per block), and pages are
    summed in order within their block.  No window partition holds more than
    one block of pages or one row per block, however long a listing is.
    """
    blocked = pages.withColumn("_block", F.floor(F.col(page_col) / block))
    totals = blocked.groupBy(*keys, "_block").agg(F.sum(value).alias("_total"))
    earlier = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "_block", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(*keys, "_block").orderBy(page_col).rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("_offset") + F.coalesce(F.sum(value).over(within), F.lit(0))
    return blocked.join(offsets, [*keys, "_block"]).withColumn(name, before).drop("_block", "_offset")
