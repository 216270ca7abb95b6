"""Gapless page runs and per-key limits."""

from pyspark.sql import functions as F

from crawlframe.operators import paging as P


def run(spark, rows, start=1):
    df = spark.createDataFrame(rows, "k string, page_num int, status string")
    out = P.gapless_run(df, ["k"], start, F.col("status") == "ok")
    return sorted((r["k"], r["page_num"]) for r in out.collect())


def test_stops_before_first_non_ok(spark):
    assert run(spark, [("a", 1, "ok"), ("a", 2, "ok"), ("a", 3, "end"), ("a", 4, "ok")]) == [("a", 1), ("a", 2)]


def test_stops_at_first_gap(spark):
    assert run(spark, [("a", 1, "ok"), ("a", 2, "ok"), ("a", 4, "ok")]) == [("a", 1), ("a", 2)]


def test_missing_start_keeps_nothing(spark):
    assert run(spark, [("a", 2, "ok"), ("a", 3, "ok"), ("b", 1, "ok")]) == [("b", 1)]


def test_start_page_column(spark):
    df = spark.createDataFrame(
        [("r1", 1, 2), ("r1", 2, 2), ("r1", 3, 2), ("r2", 1, 1), ("r2", 3, 1)], "k string, page_num int, p int"
    )
    out = sorted((r["k"], r["page_num"]) for r in P.gapless_run(df, ["k"], F.col("p")).collect())
    assert out == [("r1", 2), ("r1", 3), ("r2", 1)]


def test_first_n_per_key(spark):
    df = spark.createDataFrame([("a", 2, 0), ("a", 1, 1), ("a", 1, 0), ("b", 5, 5)], "k string, page_num int, pos int")
    out = P.first_n(df, ["k"], ["page_num", "pos"], 2).collect()
    assert sorted((r["k"], r["seq"], r["page_num"], r["pos"]) for r in out) == [
        ("a", 1, 1, 0), ("a", 2, 1, 1), ("b", 1, 5, 5)
    ]


def test_total_before_across_blocks(spark):
    rows = [("r", 1, 2), ("r", 2, 0), ("r", 3, 2), ("r", 4, 3), ("r", 7, 1), ("s", 1, 9)]
    pages = spark.createDataFrame(rows, "k string, page_num int, n long")
    for block in (1, 2, 1024):
        out = P.total_before(pages, ["k"], "n", "before", block=block).collect()
        assert sorted((r["k"], r["page_num"], r["n"], r["before"]) for r in out) == [
            ("r", 1, 2, 0), ("r", 2, 0, 2), ("r", 3, 2, 2), ("r", 4, 3, 4), ("r", 7, 1, 7), ("s", 1, 9, 0)
        ]
