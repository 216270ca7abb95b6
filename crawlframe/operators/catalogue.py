"""Keyed catalogues merged from batches of fetches.

A catalogue is cut into buckets by its key.  Merging a batch skips fetches
seen before, reduces the rest per key and combines them with the rows that
are there; only buckets with new fetches are written again, into a new
version folder, and the version lists for every bucket which folder holds
it.  All reductions are commutative and associative, so the result does not
depend on batch order or size, and re-merging the same input changes nothing.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.session import materialize

VERSION = re.compile(r"^v=(\d{8})$")


def _versions(spark: SparkSession, root: str, committed: bool = True) -> list[int]:
    """Version numbers under ``root``: those whose list of buckets is complete, or all."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(root)
    fs = p.getFileSystem(conf)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        m = VERSION.match(st.getPath().getName())
        if m and (not committed or fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "buckets/_SUCCESS"))):
            out.append(int(m.group(1)))
    return sorted(out)


def version_folder(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v={version:08d}"


def latest(spark: SparkSession, root: str) -> tuple[int, dict[int, int]]:
    """The latest version, and for each of its buckets the version that wrote it (0: still empty)."""
    versions = _versions(spark, root)
    if not versions:
        return 0, {}
    rows = spark.read.parquet(f"{version_folder(root, versions[-1])}/buckets").collect()
    return versions[-1], {r["bucket"]: r["version"] for r in rows}


def read_part(spark: SparkSession, root: str, held: dict[int, int], part: str) -> DataFrame | None:
    """The rows of ``part`` in the buckets of ``held``; None if all of them are empty."""
    paths = [f"{version_folder(root, version)}/{part}/bucket={bucket}" for bucket, version in sorted(held.items()) if version]
    return spark.read.parquet(*paths) if paths else None


def read_catalogue(spark: SparkSession, root: str) -> DataFrame | None:
    return read_part(spark, root, latest(spark, root)[1], "catalogue")


def merge(
    spark: SparkSession,
    root: str,
    batch: DataFrame,
    key: str,
    winner: list[str],
    values: list[str],
    parse_winners=None,
    sums: tuple[str, ...] = (),
    largest: tuple[str, ...] = (),
    buckets: int = 32,
) -> int:
    """Merge one batch of fetch-level rows into the catalogue at ``root``.

    ``batch`` has ``fetch_id``, ``key``, ``fetched_at``, the ``winner`` ordering
    columns (larger wins) and, unless ``parse_winners`` is given, the
    ``values``; each of its rows counts once in ``fetches``, and all rows of
    one fetch must arrive in the same batch.  ``sums`` are added up per key;
    of the ``largest`` columns the largest value stays, so a struct that
    starts with a time keeps what came with the latest one.
    ``parse_winners(rows)`` may instead compute ``values`` for
    the winning rows only (``rows`` has ``fetch_id`` and ``key``), so the
    expensive extraction runs once per key and batch.  ``buckets`` counts
    when the catalogue is begun.  Returns the version number, the old one if
    the batch holds nothing new.
    """
    v, held = latest(spark, root)
    held = held or dict.fromkeys(range(buckets), 0)
    fresh = materialize(batch.withColumn("bucket", F.pmod(F.xxhash64(key), F.lit(len(held))).cast("int")))

    def touched() -> dict[int, int]:
        return {r["bucket"]: held[r["bucket"]] for r in fresh.select("bucket").distinct().collect()}

    seen = read_part(spark, root, touched(), "seen")
    if seen is not None:
        fresh = materialize(fresh.join(seen.withColumnRenamed("of_bucket", "bucket"), ["bucket", "fetch_id"], "left_anti"))
    open_ = touched()
    if not open_ and v:
        return v
    old, seen = read_part(spark, root, open_, "catalogue"), read_part(spark, root, open_, "seen")
    win = F.struct(*[F.col(c) for c in winner])
    reduced = fresh.groupBy(key).agg(
        F.count("*").alias("fetches"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        F.max_by(F.struct("fetch_id", *[c for c in values if parse_winners is None]), win).alias("w"),
        F.max(win).alias("win"),
        *[F.sum(c).alias(c) for c in sums],
        *[F.max(c).alias(c) for c in largest],
    )
    kept = (*sums, *largest)
    if parse_winners is None:
        reduced = reduced.select(
            key, "fetches", "first_seen", "last_seen", "win", *kept, *[F.col(f"w.{c}").alias(c) for c in values]
        )
    else:
        ids = reduced.select(key, F.col("w.fetch_id").alias("fetch_id"))
        parsed = parse_winners(ids)
        reduced = reduced.join(parsed.select(key, *values), key, "left").select(
            key, "fetches", "first_seen", "last_seen", "win", *kept, *values
        )
    if old is None:
        combined = reduced
    else:
        o = old.alias("o")
        n = reduced.alias("n")
        j = o.join(n, key, "full_outer")
        take_new = F.col("o.win").isNull() | (F.col("n.win").isNotNull() & (F.col("n.win") > F.col("o.win")))
        combined = j.select(
            key,
            (F.coalesce("o.fetches", F.lit(0)) + F.coalesce("n.fetches", F.lit(0))).alias("fetches"),
            F.least("o.first_seen", "n.first_seen").alias("first_seen"),
            F.greatest("o.last_seen", "n.last_seen").alias("last_seen"),
            F.when(take_new, F.col("n.win")).otherwise(F.col("o.win")).alias("win"),
            *[(F.coalesce(f"o.{c}", F.lit(0)) + F.coalesce(f"n.{c}", F.lit(0))).alias(c) for c in sums],
            *[F.greatest(f"o.{c}", f"n.{c}").alias(c) for c in largest],
            *[F.when(take_new, F.col(f"n.{c}")).otherwise(F.col(f"o.{c}")).alias(c) for c in values],
        )
    new_seen = fresh.select("fetch_id", F.col("bucket").alias("of_bucket")).distinct()
    if seen is not None:
        new_seen = seen.unionByName(new_seen)
    # A fresh version folder above every existing one, committed or not: a
    # merge never writes over earlier output, and readers see only committed
    # versions.
    nxt = max([v, *_versions(spark, root, committed=False)]) + 1
    target = version_folder(root, nxt)
    combined = combined.withColumn("bucket", F.pmod(F.xxhash64(key), F.lit(len(held))).cast("int"))
    new_seen = new_seen.withColumn("bucket", F.col("of_bucket"))
    for part, rows in (("catalogue", combined), ("seen", new_seen)):
        rows.repartition("bucket").write.mode("errorifexists").partitionBy("bucket").parquet(f"{target}/{part}")
    listed = [(bucket, nxt if bucket in open_ else version) for bucket, version in held.items()]
    spark.createDataFrame(listed, "bucket int, version int").coalesce(1).write.mode("errorifexists").parquet(f"{target}/buckets")
    return nxt
