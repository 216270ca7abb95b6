"""A word index over the stored videos, and video searches answered from it.

The index lists the videos that hold a word in their title, tags or
categories, and for every piece of up to three characters the words that
hold it.  A searched term is looked up by its rarest piece among the words,
so a few partitions of the index are read instead of every text.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crawlframe.jobs.searches import video_catalogue
from crawlframe.plans import requests as RQ
from crawlframe.session import materialize, ship_package, work_dir
from crawlframe.site import MEDIA_SITE, SiteConfig
from crawlframe.sources.tables import crawled_pages, search_requests

PIECE_CHARS = 3
PAGE_VIDEOS = 40
PARTITIONS = 64
# Videos that are searched together, and searches that one task answers for them.
BLOCK = 2**15
GROUP_SEARCHES = 2**16
# Marks a production among search terms; no word holds a space.
FACET = " "
# What each sort code orders by, largest first.
MEASURES = {"mv": "accurate_views", "tr": "rating", "lg": "duration_s", "mr": "upload_day", "cm": "upload_day"}


def pieces(texts: str) -> Column:
    """Every piece of up to three characters without white space in an array of texts."""
    of_text = (
        f"flatten(transform(sequence(1, least({PIECE_CHARS}, length(t))), n -> transform(sequence(1, length(t) - n + 1), i -> substr(t, i, n))))"
    )
    found = F.expr(f"flatten(transform(filter({texts}, t -> t != ''), t -> {of_text}))")
    return F.array_distinct(F.filter(found, lambda p: ~p.rlike(r"\s")))


def partition_of(piece: Column | str) -> Column:
    return F.pmod(F.xxhash64(piece), F.lit(PARTITIONS)).cast("int")


def words_in(text: Column) -> Column:
    """The distinct words of a text in lower case, in order."""
    return F.array_sort(F.array_distinct(F.filter(F.split(F.lower(text), r"\s+"), lambda w: w != "")))


def write_search_index(videos: DataFrame, root: str) -> None:
    """Write the index of ``videos`` (as in :func:`video_catalogue`) to the new folder ``root``."""
    spark = videos.sparkSession
    none = F.array().cast("array<string>")
    texts = F.concat(F.array("title"), F.coalesce("tags", none), F.coalesce("categories", none))
    rows = videos.where("video_key is not null").select(
        "video_key", "title", "production", "accurate_views", "rating", "duration_s", F.unix_date("upload_date").alias("upload_day"),
        words_in(F.array_join(texts, " ")).alias("words"),
    )
    rows.write.parquet(f"{root}/videos")
    held = spark.read.parquet(f"{root}/videos").select(F.explode("words").alias("word"), "video_key").withColumn("part", partition_of("word"))
    # A common word is spread over several files of its partition.
    held.repartition("part", F.pmod(F.xxhash64("video_key"), F.lit(4))).sortWithinPartitions("part", "word").write.partitionBy("part").parquet(f"{root}/words")
    known = spark.read.parquet(f"{root}/words").select("word").distinct()
    parts = known.select(F.explode(pieces("array(word)")).alias("piece"), "word").withColumn("part", partition_of("piece"))
    parts.repartition("part").sortWithinPartitions("part", "piece").write.partitionBy("part").parquet(f"{root}/pieces")
    uses = spark.read.parquet(f"{root}/pieces").groupBy("part", "piece").agg(F.count("*").alias("uses"))
    uses.repartition("part").write.partitionBy("part").parquet(f"{root}/uses")


def read_parts(spark: SparkSession, root: str, table: str, wanted: DataFrame) -> DataFrame:
    """The rows of an index table in the partitions that ``wanted`` names; others are not read."""
    parts = [r["part"] for r in wanted.select("part").distinct().collect()]
    return spark.read.parquet(f"{root}/{table}").where(F.col("part").isin(parts))


def words_with(spark: SparkSession, root: str, terms: DataFrame) -> DataFrame:
    """``term, word, part`` for every word of the index that holds a ``term``, found by the term's rarest piece."""
    longest = F.least(F.lit(PIECE_CHARS), F.length("term"))
    # Longer pieces are rarer.
    of_terms = terms.select("term", longest.alias("chars"), F.explode(pieces("array(term)")).alias("piece")).where("length(piece) = chars")
    of_terms = materialize(of_terms.withColumn("part", partition_of("piece")))
    uses = read_parts(spark, root, "uses", of_terms)
    rarest = of_terms.join(uses, ["part", "piece"]).groupBy("term").agg(F.min_by(F.struct("part", "piece"), F.struct("uses", "piece")).alias("p"))
    rarest = materialize(rarest.select("term", "p.*"))
    near = rarest.join(read_parts(spark, root, "pieces", rarest), ["part", "piece"])
    return near.where(F.col("word").contains(F.col("term"))).select("term", "word", partition_of("word").alias("part"))


def ranked_blocks(spark: SparkSession, root: str, searches: DataFrame) -> DataFrame:
    """``sort, block, place, video_key, terms``: all videos in every order asked for, cut into blocks.

    ``terms`` are the hashes of the searched terms that the video fulfils.
    Blocks and the places inside them follow the order.
    """
    terms = materialize(searches.select(F.explode("terms").alias("term")).distinct())
    words = materialize(words_with(spark, root, terms.where(~F.col("term").startswith(FACET))))
    videos = spark.read.parquet(f"{root}/videos").drop("title", "words")
    by_word = read_parts(spark, root, "words", words).join(words.drop("part"), "word").select("video_key", "term")
    by_facet = videos.select("video_key", F.concat(F.lit(FACET), "production").alias("term")).join(terms, "term", "left_semi")
    fulfilled = by_word.unionByName(by_facet.select("video_key", "term")).groupBy("video_key").agg(F.collect_set(F.xxhash64("term")).alias("terms"))
    sorts = [r["sort"] for r in searches.select("sort").distinct().collect()]
    measures = [F.struct(F.lit(s).alias("sort"), (F.col(s) if s in MEASURES.values() else F.lit(None)).cast("long").alias("measure")) for s in sorts]
    none = F.array().cast("array<long>")
    rows = videos.join(fulfilled, "video_key", "left").select("video_key", F.coalesce("terms", none).alias("terms"), F.inline(F.array(*measures)))
    order = ["sort", F.desc_nulls_last("measure"), "video_key"]
    # Row ids grow along the order, and those of a partition start at a multiple of the block size.
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id())
    return materialize(placed.select("sort", F.expr(f"at div {BLOCK}").alias("block"), F.expr(f"at % {BLOCK}").cast("int").alias("place"), "video_key", "terms"))


def matcher(block: pa.Table) -> Callable[[list[int]], int]:
    """A function from search terms to the places of the block's videos that fulfil all of them, as the bits of a number."""
    place, lists = block["place"].to_numpy(), block["terms"].combine_chunks()
    terms = lists.flatten().to_numpy()
    order = np.argsort(terms, kind="stable")
    terms, holders = terms[order], np.repeat(place, lists.value_lengths().to_numpy())[order]

    def bits(places: np.ndarray) -> int:
        held = np.zeros(BLOCK, dtype=bool)
        held[places] = True
        return int.from_bytes(np.packbits(held, bitorder="little").tobytes(), "little")

    @lru_cache(maxsize=4096)
    def holding(term: int) -> int:
        return bits(holders[np.searchsorted(terms, term, "left") : np.searchsorted(terms, term, "right")])

    everything = bits(place)
    return lambda wanted: reduce(lambda found, term: found & holding(term), wanted, everything)


def count_matches(block: pa.Table, searches: pa.Table) -> pa.Table:
    """How many videos of the block each search finds."""
    find = matcher(block)
    counts = [find(terms).bit_count() for terms in searches["terms"].to_pylist()]
    return searches.select(["search_id", "block"]).append_column("n", pa.array(counts, pa.int64()))


def pick_matches(block: pa.Table, requests: pa.Table) -> pa.Table:
    """The videos of the block from match number ``first`` up to, not including, ``last`` of each request."""
    find, keys = matcher(block), dict(zip(block["place"].to_pylist(), block["video_key"].to_pylist()))
    rows = []
    for r in requests.to_pylist():
        held = np.frombuffer(find(r["terms"]).to_bytes(BLOCK // 8, "little"), dtype=np.uint8)
        places = np.flatnonzero(np.unpackbits(held, bitorder="little"))[r["first"] : r["last"]]
        rows += [(r["request_id"], r["seq"] + i, keys[place], r["matches"]) for i, place in enumerate(places.tolist())]
    kinds = {"request_id": pa.int64(), "seq": pa.int32(), "video_key": pa.string(), "matches": pa.int64()}
    return pa.table([pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds.values())], names=list(kinds))


def answer_requests(spark: SparkSession, root: str, requests: DataFrame) -> DataFrame:
    """Each request's page of results: ``request_id, seq, video_key, title, matches``.

    ``requests`` has ``request_id, search, facet, sort_code, page, quantity``.
    Every word of ``search`` must occur in the title, a tag or a category,
    whatever its case; the production must be ``facet`` unless that is NULL.
    Equal searches are answered once.  Matches are first only counted, block
    by block in the order asked for, and then read from the blocks that a
    request's page lies in, so they are never stored or sorted.
    """
    ship_package(spark)
    facet = F.when(F.col("facet").isNotNull(), F.array(F.concat(F.lit(FACET), "facet"))).otherwise(F.array().cast("array<string>"))
    sort = F.coalesce(*[F.when(F.col("sort_code") == code, F.lit(column)) for code, column in MEASURES.items()], F.lit("video_key"))
    least_one = lambda c: F.greatest(F.coalesce(F.col(c), F.lit(1)), F.lit(1)).cast("long")
    asked = requests.select(
        "request_id", sort.alias("sort"), F.concat(words_in(F.coalesce("search", F.lit(""))), facet).alias("terms"),
        (PAGE_VIDEOS * (least_one("page") - 1)).alias("skipped"), least_one("quantity").alias("wanted"),
    )
    asked = materialize(asked)
    searches = materialize(asked.select("sort", "terms").distinct().withColumn("search_id", F.monotonically_increasing_id()))
    blocks = ranked_blocks(spark, root, searches)
    hashed = F.transform("terms", lambda t: F.xxhash64(t)).alias("terms")
    groups = searches.count() // GROUP_SEARCHES + 1
    everywhere = searches.select("search_id", "sort", hashed, F.pmod("search_id", F.lit(groups)).alias("part")).join(
        blocks.select("sort", F.col("block").alias("block")).distinct(), "sort"
    )
    for_all = blocks.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))).alias("part"))
    key = ["sort", "block", "part"]
    counts = for_all.drop("video_key").groupBy(*key).cogroup(everywhere.groupBy(*key)).applyInArrow(count_matches, "search_id long, block long, n long")
    of_search = Window.partitionBy("search_id")
    upto = F.sum("n").over(of_search.orderBy("block"))
    counts = counts.where("n > 0").select("search_id", "block", "n", (upto - F.col("n")).alias("before"), F.sum("n").over(of_search).alias("matches"))
    pages = asked.join(searches, ["sort", "terms"]).join(counts, "search_id").where("before < skipped + wanted and before + n > skipped")
    pages = pages.select(
        "request_id", "sort", "block", hashed, "matches", F.greatest(F.col("skipped") - F.col("before"), F.lit(0)).alias("first"),
        F.least(F.col("skipped") + F.col("wanted") - F.col("before"), "n").alias("last"),
        (F.greatest(F.col("before") - F.col("skipped"), F.lit(0)) + 1).alias("seq"),
    )
    pages = materialize(pages)
    needed = blocks.join(pages.select("sort", "block").distinct(), ["sort", "block"], "left_semi")
    rows = needed.groupBy("sort", "block").cogroup(pages.groupBy("sort", "block")).applyInArrow(pick_matches, "request_id long, seq int, video_key string, matches long")
    titles = spark.read.parquet(f"{root}/videos").select("video_key", "title")
    return rows.join(titles, "video_key").select("request_id", "seq", "video_key", "title", "matches")


def answer_video_searches(spark: SparkSession, tables_dir: str, site: SiteConfig = MEDIA_SITE) -> DataFrame:
    """Every user's video search answered from an index of the stored videos, fetched result pages or not."""
    root = work_dir(spark, "search-index")
    write_search_index(video_catalogue(crawled_pages(spark, tables_dir), site), root)
    requests = RQ.planned(search_requests(spark, tables_dir), site).where(F.col("kind") == "videos")
    return answer_requests(spark, root, requests)
