"""A document corpus cleaned in stages, each written out before the next one reads it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.llm import benchmark_leaks, language, line_dedup, simhash, tokens
from crawlframe.llm.queries import read
from crawlframe.session import store, work_dir


def set_aside(docs: DataFrame, used: list[str]) -> DataFrame:
    """The ``used`` columns, with all others packed into one, so that no name of theirs can clash with an operator's."""
    others = [F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(docs.columns)]
    return docs.select(*used, F.struct(F.lit(0).alias("at"), *[o for c, o in zip(docs.columns, others) if c not in used]).alias("others"))


def put_back(rows: DataFrame, docs: DataFrame, used: list[str]) -> DataFrame:
    """The columns of ``docs`` again, those ``used`` as they are now."""
    return rows.select(*[F.col(c if c in used else f"others.c{i}").alias(c) for i, c in enumerate(docs.columns)])


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a recognisable language; a missing ``lang`` is filled in."""
    used = ["text", "lang"]
    named = language.add_languages(set_aside(docs, used), language.fit_languages(docs)).where(F.col("lang_pred") != language.UNKNOWN)
    return put_back(named.withColumn("lang", F.coalesce("lang", "lang_pred")), docs, used)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep repeated lines only in the first document that holds them."""
    used = ["doc_id", "text", "n_chars"]
    kept = line_dedup.drop_repeated_lines(set_aside(docs, used))
    return put_back(kept.withColumn("n_chars", F.length("text").cast("long")), docs, used)


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of every SimHash group."""
    kept = simhash.keep_one_of_each_group(docs, simhash.simhash_groups(docs))
    return kept.select(*[F.col(f"`{c}`") for c in docs.columns])


def drop_leaked_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    # Stored first: the few ids found are then joined without shuffling or sorting the texts beside the search.
    leaks = store(benchmark_leaks.find_leaks(docs, read(spark, tables_dir, "benchmark")).select("doc_id").distinct())
    return docs.join(leaks, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every remaining document's token ids with the text decoded from them."""
    model = tokens.default_model()
    # Stored between the two steps: run as one, each task would hold two Python workers with their texts at once.
    return tokens.decode_tokens(store(tokens.encode_texts(docs, model)), model)


STAGES = [
    ("language", keep_known_languages),
    ("repeated lines", drop_repeated_lines),
    ("near-duplicates", keep_one_near_duplicate),
    ("benchmark leaks", drop_leaked_benchmarks),
    ("tokens", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; what each returns is written as Parquet and read again."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
