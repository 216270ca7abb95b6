"""Jobs over the tables of a folder, one function of ``(spark, tables_dir)`` each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.llm import benchmark_leaks, embeddings, fill_in_middle, html_text, language, licenses, line_dedup, line_quality, personal_data, quality, simhash, tokens
from crawlframe.session import materialize
from crawlframe.sources.tables import table_path


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def embedding_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding with its number of close neighbours and the group it belongs to."""
    return embeddings.similar_vectors(read(spark, tables_dir, "embeddings"))


def simhash_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its 64-bit fingerprint and its group of near-duplicates."""
    return simhash.simhash_groups(read(spark, tables_dir, "documents"))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: lines, lines dropped as repeats of an earlier document, and a digest of the text that stays."""
    kept = line_dedup.drop_repeated_lines(read(spark, tables_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token ids, their number, and the text decoded from them."""
    model = tokens.default_model()
    encoded = tokens.encode_texts(read(spark, tables_dir, "documents"), model)
    return tokens.decode_tokens(encoded, model).select("doc_id", F.size("tokens").cast("long").alias("n_tokens"), "tokens", "text")


def license_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that is, or holds a line that is, a known licence statement."""
    return licenses.find_licenses(read(spark, tables_dir, "documents"), licenses.known_statements(spark))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page with its main text and the number of its characters."""
    found = html_text.extract_main_text(read(spark, tables_dir, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def held_out() -> Column:
    """Whether a document is kept from training: a fifth of them, by a hash of the id."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, learned from the labelled documents outside the held-out fifth."""
    docs = read(spark, tables_dir, "documents")
    model = language.fit_languages(docs.where(~held_out()))
    return language.identify_languages(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score, learned from the labels outside the held-out fifth."""
    stats = materialize(quality.document_statistics(read(spark, tables_dir, "documents"))).withColumnRenamed("id", "doc_id")
    labels = read(spark, tables_dir, "labels").where(~held_out() & F.col("quality").isin(0, 1))
    model = quality.fit_quality(stats.join(labels.select("doc_id", F.col("quality").alias("label")), "doc_id"))
    scored = quality.score_quality(stats.withColumnRenamed("doc_id", "id"), model).withColumnRenamed("id", "doc_id")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with its similarity and place there."""
    return benchmark_leaks.find_leaks(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's personal data: counts, a digest of the pattern matches, and all spans."""
    docs = read(spark, tables_dir, "documents")
    found = personal_data.find_personal_data(docs, personal_data.fit_entities(docs))
    counts = [f"n_{kind}" for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(F.encode("base", "UTF-8"), 256).alias("base_sha256"), "spans")


def fill_in_middle_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's cuts and form, with digests of the rearranged text and of the text rebuilt from it."""
    made = fill_in_middle.restore_texts(fill_in_middle.fill_in_middle(read(spark, tables_dir, "documents")), into="restored")
    digest = lambda column: F.sha2(F.col(column).cast("binary"), 256).alias(f"{column}_sha256")
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", digest("output"), digest("restored"))


def documents_by_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's counts and whether it stays, by fixed rules and by how many of its words are in content lines."""
    docs = read(spark, tables_dir, "documents")
    field = line_quality.fit_lines(docs, read(spark, tables_dir, "labels"), label_col="quality")
    return line_quality.judge_texts(docs, field)
