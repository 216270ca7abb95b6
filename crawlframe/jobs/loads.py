"""Whole data models loaded in one run: linked relational tables, and a property graph."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.jobs.catalogue import upsert_profile_catalogue
from crawlframe.jobs.graph import coappearance
from crawlframe.jobs.photos import extract_photo_urls, extract_preview_links
from crawlframe.jobs.profiles import directory_cards
from crawlframe.jobs.videos import cast_rows, key_details, list_rows, video_rows
from crawlframe.operators.profiles import PROFILE_FIELDS, complete
from crawlframe.session import materialize, work_dir
from crawlframe.site import MEDIA_SITE, SiteConfig
from crawlframe.sources.releases import Reference, publish, read_release
from crawlframe.sources.tables import crawled_pages


def pairs(rows: DataFrame, value: str) -> DataFrame:
    """Distinct pairs of video and value; NULL and empty values give none."""
    return rows.where(f"video_key is not null and {value} != ''").select("video_key", value).distinct()


def relational_tables(spark: SparkSession, tables_dir: str, site: SiteConfig = MEDIA_SITE) -> dict[str, DataFrame]:
    """The six linked tables by name; the detail pages are parsed once."""
    det = materialize(key_details(crawled_pages(spark, tables_dir), site))
    cast = pairs(cast_rows(det, site), "slug")
    known = upsert_profile_catalogue(spark, tables_dir, site).withColumnRenamed("name", "slug")
    named = cast.select("slug").distinct().join(known, "slug", "left_anti")
    photos = extract_preview_links(spark, tables_dir, site).select("album_url", "preview_url").distinct()
    return {
        "videos": video_rows(det),
        "profiles": known.unionByName(named, allowMissingColumns=True),
        "video_cast": cast,
        "video_tags": pairs(list_rows(det, "tags", "tag"), "tag"),
        "video_categories": pairs(list_rows(det, "categories", "category"), "category"),
        "photos": photos.join(extract_photo_urls(spark, tables_dir, site), "preview_url", "left").select("album_url", "preview_url", "photo_url"),
    }


def load_relational_model(spark: SparkSession, tables_dir: str, root: str | None = None, site: SiteConfig = MEDIA_SITE) -> DataFrame:
    """Publish videos, profiles, their links and photos as one release under ``root``; returns rows and incomplete rows per table.

    Incomplete are videos with an error, profiles known only from a cast list
    and photos without an image URL.
    """
    root = root or work_dir(spark, "relational-model")
    references = [Reference(table, "video_key", "videos", "video_key") for table in ("video_cast", "video_tags", "video_categories")]
    incomplete = {"videos": F.col("error").isNotNull(), "profiles": F.col("type").isNull(), "photos": F.col("photo_url").isNull()}
    number = publish(
        spark, root, relational_tables(spark, tables_dir, site), (*references, Reference("video_cast", "slug", "profiles", "slug")), incomplete
    )
    return read_release(spark, root, number=number).withColumnRenamed("counted", "incomplete")


NODES = ("profile", "video", "category", "tag")
RELATIONSHIPS = {
    "cast_in": ("profile", "video"), "in_category": ("video", "category"), "tagged": ("video", "tag"), "appears_with": ("profile", "profile"),
}


def graph_tables(spark: SparkSession, tables_dir: str, site: SiteConfig = MEDIA_SITE) -> dict[str, DataFrame]:
    """Nodes by label (``id, name``) and relationships by type (``from, to, weight``)."""
    crawled = crawled_pages(spark, tables_dir)
    det = materialize(key_details(crawled, site).select("video_key", "cast_c", "categories", "tags").where("video_key is not null"))
    entries = cast_rows(det, site).where("slug is not null")
    categories, tags = pairs(list_rows(det, "categories", "category"), "category"), pairs(list_rows(det, "tags", "tag"), "tag")
    carded = complete(directory_cards(crawled, site), PROFILE_FIELDS).select("name")
    names = {
        "profile": entries.select("slug").union(carded), "video": det.select("video_key"), "category": categories.select("category"), "tag": tags.select("tag"),
    }
    links = {
        "cast_in": entries.groupBy("slug", "video_key").agg(F.count("*").alias("weight")),
        "in_category": categories.select("video_key", "category", F.lit(1).cast("long").alias("weight")),
        "tagged": tags.select("video_key", "tag", F.lit(1).cast("long").alias("weight")),
        "appears_with": coappearance(entries),
    }
    node_id = lambda label, column: F.concat(F.lit(f"{label}:"), F.col(column))
    nodes = {label: df.toDF("name").distinct().select(node_id(label, "name").alias("id"), "name") for label, df in names.items()}
    ends = {
        kind: df.toDF("a", "b", "weight").select(node_id(RELATIONSHIPS[kind][0], "a").alias("from"), node_id(RELATIONSHIPS[kind][1], "b").alias("to"), "weight")
        for kind, df in links.items()
    }
    return nodes | ends


def load_graph_model(spark: SparkSession, tables_dir: str, root: str | None = None, site: SiteConfig = MEDIA_SITE) -> DataFrame:
    """Publish profiles, videos, categories and tags with all their relationships as one release under ``root``.

    Returns per label and relationship type the rows written and, for nodes,
    how many are isolated.  Ids carry their label, so a tag and a slug that
    look alike stay apart.
    """
    root = root or work_dir(spark, "graph-model")
    ends = [Reference(kind, end, label, "id") for kind, labels in RELATIONSHIPS.items() for end, label in zip(("from", "to"), labels)]
    number = publish(spark, root, graph_tables(spark, tables_dir, site), tuple(ends))
    linked = [read_release(spark, root, kind, number).select(F.explode(F.array("from", "to")).alias("id")) for kind in RELATIONSHIPS]
    nodes = [read_release(spark, root, label, number).select(F.lit(label).alias("part"), "id") for label in NODES]
    alone = reduce(DataFrame.unionByName, nodes).join(reduce(DataFrame.unionByName, linked), "id", "left_anti").groupBy("part").agg(F.count("*").alias("isolated"))
    summary = read_release(spark, root, number=number).withColumnRenamed("table_name", "part")
    kind = F.when(F.col("part").isin(*NODES), "node").otherwise("relationship")
    return summary.join(alone, "part", "left").select("part", kind.alias("kind"), "row_count", F.coalesce("isolated", F.lit(0).cast("long")).alias("isolated"))
