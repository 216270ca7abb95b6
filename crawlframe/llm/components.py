"""Connected components of a link table, by joins that each halve the remaining distances."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlframe.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Per node of ``links (a, b)``, the smallest node reachable from it: ``node, component``.

    Every round a node takes the smallest label among its neighbours, passes
    that on to the node it was labelled with before, and then takes its
    label's own label.  Distances shrink geometrically, so long chains need
    few rounds.  Labels only ever fall: the loop ends when their sum stands
    still.  Nodes are integers; links may repeat and point either way, and
    links with a null end are ignored.
    """
    pairs = links.where("a is not null and b is not null and a <> b").select("a", "b")
    edges = materialize(pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = materialize(
        edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b")).select("node", F.least("node", "b").alias("label"))
    )
    total = label_sum(labels)
    while total is not None:
        offers = edges.join(labels.withColumnRenamed("node", "b"), "b").select(F.col("a").alias("node"), "label")
        best = offers.groupBy("node").agg(F.min("label").alias("offer"))
        seen = labels.join(best, "node").select("node", "label", F.least("label", "offer").alias("best"))
        hooks = seen.where("best < label").select(F.col("label").alias("node"), F.col("best").alias("label"))
        hooked = (
            seen.select("node", F.col("best").alias("label")).unionByName(hooks).groupBy("node").agg(F.min("label").alias("label"))
        )
        hooked = materialize(hooked)
        parents = hooked.select(F.col("node").alias("label"), F.col("label").alias("parent"))
        labels = materialize(hooked.join(parents, "label").select("node", F.col("parent").alias("label")))
        before, total = total, label_sum(labels)
        if total == before:
            break
    return labels.withColumnRenamed("label", "component")


def label_sum(labels: DataFrame):
    return labels.agg(F.sum(F.col("label").cast("decimal(38,0)"))).first()[0]
