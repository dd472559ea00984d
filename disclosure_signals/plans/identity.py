"""Company identity resolution: connected components of company keys and folded names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.keys import company_key, fold_name


def name_key_edges(silver: DataFrame) -> DataFrame:
    """Distinct (key, folded name) pairs co-occurring in a filing, plus every folded name seen."""
    pairs = silver.select(company_key(F.col("cik")).alias("key"), "company_name").distinct()
    rows = pairs.select("key", fold_name(F.col("company_name")).alias("name"))
    usable_name = (F.col("name") != "") & (F.col("name") != "none")
    return rows.where(usable_name).distinct()


def _checkpointed(df: DataFrame) -> DataFrame:
    """Cut the lineage of an iteration (reliable checkpoint in spark.checkpoint.dir)."""
    return df.checkpoint(eager=True)


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest key reachable from each key.

    Each round moves labels key -> name -> key (two joins, two aggregations
    over the distinct edge list) and then lets every key adopt its label's
    own label (pointer jumping), so a long chain of linked names converges in
    a logarithmic number of rounds instead of one round per link.  Every
    round is checkpointed; the driver only sees one small count per round.
    """
    linked = edges.where(F.col("key").isNotNull())
    labels = _checkpointed(linked.select("key").distinct().withColumn("label", F.col("key")))
    while True:
        name_labels = linked.join(labels, "key").groupBy("name").agg(F.min("label").alias("label"))
        proposed = linked.join(name_labels, "name").groupBy("key").agg(F.min("label").alias("proposed"))
        stepped = labels.join(proposed, "key", "left").select(
            "key", F.least(F.col("label"), F.coalesce(F.col("proposed"), F.col("label"))).alias("label"),
            F.col("label").alias("_before"))
        hop = stepped.select(F.col("key").alias("_via"), F.col("label").alias("_hop"))
        jumped = stepped.join(hop, stepped["label"] == hop["_via"], "left").select(
            "key", F.least(F.col("label"), F.coalesce(F.col("_hop"), F.col("label"))).alias("label"),
            "_before")
        updated = _checkpointed(jumped.withColumn("_changed", F.col("label") < F.col("_before")).drop("_before"))
        changed = updated.where(F.col("_changed")).limit(1).count()
        labels = updated.drop("_changed")
        if changed == 0:
            return labels


def cik_name_components(silver: DataFrame) -> DataFrame:
    """Per folded name: its component's smallest key and the numbers of keys and names in it."""
    edges = name_key_edges(silver)
    edges = _checkpointed(edges)
    key_labels = connected_components(edges)
    name_component = edges.join(key_labels, "key", "left").groupBy("name") \
        .agg(F.min("label").alias("component_id"))
    key_counts = key_labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_keys"))
    name_counts = name_component.where(F.col("component_id").isNotNull()) \
        .groupBy("component_id").agg(F.count(F.lit(1)).alias("component_names"))
    return (name_component
            .join(key_counts, name_component["component_id"] == key_counts["label"], "left")
            .join(name_counts, "component_id", "left")
            .select(F.col("name").alias("folded_name"), "component_id",
                    F.coalesce("component_keys", F.lit(0)).cast("bigint").alias("component_keys"),
                    F.coalesce("component_names", F.lit(1)).cast("bigint").alias("component_names")))
