"""Connected components of a large edge list."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) for every id in ``edges`` (a, b); the component is its smallest id.

    Every round takes the smallest label among neighbours and then the label
    of that label, so long chains shrink in a logarithmic number of rounds.
    Rounds are cut by reliable checkpoints; the driver sees one count a round.
    """
    both = edges.select("a", "b").union(edges.select("b", "a")).where("a != b").distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("component")) \
        .select("id", F.least("id", "component").alias("component")).checkpoint()
    for _ in itertools.count():
        seen = both.join(labels, both["b"] == labels["id"]).groupBy("a").agg(F.min("component").alias("seen"))
        stepped = labels.join(seen, labels["id"] == seen["a"]).select(
            "id", F.col("component").alias("before"), F.least("component", "seen").alias("component"))
        hop = labels.select(F.col("id").alias("via"), F.col("component").alias("hop"))
        moved = stepped.join(hop, stepped["component"] == hop["via"]).select(
            "id", "before", F.least("component", "hop").alias("component")).checkpoint()
        labels = moved.select("id", "component")
        if moved.where("component < before").isEmpty():
            return labels
