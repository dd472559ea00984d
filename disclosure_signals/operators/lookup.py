"""Dimension lookups: many-to-one left joins against replaceable tables."""

from __future__ import annotations

from pyspark.sql import DataFrame


def lookup_join(facts: DataFrame, dim: DataFrame, on, how: str = "left") -> DataFrame:
    """Join a dimension table of any size.

    Spark broadcasts it while its size is below
    ``spark.sql.autoBroadcastJoinThreshold`` and shuffles it beyond that, so
    nothing has to be counted first.
    """
    return facts.join(dim, on, how)
