"""Running totals over rows in a global order, without one task that sees them all."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import scratch_path


def running_totals(rows: DataFrame, order: list[str], value: str, within: str | None = None) -> DataFrame:
    """``rows`` plus ``before``: the sum of ``value`` over all earlier rows, of the same ``within`` if given.

    Rows are dealt into ranges of ``order`` and stored.  Each range adds up its
    own rows, and a table of one row per range (and ``within``) holds what the
    ranges before it come to.  A large group spreads over many ranges; null
    sorts first, and rows equal in ``order`` stand in either order.
    """
    staged = scratch_path(rows.sparkSession, "running")
    rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).write.parquet(staged)
    stored = rows.sparkSession.read.parquet(staged)
    group = [within] if within else []
    key = [F.col("_group")] if within else []
    sums = stored.groupBy("_range", *group).agg(F.sum(value).alias("_sum")) \
        .withColumnsRenamed({"_range": "_of", **({within: "_group"} if within else {})})
    earlier = Window.partitionBy(*key).orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("_of", *key, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_earlier"))
    here = Window.partitionBy("_range", *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    same = F.col("_range") == F.col("_of")
    if within:
        same &= F.col(within).eqNullSafe(F.col("_group"))
    return stored.withColumn("_here", F.coalesce(F.sum(value).over(here), F.lit(0))).join(offsets, same) \
        .select(*rows.columns, (F.col("_earlier") + F.col("_here")).alias("before"))
