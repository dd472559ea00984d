"""Top-k helper: sort, limit and number the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: list[Column], n: int, columns: list[str]) -> DataFrame:
    """The first ``n`` rows in ``order`` with ``rank`` 1..n.

    ``orderBy().limit()`` plans as a per-partition top-k followed by one small
    merge (TakeOrderedAndProject), so no full sort of the input happens.  The
    rank is numbered over the at most ``n`` surviving rows.
    """
    head = df.orderBy(*order).limit(n)
    ranked = head.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", *columns)
