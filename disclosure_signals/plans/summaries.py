"""Stored summaries of Gold that follow it month by month.

Each month of Gold has its own counts and sums per group, together with a mark
of the Silver files behind them.  A refresh compares the marks with stored
Silver and redoes only the months that differ, so it is the same whether a run
comes first, again, or after one that stopped half-way.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import gold as G
from ..sources import layers as LY

SUMS_SCHEMA = ("summary string, trading_signal string, group_name string, filing_count bigint, "
               "confidence_sum bigint, severity_sum bigint, source string, filing_year int, filing_month int")


def month_sums(gold: DataFrame) -> DataFrame:
    """Filings and sums of confidence (in ten-thousandths) and severity per month, for both summaries."""
    groups = F.explode(F.array(
        F.struct(F.lit("signal_summary").alias("summary"), F.col("recommended_action").alias("group_name")),
        F.struct(F.lit("sector_intelligence").alias("summary"), F.col("sector_relevance").alias("group_name"))))
    return gold.select(*LY.PARTITION_COLUMNS, "trading_signal", "sentiment_confidence", "severity_score",
                       groups.alias("group")) \
        .groupBy(*LY.PARTITION_COLUMNS, "group.summary", "trading_signal", "group.group_name").agg(
            F.count(F.lit(1)).alias("filing_count"),
            F.sum(F.round(F.col("sentiment_confidence") * 10_000).cast("bigint")).alias("confidence_sum"),
            F.sum("severity_score").alias("severity_sum"))


def _read_sums(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(SUMS_SCHEMA).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], SUMS_SCHEMA)


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    """Both stored summaries: filings, mean confidence in percent and mean severity of each group."""
    count = F.sum("filing_count")
    return _read_sums(spark, path).groupBy("summary", "trading_signal", "group_name").agg(
        count.alias("filing_count"), (F.sum("confidence_sum") / 100 / count).alias("avg_confidence_pct"),
        (F.sum("severity_sum") / count).alias("avg_severity"))


def refresh(spark: SparkSession, silver_path: str, responses: DataFrame, gold_path: str, sums_path: str) -> list[tuple]:
    """Bring stored Gold and its summaries in step with stored Silver; returns the months that were redone.

    Only those months are read and written.  A month's sums are replaced after
    its Gold rows, so a run that stops in between is made up for by the next.
    """
    months = list(LY.PARTITION_COLUMNS)
    now = LY.stored_months(spark, silver_path).select(*months, F.md5(F.array_join("files", ",")).alias("now"))
    then = _read_sums(spark, sums_path).groupBy(*months).agg(F.max("source").alias("then"))
    stale = [(r[0], r[1], r["now"]) for r in now.join(then, months, "full")
             .where(~F.col("now").eqNullSafe(F.col("then"))).orderBy(*months).collect()]  # one row a month
    if not stale:
        return []
    marks = spark.createDataFrame(stale, "filing_year int, filing_month int, source string")
    silver = spark.read.parquet(silver_path).join(F.broadcast(marks), months, "left_semi")
    LY.replace_months(G.silver_to_gold(silver, responses, salt_col="path"), gold_path, marks)
    gold = LY.read_gold(spark, gold_path).join(F.broadcast(marks), months, "left_semi")
    LY.replace_months(month_sums(gold).join(F.broadcast(marks), months), sums_path, marks)
    return [month[:2] for month in stale]
