"""The batch jobs' printed reports, returned as DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.rounding import mean_4dp
from ..operators.gold import with_gold
from ..operators.silver import with_silver
from .ranking import top_k


def event_distribution(silver: DataFrame, n: int = 20) -> DataFrame:
    """Silver filings by event type, rule sentiment and severity; most severe, then most frequent."""
    counts = silver.groupBy("event_type", "preliminary_sentiment", "severity_score") \
        .agg(F.count(F.lit(1)).alias("filing_count"))
    order = [F.col("severity_score").desc(), F.col("filing_count").desc(), F.col("event_type").asc(),
             F.col("preliminary_sentiment").asc()]
    return top_k(counts, order, n, ["event_type", "preliminary_sentiment", "severity_score", "filing_count"])


def top_high_severity(silver: DataFrame, n: int = 20) -> DataFrame:
    """The most severe high-severity Silver filings."""
    order = [F.col("severity_score").desc(), F.col("filing_id").asc(), F.col("company_name").asc(),
             F.col("event_type").asc(), F.col("filed_date").asc()]
    return top_k(silver.where(F.col("is_high_severity")), order, n,
                 ["filing_id", "company_name", "event_type", "severity_score",
                  "preliminary_sentiment", "filed_date"])


def sentiment_distribution(gold: DataFrame) -> DataFrame:
    """Gold filings by trading signal and label, with mean confidence (4 decimals)."""
    return gold.groupBy("trading_signal", "sentiment_label").agg(
        F.count(F.lit(1)).alias("filing_count"),
        mean_4dp(F.col("sentiment_confidence")).alias("avg_confidence"))


def top_bearish(gold: DataFrame, n: int = 20) -> DataFrame:
    """Strongest high-severity bearish signals."""
    rows = gold.where((F.col("trading_signal") == "BEARISH") & (F.col("severity_score") >= 4))
    order = [F.col("severity_score").desc(), F.col("sentiment_confidence").desc(),
             F.col("filing_id").asc(), F.col("company_name").asc()]
    return top_k(rows, order, n, ["filing_id", "company_name", "event_type", "severity_score",
                                  "sentiment_label", "sentiment_confidence", "recommended_action"])


def top_bullish(gold: DataFrame, n: int = 10) -> DataFrame:
    """Most confident bullish signals."""
    rows = gold.where(F.col("trading_signal") == "BULLISH")
    order = [F.col("sentiment_confidence").desc(), F.col("filing_id").asc(), F.col("company_name").asc()]
    return top_k(rows, order, n, ["filing_id", "company_name", "event_type",
                                  "sentiment_confidence", "recommended_action"])


def immediate_review(gold: DataFrame, n: int = 20) -> DataFrame:
    """Filings whose recommended action is IMMEDIATE_REVIEW, by filing id."""
    rows = gold.where(F.col("recommended_action") == "IMMEDIATE_REVIEW")
    order = [F.col("filing_id").asc(), F.col("company_name").asc(), F.col("filed_date").asc()]
    return top_k(rows, order, n, ["filing_id", "company_name", "event_type", "filed_date",
                                  "trading_signal", "sentiment_confidence"])


def stage_counts_one_pass(attached: DataFrame) -> DataFrame:
    """Stage counts from parsed documents joined to their latest responses, in one aggregation.

    Gold has exactly one row per accepted document (a left join on a unique
    key), so accepted rows after the join are both the Silver and the Gold
    count; scored rows also carry a classifier label.
    """
    accepted = F.col("reject_reason").isNull()
    totals = attached.agg(
        F.count(F.lit(1)).alias("scanned"),
        F.count_if(~accepted).alias("rejected"),
        F.count_if(accepted).alias("silver"),
        F.count_if(accepted).alias("gold"),
        F.count_if(accepted & F.col("_resp_label").isNotNull()).alias("scored"))
    stages = F.array(*[F.struct(F.lit(s).alias("stage"), F.col(s).alias("row_count"))
                       for s in ("scanned", "rejected", "silver", "gold", "scored")])
    return totals.select(F.inline(stages))


# Equivalent SQL (DuckDB dialect) for the reports, over the input tables.
EVENT_DISTRIBUTION_SQL = with_silver("""
, c AS (SELECT event_type, preliminary_sentiment, severity_score, count(*) AS filing_count
        FROM silver GROUP BY event_type, preliminary_sentiment, severity_score)
SELECT CAST(row_number() OVER (ORDER BY severity_score DESC, filing_count DESC, event_type,
                                        preliminary_sentiment) AS INTEGER) AS rank,
       event_type, preliminary_sentiment, severity_score, filing_count
FROM c ORDER BY rank LIMIT 20
""")

TOP_HIGH_SEVERITY_SQL = with_silver("""
SELECT CAST(row_number() OVER (ORDER BY severity_score DESC, filing_id, company_name, event_type,
                                        filed_date) AS INTEGER) AS rank,
       filing_id, company_name, event_type, severity_score, preliminary_sentiment, filed_date
FROM silver WHERE is_high_severity ORDER BY rank LIMIT 20
""")

SENTIMENT_DISTRIBUTION_SQL = with_gold("""
SELECT trading_signal, sentiment_label, count(*) AS filing_count,
       CAST((sum(CAST(round(sentiment_confidence * 10000) AS BIGINT)) * 2 + count(*)) // (count(*) * 2)
            AS DOUBLE) / 10000 AS avg_confidence
FROM gold GROUP BY trading_signal, sentiment_label
""")

TOP_BEARISH_SQL = with_gold("""
SELECT CAST(row_number() OVER (ORDER BY severity_score DESC, sentiment_confidence DESC, filing_id,
                                        company_name) AS INTEGER) AS rank,
       filing_id, company_name, event_type, severity_score, sentiment_label, sentiment_confidence,
       recommended_action
FROM gold WHERE trading_signal = 'BEARISH' AND severity_score >= 4 ORDER BY rank LIMIT 20
""")

TOP_BULLISH_SQL = with_gold("""
SELECT CAST(row_number() OVER (ORDER BY sentiment_confidence DESC, filing_id, company_name) AS INTEGER) AS rank,
       filing_id, company_name, event_type, sentiment_confidence, recommended_action
FROM gold WHERE trading_signal = 'BULLISH' ORDER BY rank LIMIT 10
""")

IMMEDIATE_REVIEW_SQL = with_gold("""
SELECT CAST(row_number() OVER (ORDER BY filing_id, company_name, filed_date) AS INTEGER) AS rank,
       filing_id, company_name, event_type, filed_date, trading_signal, sentiment_confidence
FROM gold WHERE recommended_action = 'IMMEDIATE_REVIEW' ORDER BY rank LIMIT 20
""")
