"""The four analytical views over Gold and the dashboard figures built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.rounding import mean_int, mean_percent_1dp, percent_1dp
from ..operators.gold import with_gold
from .ranking import top_k

INTELLIGENCE_COLUMNS = ["filing_id", "company_name", "event_type", "filed_date", "trading_signal",
                        "confidence_pct", "severity_score", "recommended_action"]
WATCHLIST_COLUMNS = INTELLIGENCE_COLUMNS + ["filing_url"]
SIGNALS = ("BULLISH", "BEARISH", "NEUTRAL", "WATCH")
DEFAULT_FEED_SIGNALS = ("BULLISH", "BEARISH")


def _confidence_pct():
    return percent_1dp(F.col("sentiment_confidence")).alias("confidence_pct")


def filing_intelligence(gold: DataFrame) -> DataFrame:
    """Every Gold filing with its signal, confidence in percent, severity and action."""
    return gold.select("filing_id", "company_name", "event_type", "filed_date", "trading_signal",
                       _confidence_pct(), "severity_score", "recommended_action")


def filtered_feed(gold: DataFrame, signals=DEFAULT_FEED_SIGNALS) -> DataFrame:
    """Filing intelligence rows with the chosen signals; an empty choice keeps every row."""
    feed = filing_intelligence(gold)
    chosen = list(signals or [])
    return feed.where(F.col("trading_signal").isin(*chosen)) if chosen else feed


def watchlist(gold: DataFrame, match: str = "any") -> DataFrame:
    """High-severity or bearish filings (``match='all'``: high-severity and bearish)."""
    high = F.col("is_high_severity")
    bearish = F.col("trading_signal") == "BEARISH"
    if match == "any":
        cond = high | bearish
    elif match == "all":
        cond = high & bearish
    else:
        raise ValueError("match must be 'any' or 'all'")
    return gold.where(cond).select("filing_id", "company_name", "event_type", "filed_date",
                                   "trading_signal", _confidence_pct(), "severity_score",
                                   "recommended_action", "filing_url")


def _measures():
    return [F.count(F.lit(1)).alias("filing_count"),
            mean_percent_1dp(F.col("sentiment_confidence")).alias("avg_confidence_pct"),
            mean_int(F.col("severity_score"), 2).alias("avg_severity")]


def signal_summary(gold: DataFrame) -> DataFrame:
    """Count, mean confidence (%) and mean severity per signal and action."""
    return gold.groupBy("trading_signal", "recommended_action").agg(*_measures())


def sector_intelligence(gold: DataFrame) -> DataFrame:
    """Count, mean confidence (%) and mean severity per sector and signal."""
    return gold.groupBy("sector_relevance", "trading_signal").agg(*_measures())


def register_views(spark: SparkSession, gold: DataFrame, prefix: str = "") -> list[str]:
    """Expose Gold and its four views to SQL as temporary views; returns their names."""
    views = {
        "gold": gold,
        "filing_intelligence": filing_intelligence(gold),
        "watchlist": watchlist(gold),
        "signal_summary": signal_summary(gold),
        "sector_intelligence": sector_intelligence(gold),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(prefix + name)
    return [prefix + n for n in views]


def query_gold(spark: SparkSession, gold: DataFrame, sql: str, prefix: str = "") -> DataFrame:
    """Run a caller's SQL against Gold and its views."""
    register_views(spark, gold, prefix)
    return spark.sql(sql)


def register_filters(spark: SparkSession, gold: DataFrame, prefix: str = "") -> None:
    """Let SQL choose what the dashboard chooses, with two table functions over Gold.

    ``filing_feed(signals)`` gives the feed of an array of trading signals, of
    all if it is empty; ``filing_watchlist(match)`` gives the watchlist for
    'any' or 'all' and nothing for other words.
    """
    filing_intelligence(gold).createOrReplaceTempView(f"{prefix}feed_rows")
    both = watchlist(gold, "all").withColumn("strict", F.lit(True)).unionByName(
        watchlist(gold, "any").withColumn("strict", F.lit(False)))
    both.createOrReplaceTempView(f"{prefix}watchlist_rows")
    for name, parameter, rows, condition in (
            ("filing_feed", "signals ARRAY<STRING>", "feed_rows",
             "coalesce(size(signals), 0) <= 0 OR array_contains(signals, trading_signal)"),
            ("filing_watchlist", "match STRING", "watchlist_rows",
             "strict = CASE match WHEN 'all' THEN true WHEN 'any' THEN false END")):
        columns = [f for f in spark.table(f"{prefix}{rows}").schema if f.name != "strict"]
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {prefix}{name}({parameter}) RETURNS TABLE("
                  + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in columns) + ") RETURN SELECT "
                  + ", ".join(f.name for f in columns) + f" FROM {prefix}{rows} WHERE {condition}")


EVENT_TYPES_BY_CHOICE = """
SELECT event_type, count_if(choice = 'all') AS all_filings, count_if(choice = 'chosen') AS chosen_filings,
       count_if(choice = 'any') AS watchlist_any, count_if(choice = 'strict') AS watchlist_all
FROM (SELECT event_type, 'all' AS choice FROM filing_feed(array())
      UNION ALL SELECT event_type, 'chosen' FROM filing_feed(array('BULLISH', 'BEARISH'))
      UNION ALL SELECT event_type, 'any' FROM filing_watchlist('any')
      UNION ALL SELECT event_type, 'strict' FROM filing_watchlist('all'))
GROUP BY event_type"""


# Dashboard figures -------------------------------------------------------------

def feed_kpis(feed: DataFrame) -> DataFrame:
    """One row: total filings, bearish, bullish and immediate-review counts (zeros when empty)."""
    return feed.agg(
        F.count(F.lit(1)).alias("total_filings"),
        F.count_if(F.col("trading_signal") == "BEARISH").alias("bearish_signals"),
        F.count_if(F.col("trading_signal") == "BULLISH").alias("bullish_signals"),
        F.count_if(F.col("recommended_action") == "IMMEDIATE_REVIEW").alias("immediate_review"))


def signal_counts(feed: DataFrame) -> DataFrame:
    return feed.groupBy("trading_signal").agg(F.count(F.lit(1)).alias("filing_count"))


def top_event_types(feed: DataFrame, n: int = 10) -> DataFrame:
    counts = feed.groupBy("event_type").agg(F.count(F.lit(1)).alias("filing_count"))
    return top_k(counts, [F.col("filing_count").desc(), F.col("event_type").asc()], n,
                 ["event_type", "filing_count"])


def watchlist_kpis(watch: DataFrame) -> DataFrame:
    """One row: watchlist filings, immediate-review count, mean severity (1 decimal)."""
    return watch.agg(
        F.count(F.lit(1)).alias("filing_count"),
        F.count_if(F.col("recommended_action") == "IMMEDIATE_REVIEW").alias("immediate_review"),
        mean_int(F.col("severity_score"), 1).alias("avg_severity"))


def watchlist_severity_counts(watch: DataFrame) -> DataFrame:
    return watch.groupBy("severity_score").agg(F.count(F.lit(1)).alias("filing_count")) \
        .orderBy("severity_score")


def watchlist_action_counts(watch: DataFrame) -> DataFrame:
    return watch.groupBy("recommended_action").agg(F.count(F.lit(1)).alias("filing_count")) \
        .orderBy(F.col("filing_count").desc(), F.col("recommended_action"))


def signal_action_rollup(gold: DataFrame) -> DataFrame:
    """Treemap data: signal (level 1) and signal/action (level 2) with weighted mean confidence.

    One ``rollup`` pass computes both levels from the same partial
    aggregates; the grand total is dropped.
    """
    rolled = gold.rollup("trading_signal", "recommended_action").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("filing_count"),
        mean_percent_1dp(F.col("sentiment_confidence")).alias("avg_confidence_pct"))
    return rolled.where(F.col("_gid") < 3).select(
        F.when(F.col("_gid") == 0, 2).otherwise(1).cast("int").alias("level"),
        "trading_signal", "recommended_action", "filing_count", "avg_confidence_pct")


def sector_totals(sectors: DataFrame) -> DataFrame:
    """Filings per sector, summed over signals, smallest first."""
    return sectors.groupBy("sector_relevance") \
        .agg(F.sum("filing_count").cast("bigint").alias("filing_count")) \
        .orderBy("filing_count", "sector_relevance")


def sector_signal_matrix(gold: DataFrame) -> DataFrame:
    """Sector x signal filing counts, one column per signal, 0 when absent."""
    pivoted = gold.groupBy("sector_relevance").pivot("trading_signal", list(SIGNALS)) \
        .agg(F.count(F.lit(1)))
    return pivoted.select("sector_relevance",
                          *[F.coalesce(F.col(s), F.lit(0)).cast("bigint").alias(s) for s in SIGNALS])


# Equivalent SQL (DuckDB dialect) for the views and dashboard figures, over the input tables.
_INTELLIGENCE = """SELECT filing_id, company_name, event_type, filed_date, trading_signal,
       CAST((CAST(round(sentiment_confidence * 10000) AS BIGINT) * 2 + 10) // 20 AS DOUBLE) / 10 AS confidence_pct, severity_score, recommended_action"""
_WATCH_ANY = _INTELLIGENCE + ", filing_url FROM gold WHERE is_high_severity OR trading_signal = 'BEARISH'"
_MEAN_PCT = ("CAST((sum(CAST(round(sentiment_confidence * 10000) AS BIGINT)) * 2 + count(*) * 10)"
             " // (count(*) * 20) AS DOUBLE) / 10")
_MEASURES = """count(*) AS filing_count, """ + _MEAN_PCT + """ AS avg_confidence_pct,
       CAST((sum(severity_score) * 200 + count(*)) // (count(*) * 2) AS DOUBLE) / 100 AS avg_severity"""

FILING_INTELLIGENCE_SQL = with_gold(_INTELLIGENCE + " FROM gold")
FILTERED_FEED_SQL = with_gold(_INTELLIGENCE + " FROM gold WHERE trading_signal IN ('BULLISH', 'BEARISH')")
WATCHLIST_SQL = with_gold(_WATCH_ANY)
WATCHLIST_ALL_SQL = with_gold(_INTELLIGENCE + ", filing_url FROM gold WHERE is_high_severity AND trading_signal = 'BEARISH'")
SIGNAL_SUMMARY_SQL = with_gold("SELECT trading_signal, recommended_action, " + _MEASURES +
                               " FROM gold GROUP BY trading_signal, recommended_action")
SECTOR_INTELLIGENCE_SQL = with_gold("SELECT sector_relevance, trading_signal, " + _MEASURES +
                                    " FROM gold GROUP BY sector_relevance, trading_signal")
FEED_KPIS_SQL = with_gold("""
SELECT count(*) AS total_filings, count(*) FILTER (WHERE trading_signal = 'BEARISH') AS bearish_signals,
       count(*) FILTER (WHERE trading_signal = 'BULLISH') AS bullish_signals,
       count(*) FILTER (WHERE recommended_action = 'IMMEDIATE_REVIEW') AS immediate_review
FROM gold""")
SIGNAL_COUNTS_SQL = with_gold("SELECT trading_signal, count(*) AS filing_count FROM gold GROUP BY trading_signal")
TOP_EVENT_TYPES_SQL = with_gold("""
, c AS (SELECT event_type, count(*) AS filing_count FROM gold GROUP BY event_type)
SELECT CAST(row_number() OVER (ORDER BY filing_count DESC, event_type) AS INTEGER) AS rank, event_type, filing_count
FROM c ORDER BY rank LIMIT 10""")
WATCHLIST_KPIS_SQL = with_gold("""
, w AS (""" + _WATCH_ANY + """)
SELECT count(*) AS filing_count, count(*) FILTER (WHERE recommended_action = 'IMMEDIATE_REVIEW') AS immediate_review,
       CAST((sum(severity_score) * 20 + count(*)) // (count(*) * 2) AS DOUBLE) / 10 AS avg_severity
FROM w""")
WATCHLIST_SEVERITY_COUNTS_SQL = with_gold(", w AS (" + _WATCH_ANY + """)
SELECT severity_score, count(*) AS filing_count FROM w GROUP BY severity_score""")
WATCHLIST_ACTION_COUNTS_SQL = with_gold(", w AS (" + _WATCH_ANY + """)
SELECT recommended_action, count(*) AS filing_count FROM w GROUP BY recommended_action""")
SIGNAL_ACTION_ROLLUP_SQL = with_gold("""
SELECT 2 AS level, trading_signal, recommended_action, count(*) AS filing_count, """ + _MEAN_PCT + """ AS avg_confidence_pct
FROM gold GROUP BY trading_signal, recommended_action
UNION ALL
SELECT 1, trading_signal, NULL, count(*), """ + _MEAN_PCT + """
FROM gold GROUP BY trading_signal""")
SECTOR_TOTALS_SQL = with_gold("SELECT sector_relevance, count(*) AS filing_count FROM gold GROUP BY sector_relevance")
SECTOR_SIGNAL_MATRIX_SQL = with_gold("""
SELECT sector_relevance,
       count(*) FILTER (WHERE trading_signal = 'BULLISH') AS BULLISH,
       count(*) FILTER (WHERE trading_signal = 'BEARISH') AS BEARISH,
       count(*) FILTER (WHERE trading_signal = 'NEUTRAL') AS NEUTRAL,
       count(*) FILTER (WHERE trading_signal = 'WATCH') AS WATCH
FROM gold GROUP BY sector_relevance""")
