"""Signal trends, rule-versus-model cross tabs, rolling risk and filing cadence."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import PERCENTILE_ACCURACY, strict_utc_seconds, valid_date_prefix
from ..functions.keys import company_key, company_key_sql
from ..operators.gold import with_gold
from ..operators.silver import with_silver


def monthly_signal_trend(gold: DataFrame) -> DataFrame:
    return gold.groupBy("filing_year", "filing_month", "trading_signal").agg(
        F.count(F.lit(1)).alias("filing_count"),
        F.count_if(F.col("is_high_severity")).alias("high_severity_count"))


def _share_within(counts: DataFrame, group_col: str) -> DataFrame:
    """Add ``share``: count over its group's total (the input is already aggregated and small)."""
    return counts.withColumn(
        "share", (F.col("filing_count") / F.sum("filing_count").over(Window.partitionBy(group_col)))
        .cast("double"))


def rule_model_agreement(gold: DataFrame) -> DataFrame:
    counts = gold.groupBy("rule_based_sentiment", "trading_signal").agg(F.count(F.lit(1)).alias("filing_count"))
    return _share_within(counts, "rule_based_sentiment")


def event_signal_mix(gold: DataFrame) -> DataFrame:
    counts = gold.groupBy("event_type", "trading_signal").agg(F.count(F.lit(1)).alias("filing_count"))
    return _share_within(counts, "event_type")


def sector_monthly_trend(gold: DataFrame) -> DataFrame:
    """Filings and the share of them with a bearish signal, per sector and filing month."""
    return gold.groupBy("sector_relevance", "filing_year", "filing_month").agg(
        F.count(F.lit(1)).alias("filing_count"),
        F.avg((F.col("trading_signal") == "BEARISH").cast("double")).alias("bearish_share"))


def critical_event_precursors(silver: DataFrame, days: int = 90) -> DataFrame:
    """Per event type: how many disclosures the same company follows with a critical event, and how soon.

    A disclosure is a distinct company, day and event type, so repeated files
    change nothing; the critical event must come 1 to ``days`` days later.
    The window sees at most one row per company, day and event type, also for
    a filer that holds a third of all filings.
    """
    disclosures = silver.select(
        company_key(F.col("cik")).alias("cik"), F.unix_date(valid_date_prefix(F.col("filed_date"))).alias("day"),
        "event_type", (F.col("preliminary_sentiment") == "CRITICAL").alias("critical")) \
        .where(F.col("cik").isNotNull() & F.col("day").isNotNull()) \
        .groupBy("cik", "day", "event_type").agg(F.max("critical").alias("critical"))
    later = Window.partitionBy("cik").orderBy("day").rangeBetween(1, days)
    lead = F.min(F.when(F.col("critical"), F.col("day"))).over(later) - F.col("day")
    return disclosures.withColumn("lead", lead).groupBy("event_type").agg(
        F.count(F.lit(1)).alias("disclosures"),
        F.count("lead").alias("followed"),
        (F.count("lead") / F.count(F.lit(1))).alias("followed_share"),
        F.avg("lead").alias("avg_lead_days"))


def _lag_seconds(df: DataFrame) -> DataFrame:
    filed = strict_utc_seconds(F.col("filed_datetime"))
    ingested = strict_utc_seconds(F.col("ingested_at"))
    return df.select("filing_year", "filing_month",
                     (F.unix_timestamp(ingested) - F.unix_timestamp(filed)).alias("lag")) \
        .where(F.col("lag").isNotNull())


def late_filings_by_month(silver: DataFrame, late_after_seconds: int = 86_400) -> DataFrame:
    return _lag_seconds(silver).groupBy("filing_year", "filing_month").agg(
        F.count(F.lit(1)).alias("timed_rows"),
        F.count_if(F.col("lag") > late_after_seconds).alias("late_rows"),
        F.max("lag").cast("bigint").alias("max_lag_seconds"))


def ingest_latency_percentiles(silver: DataFrame) -> DataFrame:
    q = F.percentile_approx("lag", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    return _lag_seconds(silver).groupBy("filing_year", "filing_month").agg(
        F.count(F.lit(1)).alias("timed_rows"), q.alias("_q")).select(
        "filing_year", "filing_month", "timed_rows",
        F.col("_q")[0].cast("bigint").alias("p50"), F.col("_q")[1].cast("bigint").alias("p90"),
        F.col("_q")[2].cast("bigint").alias("p99"))


def rolling_bearish_30d(gold: DataFrame, days: int = 30) -> DataFrame:
    """Per company and filing day: filings and bearish signals in the trailing window.

    Rows are first reduced to one per (company, day), so even a filer with a
    third of all rows feeds the range window at most one row per day.
    """
    daily = gold.select(company_key(F.col("cik")).alias("cik"),
                        valid_date_prefix(F.col("filed_date")).alias("day"),
                        (F.col("trading_signal") == "BEARISH").alias("bearish")) \
        .where(F.col("cik").isNotNull() & F.col("day").isNotNull()) \
        .groupBy("cik", "day").agg(F.count(F.lit(1)).alias("n"), F.count_if("bearish").alias("b"))
    w = Window.partitionBy("cik").orderBy(F.unix_date("day")).rangeBetween(-(days - 1), 0)
    return daily.select("cik", "day", F.sum("n").over(w).cast("bigint").alias("filings_30d"),
                        F.sum("b").over(w).cast("bigint").alias("bearish_30d"))


def filing_gaps(silver: DataFrame) -> DataFrame:
    """Time since the company's previous filing, per distinct (company, accession, time).

    A filer with a huge share of rows would put all of them into one window
    task, so the window runs per (company, day) and the first filing of each
    day takes its predecessor from the last filing of the company's previous
    active day, found over a one-row-per-day summary.
    """
    ts = strict_utc_seconds(F.col("filed_datetime"))
    rows = silver.select(company_key(F.col("cik")).alias("cik"), "accession_number", "filed_datetime",
                         ts.alias("ts")) \
        .where(F.col("cik").isNotNull() & F.col("ts").isNotNull()).distinct() \
        .withColumn("day", F.to_date("ts"))
    in_day = Window.partitionBy("cik", "day").orderBy("filed_datetime", "accession_number")
    local = rows.withColumn("_prev", F.lag("filed_datetime").over(in_day)) \
        .withColumn("_next", F.lead("filed_datetime").over(in_day))
    last_of_day = local.where(F.col("_next").isNull()).select("cik", "day", F.col("filed_datetime").alias("_last"))
    by_day = Window.partitionBy("cik").orderBy("day")
    carry = last_of_day.select("cik", "day", F.lag("_last").over(by_day).alias("_carry"))
    # A left join adds no filter to its left side, so both sides share one shuffle of the parsed rows.
    joined = local.join(carry, ["cik", "day"], "left")
    previous = F.coalesce(F.col("_prev"), F.col("_carry"))
    gap = F.unix_timestamp(F.col("ts")) - F.unix_timestamp(strict_utc_seconds(previous))
    return joined.select("cik", "accession_number", "filed_datetime",
                         previous.alias("previous_filed_datetime"), gap.cast("bigint").alias("gap_seconds"))


# Equivalent SQL (DuckDB dialect) for the trend reports, over the input tables.
_ISO = "'^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$'"


def _strict_sql(col: str) -> str:
    return f"CASE WHEN regexp_matches({col}, {_ISO}) THEN try_strptime({col}, '%Y-%m-%dT%H:%M:%S') END"


MONTHLY_SIGNAL_TREND_SQL = with_gold("""
SELECT filing_year, filing_month, trading_signal, count(*) AS filing_count,
       count(*) FILTER (WHERE is_high_severity) AS high_severity_count
FROM gold GROUP BY filing_year, filing_month, trading_signal""")

SECTOR_MONTHLY_TREND_SQL = with_gold("""
SELECT sector_relevance, filing_year, filing_month, count(*) AS filing_count,
       count(*) FILTER (WHERE trading_signal = 'BEARISH') / count(*) AS bearish_share
FROM gold GROUP BY sector_relevance, filing_year, filing_month""")

RULE_MODEL_AGREEMENT_SQL = with_gold("""
SELECT rule_based_sentiment, trading_signal, count(*) AS filing_count,
       count(*) / sum(count(*)) OVER (PARTITION BY rule_based_sentiment) AS share
FROM gold GROUP BY rule_based_sentiment, trading_signal""")

EVENT_SIGNAL_MIX_SQL = with_gold("""
SELECT event_type, trading_signal, count(*) AS filing_count,
       count(*) / sum(count(*)) OVER (PARTITION BY event_type) AS share
FROM gold GROUP BY event_type, trading_signal""")

LATE_FILINGS_BY_MONTH_SQL = with_silver(""", t AS (
  SELECT filing_year, filing_month,
         epoch(""" + _strict_sql("ingested_at") + ") - epoch(" + _strict_sql("filed_datetime") + """) AS lag
  FROM silver)
SELECT filing_year, filing_month, count(*) AS timed_rows, count(*) FILTER (WHERE lag > 86400) AS late_rows,
       CAST(max(lag) AS BIGINT) AS max_lag_seconds
FROM t WHERE lag IS NOT NULL GROUP BY filing_year, filing_month""")

ROLLING_BEARISH_30D_SQL = with_gold(""", d AS (
  SELECT """ + company_key_sql("cik") + """ AS cik,
         CASE WHEN regexp_matches(substring(filed_date, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
              THEN CAST(try_strptime(substring(filed_date, 1, 10), '%Y-%m-%d') AS DATE) END AS day,
         trading_signal = 'BEARISH' AS bearish
  FROM gold), c AS (
  SELECT cik, day, count(*) AS n, count(*) FILTER (WHERE bearish) AS b FROM d
  WHERE cik IS NOT NULL AND day IS NOT NULL GROUP BY cik, day)
SELECT cik, day,
       CAST(sum(n) OVER w AS BIGINT) AS filings_30d, CAST(sum(b) OVER w AS BIGINT) AS bearish_30d
FROM c
WINDOW w AS (PARTITION BY cik ORDER BY day RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW)""")

FILING_GAPS_SQL = with_silver(""", d AS (
  SELECT DISTINCT """ + company_key_sql("cik") + """ AS cik, accession_number, filed_datetime,
         """ + _strict_sql("filed_datetime") + """ AS ts
  FROM silver), k AS (SELECT * FROM d WHERE cik IS NOT NULL AND ts IS NOT NULL)
SELECT cik, accession_number, filed_datetime,
       lag(filed_datetime) OVER w AS previous_filed_datetime,
       CAST(epoch(ts) - epoch(lag(ts) OVER w) AS BIGINT) AS gap_seconds
FROM k WINDOW w AS (PARTITION BY cik ORDER BY filed_datetime, accession_number)""")

CRITICAL_EVENT_PRECURSORS_SQL = with_silver(""", k AS (
  SELECT """ + company_key_sql("cik") + """ AS cik,
         CASE WHEN regexp_matches(substring(filed_date, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
              THEN CAST(try_strptime(substring(filed_date, 1, 10), '%Y-%m-%d') AS DATE) END AS day,
         event_type, preliminary_sentiment = 'CRITICAL' AS critical
  FROM silver), d AS (
  SELECT DISTINCT cik, day, event_type FROM k WHERE cik IS NOT NULL AND day IS NOT NULL), c AS (
  SELECT DISTINCT cik, day FROM k WHERE critical AND cik IS NOT NULL AND day IS NOT NULL), f AS (
  SELECT d.cik, d.day, d.event_type, min(c.day) - d.day AS lead
  FROM d LEFT JOIN c ON c.cik = d.cik AND c.day > d.day AND c.day <= d.day + 90
  GROUP BY d.cik, d.day, d.event_type)
SELECT event_type, count(*) AS disclosures, count(lead) AS followed, count(lead) / count(*) AS followed_share,
       avg(lead) AS avg_lead_days
FROM f GROUP BY event_type""")
