"""Silver -> Gold: attach classifier sentiment and derive trading signal and action."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GOLD_COLUMNS = [
    "filing_id", "company_name", "cik", "event_type", "filed_date", "item_code", "filing_url",
    "severity_score", "rule_based_sentiment", "sentiment_label", "sentiment_confidence",
    "trading_signal", "recommended_action", "sector_relevance", "is_high_severity",
    "is_market_moving", "filing_year", "filing_month",
]

# Label and confidence used when a filing has no usable classifier result.
FALLBACK_LABEL = "NEUTRAL"
FALLBACK_CONFIDENCE = 0.5

# Classifier label -> trading signal; any other label is NEUTRAL.
SIGNAL_BY_LABEL = {"POSITIVE": "BULLISH", "NEGATIVE": "BEARISH", "NEUTRAL": "NEUTRAL", "MIXED": "WATCH"}

# Score fields of a classifier result, keyed by the lower-cased label they belong to.
SCORE_FIELD_BY_LABEL = {"positive": "Positive", "negative": "Negative",
                        "neutral": "Neutral", "mixed": "Mixed"}


def latest_responses(responses: DataFrame) -> DataFrame:
    """One row per accession: the label and scores of its latest classifier response.

    Latest is the greatest (requested_at, response_id).  ``max_by`` aggregates
    partially before the shuffle, so an accession scored many times costs one
    row per map task, not one per response.
    """
    usable = responses.where(F.col("accession_number").isNotNull() & (F.col("accession_number") != ""))
    return (usable.groupBy("accession_number")
            .agg(F.max_by(F.struct(F.col("label"), F.col("scores")),
                          F.struct(F.col("requested_at"), F.col("response_id"))).alias("_latest"))
            .select(F.col("accession_number").alias("_resp_accession"),
                    F.col("_latest.label").alias("_resp_label"),
                    F.col("_latest.scores").alias("_resp_scores")))


def label_confidence(label: Column, scores: Column) -> Column:
    """The score named like the label (first letter upper case), 4 decimals; 0.5 when missing."""
    lowered = F.lower(label)
    picked = F.lit(None).cast("double")
    for low, name in SCORE_FIELD_BY_LABEL.items():
        # ``scores[name]`` reads a struct field or a map key alike.
        picked = F.when(lowered == low, scores[name]).otherwise(picked)
    return F.round(F.coalesce(picked, F.lit(FALLBACK_CONFIDENCE)), 4)


def trading_signal(label: Column) -> Column:
    expr = F.lit("NEUTRAL")
    for lab, sig in SIGNAL_BY_LABEL.items():
        expr = F.when(label == lab, F.lit(sig)).otherwise(expr)
    return expr


def recommended_action(label: Column, severity: Column) -> Column:
    """First matching rule wins; labels compare case-sensitively."""
    return (F.when((label == "NEGATIVE") & (severity >= 5), "IMMEDIATE_REVIEW")
            .when((label == "NEGATIVE") & (severity >= 4), "REVIEW")
            .when((label == "POSITIVE") & (severity >= 4), "MONITOR_OPPORTUNITY")
            .when(label == "MIXED", "MONITOR")
            .otherwise("ROUTINE"))


def join_key(accession: Column, salt: Column | None = None) -> Column:
    """Join key that spreads rows without an accession instead of piling them on one reducer.

    Empty accessions never match a response; giving each such row its own
    non-matching key (a row id, or ``salt`` such as the source file path)
    keeps a large group of them from landing in one task.
    """
    spread = salt if salt is not None else F.monotonically_increasing_id().cast("string")
    return F.when(accession != "", accession).otherwise(F.concat(F.lit("\u0000"), spread))


def attach_responses(silver: DataFrame, responses: DataFrame, salt_col: str | None = None) -> DataFrame:
    """Silver rows plus ``_resp_label``, ``_resp_scores`` and ``_has_response``."""
    salt = F.col(salt_col) if salt_col else None
    keyed = silver.withColumn("_join_key", join_key(F.col("accession_number"), salt))
    latest = latest_responses(responses)
    joined = keyed.join(latest, keyed["_join_key"] == latest["_resp_accession"], "left")
    return joined.withColumn("_has_response", F.col("_resp_accession").isNotNull()) \
        .drop("_join_key", "_resp_accession")


def derive_signals(df: DataFrame, label_col: str = "_resp_label", scores_col: str = "_resp_scores") -> DataFrame:
    """Gold columns from Silver rows carrying a (possibly NULL) classifier label and scores."""
    raw = F.col(label_col)
    label = F.coalesce(raw, F.lit(FALLBACK_LABEL))
    confidence = F.when(raw.isNull(), F.lit(FALLBACK_CONFIDENCE)) \
        .otherwise(label_confidence(raw, F.col(scores_col)))
    return (df.withColumn("sentiment_label", label)
            .withColumn("sentiment_confidence", confidence.cast("double"))
            .withColumn("trading_signal", trading_signal(F.col("sentiment_label")))
            .withColumn("recommended_action",
                        recommended_action(F.col("sentiment_label"), F.col("severity_score")))
            .withColumnRenamed("preliminary_sentiment", "rule_based_sentiment"))


def silver_to_gold(silver: DataFrame, responses: DataFrame, salt_col: str | None = None) -> DataFrame:
    """Gold rows (18 columns): one per Silver row.

    ``salt_col`` names a unique per-row column (such as the source path) that
    spreads rows without an accession; without it a row id is used.
    """
    return derive_signals(attach_responses(silver, responses, salt_col)).select(*GOLD_COLUMNS)


# Equivalent SQL (DuckDB dialect) for the Gold rows, over bronze_files, event_rules and
# sentiment_responses: the latest response per accession gives label and confidence.
def _gold_rows_sql() -> str:
    from .silver import SILVER_ROWS_SQL
    return "WITH silver AS (" + SILVER_ROWS_SQL + """),
latest AS (
  SELECT accession_number,
         arg_max({'label': label, 'scores': scores}, {'t': requested_at, 'id': response_id}) AS latest
  FROM sentiment_responses
  WHERE accession_number IS NOT NULL AND accession_number <> ''
  GROUP BY accession_number
), joined AS (
  SELECT s.*, l.latest.label AS raw_label, l.latest.scores AS raw_scores
  FROM silver s LEFT JOIN latest l ON s.accession_number = l.accession_number
)
SELECT filing_id, company_name, cik, event_type, filed_date, item_code, filing_url, severity_score,
       preliminary_sentiment AS rule_based_sentiment,
       coalesce(raw_label, 'NEUTRAL') AS sentiment_label,
       CAST(CASE WHEN raw_label IS NULL THEN 0.5
            ELSE round(coalesce(CASE lower(raw_label) WHEN 'positive' THEN raw_scores.Positive
                                                      WHEN 'negative' THEN raw_scores.Negative
                                                      WHEN 'neutral' THEN raw_scores.Neutral
                                                      WHEN 'mixed' THEN raw_scores.Mixed END, 0.5), 4)
            END AS DOUBLE) AS sentiment_confidence,
       CASE coalesce(raw_label, 'NEUTRAL') WHEN 'POSITIVE' THEN 'BULLISH' WHEN 'NEGATIVE' THEN 'BEARISH'
            WHEN 'MIXED' THEN 'WATCH' ELSE 'NEUTRAL' END AS trading_signal,
       CASE WHEN raw_label = 'NEGATIVE' AND severity_score >= 5 THEN 'IMMEDIATE_REVIEW'
            WHEN raw_label = 'NEGATIVE' AND severity_score >= 4 THEN 'REVIEW'
            WHEN raw_label = 'POSITIVE' AND severity_score >= 4 THEN 'MONITOR_OPPORTUNITY'
            WHEN raw_label = 'MIXED' THEN 'MONITOR' ELSE 'ROUTINE' END AS recommended_action,
       sector_relevance, is_high_severity, is_market_moving, filing_year, filing_month
FROM joined
"""


GOLD_ROWS_SQL = _gold_rows_sql()


def with_gold(select_sql: str) -> str:
    """Equivalent SQL: ``select_sql`` evaluated over a ``gold`` relation built from the tables."""
    return "WITH gold AS (" + GOLD_ROWS_SQL + ")\n" + select_sql
