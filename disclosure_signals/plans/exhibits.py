"""Exhibit texts: lexicon scoring, term statistics, classifier inputs and a learned model."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import CLASSIFIER_CHAR_LIMIT, cut_chars, tokens
from ..operators import gold as G
from ..operators.sentiment import SCORE_COLUMNS, lexicon_hits, lexicon_terms, score_hits, score_with_lexicon
from ..sources.tables import spread

# Equivalent SQL (DuckDB dialect) over filing_exhibits and sentiment_lexicon.  Tokens are runs of
# letters and '-', lower-cased, matched against the lexicon terms.
_EXHIBIT_HITS_SQL = """
WITH tokens AS (
  SELECT exhibit_id, unnest(regexp_extract_all(lower(body), '[\\p{L}-]+')) AS term
  FROM filing_exhibits
), hits AS (
  SELECT t.exhibit_id,
         count(*) FILTER (WHERE l.polarity = 'POSITIVE') AS p,
         count(*) FILTER (WHERE l.polarity = 'NEGATIVE') AS n
  FROM tokens t JOIN sentiment_lexicon l ON t.term = l.term
  GROUP BY t.exhibit_id
), scored AS (
  SELECT e.exhibit_id, e.accession_number, e.analyst_label,
         CAST(coalesce(h.p, 0) AS INTEGER) AS positive_hits,
         CAST(coalesce(h.n, 0) AS INTEGER) AS negative_hits
  FROM filing_exhibits e LEFT JOIN hits h ON e.exhibit_id = h.exhibit_id
), labelled AS (
  SELECT *,
         greatest(positive_hits - negative_hits, 0) AS rp,
         greatest(negative_hits - positive_hits, 0) AS rn,
         2 * least(positive_hits, negative_hits) AS rm,
         positive_hits + negative_hits + 1.0 AS d
  FROM scored
)
"""

EXHIBIT_LEXICON_SENTIMENT_SQL = _EXHIBIT_HITS_SQL + """
SELECT exhibit_id, accession_number, positive_hits, negative_hits,
       CASE WHEN 1 >= greatest(rp, rn, rm) THEN 'NEUTRAL'
            WHEN rm >= greatest(rp, rn) THEN 'MIXED'
            WHEN rn >= rp THEN 'NEGATIVE' ELSE 'POSITIVE' END AS label,
       rp / d AS positive, rn / d AS negative, 1 / d AS neutral, rm / d AS mixed
FROM labelled
"""

LEXICON_VS_ANALYST_SQL = _EXHIBIT_HITS_SQL + """
, lab AS (
  SELECT analyst_label,
         CASE WHEN 1 >= greatest(rp, rn, rm) THEN 'NEUTRAL'
              WHEN rm >= greatest(rp, rn) THEN 'MIXED'
              WHEN rn >= rp THEN 'NEGATIVE' ELSE 'POSITIVE' END AS lexicon_label
  FROM labelled WHERE analyst_label IS NOT NULL
)
SELECT analyst_label, lexicon_label, count(*) AS exhibits,
       count(*) / sum(count(*)) OVER (PARTITION BY analyst_label) AS share
FROM lab GROUP BY analyst_label, lexicon_label
"""

EXHIBIT_TERM_COUNTS_SQL = """
WITH tokens AS (
  SELECT exhibit_id, unnest(regexp_extract_all(lower(body), '[\\p{L}-]+')) AS term
  FROM filing_exhibits
), per AS (
  SELECT term, count(DISTINCT exhibit_id) AS exhibits, count(*) AS occurrences
  FROM tokens GROUP BY term
)
SELECT l.term, l.polarity, CAST(coalesce(p.exhibits, 0) AS BIGINT) AS exhibits,
       CAST(coalesce(p.occurrences, 0) AS BIGINT) AS occurrences
FROM sentiment_lexicon l LEFT JOIN per p ON l.term = p.term
"""

EXHIBIT_CLASSIFIER_INPUTS_SQL = """
SELECT exhibit_id, accession_number, substring(body, 1, 4800) AS text,
       CAST(length(body) AS INTEGER) AS original_chars, length(body) > 4800 AS truncated
FROM filing_exhibits
WHERE lang = 'en'
"""

SCORED_COLUMNS = ["exhibit_id", "accession_number", "positive_hits", "negative_hits", "label",
                  "positive", "negative", "neutral", "mixed"]


def exhibit_lexicon_sentiment(exhibits: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Lexicon label and scores of each whole exhibit body."""
    return score_with_lexicon(spread(exhibits), "body", lexicon, keep=["exhibit_id", "accession_number"])


def exhibit_term_counts(exhibits: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per lexicon term: exhibits containing it and total occurrences (zero rows included).

    (exhibit, term) pairs are counted with partial aggregation before the shuffle.
    """
    found = spread(exhibits).select("exhibit_id", F.explode(tokens(F.col("body"))).alias("term")) \
        .join(lexicon_terms(lexicon), "term", "left_semi")
    per_exhibit = found.groupBy("term", "exhibit_id").agg(F.count(F.lit(1)).alias("n"))
    per_term = per_exhibit.groupBy("term").agg(F.count(F.lit(1)).alias("exhibits"),
                                                F.sum("n").cast("bigint").alias("occurrences"))
    return lexicon.select(F.lower("term").alias("term"), "polarity").join(per_term, "term", "left") \
        .select("term", "polarity", F.coalesce("exhibits", F.lit(0)).cast("bigint").alias("exhibits"),
                F.coalesce("occurrences", F.lit(0)).cast("bigint").alias("occurrences"))


def lexicon_vs_analyst(exhibits: DataFrame, lexicon: DataFrame) -> DataFrame:
    labelled = exhibits.where(F.col("analyst_label").isNotNull())
    scored = score_with_lexicon(spread(labelled), "body", lexicon, keep=["analyst_label"])
    counts = scored.groupBy("analyst_label", F.col("label").alias("lexicon_label")) \
        .agg(F.count(F.lit(1)).alias("exhibits"))
    return counts.withColumn("share", (F.col("exhibits") / F.sum("exhibits").over(
        Window.partitionBy("analyst_label"))).cast("double"))


def exhibit_classifier_inputs(exhibits: DataFrame, limit: int = CLASSIFIER_CHAR_LIMIT) -> DataFrame:
    """English exhibits cut to the classifier limit, with what was cut."""
    en = exhibits.where(F.col("lang") == "en")
    chars = F.length("body").cast("int")
    return en.select("exhibit_id", "accession_number", cut_chars(F.col("body"), limit).alias("text"),
                     chars.alias("original_chars"), (chars > limit).alias("truncated"))


def gold_from_exhibits(silver: DataFrame, responses: DataFrame, exhibits: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Gold rows plus ``exhibits``, the number of English exhibits behind the label.

    A filing with such exhibits takes label and confidence from the lexicon
    hits of all of them together; others keep what the classifier said.
    ``silver`` carries the unique ``path`` of each row.
    """
    english = spread(exhibits.where((F.col("lang") == "en") & (F.col("accession_number") != "")))
    hits = lexicon_hits(english, "body", lexicon, ["accession_number"]).groupBy("accession_number").agg(
        F.count(F.lit(1)).alias("exhibits"), F.sum("positive_hits").alias("positive_hits"),
        F.sum("negative_hits").alias("negative_hits"))
    texts = score_hits(hits, ["accession_number", "exhibits"]).select(
        F.col("accession_number").alias("_of"), "exhibits", F.col("label").alias("_text_label"),
        F.struct(*[F.col(name).alias(name.capitalize()) for name in SCORE_COLUMNS]).alias("_text_scores"))
    filings = G.attach_responses(silver, responses, salt_col="path") \
        .withColumn("_key", G.join_key(F.col("accession_number"), F.col("path")))
    joined = filings.join(texts, F.col("_key") == F.col("_of"), "left")
    read = F.col("_of").isNotNull()
    scores = F.struct(*[F.when(read, F.col("_text_scores")[name]).otherwise(F.col("_resp_scores")[name]).alias(name)
                        for name in map(str.capitalize, SCORE_COLUMNS)])
    chosen = joined.withColumns({"_label": F.when(read, F.col("_text_label")).otherwise(F.col("_resp_label")),
                                 "_scores": scores, "exhibits": F.coalesce("exhibits", F.lit(0)).cast("bigint")})
    return G.derive_signals(chosen, "_label", "_scores").select(*G.GOLD_COLUMNS, "exhibits")


def classifier_calibration(exhibits: DataFrame, responses: DataFrame) -> DataFrame:
    """How often analysts agree with the hosted classifier, by the tenth in which its confidence lies."""
    latest = G.latest_responses(responses).where(F.col("_resp_label").isNotNull()).select(
        F.col("_resp_accession").alias("accession_number"), F.col("_resp_label").alias("label"),
        G.label_confidence(F.col("_resp_label"), F.col("_resp_scores")).alias("confidence"))
    judged = exhibits.where(F.col("analyst_label").isNotNull()).join(latest, "accession_number") \
        .where(F.col("confidence").between(0, 1))  # not a number sorts above all others
    parts = F.round(F.col("confidence") * 10_000).cast("bigint")
    return judged.groupBy(F.least(F.floor(parts / 1000) * 10, F.lit(90)).cast("int").alias("confidence_from")).agg(
        F.count(F.lit(1)).alias("exhibits"), F.count_if(F.col("analyst_label") == F.col("label")).alias("agreed"),
        (F.sum(parts) / 10_000 / F.count(F.lit(1))).alias("avg_confidence")) \
        .select("confidence_from", "exhibits", "agreed", (F.col("agreed") / F.col("exhibits")).alias("agreed_share"),
                "avg_confidence")
