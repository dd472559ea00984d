"""Bronze -> Silver: parse landed filing documents, apply event rules, derive partitions.

Input is a DataFrame of landed files with at least ``path`` (relative to the
Bronze root) and ``content`` (the whole file text); ``modified_at`` and
``size_bytes`` are carried along when present.  Every step is a Column
expression, so the job is one JVM-side scan -> project -> broadcast-join plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import json_fields as J
from ..functions.dates import (ABSENT_DATE_PARTITION, SHORT_DATE_PARTITION, date_pieces,
                               piece_to_int)
from ..sources.tables import spread
from .lookup import lookup_join

# The 11 Bronze keys and the text used when a key is absent.
BRONZE_FIELDS = [
    ("filing_id", ""),
    ("company_name", ""),
    ("cik", ""),
    ("form_type", "8-K"),
    ("filed_date", ""),
    ("filed_datetime", ""),
    ("accession_number", ""),
    ("filing_url", ""),
    ("item_code", "UNKNOWN"),
    ("event_type", "UNKNOWN"),
    ("ingested_at", ""),
]
BRONZE_COLUMNS = [name for name, _ in BRONZE_FIELDS]

# Version stamp stored on every Silver row; downstream consumers match this exact text.
ETL_VERSION = "glue-etl-v1"

# Fallbacks for event types missing from the rule table.
DEFAULT_SEVERITY = 1
DEFAULT_RULE_SENTIMENT = "NEUTRAL"
DEFAULT_SECTOR = "GENERAL"
HIGH_SEVERITY_THRESHOLD = 4
MARKET_MOVING_SENTIMENTS = ("BEARISH", "BULLISH", "CRITICAL")

SILVER_COLUMNS = BRONZE_COLUMNS + [
    "severity_score", "preliminary_sentiment", "sector_relevance", "is_high_severity",
    "is_market_moving", "etl_version", "filing_year", "filing_month",
]

# Rejection reasons, in the order they are tested.
REJECT_REASONS = ("empty", "invalid_json", "not_object", "bad_event_type", "bad_filed_date")

# '<dir>/<name>.json', one directory deep, name not starting with '_' or '.'.
_LAYOUT = "^[^/]*/[^/_.][^/]*\\.json$"


def in_layout(path: Column) -> Column:
    """True for files the Bronze layout includes (one directory deep, visible .json names)."""
    return path.rlike(_LAYOUT)


def landed_documents(files: DataFrame) -> DataFrame:
    """Keep only files laid out as '<dir>/<name>.json'; stray files are ignored."""
    return files.where(in_layout(F.col("path")))


def _filed_date_checks(fd: Column, k: Column) -> tuple[Column, Column, Column]:
    """(is_bad, year, month) from the filed_date variant ``fd`` and its type name ``k``."""
    text = F.try_variant_get(fd, "$", "string")
    p0, p1 = date_pieces(text)
    y, m = piece_to_int(p0), piece_to_int(p1)
    long_text = (k == "STRING") & (F.length(text) >= 10)
    array_len = F.size(F.try_variant_get(fd, "$", "array<variant>"))
    bad = (
        J.is_scalar_non_string(k)
        | k.startswith("OBJECT")
        | (k.startswith("ARRAY") & (array_len >= 10))
        | (long_text & (p1.isNull() | y.isNull() | m.isNull()))
    )
    year = (F.when(fd.isNull(), F.lit(ABSENT_DATE_PARTITION[0]))
            .when(long_text, y).otherwise(F.lit(SHORT_DATE_PARTITION[0])))
    month = (F.when(fd.isNull(), F.lit(ABSENT_DATE_PARTITION[1]))
             .when(long_text, m).otherwise(F.lit(SHORT_DATE_PARTITION[1])))
    return F.coalesce(bad, F.lit(False)), year.cast("int"), month.cast("int")


def parse_documents(files: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Parse every laid-out document once; one row per file.

    Columns: path, the ``carry`` columns of the input (such as
    ``modified_at`` or ``size_bytes``), reject_reason (NULL when
    accepted), the 11 Bronze fields as text, filing_year, filing_month.
    Accepted and rejected rows come from the same projection, so the two
    outputs always reconcile with the number of files considered.

    The work is staged (parse, extract each field and its type once, render)
    so no expensive expression is evaluated twice.
    """
    docs = spread(landed_documents(files))
    carried = list(carry)
    valid, doc = J.parse_document(F.col("content"))
    parsed_once = F.struct(
        F.col("path"), *[F.col(c) for c in carried],
        J.is_blank(F.col("content")).alias("_blank"),
        J.starts_with_object(F.col("content")).alias("_object"),
        valid.alias("_valid"), doc.alias("_doc"), J.long_integers(F.col("content"), BRONZE_COLUMNS).alias("_written"))
    # Filters on the parsed columns (accepted vs rejected) must not be pushed
    # below the parse: Catalyst would inline the whole parse into the filter
    # and evaluate it twice.  Predicate pushdown does not cross a generator,
    # so the parse sits beneath one that carries just its result.
    staged = docs.select(F.inline(F.array(parsed_once)))
    values = staged.select(
        "path", *carried, "_blank", "_object", "_valid", "_written",
        *[J.field(F.col("_doc"), name).alias("_v_" + name) for name in BRONZE_COLUMNS])
    typed = values.select("*", *[J.kind(F.col("_v_" + name)).alias("_k_" + name) for name in BRONZE_COLUMNS])
    fd, fd_kind = F.col("_v_filed_date"), F.col("_k_filed_date")
    fd_bad, year, month = _filed_date_checks(fd, fd_kind)
    reason = (
        F.when(F.col("_blank"), F.lit("empty"))
        .when(~F.col("_valid"), F.lit("invalid_json"))
        .when(~F.col("_object"), F.lit("not_object"))
        .when(F.coalesce(J.is_container(F.col("_k_event_type")), F.lit(False)), F.lit("bad_event_type"))
        .when(fd_bad, F.lit("bad_filed_date"))
    )
    fields = [J.python_text(F.col("_v_" + name), F.col("_k_" + name), default, F.col("_written")[name]).alias(name)
              for name, default in BRONZE_FIELDS]
    return typed.select("path", *carried, reason.alias("reject_reason"), *fields,
                        year.alias("filing_year"), month.alias("filing_month"))


def rejected_documents(parsed: DataFrame) -> DataFrame:
    """The quarantine: path and first failing reason of each rejected document."""
    return parsed.where(F.col("reject_reason").isNotNull()) \
        .select("path", F.col("reject_reason").alias("reason"))


def accepted_documents(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reject_reason").isNull()).drop("reject_reason")


def rule_columns(rules: DataFrame) -> DataFrame:
    """The rule table reduced to what Silver needs, keyed by exact event_type text."""
    return rules.select(
        "event_type",
        F.col("severity_score").cast("int").alias("_rule_severity"),
        F.col("rule_sentiment").alias("_rule_sentiment"),
        F.col("sector_relevance").alias("_rule_sector"),
    )


def flag_high_severity(df: DataFrame, threshold: int = HIGH_SEVERITY_THRESHOLD) -> DataFrame:
    """``is_high_severity``: severity_score at or above ``threshold``."""
    return df.withColumn("is_high_severity", F.col("severity_score") >= threshold)


def flag_market_moving(df: DataFrame) -> DataFrame:
    """``is_market_moving``: the rule sentiment is BEARISH, BULLISH or CRITICAL."""
    return df.withColumn("is_market_moving", F.col("preliminary_sentiment").isin(*MARKET_MOVING_SENTIMENTS))


def apply_event_rules(filings: DataFrame, rules: DataFrame) -> DataFrame:
    """Severity, rule sentiment, sector and the two flags from the rule table.

    One broadcast left join on the exact event_type text serves all three
    lookups; types missing from the table get severity 1, NEUTRAL and GENERAL.
    """
    joined = lookup_join(filings, rule_columns(rules), "event_type", "left")
    severity = F.coalesce(F.col("_rule_severity"), F.lit(DEFAULT_SEVERITY)).cast("int")
    sentiment = F.coalesce(F.col("_rule_sentiment"), F.lit(DEFAULT_RULE_SENTIMENT))
    looked_up = (joined
                 .withColumn("severity_score", severity)
                 .withColumn("preliminary_sentiment", sentiment)
                 .withColumn("sector_relevance", F.coalesce(F.col("_rule_sector"), F.lit(DEFAULT_SECTOR)))
                 .drop("_rule_severity", "_rule_sentiment", "_rule_sector"))
    return flag_market_moving(flag_high_severity(looked_up))


def to_silver(parsed: DataFrame, rules: DataFrame, version: str = ETL_VERSION,
              keep: tuple[str, ...] = ()) -> DataFrame:
    """Silver rows (19 columns) from parsed documents; ``keep`` carries extra columns."""
    enriched = apply_event_rules(accepted_documents(parsed), rules) \
        .withColumn("etl_version", F.lit(version))
    return enriched.select(*SILVER_COLUMNS, *keep)


def bronze_to_silver(files: DataFrame, rules: DataFrame) -> DataFrame:
    """The ETL: landed files -> Silver rows (rejected documents are left out)."""
    return to_silver(parse_documents(files), rules)


# Equivalent SQL (DuckDB dialect) for the parsed documents and the Silver rows, over the
# bronze_files and event_rules tables.  A repeated key keeps its last occurrence; values are
# rendered as Python shows a loaded JSON value.
PARSED_DOCUMENTS_SQL = """
WITH files AS (
  SELECT path, content FROM bronze_files
  WHERE regexp_matches(path, '^[^/]*/[^/_.][^/]*[.]json$')
), checked AS (
  SELECT path, content,
         CASE WHEN regexp_matches(content, '^[\\s\\x0b\\x1c-\\x1f]*$') THEN 'empty'
              WHEN NOT coalesce(json_valid(content), false) THEN 'invalid_json'
              WHEN json_type(content::JSON) <> 'OBJECT' THEN 'not_object' END AS early
  FROM files
), kv AS (
  SELECT c.path, e.key, e.value, e.type
  FROM checked c, json_each(CASE WHEN c.early IS NULL THEN c.content ELSE '{}' END) e
  QUALIFY row_number() OVER (PARTITION BY c.path, e.key ORDER BY e.id DESC) = 1
), doc AS (
  SELECT c.path, c.early,
         max(CAST(kv.value AS VARCHAR)) FILTER (WHERE kv.key = 'filing_id') AS v_filing_id,
         max(kv.type) FILTER (WHERE kv.key = 'filing_id') AS t_filing_id,
         max(CAST(kv.value AS VARCHAR)) FILTER (WHERE kv.key = 'company_name') AS v_company_name,
         max(kv.type) FILTER (WHERE kv.key = 'company_name') AS t_company_name,
         max(CAST(kv.value AS VARCHAR)) FILTER (WHERE kv.key = 'cik') AS v_cik,
         max(kv.type) FILTER (WHERE kv.key = 'cik') AS t_cik,
         max(CAST(kv.value AS VARCHAR)) FILTER (WHERE kv.key = 'form_type') AS v_form_type,
         max(kv.type) FILTER (WHERE kv.key = 'form_type') AS t_form_type,
         max(CAST(kv.value AS VARCHAR)) FILTER (WHERE kv.key = 'filed_date') AS v_filed_date,
         max(kv.type) FILTER (WHERE kv.key = 'filed_date') AS t_filed_date,
         max(CAST(kv.value AS VARCHAR)) FILTER (WHERE kv.key = 'filed_datetime') AS v_filed_datetime,
         max(kv.type) FILTER (WHERE kv.key = 'filed_datetime') AS t_filed_datetime,
         max(CAST(kv.value AS VARCHAR)) FILTER (WHERE kv.key = 'accession_number') AS v_accession_number,
         max(kv.type) FILTER (WHERE kv.key = 'accession_number') AS t_accession_number,
         max(CAST(kv.value AS VARCHAR)) FILTER (WHERE kv.key = 'filing_url') AS v_filing_url,
         max(kv.type) FILTER (WHERE kv.key = 'filing_url') AS t_filing_url,
         max(CAST(kv.value AS VARCHAR)) FILTER (WHERE kv.key = 'item_code') AS v_item_code,
         max(kv.type) FILTER (WHERE kv.key = 'item_code') AS t_item_code,
         max(CAST(kv.value AS VARCHAR)) FILTER (WHERE kv.key = 'event_type') AS v_event_type,
         max(kv.type) FILTER (WHERE kv.key = 'event_type') AS t_event_type,
         max(CAST(kv.value AS VARCHAR)) FILTER (WHERE kv.key = 'ingested_at') AS v_ingested_at,
         max(kv.type) FILTER (WHERE kv.key = 'ingested_at') AS t_ingested_at
  FROM checked c LEFT JOIN kv ON c.path = kv.path
  GROUP BY c.path, c.early
), dated AS (
  SELECT *,
         CASE WHEN t_filed_date = 'VARCHAR' THEN v_filed_date::JSON ->> '$' END AS fd_text,
         string_split(substring(CASE WHEN t_filed_date = 'VARCHAR' THEN v_filed_date::JSON ->> '$' END, 1, 10), '-') AS fd_parts
  FROM doc
), judged AS (
  SELECT *,
         CASE WHEN early IS NOT NULL THEN early
              WHEN t_event_type IN ('ARRAY', 'OBJECT') THEN 'bad_event_type'
              WHEN t_filed_date IN ('NULL', 'BOOLEAN', 'BIGINT', 'UBIGINT', 'DOUBLE', 'OBJECT') THEN 'bad_filed_date'
              WHEN t_filed_date = 'ARRAY' AND json_array_length(v_filed_date::JSON) >= 10 THEN 'bad_filed_date'
              WHEN t_filed_date = 'VARCHAR' AND length(fd_text) >= 10 AND (
                   len(fd_parts) < 2
                   OR NOT regexp_matches(fd_parts[1], '^\\s*[+]?[0-9]+\\s*$')
                   OR NOT regexp_matches(fd_parts[2], '^\\s*[+]?[0-9]+\\s*$')) THEN 'bad_filed_date'
         END AS reject_reason
  FROM dated
)
SELECT path, reject_reason,
       CASE WHEN t_filing_id IS NULL THEN ''
            WHEN t_filing_id = 'VARCHAR' THEN v_filing_id::JSON ->> '$'
            WHEN t_filing_id = 'NULL' THEN 'None'
            WHEN t_filing_id = 'BOOLEAN' THEN CASE WHEN v_filing_id = 'true' THEN 'True' ELSE 'False' END
            WHEN v_filing_id = 'NaN' THEN 'nan'
            WHEN v_filing_id = 'Infinity' THEN 'inf'
            WHEN v_filing_id = '-Infinity' THEN '-inf'
            ELSE CAST(v_filing_id AS VARCHAR) END AS filing_id,
       CASE WHEN t_company_name IS NULL THEN ''
            WHEN t_company_name = 'VARCHAR' THEN v_company_name::JSON ->> '$'
            WHEN t_company_name = 'NULL' THEN 'None'
            WHEN t_company_name = 'BOOLEAN' THEN CASE WHEN v_company_name = 'true' THEN 'True' ELSE 'False' END
            WHEN v_company_name = 'NaN' THEN 'nan'
            WHEN v_company_name = 'Infinity' THEN 'inf'
            WHEN v_company_name = '-Infinity' THEN '-inf'
            ELSE CAST(v_company_name AS VARCHAR) END AS company_name,
       CASE WHEN t_cik IS NULL THEN ''
            WHEN t_cik = 'VARCHAR' THEN v_cik::JSON ->> '$'
            WHEN t_cik = 'NULL' THEN 'None'
            WHEN t_cik = 'BOOLEAN' THEN CASE WHEN v_cik = 'true' THEN 'True' ELSE 'False' END
            WHEN v_cik = 'NaN' THEN 'nan'
            WHEN v_cik = 'Infinity' THEN 'inf'
            WHEN v_cik = '-Infinity' THEN '-inf'
            ELSE CAST(v_cik AS VARCHAR) END AS cik,
       CASE WHEN t_form_type IS NULL THEN '8-K'
            WHEN t_form_type = 'VARCHAR' THEN v_form_type::JSON ->> '$'
            WHEN t_form_type = 'NULL' THEN 'None'
            WHEN t_form_type = 'BOOLEAN' THEN CASE WHEN v_form_type = 'true' THEN 'True' ELSE 'False' END
            WHEN v_form_type = 'NaN' THEN 'nan'
            WHEN v_form_type = 'Infinity' THEN 'inf'
            WHEN v_form_type = '-Infinity' THEN '-inf'
            ELSE CAST(v_form_type AS VARCHAR) END AS form_type,
       CASE WHEN t_filed_date IS NULL THEN ''
            WHEN t_filed_date = 'VARCHAR' THEN v_filed_date::JSON ->> '$'
            WHEN t_filed_date = 'NULL' THEN 'None'
            WHEN t_filed_date = 'BOOLEAN' THEN CASE WHEN v_filed_date = 'true' THEN 'True' ELSE 'False' END
            WHEN v_filed_date = 'NaN' THEN 'nan'
            WHEN v_filed_date = 'Infinity' THEN 'inf'
            WHEN v_filed_date = '-Infinity' THEN '-inf'
            ELSE CAST(v_filed_date AS VARCHAR) END AS filed_date,
       CASE WHEN t_filed_datetime IS NULL THEN ''
            WHEN t_filed_datetime = 'VARCHAR' THEN v_filed_datetime::JSON ->> '$'
            WHEN t_filed_datetime = 'NULL' THEN 'None'
            WHEN t_filed_datetime = 'BOOLEAN' THEN CASE WHEN v_filed_datetime = 'true' THEN 'True' ELSE 'False' END
            WHEN v_filed_datetime = 'NaN' THEN 'nan'
            WHEN v_filed_datetime = 'Infinity' THEN 'inf'
            WHEN v_filed_datetime = '-Infinity' THEN '-inf'
            ELSE CAST(v_filed_datetime AS VARCHAR) END AS filed_datetime,
       CASE WHEN t_accession_number IS NULL THEN ''
            WHEN t_accession_number = 'VARCHAR' THEN v_accession_number::JSON ->> '$'
            WHEN t_accession_number = 'NULL' THEN 'None'
            WHEN t_accession_number = 'BOOLEAN' THEN CASE WHEN v_accession_number = 'true' THEN 'True' ELSE 'False' END
            WHEN v_accession_number = 'NaN' THEN 'nan'
            WHEN v_accession_number = 'Infinity' THEN 'inf'
            WHEN v_accession_number = '-Infinity' THEN '-inf'
            ELSE CAST(v_accession_number AS VARCHAR) END AS accession_number,
       CASE WHEN t_filing_url IS NULL THEN ''
            WHEN t_filing_url = 'VARCHAR' THEN v_filing_url::JSON ->> '$'
            WHEN t_filing_url = 'NULL' THEN 'None'
            WHEN t_filing_url = 'BOOLEAN' THEN CASE WHEN v_filing_url = 'true' THEN 'True' ELSE 'False' END
            WHEN v_filing_url = 'NaN' THEN 'nan'
            WHEN v_filing_url = 'Infinity' THEN 'inf'
            WHEN v_filing_url = '-Infinity' THEN '-inf'
            ELSE CAST(v_filing_url AS VARCHAR) END AS filing_url,
       CASE WHEN t_item_code IS NULL THEN 'UNKNOWN'
            WHEN t_item_code = 'VARCHAR' THEN v_item_code::JSON ->> '$'
            WHEN t_item_code = 'NULL' THEN 'None'
            WHEN t_item_code = 'BOOLEAN' THEN CASE WHEN v_item_code = 'true' THEN 'True' ELSE 'False' END
            WHEN v_item_code = 'NaN' THEN 'nan'
            WHEN v_item_code = 'Infinity' THEN 'inf'
            WHEN v_item_code = '-Infinity' THEN '-inf'
            ELSE CAST(v_item_code AS VARCHAR) END AS item_code,
       CASE WHEN t_event_type IS NULL THEN 'UNKNOWN'
            WHEN t_event_type = 'VARCHAR' THEN v_event_type::JSON ->> '$'
            WHEN t_event_type = 'NULL' THEN 'None'
            WHEN t_event_type = 'BOOLEAN' THEN CASE WHEN v_event_type = 'true' THEN 'True' ELSE 'False' END
            WHEN v_event_type = 'NaN' THEN 'nan'
            WHEN v_event_type = 'Infinity' THEN 'inf'
            WHEN v_event_type = '-Infinity' THEN '-inf'
            ELSE CAST(v_event_type AS VARCHAR) END AS event_type,
       CASE WHEN t_ingested_at IS NULL THEN ''
            WHEN t_ingested_at = 'VARCHAR' THEN v_ingested_at::JSON ->> '$'
            WHEN t_ingested_at = 'NULL' THEN 'None'
            WHEN t_ingested_at = 'BOOLEAN' THEN CASE WHEN v_ingested_at = 'true' THEN 'True' ELSE 'False' END
            WHEN v_ingested_at = 'NaN' THEN 'nan'
            WHEN v_ingested_at = 'Infinity' THEN 'inf'
            WHEN v_ingested_at = '-Infinity' THEN '-inf'
            ELSE CAST(v_ingested_at AS VARCHAR) END AS ingested_at,
       CAST(CASE WHEN t_filed_date IS NULL THEN 2026
                 WHEN t_filed_date = 'VARCHAR' AND length(fd_text) >= 10 THEN CAST(trim(fd_parts[1]) AS INTEGER)
                 ELSE 2026 END AS INTEGER) AS filing_year,
       CAST(CASE WHEN t_filed_date IS NULL THEN 1
                 WHEN t_filed_date = 'VARCHAR' AND length(fd_text) >= 10 THEN CAST(trim(fd_parts[2]) AS INTEGER)
                 ELSE 7 END AS INTEGER) AS filing_month
FROM judged
"""

def _silver_rows_sql(extra: str = "") -> str:
    return "WITH parsed AS (" + PARSED_DOCUMENTS_SQL + """)
SELECT """ + extra + """p.filing_id, p.company_name, p.cik, p.form_type, p.filed_date, p.filed_datetime,
       p.accession_number, p.filing_url, p.item_code, p.event_type, p.ingested_at,
       CAST(coalesce(r.severity_score, 1) AS INTEGER) AS severity_score,
       coalesce(r.rule_sentiment, 'NEUTRAL') AS preliminary_sentiment,
       coalesce(r.sector_relevance, 'GENERAL') AS sector_relevance,
       coalesce(r.severity_score, 1) >= 4 AS is_high_severity,
       coalesce(r.rule_sentiment, 'NEUTRAL') IN ('BEARISH', 'BULLISH', 'CRITICAL') AS is_market_moving,
       'glue-etl-v1' AS etl_version, p.filing_year, p.filing_month
FROM parsed p LEFT JOIN event_rules r ON p.event_type = r.event_type
WHERE p.reject_reason IS NULL
"""


SILVER_ROWS_SQL = _silver_rows_sql()

# Silver rows with the path of the file each came from.
SILVER_ROWS_WITH_PATH_SQL = _silver_rows_sql("p.path AS source_path, ")

REJECTED_FILINGS_SQL = "SELECT path, reject_reason AS reason FROM (" + PARSED_DOCUMENTS_SQL + \
    ") WHERE reject_reason IS NOT NULL"


def with_silver(select_sql: str) -> str:
    """Equivalent SQL: ``select_sql`` evaluated over a ``silver`` relation built from the tables."""
    return "WITH silver AS (" + SILVER_ROWS_SQL + ")\n" + select_sql
