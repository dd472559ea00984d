"""Query entry points: each takes a session and a data folder and returns a DataFrame.

The folder holds one Parquet table per input (``bronze_files``,
``event_rules``, ``sentiment_responses``, ``feed_polls``,
``seen_fingerprints``, ``filing_exhibits``, ``sentiment_lexicon``).  These
functions only wire tables to the operators; all logic lives in
``operators``, ``plans`` and ``streaming``.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import batch as B
from .operators import gold as G
from .operators import ingest
from .operators import sentiment as SE
from .operators.sentiment import Lexicon
from .operators import silver as S
from .plans import companies as CO
from .plans import exhibits as EX
from .plans import feed_reports as FR
from .plans import history as HI
from .plans import identity as ID
from .plans import learned as ML
from .plans import quality as Q
from .plans import reports as R
from .plans import summaries as SU
from .plans import trends as T
from .plans import views as V
from .sources import feed
from .session import scratch_path
from .sources import layers as LY
from .sources import packed as PK
from .sources import seen_store as SEEN
from .sources.tables import load_table, stream_table
from .streaming import jobs as ST
from .operators import upsert as UP


# Shared layers -------------------------------------------------------------------

def _parsed(spark: SparkSession, base_dir: str, carry: tuple[str, ...] = ()) -> DataFrame:
    return S.parse_documents(load_table(spark, base_dir, "bronze_files"), carry=carry)


def _silver(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.to_silver(_parsed(spark, base_dir), load_table(spark, base_dir, "event_rules"))


def _gold(spark: SparkSession, base_dir: str) -> DataFrame:
    # The source path is unique per row, so it spreads filings without an
    # accession deterministically across the join's reducers.
    silver = S.to_silver(_parsed(spark, base_dir), load_table(spark, base_dir, "event_rules"), keep=("path",))
    return G.silver_to_gold(silver, load_table(spark, base_dir, "sentiment_responses"), salt_col="path")


# ETL and sentiment jobs ---------------------------------------------------------------

def bronze_to_silver(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silver rows parsed and enriched from the landed Bronze files."""
    return _silver(spark, base_dir)


def rejected_filings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bronze documents the ETL quarantines, with the first failing reason."""
    return S.rejected_documents(_parsed(spark, base_dir))


def silver_to_gold(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gold rows: Silver plus classifier label, confidence, signal and action."""
    return _gold(spark, base_dir)


def stage_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row counts of the scanned, rejected, Silver, Gold and scored stages, from one parse."""
    parsed = _parsed(spark, base_dir)
    attached = G.attach_responses(parsed, load_table(spark, base_dir, "sentiment_responses"), salt_col="path")
    return R.stage_counts_one_pass(attached)


def event_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silver filings by event type, rule sentiment and severity: most severe and most frequent first, top 20."""
    return R.event_distribution(_silver(spark, base_dir))


def top_high_severity(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 most severe high-severity Silver filings (ties broken by id, company, type, date)."""
    return R.top_high_severity(_silver(spark, base_dir))


def sentiment_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gold filings by trading signal and classifier label, with mean confidence."""
    return R.sentiment_distribution(_gold(spark, base_dir))


def top_bearish(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 strongest high-severity bearish signals."""
    return R.top_bearish(_gold(spark, base_dir))


def top_bullish(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 10 most confident bullish signals."""
    return R.top_bullish(_gold(spark, base_dir))


def immediate_review(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first 20 filings, by filing id, whose recommended action is immediate review."""
    return R.immediate_review(_gold(spark, base_dir))


# Views and dashboard figures ------------------------------------------------------------

def filing_intelligence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every Gold filing with signal, confidence in percent, severity and action (the feed view)."""
    return V.filing_intelligence(_gold(spark, base_dir))


def filtered_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The feed view limited to BULLISH and BEARISH signals (an empty choice keeps every row)."""
    return V.filtered_feed(_gold(spark, base_dir))


def watchlist(spark: SparkSession, base_dir: str) -> DataFrame:
    """High-severity or bearish filings with their links (the watchlist view)."""
    return V.watchlist(_gold(spark, base_dir), match="any")


def watchlist_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """The strict watchlist: filings that are both high-severity and bearish."""
    return V.watchlist(_gold(spark, base_dir), match="all")


def signal_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Filing count, mean confidence and mean severity per signal and action."""
    return V.signal_summary(_gold(spark, base_dir))


def sector_intelligence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Filing count, mean confidence and mean severity per sector and signal."""
    return V.sector_intelligence(_gold(spark, base_dir))


def feed_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headline figures of the feed page: total, bearish, bullish and immediate-review filings."""
    return V.feed_kpis(V.filing_intelligence(_gold(spark, base_dir)))


def signal_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Filings per trading signal."""
    return V.signal_counts(V.filing_intelligence(_gold(spark, base_dir)))


def top_event_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most frequent event types with their counts."""
    return V.top_event_types(V.filing_intelligence(_gold(spark, base_dir)))


def watchlist_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headline figures of the watchlist page: filings, immediate reviews and mean severity."""
    return V.watchlist_kpis(V.watchlist(_gold(spark, base_dir)))


def watchlist_severity_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Watchlist filings per severity, lowest first."""
    return V.watchlist_severity_counts(V.watchlist(_gold(spark, base_dir)))


def watchlist_action_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Watchlist filings per recommended action."""
    return V.watchlist_action_counts(V.watchlist(_gold(spark, base_dir)))


def signal_action_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Signal and signal/action levels with filing counts and weighted mean confidence (treemap data)."""
    return V.signal_action_rollup(_gold(spark, base_dir))


def sector_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Filings per sector, summed over signals."""
    return V.sector_totals(V.sector_intelligence(_gold(spark, base_dir)))


def sector_signal_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sector by signal filing counts, one column per signal."""
    return V.sector_signal_matrix(_gold(spark, base_dir))


def gold_sql_views(spark: SparkSession, base_dir: str,
                   sql: str = "SELECT trading_signal, count(*) AS filing_count FROM watchlist "
                              "GROUP BY trading_signal") -> DataFrame:
    """Expose Gold and its four views to SQL and run a caller's query (default: watchlist by signal)."""
    return V.query_gold(spark, _gold(spark, base_dir), sql)


def sql_view_filters(spark: SparkSession, base_dir: str, sql: str = V.EVENT_TYPES_BY_CHOICE) -> DataFrame:
    """Run a caller's SQL with the dashboard's choices as arguments (default: event types that each choice brings up)."""
    V.register_filters(spark, _gold(spark, base_dir))
    return spark.sql(sql)


# Feed ingestion and monitoring --------------------------------------------------------

def _feed_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    polls = load_table(spark, base_dir, "feed_polls")
    return feed.parse_feed(polls, load_table(spark, base_dir, "event_rules"), keep=("polled_at",))


def parse_feed_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per entry of every readable feed poll, with Bronze fields and chosen item code."""
    return _feed_entries(spark, base_dir).select(*feed.FEED_ENTRY_COLUMNS)


def _ingested(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.feed_to_bronze(_feed_entries(spark, base_dir),
                                 load_table(spark, base_dir, "seen_fingerprints"))


def feed_to_bronze(spark: SparkSession, base_dir: str) -> DataFrame:
    """New 8-K filings from the feed, first sighting only, minus the seen set."""
    return _ingested(spark, base_dir)


def update_seen_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """The seen set merged with the fingerprints of this run's new filings."""
    return ingest.merge_seen(load_table(spark, base_dir, "seen_fingerprints"), _ingested(spark, base_dir))


def feed_poll_health(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC day: polls, failed and malformed polls, entries and first-ever listings."""
    return FR.poll_health(feed.parse_polls(load_table(spark, base_dir, "feed_polls")))


def feed_entry_exposure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per accession: how many polls listed it, first and last poll time, and its form."""
    return FR.entry_exposure(_feed_entries(spark, base_dir))


def detection_latency_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Time from a filing's feed publication stamp to the first poll that listed it, by month."""
    return FR.detection_latency_by_month(FR.first_detection(_feed_entries(spark, base_dir)))


def detection_latency_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of detection latency per month."""
    return FR.detection_latency_percentiles(FR.first_detection(_feed_entries(spark, base_dir)))


def feed_coverage_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Polls that share no filing with the feed's poll before them, and the time between the two."""
    entries = feed.parse_feed(load_table(spark, base_dir, "feed_polls"), load_table(spark, base_dir, "event_rules"),
                              keep=("feed_url", "polled_at"))
    return FR.feed_coverage_gaps(entries)


def item_code_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of item codes disclosed together in one 8-K filing, with filing counts."""
    return FR.item_code_pairs(FR.first_detection(_feed_entries(spark, base_dir)))


def feed_bronze_reconcile(spark: SparkSession, base_dir: str) -> DataFrame:
    """8-K accessions listed in the feed but missing from Silver, and the reverse."""
    entries = _feed_entries(spark, base_dir).where(F.col("form_type") == "8-K") \
        .select("accession_number").where(F.col("accession_number").isNotNull())
    return FR.feed_bronze_reconcile(entries, _silver(spark, base_dir))


# Company analytics ---------------------------------------------------------------

def company_signal_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per company: filings by signal, immediate reviews, worst severity and event types."""
    return CO.company_signal_profile(_gold(spark, base_dir))


def watchlist_by_company(spark: SparkSession, base_dir: str) -> DataFrame:
    """The watchlist rolled up per company: filings, reviews, bearish signals, worst severity, latest date."""
    return CO.watchlist_by_company(_gold(spark, base_dir))


def top_filers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 companies with the most Silver filings."""
    return CO.top_filers(_silver(spark, base_dir))


def company_name_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Companies whose filings spell the name in two or more ways, with the usual spelling."""
    return CO.company_name_variants(_silver(spark, base_dir))


def approx_distinct_filers_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct filing companies per partition month (HyperLogLog++)."""
    return CO.approx_distinct_filers_by_month(_silver(spark, base_dir))


def approx_top_filers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Companies holding a large share of keyed Silver filings, found with a frequent-items sketch."""
    return CO.approx_top_filers(_silver(spark, base_dir))


def cik_name_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Connected components of company keys and folded names that co-occur in filings."""
    return ID.cik_name_components(_silver(spark, base_dir))


# Quality, trends and latency -------------------------------------------------------------

def duplicate_filings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accessions landed in Bronze more than once, with how often and when."""
    return Q.duplicate_filings(_silver(spark, base_dir))


def unmatched_event_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event-type texts no rule row matches, with counts and the rule a clean-up would match."""
    return Q.unmatched_event_types(_silver(spark, base_dir), load_table(spark, base_dir, "event_rules"))


def label_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accessions whose classifier label changed between repeated scoring requests."""
    return Q.label_changes(load_table(spark, base_dir, "sentiment_responses"))


def unscored_filings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silver accessions that took the classifier fallback, with the cause."""
    silver = S.to_silver(_parsed(spark, base_dir), load_table(spark, base_dir, "event_rules"), keep=("path",))
    attached = G.attach_responses(silver, load_table(spark, base_dir, "sentiment_responses"), salt_col="path")
    return Q.unscored_filings(attached)


def bronze_key_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys of the landed documents with their JSON types, per landing month."""
    return Q.bronze_key_drift(load_table(spark, base_dir, "bronze_files"))


def signal_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each filing's way from publication to its signal, and the stage it has reached."""
    silver = B.silver_versions(load_table(spark, base_dir, "bronze_files"), load_table(spark, base_dir, "event_rules"))
    return Q.signal_latency(_feed_entries(spark, base_dir), silver, load_table(spark, base_dir, "sentiment_responses"))


def bronze_landing_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per landing folder: files, bytes and rejected documents."""
    return Q.bronze_landing_volume(_parsed(spark, base_dir, carry=("size_bytes",)))


def reconcile_layers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five row-count checks across Bronze, Silver, Gold and the views, over layers stored for the run."""
    root = scratch_path(spark, "reconcile")
    _parsed(spark, base_dir).write.parquet(f"{root}/parsed")
    parsed = spark.read.parquet(f"{root}/parsed")
    S.to_silver(parsed, load_table(spark, base_dir, "event_rules"), keep=("path",)).write.parquet(f"{root}/silver")
    silver = spark.read.parquet(f"{root}/silver")
    G.silver_to_gold(silver, load_table(spark, base_dir, "sentiment_responses"), salt_col="path") \
        .write.parquet(f"{root}/gold")
    gold = spark.read.parquet(f"{root}/gold")
    return Q.reconcile_layers(parsed, silver, gold, V.signal_summary(gold), V.sector_intelligence(gold),
                              V.watchlist(gold))


def monthly_signal_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Signals per filing month with the high-severity count."""
    return T.monthly_signal_trend(_gold(spark, base_dir))


def sector_monthly_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Filings and bearish share per sector and filing month."""
    return T.sector_monthly_trend(_gold(spark, base_dir))


def critical_event_precursors(spark: SparkSession, base_dir: str, days: int = 90) -> DataFrame:
    """Per event type, how often and how soon the same company files a critical event afterwards."""
    return T.critical_event_precursors(_silver(spark, base_dir), days)


def signal_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every filing's severity, signal and action as they stood at each point in time."""
    files = load_table(spark, base_dir, "bronze_files").unionByName(load_table(spark, base_dir, "bronze_corrections"))
    return HI.signal_history(B.silver_versions(files, load_table(spark, base_dir, "event_rules")),
                             load_table(spark, base_dir, "sentiment_responses"))


def rule_model_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule sentiment against classifier signal, with shares within each rule sentiment."""
    return T.rule_model_agreement(_gold(spark, base_dir))


def event_signal_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Classifier signals per event type, with shares within each event type."""
    return T.event_signal_mix(_gold(spark, base_dir))


def late_filings_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Filings landed more than a day after filing, and the worst lag, per month."""
    return T.late_filings_by_month(_silver(spark, base_dir))


def ingest_latency_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile filing-to-landing delay per month."""
    return T.ingest_latency_percentiles(_silver(spark, base_dir))


def rolling_bearish_30d(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per company and filing day: filings and bearish signals in the trailing 30 days."""
    return T.rolling_bearish_30d(_gold(spark, base_dir))


def filing_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Time since the same company's previous filing, per filing."""
    return T.filing_gaps(_silver(spark, base_dir))


# Classifier inputs and lexicon scoring ----------------------------------------------------

def _lexicon(spark: SparkSession, base_dir: str) -> Lexicon:
    return Lexicon.from_table(load_table(spark, base_dir, "sentiment_lexicon"))


def classifier_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """The narrative each Silver filing sends to the classifier, cut to 4,800 characters."""
    return SE.classifier_requests(_silver(spark, base_dir), load_table(spark, base_dir, "event_rules"))


def narrative_lexicon_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lexicon label and class scores of each classifier request."""
    requests = classifier_requests(spark, base_dir)
    return SE.score_with_lexicon(requests, "narrative", load_table(spark, base_dir, "sentiment_lexicon"),
                                 keep=["filing_id", "accession_number"])


def score_with_model(spark: SparkSession, base_dir: str, classifier=None, batch_size: int = 25,
                     pause_seconds: float = 0.0) -> DataFrame:
    """Score classifier requests with a Python classifier in batches (default: the lexicon rules).

    Each distinct narrative is sent once, in requests of at most
    ``batch_size`` texts; a failed request gives its rows NEUTRAL and 0.5.
    """
    requests = classifier_requests(spark, base_dir)
    model = classifier or SE.LexiconClassifier(_lexicon(spark, base_dir))
    scored = SE.score_distinct(requests, "narrative", model, batch_size=batch_size, pause_seconds=pause_seconds)
    return scored.select(
        "filing_id", "accession_number", "text_chars",
        F.coalesce("label", F.lit(G.FALLBACK_LABEL)).alias("sentiment_label"),
        F.when(F.col("label").isNull(), F.lit(G.FALLBACK_CONFIDENCE))
        .otherwise(G.label_confidence(F.col("label"), F.col("scores"))).alias("sentiment_confidence"),
        "failed")


def rescore_fallback_filings(spark: SparkSession, base_dir: str, classifier=None, batch_size: int = 25,
                             pause_seconds: float = 0.5) -> DataFrame:
    """Gold rows of the filings that had no usable label, scored again (default: by the lexicon rules)."""
    rules = load_table(spark, base_dir, "event_rules")
    unscored = B.fallback_rows(B.silver_versions(load_table(spark, base_dir, "bronze_files"), rules),
                               load_table(spark, base_dir, "sentiment_responses"))
    model = classifier or SE.LexiconClassifier(_lexicon(spark, base_dir))
    return B.rescore(unscored, rules, model, batch_size, pause_seconds)


def exhibit_lexicon_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lexicon label and class scores of each whole exhibit text."""
    return EX.exhibit_lexicon_sentiment(load_table(spark, base_dir, "filing_exhibits"),
                                        load_table(spark, base_dir, "sentiment_lexicon"))


def exhibit_term_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per lexicon term: exhibits containing it and total occurrences."""
    return EX.exhibit_term_counts(load_table(spark, base_dir, "filing_exhibits"),
                                  load_table(spark, base_dir, "sentiment_lexicon"))


def lexicon_vs_analyst(spark: SparkSession, base_dir: str) -> DataFrame:
    """Confusion matrix of lexicon labels against analyst labels on exhibits."""
    return EX.lexicon_vs_analyst(load_table(spark, base_dir, "filing_exhibits"),
                                        load_table(spark, base_dir, "sentiment_lexicon"))


def exhibit_classifier_inputs(spark: SparkSession, base_dir: str) -> DataFrame:
    """English exhibits cut to the classifier limit, with what was cut."""
    return EX.exhibit_classifier_inputs(load_table(spark, base_dir, "filing_exhibits"))


def classifier_calibration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of exhibits on which analysts agree with the classifier, per tenth of its confidence."""
    return EX.classifier_calibration(load_table(spark, base_dir, "filing_exhibits"),
                                     load_table(spark, base_dir, "sentiment_responses"))


def gold_from_exhibits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write Gold with signals from the filings' own exhibits where they have any, and return it."""
    silver = S.to_silver(_parsed(spark, base_dir), load_table(spark, base_dir, "event_rules"), keep=("path",))
    gold = EX.gold_from_exhibits(silver, load_table(spark, base_dir, "sentiment_responses"),
                                 load_table(spark, base_dir, "filing_exhibits"),
                                 load_table(spark, base_dir, "sentiment_lexicon"))
    path = scratch_path(spark, "gold-from-exhibits")
    LY.write_gold(gold, path)
    return spark.read.schema(gold.schema).parquet(path).select(gold.columns)


def train_exhibit_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labels for unlabelled exhibits from a model learned on analyst-labelled ones."""
    return ML.train_and_predict(load_table(spark, base_dir, "filing_exhibits"))



# Layer maintenance ----------------------------------------------------------------------

def silver_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silver holding only the latest landed version of each accession number."""
    parsed = _parsed(spark, base_dir, carry=("modified_at",))
    return UP.latest_versions(S.to_silver(parsed, load_table(spark, base_dir, "event_rules"),
                                          keep=("modified_at", "path"))).select(*S.SILVER_COLUMNS)


def rebuild_gold_partition(spark: SparkSession, base_dir: str, year: int = 2026, month: int = 7) -> DataFrame:
    """The Gold rows of one month, as a single-month backfill rewrites them."""
    return LY.month_rows(_gold(spark, base_dir), year, month)


def compact_bronze(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pack the landed files by day, read them back and list each with its size and checksum."""
    packed = f"{scratch_path(spark, 'packed-bronze')}/files"
    PK.pack_bronze(spark, load_table(spark, base_dir, "bronze_files"), packed)
    return PK.read_packed(spark, packed).select(
        "path", "modified_at", "size_bytes", F.md5(F.col("content").cast("binary")).alias("content_md5"))


def _stored_silver(spark: SparkSession, base_dir: str, root: str) -> None:
    """Store Silver with the latest version of each filing of the landed files."""
    versions = B.silver_versions(load_table(spark, base_dir, "bronze_files"), load_table(spark, base_dir, "event_rules"))
    B.merge_into_silver(spark, versions, f"{root}/silver")


def _merge_corrections(spark: SparkSession, base_dir: str, root: str) -> DataFrame:
    return B.merge_report(spark, load_table(spark, base_dir, "bronze_corrections"),
                          load_table(spark, base_dir, "event_rules"), f"{root}/silver", f"{root}/quarantine")


def silver_merge_write(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the late batch into stored Silver and report what became of each stored month."""
    root = scratch_path(spark, "silver-merge-write")
    _stored_silver(spark, base_dir, root)
    return _merge_corrections(spark, base_dir, root)


def gold_partition_rebuild_write(spark: SparkSession, base_dir: str, year: int = 2026, month: int = 7) -> DataFrame:
    """Rebuild single months of stored Gold after Silver has changed, and report on every stored month."""
    root = scratch_path(spark, "gold-rebuild-write")
    responses = load_table(spark, base_dir, "sentiment_responses")
    _stored_silver(spark, base_dir, root)
    LY.write_gold(G.silver_to_gold(spark.read.parquet(f"{root}/silver"), responses, salt_col="path"), f"{root}/gold")
    _merge_corrections(spark, base_dir, root)
    return B.rebuild_report(spark, f"{root}/silver", responses, f"{root}/gold", year, month)


def refresh_summaries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store Gold and its summaries, merge the late batch, refresh the months it changed, and return the summaries."""
    root = scratch_path(spark, "refresh-summaries")
    responses = load_table(spark, base_dir, "sentiment_responses")
    _stored_silver(spark, base_dir, root)
    SU.refresh(spark, f"{root}/silver", responses, f"{root}/gold", f"{root}/summaries")
    B.merge_into_silver(spark, B.silver_versions(load_table(spark, base_dir, "bronze_corrections"),
                                                 load_table(spark, base_dir, "event_rules")), f"{root}/silver")
    SU.refresh(spark, f"{root}/silver", responses, f"{root}/gold", f"{root}/summaries")
    return SU.read_summaries(spark, f"{root}/summaries")


def refresh_from_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store Bronze, Silver and the seen set, take in the feed's new filings, and return the Gold table."""
    root = scratch_path(spark, "refresh-from-feed")
    files, rules = load_table(spark, base_dir, "bronze_files"), load_table(spark, base_dir, "event_rules")
    PK.pack_bronze(spark, files, f"{root}/bronze")
    B.merge_documents(spark, PK.read_packed(spark, f"{root}/bronze"), rules, f"{root}/silver",
                      lambda rejected: LY.write_quarantine(rejected, f"{root}/quarantine"))
    SEEN.add_seen(load_table(spark, base_dir, "seen_fingerprints"), f"{root}/seen")
    B.refresh_from_feed(spark, load_table(spark, base_dir, "feed_polls"), rules,
                        load_table(spark, base_dir, "sentiment_responses"), f"{root}/seen", f"{root}/bronze",
                        f"{root}/silver", f"{root}/gold", f"{root}/quarantine", "feed")
    return LY.read_gold(spark, f"{root}/gold").select(*G.GOLD_COLUMNS)


# Streaming jobs ---------------------------------------------------------------------------

def _stream_scratch(spark: SparkSession, name: str) -> tuple[str, str]:
    root = scratch_path(spark, name)
    return f"{root}/out", f"{root}/checkpoint"


def _ingested_stream(spark: SparkSession, polls: DataFrame, rules: DataFrame, seen: DataFrame,
                     horizon: timedelta | None = None) -> DataFrame:
    out, checkpoint = _stream_scratch(spark, "feed-ingest")
    ST.run_feed_ingest(polls, rules, seen, out, checkpoint, horizon=horizon)
    return spark.read.schema(ST.INGEST_SCHEMA + ", landing_day string").json(out).select(*ST.INGEST_SCHEMA_COLUMNS)


def stream_feed_ingest(spark: SparkSession, base_dir: str, horizon: timedelta | None = None) -> DataFrame:
    """Run continuous ingestion once over every landed poll; return what it appended to Bronze."""
    return _ingested_stream(spark, stream_table(spark, base_dir, "feed_polls", ST.FEED_POLL_SCHEMA),
                            load_table(spark, base_dir, "event_rules"), load_table(spark, base_dir, "seen_fingerprints"),
                            horizon)


def ingest_feed_files(spark: SparkSession, folder: str, rules: DataFrame, seen: DataFrame) -> DataFrame:
    """Take in the feed documents that lie in ``folder`` as XML files, and list unreadable ones apart.

    Returns what was appended to Bronze.
    """
    parsed, progress = _stream_scratch(spark, "feed-documents")
    ST.run_feed_parse(feed.stream_feed_files(spark, folder), parsed, progress)
    quarantine, checkpoint = _stream_scratch(spark, "feed-quarantine")
    ST.run_feed_quarantine(ST.stream_parsed_feed(spark, parsed), quarantine, checkpoint)
    return _ingested_stream(spark, ST.stream_parsed_feed(spark, parsed), rules, seen)


def stream_feed_ingest_horizon(spark: SparkSession, base_dir: str) -> DataFrame:
    """Continuous ingestion whose dedup state expires one day after ingestion time."""
    return stream_feed_ingest(spark, base_dir, horizon=timedelta(days=1))


def _bronze_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    return stream_table(spark, base_dir, "bronze_files", ST.BRONZE_TABLE_SCHEMA)


def stream_bronze_to_silver(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the streaming ETL once over every landed file; return the Silver rows it appended."""
    out, checkpoint = _stream_scratch(spark, "bronze-to-silver")
    ST.run_bronze_to_silver(_bronze_stream(spark, base_dir), load_table(spark, base_dir, "event_rules"),
                            f"{out}/silver", f"{out}/quarantine", checkpoint)
    return LY.read_silver(spark, f"{out}/silver").select(*S.SILVER_COLUMNS)


def stream_signals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the streaming sentiment job once; return the Gold rows it appended."""
    out, checkpoint = _stream_scratch(spark, "signals")
    ST.run_signals(_bronze_stream(spark, base_dir), load_table(spark, base_dir, "event_rules"),
                   load_table(spark, base_dir, "sentiment_responses"), out, checkpoint)
    return LY.read_gold(spark, out).select(*G.GOLD_COLUMNS)


def stream_watchlist_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the alerting stream once; return the alerts it emitted."""
    out, checkpoint = _stream_scratch(spark, "watchlist-alerts")
    ST.run_watchlist_alerts(_bronze_stream(spark, base_dir), load_table(spark, base_dir, "event_rules"),
                            load_table(spark, base_dir, "sentiment_responses"), out, checkpoint)
    return spark.read.parquet(out).select(*V.WATCHLIST_COLUMNS)


def stream_hourly_signal_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the live hourly counts once; return the published snapshot."""
    out, checkpoint = _stream_scratch(spark, "hourly-signals")
    ST.run_hourly_signal_counts(_bronze_stream(spark, base_dir), load_table(spark, base_dir, "event_rules"),
                                load_table(spark, base_dir, "sentiment_responses"), out, checkpoint)
    return ST.read_hourly_signal_counts(spark, out)
