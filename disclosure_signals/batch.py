"""Batch jobs that write the layers: the ETL, the sentiment job and the reconciliation run."""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from .operators import gold as G
from .operators import ingest as I
from .operators import sentiment as SE
from .operators import silver as S
from .operators import upsert as UP
from .plans import quality as Q
from .plans import reports as R
from .plans import views as V
from .sources import feed as FEED
from .sources import layers as LY
from .sources import packed as PK
from .sources import seen_store as SEEN
from .session import scratch_path


def run_etl(files: DataFrame, rules: DataFrame, silver_path: str, quarantine_path: str) -> dict[str, DataFrame]:
    """Parse Bronze once, overwrite Silver (by month) and the quarantine, return the ETL's reports.

    The parsed documents are persisted for the two writes; a lost executor
    only recomputes its own partitions from the Bronze scan.  Stage counts
    are observed while the Silver write runs, so they cost no extra pass.
    Stored Silver keeps each row's file version, which later merges compare.
    """
    spark = files.sparkSession
    observation = Observation("etl_stages")
    parsed = S.parse_documents(files, carry=("modified_at",)).observe(
        observation, F.count(F.lit(1)).alias("scanned"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("rejected"))
    parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        LY.write_silver(S.to_silver(parsed, rules, keep=UP.VERSION_COLUMNS), silver_path)
        LY.write_quarantine(S.rejected_documents(parsed), quarantine_path)
    finally:
        parsed.unpersist()
    counts = observation.get
    silver = LY.read_silver(spark, silver_path)
    stages = spark.createDataFrame(
        [("scanned", counts["scanned"]), ("rejected", counts["rejected"]),
         ("silver", counts["scanned"] - counts["rejected"])], "stage string, row_count bigint")
    return {"event_distribution": R.event_distribution(silver), "top_high_severity": R.top_high_severity(silver),
            "stage_counts": stages}


def run_sentiment(spark: SparkSession, silver_path: str, responses: DataFrame, gold_path: str) -> dict[str, DataFrame]:
    """Read Silver with its partition columns, overwrite Gold, return the sentiment job's reports."""
    LY.write_gold(G.silver_to_gold(LY.read_silver(spark, silver_path), responses), gold_path)
    gold = LY.read_gold(spark, gold_path)
    return {"sentiment_distribution": R.sentiment_distribution(gold), "top_bearish": R.top_bearish(gold),
            "top_bullish": R.top_bullish(gold), "immediate_review": R.immediate_review(gold)}


def run_sentiment_with_model(spark: SparkSession, silver_path: str, rules: DataFrame, classifier,
                             gold_path: str, batch_size: int = 25, pause_seconds: float = 0.0) -> dict[str, DataFrame]:
    """The sentiment job with a live classifier instead of stored responses.

    Builds each filing's narrative, scores the distinct narratives in
    requests of at most ``batch_size`` texts on the executors, at most one per
    ``pause_seconds`` for a rate-limited service, and writes Gold; rows of a
    failed request take NEUTRAL and 0.5.
    """
    silver = LY.read_silver(spark, silver_path)
    scored = SE.score_distinct(SE.with_narrative(silver, rules), "narrative", classifier, batch_size, pause_seconds)
    gold = G.derive_signals(scored, label_col="label", scores_col="scores").select(*G.GOLD_COLUMNS)
    LY.write_gold(gold, gold_path)
    stored = LY.read_gold(spark, gold_path)
    return {"sentiment_distribution": R.sentiment_distribution(stored), "top_bearish": R.top_bearish(stored),
            "top_bullish": R.top_bullish(stored), "immediate_review": R.immediate_review(stored)}


def run_reconcile(spark: SparkSession, files: DataFrame, silver_path: str, gold_path: str,
                  checks_path: str) -> DataFrame:
    """Write the five layer checks, then fail when any of them is broken."""
    parsed = S.parse_documents(files)
    silver, gold = LY.read_silver(spark, silver_path), LY.read_gold(spark, gold_path)
    checks = Q.reconcile_layers(parsed, silver, gold, V.signal_summary(gold), V.sector_intelligence(gold),
                                V.watchlist(gold))
    checks.write.mode("overwrite").parquet(checks_path)
    written = spark.read.parquet(checks_path)
    Q.assert_reconciled(written)
    return written


def run_feed_ingest(spark: SparkSession, polls: DataFrame, rules: DataFrame, seen_root: str,
                    bronze_root: str) -> DataFrame:
    """One ingestion run: land new 8-K filings in Bronze, then add them to the seen set.

    Both are only appended to.  The seen set grows after the landing has
    committed; a run that dies in between lands the same filings again on
    retry, which the Silver upsert collapses by accession.
    """
    new = SEEN.drop_seen(I.first_sightings(FEED.parse_feed(polls, rules, keep=("polled_at",))), seen_root)
    staged = scratch_path(spark, "ingest")
    new.write.parquet(staged)
    landed = spark.read.parquet(staged)
    LY.write_bronze(landed, bronze_root)
    SEEN.add_seen(I.as_seen(landed), seen_root)
    return landed


UPSERT_COLUMNS = tuple(S.SILVER_COLUMNS) + UP.VERSION_COLUMNS


def silver_versions(files: DataFrame, rules: DataFrame) -> DataFrame:
    """Silver rows of landed files, carrying the file's modified_at and path."""
    return S.to_silver(S.parse_documents(files, carry=("modified_at",)), rules, keep=UP.VERSION_COLUMNS)


def merge_into_silver(spark: SparkSession, batch: DataFrame, silver_path: str) -> None:
    """Merge a batch of Silver versions into the stored table, rewriting only the months it changes.

    The months that hold versions of the batch's filings are merged in a
    staged table first (a job may not overwrite files it is reading).  Those
    whose rows then come from other files are swapped in with dynamic partition
    overwrite, and a month whose rows all moved away is emptied; all others
    keep their files, so merging the same batch again writes nothing.  Only a
    path that does not exist starts a new table; a table that cannot be read,
    or that lacks the version columns, stops the job and stays as it is.
    """
    batch = batch.select(*UPSERT_COLUMNS)
    try:
        stored = spark.read.parquet(silver_path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        LY.write_layer(UP.latest_versions(batch), silver_path, "errorifexists")
        return
    existing = stored.select(*UPSERT_COLUMNS)
    staging = scratch_path(spark, "silver-merge")
    month = list(LY.PARTITION_COLUMNS)
    UP.touched_partitions(existing, batch).write.parquet(f"{staging}/touched")
    scope = existing.join(F.broadcast(spark.read.parquet(f"{staging}/touched")), month, "left_semi")
    LY.write_layer(UP.merge_batch(scope, batch), f"{staging}/rows", "overwrite")
    merged = spark.read.schema(existing.schema).parquet(f"{staging}/rows").select(*UPSERT_COLUMNS)
    UP.changed_partitions(scope, merged).write.parquet(f"{staging}/changed")
    changed = spark.read.parquet(f"{staging}/changed")
    (merged.join(F.broadcast(changed), month, "left_semi").select(*UPSERT_COLUMNS)
     .hint("rebalance", *month).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*month).parquet(silver_path))
    for row in changed.join(merged.select(*month).distinct(), month, "left_anti").collect():
        LY.rebuild_month(merged, silver_path, row["filing_year"], row["filing_month"])


def merge_documents(spark: SparkSession, documents: DataFrame, rules: DataFrame, silver_path: str,
                    write_rejected: Callable[[DataFrame], None]) -> None:
    """Merge landed documents into stored Silver and hand the rejected ones to ``write_rejected``; each is parsed once."""
    parsed = S.parse_documents(documents, carry=("modified_at",)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_rejected(S.rejected_documents(parsed))
        merge_into_silver(spark, S.to_silver(parsed, rules, keep=UP.VERSION_COLUMNS), silver_path)
    finally:
        parsed.unpersist()


def merge_report(spark: SparkSession, files: DataFrame, rules: DataFrame, silver_path: str,
                 quarantine_path: str) -> DataFrame:
    """Merge a late batch of landed files into stored Silver and report on every stored month.

    Rejected files go to ``quarantine_path``.  Columns: filing_year,
    filing_month, rows_before, rows_after and rewritten.
    """
    staged = scratch_path(spark, "silver-months")
    LY.stored_months(spark, silver_path).write.parquet(staged)
    merge_documents(spark, files, rules, silver_path, lambda rejected: LY.write_quarantine(rejected, quarantine_path))
    return LY.compare_months(spark.read.parquet(staged), LY.stored_months(spark, silver_path)) \
        .withColumn("rewritten", ~F.col("files_kept")).drop("files_kept")


def rebuild_report(spark: SparkSession, silver_path: str, responses: DataFrame, gold_path: str, year: int,
                   month: int) -> DataFrame:
    """Rebuild one month of stored Gold from stored Silver, then the earliest month that Silver no longer holds.

    Columns: filing_year, filing_month, rows_before, rows_after and files_kept, for every stored month.
    """
    staged = scratch_path(spark, "gold-months")
    LY.stored_months(spark, gold_path).write.parquet(staged)
    before = spark.read.parquet(staged)
    silver = spark.read.parquet(silver_path)
    gold = G.silver_to_gold(silver, responses, salt_col="path")
    LY.rebuild_month(gold, gold_path, year, month)
    months = list(LY.PARTITION_COLUMNS)
    gone = LY.stored_months(spark, gold_path).join(silver.select(*months).distinct(), months, "left_anti") \
        .orderBy(*months).first()
    if gone:
        LY.rebuild_month(gold, gold_path, gone["filing_year"], gone["filing_month"])
    return LY.compare_months(before, LY.stored_months(spark, gold_path))


def fallback_rows(silver: DataFrame, responses: DataFrame) -> DataFrame:
    """Silver rows, which carry their path, without a usable classifier label."""
    return G.attach_responses(silver, responses, salt_col="path").where(F.col("_resp_label").isNull()) \
        .select(*silver.columns)


def rescore(silver: DataFrame, rules: DataFrame, classifier, batch_size: int = 25,
            pause_seconds: float = 0.5) -> DataFrame:
    """Gold rows of Silver rows, labelled by a rate-limited classifier.

    Each distinct narrative is sent once.  Rows of a failed request, or
    without a usable result, keep NEUTRAL and 0.5.
    """
    scored = SE.score_distinct(SE.with_narrative(silver, rules), "narrative", classifier, batch_size, pause_seconds)
    return G.derive_signals(scored, label_col="label", scores_col="scores").select(*G.GOLD_COLUMNS)


def rescore_stored_gold(spark: SparkSession, silver_path: str, responses: DataFrame, rules: DataFrame, classifier,
                        gold_path: str, batch_size: int = 25, pause_seconds: float = 0.5) -> DataFrame:
    """Put newly scored rows in place of the fallback rows of stored Gold, and return the new rows.

    The months that hold such rows are rebuilt from stored Silver; the others
    keep their files.  The new rows are staged first, so the classifier sees
    each text once.
    """
    silver = spark.read.parquet(silver_path)
    staged = scratch_path(spark, "rescored")
    rescore(fallback_rows(silver, responses), rules, classifier, batch_size, pause_seconds).write.parquet(staged)
    fresh = spark.read.parquet(staged)
    months = fresh.select(*LY.PARTITION_COLUMNS).distinct()
    usable = G.attach_responses(silver, responses, salt_col="path").where(F.col("_resp_label").isNotNull())
    kept = G.derive_signals(usable).select(*G.GOLD_COLUMNS) \
        .join(F.broadcast(months), list(LY.PARTITION_COLUMNS), "left_semi")
    (kept.unionByName(fresh).select(*G.GOLD_COLUMNS).hint("rebalance", *LY.PARTITION_COLUMNS)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*LY.PARTITION_COLUMNS).parquet(gold_path))
    return fresh


def feed_documents(filings: DataFrame) -> DataFrame:
    """New feed filings, which carry their polled_at, as landed Bronze documents.

    The path follows from the filing alone, so landing it again adds nothing.
    Its name marks the feed's version, which counts among versions landed at
    the same moment.
    """
    fields = [c for c in I.INGEST_COLUMNS if c != "fingerprint"]
    path = F.concat(F.date_format("polled_at", "yyyy-MM-dd"), F.lit(UP.FEED_FILE), "fingerprint", F.lit(".json"))
    return filings.select(path.alias("path"), F.to_json(F.struct(*fields)).alias("content"),
                          F.col("polled_at").alias("modified_at"))


def refresh_from_feed(spark: SparkSession, polls: DataFrame, rules: DataFrame, responses: DataFrame, seen_root: str,
                      bronze_root: str, silver_path: str, gold_path: str, quarantine_path: str, load: str) -> None:
    """One scheduled run: take in new feed filings and bring every stored layer up to date.

    Bronze is the packed store.  Gold is rebuilt whole, since new classifier
    responses may concern filings of any month.  The seen set grows last: a run
    that stopped before repeats the same steps, each of which replaces or skips
    what it finds done.  ``load`` names the run in the quarantine.
    """
    entries = FEED.parse_feed(polls, rules, keep=("polled_at",))
    staged = scratch_path(spark, "refresh")
    SEEN.drop_seen(I.first_sightings(entries, keep=("polled_at",)), seen_root).write.parquet(staged)
    new = spark.read.parquet(staged)
    documents = feed_documents(new)
    PK.pack_bronze(spark, documents, bronze_root)
    merge_documents(spark, documents, rules, silver_path,
                    lambda rejected: LY.append_quarantine_load(rejected, quarantine_path, load))
    LY.write_gold(G.silver_to_gold(spark.read.parquet(silver_path), responses, salt_col="path"), gold_path)
    SEEN.add_seen(I.as_seen(new), seen_root)
