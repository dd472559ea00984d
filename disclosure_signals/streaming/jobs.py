"""Continuous jobs built from the batch operators.

Every job checkpoints its progress.  Bronze, Silver, Gold and the quarantine
are shared with the batch jobs: each micro-batch writes folders of its own
there, so one that is replayed after a failure replaces them instead of
appending its rows twice.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from datetime import timedelta

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import gold as G
from ..operators import ingest as I
from ..operators import silver as S
from ..operators.upsert import VERSION_COLUMNS
from ..plans import views as V
from ..sources import feed as FEED
from ..sources import layers as LY
from ..sources.snapshots import latest_number, read_latest, write_snapshot
from .sightings import first_sightings, sightings_apart

INGEST_SCHEMA = ("fingerprint string, accession_number string, company_name string, cik string, "
                 "form_type string, filed_datetime string, filed_date string, filing_url string, "
                 "item_code string, event_type string, ingested_at string")
FEED_POLL_SCHEMA = "poll_id bigint, feed_url string, polled_at timestamp, http_status int, body string"
BRONZE_TABLE_SCHEMA = "path string, content string, modified_at timestamp, size_bytes bigint"


def _start(writer, checkpoint: str, once: bool, interval: str):
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime=interval)
    return writer.start()


def _run(writer, checkpoint: str, once: bool, interval: str):
    query = _start(writer, checkpoint, once, interval)
    if once:
        query.awaitTermination()
    return query


INGEST_SCHEMA_COLUMNS = [c.split()[0] for c in INGEST_SCHEMA.split(", ")]


def _load_name(checkpoint: str, batch_id: int) -> str:
    """Name of a micro-batch in shared tables: unlike other streams', and the same on a replay."""
    return f"{hashlib.md5(checkpoint.encode()).hexdigest()[:12]}-{batch_id}"


def _loads(rows: DataFrame, write: Callable[[DataFrame, str], None], checkpoint: str):
    """A writer that hands every micro-batch to ``write`` with its name."""
    return rows.writeStream.foreachBatch(lambda batch, batch_id: write(batch, _load_name(checkpoint, batch_id)))


# Feed ingestion ------------------------------------------------------------------------

_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # State that expires would otherwise ask for batches without data for ever, and a single run would never end.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


def _with_settings(settings: dict[str, str], run: Callable, spark: SparkSession):
    """Call ``run`` with other settings of the session, which a query takes over at the moment it starts."""
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        return run()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def run_feed_parse(polls: DataFrame, parsed_path: str, checkpoint: str, once: bool = True,
                   interval: str = "10 minutes"):
    """Store the parsed document of every poll, so that the jobs that need it open and parse each landed file once.

    They read the stored documents with :func:`stream_parsed_feed`.  Files are
    listed and read by hundreds in a task, since a feed document is small.
    """
    spark = polls.sparkSession
    settings = {"spark.sql.files.openCostInBytes": str(1 << 18),
                "spark.sql.sources.parallelPartitionDiscovery.parallelism":
                    str(4 * spark.sparkContext.defaultParallelism)}
    parsed = FEED.parse_polls(polls).select(
        "poll_id", "polled_at", "http_status", "size_bytes", "well_formed", F.struct("_feed.entry").alias("_feed"))
    writer = parsed.writeStream.format("parquet").option("path", parsed_path)
    return _with_settings(settings, lambda: _run(writer, checkpoint, once, interval), spark)


def stream_parsed_feed(spark: SparkSession, parsed_path: str) -> DataFrame:
    """Documents stored by :func:`run_feed_parse` as a stream, which takes the place of polls."""
    return spark.readStream.schema(FEED.PARSED_SCHEMA).parquet(parsed_path)


def run_feed_ingest(polls: DataFrame, rules: DataFrame, seen: DataFrame, bronze_root: str,
                    checkpoint: str, once: bool = True, interval: str = "10 minutes",
                    horizon: timedelta | None = None):
    """Append new filings to Bronze as one JSON object per file, in folders by landing day.

    A filing lands with the earliest poll of the micro-batch that lists it
    first, unless it is in ``seen``.  Which filings passed is keyed state under
    the checkpoint, which ``seen`` starts off: neither is read again, and a
    late poll loses nothing.  With a ``horizon`` the state expires, and a filing
    listed again that much later passes again; ``seen`` then is compared with
    every micro-batch.
    """
    spark = polls.sparkSession
    entries = I.listed_filings(FEED.parse_feed(polls, rules, keep=("polled_at",)))
    if horizon:
        found = sightings_apart(I.new_filings(entries, seen), horizon)
    else:
        if latest_number(spark, f"{checkpoint}/seen") is None:
            write_snapshot(I.seen_keys(seen), f"{checkpoint}/seen", 0)
        found = first_sightings(entries, spark.readStream.schema("fingerprint string").parquet(f"{checkpoint}/seen/*"))
    writer = _loads(I.as_ingested(found), lambda rows, load: LY.append_bronze_load(rows, bronze_root, load), checkpoint) \
        .outputMode("append" if horizon else "update")
    query = _with_settings(_STATE_CONF, lambda: _start(writer, f"{checkpoint}/progress", once, interval), spark)
    if once:
        query.awaitTermination()
    return query


def run_feed_quarantine(polls: DataFrame, quarantine_path: str, checkpoint: str, once: bool = True,
                        interval: str = "10 minutes"):
    """List the polls with status 200 whose document cannot be read: poll_id, polled_at and size_bytes."""
    broken = FEED.parse_polls(polls).where((F.col("http_status") == 200) & ~F.col("well_formed")) \
        .select("poll_id", "polled_at", "size_bytes")
    return _run(broken.writeStream.format("parquet").option("path", quarantine_path), checkpoint, once, interval)


# ETL and sentiment ---------------------------------------------------------------------------

def run_bronze_to_silver(files: DataFrame, rules: DataFrame, silver_path: str, quarantine_path: str,
                         checkpoint: str, once: bool = True, interval: str = "10 minutes"):
    """Append Silver rows and rejected documents; each micro-batch is parsed once for both.

    Stored Silver keeps each row's file version, which later merges compare.
    """
    def write(parsed: DataFrame, load: str) -> None:
        parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            LY.append_load(S.to_silver(parsed, rules, keep=VERSION_COLUMNS), silver_path, load)
            LY.append_quarantine_load(S.rejected_documents(parsed), quarantine_path, load)
        finally:
            parsed.unpersist()

    return _run(_loads(S.parse_documents(files, carry=("modified_at",)), write, checkpoint), checkpoint, once, interval)


def gold_stream(files: DataFrame, rules: DataFrame, responses: DataFrame) -> DataFrame:
    """Gold rows of a stream of Bronze files, joined to the latest responses (a static table)."""
    silver = S.to_silver(S.parse_documents(files), rules, keep=("path",))
    return G.derive_signals(G.attach_responses(silver, responses, salt_col="path"))


def run_signals(files: DataFrame, rules: DataFrame, responses: DataFrame, gold_path: str,
                checkpoint: str, once: bool = True, interval: str = "10 minutes"):
    """Append the Gold row of every filing that arrives."""
    gold = gold_stream(files, rules, responses).select(*G.GOLD_COLUMNS)
    writer = _loads(gold, lambda rows, load: LY.append_load(rows, gold_path, load), checkpoint)
    return _run(writer, checkpoint, once, interval)


def run_watchlist_alerts(files: DataFrame, rules: DataFrame, responses: DataFrame, alerts_path: str,
                         checkpoint: str, once: bool = True, interval: str = "10 minutes"):
    alerts = V.watchlist(gold_stream(files, rules, responses))
    writer = alerts.writeStream.format("parquet").outputMode("append").option("path", alerts_path)
    return _run(writer, checkpoint, once, interval)


def hourly_signal_counts(gold: DataFrame) -> DataFrame:
    """Signal counts per hour of ingestion; no watermark, so no filing is ever dropped as late."""
    from ..functions.dates import strict_utc_seconds
    ts = strict_utc_seconds(F.col("ingested_at"))
    return gold.where(ts.isNotNull()).groupBy(F.date_trunc("hour", ts).alias("window_start"), "trading_signal") \
        .agg(F.count(F.lit(1)).alias("filing_count"))


def run_hourly_signal_counts(files: DataFrame, rules: DataFrame, responses: DataFrame, out_path: str,
                             checkpoint: str, once: bool = True, interval: str = "10 minutes"):
    """Publish the complete counts after every micro-batch as a numbered snapshot.

    Each micro-batch writes the whole aggregation state into its own
    ``batch_id=<n>`` folder (a replay after a failure rewrites the same
    folder); readers take the newest with :func:`read_hourly_signal_counts`.
    """
    counts = hourly_signal_counts(gold_stream(files, rules, responses))

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_snapshot(batch, out_path, batch_id, "batch_id")

    writer = counts.writeStream.outputMode("complete").foreachBatch(publish)
    return _run(writer, checkpoint, once, interval)


def read_hourly_signal_counts(spark: SparkSession, out_path: str) -> DataFrame:
    """The latest published snapshot of the hourly counts."""
    return read_latest(spark, out_path, "batch_id").select("window_start", "trading_signal", "filing_count")


# Equivalent SQL (DuckDB dialect): the final snapshot of the hourly counts, over the input tables.
def _hourly_counts_sql() -> str:
    from ..operators.silver import with_silver
    return with_silver(""", latest AS (
  SELECT accession_number,
         arg_max({'label': label}, {'t': requested_at, 'id': response_id}).label AS label
  FROM sentiment_responses WHERE accession_number IS NOT NULL AND accession_number <> ''
  GROUP BY accession_number), t AS (
  SELECT CASE WHEN regexp_matches(s.ingested_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$')
              THEN try_strptime(s.ingested_at, '%Y-%m-%dT%H:%M:%S') END AS ts,
         CASE l.label WHEN 'POSITIVE' THEN 'BULLISH' WHEN 'NEGATIVE' THEN 'BEARISH' WHEN 'MIXED' THEN 'WATCH'
              ELSE 'NEUTRAL' END AS trading_signal
  FROM silver s LEFT JOIN latest l ON s.accession_number = l.accession_number)
SELECT date_trunc('hour', ts) AS window_start, trading_signal, count(*) AS filing_count
FROM t WHERE ts IS NOT NULL GROUP BY date_trunc('hour', ts), trading_signal""")


HOURLY_SIGNAL_COUNTS_SQL = _hourly_counts_sql()
