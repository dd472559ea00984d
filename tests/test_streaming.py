import os
import tempfile

from pyspark.sql import functions as F

from disclosure_signals import jobs
from disclosure_signals.operators import gold as G
from disclosure_signals.sources import layers as LY
from disclosure_signals.sources.tables import load_table
from disclosure_signals.streaming import jobs as ST


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_signals_stream_survives_restart(spark, sf001):
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = os.path.join(scratch, "landing")
    files = load_table(spark, sf001, "bronze_files").withColumn("_d", F.substring("path", 1, 7))
    months = sorted(r["_d"] for r in files.select("_d").distinct().collect())
    half = months[: len(months) // 2]
    # Land the first months, run, then land the rest and resume from the checkpoint.
    files.where(F.col("_d").isin(half)).drop("_d").write.parquet(os.path.join(src, "part1"))
    rules = load_table(spark, sf001, "event_rules")
    responses = load_table(spark, sf001, "sentiment_responses")
    out, ckpt = os.path.join(scratch, "gold"), os.path.join(scratch, "ckpt")

    def run():
        stream = spark.readStream.schema(ST.BRONZE_TABLE_SCHEMA).option("maxFilesPerTrigger", 1) \
            .parquet(os.path.join(src, "*"))
        ST.run_signals(stream, rules, responses, out, ckpt)

    run()
    first = LY.read_gold(spark, out).count()
    files.where(~F.col("_d").isin(half)).drop("_d").write.parquet(os.path.join(src, "part2"))
    run()
    run()
    streamed = LY.read_gold(spark, out)
    batch = jobs.silver_to_gold(spark, sf001)
    assert 0 < first < streamed.count()
    assert _rows(streamed, G.GOLD_COLUMNS) == _rows(batch, G.GOLD_COLUMNS)


def test_feed_ingest_stream_equals_batch(spark, sf001):
    streamed = jobs.stream_feed_ingest(spark, sf001)
    batch = jobs.feed_to_bronze(spark, sf001)
    cols = ST.INGEST_SCHEMA_COLUMNS
    assert _rows(streamed, cols) == _rows(batch, cols)


def test_bronze_round_trip(spark, sf001):
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    root = os.path.join(scratch, "bronze")
    ingested = jobs.feed_to_bronze(spark, sf001)
    LY.write_bronze(ingested, root)
    landed = LY.read_bronze(spark, root)
    assert landed.count() == ingested.count()
    silver = jobs.S.bronze_to_silver(landed, load_table(spark, sf001, "event_rules"))
    assert sorted(r["accession_number"] for r in silver.collect()) == \
        sorted(r["accession_number"] for r in ingested.collect())


def test_rebuild_month_only_touches_that_month(spark, sf001):
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(scratch, "gold")
    gold = jobs.silver_to_gold(spark, sf001)
    LY.write_gold(gold, path)
    before = LY.read_gold(spark, path).where("filing_month != 7 or filing_year != 2026").count()
    LY.rebuild_month(gold.where("filing_id != ''"), path, 2026, 7)
    after = LY.read_gold(spark, path)
    assert after.where("filing_month != 7 or filing_year != 2026").count() == before
    assert after.where("filing_month = 7 and filing_year = 2026").count() == \
        gold.where("filing_id != '' and filing_month = 7 and filing_year = 2026").count()


def test_stream_from_landed_files(spark, sf001):
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    root = os.path.join(scratch, "bronze")
    ingested = jobs.feed_to_bronze(spark, sf001)
    LY.write_bronze(ingested, root)
    rules = load_table(spark, sf001, "event_rules")
    silver_path, quarantine = os.path.join(scratch, "silver"), os.path.join(scratch, "quarantine")
    ST.run_bronze_to_silver(LY.stream_bronze(spark, root, max_files_per_trigger=50), rules, silver_path,
                            quarantine, os.path.join(scratch, "ckpt"))
    streamed = LY.read_silver(spark, silver_path)
    batch = jobs.S.bronze_to_silver(LY.read_bronze(spark, root), rules)
    assert streamed.count() == ingested.count()
    assert _rows(streamed, jobs.S.SILVER_COLUMNS) == _rows(batch, jobs.S.SILVER_COLUMNS)


def test_hourly_counts_survive_restart(spark, sf001):
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = os.path.join(scratch, "landing")
    files = load_table(spark, sf001, "bronze_files").withColumn("_d", F.substring("path", 1, 7))
    months = sorted(r["_d"] for r in files.select("_d").distinct().collect())
    half = months[: len(months) // 2]
    files.where(F.col("_d").isin(half)).drop("_d").write.parquet(os.path.join(src, "part1"))
    rules = load_table(spark, sf001, "event_rules")
    responses = load_table(spark, sf001, "sentiment_responses")
    out, ckpt = os.path.join(scratch, "hourly"), os.path.join(scratch, "ckpt")

    def run():
        stream = spark.readStream.schema(ST.BRONZE_TABLE_SCHEMA).option("maxFilesPerTrigger", 1) \
            .parquet(os.path.join(src, "*"))
        ST.run_hourly_signal_counts(stream, rules, responses, out, ckpt)

    run()
    files.where(~F.col("_d").isin(half)).drop("_d").write.parquet(os.path.join(src, "part2"))
    run()
    cols = ["window_start", "trading_signal", "filing_count"]
    expected = ST.hourly_signal_counts(ST.gold_stream(load_table(spark, sf001, "bronze_files"), rules, responses))
    assert _rows(ST.read_hourly_signal_counts(spark, out), cols) == _rows(expected, cols)


def test_bounded_dedup_stream_keeps_every_new_filing(spark, sf001):
    exact = {r["fingerprint"] for r in jobs.feed_to_bronze(spark, sf001).collect()}
    bounded = jobs.stream_feed_ingest_horizon(spark, sf001).collect()
    seen = {r["fingerprint"].lower() for r in load_table(spark, sf001, "seen_fingerprints").collect()}
    fingerprints = [r["fingerprint"] for r in bounded]
    assert set(fingerprints) == exact
    assert not set(fingerprints) & seen
    assert all(r["form_type"] == "8-K" for r in bounded)


def test_a_filing_that_lands_again_keeps_its_file(spark, tmp_path):
    """Filings made up for the test."""
    filings = spark.createDataFrame([("1", "Société", "2026-07-01T10:00:00"), ("2", None, "2026-07-02T10:00:00")],
                                    "accession_number string, company_name string, ingested_at string")
    landed = []
    for _ in range(2):
        LY.append_bronze_load(filings, str(tmp_path), "a")
        landed.append(sorted((str(f), f.read_text()) for f in tmp_path.glob("*/*.json")))
    assert landed[0] == landed[1]
    assert [text for _, text in landed[0]] == [
        '{"accession_number":"1","company_name":"Société","ingested_at":"2026-07-01T10:00:00"}\n',
        '{"accession_number":"2","ingested_at":"2026-07-02T10:00:00"}\n']
