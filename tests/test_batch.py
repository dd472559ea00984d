import os
import tempfile

from disclosure_signals import batch, jobs
from disclosure_signals.sources import layers as LY
from disclosure_signals.sources.tables import load_table


def test_etl_sentiment_and_reconcile(spark, sf001):
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    files = load_table(spark, sf001, "bronze_files")
    rules = load_table(spark, sf001, "event_rules")
    silver_path, quarantine, gold_path = (os.path.join(scratch, n) for n in ("silver", "quarantine", "gold"))
    reports = batch.run_etl(files, rules, silver_path, quarantine)
    assert reports["event_distribution"].count() == 20
    observed = {r["stage"]: r["row_count"] for r in reports["stage_counts"].collect()}
    expected = {r["stage"]: r["row_count"] for r in jobs.stage_counts(spark, sf001).collect()}
    assert all(observed[k] == expected[k] for k in ("scanned", "rejected", "silver"))
    assert LY.read_silver(spark, silver_path).count() == jobs.bronze_to_silver(spark, sf001).count()
    assert spark.read.parquet(quarantine).count() == jobs.rejected_filings(spark, sf001).count()
    batch.run_sentiment(spark, silver_path, load_table(spark, sf001, "sentiment_responses"), gold_path)
    checks = batch.run_reconcile(spark, files, silver_path, gold_path, os.path.join(scratch, "checks"))
    assert checks.count() == 5


def test_json_lines_layout_and_gold_sql(spark, sf001):
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    ingested = jobs.feed_to_bronze(spark, sf001)
    LY.write_bronze(ingested, os.path.join(scratch, "lines"), one_object_per_file=False)
    lines = LY.read_bronze(spark, os.path.join(scratch, "lines"), layout="lines")
    silver = jobs.S.bronze_to_silver(lines, load_table(spark, sf001, "event_rules"))
    assert silver.count() == ingested.count()
    gold_path = os.path.join(scratch, "gold")
    LY.write_gold(jobs.silver_to_gold(spark, sf001), gold_path)
    rows = LY.query_gold_at(spark, gold_path, "SELECT count(*) AS n FROM watchlist").collect()
    assert rows[0]["n"] == jobs.watchlist(spark, sf001).count()
