import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from disclosure_signals import batch, jobs
from disclosure_signals.operators import silver as S
from disclosure_signals.sources import layers as LY
from disclosure_signals.sources import seen_store as SEEN
from disclosure_signals.sources.tables import load_table


def _silver_rows(df):
    return sorted(tuple(r) for r in df.select(*S.SILVER_COLUMNS).collect())


def test_merge_in_any_order_equals_one_batch(spark, sf001):
    files = load_table(spark, sf001, "bronze_files")
    rules = load_table(spark, sf001, "event_rules")
    part_a = files.where(F.xxhash64("path") % 2 == 0)
    part_b = files.where(F.xxhash64("path") % 2 != 0)
    expected = _silver_rows(jobs.silver_upsert(spark, sf001))
    for order in ((part_a, part_b, part_b), (part_b, part_a)):
        path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "silver")
        for part in order:
            batch.merge_into_silver(spark, batch.silver_versions(part, rules), path)
        assert _silver_rows(spark.read.parquet(path)) == expected


def test_newer_version_moves_month(spark, sf001):
    rules = load_table(spark, sf001, "event_rules")
    t0 = dt.datetime(2026, 3, 2, 12, 0, 0)
    # Made-up versions of one filing: the replay corrects its filed date into another month.
    v1 = json.dumps({"accession_number": "A-1", "filed_date": "2026-03-02", "event_type": "BANKRUPTCY"})
    v2 = json.dumps({"accession_number": "A-1", "filed_date": "2026-04-01", "event_type": "BANKRUPTCY"})
    schema = "path string, content string, modified_at timestamp, size_bytes bigint"
    first = spark.createDataFrame([("2026-03-02/A-1.json", v1, t0, len(v1))], schema)
    second = spark.createDataFrame([("2026-03-05/A-1.1.json", v2, t0 + dt.timedelta(days=3), len(v2))], schema)
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "silver")
    batch.merge_into_silver(spark, batch.silver_versions(first, rules), path)
    batch.merge_into_silver(spark, batch.silver_versions(second, rules), path)
    rows = spark.read.parquet(path).collect()
    assert [(r["filing_year"], r["filing_month"], r["filed_date"]) for r in rows] == [(2026, 4, "2026-04-01")]


def test_feed_ingest_runs_are_idempotent(spark, sf001):
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    seen_root, bronze_root = os.path.join(scratch, "seen"), os.path.join(scratch, "bronze")
    SEEN.add_seen(load_table(spark, sf001, "seen_fingerprints"), seen_root, buckets=4)
    polls = load_table(spark, sf001, "feed_polls")
    rules = load_table(spark, sf001, "event_rules")
    landed = batch.run_feed_ingest(spark, polls, rules, seen_root, bronze_root)
    assert landed.count() == jobs.feed_to_bronze(spark, sf001).count()
    again = batch.run_feed_ingest(spark, polls, rules, seen_root, bronze_root)
    assert again.count() == 0
    assert LY.read_bronze(spark, bronze_root).count() == landed.count()
    seen = SEEN.read_seen(spark, seen_root)
    assert sorted(map(tuple, seen.collect())) == sorted(map(tuple, jobs.update_seen_fingerprints(spark, sf001).collect()))


def test_lookups_leave_stored_fingerprints_in_place(spark, tmp_path):
    root = str(tmp_path / "it's seen")
    t0 = dt.datetime(2026, 3, 2)
    schema = "fingerprint string, first_seen_at timestamp"
    SEEN.add_seen(spark.createDataFrame([("AA", t0), ("aa", t0 - dt.timedelta(1)), ("bb", None)], schema), root, buckets=4)
    files = set((tmp_path / "it's seen").rglob("*.parquet"))
    SEEN.add_seen(spark.createDataFrame([("cc", t0), ("aa", t0)], schema), root)
    assert files and files < set((tmp_path / "it's seen").rglob("*.parquet"))
    assert {tuple(r) for r in SEEN.read_seen(spark, root).collect()} == \
        {("aa", t0 - dt.timedelta(1)), ("bb", None), ("cc", t0)}
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        new = SEEN.drop_seen(spark.createDataFrame([("cc",), ("dd",), (None,)], "fingerprint string").distinct(), root)
        plan = new._jdf.queryExecution().executedPlan().toString()
        assert {r.fingerprint for r in new.collect()} == {"dd", None}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "Bucketed: true" in plan and plan.count("Exchange hashpartitioning(fingerprint") == 2  # distinct, then buckets
