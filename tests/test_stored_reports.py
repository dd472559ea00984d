"""Jobs that change stored layers, and reports over time, against rows worked out by hand or by a full rebuild."""

import datetime as dt
import os
from collections import Counter

import pytest

from disclosure_signals import batch, jobs
from disclosure_signals.operators import gold, silver
from disclosure_signals.plans.history import signal_history
from disclosure_signals.sources import layers, packed
from disclosure_signals.sources.tables import load_table


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def at(minute):
    return dt.datetime(2026, 3, 2, 12, minute)


@pytest.fixture(scope="module")
def base():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_signal_history_uses_only_what_was_known(spark):
    versions = spark.createDataFrame(
        [("a", at(10), "1", 5), ("a", at(10), "2", 3), ("a", at(30), "3", 5), ("a", at(40), "4", 5), ("", at(1), "5", 1),
         ("b", at(5), "6", 4)],
        "accession_number string, modified_at timestamp, path string, severity_score int")
    responses = spark.createDataFrame(
        [("a", at(5), 1, "POSITIVE", None), ("a", at(20), 2, "NEGATIVE", None), ("a", at(20), 2, "NEGATIVE", None),
         ("a", at(50), 3, None, None), ("c", at(1), 4, "MIXED", None), (None, at(1), 5, "MIXED", None)],
        "accession_number string, requested_at timestamp, response_id long, label string, "
        "scores struct<Positive double, Negative double, Neutral double, Mixed double>")
    assert rows(signal_history(versions, responses)) == Counter([
        ("a", at(10), at(20), 3, "BULLISH", "ROUTINE"),
        ("a", at(20), at(30), 3, "BEARISH", "ROUTINE"),
        ("a", at(30), at(50), 5, "BEARISH", "IMMEDIATE_REVIEW"),
        ("a", at(50), None, 5, "NEUTRAL", "ROUTINE"),
        ("b", at(5), None, 4, "NEUTRAL", "ROUTINE")])


def test_month_rebuild_keeps_other_months(spark, base):
    report = {(r.filing_year, r.filing_month): r for r in jobs.gold_partition_rebuild_write(spark, base).collect()}
    rebuilt = {key for key, r in report.items() if not r.files_kept}
    assert (2026, 7) in rebuilt and len(rebuilt) <= 2
    assert all(report[key].rows_after == 0 for key in rebuilt - {(2026, 7)})
    assert all(r.rows_before == r.rows_after for r in report.values() if r.files_kept)


def test_packed_bronze_gives_the_same_silver(spark, base, tmp_path):
    files, rules = load_table(spark, base, "bronze_files"), load_table(spark, base, "event_rules")
    root = str(tmp_path / "packed")
    packed.pack_bronze(spark, files.where("crc32(path) % 2 = 0"), root)
    packed.pack_bronze(spark, files, root)
    packed.pack_bronze(spark, files, root)
    stored = packed.read_packed(spark, root)
    assert rows(stored) == rows(silver.landed_documents(files).select(*stored.columns))
    assert rows(silver.bronze_to_silver(stored, rules)) == rows(silver.bronze_to_silver(files, rules))


def test_rescoring_replaces_fallback_rows_only(spark, base, tmp_path):
    rules, responses = load_table(spark, base, "event_rules"), load_table(spark, base, "sentiment_responses")
    silver_path, gold_path = str(tmp_path / "silver"), str(tmp_path / "gold")
    batch.merge_into_silver(spark, batch.silver_versions(load_table(spark, base, "bronze_files"), rules), silver_path)
    stored = spark.read.parquet(silver_path)
    layers.write_gold(gold.silver_to_gold(stored, responses), gold_path)
    before = rows(layers.read_gold(spark, gold_path))
    old = rows(gold.silver_to_gold(batch.fallback_rows(stored, responses), responses))

    def classifier(texts):
        return [("NEGATIVE", {"Negative": 0.87654})] * len(texts)

    new = rows(batch.rescore_stored_gold(spark, silver_path, responses, rules, classifier, gold_path, pause_seconds=0))
    label = gold.GOLD_COLUMNS.index("sentiment_label")
    assert old and {r[label:label + 3] for r in new} == {("NEGATIVE", 0.8765, "BEARISH")}
    assert rows(layers.read_gold(spark, gold_path)) == before - old + new
