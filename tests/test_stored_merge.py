import os

import pytest
from pyspark.errors import AnalysisException

from disclosure_signals import batch
from disclosure_signals.sources import layers as LY
from disclosure_signals.sources.tables import load_table


def test_merge_keeps_every_other_row_of_stored_silver(spark, sf001, tmp_path):
    files, rules = load_table(spark, sf001, "bronze_files"), load_table(spark, sf001, "event_rules")
    silver = str(tmp_path / "silver")
    batch.run_etl(files, rules, silver, str(tmp_path / "quarantine"))
    before = {tuple(r) for r in LY.read_silver(spark, silver).collect()}
    corrections = load_table(spark, sf001, "bronze_corrections").orderBy("path").limit(3)
    new = batch.silver_versions(corrections, rules)
    changed = {r.accession_number for r in new.collect()}
    batch.merge_into_silver(spark, new, silver)
    after = {tuple(r) for r in LY.read_silver(spark, silver).collect()}
    at = LY.read_silver(spark, silver).columns.index("accession_number")
    # Months that the batch touches lose superseded versions; no accession number disappears.
    assert {r[at] for r in before} <= {r[at] for r in after}
    assert {r for r in after if r[at] not in changed} <= before
    assert len(after) > len(before) / 2


def test_merge_reads_each_document_once(spark, sf001, tmp_path):
    """Filings made up for the test, one of them broken."""
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for rows in batches:
            read.add(len(rows))
            yield rows

    filing = '{"accession_number": "%d", "company_name": "A", "form_type": "8-K", "filed_date": "2026-0%d-01"}'
    documents = spark.createDataFrame(
        [(f"2026-07-01/{k}.json", filing % (k, k)) for k in (1, 2, 3)] + [("2026-07-01/4.json", '{"accession')],
        "path string, content string").selectExpr("*", "timestamp'2026-07-01' AS modified_at", "length(content) AS size_bytes")
    silver, rejected = str(tmp_path / "silver"), []
    for _ in range(2):
        read.value = 0
        batch.merge_documents(spark, documents.mapInArrow(count, documents.schema), load_table(spark, sf001, "event_rules"),
                              silver, lambda rows: rejected.extend(r.path for r in rows.collect()))
        assert read.value == 4
    assert rejected == ["2026-07-01/4.json"] * 2
    assert sorted(r.accession_number for r in LY.read_silver(spark, silver).collect()) == ["1", "2", "3"]


def test_unreadable_silver_stops_the_merge(spark, sf001, tmp_path):
    rules = load_table(spark, sf001, "event_rules")
    new = batch.silver_versions(load_table(spark, sf001, "bronze_corrections").limit(3), rules)
    silver = str(tmp_path / "silver")
    spark.range(5).write.parquet(silver)
    with pytest.raises(AnalysisException):
        batch.merge_into_silver(spark, new, silver)
    assert spark.read.parquet(silver).count() == 5
