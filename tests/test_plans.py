import os
import tempfile

from pyspark.sql import functions as F

from disclosure_signals import jobs
from disclosure_signals.plans import views as V
from disclosure_signals.sources import layers as LY


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_default_pipeline_stays_in_the_jvm(spark, sf001):
    plan = _plan(jobs.silver_to_gold(spark, sf001))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_stored_gold_reads_prune_partitions_and_columns(spark, sf001):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "gold")
    LY.write_gold(jobs.silver_to_gold(spark, sf001), path)
    month = LY.month_rows(LY.read_gold(spark, path), 2026, 7).select("filing_id", "trading_signal")
    plan = _plan(month)
    assert "PartitionFilters: [isnotnull(filing_year" in plan and "filing_month" in plan
    assert "ReadSchema: struct<filing_id:string,trading_signal:string>" in plan
    summary = _plan(V.signal_summary(LY.read_gold(spark, path)))
    read_schema = summary.split("ReadSchema: ")[1].split("\n")[0]
    assert read_schema.startswith("struct<severity_score:int,sentiment_confidence:double,trading_signal:string,")
    assert "filing_id" not in read_schema and "company_name" not in read_schema


def test_feed_parse_reads_only_needed_columns(spark, sf001):
    plan = _plan(jobs.feed_to_bronze(spark, sf001))
    assert "feed_url" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_documents_are_parsed_once(spark, sf001):
    for query in (jobs.filing_gaps, jobs.feed_poll_health, jobs.feed_coverage_gaps):
        result = query(spark, sf001)
        result.collect()
        assert _plan(result).split("== Initial Plan ==")[0].count("Generate ") == 1, query.__name__
