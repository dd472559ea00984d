import datetime as dt

import pytest
from pyspark.sql import functions as F

from disclosure_signals import jobs
from disclosure_signals.operators import gold as G
from disclosure_signals.plans import views as V

SILVER_SCHEMA = ("filing_id string, company_name string, cik string, form_type string, filed_date string, "
                 "filed_datetime string, accession_number string, filing_url string, item_code string, "
                 "event_type string, ingested_at string, severity_score int, preliminary_sentiment string, "
                 "sector_relevance string, is_high_severity boolean, is_market_moving boolean, "
                 "etl_version string, filing_year int, filing_month int")
RESP_SCHEMA = ("response_id bigint, accession_number string, requested_at timestamp, label string, "
               "scores struct<Positive:double,Negative:double,Neutral:double,Mixed:double>, error_message string")


def silver_row(fid, acc, sev):
    return (fid, "Co", "1", "8-K", "2026-07-01", "", acc, "u", "1.01", "X", "", sev, "NEUTRAL", "GENERAL",
            sev >= 4, False, "v", 2026, 7)


T0 = dt.datetime(2026, 7, 1, 10, 0, 0)


@pytest.mark.parametrize("label,severity,signal,action", [
    ("NEGATIVE", 5, "BEARISH", "IMMEDIATE_REVIEW"), ("NEGATIVE", 4, "BEARISH", "REVIEW"),
    ("NEGATIVE", 3, "BEARISH", "ROUTINE"), ("POSITIVE", 5, "BULLISH", "MONITOR_OPPORTUNITY"),
    ("POSITIVE", 4, "BULLISH", "MONITOR_OPPORTUNITY"), ("POSITIVE", 3, "BULLISH", "ROUTINE"),
    ("MIXED", 5, "WATCH", "MONITOR"), ("MIXED", 4, "WATCH", "MONITOR"), ("MIXED", 1, "WATCH", "MONITOR"),
    ("NEUTRAL", 5, "NEUTRAL", "ROUTINE"), ("NEUTRAL", 2, "NEUTRAL", "ROUTINE"),
    ("UNDETERMINED", 5, "NEUTRAL", "ROUTINE"), ("negative", 5, "NEUTRAL", "ROUTINE"),
])
def test_signal_and_action_table(spark, label, severity, signal, action):
    silver = spark.createDataFrame([silver_row("f1", "A1", severity)], SILVER_SCHEMA)
    resp = spark.createDataFrame([(1, "A1", T0, label, (0.1, 0.2, 0.3, 0.4), None)], RESP_SCHEMA)
    row = G.silver_to_gold(silver, resp).collect()[0]
    assert (row["trading_signal"], row["recommended_action"]) == (signal, action)


def test_latest_response_and_fallbacks(spark):
    silver = spark.createDataFrame([
        silver_row("f1", "A1", 5), silver_row("f2", "A2", 5), silver_row("f3", "", 5),
        silver_row("f4", "A4", 4), silver_row("f5", "A5", 4), silver_row("f6", "A1", 3),
        silver_row("f7", "A7", 4)], SILVER_SCHEMA)
    resp = spark.createDataFrame([
        (1, "A1", T0, "POSITIVE", (0.9, 0.05, 0.05, 0.0), None),
        (2, "A1", T0 + dt.timedelta(hours=1), "NEGATIVE", (0.1, 0.912345, 0.0, 0.0), None),
        (3, "A1", T0 + dt.timedelta(hours=1), "MIXED", (0.1, 0.1, 0.1, 0.7), None),   # same time, higher id wins
        (3, "A1", T0 + dt.timedelta(hours=1), "MIXED", (0.1, 0.1, 0.1, 0.7), None),   # delivered twice
        (4, "A4", T0, None, (None, None, None, None), "throttled"),
        (5, "A5", T0, "NEGATIVE", (0.2, None, 0.8, 0.0), None),
        (6, "", T0, "NEGATIVE", (0.0, 1.0, 0.0, 0.0), None),
        (7, None, T0, "NEGATIVE", (0.0, 1.0, 0.0, 0.0), None),
        (8, "A7", T0, "NEGATIVE", (0.0, 0.123449, 0.0, 0.0), None),
    ], RESP_SCHEMA)
    gold = {r["filing_id"]: r for r in G.silver_to_gold(silver, resp).collect()}
    assert (gold["f1"]["sentiment_label"], gold["f1"]["sentiment_confidence"]) == ("MIXED", 0.7)
    assert (gold["f6"]["sentiment_label"], gold["f6"]["trading_signal"]) == ("MIXED", "WATCH")
    assert (gold["f2"]["sentiment_label"], gold["f2"]["sentiment_confidence"]) == ("NEUTRAL", 0.5)
    assert (gold["f3"]["sentiment_label"], gold["f3"]["sentiment_confidence"]) == ("NEUTRAL", 0.5)
    assert (gold["f4"]["sentiment_label"], gold["f4"]["sentiment_confidence"]) == ("NEUTRAL", 0.5)
    assert (gold["f5"]["sentiment_label"], gold["f5"]["sentiment_confidence"]) == ("NEGATIVE", 0.5)
    assert gold["f7"]["sentiment_confidence"] == 0.1234
    assert len(gold) == 7


def test_layer_laws(spark, sf001):
    counts = {r["stage"]: r["row_count"] for r in jobs.stage_counts(spark, sf001).collect()}
    assert counts["scanned"] == counts["silver"] + counts["rejected"]
    assert counts["gold"] == counts["silver"] and counts["scored"] <= counts["gold"]
    checks = jobs.reconcile_layers(spark, sf001).collect()
    assert len(checks) == 5 and all(r["ok"] for r in checks)
    gold = jobs.silver_to_gold(spark, sf001).cache()
    n = gold.count()
    rollup = V.signal_action_rollup(gold).collect()
    parents = {r["trading_signal"]: r["filing_count"] for r in rollup if r["level"] == 1}
    for sig, total in parents.items():
        assert total == sum(r["filing_count"] for r in rollup if r["level"] == 2 and r["trading_signal"] == sig)
    assert sum(parents.values()) == n
    watch_any = V.watchlist(gold).count()
    watch_all = V.watchlist(gold, "all").count()
    assert watch_all <= watch_any <= n
    kpi = V.feed_kpis(V.filing_intelligence(gold)).collect()[0]
    assert kpi["total_filings"] == n
    matrix = V.sector_signal_matrix(gold).collect()
    assert sum(r["BULLISH"] + r["BEARISH"] + r["NEUTRAL"] + r["WATCH"] for r in matrix) == n
    assert V.filtered_feed(gold, []).count() == n
    gold.unpersist()


def test_empty_kpis(spark):
    empty = spark.createDataFrame([], "trading_signal string, recommended_action string, severity_score int")
    assert tuple(V.feed_kpis(empty).collect()[0]) == (0, 0, 0, 0)
    row = V.watchlist_kpis(empty).collect()[0]
    assert (row["filing_count"], row["immediate_review"], row["avg_severity"]) == (0, 0, None)


def test_top_k_order_and_ranks(spark, sf001):
    gold = jobs.silver_to_gold(spark, sf001)
    rows = jobs.top_bearish(spark, sf001).collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    expected = sorted((r for r in gold.collect() if r["trading_signal"] == "BEARISH" and r["severity_score"] >= 4),
                      key=lambda r: (-r["severity_score"], -r["sentiment_confidence"], r["filing_id"],
                                     r["company_name"]))[:20]
    assert [(r["filing_id"], r["sentiment_confidence"]) for r in rows] == \
        [(r["filing_id"], r["sentiment_confidence"]) for r in expected]
