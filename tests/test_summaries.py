"""Stored summaries, Gold from exhibits, SQL filters and calibration against plain counts."""

from collections import defaultdict

import pytest

from disclosure_signals import batch, jobs
from disclosure_signals.operators import gold as G
from disclosure_signals.plans import summaries
from disclosure_signals.plans import views
from disclosure_signals.sources import layers as LY
from disclosure_signals.sources.tables import load_table


def plain_summaries(gold):
    groups = defaultdict(list)
    for r in gold:
        for name, group in (("signal_summary", r.recommended_action), ("sector_intelligence", r.sector_relevance)):
            groups[name, r.trading_signal, group].append((100 * r.sentiment_confidence, r.severity_score))
    return {k: (len(v), pytest.approx(sum(c for c, _ in v) / len(v)), pytest.approx(sum(s for _, s in v) / len(v)))
            for k, v in groups.items()}


def test_summaries_follow_gold_after_merges_and_stops(spark, sf001, tmp_path):
    silver, gold, sums = (str(tmp_path / name) for name in ("silver", "gold", "sums"))
    rules, responses = load_table(spark, sf001, "event_rules"), load_table(spark, sf001, "sentiment_responses")

    def stored():
        return {tuple(r[:3]): tuple(r[3:]) for r in summaries.read_summaries(spark, sums).collect()}

    def expected():
        fresh = G.silver_to_gold(spark.read.parquet(silver), responses, salt_col="path")
        assert sorted(map(str, LY.read_gold(spark, gold).collect())) == sorted(map(str, fresh.collect()))
        return plain_summaries(fresh.collect())

    batch.merge_into_silver(spark, batch.silver_versions(load_table(spark, sf001, "bronze_files"), rules), silver)
    every = summaries.refresh(spark, silver, responses, gold, sums)
    assert stored() == expected()
    late = batch.silver_versions(load_table(spark, sf001, "bronze_corrections"), rules)
    batch.merge_into_silver(spark, late, silver)  # a run that stops here is made up for by the next one
    batch.merge_into_silver(spark, late, silver)
    changed = summaries.refresh(spark, silver, responses, gold, sums)
    assert 0 < len(changed) < len(every) and stored() == expected()
    assert summaries.refresh(spark, silver, responses, gold, sums) == []


def test_choices_in_sql_equal_the_functions(spark, sf001):
    gold = jobs.silver_to_gold(spark, sf001)
    expected = {}
    for place, rows in enumerate((views.filtered_feed(gold, []), views.filtered_feed(gold), views.watchlist(gold),
                                  views.watchlist(gold, "all"))):
        for r in rows.groupBy("event_type").count().collect():
            expected.setdefault(r[0], [0] * 4)[place] = r[1]
    assert {r[0]: list(r[1:]) for r in jobs.sql_view_filters(spark, sf001).collect()} == expected
    strict = spark.sql("SELECT * FROM filing_watchlist('all')")
    assert strict.columns == views.watchlist(gold).columns and spark.sql("SELECT * FROM filing_watchlist('x')").isEmpty()


def test_calibration(spark, sf001):
    latest = {}
    for r in load_table(spark, sf001, "sentiment_responses").where("accession_number <> ''").collect():
        latest[r.accession_number] = max(latest.get(r.accession_number, r), r, key=lambda r: (r.requested_at, r.response_id))
    groups = defaultdict(list)
    for r in load_table(spark, sf001, "filing_exhibits").where("analyst_label is not null").collect():
        found = latest.get(r.accession_number)
        if found and found.label is not None:
            score = found.scores.asDict().get(found.label.capitalize()) if found.scores else None
            score = round(0.5 if score is None else score, 4)
            groups[min(int(round(score * 10_000)) // 1000 * 10, 90)].append((score, r.analyst_label == found.label))
    expected = {k: (len(v), sum(a for _, a in v), pytest.approx(sum(a for _, a in v) / len(v)),
                    pytest.approx(sum(s for s, _ in v) / len(v))) for k, v in groups.items()}
    assert {r[0]: tuple(r[1:]) for r in jobs.classifier_calibration(spark, sf001).collect()} == expected
