import datetime as dt
from collections import Counter, defaultdict

import pytest
from disclosure_signals import jobs


@pytest.fixture(scope="module")
def silver_rows(spark, sf001):
    return jobs.bronze_to_silver(spark, sf001).collect()


def _strict(ts):
    try:
        return dt.datetime.strptime(ts, "%Y-%m-%dT%H:%M:%S") if len(ts) == 19 else None
    except ValueError:
        return None


def test_latency_percentiles_rank_error(spark, sf001):
    lags = defaultdict(list)
    for r in jobs.bronze_to_silver(spark, sf001).collect():
        a, b = _strict(r["filed_datetime"]), _strict(r["ingested_at"])
        if a and b:
            lags[(r["filing_year"], r["filing_month"])].append(int((b - a).total_seconds()))
    for r in jobs.ingest_latency_percentiles(spark, sf001).collect():
        values = sorted(lags[(r["filing_year"], r["filing_month"])])
        assert r["timed_rows"] == len(values)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            ranks = [i + 1 for i, v in enumerate(values) if v == r[name]]
            assert ranks and min(abs(x - q * len(values)) for x in ranks) <= max(0.01 * len(values), 1)


def test_duplicates_and_label_changes(spark, sf001, silver_rows):
    acc = Counter(r["accession_number"] for r in silver_rows if r["accession_number"])
    dups = {r["accession_number"]: r["copies"] for r in jobs.duplicate_filings(spark, sf001).collect()}
    assert dups == {a: c for a, c in acc.items() if c >= 2}
    for r in jobs.label_changes(spark, sf001).collect():
        assert r["distinct_labels"] >= 2 and r["responses"] >= 2


def test_components_converge_on_a_long_chain(spark):
    from disclosure_signals.plans.identity import connected_components
    # Made-up chain for the test: key i and key i+1 share name i, so all 301 keys form one component.
    rows = []
    for i in range(300):
        rows.append((f"{i:010d}", f"name {i}"))
        rows.append((f"{i + 1:010d}", f"name {i}"))
    edges = spark.createDataFrame(rows, "key string, name string")
    labels = connected_components(edges)
    got = {r["key"]: r["label"] for r in labels.collect()}
    assert len(got) == 301 and set(got.values()) == {"0000000000"}
