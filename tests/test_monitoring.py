"""Key drift and signal latency against plain Python over the same tables."""

import json
import re
from collections import Counter
from datetime import datetime, timezone

from disclosure_signals import jobs
from disclosure_signals.sources.tables import load_table

KINDS = {str: "string", bool: "boolean", type(None): "null", list: "array", dict: "object", int: "number", float: "number"}


def test_key_drift(spark, sf001):
    documents, keys = Counter(), Counter()
    for r in load_table(spark, sf001, "bronze_files").selectExpr(
            "path", "content", "year(modified_at) y", "month(modified_at) m").collect():
        if not re.fullmatch(r"[^/]+/[^/_.][^/]*\.json", r.path):
            continue
        try:
            found = json.loads(r.content)
        except ValueError:
            continue
        if isinstance(found, dict):
            documents[r.y, r.m] += 1
            keys.update((r.y, r.m, k, KINDS[type(v)]) for k, v in found.items())
    got = {tuple(r[:4]): (r.files, round(r.share, 9)) for r in jobs.bronze_key_drift(spark, sf001).collect()}
    assert got == {k: (n, round(n / documents[k[:2]], 9)) for k, n in keys.items()}


def test_signal_latency(spark, sf001):
    seconds = lambda column: f"unix_micros({column}) AS {column}"
    listed, landed, scored = {}, {}, {}
    for r in jobs._feed_entries(spark, sf001).where("form_type = '8-K' and accession_number <> ''").selectExpr(
            "accession_number", "poll_id", "filed_datetime", seconds("polled_at")).collect():
        listed[r[0]] = min(listed.get(r[0], (r.polled_at, r.poll_id, r.filed_datetime)), (r.polled_at, r.poll_id, r.filed_datetime))
    times = {r.path: r.modified_at for r in load_table(spark, sf001, "bronze_files")
             .selectExpr("path", seconds("modified_at")).collect()}
    for r in jobs._parsed(spark, sf001).where("reject_reason is null and accession_number <> ''").collect():
        landed[r.accession_number] = min(landed.get(r.accession_number, times[r.path]), times[r.path])
    for r in load_table(spark, sf001, "sentiment_responses").where("label is not null").selectExpr(
            "accession_number", seconds("requested_at")).collect():
        scored[r[0]] = min(scored.get(r[0], r[1]), r[1])
    expected = {}
    for key in listed.keys() | landed.keys():
        signalled = max(landed[key], scored[key]) if key in landed and key in scored else None
        published = datetime.fromisoformat(listed[key][2]).astimezone(timezone.utc) if key in listed else None
        took = int((signalled - round(published.timestamp()) * 10**6) / 10**6) if signalled and published else None
        expected[key] = (took, "signalled" if signalled else "landed" if key in landed else "listed")
    got = {r.accession_number: (r.latency_seconds, r.stage) for r in jobs.signal_latency(spark, sf001).collect()}
    assert got == expected
