import xml.etree.ElementTree as ET
from html import unescape
import hashlib
import re

import pytest

from disclosure_signals import jobs
from disclosure_signals.sources.tables import load_table

NS = "{http://www.w3.org/2005/Atom}"


def entry(form, name, cik, acc, items, updated="2026-07-17T10:00:00-04:00"):
    summary = "&lt;b&gt;Filed:&lt;/b&gt; 2026-07-17 &lt;b&gt;AccNo:&lt;/b&gt; " + acc + " " + \
        " ".join(f"Item {c}: Title" for c in items)
    return (f"<entry><title>{form} - {name} ({cik}) (Filer)</title>"
            f'<link rel="alternate" href="https://filings.example.com/{acc}"/>'
            f'<summary type="html">{summary}</summary><updated>{updated}</updated>'
            f'<category term="{form}"/><id>urn:filing:accession-number={acc}</id></entry>')


def feed_doc(*entries):
    return '<?xml version="1.0" encoding="UTF-8"?><feed xmlns="http://www.w3.org/2005/Atom">' + \
        "".join(entries) + "</feed>"


def _python_entries(polls):
    out = []
    for p in polls:
        if p["http_status"] != 200:
            continue
        try:
            root = ET.fromstring(p["body"].encode())
        except ET.ParseError:
            continue
        for e in root.findall(NS + "entry"):
            acc = e.findtext(NS + "id").split("accession-number=")[1]
            form = e.find(NS + "category").get("term")
            title = e.findtext(NS + "title")
            m = re.match(r"^(.*?) - (.*) \(([^()]*)\) \(([^()]*)\)$", title, re.S)
            codes = list(dict.fromkeys(re.findall(r"Item ([0-9]\.[0-9][0-9])", unescape(e.findtext(NS + "summary")))))
            out.append((p["poll_id"], p["polled_at"], form, acc, m.group(2), m.group(3), codes))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_feed_matches_python_xml_parser(spark, folder):
    import os
    sf001 = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    polls = load_table(spark, sf001, "feed_polls").collect()
    expected = _python_entries(polls)
    got = jobs.parse_feed_entries(spark, sf001).collect()
    assert len(got) == len(expected)
    exp = {(r[0], r[3]): r for r in expected}
    for r in got:
        e = exp[(r["poll_id"], r["accession_number"])]
        assert (r["form_type"], r["company_name"], r["cik"], r["item_codes"]) == (e[2], e[4], e[5], e[6])
    # Ingestion: first sighting per 8-K accession, minus the seen set.
    seen = {r["fingerprint"].lower() for r in load_table(spark, sf001, "seen_fingerprints").collect()}
    first = {}
    for r in sorted(expected, key=lambda r: (r[1], r[0])):
        if r[2] == "8-K":
            first.setdefault(r[3], r)
    new = {hashlib.md5(a.encode()).hexdigest() for a in first} - seen
    ingested = jobs.feed_to_bronze(spark, sf001).collect()
    assert {r["fingerprint"] for r in ingested} == new
    assert len(ingested) == len(new)
