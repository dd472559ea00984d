import json

import pytest
from pyspark.sql import functions as F
from disclosure_signals.operators import silver as S
from disclosure_signals.sources.tables import load_table

BASE = {
    "filing_id": "f-0001", "company_name": "Example Widgets Inc", "cik": "0000000042",
    "form_type": "8-K", "filed_date": "2026-07-17", "filed_datetime": "2026-07-17T16:05:00",
    "accession_number": "0000000042-26-000001", "filing_url": "https://filings.example.com/f-0001",
    "item_code": "1.03", "event_type": "BANKRUPTCY", "ingested_at": "2026-07-17T16:10:00",
}


def doc(**changes):
    d = dict(BASE)
    for k, v in changes.items():
        if v is KeyError:
            d.pop(k, None)
        else:
            d[k] = v
    return json.dumps(d)


# Made-up documents for the test, including deliberately broken ones.
CASES = {
    "a/base.json": (BASE and doc(), None),
    "a/empty_obj.json": ("{}", None),
    "a/no_date.json": (doc(filed_date=KeyError), None),
    "a/short_date.json": (doc(filed_date="2025-3-4"), None),
    "a/compact_date.json": (doc(filed_date="20250304"), None),
    "a/blank_date.json": (doc(filed_date=""), None),
    "a/datetime_date.json": (doc(filed_date="2025-03-04T09:00:00"), None),
    "a/odd_month.json": (doc(filed_date="2026-13-45"), None),
    "a/us_date.json": (doc(filed_date="07-17-2026"), None),
    "a/slash_date.json": (doc(filed_date="2026/07/17"), "bad_filed_date"),
    "a/long_digits.json": (doc(filed_date="2026071700"), "bad_filed_date"),
    "a/null_date.json": (doc(filed_date=None), "bad_filed_date"),
    "a/number_date.json": (doc(filed_date=20260717), "bad_filed_date"),
    "a/bool_date.json": (doc(filed_date=True), "bad_filed_date"),
    "a/lower_event.json": (doc(event_type="bankruptcy"), None),
    "a/null_event.json": (doc(event_type=None), None),
    "a/list_event.json": (doc(event_type=["BANKRUPTCY"]), "bad_event_type"),
    "a/obj_event.json": (doc(event_type={"x": 1}), "bad_event_type"),
    "a/null_company.json": (doc(company_name=None), None),
    "a/number_cik.json": (doc(cik=42), None),
    "a/long_numbers.json": (doc(filing_id=int("123456789" * 5), cik=-10**40), None),
    "a/bool_cik.json": (doc(cik=False), None),
    "a/extra_key.json": (doc(summary="long text", items=["1.03"]), None),
    "a/repeated_key.json": ('{"event_type": "OTHER", "event_type": "BANKRUPTCY"}', None),
    "a/nan.json": ('{"cik": NaN, "event_type": "BANKRUPTCY"}', None),
    "a/truncated.json": (doc()[:-5], "invalid_json"),
    "a/array.json": ("[" + doc() + "]", "not_object"),
    "a/two_objects.json": (doc() + doc(), "invalid_json"),
    "a/two_objects_comma.json": (doc() + "," + doc(), "invalid_json"),
    "a/trailing.json": (doc() + " trailing", "invalid_json"),
    "a/trailing_bracket.json": (doc() + "]", "invalid_json"),
    "a/bom.json": ("﻿" + doc(), "invalid_json"),
    "a/single_quotes.json": ("{'cik': '1'}", "invalid_json"),
    "a/blank.json": ("  \n\t ", "empty"),
    "a/zero.json": ("", "empty"),
    "a/string.json": ('"just text"', "not_object"),
    "a/null.json": ("null", "not_object"),
    "a/pretty.json": (json.dumps(BASE, indent=2), None),
    "a/escaped.json": (json.dumps({**BASE, "company_name": "Société Générale & Cie {x} $1 %"}), None),
    "_landing/x.json": (doc(), None),
    "a/_tmp.json": (doc(), "ignored"),
    "a/.dot.json": (doc(), "ignored"),
    "a/x.json.tmp": (doc(), "ignored"),
    "a/b/c.json": (doc(), "ignored"),
    "top.json": (doc(), "ignored"),
}


@pytest.fixture(scope="module")
def built(spark):
    rows = [(p, c) for p, (c, _) in CASES.items()]
    return spark.createDataFrame(rows, "path string, content string")


def test_layout_and_reasons(spark, built):
    parsed = {r["path"]: r for r in S.parse_documents(built).collect()}
    for path, (content, expected) in CASES.items():
        if expected == "ignored":
            assert path not in parsed, path
            continue
        assert parsed[path]["reject_reason"] == expected, path


def test_specific_renderings(spark, built):
    parsed = {r["path"]: r for r in S.parse_documents(built).collect()}
    assert parsed["a/null_company.json"]["company_name"] == "None"
    assert parsed["a/number_cik.json"]["cik"] == "42"
    assert parsed["a/long_numbers.json"]["filing_id"] == "123456789" * 5
    assert parsed["a/bool_cik.json"]["cik"] == "False"
    assert parsed["a/repeated_key.json"]["event_type"] == "BANKRUPTCY"
    assert parsed["a/nan.json"]["cik"] == "nan"
    assert (parsed["a/no_date.json"]["filing_year"], parsed["a/no_date.json"]["filing_month"]) == (2026, 1)
    assert (parsed["a/us_date.json"]["filing_year"], parsed["a/us_date.json"]["filing_month"]) == (7, 17)
    assert parsed["a/escaped.json"]["company_name"] == "Société Générale & Cie {x} $1 %"


def test_rules_applied(spark, built, sf001):
    rules = load_table(spark, sf001, "event_rules")
    silver = {r["filing_id"] + r["event_type"]: r for r in S.bronze_to_silver(built, rules).collect()}
    bk = silver["f-0001BANKRUPTCY"]
    assert (bk["severity_score"], bk["preliminary_sentiment"], bk["sector_relevance"]) == (5, "CRITICAL", "FINANCE_LEGAL")
    assert bk["is_high_severity"] and bk["is_market_moving"] and bk["etl_version"] == "glue-etl-v1"
    low = silver["f-0001bankruptcy"]
    assert (low["severity_score"], low["preliminary_sentiment"], low["sector_relevance"]) == (1, "NEUTRAL", "GENERAL")
    assert not low["is_high_severity"] and not low["is_market_moving"]


def test_parse_runs_once_per_document(spark, sf001):
    """The accepted/rejected filter must not drag the JSON parse below the generator."""
    parsed = S.parse_documents(load_table(spark, sf001, "bronze_files"))
    plan = S.accepted_documents(parsed)._jdf.queryExecution().executedPlan().toString()
    above, below = plan.split("Generate", 1)
    assert "parseJson" not in above
    scan_filter = below.split("Exchange", 1)[1]
    assert "parseJson" not in scan_filter
