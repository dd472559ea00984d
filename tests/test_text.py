import time
import uuid

import pytest
from pyspark.sql import functions as F
from disclosure_signals import jobs
from disclosure_signals.sources.tables import load_table


def test_term_counts_cover_lexicon(spark, sf001):
    counts = jobs.exhibit_term_counts(spark, sf001).collect()
    assert len(counts) == load_table(spark, sf001, "sentiment_lexicon").count()
    scored = jobs.exhibit_lexicon_sentiment(spark, sf001).agg(F.sum("positive_hits"), F.sum("negative_hits")).collect()[0]
    pos = sum(r["occurrences"] for r in counts if r["polarity"] == "POSITIVE")
    assert pos == scored[0]


def test_model_scoring_matches_lexicon_and_falls_back(spark, sf001):
    by_model = {r["filing_id"] + "|" + r["accession_number"]: r for r in jobs.score_with_model(spark, sf001).collect()}
    lexicon = jobs.narrative_lexicon_sentiment(spark, sf001).collect()
    assert len(by_model) == len({r["filing_id"] + "|" + r["accession_number"] for r in lexicon})
    for r in lexicon:
        assert by_model[r["filing_id"] + "|" + r["accession_number"]]["sentiment_label"] == r["label"]

    def broken(texts):
        raise RuntimeError("service unavailable")

    failed = jobs.score_with_model(spark, sf001, classifier=broken)
    row = failed.agg(F.min("sentiment_confidence"), F.max("sentiment_confidence"),
                     F.count_if(F.col("sentiment_label") != "NEUTRAL"), F.count_if(~F.col("failed"))).collect()[0]
    assert tuple(row) == (0.5, 0.5, 0, 0)
