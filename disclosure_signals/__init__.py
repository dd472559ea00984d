"""Spark-native pipeline that turns corporate event disclosures (Form 8-K
filings) into severity scores, sentiment labels, trading signals and
recommended actions.

Layers:
  * Bronze: raw landed JSON documents, one filing per file.
  * Silver: parsed filings enriched from a replaceable event-rule table.
  * Gold:   Silver plus classifier sentiment, trading signal and action.
  * Views and reports: DataFrames over Gold for dashboards and monitoring.

Every operator takes and returns DataFrames so the same code serves batch
jobs and Structured Streaming micro-batches.
"""

__version__ = "0.1.0"
