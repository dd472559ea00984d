"""The trading signal of every filing as it stood at each point in time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.gold import derive_signals

STATE = ("severity_score", "trading_signal", "recommended_action")


def signal_history(versions: DataFrame, responses: DataFrame) -> DataFrame:
    """Spans of time in which a filing's severity, signal and action stayed the same.

    ``versions`` are Silver rows with modified_at and path.  At any moment the
    latest version landed and the latest classifier response received by then
    count, so a back-test sees no later knowledge.  The first span starts when
    the first version landed; the current one has a null ``valid_to``.
    Versions and responses are merged to one row per filing and moment before
    they are put in order.
    """
    landed = versions.where(F.col("accession_number") != "").groupBy(
        "accession_number", F.col("modified_at").alias("at")) \
        .agg(F.max_by(F.struct("severity_score"), "path").alias("version"))
    scored = responses.where(F.col("accession_number") != "").groupBy(
        "accession_number", F.col("requested_at").alias("at")) \
        .agg(F.max_by(F.struct("label", "scores"), "response_id").alias("response"))
    moments = landed.unionByName(scored, allowMissingColumns=True).groupBy("accession_number", "at") \
        .agg(F.max("version").alias("version"), F.first("response", ignorenulls=True).alias("response"))
    in_order = Window.partitionBy("accession_number").orderBy("at")
    known = moments.select("accession_number", "at",
                           F.last("version", ignorenulls=True).over(in_order).alias("version"),
                           F.last("response", ignorenulls=True).over(in_order).alias("response")) \
        .where(F.col("version").isNotNull())
    states = derive_signals(known.select("accession_number", "at", "version.severity_score",
                                         F.col("response.label").alias("_resp_label"),
                                         F.col("response.scores").alias("_resp_scores")))
    state = F.struct(*STATE)
    changes = states.withColumn("before", F.lag(state).over(in_order)) \
        .where(F.col("before").isNull() | (F.col("before") != state))
    return changes.select("accession_number", F.col("at").alias("valid_from"),
                          F.lead("at").over(in_order).alias("valid_to"), *STATE)
