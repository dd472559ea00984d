"""The dedup store: fingerprints of ingested filings, in a bucketed table that only grows.

A run appends the fingerprints of the filings it took in and leaves the stored
ones alone.  The table is bucketed by fingerprint, so looking filings up moves
only the new ones over the network.  Fingerprints are stored in lower case.  A
run that is repeated may append one twice, which changes no result; runs add
theirs after their filings have landed, so a half-committed append names landed
filings only.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Buckets of a new store; an existing one keeps its own number, which its folder names.
BUCKETS = 64


def _bucket_count(spark: SparkSession, root: str, default: int) -> int:
    folders = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/buckets-*")
    found = folders.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(folders) or []
    return max((int(f.getPath().getName().split("-")[1]) for f in found), default=default)


def _open(spark: SparkSession, root: str, buckets: int = BUCKETS) -> tuple[str, int]:
    """Name in the session's catalog and number of buckets of the store under ``root``, made if there is none."""
    root = root.rstrip("/")
    buckets = _bucket_count(spark, root, buckets)
    name = f"seen_{hashlib.sha256(root.encode()).hexdigest()[:16]}"
    location = f"{root}/buckets-{buckets}".replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} (fingerprint string, first_seen_at timestamp) USING parquet "
              f"CLUSTERED BY (fingerprint) INTO {buckets} BUCKETS LOCATION '{location}'")
    spark.catalog.refreshTable(name)
    return name, buckets


def read_seen(spark: SparkSession, root: str) -> DataFrame:
    """One row per stored fingerprint with the earliest time it was seen."""
    return spark.table(_open(spark, root)[0]).groupBy("fingerprint").agg(F.min("first_seen_at").alias("first_seen_at"))


def drop_seen(filings: DataFrame, root: str) -> DataFrame:
    """Filings whose ``fingerprint``, in lower case, is not stored.

    The filings are dealt to the buckets and the stored side stays in place.  An
    anti join would be moved below that step and shuffle both.
    """
    name, buckets = _open(filings.sparkSession, root)
    stored = filings.sparkSession.table(name).select("fingerprint", F.lit(True).alias("_stored"))
    return filings.repartition(buckets, "fingerprint").join(stored, "fingerprint", "left") \
        .where(F.col("_stored").isNull()).drop("_stored")


def add_seen(seen: DataFrame, root: str, buckets: int = BUCKETS) -> None:
    """Append rows (fingerprint, first_seen_at), one file per bucket."""
    name, buckets = _open(seen.sparkSession, root, buckets)
    seen.groupBy(F.lower("fingerprint").alias("fingerprint")).agg(F.min("first_seen_at").alias("first_seen_at")) \
        .repartition(buckets, "fingerprint").write.insertInto(name)
