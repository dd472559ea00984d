"""Loading the input tables of one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import ensure_conf


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``."""
    ensure_conf(spark)
    return spark.read.parquet(table_path(base_dir, name))


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin repartition when a scan yields fewer partitions than the cluster can run.

    CPU-heavy per-row work (JSON and XML parsing, regex scoring) on a table
    stored as a few large row groups would otherwise run on a few cores.  At
    scale the scan already has many more splits than cores and nothing is
    shuffled.
    """
    if df.isStreaming:
        return df
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def stream_table(spark: SparkSession, base_dir: str, name: str, schema: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` (a file or a folder of files) as a stream."""
    ensure_conf(spark)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{base_dir.rstrip('/')}/{{{name}.parquet}}")
