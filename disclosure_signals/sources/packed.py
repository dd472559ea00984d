"""Bronze packed by landing day: few large files instead of one small file per filing."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.silver import landed_documents

_SCHEMA = "path string, content string, modified_at timestamp"


def read_packed(spark: SparkSession, root: str) -> DataFrame:
    """Packed documents in the form of landed files, ready for the ETL."""
    return spark.read.schema(_SCHEMA).parquet(root).select(
        "path", "content", "modified_at", F.octet_length(F.col("content")).cast("bigint").alias("size_bytes"))


def pack_bronze(spark: SparkSession, files: DataFrame, root: str) -> None:
    """Add the landed documents that ``root`` does not hold yet, each with its path, time and exact text.

    A document counts as held once the file with it is complete, so packing
    again, after a stop or after new filings landed, adds what is missing and
    nothing twice.  The single files are only read.
    """
    new = landed_documents(files).select("path", "content", "modified_at")
    try:
        new = new.join(spark.read.schema(_SCHEMA).parquet(root).select("path"), "path", "left_anti")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    (new.withColumn("landing_day", F.substring_index("path", "/", 1)).hint("rebalance", "landing_day")
     .write.mode("append").partitionBy("landing_day").parquet(root))
