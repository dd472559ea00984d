"""Reading and writing the Bronze, Silver and Gold layers."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from multiprocessing.pool import ThreadPool

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from ..session import ensure_conf, scratch_path

PARTITION_COLUMNS = ("filing_year", "filing_month")
# Months of one micro-batch that are written at the same time.
PARALLEL_WRITES = 8

SILVER_SCHEMA = (
    "filing_id string, company_name string, cik string, form_type string, filed_date string, "
    "filed_datetime string, accession_number string, filing_url string, item_code string, "
    "event_type string, ingested_at string, severity_score int, preliminary_sentiment string, "
    "sector_relevance string, is_high_severity boolean, is_market_moving boolean, etl_version string, "
    "filing_year int, filing_month int")
GOLD_SCHEMA = (
    "filing_id string, company_name string, cik string, event_type string, filed_date string, "
    "item_code string, filing_url string, severity_score int, rule_based_sentiment string, "
    "sentiment_label string, sentiment_confidence double, trading_signal string, "
    "recommended_action string, sector_relevance string, is_high_severity boolean, "
    "is_market_moving boolean, filing_year int, filing_month int")
BRONZE_FILE_SCHEMA = "path string, content string, modified_at timestamp, size_bytes bigint"


# Bronze ------------------------------------------------------------------------------

def write_bronze(filings: DataFrame, root: str, day_col: str = "landing_day",
                 one_object_per_file: bool = True) -> None:
    """Append filings under a per-day folder of ``root``; earlier files are never touched.

    ``day_col`` names the landing day (defaults to the date part of
    ``ingested_at``).  By default every filing is its own JSON file, the
    layout the ETL reads with :func:`read_bronze`; with
    ``one_object_per_file=False`` filings are written as JSON Lines, the
    cheaper layout for bulk volume, read with ``read_bronze(layout="lines")``.
    """
    if day_col not in filings.columns:
        filings = filings.withColumn(day_col, F.substring("ingested_at", 1, 10))
    writer = filings.write.mode("append")
    if one_object_per_file:
        writer = writer.option("maxRecordsPerFile", 1)
    writer.partitionBy(day_col).json(root)


def _write_objects(filings: DataFrame, folder: str) -> None:
    """Write every filing as a JSON file named after its content, below its ``landing_day``, in a mounted folder.

    Spark's writer starts a process for each file it makes in such a folder, to
    set the file's mode.  A file appears once it is whole.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        attempt = TaskContext.get().taskAttemptId()
        for batch in batches:
            for day, name, text in zip(*(column.to_pylist() for column in batch.columns)):
                place = f"{folder}/landing_day={day}"
                os.makedirs(place, exist_ok=True)
                with open(f"{place}/.{name}-{attempt}", "w", encoding="utf-8") as out:
                    out.write(text + "\n")
                os.replace(out.name, f"{place}/{name}.json")
            yield pa.RecordBatch.from_pydict({"written": pa.array([len(batch)], pa.int64())})

    text = F.to_json(F.struct(*[c for c in filings.columns if c != "landing_day"]))
    filings.select("landing_day", F.md5(text.cast("binary")).alias("name"), text.alias("text")) \
        .mapInArrow(write, "written long").write.format("noop").mode("overwrite").save()


def append_bronze_load(filings: DataFrame, root: str, load: str) -> None:
    """Land one micro-batch in folders of its own, one per landing day, each filing in a file of its own.

    Landing the same ``load`` again, after a failure, replaces its files and
    nothing else.
    """
    day = F.concat_ws("-", F.substring("ingested_at", 1, 10), F.lit(load))
    filings = filings.withColumn("landing_day", day)
    place = filings.sparkSession._jvm.org.apache.hadoop.fs.Path(root)
    uri = place.getFileSystem(filings.sparkSession._jsc.hadoopConfiguration()).makeQualified(place).toUri()
    if uri.getScheme() == "file":
        _write_objects(filings, uri.getPath())
        return
    (filings.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").option("maxRecordsPerFile", 1)
     .partitionBy("landing_day").json(root))


def _short_path(path: Column) -> Column:
    """Folder and name of a file, the form in which Bronze rows name their source."""
    return F.regexp_extract(path, "([^/]*/[^/]*)$", 1)


def _landed(df: DataFrame) -> DataFrame:
    return df.select(
        _short_path(F.col("_metadata.file_path")).alias("path"),
        F.col("value").alias("content"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("_metadata.file_size").alias("size_bytes"))


def _empty_files(spark: SparkSession, root: str) -> DataFrame:
    """Files without a byte, which Spark's file sources list but never scan.

    The driver names the landing folders, one a day; each is listed by a task,
    which passes on its empty files only.
    """
    place = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/*")
    found = place.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(place) or []
    days = [(re.sub("^file:/+", "/", f.getPath().toString()),) for f in found if f.isDirectory()]

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for day in batch["day"].to_pylist():
                store, folder = fs.FileSystem.from_uri(day)
                empty = [f"{os.path.basename(folder)}/{f.base_name}" for f in store.get_file_info(fs.FileSelector(folder))
                         if f.size == 0 and f.base_name.endswith(".json") and f.base_name[0] not in "._"]
                yield pa.RecordBatch.from_pydict({"path": pa.array(empty, pa.string())})

    return spark.createDataFrame(days, "day string").mapInArrow(list_folders, "path string").select(
        "path", F.lit("").alias("content"), F.lit(None).cast("timestamp").alias("modified_at"),
        F.lit(0).cast("bigint").alias("size_bytes"))


def _name_lines(lines: DataFrame) -> DataFrame:
    """Give every line a path of its own: its file, its digest and which repeat of that line it is."""
    digest = F.md5(F.col("content").cast("binary"))
    repeat = F.row_number().over(Window.partitionBy("path", "_digest").orderBy("_digest"))
    return lines.withColumn("_digest", digest).withColumn("_repeat", repeat) \
        .withColumn("path", F.concat(F.regexp_replace("path", "\\.json$", ""), F.lit("#"), "_digest", F.lit("-"),
                                     "_repeat", F.lit(".json"))).drop("_digest", "_repeat")


def read_bronze(spark: SparkSession, root: str, layout: str = "files") -> DataFrame:
    """Landed documents one folder below ``root``.

    ``layout="files"``: one row per file, whole text (pretty-printed JSON
    works); an empty file is a row with empty content and no modification
    time.  ``layout="lines"``: one row per line of JSON Lines files; the path
    names the file and the line in it (``day/name#<digest>-<repeat>.json``),
    so that rows of one file stay apart in later merges.
    """
    ensure_conf(spark)
    glob = f"{root.rstrip('/')}/*/*.json"
    if layout == "files":
        return _landed(spark.read.text(glob, wholetext=True)).unionByName(_empty_files(spark, root.rstrip('/')))
    if layout == "lines":
        return _name_lines(_landed(spark.read.text(glob)).where(F.trim(F.col("content")) != ""))
    raise ValueError("layout must be 'files' or 'lines'")


def stream_bronze(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed Bronze files as a stream, oldest first."""
    ensure_conf(spark)
    reader = spark.readStream.format("text").option("wholetext", True).option("latestFirst", False)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _landed(reader.load(f"{root.rstrip('/')}/*/*.json"))


# Silver and Gold ----------------------------------------------------------------------------

def write_layer(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a layer partitioned by filing year and month.

    The rebalance hint lets adaptive execution size the write tasks, so a
    month holding a third of all rows is split instead of landing in one task.
    """
    (df.hint("rebalance", *PARTITION_COLUMNS).write.mode(mode)
     .partitionBy(*PARTITION_COLUMNS).parquet(path))


def append_load(rows: DataFrame, path: str, load: str) -> None:
    """Add one micro-batch to a stored layer, in a ``load-<load>`` folder below each month it touches.

    Writing the same ``load`` again, after a failure, replaces only those
    folders.  Readers see them as part of the month, and a month that is
    rebuilt or merged replaces them with its other files.  Each month is a
    write of its own, several at a time, which reads that month only: the
    micro-batch is staged by month first.
    """
    staged = scratch_path(rows.sparkSession, "load")
    write_layer(rows, staged)
    fresh = rows.sparkSession.read.schema(rows.schema).parquet(staged)

    def write_month(key: Row) -> None:
        month_rows(fresh, *key).drop(*PARTITION_COLUMNS).write.mode("overwrite").parquet(
            f"{path.rstrip('/')}/filing_year={key[0]}/filing_month={key[1]}/load-{load}")

    months = fresh.select(*PARTITION_COLUMNS).distinct().collect()
    with ThreadPool(PARALLEL_WRITES) as pool:
        pool.map(inheritable_thread_target(rows.sparkSession)(write_month), months)


def write_quarantine(rejected: DataFrame, path: str) -> None:
    """Replace the whole quarantine."""
    rejected.withColumn("load", F.lit("all")).write.mode("overwrite").partitionBy("load").parquet(path)


def append_quarantine_load(rejected: DataFrame, path: str, load: str) -> None:
    """Add one micro-batch to the quarantine; the same ``load`` replaces only itself."""
    rejected.write.mode("overwrite").parquet(f"{path.rstrip('/')}/load={load}")


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select("path", "reason")


def write_silver(silver: DataFrame, path: str) -> None:
    """Replace the whole Silver table."""
    write_layer(silver, path, "overwrite")


def write_gold(gold: DataFrame, path: str) -> None:
    """Replace the whole Gold table."""
    write_layer(gold, path, "overwrite")


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SILVER_SCHEMA).parquet(path)


def read_gold(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(GOLD_SCHEMA).parquet(path)


def query_gold_at(spark: SparkSession, path: str, sql: str) -> DataFrame:
    """Register stored Gold and its four views as SQL views and run ``sql`` against them."""
    from ..plans.views import query_gold
    return query_gold(spark, read_gold(spark, path), sql)


def month_rows(gold: DataFrame, year: int, month: int) -> DataFrame:
    """The Gold rows of one partition month (pruned to that folder when read from Parquet)."""
    return gold.where((F.col("filing_year") == year) & (F.col("filing_month") == month))


def rebuild_month(gold: DataFrame, path: str, year: int, month: int) -> None:
    """Replace only one month's partition folder of a partitioned layer.

    The month's rows are written straight into its folder with overwrite,
    which removes that folder's old files even when the month is now empty;
    all other partition folders keep their files.
    """
    rows = month_rows(gold, year, month).drop(*PARTITION_COLUMNS)
    rows.write.mode("overwrite").parquet(f"{path.rstrip('/')}/filing_year={year}/filing_month={month}")


def replace_months(rows: DataFrame, path: str, months: DataFrame) -> None:
    """Replace the listed ``months`` (filing_year, filing_month) of a stored layer by ``rows``, which hold only those.

    A listed month without rows is emptied; all others keep their files.
    """
    staged = scratch_path(rows.sparkSession, "months")
    write_layer(rows, staged)
    fresh = rows.sparkSession.read.schema(rows.schema).parquet(staged).select(rows.columns)
    (fresh.hint("rebalance", *PARTITION_COLUMNS).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*PARTITION_COLUMNS).parquet(path))
    for gone in months.join(fresh.select(*PARTITION_COLUMNS).distinct(), list(PARTITION_COLUMNS), "left_anti").collect():
        rebuild_month(fresh, path, gone["filing_year"], gone["filing_month"])


def stored_months(spark: SparkSession, path: str) -> DataFrame:
    """Rows and data files of each month that a stored layer holds."""
    return spark.read.parquet(path).groupBy(*PARTITION_COLUMNS).agg(
        F.count(F.lit(1)).alias("stored_rows"),
        F.sort_array(F.collect_set("_metadata.file_name")).alias("files"))


def compare_months(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows before and after a change of a stored layer per month, and whether the month kept its files."""
    joined = before.alias("b").join(after.alias("a"), list(PARTITION_COLUMNS), "full")
    return joined.select(
        *PARTITION_COLUMNS,
        *[F.coalesce(F.col(f"{side}.stored_rows"), F.lit(0)).cast("bigint").alias(name)
          for side, name in (("b", "rows_before"), ("a", "rows_after"))],
        F.col("b.files").eqNullSafe(F.col("a.files")).alias("files_kept"))


def _rebuild_month_sql(year: int = 2026, month: int = 7) -> str:
    from ..operators.gold import with_gold
    return with_gold(f"SELECT * FROM gold WHERE filing_year = {year} AND filing_month = {month}")


# Equivalent SQL (DuckDB dialect): the Gold rows a rebuild of July 2026 writes.
REBUILD_GOLD_PARTITION_SQL = _rebuild_month_sql()
