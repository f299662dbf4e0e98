"""Repeated crawls of a landing area that read new dates only.

Each crawl keeps, per date, which keys its records hold and of which kinds their
values are, and how the date's files looked.  The next crawl lists the files, reads
the dates that are new or whose files changed, and merges the stored summaries of
all dates into the table's columns.
"""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prodflow import session as S
from prodflow.operators.audits import columns_of_kinds, field_kinds
from prodflow.operators.records import parse_records
from prodflow.plans import catalog as C
from prodflow.sources.files import scan_landed_text

log = logging.getLogger(__name__)

LISTING = "column_name STRING, data_type STRING, is_partition BOOLEAN, records BIGINT"
SUMMARY = "field STRING, records BIGINT, kinds ARRAY<STRING>, files STRING, processing_date STRING"


def listed_dates(spark: SparkSession, raw_path: str) -> DataFrame:
    """``(processing_date, files)``: a digest of the names, sizes and times of each date's files.  Reads no file."""
    name = F.regexp_extract("path", r"/processing_date=([^/]+)/", 1)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(raw_path).select(
        F.url_decode(name).alias("processing_date"), F.xxhash64("path", "length", "modificationTime").alias("file"))
    return files.groupBy("processing_date").agg(F.concat_ws(":", F.count(F.lit(1)), F.bit_xor("file")).alias("files"))


def crawl(spark: SparkSession, raw_path: str, summaries: str, database: str = C.DEFAULT_DATABASE, table: str = C.RAW_TABLE) -> DataFrame:
    """Register the landing area as a table, or bring that up to date; returns the column listing.

    ``summaries`` is the folder that keeps what is known of each date; it belongs to
    one landing area.  New dates, new keys and widened types show in the table.
    An empty or missing area gives an empty listing and no table.
    """
    S.configure(spark)
    try:
        dates = listed_dates(spark, raw_path)
        dates = {r["processing_date"]: r["files"] for r in dates.collect()}  # one row for each date
    except AnalysisException:
        dates = {}
    if not dates:
        log.warning("no table yet: nothing landed under %s", raw_path)
        return spark.createDataFrame([], LISTING)
    try:
        known = spark.read.schema(SUMMARY).parquet(summaries).where("field is null")
        known = {r["processing_date"]: r["files"] for r in known.select("processing_date", "files").collect()}
    except AnalysisException:
        known = {}
    changed = sorted(date for date, files in dates.items() if known.get(date) != files)
    log.info("%d of %d dates are new or changed", len(changed), len(dates))
    if changed:
        lines = scan_landed_text(spark, raw_path).where(F.col("processing_date").isin(changed))
        found = field_kinds(parse_records(lines), by=["processing_date"])
        # A date without a single record is known, too.
        empty = spark.createDataFrame([(date, None, 0, []) for date in changed], "processing_date STRING, field STRING, records BIGINT, kinds ARRAY<STRING>")
        files = F.create_map(*[F.lit(v) for date in changed for v in (date, dates[date])])[F.col("processing_date")]
        found = found.unionByName(empty).groupBy("processing_date", "field").agg(F.sum("records").alias("records"), F.flatten(F.collect_list("kinds")).alias("kinds"))
        found.select("field", "records", "kinds", files.alias("files"), "processing_date").repartition("processing_date").write.mode(
            "overwrite").partitionBy("processing_date").parquet(summaries)
    columns = columns_of_kinds(spark.read.schema(SUMMARY).parquet(summaries).where(F.col("processing_date").isin(list(dates))))
    C.ensure_database(spark, database, S.work_dir(spark, f"{database}.db"))
    batch_level = "batch_id" in spark.read.text(raw_path).columns
    C.create_raw_table_from_columns(spark, database, table, raw_path, columns, with_batch_level=batch_level)
    return columns


def filled_columns(spark: SparkSession, columns: DataFrame, database: str = C.DEFAULT_DATABASE, table: str = C.RAW_TABLE) -> DataFrame:
    """``(column_name, filled)``: how many records of a crawled table have a value in the column of each key."""
    rows = spark.table(f"{database}.{table}")
    names = C.names_of_keys(columns, [c for c in ("processing_date", "batch_id") if c in rows.columns])
    names = {key: name for key, (name, _) in names.items()} | {"processing_date": "processing_date"}
    counts = rows.agg(*[F.count(F.col(C.quote_name(name))).alias(f"c{k}") for k, name in enumerate(names.values())])
    pairs = F.array(*[F.struct(F.lit(key).alias("column_name"), F.col(f"c{k}").alias("filled")) for k, key in enumerate(names)])
    return counts.select(F.inline(pairs))
