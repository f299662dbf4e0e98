"""Maintenance jobs on the raw area: a typed columnar copy, and compaction."""

from __future__ import annotations

import math
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prodflow import session as S
from prodflow.functions import json_record as J
from prodflow.operators import records as R
from prodflow.operators.audits import parse_instant
from prodflow.plans import catalog as C
from prodflow.sources import tables as T

TYPED_RAW_SCHEMA = (
    "file_key STRING, line_no BIGINT, laptop_ID BIGINT, Company STRING, OpSys STRING, "
    "Price_euros DOUBLE, processed_at TIMESTAMP, processing_date STRING"
)


def typed_raw(lines: DataFrame) -> DataFrame:
    """One typed row per landed record (lines that are not JSON objects are dropped)."""
    recs = R.parse_records(lines)
    return recs.select(
        "file_key", "line_no", "processing_date",
        J.id_field("rec").alias("laptop_ID"),
        J.text_field("rec", "Company").alias("Company"),
        J.text_field("rec", "OpSys").alias("OpSys"),
        J.price_field("rec").alias("Price_euros"),
        parse_instant(J.text_field("rec", "processed_at")).alias("processed_at"),
    )


def convert_lines_to_parquet(lines: DataFrame, out_path: str) -> None:
    """Write the typed records as Parquet partitioned by processing_date.

    Rows are rebalanced by date first, so each date folder gets a few files of
    the advisory size instead of one small file per input task.  The output
    folder must not exist yet; nothing already there is replaced.
    """
    typed = typed_raw(lines).hint("rebalance", "processing_date")
    typed.write.mode("errorifexists").partitionBy("processing_date").parquet(out_path)


def convert_raw_to_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the landed lines as a typed, date-partitioned Parquet table and read it back."""
    S.configure(spark)
    out = S.work_dir(spark, "raw_parquet")
    convert_lines_to_parquet(T.landed_lines(spark, tables_dir), out)
    return spark.read.schema(TYPED_RAW_SCHEMA).parquet(out).select(
        "file_key", "line_no", "processing_date", "laptop_ID", "Company", "OpSys", "Price_euros", "processed_at"
    )


DEFAULT_TARGET_BYTES = 128 * 1024 * 1024


def compact_partitions(
    spark: SparkSession, table: str, new_root: str, target_bytes: int = DEFAULT_TARGET_BYTES,
    partition_col: str = "processing_date",
) -> list[str]:
    """Rewrite the dates of a text-lines table that have too many files into few large ones.

    A date's lines are spread over ``ceil(bytes / target_bytes)`` files at most; dates
    with no more files than that stay as they are.  The new files go to ``new_root``,
    which must not exist yet, and the catalog then points to them, so a reader of a
    date partition sees either its old or its new files, never both.  The old files are
    left in place for the owner of the area to expire.

    Streamed landings have a further level, one folder per micro-batch.  Their lines
    move to the date's last batch, and the partitions of its other batches become
    empty (they stay in the catalog, so that a refresh does not add them again).  Such
    a date changes in several catalog steps: let no reader or refresh start meanwhile.
    Returns the rewritten dates.
    """
    name = ".".join(map(C.quote_name, table.split(".")))
    folders = sorted({path.rsplit("/", 1)[0] for path in spark.table(table).inputFiles()})
    if not folders:
        return []
    date = F.url_decode(F.regexp_extract("path", f"/{partition_col}=([^/]+)/", 1))
    sizes = spark.read.format("binaryFile").load(folders).select(date.alias("date"), "length")  # lists the files, reads none
    counts = {}
    for r in sizes.groupBy("date").agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes")).collect():
        enough = max(1, math.ceil(r.bytes / target_bytes))
        if r.files > enough:
            counts[r.date] = enough
    if not counts:
        return []
    buckets_of = F.create_map(*[F.lit(x) for pair in counts.items() for x in pair])
    # The file name spreads a line that is repeated very often.
    bucket = F.pmod(F.xxhash64("value", "_metadata.file_path"), buckets_of[F.col(partition_col)])
    (
        spark.table(table).where(F.col(partition_col).isin(list(counts)))
        .select("value", partition_col, bucket.alias("_bucket"))
        .repartition(sum(counts.values()), partition_col, "_bucket")
        .drop("_bucket")
        .write.mode("errorifexists").partitionBy(partition_col).text(new_root, lineSep="\n")
    )
    batches: dict[str, list[int]] = {}
    for (spec,) in spark.sql(f"SHOW PARTITIONS {name}").collect():
        values = [unquote(level.split("=", 1)[1]) for level in spec.split("/")]
        batches.setdefault(values[0], []).extend(map(int, values[1:]))

    def move(partition: str, folder: str) -> None:
        spark.sql(f"ALTER TABLE {name} PARTITION ({partition}) SET LOCATION {C.path_literal(f'{new_root.rstrip("/")}/{folder}')}")

    for value in counts:
        partition = f"{C.quote_name(partition_col)} = {C.path_literal(value)}"
        *others, last = sorted(batches[value]) or [None]
        for batch in others:
            move(f"{partition}, batch_id = {batch}", "_emptied")
        move(partition if last is None else f"{partition}, batch_id = {last}", f"{partition_col}={value}")
    spark.catalog.refreshTable(table)
    return sorted(counts)
