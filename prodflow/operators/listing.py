"""Operators over a storage listing of the landing area.

A listing row is ``object_key, size_bytes, last_modified, etag, storage_class``.
Landed data files sit at ``<raw prefix>/processing_date=D/NAME``; folder markers
end in ``_$folder$`` and names starting with ``_`` or ``.`` are temporary or
hidden, as Spark's own file listing treats them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prodflow.functions.pandas_steps import FILE_DIGEST_SCHEMA, file_digests

# Where the delivery stream lands good records.
RAW_PREFIX = "raw/product_records/"
FOLDER_MARKER = "_$folder$"


def visible_data_files(listing: DataFrame, raw_prefix: str = RAW_PREFIX) -> DataFrame:
    """Data files a reader of the raw table sees, with their partition value ``processing_date``."""
    pattern = "^" + raw_prefix.replace(".", r"\.") + r"processing_date=([^/]*)/([^/]+)$"
    name = F.regexp_extract("object_key", pattern, 2)
    return (
        listing.where(F.col("object_key").rlike(pattern))
        .where(~name.startswith("_") & ~name.startswith(".") & ~F.col("object_key").endswith(FOLDER_MARKER))
        .withColumn("processing_date", F.regexp_extract("object_key", pattern, 1))
    )


def partitions_in_listing(listing: DataFrame, raw_prefix: str = RAW_PREFIX) -> DataFrame:
    """Per partition value with visible files: file count, bytes and latest write."""
    return visible_data_files(listing, raw_prefix).groupBy("processing_date").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("size_bytes").alias("bytes"),
        F.max("last_modified").alias("last_modified"),
    )


def new_partitions_since(listing: DataFrame, crawl_time: dt.datetime, raw_prefix: str = RAW_PREFIX) -> DataFrame:
    """Partitions with files written after ``crawl_time``, and whether each existed before."""
    after = F.col("last_modified") > F.lit(crawl_time)
    return (
        visible_data_files(listing, raw_prefix)
        .groupBy("processing_date")
        .agg(
            F.count_if(after).alias("new_files"),
            F.sum(F.when(after, F.col("size_bytes"))).alias("new_bytes"),
            F.max(~after).alias("existed_before"),
        )
        .where(F.col("new_files") > 0)
    )


def late_landed_files(listing: DataFrame, grace_seconds: int = 0, raw_prefix: str = RAW_PREFIX) -> DataFrame:
    """Visible files written after their partition's UTC day ended (plus a grace period)."""
    files = visible_data_files(listing, raw_prefix)
    day_end_micros = (F.unix_date(F.col("processing_date").try_cast("date")) + 1).cast("bigint") * 86_400_000_000
    late_micros = F.unix_micros("last_modified") - day_end_micros
    return (
        files.select("object_key", "processing_date", "last_modified", late_micros.alias("late_micros"))
        .where(F.col("late_micros") > F.lit(grace_seconds * 1_000_000))
        .select(
            "object_key", "processing_date", "last_modified",
            F.floor(F.col("late_micros") / 1_000_000).cast("bigint").alias("lateness_seconds"),
        )
    )


def storage_by_area(listing: DataFrame) -> DataFrame:
    """Objects and bytes per (area, kind) with kinds data, temp and marker."""
    key = F.col("object_key")
    area = F.when(key.contains("/"), F.substring_index(key, "/", 1)).otherwise(
        F.regexp_replace(key, r"_\$folder\$$", "")
    )
    name = F.substring_index(key, "/", -1)
    kind = (
        F.when(key.endswith(FOLDER_MARKER), F.lit("marker"))
        .when(name.startswith("_") | name.startswith("."), F.lit("temp"))
        .otherwise(F.lit("data"))
    )
    return listing.groupBy(area.alias("area"), kind.alias("kind")).agg(
        F.count(F.lit(1)).alias("objects"), F.sum("size_bytes").alias("bytes")
    )


def landed_file_integrity(lines: DataFrame, listing: DataFrame, raw_prefix: str = RAW_PREFIX) -> DataFrame:
    """Compare every landed file's lines with its listing entry.

    A file's MD5 needs its lines in order, so lines are shuffled by file, sorted
    by line number within each partition, and hashed as a stream of Arrow
    batches: memory per task is one batch, whatever the size of a file.
    Files and listing are then joined by key.
    """
    per_file = (
        lines.select("file_key", "line_no", "line")
        .repartition("file_key")
        .sortWithinPartitions("file_key", "line_no")
        .mapInPandas(file_digests, FILE_DIGEST_SCHEMA)
    )
    listed = visible_data_files(listing, raw_prefix).select(
        F.col("object_key").alias("file_key"), F.col("size_bytes").alias("listed_bytes"), "etag"
    )
    joined = per_file.join(listed, "file_key", "full_outer")
    status = (
        F.when(F.col("lines").isNull(), F.lit("no_lines"))
        .when(F.col("listed_bytes").isNull(), F.lit("unlisted"))
        .when(F.col("line_bytes") != F.col("listed_bytes"), F.lit("size_mismatch"))
        .when(F.lower(F.col("etag")) != F.col("md5"), F.lit("checksum_mismatch"))
        .otherwise(F.lit("ok"))
    )
    return joined.select(
        "file_key",
        F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.col("line_bytes"), F.lit(0)).cast("bigint").alias("line_bytes"),
        "listed_bytes", status.alias("status"),
    )


DEAD_LETTER_KEY = r"^errors/([^/]+)/(\d{4}/\d{2}/\d{2}/\d{2})/([^/_.][^/]*)$"


def dead_letter_files_by_hour(listing: DataFrame) -> DataFrame:
    """Files and bytes per error type and hour, for keys ``errors/TYPE/YYYY/MM/DD/HH/NAME``.

    The hour is the one that the key names (UTC), as a file may be written later.
    Hidden files, folder markers and keys that name no real hour are left out.
    """
    part = lambda k: F.regexp_extract("object_key", DEAD_LETTER_KEY, k)
    found = listing.where(F.col("object_key").rlike(DEAD_LETTER_KEY) & ~F.col("object_key").endswith("_$folder$"))
    hour = F.try_to_timestamp(F.concat(F.replace(part(2), F.lit("/"), F.lit(" ")), F.lit(" +00:00")), F.lit("yyyy MM dd HH XXX"))
    return found.select(part(1).alias("error_type"), hour.alias("hour"), "size_bytes").where("hour is not null").groupBy("error_type", "hour").agg(
        F.count(F.lit(1)).alias("files"), F.sum("size_bytes").alias("bytes"))
