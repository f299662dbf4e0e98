"""Readers for the tables of the product-record flow, with declared schemas.

Declaring the schema avoids an inference pass and keeps the column types stable
whatever files a folder holds.  A tables folder holds one Parquet table per name
(``<folder>/<name>.parquet``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Schemas of the flow's tables, as Spark DDL.
SCHEMAS = {
    "seed_files": "file_name STRING, content STRING",
    "stream_messages": "seq_no BIGINT, shard_key STRING, payload STRING, arrived_at TIMESTAMP, shard_id STRING",
    "delivery_records": (
        "record_id STRING, invocation_id STRING, arrival_ts TIMESTAMP, data STRING, "
        "meta STRUCT<partition_key: STRING, sequence_number: STRING, shard_id: STRING>"
    ),
    "landed_lines": "file_key STRING, line_no BIGINT, processing_date STRING, line STRING",
    "failed_writes": (
        "failure_id BIGINT, file_name STRING, element_index BIGINT, error_code STRING, error_message STRING, failed_at TIMESTAMP"
    ),
    "object_listing": "object_key STRING, size_bytes BIGINT, last_modified TIMESTAMP, etag STRING, storage_class STRING",
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the flow's tables from a tables folder."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def landed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landed_lines")


def delivery_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "delivery_records")


def seed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "seed_files")


def stream_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stream_messages")


def failed_writes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "failed_writes")


def object_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "object_listing")
