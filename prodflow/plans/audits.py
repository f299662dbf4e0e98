"""Audit queries over the landed lines and the storage listing of a tables folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prodflow import session as S
from prodflow.operators import audits as AU
from prodflow.operators import listing as L
from prodflow.operators import records as R
from prodflow.plans.reports import landed_products
from prodflow.sources import tables as T


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    S.configure(spark)
    return R.parse_records(T.landed_lines(spark, tables_dir))


def price_type_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AU.price_type_audit(_records(spark, tables_dir))


def missing_field_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AU.missing_field_audit(landed_products(spark, tables_dir, keep=["processing_date"], with_rec=True))


def field_presence_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AU.field_presence_by_date(_records(spark, tables_dir))


def new_fields_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AU.new_fields_by_date(_records(spark, tables_dir))


def stamp_date_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AU.stamp_date_mismatch(_records(spark, tables_dir))


def duplicate_landed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AU.duplicate_landed_lines(T.landed_lines(spark, tables_dir))


def rows_per_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    S.configure(spark)
    return AU.rows_per_partition(T.landed_lines(spark, tables_dir))


def brand_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AU.brand_spelling_variants(landed_products(spark, tables_dir))


def storage_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.storage_by_area(T.object_listing(spark, tables_dir))


def late_landed_files(spark: SparkSession, tables_dir: str, grace_seconds: int = 0) -> DataFrame:
    return L.late_landed_files(T.object_listing(spark, tables_dir), grace_seconds)


def new_partitions_since_crawl(spark: SparkSession, tables_dir: str,
                               crawl_time: dt.datetime = dt.datetime(2024, 3, 15, 12, 0, tzinfo=dt.timezone.utc)) -> DataFrame:
    return L.new_partitions_since(T.object_listing(spark, tables_dir), crawl_time)


def refresh_raw_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partitions a crawl of the landing area finds, with their files, bytes and latest write."""
    return L.partitions_in_listing(T.object_listing(spark, tables_dir))


def dead_letter_files_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.dead_letter_files_by_hour(T.object_listing(spark, tables_dir))


def landed_file_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.landed_file_integrity(T.landed_lines(spark, tables_dir), T.object_listing(spark, tables_dir))


def infer_raw_columns(lines: DataFrame, text_col: str = "line") -> DataFrame:
    """The column listing a crawl of the given lines infers (see ``operators.audits.infer_columns``)."""
    return AU.infer_columns(R.parse_records(lines, text_col), text_col)
