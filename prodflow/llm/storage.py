"""Intermediate tables on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from prodflow.session import work_dir


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet in a new folder under ``spark.checkpoint.dir`` and read it back.

    This cuts the lineage: a lost executor costs a re-read of shared files, not
    a recomputation of everything before.
    """
    spark = df.sparkSession
    path = work_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table of a tables folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")
