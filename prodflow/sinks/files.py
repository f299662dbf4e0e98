"""Sinks of the flow: keyed messages, landed JSON Lines, dead letters and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def publish_keyed(messages: DataFrame, path: str, mode: str = "append") -> None:
    """Write ``key, value`` messages as JSON, one folder per key.

    Equal keys land together under ``shard=<key>/``; the key itself stays in the
    message, since folder names cannot tell an empty key from a missing one.  The rows are rebalanced by
    key first: adaptive execution gathers each key into few tasks, so a folder
    holds a few large files rather than one small file per input task, and
    splits a key that holds a large share of the messages over several tasks.
    """
    out = messages.select("value", "key", F.col("key").alias("shard"))
    out.hint("rebalance", "shard").write.mode(mode).partitionBy("shard").json(path)


def sink_jsonl_partitioned(df: DataFrame, path: str, text_col: str, partition_cols: list[str], mode: str = "overwrite") -> None:
    """Write one JSON text per line under ``<col>=<value>/`` folders.

    With the session's dynamic partition overwrite, ``overwrite`` replaces only the
    partitions this write touches, so a rerun of the same batch replaces its own
    output and leaves other partitions alone.  Rows are rebalanced by the
    partition columns so each folder gets a few files of the advisory size
    rather than one file per input task; a large date is split over tasks.
    """
    out = df.select(F.col(text_col).alias("value"), *partition_cols).hint("rebalance", *partition_cols)
    out.write.mode(mode).partitionBy(*partition_cols).text(path, lineSep="\n")


def sink_dead_letter(df: DataFrame, path: str, partition_cols: list[str], mode: str = "overwrite") -> None:
    """Write failed records, payload untouched, as JSON partitioned by error type."""
    df.hint("rebalance", *partition_cols).write.mode(mode).partitionBy(*partition_cols).json(path)


def sink_parquet_snappy(df: DataFrame, path: str, mode: str = "append", partition_cols: list[str] | None = None) -> None:
    """Write a report as Snappy-compressed Parquet; ``append`` keeps earlier runs."""
    df.write.mode(mode).option("compression", "snappy").partitionBy(*(partition_cols or [])).parquet(path)
