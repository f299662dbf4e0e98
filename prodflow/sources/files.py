"""File and catalog sources of the flow: export files, landed JSON Lines, tables by
name and the keyed message stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prodflow.operators.seeds import explode_elements

# Landed lines end with a newline only; a carriage return inside a line is data.
LINE_SEP = "\n"

# Schema of a keyed message as the publisher writes it.
MESSAGE_SCHEMA = "value STRING, key STRING"


def scan_json_array(spark: SparkSession, path: str) -> DataFrame:
    """One row per element of JSON array files: ``file_name``, ``element_index``, ``rec``.

    Each file is read whole (``wholetext``) and parsed once into a VARIANT, so every
    element keeps its own fields, whatever the other elements hold.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("content")
    )
    return explode_elements(files)


def scan_landed_text(spark: SparkSession, path: str, partition_col: str = "processing_date") -> DataFrame:
    """Landed JSON Lines as ``file_key, processing_date, line`` rows.

    The partition value comes from the ``processing_date=`` folder and is kept as
    text; a filter on it prunes folders before any file is opened.
    """
    df = (
        spark.read.schema(f"value STRING, {partition_col} STRING")
        .text(path, lineSep=LINE_SEP)
    )
    return df.select(
        F.col("_metadata.file_path").alias("file_key"), F.col(partition_col), F.col("value").alias("line")
    )


def stream_source(
    spark: SparkSession,
    folder: str,
    schema: str,
    fmt: str = "parquet",
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Read files arriving in a folder as a stream, with a declared schema.

    ``file_glob`` limits the stream to matching names in the folder, those of files or
    of folders whose files are all read; ``max_files_per_trigger``
    or ``max_bytes_per_trigger`` bounds the size of one
    micro-batch, so a backlog runs as several.
    """
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.load(f"{folder.rstrip('/')}/{file_glob}" if file_glob else folder)


def message_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
                   max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Keyed messages published by ``sinks.files.publish_keyed``, as a stream."""
    return stream_source(spark, folder, MESSAGE_SCHEMA, fmt="json", max_files_per_trigger=max_files_per_trigger,
                         max_bytes_per_trigger=max_bytes_per_trigger).select("value", "key")
