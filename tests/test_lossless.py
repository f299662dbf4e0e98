"""Inputs that must not lose or break records.  All records and messages are made up for the test."""

import json
import os

import pytest
from pyspark.sql import functions as F

from prodflow.functions import envelope as E
from prodflow.operators.records import with_json_value
from prodflow.plans import catalog as C
from prodflow.plans.raw_files import compact_partitions
from prodflow.session import work_dir
from prodflow.sinks.files import sink_jsonl_partitioned
from prodflow.streaming.reports import resent_messages

FILES = "file_name STRING, content STRING"


@pytest.mark.parametrize("old", [False, True])
def test_a_stamped_record_is_one_line(spark, old):
    record = {"a": "x\ny", "b": [1, 2]} | ({"processed_at": "old"} if old else {})
    rows = with_json_value(spark.createDataFrame([(json.dumps(record, indent=2).replace("\n", "\r\n"),)], "text STRING"), "text", "rec")
    line = rows.select(E.stamp_text(F.col("text"), F.col("rec"), "now")).first()[0]
    assert "\n" not in line and "\r" not in line and json.loads(line) == record | {"processed_at": "now"}


def test_registering_over_a_managed_table_is_refused(spark, tmp_path):
    C.ensure_database(spark, "own_db", work_dir(spark, "own_db"))
    spark.range(3).write.saveAsTable("own_db.kept")
    spark.range(1).write.parquet(str(tmp_path / "other"))
    with pytest.raises(ValueError, match="managed"):
        C.register_external_table(spark, "own_db", "kept", str(tmp_path / "other"), "parquet")
    assert spark.table("own_db.kept").count() == 3


def test_resent_messages_follow_their_numbers(spark):
    rows = [(5, "k", "d"), (2, "k", "d"), (9, "k", "d"), (3, "other", "d"), (4, None, "d"), (6, None, "d")]
    found = resent_messages(spark.createDataFrame(rows, "seq_no BIGINT, shard_key STRING, digest STRING"))
    assert sorted(map(tuple, found.collect())) == [(5, 2, "k", 2), (6, 4, None, 2), (9, 2, "k", 3)]


def _land(spark, path, day, *records):
    lines = spark.createDataFrame([(json.dumps(r) if isinstance(r, dict) else r, day) for r in records], "line STRING, processing_date STRING")
    sink_jsonl_partitioned(lines, path, "line", ["processing_date"])


def test_compaction_of_many_small_batches(spark):
    root = work_dir(spark, "batches")
    lines = spark.range(40).select(
        F.concat(F.lit('{"n": '), F.col("id") % 7, F.lit("}")).alias("value"), (F.col("id") % 20).alias("batch_id"),
        F.when(F.col("id") < 30, "2024-01-01").otherwise("2024-01-02").alias("processing_date"))
    lines.write.partitionBy("processing_date", "batch_id").text(f"{root}/raw")
    C.ensure_database(spark, "batches_db", f"{root}/db")
    table = C.register_raw_text_table(spark, "batches_db", "lines", f"{root}/raw")
    content = lambda: sorted(map(tuple, spark.table(table).select("processing_date", "value").collect()))
    before = content()
    assert compact_partitions(spark, table, f"{root}/new", target_bytes=150) == ["2024-01-01", "2024-01-02"]
    assert content() == before
    files = [f.split("processing_date=")[1][:10] for f in spark.table(table).inputFiles()]
    assert files.count("2024-01-01") <= 2 and files.count("2024-01-02") == 1  # 270 and 90 bytes
    assert compact_partitions(spark, table, f"{root}/newer", target_bytes=150) == []
