import datetime as dt
import json

from pyspark.sql import functions as F

from fixtures import PRODUCTS, product_lines
from prodflow.functions import json_record as J
from prodflow.plans import catalog as C
from prodflow.session import work_dir
from prodflow.sinks.files import sink_jsonl_partitioned, sink_parquet_snappy
from prodflow.sources.files import scan_json_array, scan_landed_text

LINES = "file_key STRING, line_no BIGINT, processing_date STRING, line STRING"


def _array_files(tmp_path):
    (tmp_path / "a.json").write_text(json.dumps(PRODUCTS, indent=2))
    (tmp_path / "b.json").write_text(json.dumps([{"Company": "Dyne", "only_here": [1, {"x": None}]}]))
    return tmp_path


def test_scan_json_array(spark, tmp_path):
    folder = _array_files(tmp_path)
    rows = scan_json_array(spark, str(folder)).select(
        "element_index", J.text_field("rec", "Company").alias("c"), J.is_present("rec", "only_here").alias("p")
    ).collect()
    assert len(rows) == len(PRODUCTS) + 1
    assert sum(r.p for r in rows) == 1


def test_landed_text_round_trip_and_partition_refresh(spark):
    root = work_dir(spark, "test_refresh")
    lines = spark.createDataFrame(product_lines(), LINES)
    sink_jsonl_partitioned(lines, f"{root}/raw", "line", ["processing_date"])
    back = scan_landed_text(spark, f"{root}/raw")
    assert sorted(r.line for r in back.collect()) == sorted(r.line for r in lines.collect())
    C.ensure_database(spark, "refresh_db", f"{root}/db")
    table = C.register_raw_text_table(spark, "refresh_db", "raw_lines", f"{root}/raw", "processing_date STRING")
    assert spark.table(table).count() == 8
    later = spark.createDataFrame(product_lines(PRODUCTS[:3], "2024-01-16"), LINES)
    sink_jsonl_partitioned(later, f"{root}/raw", "line", ["processing_date"])
    C.refresh_partitions(spark, table)
    counts = {r.processing_date: r["count"] for r in spark.table(table).groupBy("processing_date").count().collect()}
    assert counts == {"2024-01-15": 8, "2024-01-16": 3}


def test_missing_raw_folder_has_no_table_yet(spark, tmp_path):
    assert C.register_raw_text_table(spark, "default", "nothing_yet", str(tmp_path / "absent")) is None


def test_snappy_parquet_append_then_overwrite(spark, tmp_path):
    df = spark.range(3)
    sink_parquet_snappy(df, str(tmp_path / "r"))
    sink_parquet_snappy(df, str(tmp_path / "r"))
    assert spark.read.parquet(str(tmp_path / "r")).count() == 6
    assert any(p.name.endswith(".snappy.parquet") for p in (tmp_path / "r").iterdir())
    sink_parquet_snappy(df, str(tmp_path / "r"), mode="overwrite")
    assert spark.read.parquet(str(tmp_path / "r")).count() == 3


def test_old_stamp_is_replaced_once(spark):
    from prodflow.functions import envelope as E
    df = spark.createDataFrame([('{"processed_at": "old", "a": 1}',), ('{"a": 1}',), ("{ }",)], "t STRING")
    out = df.select(E.stamp_text(F.col("t"), J.json_object("t"), "S").alias("s")).collect()
    assert [json.loads(r.s) for r in out] == [{"processed_at": "S", "a": 1}, {"a": 1, "processed_at": "S"},
                                              {"processed_at": "S"}]
    assert out[0].s.count("processed_at") == 1


def test_carriage_return_inside_a_line_is_kept(spark):
    root = work_dir(spark, "test_cr")
    # Made-up line with a carriage return as JSON white space.
    rows = [("f", 1, "2024-01-15", '{"a": 1,\r "b": 2}'), ("f", 2, "2024-01-15", '{"c": 3}')]
    sink_jsonl_partitioned(spark.createDataFrame(rows, LINES), f"{root}/raw", "line", ["processing_date"])
    assert sorted(r.line for r in scan_landed_text(spark, f"{root}/raw").collect()) == sorted(r[3] for r in rows)
    C.ensure_database(spark, "cr_db", f"{root}/db")
    table = C.register_raw_text_table(spark, "cr_db", "raw", f"{root}/raw", "processing_date STRING")
    assert spark.table(table).count() == 2
