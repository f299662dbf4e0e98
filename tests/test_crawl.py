"""Repeated crawls.  All records are made up for the test."""

import json

from prodflow.plans import crawl as CR
from prodflow.session import work_dir
from prodflow.sinks.files import sink_jsonl_partitioned


def _land(spark, path, day, *records):
    lines = spark.createDataFrame([(r if isinstance(r, str) else json.dumps(r), day) for r in records], "line STRING, processing_date STRING")
    sink_jsonl_partitioned(lines, path, "line", ["processing_date"])


def test_second_crawl_reads_new_dates_only(spark, monkeypatch):
    root = work_dir(spark, "crawls")
    read = []

    def kinds(records, **options):
        read.append(sorted({r.processing_date for r in records.select("processing_date").collect()}))
        return field_kinds(records, **options)

    field_kinds = CR.field_kinds
    monkeypatch.setattr(CR, "field_kinds", kinds)
    crawl = lambda: {r.column_name: (r.data_type, r.records) for r in CR.crawl(spark, f"{root}/raw", f"{root}/known", "crawl_db", "raw").collect()}

    assert crawl() == {} and read == []
    _land(spark, f"{root}/raw", "2024-01-01", {"price": 5, "os": None}, {"price": 6}, "no record")
    assert crawl() == {"price": ("bigint", 2), "os": ("string", 1), "processing_date": ("string", 2)}
    _land(spark, f"{root}/raw", "2024-01-02", {"price": 1.5, "Os": True})
    _land(spark, f"{root}/raw", "2024-01-03", "no record")
    after = {"price": ("double", 3), "os": ("string", 1), "Os": ("boolean", 1), "processing_date": ("string", 3)}
    assert crawl() == after and crawl() == after
    _land(spark, f"{root}/raw", "2024-01-01", {"price": "n/a"})  # replaces the date
    assert crawl() == {"price": ("string", 2), "Os": ("boolean", 1), "processing_date": ("string", 2)}
    assert read == [["2024-01-01"], ["2024-01-02"], ["2024-01-01"]]
    assert sorted(r.price for r in spark.table("crawl_db.raw").collect()) == ["1.5", "n/a"]


def test_filled_counts_values_of_all_types(spark):
    root = work_dir(spark, "filled")
    _land(spark, f"{root}/raw", "2024-01-01", {"a": 1, "A": "x"}, {"a": "text"}, {"a": None, "b": [1]}, {"b": {"c": 1}}, "5")
    columns = CR.crawl(spark, f"{root}/raw", f"{root}/known", "filled_db", "raw")
    assert dict(CR.filled_columns(spark, columns, "filled_db", "raw").collect()) == {"a": 2, "A": 1, "b": 2, "processing_date": 4}
