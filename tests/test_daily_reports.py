"""Reports after each day's landing.  All records are made up for the test."""

import json

from prodflow.plans import daily_reports as D
from prodflow.session import work_dir


def _lines(spark, *rows):
    return spark.createDataFrame([(json.dumps(r) if isinstance(r, dict) else r, day) for day, r in rows], "line STRING, processing_date STRING")


def _brands(spark, root):
    return {(r.run_date, r.group_name): (r.products, r.avg_price) for r in D.read_history(spark, root).where("report = 'brand'").collect()}


def test_a_run_reads_its_own_date_and_replaces_its_share(spark):
    root = work_dir(spark, "daily")
    first = _lines(spark, ("2024-01-01", {"laptop_ID": 1, "Company": "A", "Price_euros": 10}))
    second = _lines(spark, ("2024-01-02", {"laptop_ID": 2, "Company": "A", "Price_euros": "30"}), ("2024-01-02", {"Company": "B"}))
    D.run_daily_reports(first, ["2024-01-01"], root)
    D.run_daily_reports(second, ["2024-01-02"], root)  # the lines of the first date are gone
    D.run_daily_reports(second, ["2024-01-02"], root)
    assert _brands(spark, root) == {("2024-01-01", "A"): (1, 10.0), ("2024-01-02", "A"): (2, 20.0), ("2024-01-02", "B"): (0, None)}
    D.run_daily_reports(_lines(spark, ("2024-01-01", {"laptop_ID": 1, "Company": "A", "Price_euros": 50})), ["2024-01-01"], root)
    assert _brands(spark, root) == {("2024-01-01", "A"): (1, 50.0), ("2024-01-02", "A"): (2, 40.0), ("2024-01-02", "B"): (0, None)}


def test_a_date_without_records_has_no_report(spark):
    root = work_dir(spark, "daily_empty")
    D.run_daily_reports(_lines(spark, ("2024-01-01", "no record")), ["2024-01-01"], root)
    assert _brands(spark, root) == {}
    D.run_daily_reports(_lines(spark, ("2024-01-02", {"Company": None})), ["2024-01-02"], root)
    assert _brands(spark, root) == {("2024-01-02", None): (0, None)}
    D.run_daily_reports(_lines(spark, ("2024-01-02", "[]")), ["2024-01-02"], root)
    assert _brands(spark, root) == {}


def test_waiting_dates_are_caught_up_together(spark):
    root = work_dir(spark, "daily_backlog")
    price = lambda day, company, euros: (day, {"laptop_ID": 1, "Company": company, "Price_euros": euros})
    lines = _lines(spark, price("2024-01-01", "A", 10), price("2024-01-02", "B", 20), price("2024-01-04", "A", 40), ("2024-01-03", "no record"))
    D.run_daily_reports(lines, ["2024-01-04", "2024-01-01", "2024-01-03", "2024-01-02"], root)
    assert _brands(spark, root) == {
        ("2024-01-01", "A"): (1, 10.0), ("2024-01-02", "A"): (1, 10.0), ("2024-01-02", "B"): (1, 20.0),
        ("2024-01-04", "A"): (2, 25.0), ("2024-01-04", "B"): (1, 20.0)}


def test_an_empty_landing_area_has_no_reports(spark):
    root = work_dir(spark, "daily_none")
    D.run_daily_reports(_lines(spark, ("2024-01-01", "{}")).limit(0), [], root)
    assert _brands(spark, root) == {}
