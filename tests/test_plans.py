"""The physical plans have the shape the jobs rely on at scale."""

from fixtures import product_lines
from prodflow.operators import records as R
from prodflow.operators import reports as RP
from prodflow.plans import audits, reports
from prodflow.sources import tables

LINES = "file_key STRING, line_no BIGINT, processing_date STRING, line STRING"


def _plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def test_reports_aggregate_before_the_shuffle(spark, capsys):
    products = R.products_from_lines(spark.createDataFrame(product_lines(), LINES))
    plan = _plan(RP.brand_report(products), capsys)
    assert "partial_count" in plan and "partial_avg" in plan and "partial_max" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_json_text_is_parsed_once(spark, capsys):
    products = R.products_from_lines(spark.createDataFrame(product_lines(), LINES), keep=["processing_date"])
    plan = _plan(RP.brand_report_by_date(products), capsys)
    assert plan.count("parseJson") == 1, plan


def test_only_selected_columns_are_read(spark, sf001, capsys):
    plan = _plan(reports.brand_report_by_date(spark, sf001), capsys)
    assert "ReadSchema: struct<processing_date:string,line:string>" in plan


def test_overall_average_reuses_the_brand_aggregate(spark, sf001, capsys):
    df = reports.brands_above_overall_average(spark, sf001)
    df.collect()
    plan = _plan(df, capsys)
    assert "ReusedExchange" in plan


def test_spelling_normalisation_sees_distinct_texts_only(spark, sf001, capsys):
    plan = _plan(audits.brand_spelling_variants(spark, sf001), capsys)
    before_python = plan.split("ArrowEvalPython")[1]
    assert "HashAggregate" in before_python


def test_crawl_and_spelling_audits_scan_once(spark, sf001, capsys):
    for found in (audits.infer_raw_columns(tables.landed_lines(spark, sf001)), audits.brand_spelling_variants(spark, sf001)):
        assert _plan(found, capsys).count("FileScan") == 1
