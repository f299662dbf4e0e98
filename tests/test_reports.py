"""Report operators and jobs; product rows here are made up for the tests unless read from the tables."""

import datetime as dt

from fixtures import BRAND_REPORT, OPSYS_REPORT, product_lines
from prodflow.operators import records as R
from prodflow.operators import reports as RP
from prodflow.plans import catalog as C
from prodflow.plans import reports as RPL
from prodflow.session import work_dir

LINES = "file_key STRING, line_no BIGINT, processing_date STRING, line STRING"


def _products(spark, rows=None):
    return R.products_from_lines(spark.createDataFrame(rows or product_lines(), LINES))


def test_brand_report_golden_and_ordered(spark):
    rows = RP.brand_report(_products(spark), dt.date(2024, 1, 15)).collect()
    assert [tuple(r)[:4] for r in rows] == BRAND_REPORT
    assert {r.fecha_analisis for r in rows} == {dt.date(2024, 1, 15)}


def test_opsys_report_golden_and_ordered(spark):
    rows = RP.opsys_report(_products(spark)).collect()
    assert [tuple(r) for r in rows] == OPSYS_REPORT


def test_top_k_and_rank(spark):
    top = RP.top_brands_by_avg_price(_products(spark), k=2).collect()
    assert [(r.rank, r.Company) for r in top] == [(1, "Borealis"), (2, "Acme")]
    ranks = {(r.OpSys, r.Company): r.rank for r in RP.brand_rank_within_opsys(_products(spark)).collect()}
    assert ranks == {("Windows", "Borealis"): 1, ("Windows", "Acme"): 2, ("Linux", "Acme"): 1}


def test_above_overall_average(spark):
    rows = RP.brands_above_overall_average(_products(spark)).collect()
    assert [r.Company for r in rows] == ["Borealis"]
    assert abs(rows[0].overall_avg - (1000 + 500.5 + 1499.5 + 2000 + 300 + 1000) / 6) < 1e-9


def _register(spark, rows, table):
    df = spark.createDataFrame(rows, LINES)
    df.createOrReplaceGlobalTempView(table)


def test_report_job_appends_and_overwrites(spark):
    _register(spark, product_lines(), "golden_lines")
    out = work_dir(spark, "test_history")
    RPL.run_brand_report_job(spark, "global_temp", "golden_lines", out, "2024-01-01")
    RPL.run_brand_report_job(spark, "global_temp", "golden_lines", out, "2024-01-02")
    history = spark.read.parquet(out)
    assert history.count() == 8
    RPL.run_brand_report_job(spark, "global_temp", "golden_lines", out, "2024-01-03", mode="overwrite")
    assert {r.fecha_analisis for r in spark.read.parquet(out).collect()} == {dt.date(2024, 1, 3)}


def test_report_jobs_skip_empty_input(spark, tmp_path):
    _register(spark, [], "empty_lines")
    brand, opsys = RPL.run_both_reports(spark, "global_temp", "empty_lines",
                                        str(tmp_path / "b"), str(tmp_path / "o"))
    assert brand is None and opsys is None
    assert not (tmp_path / "b").exists() and not (tmp_path / "o").exists()


def test_report_tables_are_registered(spark, sf001):
    cols = {(r.table_name, r.column_name): (r.data_type, r.position)
            for r in RPL.register_report_tables(spark, sf001).collect()}
    assert cols[(C.BRAND_TABLE, "fecha_analisis")] == ("date", 5)
    assert cols[(C.OPSYS_TABLE, "coste_minimo")] == ("double", 4)
    assert spark.table(f"{C.DEFAULT_DATABASE}.{C.BRAND_TABLE}").count() > 0


def test_daily_report_filter_reaches_the_scan(spark, sf001, capsys):
    RPL.register_landed_lines(spark, sf001)
    products = RPL.read_raw_products(spark, C.DEFAULT_DATABASE, C.RAW_TABLE, keep=["processing_date"])
    products.where("processing_date = '2024-03-01'").explain()
    plan = capsys.readouterr().out
    assert "EqualTo(processing_date,2024-03-01)" in plan


def test_report_over_the_typed_copy_equals_the_report_over_text(spark, sf001):
    from prodflow.plans import raw_files
    out = work_dir(spark, "typed_copy")
    raw_files.convert_lines_to_parquet(RPL.T.landed_lines(spark, sf001), out)
    C.ensure_database(spark, "typed_db", work_dir(spark, "typed_db"))
    C.register_external_table(spark, "typed_db", "raw_typed", out, "parquet",
                              schema=raw_files.TYPED_RAW_SCHEMA, partition_cols=["processing_date"])
    typed = RPL.run_brand_report_job(spark, "typed_db", "raw_typed", work_dir(spark, "r1"), "2024-05-01").collect()
    RPL.register_landed_lines(spark, sf001)
    text = RPL.run_brand_report_job(spark, C.DEFAULT_DATABASE, C.RAW_TABLE, work_dir(spark, "r2"), "2024-05-01").collect()
    assert [(r.Company, r.total_modelos, r.precio_mas_alto) for r in typed] == \
        [(r.Company, r.total_modelos, r.precio_mas_alto) for r in text]


def test_top_k_larger_than_the_brand_count_ranks_every_priced_brand(spark):
    rows = RP.top_brands_by_avg_price(_products(spark), k=50).collect()
    assert [(r.rank, r.Company) for r in rows] == [(1, "Borealis"), (2, "Acme"), (3, None)]


def test_daily_report_for_a_day_without_lines_writes_nothing(spark, sf001):
    import os
    from prodflow import session as S
    RPL.register_landed_lines(spark, sf001)
    out = work_dir(spark, "no_day")
    assert RPL.run_brand_report_job(spark, C.DEFAULT_DATABASE, C.RAW_TABLE, out, day="1999-01-01") is None
    assert not os.path.exists(out.replace("file:", ""))
    assert S.checkpoint_root(spark)
