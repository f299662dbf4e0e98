"""The two report jobs and the report queries over a folder of the flow's tables.

A report job takes a database, a table and an output path; it reads the raw
table by name, warns and writes nothing when the table holds no records, and
otherwise appends the report as Snappy Parquet to the output path.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prodflow import session as S
from prodflow.functions import json_record as J
from prodflow.operators import approx as A
from prodflow.operators import records as R
from prodflow.operators import reports as RP
from prodflow.operators.audits import parse_instant
from prodflow.operators.history import price_history
from prodflow.operators.medians import exact_medians
from prodflow.plans import catalog as C
from prodflow.sinks.files import sink_parquet_snappy
from prodflow.sources import tables as T

log = logging.getLogger(__name__)

BRAND_REPORT_SCHEMA = (
    "Company STRING, total_modelos BIGINT, precio_promedio DOUBLE, precio_mas_alto DOUBLE, fecha_analisis DATE"
)
OPSYS_REPORT_SCHEMA = (
    "OpSys STRING, cantidad_dispositivos BIGINT, coste_promedio DOUBLE, coste_minimo DOUBLE, coste_maximo DOUBLE"
)


# ---------------------------------------------------------------- raw table reads


def products_of_table(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed product rows from a raw table, whatever form it was registered in.

    A table of text lines (``line`` or ``value``) is parsed record by record; a
    table typed by a JSON reader has its mixed price column resolved.
    """
    keep = [c for c in (keep or []) if c in df.columns]
    for text_col in ("line", "value"):
        if text_col in df.columns:
            return R.products_from_lines(df, text_col, keep=keep)
    cols = set(df.columns)
    types = dict(df.dtypes)

    def text(name: str):
        return F.col(name).cast("string") if name in cols else F.lit(None).cast("string")

    numeric = ("double", "float", "bigint", "int", "smallint", "tinyint")
    if types.get("laptop_ID") in numeric[2:]:
        laptop_id = F.col("laptop_ID").cast("bigint")
    else:
        laptop_id = F.when(text("laptop_ID").rlike(r"^[0-9]+$"), text("laptop_ID").try_cast("bigint"))
    if types.get("Price_euros") in numeric or str(types.get("Price_euros", "")).startswith("decimal"):
        price = F.col("Price_euros").cast("double")
    else:
        price = J.resolve_numeric_text(text("Price_euros"))
    return df.select(
        *keep,
        text("Company").alias("Company"),
        text("OpSys").alias("OpSys"),
        laptop_id.alias("laptop_ID"),
        (F.col("laptop_ID").isNotNull() if "laptop_ID" in cols else F.lit(False)).alias("has_id"),
        price.alias("Price_euros"),
    )


def read_raw_products(spark: SparkSession, database: str, table: str, keep: list[str] | None = None) -> DataFrame:
    """Product rows of the raw table.

    A crawled table has the types of its last crawl, which later files may not fit,
    so its lines are read instead and parsed by the record rules.
    """
    source = f"{database}.{table}"
    crawled = spark.catalog.getTable(source).tableType == "VIEW" and spark.catalog.tableExists(C.lines_table(source))
    return products_of_table(spark.table(C.lines_table(source) if crawled else source), keep=keep)


def landed_products(spark: SparkSession, tables_dir: str, keep: list[str] | None = None, with_rec: bool = False) -> DataFrame:
    """Product rows parsed from the landed lines of a tables folder."""
    S.configure(spark)
    lines = T.landed_lines(spark, tables_dir)
    recs = R.parse_records(lines)
    keep = list(keep or [])
    if with_rec:
        keep.append(R.REC)
    return R.with_product_fields(recs, keep=keep)


def register_landed_lines(spark: SparkSession, tables_dir: str, database: str = C.DEFAULT_DATABASE,
                          table: str = C.RAW_TABLE) -> str:
    """Register the landed lines of a tables folder as the raw table (no data is copied)."""
    S.configure(spark)
    C.ensure_database(spark, database, S.work_dir(spark, f"{database}.db"))
    return C.register_external_table(spark, database, table, T.table_path(tables_dir, "landed_lines"), "parquet")


# ---------------------------------------------------------------- report jobs


def skip_if_empty(df: DataFrame, action, what: str = "input"):
    """Run ``action(df)`` unless ``df`` has no rows; warn and return None otherwise.

    ``isEmpty`` stops at the first row found, so the check reads as little of the
    input as possible.
    """
    if df.isEmpty():
        log.warning("no rows in %s; nothing written", what)
        return None
    return action(df)


def _write_unless_empty(report: DataFrame, output_path: str, mode: str, what: str) -> DataFrame | None:
    """Write a report unless its input held no records.

    Every record falls in some group, so the input is empty exactly when the
    grouped report is; the report (one row per group) is computed once, kept
    in memory, checked and written, so the input is scanned a single time.
    """
    report = report.cache()

    def write(df: DataFrame) -> DataFrame:
        sink_parquet_snappy(df, output_path, mode)
        return df

    written = skip_if_empty(report, write, what)
    if written is None:
        report.unpersist()
    return written


def run_brand_report_job(
    spark: SparkSession, database: str, table: str, output_path: str,
    as_of: dt.date | str | None = None, mode: str = "append", day: str | None = None,
) -> DataFrame | None:
    """Brand report job; returns the report written, or None when the input was empty."""
    products = read_raw_products(spark, database, table, keep=["processing_date"])
    if day is not None:
        products = products.where(F.col("processing_date") == F.lit(day))
    return _write_unless_empty(RP.brand_report(products, as_of), output_path, mode, f"{database}.{table}")


def run_opsys_report_job(
    spark: SparkSession, database: str, table: str, output_path: str, mode: str = "append"
) -> DataFrame | None:
    """Operating-system report job; returns the report written, or None on empty input."""
    products = read_raw_products(spark, database, table)
    return _write_unless_empty(RP.opsys_report(products), output_path, mode, f"{database}.{table}")


def run_both_reports(
    spark: SparkSession, database: str, table: str, brand_path: str, opsys_path: str,
    as_of: dt.date | str | None = None, mode: str = "append",
) -> tuple[DataFrame | None, DataFrame | None]:
    """Both reports from one scan: the few product columns are parsed once and kept on the executors meanwhile."""
    products = read_raw_products(spark, database, table).persist(StorageLevel.DISK_ONLY)
    try:
        what = f"{database}.{table}"
        return (_write_unless_empty(RP.brand_report(products, as_of), brand_path, mode, what),
                _write_unless_empty(RP.opsys_report(products), opsys_path, mode, what))
    finally:
        products.unpersist()


def _or_empty(spark: SparkSession, df: DataFrame | None, schema: str) -> DataFrame:
    return df if df is not None else spark.createDataFrame([], schema)


# ---------------------------------------------------------------- queries over a tables folder


def brand_price_report(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Brand report over the landed lines, written to a fresh folder and returned."""
    register_landed_lines(spark, tables_dir)
    out = S.work_dir(spark, "brand_report")
    return _or_empty(spark, run_brand_report_job(spark, C.DEFAULT_DATABASE, C.RAW_TABLE, out, as_of), BRAND_REPORT_SCHEMA)


def opsys_price_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Operating-system report over the landed lines, written to a fresh folder and returned."""
    register_landed_lines(spark, tables_dir)
    out = S.work_dir(spark, "opsys_report")
    return _or_empty(spark, run_opsys_report_job(spark, C.DEFAULT_DATABASE, C.RAW_TABLE, out), OPSYS_REPORT_SCHEMA)


def daily_brand_report(spark: SparkSession, tables_dir: str, day: str = "2024-03-01",
                       as_of: dt.date | str | None = None) -> DataFrame:
    """Brand report over one processing date; only that partition is read."""
    register_landed_lines(spark, tables_dir)
    out = S.work_dir(spark, "daily_brand_report")
    report = run_brand_report_job(spark, C.DEFAULT_DATABASE, C.RAW_TABLE, out, as_of, day=day)
    return _or_empty(spark, report, BRAND_REPORT_SCHEMA)


def brand_report_append_rerun(spark: SparkSession, tables_dir: str, as_of_1: str = "2024-05-01",
                              as_of_2: str = "2024-05-02", mode: str = "append") -> DataFrame:
    """Run the brand report twice into one folder and read back the accumulated history."""
    register_landed_lines(spark, tables_dir)
    out = S.work_dir(spark, "brand_history")
    run_brand_report_job(spark, C.DEFAULT_DATABASE, C.RAW_TABLE, out, as_of_1, mode=mode)
    run_brand_report_job(spark, C.DEFAULT_DATABASE, C.RAW_TABLE, out, as_of_2, mode=mode)
    return spark.read.schema(BRAND_REPORT_SCHEMA).parquet(out)


def opsys_report_append_rerun(spark: SparkSession, tables_dir: str, mode: str = "append") -> DataFrame:
    """Run the operating-system report twice into one folder and read it back."""
    register_landed_lines(spark, tables_dir)
    out = S.work_dir(spark, "opsys_history")
    run_opsys_report_job(spark, C.DEFAULT_DATABASE, C.RAW_TABLE, out, mode=mode)
    run_opsys_report_job(spark, C.DEFAULT_DATABASE, C.RAW_TABLE, out, mode=mode)
    return spark.read.schema(OPSYS_REPORT_SCHEMA).parquet(out)


def register_report_tables(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Run both reports into two folders, register them, and list their catalog columns."""
    register_landed_lines(spark, tables_dir)
    brand_path, opsys_path = S.work_dir(spark, "laptops_by_brand"), S.work_dir(spark, "laptops_by_opsys")
    run_both_reports(spark, C.DEFAULT_DATABASE, C.RAW_TABLE, brand_path, opsys_path, as_of)
    names = C.register_result_tables(spark, C.DEFAULT_DATABASE, {C.BRAND_TABLE: brand_path, C.OPSYS_TABLE: opsys_path})
    return C.table_columns(spark, names)


# An example of the SQL an analyst runs once both reports are cataloged: each
# brand's report row next to the number of raw lines it came from.
ADHOC_EXAMPLE_SQL = """
SELECT b.Company, b.total_modelos, b.precio_promedio, b.precio_mas_alto, r.raw_lines
FROM laptops_db.laptops_by_brand AS b
LEFT JOIN (
  SELECT try_variant_get(try_parse_json(line), '$.Company', 'string') AS Company, count(*) AS raw_lines
  FROM laptops_db.laptops_json GROUP BY 1
) AS r ON b.Company <=> r.Company
"""


def adhoc_sql_over_catalog(spark: SparkSession, tables_dir: str, sql: str = ADHOC_EXAMPLE_SQL) -> DataFrame:
    """Catalog the raw table and both reports, then run an analyst's SQL over them."""
    register_report_tables(spark, tables_dir)
    return C.sql_over_catalog(spark, sql)


def brand_report_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.brand_report_by_date(landed_products(spark, tables_dir, keep=["processing_date"]))


def opsys_report_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.opsys_report_by_date(landed_products(spark, tables_dir, keep=["processing_date"]))


def brand_opsys_price_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.brand_opsys_price_stats(landed_products(spark, tables_dir))


def brand_rank_within_opsys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.brand_rank_within_opsys(landed_products(spark, tables_dir))


def brands_above_overall_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.brands_above_overall_average(landed_products(spark, tables_dir))


def top_brands_by_avg_price(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return RP.top_brands_by_avg_price(landed_products(spark, tables_dir), k)


def resolve_price_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per record: its line's key, the id and the resolved price."""
    return landed_products(spark, tables_dir, keep=["file_key", "line_no"]).select(
        "file_key", "line_no", "laptop_ID", "Price_euros"
    )


def product_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product, the periods in which its landed price stayed the same."""
    S.configure(spark)
    recs = R.parse_records(T.landed_lines(spark, tables_dir)).withColumn("stamp", J.text_field("rec", "processed_at"))
    return price_history(R.with_product_fields(recs, keep=["stamp"]), parse_instant(F.col("stamp")))


def price_outliers(products: DataFrame, threshold: float) -> DataFrame:
    """``products (Company, Price_euros, ...)`` priced more than ``threshold`` median absolute deviations from their brand's median.

    Adds ``median_price``, ``mad`` and ``deviations``, the distance in such deviations.
    Where at least half of a brand's prices are equal, ``mad`` is 0: every other price
    is listed, with null deviations.  Records without a finite price are left out.
    """
    priced = products.where(F.abs("Price_euros") < float("inf"))

    def with_median(rows: DataFrame, value: str, name: str) -> DataFrame:
        medians = exact_medians(rows, "Company", value).select(F.col("Company").alias("brand"), F.col("median").alias(name))
        return rows.join(medians, F.col("Company").eqNullSafe(F.col("brand"))).drop("brand")

    rows = with_median(priced, "Price_euros", "median_price").withColumn("distance", F.abs(F.col("Price_euros") - F.col("median_price")))
    far = with_median(rows, "distance", "mad").where(F.col("distance") > threshold * F.col("mad"))
    return far.withColumn("deviations", F.try_divide("distance", "mad")).drop("distance")


def price_outliers_by_brand(spark: SparkSession, tables_dir: str, threshold: float = 5.0) -> DataFrame:
    """Landed records whose price lies far from their brand's median, likely mis-keyed."""
    path = S.work_dir(spark, "priced")
    columns = ["file_key", "line_no", "laptop_ID", "Company", "Price_euros"]
    landed_products(spark, tables_dir, keep=["file_key", "line_no"]).select(columns).write.parquet(path)  # parsed once
    return price_outliers(spark.read.parquet(path), threshold).select(*columns, "median_price", "mad", "deviations")


def approx_distinct_ids_per_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.approx_distinct_ids(landed_products(spark, tables_dir), "Company")


def approx_distinct_products_per_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.approx_distinct_ids(landed_products(spark, tables_dir, keep=["processing_date"]), "processing_date")


def approx_price_percentiles_by_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.approx_price_percentiles(landed_products(spark, tables_dir), "Company", {"p50": 0.5, "p90": 0.9, "p99": 0.99})


def approx_price_percentiles_by_opsys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.approx_price_percentiles(landed_products(spark, tables_dir), "OpSys", {"p25": 0.25, "p50": 0.5, "p75": 0.75})


def approx_top_brands(spark: SparkSession, tables_dir: str, min_share: float = 0.05) -> DataFrame:
    return A.heavy_hitters(landed_products(spark, tables_dir), "Company", min_share)


def daily_price_change_by_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-over-day change of each brand's mean price over the landed records."""
    return RP.daily_price_change_by_brand(landed_products(spark, tables_dir, keep=["processing_date"]))


def latest_record_per_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current version of every product id among the landed records."""
    from prodflow.functions import json_record as J
    from prodflow.operators.audits import parse_instant

    S.configure(spark)
    records = R.parse_records(T.landed_lines(spark, tables_dir))
    return R.latest_versions(records, parse_instant(J.text_field("rec", "processed_at")))


def brand_report_deduplicated(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """The brand report with every product id counted once, at its latest landed
    version (see ``latest_record_per_product``); records without an id are left out,
    as they cannot be told apart from their copies."""
    latest = latest_record_per_product(spark, tables_dir).withColumn("has_id", F.lit(True))
    return RP.brand_report(latest, as_of)
