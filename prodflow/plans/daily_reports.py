"""Both price reports after each day's landing, over everything landed so far.

A run reads the lines of its own date and keeps that date's share: counts, sums and
extremes for each brand and operating system.  Reports merge the shares of all dates
up to their own, so old lines are never read again.  Dates that wait for their run
are caught up together: one scan reads each of them once.

``<root>/shares`` holds the shares and ``<root>/history`` the reports of every run, both
by ``run_date``.  Running a date again replaces its share and its report, and the later
reports, which the share is part of.  An interrupted run is run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prodflow import session as S
from prodflow.operators import records as R
from prodflow.operators import reports as RP
from prodflow.sinks.files import sink_parquet_snappy
from prodflow.sources import tables as T

SHARES = ("Company STRING, OpSys STRING, records BIGINT, products BIGINT, price_sum DOUBLE, prices BIGINT, "
          "min_price DOUBLE, max_price DOUBLE, run_date STRING")
HISTORY = "report STRING, group_name STRING, products BIGINT, avg_price DOUBLE, min_price DOUBLE, max_price DOUBLE, run_date STRING"


def shares_of(lines: DataFrame) -> DataFrame:
    """What each date's lines add to the reports: one row for each pair of brand and operating system."""
    products = R.products_from_lines(lines, keep=["processing_date"]).withColumnRenamed("processing_date", "run_date")
    return RP.grouped_stats(products, ["run_date", "Company", "OpSys"], stats={
        "records": "records", "ids": "products", "sum": "price_sum", "prices": "prices", "min": "min_price", "max": "max_price"})


def reports_of(shares: DataFrame, runs: list[str]) -> DataFrame:
    """Both reports as of each of ``runs``: ``report`` is "brand" or "opsys".

    The window holds one row per date of a group.  A group's figures stand until the
    next date on which it has records, so they are repeated for the runs in between.
    """
    groups = F.array(F.struct(F.lit("brand").alias("report"), F.col("Company").alias("group_name")),
                     F.struct(F.lit("opsys").alias("report"), F.col("OpSys").alias("group_name")))
    daily = shares.select("*", F.inline(groups)).groupBy("report", "group_name", "run_date").agg(
        *[F.sum(c).alias(c) for c in ("products", "price_sum", "prices")], F.min("min_price").alias("min_price"), F.max("max_price").alias("max_price"))
    by_date = Window.partitionBy("report", "group_name").orderBy("run_date")
    so_far = by_date.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    following = F.lead("run_date").over(by_date)
    merged = daily.select(
        "report", "group_name", F.sum("products").over(so_far).alias("products"),
        F.try_divide(F.sum("price_sum").over(so_far), F.sum("prices").over(so_far)).alias("avg_price"),
        F.min("min_price").over(so_far).alias("min_price"), F.max("max_price").over(so_far).alias("max_price"),
        F.col("run_date").alias("since"), following.alias("until"))
    stands = lambda run: (run >= F.col("since")) & (F.col("until").isNull() | (run < F.col("until")))
    dates = F.array(*[F.lit(run) for run in runs]).cast("array<string>")
    return merged.select("*", F.explode(F.filter(dates, stands)).alias("run_date")).drop("since", "until")


def run_daily_reports(lines: DataFrame, days: list[str], root: str) -> None:
    """Report on everything landed up to each of ``days``, reading only the lines of these ``processing_date``s.

    A date without records has no report.
    """
    spark = S.configure(lines.sparkSession)
    # A row without records stands for each date, so that a date that lost its records is replaced, too.
    marks = spark.createDataFrame([(day, 0) for day in days], "run_date STRING, records BIGINT")
    found = shares_of(lines.where(F.col("processing_date").isin(days))).unionByName(marks, allowMissingColumns=True)
    found.repartition("run_date").write.mode("overwrite").partitionBy("run_date").parquet(f"{root}/shares")

    shares = spark.read.schema(SHARES).parquet(f"{root}/shares").where("records > 0")
    later = shares.where(F.col("run_date") >= min(days, default="")).select("run_date").distinct()
    reports = reports_of(shares, sorted(r["run_date"] for r in later.collect()))  # one row for each date
    reports = reports.unionByName(marks.select("run_date"), allowMissingColumns=True)
    sink_parquet_snappy(reports.repartition("run_date"), f"{root}/history", mode="overwrite", partition_cols=["run_date"])


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """The reports of all runs."""
    history = spark.read.schema(HISTORY).parquet(f"{root}/history").where("report IS NOT NULL")
    return history.select("run_date", *[c for c in history.columns if c != "run_date"])


def daily_report_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catch up the daily reports of every landed date; returns the reports of all runs."""
    root, lines = S.work_dir(spark, "daily_reports"), T.landed_lines(spark, tables_dir)
    days = [r["processing_date"] for r in lines.select("processing_date").distinct().collect()]
    run_daily_reports(lines, days, root)
    return read_history(spark, root)
