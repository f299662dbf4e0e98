"""Exact medians per group, also for groups that no single task could sort."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prodflow.session import work_dir

SORTED_VALUES = 100_000  # different values of a group that one task may sort
CUTS = 64


def exact_medians(rows: DataFrame, group: str, value: str, most_sorted: int = SORTED_VALUES) -> DataFrame:
    """``(group, median)`` of ``rows``; of an even number of values, the mean of the middle two.

    Null groups form one group, null values are left out and NaN is not allowed.
    Equal values are counted before anything is shuffled.  While a group has more than
    ``most_sorted`` different values, the range that holds its middle is cut at
    quantiles of these values and narrowed to the one part that holds it, so each round
    leaves about a ``CUTS``-th of them, however the values are spread.
    """
    spark, folder = rows.sparkSession, work_dir(rows.sparkSession, "medians")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    values = rows.select(F.col(group).alias("g"), F.col(value).cast("double").alias("v")).where("v is not null")
    values = stored(values.groupBy("g", "v").agg(F.count(F.lit(1)).alias("n")), "values")

    # One row for each middle value: its rank among the values from ``low`` to ``high``.
    middles = values.groupBy("g").agg(F.sum("n").alias("n"), F.min("v").alias("low"), F.max("v").alias("high"), F.count(F.lit(1)).alias("different"))
    ranks = F.explode(F.array_distinct(F.array(F.expr("(n - 1) div 2"), F.expr("n div 2"))))
    middles = stored(middles.select("g", ranks.alias("middle"), "low", "high", "different").withColumn("rank", F.col("middle")), "middles0")

    def within(middles: DataFrame) -> DataFrame:
        own = middles.withColumnRenamed("g", "own")
        return values.join(own, F.col("g").eqNullSafe(F.col("own")) & F.col("v").between(F.col("low"), F.col("high"))).drop("own")

    ahead = F.coalesce(F.sum("n").over(Window.partitionBy("g", "middle").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    holds = "ahead <= rank and rank < ahead + n"
    number = 0
    while not middles.where(F.col("different") > most_sorted).isEmpty():
        large = within(middles.where(F.col("different") > most_sorted))
        cuts = large.groupBy(F.col("g").alias("own"), F.col("middle").alias("own_middle")).agg(
            F.percentile_approx("v", [k / CUTS for k in range(1, CUTS)], 100 * CUTS).alias("cuts"))
        parts = large.join(cuts, F.col("g").eqNullSafe(F.col("own")) & (F.col("middle") == F.col("own_middle")))
        parts = parts.withColumn("at", F.size(F.filter("cuts", lambda cut: cut < F.col("v"))))
        parts = parts.groupBy("g", "middle", "rank", "at").agg(F.sum("n").alias("n"), F.min("v").alias("low"), F.max("v").alias("high"), F.count(F.lit(1)).alias("different"))
        parts = parts.withColumn("ahead", ahead).where(holds).select("g", "middle", "low", "high", "different", (F.col("rank") - F.col("ahead")).alias("rank"))
        number += 1
        middles = stored(middles.where(F.col("different") <= most_sorted).unionByName(parts), f"middles{number}")
    found = within(middles).withColumn("at", F.col("v")).withColumn("ahead", ahead).where(holds)
    return found.groupBy(F.col("g").alias(group)).agg(F.avg("v").alias("median"))
