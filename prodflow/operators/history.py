"""Periods in which a product's price stayed the same."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _runs(rows: DataFrame, group: list[str]) -> DataFrame:
    """Merges ``rows (*group, valid_from, Price_euros, sightings)`` that follow each other in a group with an equal price."""
    order = Window.partitionBy(*group).orderBy("valid_from")
    changed = F.lag("Price_euros").over(order).isNull() | (F.lag("Price_euros").over(order) != F.col("Price_euros"))
    numbered = rows.withColumn("_changed", changed.cast("bigint")).withColumn("_run", F.sum("_changed").over(order))
    return numbered.groupBy(*group, "_run").agg(
        F.min("valid_from").alias("valid_from"), F.first("Price_euros").alias("Price_euros"), F.sum("sightings").alias("sightings")).drop("_run")


def price_history(records: DataFrame, instant: Column) -> DataFrame:
    """One row per period of ``records (laptop_ID, Price_euros, ...)`` in which a product kept its price.

    Records are ordered by ``instant``; of several at one instant the highest price
    counts.  Rows with a null id, price or instant are left out.  Runs are formed
    within days first, so that the records of a product with very many are spread over
    tasks and only runs are brought together.
    """
    seen = records.select("laptop_ID", instant.alias("valid_from"), "Price_euros").where(
        "laptop_ID is not null and valid_from is not null and Price_euros is not null")
    seen = seen.groupBy("laptop_ID", "valid_from").agg(F.max("Price_euros").alias("Price_euros")).withColumn("sightings", F.lit(1).cast("bigint"))
    daily = _runs(seen.withColumn("day", F.floor(F.unix_micros("valid_from") / 86_400_000_000)), ["laptop_ID", "day"])
    periods = _runs(daily.drop("day"), ["laptop_ID"])
    until = F.lead("valid_from").over(Window.partitionBy("laptop_ID").orderBy("valid_from"))
    return periods.select("laptop_ID", "valid_from", until.alias("valid_to"), "Price_euros", "sightings")
