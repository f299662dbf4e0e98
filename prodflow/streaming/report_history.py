"""The live brand report as of any past hour.

The stream keeps one group per brand and hour of arrival in its state: counts, a sum
and a maximum, which merge whatever the order of arrival.  Readers take the groups from
the state itself, so a read costs as much as there are groups, however many micro-batches
made them, and a replayed micro-batch counts once.  A late message changes its own hour
and shows in the report of every later one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from prodflow import session as S
from prodflow.operators import records as R
from prodflow.operators import reports as RP
from prodflow.streaming.reports import keep_in_state

HOURS_KEY = "Company STRING, hour TIMESTAMP"
# What the state holds for each group, in the order of the aggregates below.
HOURS_VALUE = "messages BIGINT, ids BIGINT, price_sum DOUBLE, prices BIGINT, max_price DOUBLE"


def brand_hours(messages: DataFrame) -> DataFrame:
    """What the messages of each UTC hour add to each brand's figures.

    Messages that are no JSON object, or have no arrival time, count nowhere.
    """
    S.configure(messages.sparkSession)
    products = R.products_from_lines(messages, "payload", keep=["arrived_at"])
    hours = products.withColumn("hour", F.window("arrived_at", "1 hour")["start"])
    return RP.grouped_stats(hours, ["Company", "hour"], stats={
        "records": "messages", "ids": "ids", "sum": "price_sum", "prices": "prices", "max": "max_price"})


def run_brand_hours(messages: DataFrame, checkpoint: str, **trigger) -> StreamingQuery:
    """Keep the brand hours up to date in the checkpoint's state; ``trigger`` as in ``keep_in_state``."""
    return keep_in_state(brand_hours(messages), checkpoint, **trigger)


def brand_report_as_of(hours: DataFrame, before: str | None = None) -> DataFrame:
    """The brand report over all messages that arrived before an instant, or over all: one merge of brand hours."""
    hours = hours.where(F.col("hour") < F.lit(before).cast("timestamp")) if before else hours
    return hours.groupBy("Company").agg(
        F.sum("ids").alias("total_modelos"), F.try_divide(F.sum("price_sum"), F.sum("prices")).alias("precio_promedio"),
        F.max("max_price").alias("precio_mas_alto"))


def brand_report_history(hours: DataFrame) -> DataFrame:
    """One row for each brand and hour with messages: the brand's figures at the end of that hour.

    The window holds one row per hour of a brand, not its messages.
    """
    so_far = Window.partitionBy("Company").orderBy("hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return hours.select(
        "Company", "hour", "messages", F.sum("ids").over(so_far).alias("total_modelos"),
        F.try_divide(F.sum("price_sum").over(so_far), F.sum("prices").over(so_far)).alias("precio_promedio"),
        F.max("max_price").over(so_far).alias("precio_mas_alto"))
