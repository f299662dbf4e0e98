"""The next row of a table in the order of an id, without sorting the table in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_SLICES = 1 << 16  # also the most rows of the broadcast table


def with_next_text(docs: DataFrame, rows_per_slice: int = 64) -> DataFrame:
    """Adds ``next_text`` to ``docs (doc_id, text)``: the text of the next row by descending id; after the last, the first.

    Equal ids follow each other by text; rows without an id come last.  Ids are cut
    into slices of equal width, each of which is sorted alone; the first row of
    every slice is also given to the slice before it.
    """
    low, high, count = docs.agg(F.min("doc_id"), F.max("doc_id"), F.count("*")).first()
    slices = min(MAX_SLICES, count // rows_per_slice + 1)
    width = ((high - low) // slices + 1) if low is not None else 1
    number = _slice(low or 0, width)
    heads = docs.groupBy(number.alias("slice")).agg(F.max("doc_id").alias("head"))
    order = Window.partitionBy().orderBy(F.desc("slice"))  # one row per slice
    before = F.coalesce(F.lag("slice").over(order), F.min("slice").over(Window.partitionBy()))
    heads = heads.select(F.col("head"), before.alias("slice"))
    rows = docs.select("doc_id", "text", number.alias("slice"), F.lit(False).alias("borrowed"))
    borrowed = docs.join(F.broadcast(heads), F.col("doc_id").eqNullSafe(F.col("head"))).select("doc_id", "text", "slice", F.lit(True))
    by_id = Window.partitionBy("slice").orderBy("borrowed", F.desc_nulls_last("doc_id"), "text")
    return rows.unionAll(borrowed).withColumn("next_text", F.lead("text").over(by_id)).where("not borrowed").select("doc_id", "text", "next_text")


def _slice(low: int, width: int) -> Column:
    return F.coalesce(F.floor((F.col("doc_id") - low) / width), F.lit(-1))
