"""Sketch-based summaries that stay cheap over the whole raw table.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles use
Spark's Greenwald-Khanna summaries (``percentile_approx``); both merge partial
sketches per partition, so memory per group is fixed however many records a
group holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch (about 1%).
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10000


def approx_distinct_ids(products: DataFrame, key: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per key: exact record count and the estimated number of distinct ids."""
    return products.groupBy(key).agg(
        F.count(F.lit(1)).alias("records"),
        F.approx_count_distinct("laptop_ID", rsd).alias("distinct_ids"),
    )


def approx_price_percentiles(
    products: DataFrame, key: str, quantiles: dict[str, float], accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Per key: the count of resolved prices and approximate price quantiles.

    Each returned value is one of the group's prices whose rank is within
    ``n / accuracy`` of the exact rank; groups without prices give nulls.
    """
    names = list(quantiles)
    probs = F.array(*[F.lit(quantiles[n]) for n in names])
    grouped = products.groupBy(key).agg(
        F.count("Price_euros").alias("prices"),
        F.percentile_approx("Price_euros", probs, accuracy).alias("q"),
    )
    return grouped.select(key, "prices", *[F.col("q")[i].alias(n) for i, n in enumerate(names)])


def heavy_hitters(products: DataFrame, key: str, min_share: float = 0.05) -> DataFrame:
    """Keys holding at least ``min_share`` of all rows, with their counts and shares.

    Counts come from one partial-then-final aggregation, whose shuffle carries one
    row per distinct key and input partition; the total is a scalar over the
    same aggregate, which Spark reuses rather than rescanning.
    """
    counts = products.groupBy(key).agg(F.count(F.lit(1)).alias("est_records"))
    total = counts.select(F.sum("est_records")).scalar()
    return (
        counts.select(key, "est_records", (F.col("est_records") / total).alias("share"))
        .where(F.col("share") >= F.lit(min_share))
    )
