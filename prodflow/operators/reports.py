"""Grouped price reports over product rows.

Input rows carry ``Company``, ``OpSys``, ``has_id`` (the record holds a non-null
``laptop_ID``) and a resolved ``Price_euros`` (see ``operators.records``).

All reports are one hash aggregation: Spark computes partial aggregates before
the shuffle, so a brand holding a large share of the records adds one partial
row per input partition, not its records, to the exchange.  The sorted reports
then range-sort one row per group.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Output names of the brand report, in order.
BRAND_REPORT_COLUMNS = ["Company", "total_modelos", "precio_promedio", "precio_mas_alto", "fecha_analisis"]
# Output names of the operating-system report, in order.
OPSYS_REPORT_COLUMNS = ["OpSys", "cantidad_dispositivos", "coste_promedio", "coste_minimo", "coste_maximo"]


def id_count(has_id: str = "has_id") -> Column:
    """Count of records holding an id of any type (not distinct ids)."""
    return F.count(F.when(F.col(has_id), F.lit(1)))


def grouped_stats(
    df: DataFrame,
    keys: list[str],
    value_col: str = "Price_euros",
    stats: dict[str, str] | None = None,
    has_id: str = "has_id",
) -> DataFrame:
    """Group by ``keys`` and compute the named statistics.

    ``stats`` maps a statistic to its output name.  Statistics: ``records`` (rows),
    ``ids`` (rows with an id), ``avg``, ``min``, ``max`` (of non-null values) and
    ``prices`` (non-null values).
    """
    stats = stats or {"ids": "total_ids", "avg": "avg_price", "min": "min_price", "max": "max_price"}
    value = F.col(value_col)
    makers = {
        "records": lambda: F.count(F.lit(1)),
        "ids": lambda: id_count(has_id),
        "avg": lambda: F.avg(value),
        "min": lambda: F.min(value),
        "max": lambda: F.max(value),
        "prices": lambda: F.count(value),
        "sum": lambda: F.sum(value),
    }
    return df.groupBy(*keys).agg(*[makers[s]().alias(name) for s, name in stats.items()])


def run_date(as_of: dt.date | str | None = None) -> Column:
    """The report date: ``as_of`` when given, else today's UTC date on the driver."""
    if as_of is None:
        as_of = dt.datetime.now(dt.timezone.utc).date()
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return F.lit(as_of)


def with_run_date(df: DataFrame, name: str = "fecha_analisis", as_of: dt.date | str | None = None) -> DataFrame:
    return df.withColumn(name, run_date(as_of))


def order_by_measure(df: DataFrame, measure: str, tiebreak: str) -> DataFrame:
    """Highest measure first, nulls last; ties by the key ascending, null key last."""
    return df.orderBy(F.col(measure).desc_nulls_last(), F.col(tiebreak).asc_nulls_last())


def brand_report(products: DataFrame, as_of: dt.date | str | None = None, ordered: bool = True) -> DataFrame:
    """Per exact Company text: id count, mean and highest price, and the run date."""
    stats = grouped_stats(
        products, ["Company"],
        stats={"ids": "total_modelos", "avg": "precio_promedio", "max": "precio_mas_alto"},
    )
    report = with_run_date(stats, "fecha_analisis", as_of).select(*BRAND_REPORT_COLUMNS)
    return order_by_measure(report, "precio_promedio", "Company") if ordered else report


def opsys_report(products: DataFrame, ordered: bool = True) -> DataFrame:
    """Per exact OpSys text: id count and mean, lowest and highest price."""
    report = grouped_stats(
        products, ["OpSys"],
        stats={"ids": "cantidad_dispositivos", "avg": "coste_promedio", "min": "coste_minimo", "max": "coste_maximo"},
    ).select(*OPSYS_REPORT_COLUMNS)
    return order_by_measure(report, "coste_promedio", "OpSys") if ordered else report


def brand_report_by_date(products: DataFrame, date_col: str = "processing_date") -> DataFrame:
    """The brand report's measures for every (date, Company) at once."""
    return grouped_stats(
        products, [date_col, "Company"],
        stats={"ids": "total_modelos", "avg": "precio_promedio", "max": "precio_mas_alto"},
    )


def opsys_report_by_date(products: DataFrame, date_col: str = "processing_date") -> DataFrame:
    """The operating-system report's measures for every (date, OpSys) at once."""
    return grouped_stats(
        products, [date_col, "OpSys"],
        stats={"ids": "cantidad_dispositivos", "avg": "coste_promedio", "min": "coste_minimo", "max": "coste_maximo"},
    )


def brand_opsys_price_stats(products: DataFrame) -> DataFrame:
    """Record count, id count and price statistics per (Company, OpSys) pair."""
    return grouped_stats(
        products, ["Company", "OpSys"],
        stats={"records": "records", "ids": "total_ids", "avg": "avg_price", "min": "min_price", "max": "max_price"},
    )


def brand_rank_within_opsys(products: DataFrame) -> DataFrame:
    """Rank brands by mean price inside each operating system (ties share a rank).

    The window runs over one row per (OpSys, Company) pair, partitioned by OpSys.
    """
    pairs = grouped_stats(
        products.where(F.col("Company").isNotNull() & F.col("OpSys").isNotNull()),
        ["OpSys", "Company"], stats={"avg": "avg_price"},
    ).where(F.col("avg_price").isNotNull())
    by_opsys = Window.partitionBy("OpSys")
    return pairs.select(
        "OpSys", "Company", "avg_price",
        F.rank().over(by_opsys.orderBy(F.col("avg_price").desc())).cast("int").alias("rank"),
        F.count(F.lit(1)).over(by_opsys).cast("int").alias("brands"),
    )


def brands_above_overall_average(products: DataFrame) -> DataFrame:
    """Brands whose mean price is above the mean over all records.

    The overall mean is derived from the per-brand sums and counts, so the input
    is aggregated once; the scalar reuses the same shuffle.
    """
    per_brand = grouped_stats(products, ["Company"], stats={"sum": "s", "prices": "n"})
    overall = per_brand.select((F.sum("s") / F.sum("n")).alias("overall_avg")).scalar()
    return (
        per_brand.where(F.col("n") > 0)
        .select("Company", (F.col("s") / F.col("n")).alias("precio_promedio"), overall.alias("overall_avg"))
        .where(F.col("precio_promedio") > F.col("overall_avg"))
        .select("Company", "precio_promedio", "overall_avg",
                (F.col("precio_promedio") - F.col("overall_avg")).alias("difference"))
    )


def top_brands_by_avg_price(products: DataFrame, k: int = 10) -> DataFrame:
    """The k brands with the highest mean price, ranked 1..k without gaps.

    Spark runs ``orderBy().limit(k)`` as a per-partition top-k followed by a
    merge of k rows per partition, so only the winners reach the final task.
    """
    report = brand_report(products, ordered=False).where(F.col("precio_promedio").isNotNull())
    order = [F.col("precio_promedio").desc(), F.col("Company").asc_nulls_last()]
    top = report.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "Company", "precio_promedio", "total_modelos",
    )


def daily_price_change_by_brand(products: DataFrame, date_col: str = "processing_date") -> DataFrame:
    """Per brand and date with prices: the mean price and its change against the
    brand's previous date with prices.

    The window runs over the per-(brand, date) aggregate, so a brand's window
    partition holds one row per date, however many records the brand has.
    """
    daily = grouped_stats(products, [date_col, "Company"], stats={"avg": "precio_promedio", "prices": "prices"})
    daily = daily.where(F.col("prices") > 0)
    by_brand = Window.partitionBy("Company").orderBy(date_col)
    return daily.select(
        date_col, "Company", "precio_promedio", "prices",
        F.lag(date_col).over(by_brand).alias("previous_date"),
        (F.col("precio_promedio") - F.lag("precio_promedio").over(by_brand)).alias("change"),
    )
