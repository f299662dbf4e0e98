"""Turn JSON text rows into product records with typed fields.

``parse_records`` keeps only rows whose text is exactly one JSON object and adds
the parsed object as a VARIANT column ``rec``.  ``with_product_fields`` reads the
four fields the reports use.  Both are narrow transformations: no shuffle, and
Spark prunes the fields a query does not select.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prodflow.functions import json_record as J

REC = "rec"


def with_json_value(df: DataFrame, text_col: str, out_col: str, objects_only: bool = False) -> DataFrame:
    """Add ``out_col``: the text parsed as exactly one JSON value (or object), else null.

    The text is parsed once, in its own projection; the checks that follow read
    the parsed column, so Spark does not repeat the parse for each use.
    """
    text = F.col(text_col)
    staged = df.withColumn("_seal", F.xxhash64(text)).withColumn(
        "_wrapped", F.try_parse_json(J.sealed_text(text, F.col("_seal")))
    )
    value = J.unsealed_value(F.col("_wrapped"), F.col("_seal"))
    if objects_only:
        value = F.when(J.looks_like_object(text), value)
    return staged.withColumn(out_col, value).drop("_seal", "_wrapped")


def parse_records(df: DataFrame, text_col: str = "line", rec_col: str = REC) -> DataFrame:
    """Rows whose text is one JSON object, with the object in ``rec_col``.

    Rows are dropped by exploding a zero-or-one element array rather than by a
    filter, so the optimizer cannot push the test below the parse and run the
    parse twice.
    """
    parsed = with_json_value(df, text_col, "_rec", objects_only=True)
    return parsed.select(
        *[c for c in df.columns if c != rec_col], F.explode(F.array_compact(F.array("_rec"))).alias(rec_col)
    )


_FIELD_KEYS = {"Company": "_v_company", "OpSys": "_v_opsys", "laptop_ID": "_v_id", "Price_euros": "_v_price"}


def product_columns(rec: Column | str = REC) -> list[Column]:
    """Company, OpSys, laptop_ID, has_id and resolved Price_euros of a record."""
    return [
        J.text_field(rec, "Company").alias("Company"),
        J.text_field(rec, "OpSys").alias("OpSys"),
        J.id_field(rec, "laptop_ID").alias("laptop_ID"),
        J.has_value(rec, "laptop_ID").alias("has_id"),
        J.price_field(rec, "Price_euros").alias("Price_euros"),
    ]


def with_product_fields(df: DataFrame, rec: str = REC, keep: list[str] | None = None) -> DataFrame:
    """Project the product fields, keeping the listed columns of ``df`` in front.

    The four values are looked up in the record once, their types computed
    once, then typed, in three projections; Spark prunes the fields a query
    does not use.
    """
    keep = [F.col(c) for c in (keep or [])]
    values = df.select(*keep, *[J.field(rec, k).alias(v) for k, v in _FIELD_KEYS.items()])
    typed = values.select(
        "*", *[J.value_type(F.col(v)).alias(f"{v}_t") for v in _FIELD_KEYS.values()]
    )

    def v(name: str) -> Column:
        return F.col(name)

    def t(name: str) -> Column:
        return F.col(f"{name}_t")

    return typed.select(
        *keep,
        J.text_value(v("_v_company"), t("_v_company")).alias("Company"),
        J.text_value(v("_v_opsys"), t("_v_opsys")).alias("OpSys"),
        J.id_value(v("_v_id"), t("_v_id")).alias("laptop_ID"),
        (v("_v_id").isNotNull() & (t("_v_id") != "VOID")).alias("has_id"),
        J.price_value(v("_v_price"), t("_v_price")).alias("Price_euros"),
    )


def products_from_lines(df: DataFrame, text_col: str = "line", keep: list[str] | None = None) -> DataFrame:
    """Parse text rows and return one typed product row per JSON object."""
    return with_product_fields(parse_records(df, text_col), keep=keep)


def latest_versions(records: DataFrame, stamp: Column) -> DataFrame:
    """The most recent landed version of each product id, with its version count.

    Versions are ordered by ``stamp``, then by processing date, file and line, so
    the choice is deterministic.  It is an aggregation (``max_by``), combined per
    partition before the shuffle, so an id landed many times costs one partial
    row per input partition rather than one task holding all its copies.
    """
    typed = with_product_fields(records.withColumn("_stamp", stamp),
                                keep=["file_key", "line_no", "processing_date", "_stamp"])
    order = F.struct(F.coalesce("_stamp", F.lit("0001-01-01").cast("timestamp")), "processing_date", "file_key", "line_no")
    latest = typed.where(F.col("laptop_ID").isNotNull()).groupBy("laptop_ID").agg(
        F.max_by(F.struct("Company", "OpSys", "Price_euros", "_stamp", "processing_date"), order).alias("v"),
        F.count(F.lit(1)).alias("versions"),
    )
    return latest.select(
        "laptop_ID", "v.Company", "v.OpSys", "v.Price_euros",
        F.col("v._stamp").alias("processed_at"), "v.processing_date", "versions",
    )
