"""Data-quality audits over landed lines and the records parsed from them.

Lines come as rows of ``file_key, line_no, processing_date, line``; records are
those rows whose line is one JSON object, with the object in ``rec``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from prodflow.functions import json_record as J
from prodflow.functions.pandas_steps import canonical_brand_texts


def price_type_audit(records: DataFrame, text_col: str = "line", key: str = "Price_euros") -> DataFrame:
    """How the price is written (missing, null, boolean, integer, float, numeric_text,
    other_text, other) and how many of each kind resolve to a number.

    Integer and float are told apart by the source token, which the variant form
    does not keep, so the line is also read as a map of raw tokens.
    """
    value = J.field("rec", key)
    raw = J.raw_token(F.col(text_col), key)
    kind = J.json_kind(value, raw)
    price = J.price_value(value)
    kind = (
        F.when(kind == "string", F.when(price.isNotNull(), F.lit("numeric_text")).otherwise(F.lit("other_text")))
        .when(kind.isin("object", "array"), F.lit("other"))
        .otherwise(kind)
    )
    return (
        records.select(kind.alias("kind"), price.alias("price"))
        .groupBy("kind")
        .agg(F.count(F.lit(1)).alias("records"), F.count("price").alias("resolved"))
    )


def missing_field_audit(products: DataFrame, date_col: str = "processing_date") -> DataFrame:
    """Per date: records, and records without an id, a brand, an OS or a usable price.

    Expects ``rec`` next to the product fields, since "missing" means a missing key
    or a JSON null, whatever the value's type.
    """
    def lacks(key: str):
        return F.count_if(~J.has_value("rec", key))

    return products.groupBy(date_col).agg(
        F.count(F.lit(1)).alias("records"),
        lacks("laptop_ID").alias("no_id"),
        lacks("Company").alias("no_company"),
        lacks("OpSys").alias("no_opsys"),
        F.count_if(F.col("Price_euros").isNull()).alias("no_price"),
    )


def record_fields(records: DataFrame, keep: list[str]) -> DataFrame:
    """One row per (record, top-level key) with the key and its variant value."""
    entries = F.explode(J.top_level_entries("rec"))
    return records.select(*keep, entries.alias("field", "value"))


def field_presence_by_date(records: DataFrame, date_col: str = "processing_date") -> DataFrame:
    """Per (date, top-level key): records holding the key and those holding JSON null."""
    return (
        record_fields(records, [date_col])
        .groupBy(date_col, "field")
        .agg(F.count(F.lit(1)).alias("records"), F.count_if(J.is_json_null(F.col("value"))).alias("null_values"))
    )


def new_fields_by_date(records: DataFrame, date_col: str = "processing_date") -> DataFrame:
    """Per top-level key: first date it appears, its count that day, and its total.

    Aggregates (key, date) first, so the second step sees one row per key and date.
    """
    per_day = record_fields(records, [date_col]).groupBy("field", date_col).agg(F.count(F.lit(1)).alias("n"))
    return per_day.groupBy("field").agg(
        F.min(date_col).alias("first_date"),
        F.min_by("n", F.col(date_col)).alias("records_on_first_date"),
        F.sum("n").alias("total_records"),
    )


# Spark type names a crawler would give each kind of JSON value.
_KIND_TYPE = {"integer": "bigint", "float": "double", "boolean": "boolean",
              "object": "struct", "array": "array", "string": "string"}


def field_kinds(records: DataFrame, text_col: str = "line", partition_col: str = "processing_date", by: list[str] | None = None) -> DataFrame:
    """``(*by, field, records, kinds)``: how many records hold each top-level key, and the kinds of values it has.

    The row with a null ``field`` counts the records themselves.  A key of the
    partition column's name is left out.
    """
    by = by or []
    # Keys are reduced to their kind before they become rows; one more entry counts the record itself.
    entries = F.transform(F.map_entries(J.top_level_entries("rec")), lambda e: F.struct(
        e["key"].alias("field"), J.json_kind(e["value"], F.col("raw")[e["key"]]).alias("kind")))
    record = F.array(F.struct(F.lit(None).cast("string").alias("field"), F.lit("string").alias("kind")))
    per_value = (records.select(*by, "rec", J.raw_scalar_texts(F.col(text_col)).alias("raw"))
                 .select(*by, F.inline(F.concat(record, entries))))
    return per_value.where(F.col("field").isNull() | (F.col("field") != partition_col)).groupBy(*by, "field").agg(
        F.count(F.lit(1)).alias("records"),
        F.collect_set(F.when(~F.col("kind").isin("null", "missing"), F.col("kind"))).alias("kinds"),
    )


def columns_of_kinds(kinds: DataFrame, partition_col: str = "processing_date") -> DataFrame:
    """One column type per top-level key, from ``field_kinds`` of any parts of the records."""
    none = kinds.sparkSession.range(1).select(F.lit(None).cast("string").alias("field"), F.lit(0).cast("bigint").alias("records"),
                                              F.array().cast("array<string>").alias("kinds"))
    merged = kinds.select("field", "records", "kinds").unionByName(none).groupBy("field").agg(
        F.sum("records").alias("records"), F.array_distinct(F.flatten(F.collect_set("kinds"))).alias("kinds"))
    k = F.col("kinds")

    def only(*names):
        return (F.size(k) > 0) & F.forall(k, lambda x: x.isin(*names))

    dtype = F.when(only("integer"), F.lit("bigint")).when(only("integer", "float"), F.lit("double"))
    for kind in ("boolean", "object", "array", "string"):
        dtype = dtype.when(only(kind), F.lit(_KIND_TYPE[kind]))
    return merged.select(
        F.coalesce("field", F.lit(partition_col)).alias("column_name"), dtype.otherwise(F.lit("string")).alias("data_type"),
        F.col("field").isNull().alias("is_partition"), "records",
    )


def infer_columns(records: DataFrame, text_col: str = "line", partition_col: str = "processing_date") -> DataFrame:
    """Infer one column type per top-level key across all records.

    All integers give bigint; integers and floats give double; one other kind
    gives its type; any other mix, or only nulls, gives string.  ``records`` counts
    records holding the key.  The partition column is listed as string.
    """
    return columns_of_kinds(field_kinds(records, text_col, partition_col), partition_col)


def stamp_date_mismatch(records: DataFrame) -> DataFrame:
    """Records whose processed_at stamp is missing, unparseable or on another date
    than the partition they sit in."""
    stamp_text = J.text_field("rec", "processed_at")
    stamp = parse_instant(stamp_text)
    stamp_date = F.date_format(F.to_utc_timestamp(stamp, F.current_timezone()), "yyyy-MM-dd")
    out = records.select(
        "file_key", "line_no", "processing_date", stamp_text.alias("processed_at"), stamp_date.alias("stamp_date")
    )
    return out.where(F.col("stamp_date").isNull() | (F.col("stamp_date") != F.col("processing_date")))


# ISO-8601 instant with an offset, with or without a fraction of a second.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"


def parse_instant(text):
    """ISO-8601 text with an offset (fraction optional) as a TIMESTAMP; null otherwise."""
    return F.when(text.rlike(ISO_INSTANT), text.try_cast("timestamp"))


def duplicate_landed_lines(lines: DataFrame) -> DataFrame:
    """Line texts landed more than once, with their first (file_key, line_no).

    Groups by a 256-bit digest of the text rather than the text, so the shuffle
    carries 32 bytes per line; texts are compared byte for byte via the digest.
    """
    first = F.min(F.struct("file_key", "line_no"))
    grouped = (
        lines.select(F.sha2(F.col("line"), 256).alias("digest"), "file_key", "line_no", "processing_date")
        .groupBy("digest")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            first.alias("first"),
            F.count_distinct("file_key").alias("files"),
            F.count_distinct("processing_date").alias("dates"),
        )
    )
    return grouped.where(F.col("copies") > 1).select(
        F.col("first.file_key").alias("first_file_key"), F.col("first.line_no").alias("first_line_no"),
        "copies", "files", "dates",
    )


def rows_per_partition(lines: DataFrame) -> DataFrame:
    """Per date: lines, lines that are JSON objects, distinct files and distinct texts."""
    is_record = J.is_json_object(F.col("line"))
    return lines.groupBy("processing_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(is_record).alias("records"),
        F.count_distinct("file_key").alias("files"),
        F.count_distinct(F.sha2(F.col("line"), 256)).alias("distinct_lines"),
    )


canonical_brand = F.pandas_udf(canonical_brand_texts, StringType())


def brand_spelling_variants(products: DataFrame) -> DataFrame:
    """Exact brand texts that share a canonical form with another exact text.

    Normalization runs once per distinct text, after the records are grouped,
    so the Python step sees a few rows per spelling rather than every record.
    """
    per_text = products.where(F.col("Company").isNotNull()).groupBy("Company").agg(F.count(F.lit(1)).alias("records"))
    canon = per_text.select(canonical_brand(F.col("Company")).alias("canonical"), F.col("Company").alias("variant"), "records")
    variants = F.count(F.lit(1)).over(Window.partitionBy("canonical")).cast("int")
    return canon.select("canonical", "variant", "records", variants.alias("variants")).where(F.col("variants") >= 2)
