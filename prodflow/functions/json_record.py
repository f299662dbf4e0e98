"""Column functions that read product records out of JSON text.

A record is JSON text that is exactly one JSON object.  Fields are read by exact,
case-sensitive top-level key; a missing key reads as SQL null, and when a key
repeats the last value wins (the session must allow duplicate keys, see
``prodflow.session.configure``).

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation and runs on the executors; the text is parsed once into a
VARIANT and the fields are looked up in its binary form.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Variant type names reported by schema_of_variant for JSON numbers without a
# fraction or exponent that fit in a long.
_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")

# A decimal number as text: optional sign, digits with an optional point and
# fraction, optional exponent; surrounding white space is allowed.
NUMERIC_TEXT = r"^\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*$"

# Text made only of decimal digits, as accepted for ids.
DIGITS_TEXT = r"^[0-9]+\z"

# JSON white space that may precede a value.
_OBJECT_START = r"^[ \t\n\r]*\{"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def json_value(text: Column | str) -> Column:
    """Parse text that must be exactly one JSON value; SQL null otherwise.

    ``try_parse_json`` ignores text after the first value, so the text is
    parsed as the second-to-last element of an array whose last element is a
    hash of the text itself: trailing text either breaks the array or shifts
    the hash out of place.  JSON null parses to a variant null, not SQL null.
    NaN, Infinity, single quotes and truncated text are rejected.

    The parsed array is kept or dropped by a filter over a one-element array,
    so the parse appears once in the expression and runs once per row.
    """
    text = _col(text)
    seal = F.xxhash64(text)
    kept = F.filter(
        F.array(F.try_parse_json(sealed_text(text, seal))),
        lambda wrapped: F.coalesce(F.try_variant_get(wrapped, "$[1]", "bigint") == seal, F.lit(False)),
    )
    return F.variant_get(F.try_element_at(kept, F.lit(1)), "$[0]", "variant")


def sealed_text(text: Column, seal: Column) -> Column:
    """The text as the first element of an array whose last element is ``seal``."""
    return F.concat(F.lit("["), text, F.lit("\n,"), seal.cast("string"), F.lit("]"))


def unsealed_value(wrapped: Column, seal: Column) -> Column:
    """The first element of a parsed sealed array when the seal sits in place."""
    sealed = F.coalesce(F.try_variant_get(wrapped, "$[1]", "bigint") == seal, F.lit(False))
    return F.when(sealed, F.variant_get(wrapped, "$[0]", "variant"))


def is_json_value(text: Column | str) -> Column:
    """True when the text is exactly one JSON value; parses once and keeps nothing."""
    text = _col(text)
    seal = F.xxhash64(text)
    wrapped = F.try_parse_json(sealed_text(text, seal))
    return F.coalesce(F.try_variant_get(wrapped, "$[1]", "bigint") == seal, F.lit(False))


def is_json_object(text: Column | str) -> Column:
    """True when the text is exactly one JSON object."""
    return looks_like_object(text) & is_json_value(text)


def looks_like_object(text: Column | str) -> Column:
    """True when the first non-blank character of the text opens a JSON object."""
    return _col(text).rlike(_OBJECT_START)


def json_object(text: Column | str) -> Column:
    """Parse text that must be exactly one JSON object; SQL null otherwise."""
    text = _col(text)
    return F.when(looks_like_object(text), json_value(text))


def field(rec: Column | str, key: str) -> Column:
    """The variant value under a top-level key; SQL null when the key is missing."""
    escaped = key.replace("\\", "\\\\").replace("'", "\\'")
    return F.variant_get(_col(rec), f"$['{escaped}']", "variant")


def value_type(value: Column) -> Column:
    """Spark's name for the variant value's type (STRING, BIGINT, OBJECT<...>, VOID...)."""
    return F.schema_of_variant(value)


def is_present(rec: Column | str, key: str) -> Column:
    """True when the record holds the key, whatever its value."""
    return field(rec, key).isNotNull()


def is_json_null(value: Column) -> Column:
    """True for a JSON null value (a present key with a null value)."""
    return F.coalesce(F.is_variant_null(value), F.lit(False))


def has_value(rec: Column | str, key: str) -> Column:
    """True when the key is present with a value other than JSON null."""
    v = field(rec, key)
    return v.isNotNull() & ~is_json_null(v)


def text_value(value: Column, t: Column | None = None) -> Column:
    """The value when it is JSON text, unchanged; null for any other value."""
    t = value_type(value) if t is None else t
    return F.when(t == "STRING", F.try_variant_get(value, "$", "string"))


def text_field(rec: Column | str, key: str) -> Column:
    """The value of a key when it is JSON text, unchanged; null for any other value."""
    return text_value(field(rec, key))


def id_value(value: Column, t: Column | None = None) -> Column:
    """A JSON integer, or text of only decimal digits, as BIGINT; null otherwise.

    ``t`` is the value's type when already computed.
    """
    t = value_type(value) if t is None else t
    as_text = F.try_variant_get(value, "$", "string")
    return (
        F.when(t.isin(*_INTEGER_TYPES), F.try_variant_get(value, "$", "bigint"))
        .when((t == "STRING") & as_text.rlike(DIGITS_TEXT), as_text.try_cast("bigint"))
    )


def id_field(rec: Column | str, key: str = "laptop_ID") -> Column:
    return id_value(field(rec, key))


def is_numeric_type(t: Column) -> Column:
    return t.isin(*_INTEGER_TYPES, "FLOAT", "DOUBLE") | t.startswith("DECIMAL")


def resolve_numeric_text(text: Column) -> Column:
    """Decimal-number text (after trimming white space) as DOUBLE; null otherwise."""
    trimmed = F.regexp_replace(text, r"^\s+|\s+$", "")
    return F.when(text.rlike(NUMERIC_TEXT), trimmed.try_cast("double"))


def price_value(value: Column, t: Column | None = None) -> Column:
    """Settle one price value into a DOUBLE.

    A JSON number gives its value; JSON text that is a decimal number after
    trimming gives that number ("1299.00" gives 1299.0); any other text,
    booleans, objects, arrays, JSON null and missing keys give null.  ``t`` is
    the value's type when already computed.
    """
    t = value_type(value) if t is None else t
    as_text = F.try_variant_get(value, "$", "string")
    return (
        F.when(is_numeric_type(t), F.try_variant_get(value, "$", "double"))
        .when(t == "STRING", resolve_numeric_text(as_text))
    )


def price_field(rec: Column | str, key: str = "Price_euros") -> Column:
    return price_value(field(rec, key))


def top_level_entries(rec: Column | str) -> Column:
    """The record's top-level keys and values as MAP<STRING, VARIANT>."""
    return F.try_variant_get(_col(rec), "$", "map<string,variant>")


def raw_scalar_texts(text: Column | str) -> Column:
    """Top-level values as their JSON source tokens (MAP<STRING, STRING>).

    Numbers keep the integer or float form they were written in (``5`` versus
    ``5.0``), which the variant encoding does not preserve.  Strings come back
    unquoted, so use this only together with the variant type.
    """
    return F.map_from_entries(F.map_entries(F.from_json(_col(text), "map<string,string>")))  # keeps the last of repeated keys


def raw_token(text: Column | str, key: str) -> Column:
    """One top-level value as its JSON source token (see ``raw_scalar_texts``).

    Reads a one-field struct, so the parser skips every other field instead of
    building a map of the whole record; a repeated key keeps its last value.
    """
    quoted = "`" + key.replace("`", "``") + "`"
    return F.from_json(_col(text), f"struct<{quoted}: string>")[key]


def json_kind(value: Column, raw_token: Column) -> Column:
    """Classify a value as missing, null, boolean, integer, float, string, object or array."""
    t = value_type(value)
    return (
        F.when(value.isNull(), F.lit("missing"))
        .when(t == "VOID", F.lit("null"))
        .when(t == "BOOLEAN", F.lit("boolean"))
        .when(t == "STRING", F.lit("string"))
        .when(t.startswith("OBJECT"), F.lit("object"))
        .when(t.startswith("ARRAY"), F.lit("array"))
        .when(is_numeric_type(t) & raw_token.rlike(r"^-?[0-9]+$"), F.lit("integer"))
        .when(is_numeric_type(t), F.lit("float"))
        .otherwise(F.lit("other"))
    )
