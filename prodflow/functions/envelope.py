"""Column functions of the record transform: decode, judge, stamp and encode.

A delivered record carries base64 of UTF-8 JSON text.  A record is good when
the text decodes and is exactly one JSON object; a good record gets a
``processed_at`` stamp and is encoded again as one JSON line.  Every step is a
built-in expression with a ``try_`` form, so a bad record fails alone and never
stops the batch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from prodflow.functions import json_record as J

OK = "Ok"
FAILED = "ProcessingFailed"

# Error types, in the order the checks run (first failure wins).
INVALID_BASE64 = "invalid_base64"
INVALID_UTF8 = "invalid_utf8"
INVALID_JSON = "invalid_json"
NOT_AN_OBJECT = "not_an_object"
ERROR_TYPES = (INVALID_BASE64, INVALID_UTF8, INVALID_JSON, NOT_AN_OBJECT)

# The base64 alphabet with optional trailing padding; padding may be missing.
BASE64_TEXT = r"^[A-Za-z0-9+/]*=*$"

STAMP_KEY = "processed_at"


def decode_bytes(data: Column) -> Column:
    """base64 text to bytes; null when the text is not base64."""
    return F.when(data.rlike(BASE64_TEXT), F.try_to_binary(data, F.lit("base64")))


def decode_payload(data: Column) -> Column:
    """base64 text to UTF-8 text; null when either step fails (decoded once)."""
    return F.try_validate_utf8(decode_bytes(data).cast("string"))


def judge_text(text: Column) -> Column:
    """Error type of JSON text: invalid_json, not_an_object, or null for an object."""
    return (
        F.when(~J.is_json_value(text), F.lit(INVALID_JSON))
        .when(~J.looks_like_object(text), F.lit(NOT_AN_OBJECT))
    )


def without_special_numbers(text: Column) -> Column:
    """JSON text with ``NaN``, ``Infinity`` and ``-Infinity`` replaced by ``null`` where they stand outside of strings.

    Escaped backslashes and quotes first become control characters, which JSON text
    cannot hold, so that every other piece between quotes is a string.
    """
    marked = F.replace(F.replace(text, F.lit("\\\\"), F.lit("\x01")), F.lit('\\"'), F.lit("\x02"))
    number = r"(?<![\w.+-])(NaN|-?Infinity)(?![\w.+-])"
    pieces = F.transform(F.split(marked, '"'), lambda piece, i: F.when(i % 2 == 0, F.regexp_replace(piece, number, "null")).otherwise(piece))
    mended = F.replace(F.replace(F.array_join(pieces, '"'), F.lit("\x02"), F.lit('\\"')), F.lit("\x01"), F.lit("\\\\"))
    return F.when(text.rlike("[\x01\x02]") | ~text.rlike("NaN|Infinity"), text).otherwise(mended)


def instant_text(now: dt.datetime) -> str:
    """ISO-8601 UTC text of an instant, ``+00:00`` offset, fraction omitted when zero."""
    if now.tzinfo is None:
        now = now.replace(tzinfo=dt.timezone.utc)
    return now.astimezone(dt.timezone.utc).isoformat()


def date_text(now: dt.datetime) -> str:
    """The instant's UTC calendar date as YYYY-MM-DD."""
    if now.tzinfo is None:
        now = now.replace(tzinfo=dt.timezone.utc)
    return now.astimezone(dt.timezone.utc).strftime("%Y-%m-%d")


def instant_text_col(ts: Column) -> Column:
    """``instant_text`` as a Spark expression: ISO-8601 UTC text of a TIMESTAMP column."""
    utc = F.to_utc_timestamp(ts, F.current_timezone())
    fraction = F.date_format(utc, "SSSSSS")
    return F.concat(
        F.date_format(utc, "yyyy-MM-dd'T'HH:mm:ss"),
        F.when(fraction != "000000", F.concat(F.lit("."), fraction)).otherwise(F.lit("")),
        F.lit("+00:00"),
    )


def date_text_col(ts: Column) -> Column:
    """``date_text`` as a Spark expression: the UTC date of a TIMESTAMP column."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), "yyyy-MM-dd")


def _stamp_col(stamp: str | Column) -> Column:
    return stamp if isinstance(stamp, Column) else F.lit(stamp)


def stamp_record(rec: Column, stamp: str | Column, key: str = STAMP_KEY) -> Column:
    """The object with ``key`` set to ``stamp`` (any old value replaced), as JSON text.

    Works on the object's top-level map, so nested values and unknown fields are
    carried through unchanged and the result never holds the key twice.
    """
    entries = J.top_level_entries(rec)
    kept = F.map_filter(entries, lambda k, v: k != F.lit(key))
    stamped = F.map_concat(kept, F.create_map(F.lit(key), _stamp_col(stamp).cast("variant")))
    return F.to_json(stamped)


def stamp_text(text: Column, rec: Column, stamp: str | Column, key: str = STAMP_KEY) -> Column:
    """The validated object text with ``key`` set to ``stamp``.

    When the object does not hold the key yet, the pair is written in before the
    closing brace, so the rest of the text is kept byte for byte and nothing is
    re-serialized (a key the input repeats stays repeated, and a reader that
    keeps the last value sees the same object).  When it does, the object is
    rebuilt from its top-level map so that the old value is replaced and the
    key appears once.  The result is one line: in valid JSON, raw line breaks stand
    between tokens only and become spaces.
    """
    text = F.translate(text, "\r\n", "  ")
    pair = F.concat(F.lit(f'"{key}": "'), _stamp_col(stamp), F.lit('"'))
    body = F.regexp_replace(text, r"\}[ \t\r\n]*$", "")
    empty = text.rlike(r"^[ \t\r\n]*\{[ \t\r\n]*\}[ \t\r\n]*$")
    spliced = (
        F.when(empty, F.concat(F.lit("{"), pair, F.lit("}")))
        .otherwise(F.concat(body, F.lit(", "), pair, F.lit("}")))
    )
    return F.when(J.field(rec, key).isNull(), spliced).otherwise(stamp_record(rec, stamp, key))


def serialize_record(rec: Column) -> Column:
    """A variant or map/struct record as compact JSON text, JSON nulls kept."""
    return F.to_json(rec, {"ignoreNullFields": "false"})


def encode_payload(text: Column) -> Column:
    """UTF-8 text to base64 on a single line."""
    return F.replace(F.base64(F.encode(text, "UTF-8")), F.lit("\r\n"), F.lit(""))


def partition_key(company: Column) -> Column:
    """Stream partition key of a record: its brand text, or "None" when it has none."""
    return F.coalesce(company, F.lit("None"))
