"""Generated inputs checked against Python's own JSON parser."""

import json
import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from prodflow.functions import json_record as J

# Made-up JSON fragments: valid values, and pieces that break or pad them.
scalars = st.one_of(
    st.none(), st.booleans(), st.integers(-10**12, 10**12),
    st.floats(allow_nan=False, allow_infinity=False, width=32), st.text(max_size=8),
)
values = st.recursive(scalars, lambda inner: st.one_of(
    st.lists(inner, max_size=3), st.dictionaries(st.text(max_size=4), inner, max_size=3)), max_leaves=8)
noise = st.sampled_from(["", " ", "\n", "x", "}", "]", ",", "{", "NaN", "'a'", '"', "1"])


def python_value(text):
    """Python's reading: exactly one JSON value; bare NaN and Infinity rejected."""
    try:
        return True, json.loads(text, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return False, None


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(values, noise, noise), min_size=1, max_size=25))
def test_strict_parse_agrees_with_python(spark, cases):
    texts = [prefix + json.dumps(v) + suffix for v, prefix, suffix in cases]
    df = spark.createDataFrame([(t,) for t in texts], "t STRING")
    got = [r.ok for r in df.select(J.json_value("t").isNotNull().alias("ok")).collect()]
    assert got == [python_value(t)[0] for t in texts]


def python_price(value, present=True):
    if not present or value is None or isinstance(value, bool):
        return None
    if isinstance(value, (int, float)):
        return float(value)
    if isinstance(value, str):
        s = value.strip(" \t\n\r\f\v")
        if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", s):
            return float(s)
    return None


prices = st.one_of(
    st.none(), st.booleans(), st.integers(-10**9, 10**9), st.floats(-1e9, 1e9, allow_nan=False),
    st.from_regex(r"\s?[+-]?[0-9]{1,5}(\.[0-9]{1,3})?\s?", fullmatch=True),
    st.sampled_from(["n/a", "", "1.299,00", "NaN", "Infinity", "1e3", "-", "12.", ".5"]),
    st.lists(st.integers(), max_size=2),
)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(st.booleans(), prices), min_size=1, max_size=20))
def test_price_resolution_agrees_with_python(spark, cases):
    texts = [json.dumps({"Price_euros": v} if present else {"other": v}) for present, v in cases]
    df = spark.createDataFrame([(t,) for t in texts], "t STRING")
    got = [r.p for r in df.select(J.price_field(J.json_object("t")).alias("p")).collect()]
    want = [python_price(v, present) for present, v in cases]
    for g, w in zip(got, want):
        assert (g is None and w is None) or (g is not None and w is not None and math.isclose(g, w, rel_tol=1e-12))


@settings(max_examples=30, deadline=None)
@given(st.lists(st.dictionaries(st.sampled_from(["a", "b", "Company", "x"]), scalars, max_size=4),
                min_size=1, max_size=10))
def test_text_field_agrees_with_python(spark, objects):
    texts = [json.dumps(o) for o in objects]
    df = spark.createDataFrame([(t,) for t in texts], "t STRING")
    got = [r.c for r in df.select(J.text_field(J.json_object("t"), "Company").alias("c")).collect()]
    assert got == [o.get("Company") if isinstance(o.get("Company"), str) else None for o in objects]


def python_judgement(data):
    """The transform's rules, stated with Python's codecs: first failure wins."""
    import base64
    import binascii
    if not re.fullmatch(r"[A-Za-z0-9+/]*=*", data):
        return "invalid_base64"
    try:
        raw = base64.b64decode(data.rstrip("=") + "=" * (-len(data.rstrip("=")) % 4), validate=True)
    except (binascii.Error, ValueError):
        return "invalid_base64"
    try:
        text = raw.decode("utf-8")
    except UnicodeDecodeError:
        return "invalid_utf8"
    ok, value = python_value(text)
    if not ok:
        return "invalid_json"
    return None if isinstance(value, dict) else "not_an_object"


payload_texts = st.one_of(
    values.map(json.dumps),
    st.tuples(values.map(json.dumps), noise).map(lambda t: t[0] + t[1]),
    st.binary(max_size=12).map(lambda b: b.decode("latin-1")),
)


def _encode(text, drop_padding, corrupt):
    import base64
    data = base64.b64encode(text.encode("utf-8") if isinstance(text, str) else text).decode("ascii")
    if drop_padding:
        data = data.rstrip("=")
    if corrupt and data:
        data = data[: len(data) // 2] + "!" + data[len(data) // 2:]
    return data


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(
    st.dictionaries(st.sampled_from(["a", "processed_at", "Company", "x y"]), scalars, max_size=4),
    st.sampled_from([None, 0, 2]), st.sampled_from(["", " ", "\n", "\t "]), st.booleans()),
    min_size=1, max_size=15))
def test_stamping_sets_the_key_once(spark, cases):
    from prodflow.functions import envelope as E
    texts = []
    for obj, indent, pad, repeat in cases:
        text = json.dumps(obj, indent=indent)
        if repeat and obj:
            # A made-up record that repeats its first key with another value.
            text = text[:-1].rstrip() + (", " if obj else "") + json.dumps(next(iter(obj))) + ": 7}"
        texts.append(pad + text + pad)
    df = spark.createDataFrame([(t,) for t in texts], "t STRING")
    stamp = "2024-01-15T10:30:00.123456+00:00"
    out = [r.s for r in df.select(E.stamp_text(F.col("t"), J.json_object("t"), stamp).alias("s")).collect()]
    for text, stamped in zip(texts, out):
        expected = {**json.loads(text), "processed_at": stamp}
        assert json.loads(stamped) == expected
        assert python_value(stamped)[0]
