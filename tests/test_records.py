"""Column functions over JSON text; the texts here are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from fixtures import PRICES
from prodflow.functions import json_record as J


def _one(spark, text, expr):
    df = spark.createDataFrame([(text,)], "t STRING")
    return df.select(expr(F.col("t")).alias("x")).first().x


@pytest.mark.parametrize("text,is_value", [
    ('{"a":1}', True), ("[1]", True), ("42", True), ("null", True), (' {"a":1} ', True),
    ('{"a":1} x', False), ('{"a":1}]', False), ('{"a":1}{"a":2}', False), ("{'a':1}", False),
    ('{"a":NaN}', False), ('{"a":Infinity}', False), ('{"a":', False), ("", False), (None, False),
])
def test_json_value_accepts_exactly_one_value(spark, text, is_value):
    assert (_one(spark, text, J.json_value) is not None) == is_value


def test_json_object_rejects_non_objects(spark):
    df = spark.createDataFrame([('{"a":1}',), ("[1]",), ("null",), ("7",), ('"s"',)], "t STRING")
    got = [r.o for r in df.select(J.json_object("t").isNotNull().alias("o")).collect()]
    assert got == [True, False, False, False, False]


def test_repeated_key_keeps_last_value(spark):
    df = spark.createDataFrame([('{"Company":"A","Company":"B"}',)], "t STRING")
    assert df.select(J.text_field(J.json_object("t"), "Company").alias("c")).first().c == "B"


@pytest.mark.parametrize("value,expected", PRICES)
def test_price_resolution(spark, value, expected):
    text = '{"x": 1}' if value is None else '{"Price_euros": %s}' % value
    got = _one(spark, text, lambda t: J.price_field(J.json_object(t)))
    assert got == expected


@pytest.mark.parametrize("value,expected", [
    ("12", 12), ('"12"', 12), ('"12a"', None), ("12.0", None), ('" 12"', None), ("true", None), ("null", None),
])
def test_id_resolution(spark, value, expected):
    got = _one(spark, '{"laptop_ID": %s}' % value, lambda t: J.id_field(J.json_object(t)))
    assert got == expected


def test_text_field_is_null_for_other_types(spark):
    df = spark.createDataFrame([('{"Company": 5}',), ('{"Company": "Señal"}',), ('{}',)], "t STRING")
    got = [r.c for r in df.select(J.text_field(J.json_object("t"), "Company").alias("c")).collect()]
    assert got == [None, "Señal", None]


def test_presence_and_json_null(spark):
    df = spark.createDataFrame([('{"a": null}',), ('{}',), ('{"a": 0}',)], "t STRING")
    rec = J.json_object("t")
    rows = df.select(J.is_present(rec, "a").alias("p"), J.has_value(rec, "a").alias("v")).collect()
    assert [(r.p, r.v) for r in rows] == [(True, False), (False, False), (True, True)]


def test_integer_and_float_kinds_follow_the_source_token(spark):
    df = spark.createDataFrame([('{"p": 5}',), ('{"p": 5.0}',), ('{"p": "5"}',), ('{"p": true}',)], "t STRING")
    kind = J.json_kind(J.field(J.json_object("t"), "p"), J.raw_scalar_texts("t")["p"])
    assert [r.k for r in df.select(kind.alias("k")).collect()] == ["integer", "float", "string", "boolean"]


def test_raw_token_keeps_the_number_form_and_last_duplicate(spark):
    df = spark.createDataFrame([('{"p": 5}',), ('{"p": 5.0}',), ('{"p": 1, "p": 2.5}',), ('{"q": 1}',)], "t STRING")
    assert [r.k for r in df.select(J.raw_token("t", "p").alias("k")).collect()] == ["5", "5.0", "2.5", None]


@pytest.mark.parametrize("text,value,obj", [
    ('{"a":1}', True, True), ("[1]", True, False), ("null", True, False), ('{"a":1} x', False, False),
    ('{"a":NaN}', False, False), ("", False, False), (None, False, False),
])
def test_validity_checks(spark, text, value, obj):
    df = spark.createDataFrame([(text,)], "t STRING")
    row = df.select(J.is_json_value("t").alias("v"), J.is_json_object("t").alias("o")).first()
    assert (row.v, row.o) == (value, obj)
