"""The envelope transform; payloads here are made up for the tests unless read from the tables."""

import base64
import json

import pytest
from pyspark.sql import functions as F
from prodflow.functions import envelope as E

SCHEMA = "record_id STRING, invocation_id STRING, arrival_ts TIMESTAMP, data STRING"


def _deliveries(spark, datas):
    return spark.createDataFrame([(f"r{i}", "inv-1", None, d) for i, d in enumerate(datas)], SCHEMA)


def test_zero_fraction_is_omitted():
    import datetime as dt
    assert E.instant_text(dt.datetime(2024, 1, 16, tzinfo=dt.timezone.utc)) == "2024-01-16T00:00:00+00:00"
    assert E.date_text(dt.datetime(2024, 1, 15, 23, 59, 59, 999999, tzinfo=dt.timezone.utc)) == "2024-01-15"


@pytest.mark.parametrize("text", ["{}", '{"a": "ü"}', json.dumps({"d": "y" * 300})])
def test_decode_undoes_encode(spark, text):
    df = spark.createDataFrame([(text,)], "t STRING")
    assert df.select(E.decode_payload(E.encode_payload(F.col("t"))).alias("d")).first().d == text
