"""Personal data against plain Python patterns.  All addresses, numbers and accounts are made up for the test."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from prodflow.llm.pii import BASE, masked, pii_spans, span_list


def luhn(digits):
    total = 0
    for k, d in enumerate(reversed(digits)):
        d = int(d) * (1 + k % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def expected(text):
    digits = lambda m: re.sub("[^0-9]", "", m)
    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(?:\.[0-9]+){3}", lambda m: all(int(p) <= 255 for p in m.split("."))),
        ("card", r"[0-9](?:[ -]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15)]
    found = [(m.start(), rank, f"{name}:{m.start()}:{m.end()}")
             for rank, (name, pattern, good) in enumerate(kinds) for m in re.finditer(pattern, text or "") if good(m[0])]
    return ",".join(s for _, _, s in sorted(found))


def texts():
    rng = random.Random(11)
    parts = ["a@b.c", "a@b.c_d@e.f", "x.y+z@mail-1.example.com.", "1.2.3.4", "1.2.3.4.5.6.7.8", "256.1.1.1", "000255.0.0.1", "4111 1111 1111 1111",
             "4111-1111-1111-1111 ", "4952935900253052", "+1 (017) 555-7713", "+49 30 1234567", "+1", " ", "\n", "é", "🎉", "@", "..", "7", "-", "word", "+", "12345678901234567890"]
    made = ["".join(rng.choice(parts) for _ in range(rng.randint(1, 12))) for _ in range(1500)]
    return made + [None, "", "a" * 2000, "1" * 2000, "a@" + "b" * 2000, "1-" * 1000, "me@here.org " * 200]


def test_base_spans_match_patterns(spark):
    rows = list(enumerate(texts()))
    docs = spark.createDataFrame(rows, "id long, text string").repartition(8)
    base = F.filter(pii_spans(F.col("text")), lambda s: s["rank"] < BASE)
    for row in docs.select("id", "text", span_list(base).alias("found")).collect():
        assert row.found == expected(row.text), (row.text or "")[:200]


def test_very_long_runs(spark):
    runs = ["a" * 300_000, "1" * 300_000, "a@" + "b" * 300_000, "1-" * 100_000]
    docs = spark.createDataFrame([(run + " , me@here.org",) for run in runs], "text string")
    for row in docs.select("text", span_list(pii_spans(F.col("text"))).alias("found")).collect():
        assert row.found == f"email:{len(row.text) - 11}:{len(row.text)}"


def test_accounts_and_context(spark):
    rows = [("pay to GB82 WEST 1234 5698 7654 32 now", ["iban"]), ("pay to GB83 WEST 1234 5698 7654 32 now", []),
            ("DE89 3704 0044 0532 0130 00 BIC", ["iban"]), ("DE89370400440532013000 12", ["iban"]),
            ("SSN 123-45-6789", ["id_number"]), ("part 123-45-6789", []), ("SSN 123-45-6789, 234-56-7890", ["id_number"] * 2)]
    docs = spark.createDataFrame(rows, "text string, kinds array<string>")
    for row in docs.withColumn("found", pii_spans(F.col("text"))["kind"]).collect():
        assert row.found == row.kinds


@pytest.mark.parametrize("text, result", [
    ("é mail a@b.cd, 1.2.3.4!", "é mail <EMAIL>, <IP>!"), ("", ""), (None, None), ("nothing", "nothing"), ("a@b.cd", "<EMAIL>")])
def test_masked(spark, text, result):
    docs = spark.createDataFrame([(text,)], "text string")
    assert docs.select(masked(F.col("text"), pii_spans(F.col("text")))).first()[0] == result


def test_digest_of_no_spans(spark):
    found = spark.range(1).select(F.sha2(span_list(pii_spans(F.lit("plain"))), 256)).first()[0]
    assert found == hashlib.sha256(b"").hexdigest()
