"""Small inputs built by the tests.  All records here are made up for the tests."""

from __future__ import annotations

import base64
import datetime as dt
import json

# Fixed clock of the transform tests.
NOW = dt.datetime(2024, 1, 15, 10, 30, 0, 123456, tzinfo=dt.timezone.utc)

# Products with int and double prices, a null id, null and missing prices, null
# and missing keys, an unknown nested field and a record sent twice.
PRODUCTS = [
    {"laptop_ID": 1, "Company": "Acme", "OpSys": "Linux", "Price_euros": 1000},
    {"laptop_ID": 2, "Company": "Acme", "OpSys": "Windows", "Price_euros": 500.5, "extra": {"ports": [1, 2]}},
    {"laptop_ID": None, "Company": "Acme", "OpSys": "Linux", "Price_euros": 1499.5},
    {"laptop_ID": 4, "Company": "Borealis", "OpSys": "Windows", "Price_euros": 2000},
    {"laptop_ID": 5, "Company": "Borealis", "OpSys": "Windows", "Price_euros": None},
    {"laptop_ID": 6, "OpSys": "Linux", "Price_euros": 300},
    {"laptop_ID": 7, "Company": "Cirrus"},
    {"laptop_ID": 1, "Company": "Acme", "OpSys": "Linux", "Price_euros": 1000},
]

BRAND_REPORT = [
    ("Borealis", 2, 2000.0, 2000.0),
    ("Acme", 3, 1000.0, 1499.5),
    (None, 1, 300.0, 300.0),
    ("Cirrus", 1, None, None),
]

OPSYS_REPORT = [
    ("Windows", 3, 1250.25, 500.5, 2000.0),
    ("Linux", 3, 949.875, 300.0, 1499.5),
    (None, 1, None, None, None),
]

# Envelope cases: (data, expected error type or None for Ok).
ENVELOPES = [
    ("e30=", None),
    ("eyJwcm9jZXNzZWRfYXQiOiJvbGQifQ==", None),
    ("eyJDb21wYW55IjoiUGXDsWEiLCJ4Ijp7InkiOlsxLG51bGxdfX0=", None),
    ("eyJhIjoxLCJhIjoyfQ==", None),
    ("WzFd", "not_an_object"),
    ("NDI=", "not_an_object"),
    ("bnVsbA==", "not_an_object"),
    ("eyJhIjo=", "invalid_json"),
    ("eyJhIjoxfSB4", "invalid_json"),
    ("eyJhIjoxfXsiYSI6Mn0=", "invalid_json"),
    ("eydhJzoxfQ==", "invalid_json"),
    ("/w==", "invalid_utf8"),
    ("!!!", "invalid_base64"),
    ("eyJhIjpOYU59", "invalid_json"),
    ("e3!0=", "invalid_base64"),
    ("e30", None),
]

# Price values and their resolved doubles.
PRICES = [
    ('5', 5.0), ('5.5', 5.5), ('"7.5"', 7.5), ('"n/a"', None), ('true', None), ('null', None),
    (None, None), ('" 1299.00 "', 1299.0), ('"1.299,00"', None), ('""', None), ('"NaN"', None),
    ('"1e3"', 1000.0), ('{"v": 1}', None), ('[1]', None), ('-3', -3.0),
]


def product_lines(products=PRODUCTS, date="2024-01-15"):
    """Rows of (file_key, line_no, processing_date, line) as a Python producer writes them."""
    return [(f"raw/f{i // 4}", i % 4 + 1, date, json.dumps(p)) for i, p in enumerate(products)]


def b64(text: str) -> str:
    return base64.b64encode(text.encode("utf-8")).decode("ascii")
