"""Exact medians against Python's.  All values are made up for the test."""

import random
from statistics import median

import pytest

from prodflow.operators.medians import exact_medians
from prodflow.plans.reports import price_outliers


@pytest.mark.parametrize("most_sorted", [20, 100_000])
def test_medians(spark, most_sorted):
    rng = random.Random(6)
    groups = {"hot": [rng.choice([rng.lognormvariate(0, 9), 5.0, -rng.random() * 1e12]) for _ in range(3001)], None: [rng.random() for _ in range(500)],
              "two": [1.0, 2.0], "one": [7.5], "equal": [3.0] * 200, "": [-1.0, 1e300, 0.0, 2.0]}
    rows = [(g, v) for g, values in groups.items() for v in values] + [("hot", None), ("empty", None)]
    found = exact_medians(spark.createDataFrame(rows, "brand string, price double"), "brand", "price", most_sorted).collect()
    assert {r.brand: r["median"] for r in found} == {g: median(values) for g, values in groups.items()} and len(found) == len(groups)


def test_outliers_where_most_prices_are_equal(spark):
    rows = [("A", 10.0)] * 5 + [("A", 11.0), ("A", float("nan")), ("A", float("inf")), ("A", None), ("B", 1.0), ("B", 2.0), ("B", 3.0), ("B", 100.0), ("B", 2.5)]
    found = price_outliers(spark.createDataFrame(rows, "Company string, Price_euros double"), 5).collect()
    assert sorted((r.Company, r.Price_euros, r.median_price, r.mad, r.deviations) for r in found) == [("A", 11.0, 10.0, 0.0, None), ("B", 100.0, 2.5, 0.5, 195.0)]
