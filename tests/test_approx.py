"""Sketch-based queries stay within their stated tolerances of the exact answers."""

import math

import pytest

from compare import duckdb_rows
from prodflow.plans import expected_sql, reports

_RECS = f"WITH {expected_sql._LANDED_RECORDS}"


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request):
    import os
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def _key(v):
    return v if v == v else None


def test_distinct_ids_within_five_percent(spark, tables):
    got = {r.Company: (r.records, r.distinct_ids) for r in reports.approx_distinct_ids_per_brand(spark, tables).collect()}
    exact = duckdb_rows(tables, _RECS + "SELECT Company, count(*) AS n, count(DISTINCT laptop_ID) AS d FROM recs GROUP BY 1")
    assert len(got) == len(exact)
    for company, n, d in exact.itertuples(index=False):
        records, est = got[_key(company)]
        assert records == n
        assert abs(est - d) <= 0.05 * d + (0 if d else 0)


def test_distinct_products_per_date_within_five_percent(spark, tables):
    got = {r.processing_date: r.distinct_ids for r in reports.approx_distinct_products_per_date(spark, tables).collect()}
    exact = duckdb_rows(tables, _RECS + "SELECT processing_date, count(DISTINCT laptop_ID) AS d FROM recs GROUP BY 1")
    for day, d in exact.itertuples(index=False):
        assert abs(got[day] - d) <= 0.05 * d


def _check_quantiles(rows, key, names, probs, tables):
    prices = duckdb_rows(tables, _RECS + f"SELECT {key} AS k, list(Price_euros ORDER BY Price_euros) AS p "
                                        f"FROM recs WHERE Price_euros IS NOT NULL GROUP BY 1")
    by_key = {_key(k): list(p) for k, p in prices.itertuples(index=False)}
    for r in rows:
        values = by_key.get(r[key], [])
        assert r.prices == len(values)
        n = len(values)
        for name, q in zip(names, probs):
            v = r[name]
            if n == 0:
                assert v is None
                continue
            exact_pos = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions, (r[key], name, v)
            assert min(abs(p - exact_pos) for p in positions) <= 0.01 * n + 1e-9


def test_brand_percentiles_within_one_percent_of_rank(spark, tables):
    rows = reports.approx_price_percentiles_by_brand(spark, tables).collect()
    _check_quantiles(rows, "Company", ["p50", "p90", "p99"], [0.5, 0.9, 0.99], tables)


def test_opsys_quartiles_within_one_percent_of_rank(spark, tables):
    rows = reports.approx_price_percentiles_by_opsys(spark, tables).collect()
    _check_quantiles(rows, "OpSys", ["p25", "p50", "p75"], [0.25, 0.5, 0.75], tables)


def test_heavy_hitters_thresholds(spark, tables):
    got = {r.Company: (r.est_records, r.share) for r in reports.approx_top_brands(spark, tables).collect()}
    exact = duckdb_rows(tables, _RECS + "SELECT Company, count(*) AS n, count(*) / sum(count(*)) OVER () AS s FROM recs GROUP BY 1")
    total = int(exact["n"].sum())
    for company, n, s in exact.itertuples(index=False):
        company = _key(company)
        if s >= 0.05:
            assert company in got
        if s < 0.04:
            assert company not in got
        if company in got:
            assert abs(got[company][0] - n) <= 0.01 * total
            assert math.isclose(got[company][1], got[company][0] / total)
