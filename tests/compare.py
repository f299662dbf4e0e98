"""Row-for-row comparison of a Spark result with a DuckDB statement."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ("seed_files", "failed_writes", "stream_messages", "delivery_records", "landed_lines", "object_listing")


def duckdb_rows(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item"):
        return v.item()
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) if not isinstance(v, float) else (1, f"{v:.6e}") for v in row)


def same_rows(spark_rows: list[tuple], expected: pd.DataFrame, rel: float = 1e-9) -> list[str]:
    """Differences between two multisets of rows (floats compared with a relative tolerance)."""
    got = sorted([tuple(_norm(v) for v in r) for r in spark_rows], key=_key)
    want = sorted([tuple(_norm(v) for v in r) for r in expected.itertuples(index=False, name=None)], key=_key)
    problems = []
    if len(got) != len(want):
        problems.append(f"row count {len(got)} != {len(want)}")
    for g, w in zip(got, want):
        if len(g) != len(w):
            problems.append(f"width {g} vs {w}")
            continue
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, (float, int)):
                if not math.isclose(a, float(b), rel_tol=rel, abs_tol=1e-9):
                    problems.append(f"{g} vs {w}")
                    break
            elif isinstance(a, int) and isinstance(b, float):
                if a != b:
                    problems.append(f"{g} vs {w}")
                    break
            elif a != b:
                problems.append(f"{g} vs {w}")
                break
        if len(problems) > 5:
            break
    return problems
