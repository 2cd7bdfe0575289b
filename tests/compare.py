"""Order-insensitive comparison of a Spark result with a DuckDB result over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

DOMAIN_TABLES = [
    "shop_list", "item_groups", "catalog_items", "daily_sales", "forecast_requests", "passengers",
    "hourly_rentals", "diagnoses", "player_tests", "promo_weeks", "loan_payments",
]


def data_root(sf: str) -> str:
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, sf)


def duckdb_result(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in DOMAIN_TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(float(v), 6)) if isinstance(v, (int, float)) else (1, str(v)) for v in row)


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame, rel: float = 1e-6, abs_tol: float = 1e-9):
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    g = sorted((tuple(_norm(v) for v in r) for r in got.itertuples(index=False)), key=_key)
    w = sorted((tuple(_norm(v) for v in r) for r in want.itertuples(index=False)), key=_key)
    for a, b in zip(g, w):
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None, (a, b)
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol), (a, b)
            elif hasattr(x, "isoformat") or hasattr(y, "isoformat"):
                assert pd.Timestamp(x) == pd.Timestamp(y), (a, b)
            else:
                assert x == y, (a, b)
