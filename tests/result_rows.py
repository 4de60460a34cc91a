"""Runs reference SQL in DuckDB and compares its rows with a Spark result."""

from __future__ import annotations

import math
import os

SOURCE_TABLES = ("transaction_lines", "outlet_master", "outlet_coordinates",
                 "distributor_seasonality", "holiday_list", "poi_elements")


def duckdb_result(folder: str, sql: str):
    """Rows of a DuckDB query over the source tables of ``folder``."""
    import duckdb
    con = duckdb.connect()
    for name in SOURCE_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    return v


def _key(row):
    return tuple((v is None, "" if v is None else (str(type(v)), v)) for v in map(_norm, row))


def assert_same_rows(spark_rows, spark_cols, duck_rows, duck_cols, rel=1e-9, abs_=1e-6,
                     ordered=False):
    """Same columns in the same order and the same multiset of rows, floats
    within a tolerance."""
    assert list(spark_cols) == list(duck_cols), (spark_cols, duck_cols)
    left = [tuple(r) for r in spark_rows]
    right = [tuple(r) for r in duck_rows]
    assert len(left) == len(right), f"{len(left)} rows against {len(right)}"
    if not ordered:
        left, right = sorted(left, key=_key), sorted(right, key=_key)
    for i, (a, b) in enumerate(zip(left, right)):
        for c, x, y in zip(spark_cols, a, b):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (i, c, a, b)
                    continue
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_), (i, c, a, b)
            else:
                assert x == y, (i, c, a, b)
