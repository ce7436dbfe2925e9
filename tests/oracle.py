"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import json
import math
import os
from collections import Counter

import duckdb


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(value, digits: int = 6):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, (float, decimal.Decimal)):
        x = float(value)
        if math.isnan(x):
            return "nan"
        if math.isinf(x):
            return str(x)
        if abs(x) < 1e-9:
            return 0.0
        return float(f"{x:.{digits + 2}g}")
    if isinstance(value, int):
        return float(value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if hasattr(value, "asDict"):
        return norm(value.asDict(recursive=True), digits)
    if isinstance(value, dict):
        return tuple((k, norm(v, digits)) for k, v in value.items())
    if isinstance(value, (list, tuple)):
        return tuple(norm(v, digits) for v in value)
    return value


def spark_rows(df) -> list[tuple]:
    return [tuple(norm(v) for v in row) for row in df.collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    return [tuple(norm(v) for v in row) for row in con.execute(sql).fetchall()]


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _leftovers_close(extra: list, missing: list) -> bool:
    """Rows left after exact matching must pair up within float tolerance."""
    if len(extra) != len(missing):
        return False
    pool = list(missing)
    for row in extra:
        for i, cand in enumerate(pool):
            if _close(row, cand):
                pool.pop(i)
                break
        else:
            return False
    return True


def assert_same(df, folder: str, sql: str, ordered: bool = False) -> None:
    got = spark_rows(df)
    want = duck_rows(duck(folder), sql)
    if ordered:
        assert len(got) == len(want) and all(_close(a, b) for a, b in zip(got, want)), _diff(got, want)
        return
    g, w = Counter(got), Counter(want)
    extra, missing = list((g - w).elements()), list((w - g).elements())
    assert _leftovers_close(extra, missing), _diff(got, want)


def _diff(got, want) -> str:
    g, w = Counter(got), Counter(want)
    extra = list((g - w).elements())[:5]
    missing = list((w - g).elements())[:5]
    return f"rows spark={len(got)} duckdb={len(want)}\nonly in spark: {extra}\nonly in duckdb: {missing}"


def parse_json(text: str):
    return json.loads(text)
