"""Row-set comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("charts", "track_meta", "extra_audio", "genre_rules", "keyword_rules", "raw_feed")


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def compare_rows(spark_rows, duck_rows, columns, rel=1e-9, abs_=1e-9):
    """Return a list of mismatch descriptions (empty when equal as multisets)."""
    def key(r):
        return tuple("" if x is None else (round(x, 6) if isinstance(x, float) else str(x)) for x in r)

    a = sorted((tuple(_norm(x) for x in r) for r in spark_rows), key=key)
    b = sorted((tuple(_norm(x) for x in r) for r in duck_rows), key=key)
    problems = []
    if len(a) != len(b):
        problems.append(f"row count {len(a)} != {len(b)}")
    for ra, rb in zip(a, b):
        for c, x, y in zip(columns, ra, rb):
            if not _close(x, y, rel, abs_):
                problems.append(f"{c}: {x!r} != {y!r} in {ra} vs {rb}")
                break
        if len(problems) > 5:
            break
    return problems
