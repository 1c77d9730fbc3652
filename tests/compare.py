"""Order-free comparison of a Spark result with rows from DuckDB."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("incidents", "districts", "stations", "report_files", "saved_runs", "tips")


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v.asDict().values())
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalize(rows, digits: int = 6) -> list:
    return sorted((tuple(_norm(x, digits) for x in r) for r in rows), key=repr)


def _close(a, b, tol: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, folder: str, sql: str, digits: int = 6) -> None:
    """Same rows in any order; floats equal within 1e-9 after pairing rows by a coarser rounding."""
    cols, expected = duck_rows(folder, sql)
    got = spark_df.select(*cols).collect()
    a = sorted(((normalize([r], 4)[0], normalize([r], 12)[0]) for r in got), key=lambda p: repr(p[0]))
    b = sorted(((normalize([r], 4)[0], normalize([r], 12)[0]) for r in expected), key=lambda p: repr(p[0]))
    assert len(a) == len(b), f"{len(a)} rows from Spark, {len(b)} expected"
    diff = [(x[1], y[1]) for x, y in zip(a, b) if not _close(x[1], y[1], 1e-9)]
    assert not diff, f"first differences: {diff[:3]}"
