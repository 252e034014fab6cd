"""Helpers to compare Spark results with DuckDB results as multisets."""

from __future__ import annotations

import datetime
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("district_crop_raw", "district_crop_stats", "source_headers")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, Decimal):
        return _norm(float(v), digits)
    if isinstance(v, datetime.datetime):
        return v.timestamp()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalized(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def _sort_key(row: tuple) -> tuple:
    return tuple((v is None, str(type(v)), v if not isinstance(v, float) else round(v, 3)) for v in row)


def _close(x, y, rel: float) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=rel, abs_tol=1e-9)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(p, q, rel) for p, q in zip(x, y))
    return x == y


def _match_with_tolerance(a: Counter, b: Counter, rel: float) -> bool:
    left = sorted(a.elements(), key=_sort_key)
    right = sorted(b.elements(), key=_sort_key)
    return len(left) == len(right) and all(_close(x, y, rel) for x, y in zip(left, right))


def assert_same_rows(spark_df, data_dir: str, sql: str, digits: int = 9) -> None:
    names, expected = duckdb_rows(data_dir, sql)
    got = spark_df.collect()
    assert [n.lower() for n in spark_df.columns] == [n.lower() for n in names], (spark_df.columns, names)
    a, b = normalized(got, digits), normalized(expected, digits)
    if a != b and not _match_with_tolerance(normalized(got, 15), normalized(expected, 15), 10.0 ** (1 - digits)):
        only_spark = list((a - b).items())[:5]
        only_duck = list((b - a).items())[:5]
        raise AssertionError(
            f"{len(got)} vs {len(expected)} rows; only in Spark: {only_spark}; only in DuckDB: {only_duck}"
        )
