"""Small hand-built tables for tests.  All names and numbers are made up."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from croppanel.schema import MEASURES

RAW_SCHEMA = (
    "dist_code bigint, year int, state_code bigint, state_name string, dist_name string, "
    + ", ".join(f"{m} double" for m in MEASURES)
    + ", other_area double, source_file string, line_no bigint, loaded_at timestamp"
)
STATS_SCHEMA = "dist_code bigint, year int, state_name string, dist_name string, " + ", ".join(
    f"{m} int" for m in MEASURES
)
LOADED = datetime.datetime(2018, 3, 1, 12, 0, 0)


def raw_rows(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Raw delivery lines; unspecified measures are 0, lines numbered from 2."""
    out = []
    for i, r in enumerate(rows):
        out.append(
            (
                r.get("dist_code", 1),
                r.get("year", 2000),
                r.get("state_code", 1),
                r.get("state_name", "S"),
                r.get("dist_name", "D"),
                *[float(r[m]) if m in r and r[m] is not None else (None if m in r else 0.0) for m in MEASURES],
                r.get("other_area", 0.0),
                r.get("source_file", "f1.csv"),
                r.get("line_no", i + 2),
                r.get("loaded_at", LOADED),
            )
        )
    return spark.createDataFrame(out, RAW_SCHEMA)


def stats_rows(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Statistics-table rows; unspecified measures are 0 unless given as None."""
    out = []
    for r in rows:
        out.append(
            (
                r.get("dist_code", 1),
                r.get("year", 2000),
                r.get("state_name", "S"),
                r.get("dist_name", "D"),
                *[r.get(m, 0) for m in MEASURES],
            )
        )
    return spark.createDataFrame(out, STATS_SCHEMA)
