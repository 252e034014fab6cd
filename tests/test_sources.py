from __future__ import annotations

import uuid

import pytest

from croppanel.operators import cleaning
from croppanel.operators.growth import FILE_ORDER, add_growth
from croppanel.schema import PANEL_COLUMNS
from croppanel.sources.catalog import load_stats_table
from tests.builders import raw_rows, stats_rows


def test_load_rejects_rows_beyond_the_table_limits(spark, scratch_dir):
    # Made-up over-long name and out-of-range measure.
    lines = raw_rows(
        spark,
        [
            {"dist_code": 1, "dist_name": "n" * 256},
            {"dist_code": 2, "rice_area": 3_000_000_000.0},
            {"dist_code": 3, "dist_name": "m" * 255},
        ],
    )
    panel = cleaning.clean_panel(lines)
    table = f"stats_{uuid.uuid4().hex[:8]}"
    result = load_stats_table(spark, panel, table, scratch_dir + "/t", scratch_dir + "/r")
    assert sorted(r.dist_code for r in result.loaded.collect()) == [3]
    reasons = {r.dist_code: r.reason for r in result.rejected.collect()}
    assert reasons == {1: "dist_name longer than 255 characters", 2: "rice_area out of int range"}
    assert dict(result.loaded.dtypes)["rice_area"] == "int"
    assert result.loaded.columns == list(PANEL_COLUMNS)


def test_failed_insert_leaves_table_unchanged(spark, scratch_dir):
    table = f"stats_{uuid.uuid4().hex[:8]}"
    load_stats_table(spark, cleaning.clean_panel(raw_rows(spark, [{"dist_code": 1}])), table, scratch_dir + "/t", scratch_dir + "/r")
    too_long = stats_rows(spark, [{"dist_name": "z" * 300}])
    with pytest.raises(Exception):
        too_long.write.insertInto(table)
    assert [r.dist_code for r in spark.table(table).collect()] == [1]


def test_load_skips_nan_lines_under_any_plan(spark, scratch_dir):
    # Made-up lines: NaN and negative cells on lines that cleaning drops.
    import math

    spark.conf.set("spark.sql.codegen.hugeMethodLimit", "8000")
    try:
        lines = raw_rows(spark, [{"dist_code": 1, "rice_area": math.nan}, {"dist_code": 2, "wheat_area": -1.0}, {"dist_code": 3}])
        table = f"stats_{uuid.uuid4().hex[:8]}"
        result = load_stats_table(spark, cleaning.clean_panel(lines), table, scratch_dir + "/t", scratch_dir + "/r")
        assert [r.dist_code for r in result.loaded.collect()] == [3]
        assert result.rejected.count() == 0
    finally:
        spark.conf.unset("spark.sql.codegen.hugeMethodLimit")


def test_run_sql_with_parameters(spark):
    from croppanel.sources.sql import run_sql

    stats = stats_rows(spark, [{"year": 2000, "rice_production": 5}, {"year": 2001, "rice_production": 7}])
    out = run_sql(spark, stats, "SELECT SUM(rice_production) AS s FROM agri WHERE year >= :since", args={"since": 2001})
    assert out.first().s == 7
