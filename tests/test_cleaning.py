from __future__ import annotations

import math

from pyspark.sql import functions as F

from croppanel.operators import cleaning
from croppanel.schema import MEASURES, PANEL_COLUMNS
from tests.builders import raw_rows, stats_rows

DIRTY = [
    {"dist_code": 1, "rice_area": 2.7, "cotton_yield": 10.0, "other_area": 0.0},
    {"dist_code": 1, "rice_area": 2.7, "cotton_yield": 10.0, "other_area": 0.0},
    {"dist_code": 2, "rice_area": 0.9, "cotton_yield": 10.0, "other_area": -1.0},
    {"dist_code": 3, "rice_area": -1.0, "cotton_yield": -1.0, "other_area": 0.0},
    {"dist_code": 3, "rice_area": -1.0, "cotton_yield": -1.0, "other_area": 0.0},
    {"dist_code": 4, "rice_area": -0.4, "cotton_yield": 10.0, "other_area": 0.0},
    {"dist_code": 5, "rice_area": None, "cotton_yield": 10.0, "other_area": 0.0},
    {"dist_code": 6, "rice_area": math.nan, "cotton_yield": 10.0, "other_area": 0.0},
    {"dist_code": 7, "rice_area": 1.0, "state_name": None, "dist_name": None},
]


def test_clean_panel_keeps_truncates_and_never_merges(spark):
    raw = raw_rows(spark, DIRTY)
    clean = cleaning.clean_panel(raw)
    assert clean.columns == list(PANEL_COLUMNS)
    got = sorted((r.dist_code, r.rice_area, r.cotton_yield) for r in clean.collect())
    assert got == [(1, 2, 10), (1, 2, 10), (2, 0, 10), (7, 1, 0)]
    assert dict(clean.dtypes)["rice_area"] == "bigint"


def test_cleaning_again_changes_nothing(spark):
    clean = cleaning.clean_panel(raw_rows(spark, DIRTY))
    again = cleaning.clean_panel(clean.withColumns({m: F.col(m).cast("double") for m in MEASURES}))
    assert sorted(again.collect()) == sorted(clean.collect())


def test_row_accounting_counts_both_reasons(spark):
    row = cleaning.row_accounting(raw_rows(spark, DIRTY)).first()
    assert (row.input_rows, row.kept_rows, row.dropped_rows) == (9, 4, 5)
    assert row.dropped_negative == 3
    assert row.dropped_missing == 2


def test_fill_missing_and_complete_rows(spark):
    stats = stats_rows(spark, [{"rice_area": None, "wheat_yield": -1}, {"dist_name": None}, {}])
    filled = cleaning.fill_missing_measures(stats).collect()
    assert sorted(r.rice_area for r in filled) == [0, 0, 0]
    assert sorted(r.wheat_yield for r in filled) == [-1, 0, 0]
    assert [r.dist_name for r in filled].count(None) == 1
    assert cleaning.complete_rows(stats).count() == 1
