"""Every job that has reference SQL returns the same rows as DuckDB running it.

Runs on the sf0.01 tables and on the small odd tables with nulls, NaN,
repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from croppanel.plans import jobs
from croppanel.plans.sql import reference_sql
from tests.compare import assert_same_rows

SQL = reference_sql()
# Float statistics computed in a different order by each engine.
LOOSE = {"describe_numeric", "district_area_production_correlation", "area_yield_correlation",
         "area_production_correlation", "area_production_fit", "crop_area_comparison",
         "state_yield_comparison", "state_yield_long", "district_yield_trend"}
JOB_NAMES = sorted(n for n in SQL if hasattr(jobs, n))


@pytest.mark.parametrize("name", JOB_NAMES)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    df = getattr(jobs, name)(spark, data_dir)
    assert_same_rows(df, data_dir, SQL[name], digits=7 if name in LOOSE else 12)
