"""Checks on deliveries, shares, rankings and the dashboard, against results worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from croppanel.operators.cleaning import clean_lines
from croppanel.operators.growth import growth_outliers
from croppanel.plans import jobs
from croppanel.plans import reports as R
from croppanel.plans.dashboard import dashboard, publish_dashboard
from tests.builders import stats_rows


def test_shares_include_rows_without_a_state(spark):
    rows = stats_rows(spark, [{"state_name": s, "rice_production": v} for s, v in (("A", 30), ("B", 20), (None, 25))])
    out = {(r.crop, r.state_name): (r.production, r.pct_of_total) for r in R.state_crop_share_by_year(rows).collect()}
    assert len(out) == 28 and out["rice", "A"] == (30, 40.0) and out["rice", "B"][1] == pytest.approx(80 / 3)
    assert out["wheat", "A"] == (0, None)


def test_ranking_shares_ranks_and_skips_missing_yields(spark):
    values = [(1, 30, 10), (2, 20, 5), (3, 20, 0), (4, 10, None), (None, 99, 1)]
    rows = stats_rows(spark, [{"dist_code": d, "rice_production": p, "rice_area": a} for d, p, a in values])
    out = R.district_crop_ranking(rows).where("crop = 'rice'").orderBy("dist_code").collect()
    assert [(r.production_rank, r.yield_rank) for r in out] == [(1, 2), (2, 1), (2, None), (4, None)]


def test_dashboard_lists_reports_in_display_order(spark, tmp_path):
    rows = stats_rows(spark, [{"state_name": s, "rice_production": v, "year": 1996} for s, v in (("A", 5), ("B", 20), ("C", 20))])
    top = dashboard(rows).where("report = 'top_rice_states'").orderBy("position").collect()
    assert [(r.position, r.year, r.name, r.series, r.value, r.label) for r in top] == [
        (1, None, "B", "rice_production", 20.0, "20"),
        (2, None, "C", "rice_production", 20.0, "20"),
        (3, None, "A", "rice_production", 5.0, "5"),
    ]
    publish_dashboard(rows, "dashboard_test", str(tmp_path / "first"))
    again = publish_dashboard(rows.where("state_name = 'A'"), "dashboard_test", str(tmp_path / "second"))
    assert again.where("report = 'top_rice_states'").count() == 1 and again.select("report").distinct().count() > 15


def test_sql_text_runs_and_a_failing_one_is_reported(spark, sf001):
    counted = jobs.run_sql_text(spark, sf001, "SELECT COUNT(*) AS n FROM district_crop_stats").first().n
    extract = jobs.run_sql_text(spark, sf001)
    assert extract.count() == counted and len(extract.columns) == 22
    with pytest.raises(AnalysisException) as failure:
        jobs.run_sql_text(spark, sf001, "SELECT no_such_column FROM district_crop_stats")
    assert "SELECT no_such_column" in failure.value.__notes__[0]
