from __future__ import annotations

import pytest

from croppanel.plans import reports as R
from tests.builders import stats_rows

STATES = [("A", 30), ("B", 20), ("C", 10), ("D", 10), ("E", 5)]


def _one_year(spark):
    return stats_rows(spark, [{"state_name": s, "rice_production": v, "wheat_production": v} for s, v in STATES])


def test_rank_ties_keep_more_rows(spark):
    out = R.rice_top_states_per_year(_one_year(spark))
    assert sorted(r.state_name for r in out.collect()) == ["A", "B", "C", "D"]


def test_top_k_breaks_ties_by_name(spark):
    out = R.top_states(_one_year(spark), "rice", 3)
    assert [r.state_name for r in out.collect()] == ["A", "B", "C"]


def test_shares_of_total_and_of_shown(spark):
    rows = _one_year(spark).unionByName(stats_rows(spark, [{"state_name": None, "wheat_production": 0}]))
    out = R.top_states_share(rows, "wheat", 2).collect()
    assert [r.state_name for r in out] == ["A", "B"]
    assert out[0].pct_of_total == pytest.approx(40.0) and out[1].pct_of_total == pytest.approx(26.6666667)
    assert out[0].pct_of_top == pytest.approx(60.0) and out[1].pct_of_top == pytest.approx(40.0)
    assert sum(r.pct_of_top for r in out) == pytest.approx(100.0)


def test_namesakes_merge(spark):
    rows = stats_rows(
        spark,
        [
            {"dist_code": 1, "dist_name": "X", "year": 1996, "groundnut_production": 5},
            {"dist_code": 2, "dist_name": "X", "year": 1996, "groundnut_production": 7},
        ],
    )
    out = R.groundnut_top_districts(rows).collect()
    assert [(r.districts, r.highest_groundnut_production) for r in out] == [("X", 12)]


def test_absent_year_is_empty_with_schema(spark):
    out = R.groundnut_all_districts(_one_year(spark))
    assert out.count() == 0
    assert out.columns == ["districts", "highest_groundnut_production"]


def test_ratio_of_sums(spark):
    rows = stats_rows(
        spark,
        [
            {"state_name": "A", "soyabean_production": 10, "soyabean_area": 1},
            {"state_name": "A", "soyabean_production": 10, "soyabean_area": 9},
            {"state_name": "B", "soyabean_production": 5, "soyabean_area": 0},
        ],
    )
    out = {r.state_name: r.soyabean_yield for r in R.soybean_efficiency(rows).collect()}
    assert out == {"A": 2.0, "B": None}


TWO_YEARS = [
    (1, "A", 100, 150),
    (2, "B", 0, 40),
    (3, "C", 200, 100),
    (4, "D", None, 900),
    (5, "E", 20000, 20201),
]


def _two_years(spark):
    rows = []
    for code, state, past, latest in TWO_YEARS:
        if past is not None:
            rows.append({"dist_code": code, "dist_name": state, "state_name": state, "year": 2012,
                         "wheat_yield": past, "oilseeds_production": past})
        rows.append({"dist_code": code, "dist_name": state, "state_name": state, "year": 2017,
                     "wheat_yield": latest, "oilseeds_production": latest})
    return stats_rows(spark, rows)


def test_yield_increase_needs_both_years(spark):
    out = R.wheat_yield_increase(_two_years(spark)).collect()
    assert [(r.dist_code, r.wheat_yield_increase) for r in out] == [(5, 201), (1, 50), (2, 40), (3, -100)]
    assert {(r.latest_year, r.past_year) for r in out} == {(2017, 2012)}


def test_growth_rate_rounds_half_up_and_nulls_zero_base(spark):
    out = [(r.state_name, r.growth_rate_percentage) for r in R.oilseed_growth_rate(_two_years(spark)).collect()]
    assert out == [("A", 50.0), ("E", 1.01), ("C", -50.0), ("B", None)]


def test_mean_rounds_half_away_from_zero(spark):
    rows = stats_rows(spark, [{"year": 2000, "maize_yield": v} for v in (1, 2, 2)] + [{"year": 2001, "maize_yield": None}])
    out = {r.year: r.avg_maize_yield for r in R.maize_yield_by_year(rows).collect()}
    assert out == {2000: 1.6667, 2001: None}


def test_listed_and_top_states_yearly(spark):
    rows = stats_rows(
        spark,
        [
            {"state_name": "Punjab", "year": 2000, "rice_production": 5, "wheat_production": 1},
            {"state_name": "Punjab ", "year": 2000, "rice_production": 50},
            {"state_name": None, "year": 2000, "rice_production": 500},
        ],
    )
    listed = R.wheat_rice_listed_states(rows).collect()
    assert [(r.state_name, r.total_wheat_production, r.total_rice_production) for r in listed] == [("Punjab", 1, 5)]
    top = R.wheat_rice_top_states(rows).collect()
    assert sorted(r.state_name for r in top) == ["Punjab", "Punjab "]


def test_yearly_growth_needs_previous_calendar_year(spark):
    rows = stats_rows(
        spark,
        [
            {"state_name": "A", "year": 2000, "cotton_production": 10},
            {"state_name": "A", "year": 2001, "cotton_production": 15},
            {"state_name": "A", "year": 2003, "cotton_production": 30},
            {"state_name": "B", "year": 2000, "cotton_production": 0},
            {"state_name": "B", "year": 2001, "cotton_production": 4},
        ],
    )
    out = {(r.state_name, r.year): r.growth_pct for r in R.cotton_top_states_yearly_growth(rows).collect()}
    assert out == {("A", 2000): None, ("A", 2001): 50.0, ("A", 2003): None, ("B", 2000): None, ("B", 2001): None}


def test_long_forms_keep_nulls(spark):
    rows = stats_rows(spark, [{"rice_area": None}, {}])
    long = R.panel_long_form(rows)
    assert long.count() == 84
    assert long.where("variable = 'rice_area' and value is null").count() == 1
    points = R.area_production_points(rows)
    assert points.count() == 6
