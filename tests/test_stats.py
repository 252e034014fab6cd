from __future__ import annotations

import math

import pytest

from croppanel.operators.stats import bootstrap_mean
from croppanel.plans import reports as R
from tests.builders import stats_rows


def _pairs(spark, pairs, crop="rice"):
    return stats_rows(spark, [{f"{crop}_area": x, f"{crop}_production": y, f"{crop}_yield": y} for x, y in pairs])


def test_exact_line(spark):
    rows = _pairs(spark, [(1, 3), (2, 5), (3, 7)])
    fit = {r.crop: r for r in R.area_production_fit(rows).collect()}
    assert fit["rice"].n == 3
    assert fit["rice"].slope == pytest.approx(2.0) and fit["rice"].intercept == pytest.approx(1.0)
    corr = {r.crop: r.correlation for r in R.area_production_correlation(rows).collect()}
    assert corr["rice"] == pytest.approx(1.0)


def test_constant_area_gives_null_not_error(spark):
    rows = _pairs(spark, [(1, 2), (1, 3), (1, 5)])
    fit = {r.crop: r for r in R.area_production_fit(rows).collect()}
    assert fit["rice"].slope is None and fit["rice"].intercept is None
    corr = {r.crop: r.correlation for r in R.area_production_correlation(rows).collect()}
    assert corr["rice"] is None and corr["wheat"] is None
    per_district = R.district_area_production_correlation(rows).first()
    assert per_district.rice_r is None


def test_a_missing_cell_removes_the_row_for_all_crops(spark):
    rows = stats_rows(spark, [{"rice_area": 1, "rice_production": 1, "maize_area": None}, {"rice_area": 2, "rice_production": 2}])
    fit = {r.crop: r.n for r in R.area_production_fit(rows).collect()}
    assert fit == {"rice": 1, "wheat": 1, "maize": 1}


def test_area_yield_correlation_per_crop(spark):
    rows = _pairs(spark, [(1, 3), (2, 5), (3, 7)], crop="cotton")
    out = {r.crop: (r.n, r.correlation) for r in R.area_yield_correlation(rows).collect()}
    assert out["cotton"][0] == 3 and out["cotton"][1] == pytest.approx(1.0)
    assert out["rice"] == (3, None)


def test_bootstrap_bounds_and_repeatability(spark):
    rows = []
    for i in range(200):
        rows.append({"year": 2000, "rice_production": (i * 37) % 101})
    rows += [{"year": 2001, "rice_production": 7}]
    rows += [{"year": 2002, "rice_production": v} for v in (1, 5, 9, 9, 20)]
    rows += [{"year": 2003, "rice_production": None}]
    stats = stats_rows(spark, rows)
    out = {r.year: r for r in bootstrap_mean(stats, ["year"], ["rice_production"], replicates=400).collect()}
    assert set(out) == {2000, 2001, 2002}
    assert out[2001].ci_low == out[2001].ci_high == 7.0
    assert 1 <= out[2002].ci_low <= out[2002].mean <= out[2002].ci_high <= 20
    big = out[2000]
    values = [(i * 37) % 101 for i in range(200)]
    mean = sum(values) / len(values)
    sd = math.sqrt(sum((v - mean) ** 2 for v in values) / (len(values) - 1))
    h = 1.96 * sd / math.sqrt(len(values))
    assert abs(big.ci_low - (mean - h)) <= 0.35 * h and abs(big.ci_high - (mean + h)) <= 0.35 * h
    again = {r.year: r for r in bootstrap_mean(stats, ["year"], ["rice_production"], replicates=400).collect()}
    assert again[2000].ci_low == big.ci_low and again[2000].ci_high == big.ci_high
    other = {r.year: r for r in bootstrap_mean(stats, ["year"], ["rice_production"], replicates=400, seed=7).collect()}
    assert other[2000].ci_low != big.ci_low


def test_bootstrap_treats_copies_as_separate_rows(spark):
    one = stats_rows(spark, [{"year": 2000, "rice_production": v} for v in range(10)])
    doubled = stats_rows(spark, [{"year": 2000, "rice_production": v} for v in list(range(10)) * 2])
    a = bootstrap_mean(one, ["year"], ["rice_production"], replicates=500).first()
    b = bootstrap_mean(doubled, ["year"], ["rice_production"], replicates=500).first()
    assert a.mean == b.mean == 4.5
    assert (b.ci_high - b.ci_low) < (a.ci_high - a.ci_low)


def test_fit_band_brackets_the_line(spark):
    from croppanel.operators.stats import linear_fit_band

    rows = [("a", float(x), 2.0 * x + 1 + ((x * 7) % 5 - 2)) for x in range(60)] + [("flat", 3.0, 1.0), ("flat", 3.0, 2.0)]
    pairs = spark.createDataFrame(rows, "g string, x double, y double")
    out = linear_fit_band(pairs, ["g"], "x", "y", points=11, replicates=300).collect()
    a = sorted((r for r in out if r.g == "a"), key=lambda r: r.x)
    assert len(a) == 11 and a[0].x == 0.0 and a[-1].x == 59.0
    for r in a:
        assert r.ci_low <= r.fit <= r.ci_high
        assert abs(r.fit - (2.0 * r.x + 1)) < 2.0
    assert all(r.fit is None for r in out if r.g == "flat")
    again = sorted((r for r in linear_fit_band(pairs, ["g"], "x", "y", points=11, replicates=300).collect() if r.g == "a"), key=lambda r: r.x)
    assert [r.ci_low for r in again] == [r.ci_low for r in a]


def test_more_copies_draw_no_more_weights_and_have_no_limit(spark):
    # A million copies of each of two values: the interval of a mean of two million rows.
    rows = spark.range(2_000_000).selectExpr("2000 as year", "cast(id % 2 as double) as v")
    out = bootstrap_mean(rows, ["year"], ["v"], replicates=400).first()
    half = 1.96 * 0.5 / math.sqrt(2_000_000)
    assert out.n == 2_000_000 and out.mean == 0.5
    assert abs(out.ci_low - (0.5 - half)) <= 0.35 * half and abs(out.ci_high - (0.5 + half)) <= 0.35 * half


def test_band_from_small_bags_agrees_with_one_from_all_rows(spark):
    from croppanel.operators.stats import linear_fit_band

    # Made-up points around a line, with a spread that grows along it.
    pairs = spark.range(20_000).selectExpr("'a' as g", "id % 100 as x", "3 * (id % 100) + (1 + id % 100) * (pmod(xxhash64(id), 1001) - 500) / 500 as y")
    bagged, whole = ({r.x: r for r in linear_fit_band(pairs, ["g"], "x", "y", points=5, **how).collect()} for how in ({}, {"bags": 1}))
    assert len(bagged) == len(whole) == 5
    for x, r in whole.items():
        half = (r.ci_high - r.ci_low) / 2
        assert bagged[x].fit == r.fit and r.ci_low < r.fit < r.ci_high
        assert abs(bagged[x].ci_low - r.ci_low) < 0.25 * half and abs(bagged[x].ci_high - r.ci_high) < 0.25 * half
