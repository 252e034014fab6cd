"""Queries without an exact answer, checked against brute force on the sf0.01 tables."""

from __future__ import annotations

import math
from collections import defaultdict

from croppanel.plans import jobs
from croppanel.sources.tables import read_raw, read_stats


def test_distinct_estimates_within_ten_percent(spark, sf001):
    raw = read_raw(spark, sf001)
    rows = raw.collect()
    out = {r.column: r for r in jobs.approx_distinct_counts(spark, sf001).collect()}
    for name in raw.columns:
        values = [r[name] for r in rows]
        present = {("NaN" if isinstance(v, float) and math.isnan(v) else v) for v in values if v is not None}
        est = out[name]
        assert est.exact_nulls == sum(v is None for v in values), name
        assert abs(est.distinct_estimate - len(present)) <= 0.1 * len(present), name


def _check_interval(values, mean, low, high):
    n = len(values)
    assert math.isclose(mean, sum(values) / n, rel_tol=1e-9, abs_tol=1e-9)
    if n == 1:
        assert low == high == values[0]
    elif n < 30:
        assert min(values) <= low <= mean <= high <= max(values)
    else:
        s = math.sqrt(sum((v - mean) ** 2 for v in values) / (n - 1))
        h = 1.96 * s / math.sqrt(n)
        assert abs(low - (mean - h)) <= 0.35 * h and abs(high - (mean + h)) <= 0.35 * h


def test_mean_trend_intervals_hold_their_error_bounds(spark, sf001):
    stats = read_stats(spark, sf001)
    series = ["rice_production", "wheat_production"]
    groups = defaultdict(list)
    for r in stats.select("year", *series).collect():
        if r.year is None:
            continue
        for c in series:
            if r[c] is not None:
                groups[(r.year, c)].append(float(r[c]))
    out = jobs.rice_wheat_mean_trend(spark, sf001).collect()
    assert {(r.year, r.series) for r in out} == set(groups)
    for r in out:
        _check_interval(groups[(r.year, r.series)], r.mean, r.ci_low, r.ci_high)


def test_season_mean_names_its_columns(spark, sf001):
    out = jobs.sorghum_season_mean(spark, sf001)
    assert out.columns == ["year", "Season", "Production", "ci_low", "ci_high"]
    assert {r.Season for r in out.collect()} == {"kharif_sorghum_production", "rabi_sorghum_production"}
