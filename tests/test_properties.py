"""Reports on random small tables agree with brute-force Python versions.

Tables are made up by Hypothesis: few states and years so that ties,
repeats and null keys are common.
"""

from __future__ import annotations

from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from croppanel.plans import reports as R
from tests.builders import stats_rows

STATE = st.sampled_from(["A", "B", "C", "D", "A ", None])
YEAR = st.sampled_from([2000, 2001, 2002, None])
VALUE = st.one_of(st.none(), st.integers(min_value=-1, max_value=20))
ROWS = st.lists(st.tuples(STATE, YEAR, VALUE), min_size=0, max_size=25)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _table(spark, rows):
    return stats_rows(spark, [{"state_name": s, "year": y, "rice_production": v} for s, y, v in rows])


@SETTINGS
@given(rows=ROWS)
def test_top_states_matches_brute_force(spark, rows):
    totals = defaultdict(int)
    for s, _, v in rows:
        if s is not None:
            totals[s] += v or 0
    expected = sorted(totals.items(), key=lambda kv: (-kv[1], kv[0]))[:3]
    got = [(r.state_name, r.rice_production) for r in R.top_states(_table(spark, rows), "rice", 3).collect()]
    assert got == expected


@SETTINGS
@given(rows=ROWS)
def test_rank_per_year_matches_brute_force(spark, rows):
    sums: dict[tuple, int | None] = {}
    for s, y, v in rows:
        key = (y, s)
        if v is None:
            sums.setdefault(key, None)
        else:
            sums[key] = (sums.get(key) or 0) + v
    expected = set()
    for year in {y for y, _ in sums}:
        group = [(s, t) for (y, s), t in sums.items() if y == year]
        for s, t in group:
            rank = 1 + sum(1 for _, u in group if u is not None and (t is None or u > t))
            if rank <= 3:
                expected.add((year, s, t))
    got = {tuple(r) for r in R.top_states_per_year(_table(spark, rows), "rice", 3).collect()}
    assert got == expected


@SETTINGS
@given(rows=st.lists(st.tuples(STATE, st.sampled_from([2012, 2017]), VALUE), min_size=1, max_size=20))
def test_growth_rate_matches_exact_fractions(spark, rows):
    from fractions import Fraction

    table = stats_rows(spark, [{"state_name": s, "year": y, "oilseeds_production": v} for s, y, v in rows])
    years = {y for _, y, _ in rows}
    got = {r.state_name: r.growth_rate_percentage for r in R.production_growth_rate(table, "oilseeds", 5, 100).collect()}
    if years != {2012, 2017}:
        return
    for state in {s for s, _, _ in rows}:
        ys = {y for s, y, _ in rows if s == state}
        if ys != {2012, 2017}:
            assert state not in got
            continue
        def total(year):
            vals = [v for s, y, v in rows if s == state and y == year and v is not None]
            return sum(vals) if vals else None
        latest, past = total(2017), total(2012)
        if latest is None or past is None or past == 0:
            assert got[state] is None
        else:
            exact = Fraction((latest - past) * 100, past)
            sign = 1 if exact >= 0 else -1
            rounded = sign * ((abs(exact) * 100 * 2 + 1) // 2) / 100
            assert got[state] == float(rounded)
