from __future__ import annotations

import datetime
import math

import pytest

from croppanel.operators import profiling


def test_describe_interpolates_quartiles(spark):
    df = spark.createDataFrame([(float(v), v) for v in (1, 2, 3, 10)] + [(math.nan, None)], "x double, n long")
    out = {r.column: r for r in profiling.describe(df).collect()}
    x = out["x"]
    assert x["count"] == 4 and (x.p25, x.p50, x.p75) == (1.75, 2.5, 4.75)
    assert (x.min, x.max, x.mean) == (1.0, 10.0, 4.0)
    assert out["n"]["count"] == 4


def test_describe_of_an_empty_column(spark):
    df = spark.createDataFrame([(None,), (None,)], "x double")
    row = profiling.describe(df).first()
    assert row["count"] == 0 and row.mean is None and row.p50 is None and row.std is None


def test_approx_describe_is_within_rank_error(spark):
    df = spark.range(0, 10_001).selectExpr("cast(id as double) as x")
    row = profiling.approx_describe(df).first()
    assert abs(row.p50 - 5000) <= 100 and abs(row.p25 - 2500) <= 100
    assert row["count"] == 10_001 and row.min == 0.0 and row.max == 10_000.0


@pytest.mark.parametrize("limit", [0, profiling.MAX_BROADCAST])
@pytest.mark.parametrize("bits", [1, 64])
def test_duplicates_count_nan_and_null_as_equal_even_if_fingerprints_collide(spark, monkeypatch, bits, limit):
    monkeypatch.setattr(profiling, "MAX_BROADCAST", limit)
    rows = [(1, math.nan, None)] * 3 + [(1, 2.0, "a"), (1, 2.0, "a "), (None, 0.0, "1"), (1, 0.0, None), (1, -0.0, None)]
    df = spark.createDataFrame(rows, "fingerprint long, n double, c string")
    assert profiling.duplicate_count(df, bits).first().duplicate_rows == 3
    assert profiling.duplicate_count(df.limit(0), bits).first().duplicate_rows == 0


def test_null_counts_treat_nan_as_missing(spark):
    df = spark.createDataFrame([(None, math.nan), (1, 2.0)], "a long, b double")
    out = {r.column: r.missing for r in profiling.null_counts(df).collect()}
    assert out == {"a": 1, "b": 1, None: 2}


def test_distinct_values_as_text(spark):
    ts = datetime.datetime(2018, 3, 30, 3, 50, 31)
    rows = [(2.0, 1, ts, "x"), (12345.67, 1, ts, "x "), (-1.0, None, ts, None), (math.nan, 2, ts, "x"), (1e7, 2, ts, "x")]
    df = spark.createDataFrame(rows, "d double, i long, t timestamp, s string")
    out = {(r.column, r.value): r.rows for r in profiling.distinct_values(df).collect()}
    assert {v for c, v in out if c == "d"} == {"2.0", "12345.67", "-1.0", "NaN", "10000000.0"}
    assert out[("i", None)] == 1 and out[("i", "2")] == 2
    assert out[("t", "2018-03-30 03:50:31")] == 5
    assert out[("s", "x")] == 3 and out[("s", "x ")] == 1 and out[("s", None)] == 1


def test_negative_reports(spark):
    df = spark.createDataFrame([(-1.0, 0.0), (math.nan, None), (-2.0, 1.0)], "a double, b double")
    counts = {r.column: r.negatives for r in profiling.negative_counts(df, ["a", "b"]).collect()}
    assert counts == {"a": 2, "b": 0, None: 2}
    assert [r.column for r in profiling.negative_columns(df, ["a", "b"]).collect()] == ["a"]


def test_approx_distinct_counts(spark):
    df = spark.range(0, 5000).selectExpr("id", "cast(id % 100 as double) as d", "if(id % 2 = 0, null, 'x') as s")
    out = {r.column: r for r in profiling.approx_distinct_counts(df).collect()}
    assert abs(out["id"].distinct_estimate - 5000) <= 500
    assert abs(out["d"].distinct_estimate - 100) <= 10
    assert out["s"].exact_nulls == 2500 and out["s"].distinct_estimate == 1


def test_approx_describe_agrees_with_exact(spark, sf001):
    from croppanel.sources.tables import read_raw

    raw = read_raw(spark, sf001)
    exact = {r.column: r for r in profiling.describe(raw).collect()}
    approx = {r.column: r for r in profiling.approx_describe(raw).collect()}
    assert set(exact) == set(approx)
    for name, a in approx.items():
        e = exact[name]
        assert a["count"] == e["count"] and a["min"] == e["min"] and a["max"] == e["max"]
        for field in ("mean", "std"):
            if e[field] is None:
                assert a[field] is None
            else:
                assert math.isclose(a[field], e[field], rel_tol=1e-9, abs_tol=1e-12), (name, field)
        values = sorted(
            v for (v,) in raw.select(name).collect() if v is not None and not (isinstance(v, float) and math.isnan(v))
        )
        n = len(values)
        for p, q in ((0.25, a.p25), (0.5, a.p50), (0.75, a.p75)):
            assert q in values
            lo = values.index(q)
            hi = n - 1 - values[::-1].index(q)
            assert lo - 0.01 * n <= p * n <= hi + 1 + 0.01 * n, (name, p)


def test_quartiles_do_not_depend_on_the_sketch(spark, sf001):
    from croppanel.sources.tables import read_raw

    raw = read_raw(spark, sf001)
    cols = profiling.numeric_columns(raw)
    every_value = {r._pos: r for r in profiling.exact_quartiles(raw, cols, accuracy=10**6).collect()}
    for accuracy in (20, 700):
        bracketed = {r._pos: r for r in profiling.exact_quartiles(raw, cols, accuracy=accuracy).collect()}
        for k, r in every_value.items():
            for f in ("count", "min", "max", "_q0", "_q1", "_q2"):
                assert r[f] == bracketed[k][f], (k, f)


def test_quartiles_of_values_that_mostly_tie(spark):
    values = [0.0] * 700 + [float(k) for k in range(1, 300)] + [1e300]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    row = profiling.exact_quartiles(df, ["v"], accuracy=25).first()
    assert (row._q0, row._q1, row._q2) == (0.0, 0.0, 50.25)
