from __future__ import annotations

import pytest

from croppanel.operators.headers import check_headers, normalize_headers, normalize_names
from croppanel.schema import PANEL_COLUMNS

EXAMPLES = [
    ("PEARL MILLET YIELD (Kg per ha)", "pearl_millet_yield"),
    (" Dist Code ", "dist_code"),
    ("A (x) B (y)", "a"),
    ("A  B", "a__b"),
    ("RICE AREA  (1000 ha) ", "rice_area"),
    ("A ( b", "a_(_b"),
    ("﻿Dist Code", "﻿dist_code"),
]


def test_normalize_headers_in_spark(spark):
    df = spark.createDataFrame([("f", i + 1, h) for i, (h, _) in enumerate(EXAMPLES)], "source_file string, position int, header string")
    got = [r.normalized for r in normalize_headers(df).orderBy("position").collect()]
    assert got == [want for _, want in EXAMPLES]


def test_normalize_names_matches_and_rejects_collisions():
    assert normalize_names([h for h, _ in EXAMPLES]) == [want for _, want in EXAMPLES]
    with pytest.raises(ValueError):
        normalize_names(["A (x)", "A (y)"])


def test_check_headers_reports_missing_and_colliding(spark):
    good = [" Dist Code ", "Year", "State Name", "Dist Name"] + [
        f"{c.replace('_', ' ').upper()} (unit)" for c in PANEL_COLUMNS[4:]
    ]
    bad = ["﻿Dist Code"] + good[1:] + ["RICE AREA (ha)"]
    rows = [("good.csv", i + 1, h) for i, h in enumerate(good)] + [("bad.csv", i + 1, h) for i, h in enumerate(bad)]
    df = spark.createDataFrame(rows, "source_file string, position int, header string")
    out = {r.source_file: r for r in check_headers(df).collect()}
    assert out["good.csv"].valid and out["good.csv"].missing == [] and out["good.csv"].colliding == []
    assert out["good.csv"].n_headers == 46
    assert not out["bad.csv"].valid
    assert out["bad.csv"].missing == ["dist_code"]
    assert out["bad.csv"].colliding == ["rice_area"]
