"""Composite growth columns and row positions over the clean panel.

For crop ``c`` the growth of a row against the previous row is

    g(cur, prev) = (cur - prev) / prev * 100, or 0 when prev is 0
    m            = (g(area) + g(production) + g(yield)) / 3      (always over 3)
    c_growth     = rint(rint(m * 100) / 100)                    (half to even, twice)

in double precision; the first row of a sequence gets 0.

Two notions of "previous row" are offered:

* ``file``: the previous clean row in delivery order ``(source_file,
  line_no)``, crossing districts, year gaps and files.  This reproduces a
  positional comparison over the file as delivered.
* ``district``: the same district's previous clean row, ordered by
  ``(year, loaded_at, source_file, line_no)``, which is true within-district
  growth.

Identical repeated lines are adjacent in both orders, so every copy after
the first compares with an identical row and gets growth 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from croppanel.functions.expressions import pct_change_or_zero, round_half_even
from croppanel.operators.ordering import HAS_PREVIOUS, lag_in_order, position_in_order, previous_name
from croppanel.schema import CROPS, GROWTH_COLUMNS, MEASURES, METRICS, PANEL_COLUMNS, measure

FILE_ORDER = "file"
DISTRICT_ORDER = "district"


def crop_growth(crop: str) -> Column:
    """Composite growth of ``crop`` from the current and ``_prev_`` measures."""
    terms = [
        pct_change_or_zero(F.col(measure(crop, m)), F.col(previous_name(measure(crop, m)))) for m in METRICS
    ]
    mean = (terms[0] + terms[1] + terms[2]) / 3
    return round_half_even(round_half_even(mean, 2)).cast("bigint")


def add_growth(clean: DataFrame, order: str = FILE_ORDER, parts: int | None = None) -> DataFrame:
    """The 46 clean columns plus one ``{crop}_growth`` column per crop.

    ``clean`` holds clean panel rows with ``source_file`` and ``line_no``
    (and ``loaded_at`` for district order).  Different lines that share a
    position are ordered by their content.  The rows are sorted in ``parts``
    parts, which has no influence on the result.
    """
    if order == FILE_ORDER:
        sequence, line = [], ["source_file", "line_no", *PANEL_COLUMNS]
    elif order == DISTRICT_ORDER:
        sequence, line = ["dist_code"], ["year", "loaded_at", "source_file", "line_no", *PANEL_COLUMNS[2:]]
    else:
        raise ValueError(f"unknown order {order!r}; use {FILE_ORDER!r} or {DISTRICT_ORDER!r}")

    lines = clean.select(*dict.fromkeys([*sequence, *line]))
    lagged = lag_in_order(lines, list(MEASURES), line, partition_by=sequence, parts=parts)
    return lagged.select(
        *PANEL_COLUMNS,
        *[
            F.when(F.col(HAS_PREVIOUS), crop_growth(crop)).otherwise(F.lit(0).cast("bigint")).alias(g)
            for crop, g in zip(CROPS, GROWTH_COLUMNS)
        ],
    )


def row_positions(clean: DataFrame, parts: int | None = None) -> DataFrame:
    """Number clean rows 0, 1, 2, ... in ``(source_file, line_no)`` order.

    Output columns: ``row_index, dist_code, year, source_file, line_no``.
    Copies of a line get consecutive positions.
    """
    keys = ["source_file", "line_no", "dist_code", "year"]
    placed = position_in_order(clean.select(*keys), keys, "row_index", parts)
    return placed.select("row_index", "dist_code", "year", "source_file", "line_no")


def growth_outliers(panel: DataFrame, spread: float = 3.0) -> DataFrame:
    """Growths further than ``spread`` quartile ranges outside a district's quartiles.

    ``panel`` holds one clean row per district-year with ``source_file`` and
    ``line_no``.  Growth compares a row with the district's previous year in
    the panel, across gaps.  Windows hold one district's history.
    """
    history = Window.partitionBy("dist_code").orderBy("year")
    paired = panel.select(
        "dist_code",
        "year",
        "source_file",
        "line_no",
        *MEASURES,
        F.row_number().over(history).alias("_nth"),
        *[F.lag(m).over(history).alias(previous_name(m)) for m in MEASURES],
    ).where(F.col("_nth") > 1)
    # The quartiles stand beside the growths of all crops, in the order of the rows, before each crop gets a row.
    district = Window.partitionBy("dist_code")
    line = ["dist_code", "year", "source_file", "line_no"]
    growths = paired.select(*line, *[crop_growth(c).alias(g) for c, g in zip(CROPS, GROWTH_COLUMNS, strict=True)])
    quartiles = [F.percentile(g, F.array(F.lit(0.25), F.lit(0.75))).over(district).alias(f"_q_{g}") for g in GROWTH_COLUMNS]
    per_crop = F.array(
        *[F.struct(F.lit(c).alias("crop"), F.col(g).alias("growth"), F.col(f"_q_{g}").alias("_q")) for c, g in zip(CROPS, GROWTH_COLUMNS, strict=True)]
    )
    q1, q3 = F.col("_q")[0], F.col("_q")[1]
    return (
        growths.select("*", *quartiles)
        .select(*line, F.inline(per_crop))
        .select(
            "dist_code",
            "year",
            "crop",
            "growth",
            (q1 - spread * (q3 - q1)).alias("low"),
            (q3 + spread * (q3 - q1)).alias("high"),
            "source_file",
            "line_no",
        )
        .where((F.col("growth") < F.col("low")) | (F.col("growth") > F.col("high")))
    )
