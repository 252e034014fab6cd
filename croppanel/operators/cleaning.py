"""Cleaning raw delivery lines into the 46-column panel.

A raw line is kept only when all 44 numeric panel columns (``dist_code``,
``year`` and the 42 measures) are present, not NaN and at least zero.  The
test runs after the projection, so a negative ``other_area`` or a missing
name never drops a line, and before truncation, so ``-0.4`` is dropped
rather than truncated to 0.  Kept measures are truncated toward zero to
whole numbers.  Cleaning never merges or de-duplicates lines.

All of it is one narrow stage: scan, filter and project, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from croppanel.functions.expressions import all_of, any_of, is_clean_value, is_missing, is_negative
from croppanel.schema import MEASURES, NUMERIC_PANEL_COLUMNS, PANEL_COLUMNS


def _is_floating(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType))


def keep_condition(df: DataFrame, columns: Sequence[str] = NUMERIC_PANEL_COLUMNS) -> Column:
    """True for lines whose numeric panel columns are all present, not NaN and >= 0.

    Never null, so its negation counts dropped lines correctly.
    """
    return F.coalesce(all_of(is_clean_value(c, _is_floating(df, c)) for c in columns), F.lit(False))


def negative_condition(columns: Sequence[str] = NUMERIC_PANEL_COLUMNS) -> Column:
    """True for lines with at least one negative numeric panel value."""
    return any_of(is_negative(c) for c in columns)


def missing_condition(df: DataFrame, columns: Sequence[str] = NUMERIC_PANEL_COLUMNS) -> Column:
    """True for lines with at least one null or NaN numeric panel value."""
    return any_of(is_missing(c, _is_floating(df, c)) for c in columns)


#: The largest double below 2**63.
LARGEST_WHOLE = 9223372036854774784.0


def truncate_measures(df: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Cast floating measures to bigint, truncating toward zero (2.7 -> 2, 0.9 -> 0).

    ``try_cast`` equals ``cast`` on clean values.  The optimizer may evaluate
    these casts before the keep test when a later filter refers to them, and
    then a NaN on a line about to be dropped must not fail the job.  A value
    beyond the bigint range becomes the largest one, so that it stays present
    and later range checks can reject it.
    """
    return df.withColumns({m: F.least(F.col(m), F.lit(LARGEST_WHOLE)).try_cast("bigint") for m in measures})


def clean_lines(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Clean raw lines, keeping the 46 panel columns plus any columns in ``keep``.

    ``keep`` carries delivery bookkeeping such as ``source_file``, ``line_no``
    and ``loaded_at`` for jobs that need file order or versions.
    """
    return project_clean(raw.where(keep_condition(raw)), keep)


def project_clean(kept: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Project lines that passed the keep test to the panel, truncating measures."""
    projected = kept.select(
        F.col("dist_code").cast("bigint").alias("dist_code"),
        F.col("year").cast("int").alias("year"),
        "state_name",
        "dist_name",
        *MEASURES,
        *keep,
    )
    return truncate_measures(projected)


def clean_panel(raw: DataFrame) -> DataFrame:
    """The clean 46-column panel, one row per kept raw line."""
    return clean_lines(raw)


def row_accounting(raw: DataFrame) -> DataFrame:
    """Rows read, kept and dropped by cleaning, with the reasons for drops.

    One pass, one partial aggregate per task; a row that is both negative
    and missing counts under both reasons.
    """
    keep = keep_condition(raw)
    negative = negative_condition()
    missing = missing_condition(raw)
    counts = raw.agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(keep).alias("kept_rows"),
        F.count_if(~keep & negative).alias("dropped_negative"),
        F.count_if(~keep & missing).alias("dropped_missing"),
    )
    return counts.select(
        "input_rows",
        "kept_rows",
        (F.col("input_rows") - F.col("kept_rows")).alias("dropped_rows"),
        "dropped_negative",
        "dropped_missing",
    )


def fill_missing_measures(df: DataFrame, value: int = 0, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Replace null measures with ``value``; other columns are left alone."""
    return df.fillna(value, subset=list(measures))


def complete_rows(df: DataFrame, columns: Sequence[str] = PANEL_COLUMNS) -> DataFrame:
    """Rows in which none of ``columns`` is null."""
    return df.dropna(how="any", subset=list(columns))
