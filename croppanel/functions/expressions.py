"""Column expressions shared by the operators.

Everything here returns a ``pyspark.sql.Column`` built from Spark's own
functions, so it runs inside whole-stage code generation with no Python on
the executors.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def any_of(conditions: Iterable[Column]) -> Column:
    conditions = list(conditions)
    return reduce(lambda a, b: a | b, conditions) if conditions else F.lit(False)


def all_of(conditions: Iterable[Column]) -> Column:
    conditions = list(conditions)
    return reduce(lambda a, b: a & b, conditions) if conditions else F.lit(True)


def is_missing(c: str | Column, floating: bool = True) -> Column:
    """Null, or NaN for floating columns.  Never null itself."""
    c = col(c)
    return (c.isNull() | F.isnan(c)) if floating else c.isNull()


def is_negative(c: str | Column) -> Column:
    """True for values below zero; null and NaN are not negative.

    Spark orders NaN above every number, so ``NaN < 0`` is already false;
    the ``coalesce`` turns the null of a null cell into false.
    """
    return F.coalesce(col(c) < 0, F.lit(False))


def is_clean_value(c: str | Column, floating: bool = True) -> Column:
    """Present, not NaN and at least zero; null for a null cell.

    Spark orders NaN above +Infinity, so for floats ``BETWEEN 0 AND
    +Infinity`` is exactly "not NaN and >= 0" in two comparisons.
    """
    c = col(c)
    return c.between(F.lit(0.0), F.lit(float("inf"))) if floating else c >= 0


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Double division that gives null on a zero divisor instead of failing."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def pct_change_or_zero(current: Column, previous: Column) -> Column:
    """Percentage change in double precision; 0 when the base is 0.

    The order of operations is ``(cur - prev) / prev * 100``.
    """
    cur = current.cast("double")
    prev = previous.cast("double")
    return F.when(prev != 0, (cur - prev) / prev * 100).otherwise(F.lit(0.0))


def round_half_even(x: Column, scale: int = 0) -> Column:
    """Scale, round half to even, unscale: the rounding of ``numpy.round``."""
    if scale == 0:
        return F.rint(x)
    factor = float(10**scale)
    return F.rint(x * factor) / factor


def round_ratio_half_up(numerator: Column, denominator: Column, scale: int) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``scale`` decimals.

    The rounding is done exactly in integer arithmetic and only the final
    step divides by a power of ten in double precision, so the result is the
    double nearest to the exactly rounded decimal.  Null when the
    denominator is 0 or either side is null.
    """
    n = numerator.cast("decimal(38,0)")
    d = denominator.cast("decimal(38,0)")
    power = 10**scale
    # Integral division of non-negative operands is an exact floor.
    magnitude = F.call_function("div", F.abs(n) * (2 * power) + F.abs(d), F.abs(d) * 2)
    sign = (F.signum(n) * F.signum(d)).cast("bigint")
    return F.when(d != 0, (magnitude * sign).cast("double") / float(power))


def mean_half_up(total: Column, count: Column, scale: int) -> Column:
    """Exact mean rounded half away from zero; null when ``count`` is 0."""
    return F.when(count > 0, round_ratio_half_up(total, count, scale))


def whole_number_label(x: Column) -> Column:
    """An integral value as plain decimal text, e.g. ``12345`` or ``-7``."""
    return x.cast("bigint").cast("string")


def normalize_header(header: Column) -> Column:
    """Turn a raw CSV header into a panel column name.

    Removes the span from the first ``(`` to the last ``)`` together with the
    white space right before it, trims, lower-cases and replaces each space
    with ``_`` (runs are kept).  A byte-order mark is not white space.
    """
    no_units = F.regexp_replace(header, r"(?s)[ \t\n\x0B\f\r]*\(.*\)", "")
    trimmed = F.regexp_replace(no_units, r"^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$", "")
    return F.replace(F.lower(trimmed), F.lit(" "), F.lit("_"))


def safe_pearson(sxy: Column, sxx: Column, syy: Column) -> Column:
    """Pearson r from co-moments; null when either side is constant."""
    return F.try_divide(sxy, F.sqrt(sxx * syy))
