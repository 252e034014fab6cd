"""Correlation, least-squares lines and bootstrap intervals.

Correlations and lines come from co-moments that Spark accumulates in one
pass with mergeable partial aggregates.  A constant column or fewer than
two pairs gives null rather than an error.

Bootstrap intervals use the Poisson bootstrap (Hanley and MacGibbon, 2006):
in each replicate every row receives an independent Poisson(1) weight, so a
replicate is a weighted partial aggregate and no row ever needs to meet
another row of its group.  The weights of ``m`` equal rows add up to one
Poisson(m) weight, which is drawn at once, so the cost follows the distinct
rows.  Each of these has a random generator of its own, keyed by a hash of the
seed and the row, which makes intervals repeatable and independent of
partitioning.

Bands around a line use a bag of little bootstraps (Kleiner et al., 2014).  A
bag holds a small random share of the rows, and each replicate weights it up to
the size of the whole table.  What the replicates of a bag differ from the bag's
own line is averaged over the bags.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import TYPE_CHECKING

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from croppanel.functions.expressions import safe_pearson
from croppanel.operators.ordering import COPIES, collapse_copies, materialize

if TYPE_CHECKING:
    import pandas

DEFAULT_REPLICATES = 1000
DEFAULT_SEED = 42
# Rows that a bag holds at least, bags at most, and replicates of a bag at least.
MIN_BAG_ROWS = 1000
MAX_BAGS = 20
MIN_BAG_REPLICATES = 100


def _replicate_sums(group_cols: list[str], value_cols: list[str]):
    """Per partition: the weight total and weighted sums of ``value_cols`` for every group, bag and replicate.

    Replicate 0 is the bag as it is, without random weights.
    """

    def run(batches: Iterator[pandas.DataFrame]) -> Iterator[pandas.DataFrame]:
        import numpy
        import pandas

        # One generator, set back to its start with another key for each row.
        bits = numpy.random.Philox(key=0)
        start, random = bits.state, numpy.random.Generator(bits)
        totals: dict[tuple, numpy.ndarray] = {}
        for pdf in batches:
            values = numpy.column_stack([numpy.ones(len(pdf)), *[pdf[c].to_numpy(dtype=numpy.float64) for c in value_cols]])
            groups = zip(*[pdf[c] for c in group_cols], strict=True)
            plans = zip(pdf["_id"], pdf[COPIES], pdf["_bags"], pdf["_share"], pdf["_replicates"], strict=True)
            for key, (row_id, copies, bags, share, replicates), row in zip(groups, plans, values, strict=True):
                start["state"]["key"][0] = row_id % 2**64
                bits.state = start
                held = random.binomial(copies, share, bags)
                for bag in numpy.flatnonzero(held):
                    expected = held[bag] / share
                    weights = numpy.concatenate([[expected], random.poisson(expected, replicates)])
                    sums = totals.setdefault((*key, bag), numpy.zeros((len(row), replicates + 1)))
                    sums += row[:, None] * weights
        for (*key, bag), sums in totals.items():
            out = pandas.DataFrame(sums.T, columns=["_sw", *[f"_s_{c}" for c in value_cols]])
            yield out.assign(**dict(zip(group_cols, key, strict=True)), _bag=bag, _r=range(len(out)))

    return run


def _cpu_partitions(df: DataFrame) -> int:
    """Partitions for a CPU-heavy stage: the session's shuffle partition count."""
    value = df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")
    try:
        return max(1, int(value))
    except ValueError:
        return max(1, df.sparkSession.sparkContext.defaultParallelism)


def replicate_moments(rows: DataFrame, group_by: Sequence[str], values: Sequence[str], seed: int) -> DataFrame:
    """Poisson-bootstrap weighted sums per group, bag and replicate.

    ``rows`` holds ``group_by`` and ``values`` columns, and how its group is
    resampled: in ``_bags`` bags, each with a ``_share`` of the rows and
    ``_replicates`` replicates.  Output: ``group_by..., _bag, _r, _sw`` (weight
    total) and ``_s_<v>`` (weighted sum of each value); ``_r`` 0 is the bag itself.
    """
    keys, vals = list(group_by), list(values)
    columns = [*keys, *vals, "_bags", "_share", "_replicates"]
    distinct = collapse_copies(rows.select(*columns), columns)
    numbered = distinct.withColumn("_id", F.xxhash64(F.lit(seed), *keys, *vals))
    # Every row costs a draw for each replicate, so the rows are spread over the
    # session's shuffle partitions rather than coalesced by size.
    spread = numbered.repartition(_cpu_partitions(rows), "_id")
    sums = ["_sw", *[f"_s_{v}" for v in vals]]
    schema = T.StructType(
        [rows.schema[k] for k in keys]
        + [T.StructField("_bag", T.IntegerType()), T.StructField("_r", T.IntegerType())]
        + [T.StructField(c, T.DoubleType()) for c in sums]
    )
    partial = spread.mapInPandas(_replicate_sums(keys, vals), schema)
    return partial.groupBy(*keys, "_bag", "_r").agg(*[F.sum(c).alias(c) for c in sums])


def pair_moments(x: str, y: str, prefix: str) -> list[Column]:
    """Count, co-moments and means of the pairs where both values are present.

    The spread of a constant side is exactly 0: partial moments that are merged
    can leave a tiny remainder, which would pass for a slope or correlation.
    """

    def spread(value: str, other: str, moment: Column) -> Column:
        paired = F.when(F.col(other).isNotNull(), F.col(value))
        return F.when(F.min(paired) == F.max(paired), F.lit(0.0)).otherwise(moment)

    return [
        F.regr_count(F.col(y), F.col(x)).alias(f"{prefix}n"),
        F.regr_sxy(F.col(y), F.col(x)).alias(f"{prefix}sxy"),
        spread(x, y, F.regr_sxx(F.col(y), F.col(x))).alias(f"{prefix}sxx"),
        spread(y, x, F.regr_syy(F.col(y), F.col(x))).alias(f"{prefix}syy"),
        F.regr_avgx(F.col(y), F.col(x)).alias(f"{prefix}avgx"),
        F.regr_avgy(F.col(y), F.col(x)).alias(f"{prefix}avgy"),
    ]


def pearson_from(prefix: str) -> Column:
    return safe_pearson(F.col(f"{prefix}sxy"), F.col(f"{prefix}sxx"), F.col(f"{prefix}syy"))


def slope_from(prefix: str) -> Column:
    return F.try_divide(F.col(f"{prefix}sxy"), F.col(f"{prefix}sxx"))


def intercept_from(prefix: str) -> Column:
    return F.col(f"{prefix}avgy") - slope_from(prefix) * F.col(f"{prefix}avgx")


def bootstrap_mean(
    df: DataFrame,
    group_by: Sequence[str],
    series: Sequence[str],
    replicates: int = DEFAULT_REPLICATES,
    seed: int = DEFAULT_SEED,
    confidence: float = 0.95,
) -> DataFrame:
    """Mean of each series column per group, with a percentile bootstrap interval.

    Output: ``group_by..., series, n, mean, ci_low, ci_high``; one row per
    group and series with at least one non-null value.  Rows with a null
    group key are left out.
    """
    names = list(series)
    long = (
        df.dropna(subset=list(group_by))
        .select(
            *group_by,
            F.inline(
                F.array(
                    *[F.struct(F.lit(i).alias("_s"), F.col(c).cast("double").alias("_v")) for i, c in enumerate(names)]
                )
            ),
        )
        .where(F.col("_v").isNotNull())
    )
    keys = [*group_by, "_s"]

    point = long.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("_v").alias("mean"),
    )

    whole = {"_bags": F.lit(1), "_share": F.lit(1.0), "_replicates": F.lit(replicates)}
    tail = (1.0 - confidence) / 2
    intervals = (
        replicate_moments(long.withColumns(whole), keys, ["_v"], seed)
        .where("_r > 0 and _sw > 0")
        .groupBy(*keys)
        .agg(F.percentile(F.col("_s__v") / F.col("_sw"), [tail, 1.0 - tail]).alias("_ci"))
    )
    series_name = F.element_at(F.array(*[F.lit(c) for c in names]), F.col("_s") + 1)
    return point.join(intervals, keys, "left").select(
        *group_by,
        series_name.alias("series"),
        "n",
        "mean",
        F.col("_ci")[0].alias("ci_low"),
        F.col("_ci")[1].alias("ci_high"),
    )


def _bags(rows: Column, replicates: int, bags: int) -> dict[str, Column]:
    """How a group of ``rows`` rows is resampled: a bag holds ``rows ** 0.7`` of them, so a small group is one bag."""
    size = F.greatest(F.pow(rows, 0.7), F.lit(float(MIN_BAG_ROWS)))
    count = F.greatest(F.lit(1), F.least(F.lit(bags), F.floor(rows / size))).cast("int")
    return {
        "_bags": count,
        "_share": F.when(count == 1, 1.0).otherwise(size / rows),
        "_replicates": F.greatest(F.ceil(replicates / count), F.lit(min(replicates, MIN_BAG_REPLICATES))).cast("int"),
    }


def linear_fit_band(
    pairs: DataFrame,
    group_by: Sequence[str],
    x: str,
    y: str,
    points: int = 100,
    replicates: int = DEFAULT_REPLICATES,
    seed: int = DEFAULT_SEED,
    confidence: float = 0.95,
    bags: int = MAX_BAGS,
) -> DataFrame:
    """Least-squares line of ``y`` on ``x`` with a bootstrap band, per group.

    The band is evaluated on ``points`` evenly spaced x values from the
    group's smallest to its largest x.  A group of 2,000 rows or more is
    resampled in up to ``bags`` bags; the edges of its band then differ from
    those of a bootstrap of all rows by about a tenth of the band's half width.
    With ``bags=1`` all rows are resampled.  Output: ``group_by..., x, fit,
    ci_low, ci_high``; groups with a constant x have a null fit and band.
    """
    keys = list(group_by)
    rows = pairs.select(*keys, F.col(x).cast("double").alias("_x"), F.col(y).cast("double").alias("_y")).dropna()
    whole = rows.groupBy(*keys).agg(F.min("_x").alias("_lo"), F.max("_x").alias("_hi"), *pair_moments("_x", "_y", "_"))
    # One row per group: the x range, the line through all rows and the bags.
    bounds = materialize(
        whole.select(
            *keys,
            *["_lo", "_hi", "_avgx", "_avgy"],
            slope_from("_").alias("_slope"),
            intercept_from("_").alias("_intercept"),
            *[how.alias(name) for name, how in _bags(F.col("_n"), replicates, bags).items()],
        ),
        "fitted_lines",
    )
    # Distances from the means of the group, which keep the sums of squares small.
    dx, dy = F.col("_x") - F.col("_avgx"), F.col("_y") - F.col("_avgy")
    moments = (
        rows.join(bounds.where("_lo < _hi"), keys)
        .withColumns({"_dx": dx, "_dy": dy, "_dxx": dx * dx, "_dxy": dx * dy})
        .select(*keys, "_dx", "_dy", "_dxx", "_dxy", "_bags", "_share", "_replicates")
    )
    sums = replicate_moments(moments, keys, ["_dx", "_dy", "_dxx", "_dxy"], seed).where("_sw > 0")
    slope = F.expr("try_divide(_sw * _s__dxy - _s__dx * _s__dy, _sw * _s__dxx - _s__dx * _s__dx)")
    lines = sums.withColumn("_b", slope).withColumn("_a", F.expr("(_s__dy - _b * _s__dx) / _sw"))
    # A bag's window holds one row per replicate.
    bag = Window.partitionBy(*keys, "_bag")
    apart = lines.select(*keys, "_bag", "_r", *[(F.col(c) - F.max(F.when(F.col("_r") == 0, F.col(c))).over(bag)).alias(c) for c in ("_a", "_b")])

    grid_point = F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("_g")
    at = F.col("_lo") + (F.col("_hi") - F.col("_lo")) * F.col("_g") / (points - 1)
    tail = (1.0 - confidence) / 2
    off = F.percentile(F.col("_a") + F.col("_b") * (at - F.col("_avgx")), [tail, 1.0 - tail])
    band = (
        apart.where("_r > 0")
        .join(bounds, keys)
        .select(*keys, "_bag", "_a", "_b", "_lo", "_hi", "_avgx", grid_point)
        .groupBy(*keys, "_bag", "_g")
        .agg(off.alias("_off"))
        .groupBy(*keys, "_g")
        .agg(F.avg(F.col("_off")[0]).alias("_below"), F.avg(F.col("_off")[1]).alias("_above"))
    )
    fitted = bounds.select(*keys, "_lo", "_hi", "_slope", "_intercept", grid_point).withColumn("x", at)
    fit = F.col("_intercept") + F.col("_slope") * F.col("x")
    return fitted.join(band, [*keys, "_g"], "left").select(
        *keys, "x", fit.alias("fit"), (fit + F.col("_below")).alias("ci_low"), (fit + F.col("_above")).alias("ci_high")
    )
