"""Profiling and data-quality reports over any table.

Counting reports (nulls, negatives, distinct estimates) need one statistic
per column.  They are computed as one wide aggregate over the table (a
single scan, one partial aggregate per task, a handful of rows to merge)
and the single result row is then turned into one row per column.  Reports
that need the values themselves (distinct values, quartiles, summaries)
work on a long (column position, value) form, which keeps a column's
position rather than its name on the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from croppanel.functions.expressions import any_of, is_missing, is_negative
from croppanel.operators.ordering import materialize

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
FLOAT_TYPES = (T.FloatType, T.DoubleType)


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def _is_float(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, FLOAT_TYPES)


def _per_column(one_row: DataFrame, names: Sequence[str], fields: Sequence[tuple[str, str]]) -> DataFrame:
    """Turn a one-row aggregate with ``{i}__{field}`` columns into one row per column.

    ``fields`` lists ``(field, type)``; the result has ``column`` plus the fields.
    """
    structs = [
        F.struct(F.lit(name).alias("column"), *[F.col(f"{i}__{f}").cast(t).alias(f) for f, t in fields])
        for i, name in enumerate(names)
    ]
    return one_row.select(F.inline(F.array(*structs)))


def table_shape(df: DataFrame) -> DataFrame:
    """Row count and column count."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows", F.lit(len(df.columns)).cast("int").alias("n_columns")
    )


def schema_report(df: DataFrame) -> DataFrame:
    """One row per column: 1-based position, name and SQL type name."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(rows, "position int, column string, type string")


#: Fingerprints of repeated rows that are sent to every task, 8 bytes each.
MAX_BROADCAST = 1 << 22


def duplicate_count(df: DataFrame, bits: int = 64) -> DataFrame:
    """Rows that repeat an earlier row in every column (null = null, NaN = NaN).

    Fingerprints of ``bits`` bits are counted first, so that a row travels as one
    number.  Only rows whose fingerprint occurs again are compared in full,
    which keeps the count exact where different rows share one.  If there are
    too many such fingerprints to broadcast, all rows are compared in full.
    The partial aggregates fold a hot group of copies before each shuffle.
    """
    columns = [df[c] for c in df.columns]
    # The hash skips nulls, so it also takes which cells are null.
    fingerprint = F.shiftrightunsigned(F.xxhash64(*columns, *[c.isNull() for c in columns]), 64 - bits)
    counts = df.groupBy(fingerprint.alias("fingerprint")).agg(F.count(F.lit(1)).alias("n"))
    repeated = materialize(counts.where("n > 1").select("fingerprint"), "repeated_fingerprints")
    if repeated.count() <= MAX_BROADCAST:
        df = df.join(F.broadcast(repeated), fingerprint == repeated["fingerprint"], "left_semi")
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"))


def null_counts(df: DataFrame) -> DataFrame:
    """Missing cells (null, or NaN for floats) per column, plus a total row with a null name."""
    names = df.columns
    one = df.agg(*[F.count_if(is_missing(c, _is_float(df, c))).alias(f"{i}__missing") for i, c in enumerate(names)])
    per_column = _per_column(one, names, [("missing", "bigint")])
    total = per_column.agg(F.lit(None).cast("string").alias("column"), F.sum("missing").alias("missing"))
    return per_column.unionByName(total)


def negative_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cells below zero per column (null and NaN are not negative), plus a total row."""
    one = df.agg(*[F.count_if(is_negative(c)).alias(f"{i}__negatives") for i, c in enumerate(columns)])
    per_column = _per_column(one, columns, [("negatives", "bigint")])
    total = per_column.agg(F.lit(None).cast("string").alias("column"), F.sum("negatives").alias("negatives"))
    return per_column.unionByName(total)


def negative_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Names of the columns holding at least one negative value."""
    counts = negative_counts(df, columns)
    return counts.where(F.col("column").isNotNull() & (F.col("negatives") > 0)).select("column")


def negative_row_count(df: DataFrame, columns: Sequence[str], numeric: Sequence[str]) -> DataFrame:
    """Distinct rows of the projection to ``columns`` with a negative in ``numeric``."""
    negative = df.select(*columns).where(any_of(is_negative(c) for c in numeric))
    return negative.distinct().agg(F.count(F.lit(1)).alias("negative_rows"))


def _utc_text(ts: Column, session_tz: str) -> Column:
    return F.date_format(F.to_utc_timestamp(ts, session_tz), "yyyy-MM-dd HH:mm:ss")


def _plain_double_text(x: Column) -> Column:
    """Shortest round-trip text of a double, written without an exponent.

    Spark writes doubles as Java does ("2.0", "12345.67", "1.0E7").  The
    exponent form is expanded by moving the decimal point.
    """
    s = x.cast("string")
    mantissa = F.substring_index(s, "E", 1)
    exponent = F.substring_index(s, "E", -1).cast("int")
    negative = F.startswith(mantissa, F.lit("-"))
    digits = F.replace(F.replace(mantissa, F.lit("-"), F.lit("")), F.lit("."), F.lit(""))
    digits = F.when(F.length(digits) > 1, F.regexp_replace(digits, "0+$", "")).otherwise(digits)
    n = F.length(digits)
    point = exponent + 1
    big = F.when(n <= point, F.concat(digits, F.repeat(F.lit("0"), point - n), F.lit(".0"))).otherwise(
        F.concat(F.substr(digits, F.lit(1), point), F.lit("."), F.substr(digits, point + 1))
    )
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    expanded = F.when(exponent >= 0, big).otherwise(small)
    expanded = F.concat(F.when(negative, F.lit("-")).otherwise(F.lit("")), expanded)
    return (
        F.when(F.isnan(x), F.lit("NaN"))
        .when(F.contains(s, F.lit("E")) & ~F.contains(s, F.lit("Infinity")), expanded)
        .otherwise(s)
    )


def value_text(df: DataFrame, name: str) -> Column:
    """A cell as text: integers plain, doubles shortest, timestamps in UTC."""
    dt = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dt, FLOAT_TYPES):
        return _plain_double_text(c.cast("double"))
    if isinstance(dt, T.TimestampType):
        return _utc_text(c, df.sparkSession.conf.get("spark.sql.session.timeZone"))
    if isinstance(dt, T.TimestampNTZType):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    return c.cast("string")


def distinct_values(df: DataFrame) -> DataFrame:
    """Every distinct value of every column as text, with its number of rows.

    Cells are unpivoted as (column position, double value, text value),
    counted, and only then formatted, so the text conversion runs once per
    distinct value in a single expression.  Names are attached at the end.
    """
    names = df.columns
    floats = [i for i, c in enumerate(names) if _is_float(df, c)]
    cells = df.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("_pos"),
                        (F.col(c).cast("double") if i in floats else F.lit(None).cast("double")).alias("_d"),
                        (F.lit(None).cast("string") if i in floats else value_text(df, c)).alias("_s"),
                    )
                    for i, c in enumerate(names)
                ]
            )
        )
    )
    counted = cells.groupBy("_pos", "_d", "_s").agg(F.count(F.lit(1)).alias("rows"))
    name_of = F.element_at(F.array(*[F.lit(n) for n in names]), F.col("_pos") + 1)
    is_float = F.col("_pos").isin(floats) if floats else F.lit(False)
    text = F.when(is_float, _plain_double_text(F.col("_d"))).otherwise(F.col("_s"))
    return counted.select(name_of.alias("column"), text.alias("value"), "rows")


def _valid_number(df: DataFrame, name: str) -> Column:
    """The column as double, null where the cell is null or NaN."""
    c = F.col(name).cast("double")
    return F.when(~F.isnan(c), c) if _is_float(df, name) else c


def _long_numbers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column position, value) for every present, non-NaN numeric cell."""
    cells = df.select(
        F.inline(
            F.array(*[F.struct(F.lit(i).alias("_pos"), _valid_number(df, c).alias("v")) for i, c in enumerate(columns)])
        )
    )
    return cells.where(F.col("v").isNotNull())


def _one_row_per_column(spark_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The column names with their positions, so columns without values still get a row."""
    return spark_df.sparkSession.createDataFrame(list(enumerate(columns)), "_pos int, column string")


QUARTILES = (0.25, 0.5, 0.75)


def _sketched(df: DataFrame, columns: Sequence[str], probabilities: Sequence[float], accuracy: int) -> DataFrame:
    """count, mean, std, min, max of each column, and ``q``: sketched values whose rank is off by ``1 / accuracy`` at most."""
    return _long_numbers(df, columns).groupBy("_pos").agg(
        F.count("v").alias("count"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
        F.percentile_approx("v", list(probabilities), accuracy).alias("q"),
    )


def exact_quartiles(df: DataFrame, columns: Sequence[str], probabilities: Sequence[float] = QUARTILES, accuracy: int = 20_000) -> DataFrame:
    """count, mean, sample std, min, max and linear-interpolation quantiles per column, exactly.

    A first pass sketches every column.  The sketch knows ranks within
    ``1 / accuracy``, which brackets each quantile between two values.  A second
    pass counts what lies below a bracket and keeps the values inside it, about
    ``4 / accuracy`` of all; only these are sorted.  The quantile lies between
    the values at the 0-based ranks around ``(count - 1) * p``.
    """
    margin = 2 / accuracy
    around = [min(1.0, max(0.0, p + side)) for p in probabilities for side in (-margin, margin)]
    sketched = materialize(_sketched(df, columns, around, accuracy), "column_sketches")
    # Fewer values than that have brackets narrower than one rank, and are few enough to keep.
    few = F.col("count") <= accuracy
    brackets = F.array(
        *[
            F.struct(
                F.lit(k).alias("k"),
                F.when(few, F.col("min")).otherwise(F.col("q")[2 * k]).alias("low"),
                F.when(few, F.col("max")).otherwise(F.col("q")[2 * k + 1]).alias("high"),
            )
            for k in range(len(probabilities))
        ]
    )
    # One row per column, so broadcasting it is bounded by the column count.
    bounds = F.broadcast(sketched.select("_pos", brackets.alias("_brackets")))
    inside = (
        _long_numbers(df, columns)
        .join(bounds, "_pos")
        .select("_pos", "v", F.explode(F.filter("_brackets", lambda b: F.col("v") <= b["high"])).alias("b"))
        # A null value stands for all that lie below the bracket.
        .groupBy("_pos", "b.k", F.when(F.col("v") >= F.col("b.low"), F.col("v")).alias("v"))
        .agg(F.count("*").alias("_m"))
    )
    up_to = Window.partitionBy("_pos", "k").orderBy(F.col("v").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    place = (F.col("count") - 1) * F.element_at(F.array(*map(F.lit, probabilities)), F.col("k") + 1)
    ranked = (
        inside.withColumn("_end", F.sum("_m").over(up_to))
        .join(F.broadcast(sketched.select("_pos", "count")), "_pos")
        .select("_pos", "k", "v", (F.col("_end") - F.col("_m")).alias("_first"), "_end", place.alias("_place"))
    )

    def value_at(rank: Column) -> Column:
        return F.max(F.when((F.col("_first") <= rank) & (rank < F.col("_end")), F.col("v")))

    low, high = value_at(F.floor("_place")), value_at(F.ceil("_place"))
    share = F.max(F.col("_place") - F.floor("_place"))
    quantiles = ranked.groupBy("_pos", "k").agg((low + (high - low) * share).alias("q"))
    wide = quantiles.groupBy("_pos").agg(*[F.max(F.when(F.col("k") == k, F.col("q"))).alias(f"_q{k}") for k in range(len(probabilities))])
    return sketched.drop("q").join(F.broadcast(wide), "_pos")


def describe(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """count, mean, sample std, min, quartiles and max of each numeric column.

    Null and NaN cells are skipped; quartiles interpolate linearly.  A
    column without values gets a count of 0 and nulls.
    """
    columns = list(columns) if columns is not None else numeric_columns(df)
    stats = exact_quartiles(df, columns)
    joined = _one_row_per_column(df, columns).join(F.broadcast(stats), "_pos", "left")
    return joined.orderBy("_pos").select(
        "column",
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        "mean",
        "std",
        "min",
        F.col("_q0").alias("p25"),
        F.col("_q1").alias("p50"),
        F.col("_q2").alias("p75"),
        "max",
    )


def approx_describe(df: DataFrame, columns: Sequence[str] | None = None, accuracy: int = 10_000) -> DataFrame:
    """As ``describe``, with quartiles from a mergeable quantile sketch.

    Each quartile is a value of the column whose rank is within about
    ``1 / accuracy`` of the exact one.  One scan; every task keeps one small
    sketch per column, and the columns are merged in parallel.
    """
    columns = list(columns) if columns is not None else numeric_columns(df)
    stats = _sketched(df, columns, QUARTILES, accuracy)
    joined = _one_row_per_column(df, columns).join(F.broadcast(stats), "_pos", "left")
    return joined.orderBy("_pos").select(
        "column",
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        "mean",
        "std",
        "min",
        F.col("q")[0].alias("p25"),
        F.col("q")[1].alias("p50"),
        F.col("q")[2].alias("p75"),
        "max",
    )


def _sketch_input(df: DataFrame, name: str) -> Column:
    """A column in a type the HLL sketch accepts, one value per distinct value.

    Strings become a 64-bit hash, since the sketch ignores empty ones.  So do
    doubles (NaN is one value, -0.0 counts as 0.0), and timestamps their microseconds since the epoch.
    """
    dt = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dt, FLOAT_TYPES):
        return F.when(c.isNotNull(), F.xxhash64(F.when(c == 0, F.lit(0.0)).otherwise(c.cast("double"))))
    if isinstance(dt, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(c.cast("timestamp"))
    if isinstance(dt, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return c
    return F.when(c.isNotNull(), F.xxhash64(c.cast("string")))


def approx_distinct_counts(df: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Null cells and an estimated number of distinct non-null values per column.

    Each column feeds a mergeable HLL sketch with ``2^lg_config_k`` buckets
    (relative standard error about ``1.04 / sqrt(2^lg_config_k)``, 1.6% by
    default); partial sketches are merged after one scan.
    """
    names = df.columns
    aggs = []
    for i, c in enumerate(names):
        aggs += [
            F.count_if(F.col(c).isNull()).alias(f"{i}__exact_nulls"),
            F.hll_sketch_estimate(F.hll_sketch_agg(_sketch_input(df, c), lg_config_k)).alias(
                f"{i}__distinct_estimate"
            ),
        ]
    return _per_column(df.agg(*aggs), names, [("exact_nulls", "bigint"), ("distinct_estimate", "bigint")])
