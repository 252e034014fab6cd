"""Grouping, ranking and top-k building blocks.

Two conventions for group sums appear in the reports:

* chart-style summaries leave rows with a null group key out and report 0
  for a group whose values are all missing (``drop_null_keys=True,
  empty_as_zero=True``);
* SQL-style summaries keep a null key as its own group and report null for
  a group with no value (the defaults).

Every limit breaks ties on the group key so results are repeatable.  Top-k
and top-n-per-group plan as bounded per-task heaps (``TakeOrderedAndProject``
and ``WindowGroupLimit``), so they never sort the whole input.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def group_sums(
    df: DataFrame,
    keys: Sequence[str],
    sums: Mapping[str, str],
    drop_null_keys: bool = False,
    empty_as_zero: bool = False,
) -> DataFrame:
    """Sum ``sums[out] = column`` per group of ``keys``."""
    if drop_null_keys:
        df = df.dropna(subset=list(keys))

    def total(c: str) -> Column:
        s = F.sum(c)
        return F.coalesce(s, F.lit(0).cast("bigint")) if empty_as_zero else s

    return df.groupBy(*keys).agg(*[total(c).cast("bigint").alias(out) for out, c in sums.items()])


def top_k(df: DataFrame, k: int, by: str, ties: Sequence[str]) -> DataFrame:
    """The ``k`` rows with the largest ``by`` (nulls last), ties by ``ties`` ascending."""
    return df.orderBy(F.col(by).desc_nulls_last(), *[F.col(t).asc_nulls_first() for t in ties]).limit(k)


def first_k(df: DataFrame, k: int, order: Sequence[str]) -> DataFrame:
    """The first ``k`` rows ordered by ``order`` ascending with nulls first."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(k)


def rank_top_n(df: DataFrame, partition_by: Sequence[str], by: str, n: int) -> DataFrame:
    """Rows ranked ``<= n`` by ``by`` descending within each partition.

    ``rank`` shares ranks on ties and leaves gaps (1, 2, 2, 4), so ties can
    keep more than ``n`` rows.  Null values of ``by`` rank last.
    """
    w = Window.partitionBy(*partition_by).orderBy(F.col(by).desc_nulls_last())
    return df.withColumn("_rank", F.rank().over(w)).where(F.col("_rank") <= n).drop("_rank")


def keep_groups(df: DataFrame, chosen: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` is among the rows of ``chosen``.

    ``chosen`` is a top-k result, so its size is bounded by k and it is
    broadcast; a null key never matches.
    """
    return df.join(F.broadcast(chosen.select(key)), key, "left_semi")


def latest_year(df: DataFrame, year: str = "year") -> Column:
    """The greatest non-null year of the whole table, as a scalar subquery."""
    return df.select(F.max(year)).scalar()
