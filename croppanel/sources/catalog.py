"""The typed statistics table.

The table has a fixed 46-column definition: ``dist_code`` and ``year`` as
``INT``, the two names as ``VARCHAR(255)`` and the 42 measures as ``INT``,
all nullable, no key.  Loading checks every row against those limits
first: a row whose name is longer than 255 characters or whose code or a
measure does not fit in an ``INT`` is neither cut nor wrapped but written to
a rejected-rows output with its reason.

The accepted rows go in with one ``INSERT``.  Spark's file commit protocol
publishes the new files only when every task has succeeded, so a failed
load leaves the table as it was.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from croppanel.schema import MAX_NAME_LENGTH, MEASURES, NAME_COLUMNS, PANEL_COLUMNS, stats_table_ddl

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1


@dataclass(frozen=True)
class LoadResult:
    table: str
    loaded: DataFrame
    rejected: DataFrame


def create_stats_table(spark: SparkSession, table: str, location: str) -> None:
    """Create the typed table at ``location`` if it does not exist."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({stats_table_ddl()}) USING parquet LOCATION '{location}'")


def reject_reason(df: DataFrame) -> Column:
    """Why a row breaks the table's limits, or an empty string when it fits."""
    reasons = [
        F.when(F.length(c) > MAX_NAME_LENGTH, F.lit(f"{c} longer than {MAX_NAME_LENGTH} characters"))
        for c in NAME_COLUMNS
    ]
    for c in ("dist_code", "year", *MEASURES):
        v = F.col(c)
        reasons.append(F.when((v < INT_MIN) | (v > INT_MAX), F.lit(f"{c} out of int range")))
    return F.concat_ws("; ", *reasons)


def load_stats_table(spark: SparkSession, panel: DataFrame, table: str, location: str, rejects: str) -> LoadResult:
    """Create ``table`` and append the rows of ``panel`` that fit its limits.

    Rows that break a limit are written to ``rejects``, a folder that must
    not exist yet, with a ``reason``.
    """
    create_stats_table(spark, table, location)
    checked = panel.select(*PANEL_COLUMNS).withColumn("reason", reject_reason(panel))
    checked.where(F.col("reason") != "").write.mode("errorifexists").parquet(rejects)
    fitting = checked.where(F.col("reason") == "").select(
        *[F.col(c).cast("int" if c not in NAME_COLUMNS else "string").alias(c) for c in PANEL_COLUMNS]
    )
    fitting.write.insertInto(table)
    return LoadResult(table, spark.table(table), spark.read.parquet(rejects))
