"""Normalizing and validating the header lines of delivered CSV files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from croppanel.functions.expressions import normalize_header
from croppanel.schema import PANEL_COLUMNS


def normalize_headers(headers: DataFrame) -> DataFrame:
    """Each header row with its panel column name in ``normalized``."""
    return headers.select("source_file", "position", "header", normalize_header(F.col("header")).alias("normalized"))


def normalize_names(names: Sequence[str]) -> list[str]:
    """Normalize a list of header strings the same way, without Spark.

    Used when reading a CSV file, whose header line is known on the driver.
    Raises when two headers normalize to the same name.
    """
    import re

    out = []
    for name in names:
        no_units = re.sub(r"[ \t\n\x0b\f\r]*\(.*\)", "", name, count=1, flags=re.S)
        out.append(re.sub(r"^[ \t\n\x0b\f\r]+|[ \t\n\x0b\f\r]+$", "", no_units).lower().replace(" ", "_"))
    seen: dict[str, str] = {}
    for raw, norm in zip(names, out):
        if norm in seen:
            raise ValueError(f"headers {seen[norm]!r} and {raw!r} both normalize to {norm!r}")
        seen[norm] = raw
    return out


def check_headers(headers: DataFrame, required: Sequence[str] = PANEL_COLUMNS) -> DataFrame:
    """Per file: header count, required names missing, names that collide, and validity.

    A file's headers are few (one per column), so per-file sets are small.
    """
    norm = normalize_headers(headers)
    per_name = norm.groupBy("source_file", "normalized").agg(F.count(F.lit(1)).alias("_n"))
    per_file = per_name.groupBy("source_file").agg(
        F.sum("_n").cast("int").alias("n_headers"),
        F.collect_set("normalized").alias("_names"),
        F.array_sort(F.collect_list(F.when(F.col("_n") > 1, F.col("normalized")))).alias("colliding"),
    )
    wanted = F.array(*[F.lit(c) for c in required])
    checked = per_file.select(
        "source_file",
        "n_headers",
        F.array_sort(F.array_except(wanted, F.col("_names"))).alias("missing"),
        "colliding",
    )
    return checked.withColumn("valid", (F.size("missing") == 0) & (F.size("colliding") == 0))
