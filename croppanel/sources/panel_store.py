"""A stored current panel, updated by district-year.

The store is a folder of batches.  A merge appends the latest clean line of
every ``(dist_code, year)`` of its input as one new batch and reads nothing
that is stored already, so a late file costs only its own rows.  Readers take
the greatest version per key over all batches.

That choice does not depend on the order or the number of merges.  Merges may
run at once or be repeated after a failure, and a batch that is still being
written never hides older rows.  To compact a store that has gathered many
batches, merge what ``read_store`` returns into a new one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from croppanel.operators.deliveries import VERSION_COLUMNS, latest_versions
from croppanel.schema import PANEL_COLUMNS, clean_panel_schema

_VERSION_TYPES = (T.TimestampType(), T.StringType(), T.LongType())
STORE_SCHEMA = T.StructType(
    clean_panel_schema().fields + [T.StructField(n, t) for n, t in zip(VERSION_COLUMNS, _VERSION_TYPES, strict=True)]
)


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """The current panel: the 46 panel columns and the version columns."""
    return latest_versions(spark.read.schema(STORE_SCHEMA).parquet(store))


def merge_into_store(spark: SparkSession, lines: DataFrame, store: str) -> str:
    """Update or insert the latest clean line of every district-year in ``lines``.

    Returns the name of the batch written.
    """
    batch = uuid.uuid4().hex
    latest_versions(lines.select(*PANEL_COLUMNS, *VERSION_COLUMNS)).write.parquet(f"{store}/batch={batch}")
    return batch
