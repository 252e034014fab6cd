"""Running SQL text against a panel.

The panel is registered as a temporary view (``agri`` by default) and the
text goes through ``spark.sql`` with optional named parameters, so literal
values never need to be spliced into the text.  A text that Spark rejects
is reported together with its error, never turned into an empty result.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def run_sql(
    spark: SparkSession,
    panel: DataFrame,
    query: str,
    view: str = "agri",
    args: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Register ``panel`` as ``view`` and run ``query`` with named ``args``."""
    panel.createOrReplaceTempView(view)
    try:
        return spark.sql(query, args=dict(args) if args else None)
    except AnalysisException as error:
        error.add_note(f"The query text was:\n{query}")
        raise
