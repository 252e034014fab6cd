"""Where jobs keep the tables they write.

Jobs that materialize results (the clean panel, the CSV export, the stored
statistics table, streaming sinks and their progress logs) write below a
shared folder that every executor can reach.  The cluster names that folder
in ``spark.checkpoint.dir``; a caller can always pass an explicit folder
instead.  Each run takes a fresh, uniquely named subfolder, so concurrent or
repeated runs never clobber one another.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        current = sc.getCheckpointDir()
        configured = current if current else None
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder on the "
            "session or pass an explicit output folder to the job"
        )
    return configured.rstrip("/")


def run_dir(spark: SparkSession, job: str, base: str | None = None) -> str:
    """A fresh folder for one run of ``job`` below ``base`` or the shared folder."""
    root = base.rstrip("/") if base else shared_dir(spark) + "/croppanel"
    return f"{root}/{job}/{uuid.uuid4().hex}"
