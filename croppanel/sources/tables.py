"""Reading the panel tables from a folder of Parquet files.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``:
``district_crop_raw`` (raw delivery lines), ``district_crop_stats`` (the
stored statistics table the reports query) and ``source_headers`` (the
header line of each delivered file).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLE = "district_crop_raw"
STATS_TABLE = "district_crop_stats"
HEADERS_TABLE = "source_headers"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan ``<data_dir>/<name>.parquet``; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RAW_TABLE)


def read_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, STATS_TABLE)


def read_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, HEADERS_TABLE)
