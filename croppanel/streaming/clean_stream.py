"""Cleaning delivery files continuously as they land.

Delivered files are dropped as Parquet into a landing folder.  A file
stream picks them up in arrival order, cleans each line with the same
rules as the batch job and appends the clean lines to a Parquet sink.  The
file sink records every committed micro-batch in its own log, and the
query's checkpoint records which files each batch read, so a query that
stops at any point and is started again with the same checkpoint resumes
where it stopped: no line is lost or written twice.  Cleaning is a per-line
rule, so late files need no watermark and nothing is dropped for arriving
late.

National yearly totals are kept by a streaming aggregation whose state (one
row per year) lives in the checkpoint.  After every micro-batch the full
set of totals is written under that batch's id; readers take the newest
batch.  A replayed batch rewrites only its own folder with the same rows,
and no earlier totals are ever deleted.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from croppanel.operators.cleaning import clean_lines

STREAM_LINE_COLUMNS = ("source_file", "loaded_at")
#: The file source skips files this much older than the newest one; no delivery is ever that late.
MAX_FILE_AGE = "36500d"
#: Bytes of code beyond which the JVM only interprets a method.
COMPILED_BYTES = "8000"


@contextmanager
def compiled_stages(spark: SparkSession) -> Iterator[None]:
    """Has wide stages generated as several methods that the JVM compiles, not as one that it interprets."""
    name = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(name)
    spark.conf.set(name, COMPILED_BYTES)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def start_compiled(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a stream, which keeps the settings that its session has at that moment."""
    with compiled_stages(spark):
        return writer.start()


def delivered_lines(
    spark: SparkSession, landing: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of raw lines from the Parquet files arriving under ``landing``."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false").option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def clean_line_stream(lines: DataFrame) -> DataFrame:
    """Clean stream rows: the 46 panel columns plus ``source_file`` and ``loaded_at``."""
    return clean_lines(lines, keep=STREAM_LINE_COLUMNS)


def start_clean_sink(clean: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append clean lines to the Parquet folder ``sink``, exactly once."""
    writer = clean.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
    writer = writer.outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return start_compiled(clean.sparkSession, writer)


def yearly_totals_stream(clean: DataFrame) -> DataFrame:
    """Clean rows and rice and wheat production per year, as a running aggregate."""
    return clean.groupBy("year").agg(
        F.count(F.lit(1)).alias("clean_rows"),
        F.sum("rice_production").cast("bigint").alias("rice_production"),
        F.sum("wheat_production").cast("bigint").alias("wheat_production"),
    )


def start_totals_sink(totals: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Write the complete current totals under ``table/batch=<id>`` after every batch."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        # The folder belongs to this batch id; a replay of the batch rewrites the same rows.
        batch.write.mode("overwrite").parquet(f"{table}/batch={batch_id}")

    writer = totals.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return start_compiled(totals.sparkSession, writer.foreachBatch(publish))


def read_totals(spark: SparkSession, table: str) -> DataFrame:
    """The newest published totals."""
    published = spark.read.parquet(table)
    return published.where(F.col("batch") == published.select(F.max("batch")).scalar()).drop("batch")


def run_clean_stream(
    spark: SparkSession,
    landing: str,
    schema: T.StructType,
    sink: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process every file now in ``landing`` and return the sink's committed rows."""
    clean = clean_line_stream(delivered_lines(spark, landing, schema, max_files_per_trigger))
    query = start_clean_sink(clean, sink, checkpoint)
    query.awaitTermination()
    return spark.read.parquet(sink)


def run_totals_stream(
    spark: SparkSession,
    landing: str,
    schema: T.StructType,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process every file now in ``landing`` and return the current yearly totals."""
    clean = clean_line_stream(delivered_lines(spark, landing, schema, max_files_per_trigger))
    query = start_totals_sink(yearly_totals_stream(clean), table, checkpoint)
    query.awaitTermination()
    return read_totals(spark, table)
