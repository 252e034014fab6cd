"""Values at the edge of what a column can hold, and files that arrive late."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from croppanel.operators.cleaning import truncate_measures
from croppanel.operators.profiling import approx_distinct_counts
from croppanel.operators.stats import linear_fit_band, pair_moments, pearson_from, slope_from
from croppanel.sources.catalog import reject_reason
from croppanel.schema import MEASURES, PANEL_COLUMNS
from croppanel.streaming.clean_stream import delivered_lines


def test_constant_area_has_no_slope_or_correlation_at_any_size(spark):
    rows = spark.range(0, 98, 1, 2).select(F.lit(0.1).alias("x"), (F.col("id") * 0.37).alias("y"))
    found = rows.agg(*pair_moments("x", "y", "m_")).select(slope_from("m_"), pearson_from("m_")).first()
    assert tuple(found) == (None, None)
    band = linear_fit_band(rows.withColumn("g", F.lit(1)), ["g"], "x", "y", points=3, replicates=20).collect()
    assert all((r.fit, r.ci_low, r.ci_high) == (None, None, None) for r in band)


def test_values_beyond_bigint_stay_present_and_are_rejected(spark):
    measures = [F.lit(1e19 if m == MEASURES[0] else 1.5).alias(m) for m in MEASURES]
    row = spark.range(1).select(F.col("id").alias("dist_code"), F.lit(2000).alias("year"), F.lit("s").alias("state_name"), F.lit("d").alias("dist_name"), *measures)
    clean = truncate_measures(row).select(*PANEL_COLUMNS)
    assert clean.first()[MEASURES[0]] > 2**62 and clean.first()[MEASURES[1]] == 1
    assert clean.select(reject_reason(clean)).first()[0] == f"{MEASURES[0]} out of int range"


def test_empty_strings_count_as_a_value(spark):
    df = spark.createDataFrame([("",), ("x",), (None,)], "name string")
    assert "2" in {str(v) for v in approx_distinct_counts(df).first()}


def test_stream_reads_files_with_old_modification_times(spark, scratch_dir):
    landing, work = f"{scratch_dir}/landing", f"{scratch_dir}/work"

    def land(number: int, age_days: int) -> None:
        spark.range(number, number + 1).coalesce(1).write.mode("append").parquet(landing)
        for name in os.listdir(landing):
            path = f"{landing}/{name}"
            if name.startswith("part") and path not in known:
                known.add(path)
                when = os.path.getmtime(path) - age_days * 86400
                os.utime(path, (when, when))

    known: set[str] = set()
    for number, age in enumerate((0, 30, 0)):
        land(number, age)
        stream = delivered_lines(spark, landing, spark.range(1).schema).writeStream.format("parquet")
        stream.option("checkpointLocation", f"{work}/log").option("path", f"{work}/out").trigger(availableNow=True).start().awaitTermination()
        assert spark.read.parquet(f"{work}/out").count() == number + 1
