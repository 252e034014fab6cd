from __future__ import annotations

import datetime

from croppanel.operators import cleaning
from croppanel.streaming.clean_stream import run_clean_stream, run_totals_stream, start_compiled
from tests.builders import raw_rows


def _files(spark):
    day = datetime.datetime(2018, 3, 1)
    rows = []
    for f in range(4):
        for i in range(5):
            rows.append({
                "dist_code": i, "year": 2000 + f, "rice_production": float(i) + 0.9, "wheat_production": 1.5,
                "rice_area": -1.0 if i == 3 else 1.0,
                "source_file": f"f{f}.csv", "line_no": i + 2, "loaded_at": day + datetime.timedelta(days=f),
            })
    rows.append(dict(rows[0]))
    return raw_rows(spark, rows)


def test_clean_stream_survives_restart_exactly_once(spark, scratch_dir):
    raw = _files(spark)
    landing, sink, ckpt = scratch_dir + "/in", scratch_dir + "/out", scratch_dir + "/ckpt"
    for f in range(2):
        raw.where(f"source_file = 'f{f}.csv'").write.parquet(f"{landing}/{f:03d}")
    first = run_clean_stream(spark, landing + "/*", raw.schema, sink, ckpt)
    assert first.count() == 9
    # Started again with nothing new: nothing is repeated.
    assert run_clean_stream(spark, landing + "/*", raw.schema, sink, ckpt).count() == 9
    for f in range(2, 4):
        raw.where(f"source_file = 'f{f}.csv'").write.parquet(f"{landing}/{f:03d}")
    done = run_clean_stream(spark, landing + "/*", raw.schema, sink, ckpt)
    batch = cleaning.clean_lines(raw, keep=("source_file", "loaded_at"))
    assert done.exceptAll(batch).count() == 0 and batch.exceptAll(done).count() == 0


def test_yearly_totals_stream(spark, scratch_dir):
    raw = _files(spark)
    landing = scratch_dir + "/in"
    for f in range(4):
        raw.where(f"source_file = 'f{f}.csv'").write.parquet(f"{landing}/{f:03d}")
        totals = run_totals_stream(spark, landing + "/*", raw.schema, scratch_dir + "/totals", scratch_dir + "/ckpt")
    out = {r.year: (r.clean_rows, r.rice_production, r.wheat_production) for r in totals.collect()}
    assert out[2000] == (5, 0 + 1 + 2 + 4 + 0, 5)
    assert out[2003] == (4, 0 + 1 + 2 + 4, 4)


def test_streams_run_stages_that_the_jvm_compiles(spark, scratch_dir):
    name, seen = "spark.sql.codegen.hugeMethodLimit", []
    before = spark.conf.get(name)
    spark.range(3).write.parquet(scratch_dir + "/in")
    lines = spark.readStream.schema("id long").parquet(scratch_dir + "/in")
    writer = lines.writeStream.foreachBatch(lambda batch, _: seen.append(batch.sparkSession.conf.get(name))).trigger(availableNow=True)
    start_compiled(spark, writer.option("checkpointLocation", scratch_dir + "/ckpt")).awaitTermination()
    assert seen == ["8000"]
    assert spark.conf.get(name) == before
