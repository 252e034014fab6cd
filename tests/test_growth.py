from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from croppanel.operators import cleaning
from croppanel.operators.growth import DISTRICT_ORDER, FILE_ORDER, add_growth, row_positions
from croppanel.operators.ordering import scan_parts
from croppanel.schema import PANEL_COLUMNS
from croppanel.sources.tables import read_raw
from tests.builders import raw_rows

WORKED = [
    (1, 2010, 100, 200, 2000),
    (1, 2011, 110, 242, 2200),
    (1, 2013, 0, 0, 0),
    (1, 2014, 50, 100, 2000),
    (2, 2010, 200, 200, 1000),
    (2, 2011, 215, 200, 1000),
    (3, 2010, 10000, 100, 100),
    (3, 2011, 10449, 100, 100),
]


def _worked(spark):
    return cleaning.clean_lines(
        raw_rows(
            spark,
            [
                {"dist_code": d, "year": y, "rice_area": a, "rice_production": p, "rice_yield": yl}
                for d, y, a, p, yl in WORKED
            ],
        ),
        keep=("loaded_at", "source_file", "line_no"),
    )


def test_growth_in_file_order_crosses_districts(spark):
    for parts in (1, 3, 8):
        out = add_growth(_worked(spark), FILE_ORDER, parts=parts)
        got = [r.rice_growth for r in out.orderBy("dist_code", "year").collect()]
        assert got == [0, 14, -100, 0, 117, 2, 1470, 2], parts


def test_growth_by_district_restarts_each_district(spark):
    out = add_growth(_worked(spark), DISTRICT_ORDER)
    got = [r.rice_growth for r in out.orderBy("dist_code", "year").collect()]
    assert got == [0, 14, -100, 0, 0, 2, 0, 2]
    assert [r.wheat_growth for r in out.collect()] == [0] * len(WORKED)


def test_copies_of_a_line_get_zero_growth(spark):
    clean = _worked(spark)
    twice = clean.unionByName(clean.where("year = 2011"))
    out = add_growth(twice, FILE_ORDER, parts=5)
    growths = sorted(r.rice_growth for r in out.where("dist_code = 1 and year = 2011").collect())
    assert growths == [0, 14]
    assert out.count() == len(WORKED) + 3


def _same(left, right):
    return left.exceptAll(right).count() == 0 and right.exceptAll(left).count() == 0


def test_growth_does_not_depend_on_the_number_of_parts(spark, sf001):
    clean = cleaning.clean_lines(read_raw(spark, sf001), keep=("loaded_at", "source_file", "line_no"))
    for order in (FILE_ORDER, DISTRICT_ORDER):
        assert _same(add_growth(clean, order, parts=1), add_growth(clean, order, parts=37))


def test_one_file_and_many_files_give_the_same_growth(spark, sf001):
    clean = cleaning.clean_lines(read_raw(spark, sf001), keep=("source_file", "line_no"))
    line = Window.orderBy("source_file", "line_no", *PANEL_COLUMNS)
    numbered = clean.withColumn("n", F.row_number().over(line)).cache()
    one = numbered.withColumns({"source_file": F.lit("all.csv"), "line_no": F.col("n").cast("bigint")})
    many = numbered.withColumns({"source_file": F.format_string("%08d.csv", "n"), "line_no": F.lit(2).cast("bigint")})
    assert _same(add_growth(one, FILE_ORDER), add_growth(many, FILE_ORDER))


def test_prefix_scan_climbs_a_tree_of_parts(spark):
    rows = [(k, k % 4 + 1, f"last of {k}") for k in range(100) if k % 7]
    parts = spark.createDataFrame(rows, "_part long, _rows long, _last string")
    expected, total, last = {}, 0, None
    for part, size, end in rows:
        expected[part] = (total, last)
        total, last = total + size, end
    for fan_out in (3, 256):
        assert {r._part: (r._before, r._carry) for r in scan_parts(parts, fan_out).collect()} == expected


def test_row_positions_are_consecutive_in_file_order(spark, sf001):
    clean = cleaning.clean_lines(read_raw(spark, sf001), keep=("source_file", "line_no"))
    pos = row_positions(clean, parts=13)
    n = clean.count()
    stats = pos.agg(F.min("row_index"), F.max("row_index"), F.count_distinct("row_index")).first()
    assert tuple(stats) == (0, n - 1, n)
    w = Window.orderBy("source_file", "line_no", "dist_code", "year")
    expected = clean.select(
        (F.row_number().over(w) - 1).alias("row_index"), "dist_code", "year", "source_file", "line_no"
    )
    assert pos.exceptAll(expected).count() == 0


def test_a_hot_group_of_copies_is_regenerated_in_blocks(spark):
    from croppanel.operators.ordering import COPY_INDEX, repeat_rows

    counts = spark.createDataFrame([("hot", 120), ("cold", 2), ("none", 0)], "k string, n long")
    out = repeat_rows(counts, "n", block_rows=50, num_partitions=4)
    got = sorted((r.k, r[COPY_INDEX]) for r in out.collect())
    assert got == sorted([("hot", i) for i in range(120)] + [("cold", 0), ("cold", 1)])
    # The 120 copies came from three blocks, spread by hash over the partitions.
    per_partition = out.where("k = 'hot'").groupBy(F.spark_partition_id()).count().collect()
    assert max(r["count"] for r in per_partition) <= 100


def test_positions_of_a_hot_copy_group(spark):
    lines = raw_rows(spark, [{"dist_code": 1, "line_no": 2}] * 130 + [{"dist_code": 2, "line_no": 3}])
    clean = cleaning.clean_lines(lines, keep=("source_file", "line_no"))
    pos = sorted((r.row_index, r.dist_code) for r in row_positions(clean, parts=4).collect())
    assert pos == [(i, 1) for i in range(130)] + [(130, 2)]
    grown = add_growth(clean, FILE_ORDER, parts=4)
    assert grown.count() == 131 and grown.where("rice_growth <> 0").count() == 0
