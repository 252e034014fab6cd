from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from croppanel.operators.ordering import rank_in_order


@pytest.mark.parametrize("parts", [1, 3, 16])
def test_ranks_equal_those_of_one_window(spark, parts):
    # One group holds most rows, and one value in it fills several parts.
    rows = spark.range(3000).selectExpr(
        "case when id % 10 < 8 then 'large' when id % 10 = 8 then 'small' end as g",
        "case when id % 7 = 0 then null when id % 3 > 0 then 5.0 else cast(pmod(xxhash64(id), 40) as double) end as v",
        "id",
    )
    window = Window.partitionBy("g").orderBy(F.col("v").desc_nulls_last())
    expected = rows.select("*", F.when(F.col("v").isNotNull(), F.rank().over(window)).alias("place"))
    assert sorted(rank_in_order(rows, ["g"], "v", "place", parts).collect(), key=lambda r: r.id) == sorted(expected.collect(), key=lambda r: r.id)


def test_ranks_of_nothing_and_of_nulls(spark):
    empty = spark.createDataFrame([], "g string, v long")
    assert rank_in_order(empty, ["g"], "v", "place").collect() == []
    rows = spark.createDataFrame([("a", None), ("a", None), ("b", 2), ("b", 2), ("b", 1)], "g string, v long")
    assert sorted((r.g, r.v or 0, r.place) for r in rank_in_order(rows, ["g"], "v", "place", 4).collect() if r.v) == [("b", 1, 3), ("b", 2, 1), ("b", 2, 1)]
    assert rank_in_order(rows, ["g"], "v", "place", 4).where("place is null").count() == 2


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_district_ranks_equal_those_of_one_window(spark, request, folder):
    from croppanel.plans.jobs import district_crop_ranking

    ranked = district_crop_ranking(spark, request.getfixturevalue(folder)).cache()
    for value, place in (("production", "production_rank"), ("crop_yield", "yield_rank")):
        window = Window.partitionBy("crop").orderBy(F.col(value).desc_nulls_last())
        expected = F.when(F.col(value).isNotNull(), F.rank().over(window))
        assert ranked.withColumn("expected", expected).where(f"not (expected <=> {place})").count() == 0
    assert ranked.count() == 14 * ranked.select("dist_code").distinct().count() > 0
