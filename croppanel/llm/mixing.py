"""Mixing sources to target weights by temperature.

A source's weight is its share of all tokens raised to an exponent between 0
and 1, normalised.  An exponent of 1 keeps the shares, 0 gives every source the
same weight.  The exponent is bisected until it just meets a limit on how often
a source is repeated, or a target entropy.

The mix reads the largest source once and repeats the others as their weights
demand, so every document occurs.  Each pass over a source takes its documents
in another random order.  The mix is divided into blocks of equal budget, and
each source fills its weight's part of every block.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

MAX_REPEATS = 4.0
BLOCK_TOKENS = 1_000_000
#: Slices of each source's random order whose tokens are summed to place documents.
SLICES = 1024
#: Exponents tried at once, and how often their interval is narrowed.
_TRIED, _ROUNDS = 32, 4


def count_tokens(text: Column) -> Column:
    """Words of a text, at least 1 so that an empty document still has a place."""
    return F.greatest(F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)), F.lit(1)).cast("long")


def find_exponent(sources: DataFrame, max_repeats: float | None = MAX_REPEATS, min_entropy: float | None = None) -> float:
    """The largest exponent that meets the entropy, or else the smallest that keeps the limit on repetition.

    ``sources`` holds ``tokens`` for each source.  ``min_entropy`` is a part
    (0 to 1) of the entropy that equal weights would have.
    """
    size = sources.agg(F.sum("tokens").alias("all"), F.max("tokens").alias("most"), F.min("tokens").alias("least"), F.count("*").alias("n")).first()
    if size["n"] < 2 or size["most"] == size["least"]:
        return 1.0
    low, high = 0.0, 1.0
    for _ in range(_ROUNDS):
        tried = [low + (high - low) * k / _TRIED for k in range(_TRIED + 1)]
        if min_entropy is None:
            good = [x for x in tried if (size["most"] / size["least"]) ** (1 - x) <= max_repeats]
            high = min(good, default=1.0)
            low = max((x for x in tried if x < high), default=high)
            continue
        power = [F.pow(F.col("tokens") / size["all"], F.lit(x)) for x in tried]
        sums = sources.agg(*(F.struct(F.sum(p).alias("p"), F.sum(p * F.log(p)).alias("plogp")) for p in power)).first()
        entropy = [math.log(s["p"]) - s["plogp"] / s["p"] for s in sums]
        low = max((x for x, e in zip(tried, entropy, strict=True) if e >= min_entropy * math.log(size["n"])), default=0.0)
        high = min((x for x in tried if x > low), default=low)
    return high if min_entropy is None else low


def mix_sources(
    docs: DataFrame, max_repeats: float | None = MAX_REPEATS, min_entropy: float | None = None, block_tokens: int = BLOCK_TOKENS, seed: int = 1
) -> DataFrame:
    """The order in which training reads the documents.

    Returns one row for each reading of a document: ``doc_id``, ``source``,
    ``n_tokens``, ``weight`` of the source, ``pass`` (0 for the first reading),
    ``block`` and ``place``, a random number that orders a block.  Documents
    without a source form a source of their own, with a null name.  An empty
    text counts as one token.  An empty table gives an empty result, and
    further columns of ``docs`` are ignored.
    """
    sized = docs.select("doc_id", "source", count_tokens(F.col("text")).alias("n_tokens")).checkpoint()
    sources = sized.groupBy("source").agg(F.sum("n_tokens").alias("tokens")).checkpoint()
    exponent = find_exponent(sources, max_repeats, min_entropy)
    total = sources.agg(
        F.sum("tokens").alias("tokens"), F.max("tokens").alias("most"), F.sum(F.pow(F.col("tokens").cast("double"), F.lit(exponent))).alias("powers")
    ).first()
    if not total["tokens"]:
        return sized.select("doc_id", "source", "n_tokens", *(F.lit(0).cast(t).alias(n) for n, t in _PLAN))

    weight = F.pow(F.col("tokens").cast("double"), F.lit(exponent)) / total["powers"]
    budget = total["most"] / (total["most"] ** exponent / total["powers"])
    blocks = max(1, math.ceil(budget / block_tokens))
    quotas = sources.select(F.col("source").alias("from"), "tokens", weight.alias("weight"), F.greatest(weight * budget / F.col("tokens"), F.lit(1.0)).alias("passes"))

    order = F.xxhash64(F.lit(seed), "pass", "doc_id")
    drawn = (
        sized.join(quotas, F.col("source").eqNullSafe(F.col("from")))
        .select("doc_id", "source", "n_tokens", "tokens", "weight", "passes", F.explode(F.sequence(F.lit(0), F.ceil("passes").cast("int") - 1)).alias("pass"))
        .withColumn("place", F.shiftrightunsigned(order, 11) / float(1 << 53))
        .withColumn("slice", F.floor(F.col("place") * SLICES).cast("int"))
    )
    earlier = Window.partitionBy("source", "pass").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = (
        drawn.groupBy("source", "pass", "slice")
        .agg(F.sum("n_tokens").alias("slice_tokens"))
        .withColumn("before", F.coalesce(F.sum("slice_tokens").over(earlier), F.lit(0)))
        .select(F.col("source").alias("from"), F.col("pass").alias("in_pass"), F.col("slice").alias("in_slice"), "slice_tokens", "before")
        .checkpoint()
    )
    within = F.col("place") * SLICES - F.col("slice")
    read = (F.col("before") + within * F.col("slice_tokens")) / F.col("tokens")
    position = (F.col("pass") + read) / F.col("passes")
    same_slice = F.col("source").eqNullSafe(F.col("from")) & F.expr("pass = in_pass AND slice = in_slice")
    return (
        drawn.join(slices, same_slice)
        .where(position < 1)
        .select(
            "doc_id", "source", "n_tokens", "weight", "pass", F.floor(position * blocks).cast("long").alias("block"), "place"
        )
    )


_PLAN = (("weight", "double"), ("pass", "int"), ("block", "long"), ("place", "double"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reading order of the ``documents`` table with its sources mixed."""
    return mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
