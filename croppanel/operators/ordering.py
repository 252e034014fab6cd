"""Row order over a whole table without funnelling it through one task.

Spark's ``lag`` and ``row_number`` need a window partition, and a window
with no partition runs as a single task.  Here a table is dealt by range into
sorted parts instead, and what a part needs to know of the rows before it (their
number, or the last of them) comes from a prefix scan over one row for each
part.  The scan climbs a tree: parts are summed up in groups of ``FAN_OUT``,
these groups in groups again, so no step looks at more than ``FAN_OUT`` rows at
once.  Files, districts and repeated lines of any size are split between parts.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from croppanel.workspace import run_dir

COPIES = "_copies"
COPY_INDEX = "_copy"
HAS_PREVIOUS = "_has_prev"

# Parts, or groups of parts, that one step of the prefix scan sums up.
FAN_OUT = 256
# Most copies of one row regenerated by a single task.
DEFAULT_COPY_BLOCK = 50_000


def previous_name(column: str) -> str:
    return f"_prev_{column}"


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as Parquet below the shared checkpoint folder and read it back.

    Used where several branches of one job need the same shuffled result:
    it is computed once, later stages read columnar files on shared storage,
    and a lost executor does not send the job back to the raw input.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def collapse_copies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per distinct value of ``columns`` with its number of copies.

    The partial aggregate runs before the shuffle, so a hot group of copies
    is reduced to one row per task before it moves.
    """
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias(COPIES))


def repeat_rows(
    df: DataFrame,
    times: str,
    index: str = COPY_INDEX,
    block_rows: int = DEFAULT_COPY_BLOCK,
    num_partitions: int | None = None,
) -> DataFrame:
    """Emit each row ``times`` times, numbering the copies 0, 1, ... in ``index``.

    Large counts are cut into blocks of at most ``block_rows`` copies and the
    blocks are hash-distributed, so no task regenerates more than one block
    of a hot row.  Rows with a count of 0 or less produce nothing.
    """
    blk = "_blk"
    blocks = df.where(F.col(times) > 0).withColumn(
        blk, F.explode(F.sequence(F.lit(0), F.floor((F.col(times) - 1) / block_rows).cast("int")))
    )
    spread = (
        blocks.repartition(num_partitions, F.xxhash64(*df.columns, blk))
        if num_partitions
        else blocks.repartition(F.xxhash64(*df.columns, blk))
    )
    first = F.col(blk).cast("bigint") * block_rows
    last = F.least(first + block_rows, F.col(times).cast("bigint")) - 1
    return spread.withColumn(index, F.explode(F.sequence(first, last))).drop(blk)


def sorted_parts(df: DataFrame, order_by: Sequence[str], parts: int | None = None) -> DataFrame:
    """``df`` in sorted parts, each before the next, with ``_part`` and the place ``_at`` of a row in it.

    Rows that tie on ``order_by`` are interchangeable and may be split between
    parts.  ``parts`` is the number of parts, by default the session's number
    of shuffle partitions.
    """
    tie = "_tie"
    keys = [*order_by, tie]
    spread = df.withColumn(tie, F.monotonically_increasing_id())
    dealt = spread.repartitionByRange(parts, *keys) if parts else spread.repartitionByRange(*keys)
    # The id counts the rows of each partition from 0 and holds the partition's number above 33 bits.
    numbered = dealt.sortWithinPartitions(*keys).withColumn("_id", F.monotonically_increasing_id())
    place = {"_part": F.shiftright("_id", 33), "_at": F.col("_id").bitwiseAND((1 << 33) - 1)}
    return materialize(numbered.withColumns(place).drop(tie, "_id"), "sorted_parts")


def scan_parts(parts: DataFrame, fan_out: int = FAN_OUT) -> DataFrame:
    """What comes before each part: the number of rows ``_before``, and the last row ``_carry``.

    ``parts`` has a row for each part that is not empty: ``_part``, its number
    of rows ``_rows`` and its last row ``_last``.
    """
    group = F.floor(F.col("_part") / fan_out)
    earlier = Window.partitionBy("_group").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    within = parts.withColumn("_group", group).select(
        "_part",
        "_group",
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"),
        F.last("_last").over(earlier).alias("_carry"),
    )
    if not (parts.agg(F.max("_part")).first()[0] or 0) >= fan_out:
        return within.drop("_group")
    groups = parts.groupBy(group.alias("_part")).agg(F.sum("_rows").alias("_rows"), F.max_by("_last", "_part").alias("_last"))
    above = scan_parts(groups, fan_out).select(
        F.col("_part").alias("_group"), F.col("_before").alias("_before_group"), F.col("_carry").alias("_carry_group")
    )
    return within.join(above, "_group").select(
        "_part", (F.col("_before") + F.col("_before_group")).alias("_before"), F.coalesce("_carry", "_carry_group").alias("_carry")
    )


def lag_in_order(
    df: DataFrame,
    values: Sequence[str],
    order_by: Sequence[str],
    partition_by: Sequence[str] = (),
    parts: int | None = None,
) -> DataFrame:
    """Add the previous row's ``values`` in the order of ``partition_by`` and ``order_by``, as ``_prev_<v>``.

    ``_has_prev`` is false on the first row of each sequence, that is, of each
    combination of ``partition_by``.
    """
    rows = sorted_parts(df, [*partition_by, *order_by], parts)
    kept = F.struct(*dict.fromkeys([*partition_by, *values]))
    last = materialize(rows.groupBy("_part").agg(F.count("*").alias("_rows"), F.max_by(kept, "_at").alias("_last")), "part_ends")
    before = F.coalesce(F.lag(kept).over(Window.partitionBy("_part").orderBy("_at")), F.col("_carry"))
    same = reduce(lambda a, b: a & b, [F.col("_previous")[k].eqNullSafe(F.col(k)) for k in partition_by], F.lit(True))
    return (
        rows.join(scan_parts(last).select("_part", "_carry"), "_part")
        .withColumn("_previous", before)
        .withColumn(HAS_PREVIOUS, F.col("_previous").isNotNull() & same)
        .withColumns({previous_name(v): F.when(F.col(HAS_PREVIOUS), F.col("_previous")[v]) for v in values})
        .drop("_part", "_at", "_carry", "_previous")
    )


def position_in_order(df: DataFrame, order_by: Sequence[str], name: str, parts: int | None = None) -> DataFrame:
    """Add the 0-based position of each row in the order of ``order_by``; rows that tie get consecutive ones."""
    rows = sorted_parts(df, order_by, parts)
    sizes = materialize(rows.groupBy("_part").agg(F.count("*").alias("_rows"), F.lit(None).cast("int").alias("_last")), "part_sizes")
    return rows.join(scan_parts(sizes), "_part").withColumn(name, F.col("_before") + F.col("_at")).drop("_part", "_at", "_before", "_carry")


def rank_in_order(df: DataFrame, partition_by: Sequence[str], value: str, name: str, parts: int | None = None) -> DataFrame:
    """Add the rank of each row within ``partition_by``, largest ``value`` first, as ``name``.

    Equal values share a rank and leave a gap after it; a null value has no rank
    and changes no other one.  One group, and even one value, may fill many
    parts: a part ranks its own rows, then adds what its group holds in the parts
    before.  A value that goes on from the part before keeps the rank it has there.
    """
    group, key = F.struct(*partition_by), [F.col(value).isNull(), -F.col(value)]
    placed = df.withColumns({"_group": group, "_absent": key[0], "_key": key[1]})
    rows = sorted_parts(placed, ["_group", "_absent", "_key"], parts)
    within = Window.partitionBy("_part", "_group").orderBy("_absent", "_key")
    ranked = rows.withColumn("_rank", F.rank().over(within))

    # One row for each part and group in it; a group's window holds one row per part.
    ends = ranked.where("not _absent").groupBy("_group", "_part").agg(
        F.count("*").alias("_rows"), F.max("_key").alias("_last"), F.max("_rank").alias("_last_rank")
    )
    in_order = Window.partitionBy("_group").orderBy("_part")
    before = F.coalesce(F.sum("_rows").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    first_seen = F.min(F.col("_before") + F.col("_last_rank")).over(Window.partitionBy("_group", "_last"))
    carried = (
        ends.withColumn("_before", before)
        .withColumn("_first_seen", first_seen)
        .select("_group", "_part", "_before", F.lag("_last").over(in_order).alias("_carry"), F.lag("_first_seen").over(in_order).alias("_carry_rank"))
    )
    goes_on = F.col("_key") == F.col("_carry")
    rank = F.when(~F.col("_absent"), F.when(goes_on, F.col("_carry_rank")).otherwise(F.col("_before") + F.col("_rank")))
    return ranked.join(carried, ["_part", "_group"], "left").select(*df.columns, rank.cast("int").alias(name))
