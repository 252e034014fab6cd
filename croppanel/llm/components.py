"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F


#: Edges for each task of a round, at least; small tables are not worth many tasks.
TASK_EDGES = 100_000


def _fingerprint(edges: DataFrame) -> Row:
    """Tells two sets of distinct edges apart without joining them."""
    return edges.agg(F.count("*").alias("edges"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked id.

    ``links`` holds pairs ``a``, ``b``.  Returns ``doc_id`` and
    ``component_id`` for every id that occurs in a pair.

    Each round joins all neighbours of an id to the smallest of them, first the
    larger ones and then the smaller ones.  Links turn into stars in about
    log(n) rounds, and a round only groups and joins, so a component may be of
    any size.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = _fingerprint(edges)
    while True:
        tasks = 1 + before.edges // TASK_EDGES
        both = edges.union(edges.select("b", "a")).coalesce(tasks)
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).coalesce(tasks).distinct()
        root = large.coalesce(tasks).groupBy("a").agg(F.min("b").alias("m"))
        small = (
            large.join(root, "a")
            .select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
            .select("e.a", "e.b")
            .where("a <> b")
            .coalesce(tasks)
            .distinct()
            .coalesce(tasks)
            .checkpoint()
        )
        after = _fingerprint(small)
        if after == before:
            return small.select(F.col("a").alias("doc_id"), F.col("b").alias("component_id")).union(
                small.select(F.col("b").alias("doc_id"), F.col("b").alias("component_id")).distinct()
            )
        edges, before = small, after
