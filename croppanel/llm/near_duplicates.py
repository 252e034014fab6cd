"""Near-duplicate documents by MinHash and an LSH forest.

A document is the set of its five-word shingles.  Two documents are linked
when the Jaccard similarity of their sets is at least 0.75, and linked
documents form components.

Documents with equal sets are reduced to one first.  The forest then sorts the
remaining signatures in several orders, each starting at another place of the
signature.  Rows that share a prefix stand side by side, so the documents with
the longest common prefix are neighbours whatever the length of that prefix: a
crowded region is searched at a greater depth than a sparse one.  Neighbours
whose signatures agree often enough are candidates, and every candidate pair is
confirmed on the full shingle sets.

What the neighbours do not join is compared in full: all rows that share a
prefix meet in cells of bounded size, and every candidate pair that still lies
in two components is confirmed once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from croppanel.llm.components import connected_components
from croppanel.llm.words import shingles, text_bytes, word_hashes

SHINGLE_WORDS = 5
MIN_PERCENT = 75
#: MinHash values of a signature, 16 bits each.
VALUES = 64
#: Sorted orders, and the values that neighbours must share at the start of one.
ORDERS, MIN_DEPTH = 16, 3
#: Bytes of the signature between the starts of two orders.
STEP = 2 * VALUES // ORDERS
#: Rows compared with each other at a time in the first search, and hubs carried on within a region.
BLOCK, HUBS = 128, 16
#: Rows, and shingles of these rows, that one half of a cell holds in the second search, about.
CELL_ROWS, CELL_SHINGLES = 4096, 1 << 23
#: Agreeing values that make a candidate: four standard deviations below 75 %.
MIN_AGREE = 34

_FACTORS = np.random.default_rng(11).integers(0, 1 << 63, (2, VALUES), np.uint64) * np.uint64(2) + np.uint64(1)


def minhash(hashes: np.ndarray) -> np.ndarray:
    """The signature of a set of 64-bit hashes."""
    best = np.full(VALUES, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(hashes), 4096):
        part = hashes[start : start + 4096]
        for k in range(VALUES):
            best[k] = min(best[k], ((part ^ _FACTORS[1, k]) * _FACTORS[0, k]).min())
    return (best >> np.uint64(20)).astype(">u2")


def _shingle_set(data: np.ndarray) -> np.ndarray:
    return np.unique(shingles(word_hashes(data), SHINGLE_WORDS))


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, keys, signatures = [], [], []
        for data in text_bytes(batch.column(1)):
            found = _shingle_set(data)
            sizes.append(len(found))
            keys.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None)
            signatures.append(minhash(found).tobytes() if len(found) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(signatures, pa.binary())],
            ["doc_id", "n_shingles", "set_key", "signature"],
        )


def _values(signatures: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(signatures.to_pylist()), ">u2").reshape(-1, VALUES).astype(np.uint16)


def _agreement(values: np.ndarray, new: int) -> np.ndarray:
    """How many values candidates share, for the rows from ``new`` on with all rows; 0 for other pairs."""
    agree = np.zeros((len(values) - new, len(values)), np.uint8)
    for k in range(VALUES):
        agree += values[new:, None, k] == values[None, :, k]
    agree[agree < MIN_AGREE] = 0
    agree[np.arange(len(agree)), np.arange(new, len(values))] = 0
    both = np.zeros((len(values), len(values)), np.int16)
    both[new:], both[:, new:] = agree, agree.T
    return both


def _forest(agree: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The fewest pairs that join all rows which candidates connect, the most similar pairs first."""
    best, source, pairs = np.where(agree.any(0), 0, -1), np.zeros(len(agree), np.int64), []
    while best.max() >= 0:
        k = int(best.argmax())
        if best[k]:
            pairs.append((k, source[k]))
        closer = (agree[k] > best) & (best >= 0)
        best[closer], source[closer] = agree[k, closer], k
        best[k] = -1
    return tuple(np.array(pairs, np.int64).reshape(-1, 2).T)


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The candidates among sorted rows that join each neighbourhood.

    Each region of rows with a common prefix is read block by block.  Some rows
    join the next block, so that a region of any size is searched in bounded
    memory: the last ones, and the hubs, which are the best connected.
    """
    region, kept = None, None
    for batch in batches:
        ids, orders = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        values = _values(batch.column(2))
        prefix = np.column_stack([orders.astype(np.uint16), values[:, :MIN_DEPTH]])
        starts = np.flatnonzero(np.r_[True, (prefix[1:] != prefix[:-1]).any(1)])
        left, right, block = [ids[:0]], [ids[:0]], [ids[:0]]
        for start, end in zip(starts, np.r_[starts[1:], len(ids)], strict=True):
            if kept is None or region != tuple(prefix[start]):
                region, kept = tuple(prefix[start]), (ids[:0], values[:0], np.zeros(0, np.int64))
            if end - start == 1 and end < len(ids) and not len(kept[0]):
                continue
            for at in range(start, end, BLOCK):
                rows = slice(at, min(end, at + BLOCK))
                joined = [np.concatenate([old, new[rows]]) for old, new in zip(kept, (ids, values), strict=False)]
                new = len(kept[0])
                agree = _agreement(joined[1], new)
                a, b = _forest(agree)
                left.append(joined[0][a])
                right.append(joined[0][b])
                block.append(np.full(len(a), ids[at] * ORDERS + orders[at]))
                degree = (agree > 0).sum(0)
                degree[:new] += kept[2]
                hubs = np.argsort(-degree, kind="stable")[:HUBS]
                keep = np.union1d(hubs, np.arange(max(0, len(degree) - HUBS), len(degree)))
                kept = (*(x[keep] for x in joined), degree[keep])
        a, b = np.concatenate(left), np.concatenate(right)
        pairs = np.unique(np.column_stack([np.minimum(a, b), np.maximum(a, b), np.concatenate(block)]), axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in pairs.T.copy()], ["a", "b", "block"])


def _candidates(signatures: DataFrame) -> DataFrame:
    """Pairs of neighbours in the sorted orders of (doc_id, signature).

    ``block`` names a small group of documents among which the pair was found.
    """
    return (
        signatures.withColumn("order", F.explode(F.sequence(F.lit(0), F.lit(ORDERS - 1))))
        .select(
            "doc_id",
            "order",
            F.concat(
                F.expr(f"substring(signature, order * {STEP} + 1)"), F.expr(f"substring(signature, 1, order * {STEP})")
            ).alias("signature"),
        )
        .repartitionByRange("order", "signature")
        .sortWithinPartitions("order", "signature", "doc_id")
        .mapInArrow(_neighbours, "a long, b long, block long")
        .groupBy("a", "b")
        .agg(F.min("block").alias("block"))
        .checkpoint()
    )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k, data in enumerate(text_bytes(batch.column(1))):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(k, 1), pa.array([_shingle_set(data).tobytes()], pa.binary())], ["doc_id", "shingles"]
            )


def _shingle_sets(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The shingle sets of the documents that occur in ``wanted``."""
    return texts.join(wanted.select("doc_id").distinct(), "doc_id").mapInArrow(_sets, "doc_id long, shingles binary")


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Linked pairs from rows sorted by block, each block's shingle sets before its pairs."""
    current, sets = None, {}
    for batch in batches:
        linked = np.zeros(len(batch), bool)
        blocks, left, right = (batch.column(k).to_pylist() for k in range(3))
        for k, data in enumerate(text_bytes(batch.column(3))):
            if blocks[k] != current:
                current, sets = blocks[k], {}
            if right[k] is None:
                sets[left[k]] = np.frombuffer(data.tobytes(), np.uint64)
                continue
            x, y = sets[left[k]], sets[right[k]]
            common = int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum())
            linked[k] = 100 * common >= MIN_PERCENT * (len(x) + len(y) - common)
        yield pa.RecordBatch.from_arrays([batch.column(1), batch.column(2)], ["a", "b"]).filter(pa.array(linked))


def _links(candidates: DataFrame, sets: DataFrame) -> DataFrame:
    """The candidate pairs that are similar enough; each set travels once for a block, not once for a pair."""
    members = candidates.select("block", F.explode(F.array("a", "b")).alias("doc_id")).distinct().join(sets, "doc_id")
    return (
        members.select("block", F.col("doc_id").alias("a"), F.lit(None).cast("long").alias("b"), "shingles")
        .union(candidates.select("block", "a", "b", F.lit(None).cast("binary")))
        .repartition("block")
        .sortWithinPartitions("block", F.col("b").asc_nulls_first())
        .mapInArrow(_confirm, "a long, b long")
    )


def _cells(signatures: DataFrame) -> DataFrame:
    """The rows of (doc_id, component_id, n_shingles, signature) that share a prefix with another component, dealt to cells.

    A region of any size is cut into parts, and each two parts meet in a cell.
    Rows of a cell are to be compared when their ``side`` is opposite, or 0.
    """
    rows = signatures.withColumn("order", F.explode(F.sequence(F.lit(0), F.lit(ORDERS - 1)))).select(
        "doc_id",
        "component_id",
        "n_shingles",
        "order",
        F.xxhash64("order", F.expr(f"substring(signature, order * {STEP} + 1, {2 * MIN_DEPTH})")).alias("region"),
    )
    parts = F.ceil(F.greatest(F.count("*") / CELL_ROWS, F.sum("n_shingles") / CELL_SHINGLES))
    regions = (
        rows.groupBy("region")
        .agg(parts.alias("parts"), F.min("component_id").alias("low"), F.max("component_id").alias("high"))
        .where("low < high")
        .select("region", "parts")
    )
    return (
        rows.join(regions, "region")
        .withColumn("part", F.expr("pmod(xxhash64(doc_id), parts)"))
        .withColumn("other", F.explode(F.expr("sequence(0L, parts - 1)")))
        .select(
            F.xxhash64("region", F.least("part", "other"), F.greatest("part", "other")).alias("cell"),
            "doc_id",
            "component_id",
            "order",
            F.signum(F.col("part") - F.col("other")).cast("int").alias("side"),
        )
        .join(signatures.select("doc_id", "signature"), "doc_id")
        .select("cell", "doc_id", "component_id", "order", "side", "signature")
    )


def _by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each cell, from rows sorted by cell."""
    rest = []
    for batch in batches:
        if not len(batch):
            continue
        cells = batch.column(0).to_numpy()
        starts = np.r_[0, np.flatnonzero(cells[1:] != cells[:-1]) + 1, len(cells)]
        for start, end in zip(starts[:-1], starts[1:], strict=True):
            if rest and rest[-1].column(0)[0].as_py() != cells[start]:
                yield pa.Table.from_batches(rest)
                rest = []
            rest.append(batch.slice(start, end - start))
    if rest:
        yield pa.Table.from_batches(rest)


class _Cell:
    """The rows of a cell as arrays."""

    def __init__(self, rows: pa.Table) -> None:
        self.ids, self.components, self.orders, self.sides = (rows.column(k).to_numpy().copy() for k in range(1, 5))
        self.values = _values(rows.column(5))

    def open_pairs(self, row: int) -> np.ndarray:
        """Later rows that are candidates for ``row`` in another component, unless an earlier order brings the two together."""
        later = row + 1 + np.flatnonzero((self.components[row + 1 :] != self.components[row]) & (self.sides[row + 1 :] == -self.sides[row]))
        same = self.values[later] == self.values[row]
        often = np.count_nonzero(same, axis=1) >= MIN_AGREE
        first = same[often].reshape(-1, ORDERS, VALUES // ORDERS)[:, :, :MIN_DEPTH].all(2).argmax(1)
        return later[often][first == self.orders[row]]


def _undecided(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of each cell that have a candidate in another component."""
    for rows in _by_cell(batches):
        cell, found = _Cell(rows), np.zeros(len(rows), bool)
        for row in range(len(rows) - 1):
            others = cell.open_pairs(row)
            found[others] = True
            found[row] |= len(others) > 0
        if found.any():
            yield from rows.filter(pa.array(found)).to_batches()


def _join_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that join the components of each cell; every candidate pair is confirmed unless its components are joined already."""
    for rows in _by_cell(batches):
        cell, left, right = _Cell(rows), [], []
        sets = [np.frombuffer(data.tobytes(), np.uint64) for data in text_bytes(rows.column(6))]
        sizes = np.array([len(s) for s in sets])
        names = np.split(np.unique(np.concatenate(sets), return_inverse=True)[1], np.cumsum(sizes)[:-1])
        own = np.zeros(sizes.sum(), bool)
        for row in range(len(rows) - 1):
            others = cell.open_pairs(row)
            if not len(others):
                continue
            own[names[row]] = True
            shared = own[np.concatenate([names[k] for k in others])]
            common = np.add.reduceat(shared, np.r_[0, np.cumsum(sizes[others])[:-1]], dtype=np.int64)
            own[names[row]] = False
            linked = others[100 * common >= MIN_PERCENT * (sizes[row] + sizes[others] - common)]
            joined, first = np.unique(cell.components[linked], return_index=True)
            left += [cell.ids[row]] * len(first)
            right += cell.ids[linked[first]].tolist()
            cell.components[np.isin(cell.components, joined)] = cell.components[row]
        if left:
            yield pa.RecordBatch.from_arrays([pa.array(left, pa.int64()), pa.array(right, pa.int64())], ["a", "b"])


def _remaining_links(signatures: DataFrame, texts: DataFrame) -> DataFrame:
    """Links between the components of (doc_id, component_id, n_shingles, signature), enough to join all that belong together."""
    cells = _cells(signatures)
    undecided = cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(_undecided, cells.schema).checkpoint()
    return (
        undecided.join(_shingle_sets(texts, undecided), "doc_id")
        .select(*cells.columns, "shingles")
        .repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(_join_cells, "a long, b long")
    )


def near_duplicates(docs: DataFrame) -> DataFrame:
    """The component of every document.

    Returns ``doc_id``, ``n_shingles`` (size of the shingle set),
    ``component_id`` (smallest ``doc_id`` of the component) and ``kept`` (true
    for that document).  Null and blank texts have an empty set and stand
    alone.  A text of fewer than five words is one shingle.  An empty table
    gives an empty result, and further columns of ``docs`` are ignored.

    The first search confirms just enough pairs to join the documents of each
    neighbourhood, which makes up most of every component without listing the
    pairs of a large group.  The second one confirms every candidate pair that
    is still in different components, however many a document has.
    """
    texts = docs.select("doc_id", "text")
    sketches = texts.mapInArrow(_sketch, "doc_id long, n_shingles long, set_key binary, signature binary").checkpoint()
    distinct = (
        sketches.where("n_shingles > 0")
        .groupBy("set_key")
        .agg(F.min("doc_id").alias("doc_id"), F.min("n_shingles").alias("n_shingles"), F.min("signature").alias("signature"))
    )
    candidates = _candidates(distinct.select("doc_id", "signature"))
    involved = candidates.select(F.explode(F.array("a", "b")).alias("doc_id"))
    components = connected_components(_links(candidates, _shingle_sets(texts, involved)))

    component = F.coalesce("component_id", "doc_id").alias("component_id")
    joined = distinct.join(components, "doc_id", "left").select("doc_id", component, "n_shingles", "signature")
    components = connected_components(_remaining_links(joined, texts).union(components.select("doc_id", "component_id")))

    groups = distinct.join(components, "doc_id", "left").select("set_key", component)
    return (
        sketches.select("doc_id", "n_shingles", "set_key")
        .join(groups, "set_key", "left")
        .select("doc_id", "n_shingles", component)
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of the ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
