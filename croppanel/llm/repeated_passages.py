"""Passages of 200 bytes that occur more than once, by parsing texts into phrases.

A rolling hash triggers at the smallest value within reach of every 200-byte
window, so equal windows have their trigger at the same place.  The windows
that share a trigger make up a phrase.  Equal texts give equal phrases wherever
they stand, and long repeats turn into a few repeated phrases.

Phrases are compared as a whole first.  A phrase that occurs twice is repeated
in full.  Only where phrases share the text at their trigger but differ around
it, at the ends of a repeat, are they cut into runs of windows and compared
again, and what still shares a part but differs is cut into single windows.  Of
equal phrases or runs only one goes on to the next comparison.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from croppanel.llm.words import span_hashes, text_bytes
from croppanel.workspace import run_dir

LENGTH = 200
#: Places in a window where its trigger can be (a power of two), and the bytes hashed there.
REACH = 128
GRAM = LENGTH - REACH + 1
BLOCK = 1 << 19
#: Windows in a run when phrases that differ are compared in parts.
RUN = 16
_PLACE = np.uint64((1 << 20) - 1)


def phrases(data: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """First and last window start, distance from the first to the trigger, hash at the trigger, and hash of each phrase of a text."""
    for offset in range(0, len(data) - LENGTH + 1, BLOCK):
        part = data[offset : offset + BLOCK + LENGTH - 1]
        starts = np.arange(len(part) - GRAM + 1)
        hashes = span_hashes(part, starts, starts + GRAM)
        lowest = (hashes & ~_PLACE) | starts.astype(np.uint64)
        width = 1
        while width < REACH:
            lowest = np.minimum(lowest[:-width], lowest[width:])
            width *= 2
        trigger = (lowest & _PLACE).astype(np.int64)
        first = np.flatnonzero(np.r_[True, trigger[1:] != trigger[:-1]])
        last = np.r_[first[1:], len(trigger)] - 1
        core, phrase = hashes[trigger[first]], span_hashes(part, first, last + LENGTH)
        yield first + offset, last + offset, trigger[first] - first, core.view(np.int64), phrase.view(np.int64)


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "first", "last", "reach", "part", "whole"]
    for batch in batches:
        for doc_id, data in zip(batch.column(0).to_pylist(), text_bytes(batch.column(1)), strict=True):
            for columns in phrases(data):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(columns[0]), doc_id)), *map(pa.array, columns)], names)


def _phrase_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the listed phrases of each text, one row for each phrase."""
    for batch in batches:
        for k, data in enumerate(text_bytes(batch.column(1))):
            columns = [batch.column(c)[k].values for c in range(2, 6)]
            spans = zip(columns[0].to_numpy(), columns[1].to_numpy(), strict=True)
            texts = pa.array([data[first : last + LENGTH].tobytes() for first, last in spans], pa.binary())
            ids = pa.array(np.full(len(texts), batch.column(0)[k].as_py()))
            yield pa.RecordBatch.from_arrays([ids, columns[0], *columns, texts], ["doc_id", "phrase", "first", "last", "reach", "single", "text"])


def _cut(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Cut ranges of windows into runs of ``size``, counted from the trigger so that equal windows are in like runs.

    ``part`` is the hash of the bytes that all windows of a full run share, and
    ``whole`` the hash of all bytes of the run.  Rows have the columns of
    ``_phrase_texts``, and ``text`` starts at the window ``phrase``.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_id, phrase, first, last, reach, single = (batch.column(c).to_numpy() for c in range(6))
            texts = list(text_bytes(batch.column(6)))
            data = np.concatenate(texts) if texts else np.zeros(0, np.uint8)
            trigger = first + reach
            nearest = (trigger - last) // size
            runs = (trigger - first) // size - nearest + 1
            row = np.repeat(np.arange(len(runs)), runs)
            end = trigger[row] - size * (nearest[row] + np.arange(len(row)) - np.repeat(np.cumsum(runs) - runs, runs))
            low, high = np.maximum(first[row], end - size + 1), np.minimum(last[row], end)
            moved = (np.cumsum([0, *map(len, texts)])[:-1] - phrase)[row]
            part = span_hashes(data, end + moved, end + moved - size + 1 + LENGTH)
            whole = span_hashes(data, low + moved, high + moved + LENGTH)
            columns = [doc_id[row], phrase[row], low, high, trigger[row] - low, single[row], part.view(np.int64), whole.view(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "phrase", "first", "last", "reach", "single", "part", "whole"])

    return cut


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for k, data in enumerate(text_bytes(batch.column(1))):
            change = np.zeros(len(data) + 1, np.int64)
            if batch.column(2)[k].is_valid:
                first, last = (np.array(batch.column(c)[k].as_py(), np.int64) for c in (2, 3))
                np.add.at(change, first, 1)
                np.add.at(change, last + LENGTH, -1)
            covered = np.cumsum(change)[:-1] > 0
            runs = int((covered & ~np.r_[False, covered[:-1]]).sum()) if len(data) else 0
            rows.append((len(data), int(covered.sum()), runs, hashlib.sha256(data[~covered].tobytes()).hexdigest()))
        columns = [batch.column(0), *(pa.array(c) for c in zip(*rows, strict=True))]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def _stored(table: DataFrame) -> DataFrame:
    """The table written to the shared folder and read again; Parquet takes a fraction of a checkpoint's space."""
    path = run_dir(table.sparkSession, "repeated_passages")
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def _compare(pieces: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The pieces that occur again as a whole, and one of each kind of those that share only their ``part`` with others.

    ``single`` is 1 for pieces not yet known to be repeated.
    """
    place = F.struct(*(c for c in pieces.columns if c not in ("part", "whole")))
    kinds = _stored(pieces.groupBy("part", "whole").agg(F.min(place).alias("place"), F.count("*").alias("n")))
    again = pieces.where("single = 1").join(kinds.where("n > 1").select("part", "whole"), ["part", "whole"], "left_semi")
    unlike = kinds.groupBy("part").count().where("count > 1").select("part")
    open_ones = kinds.join(unlike, "part", "left_semi").select("place.*", "n").withColumn("single", F.when(F.col("n") == 1, F.col("single")).otherwise(F.lit(0).cast("long")))
    return again.select("doc_id", "first", "last"), open_ones.drop("n")


def repeated_windows(docs: DataFrame) -> DataFrame:
    """The ranges of 200-byte windows that also start elsewhere: ``doc_id``, ``first`` and ``last`` start."""
    texts = docs.select("doc_id", "text")
    parsed = texts.mapInArrow(_parse, "doc_id long, first long, last long, reach long, part long, whole long")
    shared = parsed.groupBy("part").count().where("count > 1").select("part")
    parsed = _stored(parsed.join(shared, "part", "left_semi"))
    phrases, unlike = _compare(parsed.withColumn("single", F.lit(1).cast("long")))

    columns = ("first", "last", "reach", "single")
    listed = unlike.groupBy("doc_id").agg(*(F.collect_list(c).alias(c) for c in columns))
    ranges = "doc_id long, phrase long, first long, last long, reach long, single long"
    unlike = _stored(texts.join(listed, "doc_id").mapInArrow(_phrase_texts, f"{ranges}, text binary"))
    runs, parts = _compare(_stored(unlike.mapInArrow(_cut(RUN), f"{ranges}, part long, whole long")))

    parts = parts.join(unlike.select("doc_id", "phrase", "text"), ["doc_id", "phrase"]).select(unlike.columns)
    windows = _stored(parts.mapInArrow(_cut(1), f"{ranges}, part long, whole long").select("doc_id", "first", "single", "whole"))
    again = windows.groupBy("whole").count().where("count > 1").select("whole")
    ends = windows.where("single = 1").join(again, "whole", "left_semi").select("doc_id", "first", F.col("first").alias("last"))
    return phrases.union(runs).union(ends)


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """What is left of each document without the bytes of repeated 200-byte strings.

    Returns ``doc_id``, ``n_bytes`` of the UTF-8 text, ``n_removed``,
    ``n_spans`` (removed runs) and ``kept_sha256`` of the bytes that stay.  All
    copies go, the first one included.  Null counts as empty, and a text of
    fewer than 200 bytes loses nothing.  An empty table gives an empty result,
    and further columns of ``docs`` are ignored.
    """
    ranges = repeated_windows(docs).groupBy("doc_id").agg(F.collect_list("first").alias("first"), F.collect_list("last").alias("last"))
    return (
        docs.select("doc_id", "text")
        .join(ranges, "doc_id", "left")
        .mapInArrow(_remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table without repeated passages."""
    return remove_repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
