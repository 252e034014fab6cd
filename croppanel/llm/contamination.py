"""Benchmark questions inside documents, also with other numbers and names.

Texts become templates: numbers, names and units turn into typed placeholders,
and all other words stay.  Windows of five template words are joined between
documents and benchmark items by hash, once with names as placeholders and once
with names as words, since only capital letters tell a name.  A copied question keeps its templates
when its values change, but each value must then change everywhere alike: along
one alignment of document and item, every item value has to stand against a
single document value.  A document contains an item when consistent alignments
cover at least 75 % of the item's windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from croppanel.llm.words import ASCII_LOWER, IS_PUNCTUATION, blocks, shingles, span_hashes, text_bytes, word_spans

WINDOW = 5
MIN_SHARE = 0.75
MIN_CONSISTENT = 0.75
#: Size of the table that tells windows which surely are in no item; further ones are left to the join.
FILTER_SIZE = 1 << 22

UNITS = (
    "mm cm m km in ft yd mi mg g kg lb oz ml l gal s sec min h hr day days week weeks month months year years "
    "hour hours minute minutes second seconds meter meters metre metres mile miles foot feet inch inches gram grams "
    "pound pounds liter liters litre litres percent degree degrees dollar dollars euro euros cent cents"
)
_NUMBER, _NAME, _UNIT = (np.uint64(n) for n in (1, 2, 3))
_IS_DIGIT = np.array([48 <= c < 58 for c in range(256)])
_ENDS_SENTENCE = np.array([chr(c) in ".!?\n:" for c in range(256)])


def _hash_word(word: str) -> np.uint64:
    data = np.frombuffer(word.encode(), np.uint8)
    return span_hashes(data, np.array([0]), np.array([len(data)]))[0]


_UNIT_HASHES = np.sort(np.array([_hash_word(w) for w in UNITS.split()], np.uint64))


def _sums(flags: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])


def template(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the template words of a text, of those with names left as words, and of the words themselves."""
    templates, unnamed, words = ([np.zeros(0, np.uint64)] for _ in range(3))
    for block in blocks(data):
        lowered = ASCII_LOWER[block]
        starts, ends = word_spans(lowered, IS_PUNCTUATION)
        hashes = span_hashes(lowered, starts, ends)
        digits, stops = _sums(_IS_DIGIT[block]), _sums(_ENDS_SENTENCE[block])
        before = np.r_[0, ends[:-1]][: len(starts)]
        capital = block[starts] != lowered[starts]
        inside = stops[starts] == stops[before]
        inside[:1] = False
        kinds = hashes.copy()
        kinds[_UNIT_HASHES[np.minimum(np.searchsorted(_UNIT_HASHES, hashes), len(_UNIT_HASHES) - 1)] == hashes] = _UNIT
        kinds[digits[ends] > digits[starts]] = _NUMBER
        unnamed.append(kinds)
        templates.append(np.where(capital & inside & (kinds == hashes), _NAME, kinds))
        words.append(hashes)
    return np.concatenate(templates), np.concatenate(unnamed), np.concatenate(words)


def _windows(texts: DataFrame, may_match: np.ndarray | None = None, short: tuple[int, ...] = ()) -> DataFrame:
    """The template windows of (id, text): ``window`` hash, ``at``, and the ``value`` of a first word that is a placeholder.

    ``of`` is the number of windows of the text, ``width`` their length, and
    ``plain`` a hash of the window's own words.
    With ``may_match``, only windows whose place in that table is set.  Runs of
    unchanged words are added for each length in ``short``, and without
    ``may_match`` for a text that is shorter than a window.
    """
    shared = texts.sparkSession.sparkContext.broadcast(may_match)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keep = shared.value
        for batch in batches:
            ids = batch.column(0).to_numpy()
            rows = []
            for doc_id, data in zip(ids, text_bytes(batch.column(1)), strict=True):
                named, unnamed, words = template(data)
                width = min(WINDOW, len(words))
                runs = short if keep is not None else (width,) if 0 < width < WINDOW else ()
                windows, of = shingles(named, WINDOW), max(0, len(words) - width + 1)
                plain = shingles(words, WINDOW)
                for kinds, hashes in ((named, windows), (unnamed, shingles(unnamed, WINDOW)), *((words, shingles(words, n)) for n in runs if n <= len(words))):
                    wanted = np.ones(len(hashes), bool) if keep is None else keep[hashes % np.uint64(FILTER_SIZE)]
                    if kinds is unnamed:
                        wanted = wanted & (hashes != windows)
                    at = np.flatnonzero(wanted)
                    if len(at):
                        values = np.where(kinds[at] <= _UNIT, words[at], np.uint64(0))
                        own = (hashes if kinds is words else plain)[at].view(np.int64)
                        rows.append((np.full(len(at), doc_id), hashes[at].view(np.int64), at, values.view(np.int64), np.full(len(at), of), np.full(len(at), width), own))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*rows, strict=True)], ["id", "window", "at", "value", "of", "width", "plain"])

    return texts.mapInArrow(found, "id long, window long, at long, value long, of long, width long, plain long")


def contaminated_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The benchmark items that each document contains.

    Returns ``doc_id``, ``item_id``, ``share`` (covered part of the item's
    windows) and ``exact`` (all words of these unchanged), one row for each pair.
    Null and empty texts contain nothing.  An item of fewer than five words is
    one window: a longer document has to hold its words unchanged.  Empty
    tables give an empty result, and further columns are ignored.
    """
    items = _windows(benchmark.where("item_id is not null").select(F.col("item_id").cast("long").alias("item_id"), "text")).checkpoint()
    places = items.select(F.expr(f"pmod(window, {FILTER_SIZE})").alias("place"), "width").distinct().toPandas()
    may_match = np.zeros(FILTER_SIZE, bool)
    may_match[places["place"].to_numpy(np.int64)] = True

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    pairs = (
        _windows(texts, may_match, tuple(n for n in range(1, WINDOW) if (places["width"] == n).any()))
        .select(F.col("id").alias("doc_id"), "window", F.col("at").alias("doc_at"), F.col("value").alias("doc_value"), F.col("plain").alias("doc_plain"))
        .join(items.select(F.col("id").alias("item_id"), "window", "at", "value", "of", "plain"), "window")
    )
    aligned = (
        pairs.groupBy("doc_id", "item_id", (F.col("doc_at") - F.col("at")).alias("shift"))
        .agg(
            F.collect_set("at").alias("covered"),
            F.collect_set(F.when(F.col("value") != 0, F.struct("value", "doc_value"))).alias("values"),
            F.max("of").alias("of"),
            F.bool_and(F.col("plain") == F.col("doc_plain")).alias("unchanged"),
        )
        .where(F.size(F.array_distinct("values.value")) >= MIN_CONSISTENT * F.size("values"))
    )
    share = F.size(F.array_distinct(F.flatten(F.collect_list("covered")))) / F.max("of")
    return (
        aligned.groupBy("doc_id", "item_id")
        .agg(share.alias("share"), F.bool_and("unchanged").alias("exact"))
        .where(F.col("share") >= MIN_SHARE)
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items of the ``benchmark`` table inside rows of the ``documents`` table."""
    return contaminated_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
