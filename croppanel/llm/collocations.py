"""Phrases whose words occur together unusually often, mined from relations of occurrences.

Texts are split into pieces at punctuation and line ends.  The words that occur
often enough get numbers, and the first relation holds the texts as sequences of
these, with a 0 where a piece ends or a rarer word stands, since no phrase that
matters crosses either.  Phrases grow by a word at a time: occurrences of
frequent phrases at adjacent positions are merged into longer ones, and these
are grouped and counted.  Up to here phrases are hashes that may coincide, which
can only make one look frequent that is not.

Far more phrases are frequent than are returned, and their share grows with the
corpus.  A phrase with a high score makes up a good part of the occurrences of
its first word and of its last one.  So only phrases that are frequent beside
these words are counted exactly, as the numbers of their words.  If too few of
them reach the score that this is enough for, the language is counted again for
a lower one, in the end for any.  Phrases are scored and ranked as numbers, and
only those at the top are spelled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from croppanel.llm.membership import bitmap, contains
from croppanel.llm.words import ASCII_LOWER, blocks, mix, span_hashes, text_bytes, word_spans

MIN_COUNT = 30
MAX_WORDS = 4
TOP_PHRASES = 2000
#: Percentage of a phrase's occurrences inside a longer one from which the longer one stands for both.
ABSORBED = 80
#: Phrases that a task counts exactly at a time; four times as many share a bucket, half as many words a row of the relation.
GATHERED = 1 << 20
#: Bits of a key that tell phrases of one bucket apart.
PLACE_BITS = 28
#: Parts of a language that are ranked on their own before their best phrases meet.
SHARES = 64
#: Scores down to which phrases are counted exactly, one after the other, until a language has enough of them.
FLOORS = (400_000, 100_000, 25_000, 0)
#: Frequent phrases that are all counted exactly at once.
FEW_PHRASES = 1 << 17

_IS_BREAK = np.isin(np.arange(256), [ord(c) for c in ".,;:!?\n\v\f\r"])
_IS_GAP = _IS_BREAK | np.isin(np.arange(256), [ord(" "), ord("\t")])
_STEP = np.uint64(0x9E3779B97F4A7C15)
_HALF = np.uint64(32)
#: Counts at which a frequent phrase reaches the next level.
_LEVELS = MIN_COUNT * 2 ** (np.arange(1, 100) / 2)


def _salt(lang: str) -> np.uint64:
    """A number that keeps the words of one language apart from those of others."""
    data = np.frombuffer(lang.encode(), np.uint8)
    return span_hashes(data, np.zeros(1, np.int64), np.array([len(data)]))[0]


def _words(lang: str, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of each word, and whether it is the first of a piece."""
    found, at, piece = [], 0, 0
    for block in blocks(data):
        lowered = ASCII_LOWER[block]
        starts, ends = word_spans(lowered, _IS_GAP)
        pieces = piece + np.cumsum(_IS_BREAK[lowered])
        found.append((span_hashes(lowered, starts, ends), starts + at, ends + at, pieces[starts] if len(starts) else starts))
        at, piece = at + len(block), pieces[-1] if len(pieces) else piece
    hashes, starts, ends, pieces = (np.concatenate(x) for x in zip(*found, strict=True))
    return mix(hashes * _STEP + _salt(lang)), starts, ends, np.r_[True, pieces[1:] != pieces[:-1]][: len(pieces)]


def _vocabulary(docs: DataFrame) -> DataFrame:
    """Words of each language that occur often enough, with their ``hash`` and count ``n``; a null word counts all."""

    def spelled(lang: str, texts: list[np.ndarray], found: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        hashes, starts, ends = (np.concatenate(x) for x in zip(*found, strict=True))
        unique, first, counts = np.unique(hashes, return_index=True, return_counts=True)
        text = np.searchsorted(np.cumsum([len(x[0]) for x in found]), first, side="right")
        spans = zip(text.tolist(), starts[first].tolist(), ends[first].tolist(), strict=True)
        words = [ASCII_LOWER[texts[t][start:end]].tobytes().decode("utf-8", "replace") for t, start, end in spans]
        return pa.RecordBatch.from_arrays(
            [
                pa.array([lang] * (len(words) + 1), pa.string()),
                pa.array([*words, None], pa.string()),
                pa.array(np.r_[unique, np.uint64(0)].view(np.int64)),
                pa.array(np.r_[counts, len(hashes)].astype(np.int64)),
            ],
            ["lang", "word", "hash", "n"],
        )

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            gathered, size = {}, 0
            for lang, data in zip(batch.column(0).to_pylist(), text_bytes(batch.column(1)), strict=True):
                texts, found = gathered.setdefault(lang, ([], []))
                texts.append(data)
                found.append(_words(lang, data)[:3])
                size += len(found[-1][0])
                if size >= 4 * GATHERED:
                    yield from (spelled(name, *kept) for name, kept in gathered.items())
                    gathered, size = {}, 0
            yield from (spelled(name, *kept) for name, kept in gathered.items())

    counts = docs.mapInArrow(counted, "lang string, word string, hash long, n long")
    return counts.groupBy("lang", "word", "hash").agg(F.sum("n").alias("n")).where(F.col("word").isNull() | (F.col("n") >= MIN_COUNT))


def _numbers(known: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The numbers of words, from 1 in the order of the ``known`` hashes; 0 for other words."""
    if not len(known):
        return np.zeros(len(hashes), np.uint32)
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return np.where(known[at] == hashes, at + 1, 0).astype(np.uint32)


def _relation(docs: DataFrame, known: Broadcast) -> DataFrame:
    """The texts as numbers of words, many texts in a row."""

    def packed(gathered: list[np.ndarray]) -> pa.RecordBatch:
        words = np.concatenate([np.zeros(1, np.uint32), *gathered])
        # One 0 separates as well as many.
        words = words[np.r_[True, (words[1:] > 0) | (words[:-1] > 0)]]
        return pa.RecordBatch.from_arrays([pa.array([words.tobytes()], pa.binary())], ["words"])

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, size = [], 0
        for batch in batches:
            for lang, data in zip(batch.column(0).to_pylist(), text_bytes(batch.column(1)), strict=True):
                hashes, _, _, opens = _words(lang, data)
                gathered.append(np.insert(_numbers(known.value, hashes), np.flatnonzero(opens), 0))
                size += len(hashes)
                if size >= GATHERED // 2:
                    yield packed(gathered)
                    gathered, size = [], 0
        yield packed(gathered)

    return docs.mapInArrow(numbered, "words binary")


def _grow(words: np.ndarray, frequent: list[np.ndarray], length: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and keys of the phrases of 2 to ``length`` words, all of whose shorter phrases are frequent."""
    positions = np.flatnonzero((words[1:] > 0) & (words[:-1] > 0))
    keys = mix((words[positions].astype(np.uint64) << _HALF | words[positions + 1]) * _STEP)
    yield positions, keys
    for size in range(3, length + 1):
        often = contains(frequent[size - 3], keys)
        positions, keys = positions[often], keys[often]
        both = np.flatnonzero(positions[1:] == positions[:-1] + 1)
        positions = positions[both]
        keys = mix(keys[both] * _STEP + words[positions + size - 1])
        yield positions, keys


def _pack(numbers: np.ndarray) -> bytes:
    """Numbers of 32 bits byte by byte, so that small ones compress to little."""
    return numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpack(packed: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(packed.reshape(4, -1).T).view("<u4").ravel()


def _frequent(relation: DataFrame, frequent: list[np.ndarray], length: int, bucket_bits: int) -> DataFrame:
    """Keys of the phrases of ``length`` words that occur often enough, and the ``level`` that their counts reach.

    Groups travel in packed form: one row for the counts that a task has for a
    bucket, which is named by the first ``bucket_bits`` of its keys.  Places in
    a bucket ascend and travel as steps.
    """
    shared = relation.sparkSession.sparkContext.broadcast(frequent)
    unused = np.uint64(64 - bucket_bits - PLACE_BITS)

    def packed(gathered: list[np.ndarray]) -> pa.RecordBatch:
        keys, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *gathered]) >> unused, return_counts=True)
        names, starts = np.unique(keys >> np.uint64(PLACE_BITS), return_index=True)
        parts = [slice(*ends) for ends in zip(starts, [*starts[1:], len(keys)], strict=False)]
        places = (keys & np.uint64((1 << PLACE_BITS) - 1)).astype(np.uint32)
        return pa.RecordBatch.from_arrays(
            [
                pa.array(names.astype(np.int32)),
                pa.array([_pack(np.diff(places[part], prepend=np.uint32(0))) for part in parts], pa.binary()),
                pa.array([_pack(counts[part]) for part in parts], pa.binary()),
            ],
            ["bucket", "places", "counts"],
        )

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, size = [], 0
        for batch in batches:
            for data in text_bytes(batch.column(0)):
                *_, (_, keys) = _grow(np.frombuffer(data.tobytes(), np.uint32), shared.value, length)
                gathered.append(keys)
                size += len(keys)
                if size >= 4 * GATHERED:
                    yield packed(gathered)
                    gathered, size = [], 0
        yield packed(gathered)

    def often(bucket: int, kept: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        places, counts = (np.concatenate(x) for x in zip(*kept, strict=True))
        order = np.argsort(places)
        places = places[order]
        heads = np.flatnonzero(np.r_[True, places[1:] != places[:-1]])
        total = np.add.reduceat(counts[order], heads, dtype=np.int64)
        keys = np.uint64(bucket << PLACE_BITS) | places[heads[total >= MIN_COUNT]].astype(np.uint64)
        levels = np.searchsorted(_LEVELS, total[total >= MIN_COUNT], side="right")
        return pa.RecordBatch.from_arrays([pa.array((keys << unused).view(np.int64)), pa.array(levels.astype(np.int32))], ["key", "level"])

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, kept = None, []
        for batch in batches:
            for name, places, counts in zip(batch.column(0).to_pylist(), *(text_bytes(batch.column(k)) for k in (1, 2)), strict=True):
                if name != bucket and kept:
                    yield often(bucket, kept)
                    kept = []
                bucket = name
                kept.append((np.cumsum(_unpack(places), dtype=np.uint32), _unpack(counts)))
        if kept:
            yield often(bucket, kept)

    return (
        relation.mapInArrow(counted, "bucket int, places binary, counts binary")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(summed, "key long, level int")
    )


def _at_level(keys: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """Hashes of phrases with levels, from the part of the keys that counting keeps."""
    return mix((keys >> _HALF) + levels.astype(np.uint64) * _STEP)


def _reached(keys: DataFrame) -> DataFrame:
    """A hash for each phrase with each level that its count reaches."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, levels = batch.column(0).to_numpy().view(np.uint64), batch.column(1).to_numpy()
            for level in range(1, levels.max(initial=0) + 1):
                above = keys[levels >= level]
                yield pa.RecordBatch.from_arrays([pa.array(_at_level(above, np.full(len(above), level)).view(np.int64))], ["hash"])

    return keys.mapInArrow(hashed, "hash long")


def _needed_levels(words: DataFrame, langs: list[str], floor: int) -> np.ndarray:
    """For each word the level of phrases that begin or end with it and matter to scores from ``floor``.

    Such a score takes floor / (2,000,000 - floor) times the occurrences of the
    first word, and of the last.  The parts of a phrase occur at least as often
    and share one of these words.  So does a longer phrase that stands for it,
    which has 80 % of its occurrences.  Words of other languages than ``langs``
    get a level that no phrase reaches.
    """
    share = ABSORBED / 100 * floor / (2_000_000 - floor)
    least = F.when(F.col("lang").isin(langs), F.col("n") * share).otherwise(float("inf"))
    found = words.select("number", least.alias("least")).toArrow()
    levels = np.zeros(len(found) + 1, np.uint8)
    # A little less, since the share is rounded.
    levels[found.column(0).to_numpy()] = np.searchsorted(_LEVELS, found.column(1).to_numpy() * (1 - 1e-9), side="right")
    return levels


def _merged(parts: list[np.ndarray]) -> np.ndarray:
    """Rows ``key, head, tail, n`` with the sum of ``n`` for each phrase; phrases whose keys coincide stay apart."""
    joined = np.concatenate([np.zeros((4, 0), np.uint64), *parts], axis=1)
    joined = joined[:, np.argsort(joined[0])]
    heads = np.flatnonzero(np.r_[True, (joined[:3, 1:] != joined[:3, :-1]).any(axis=0)][: joined.shape[1]])
    merged = joined[:, heads]
    if len(heads):
        merged[3] = np.add.reduceat(joined[3], heads)
    return merged


def _phrases(relation: DataFrame, frequent: list[np.ndarray], reached: np.ndarray, needed: np.ndarray) -> DataFrame:
    """Exact counts ``n`` of the frequent phrases that reach the level ``needed`` for their first or last word.

    ``head`` holds the numbers of the first two words, ``tail`` those of the
    third and fourth, 32 bits each and 0 where there is none.
    """
    shared = relation.sparkSession.sparkContext.broadcast((frequent, reached, needed))

    def matter(keys: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        _, reached, needed = shared.value
        levels = np.minimum(needed[first], needed[last])
        kept = levels == 0
        above = np.flatnonzero(~kept)
        kept[above] = contains(reached, _at_level(keys[above], levels[above]))
        return kept

    def batch_of(merged: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in merged[1:]], ["head", "tail", "n"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in batches:
            for data in text_bytes(batch.column(0)):
                words = np.r_[np.frombuffer(data.tobytes(), np.uint32), np.zeros(MAX_WORDS, np.uint32)].astype(np.uint64)
                for length, (positions, keys) in enumerate(_grow(words[:-MAX_WORDS].astype(np.uint32), shared.value[0], MAX_WORDS), 2):
                    often = np.flatnonzero(contains(shared.value[0][length - 2], keys))
                    often = often[matter(keys[often], words[positions[often]], words[positions[often] + length - 1])]
                    at = positions[often]
                    third, fourth = (words[at + k] if length > k else np.zeros(len(at), np.uint64) for k in (2, 3))
                    parts.append(np.stack([keys[often], words[at] << _HALF | words[at + 1], third << _HALF | fourth, np.ones(len(at), np.uint64)]))
                    size += len(at)
                if size >= 2 * GATHERED:
                    parts = [_merged(parts)]
                    size = parts[0].shape[1]
                    if size >= GATHERED:
                        yield batch_of(parts[0])
                        parts, size = [], 0
        yield batch_of(_merged(parts))

    counts = relation.mapInArrow(counted, "head long, tail long, n long")
    return counts.groupBy("head", "tail").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_COUNT)


# Phrases inside a phrase, by the numbers of their words.
_FIRST_OF_HEAD, _FIRST_OF_TAIL = (f"shiftleft(shiftright({x}, 32), 32)" for x in ("head", "tail"))


def _pair(head: str, tail: str) -> str:
    return f"named_struct('head', {head}, 'tail', {tail})"


_AFTER_FIRST = _pair("shiftleft(head, 32) | shiftright(tail, 32)", "shiftleft(tail, 32)")
_HAS_FOURTH = f"tail != {_FIRST_OF_TAIL}"


def _unabsorbed(phrases: DataFrame) -> DataFrame:
    """The phrases that no longer one stands for.

    Of all longer phrases around one, the most frequent has just one word more.
    """
    shorter = F.expr(f"array({_pair('head', f'if({_HAS_FOURTH}, {_FIRST_OF_TAIL}, 0L)')}, {_AFTER_FIRST})")
    longer = phrases.where("tail != 0").select(F.inline(shorter), "n").groupBy("head", "tail").agg(F.max("n").alias("longer"))
    return phrases.join(longer, ["head", "tail"], "left").where(f"longer is null or 100 * longer < {ABSORBED} * n").drop("longer")


def _scored(candidates: DataFrame, phrases: DataFrame, words: DataFrame) -> DataFrame:
    """``lang`` of the candidates, their count ``a``, and ``l``, ``r`` and ``score`` of their weakest cut."""
    parts = phrases.select("head", "tail", "n", F.lit(None).cast("string").alias("lang")).unionByName(
        words.select(F.shiftleft("number", 32).alias("head"), F.lit(0).cast("long").alias("tail"), "n", "lang")
    )
    cut = "named_struct('cut', {}, 'first', {}, 'rest', {})".format
    cuts = F.expr(
        f"filter(array({cut(1, _pair(_FIRST_OF_HEAD, '0L'), _AFTER_FIRST)}, {cut(2, _pair('head', '0L'), _pair('tail', '0L'))},"
        f" {cut(3, _pair('head', _FIRST_OF_TAIL), _pair('shiftleft(tail, 32)', '0L'))}), x -> x.rest.head != 0)"
    )
    first = parts.select(F.struct("head", "tail").alias("first"), F.col("n").alias("l"), "lang")
    rest = parts.select(F.struct("head", "tail").alias("rest"), F.col("n").alias("r"))
    whole = "cast({} as decimal(19, 0))".format
    score = F.expr(f"({whole('a')} * 2000000BD) div ({whole('l')} + {whole('r')})").cast("long")
    return (
        candidates.select("head", "tail", F.col("n").alias("a"), F.inline(cuts))
        .join(first, "first")
        .join(rest, "rest")
        .groupBy("head", "tail", "a")
        # The first part of the first cut is a word, which has a language.
        .agg(F.max("lang").alias("lang"), F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("weakest"))
        .select("lang", "head", "tail", "a", "weakest.l", "weakest.r", "weakest.score")
    )


def strongest(scored: DataFrame, top: int, *share: Column) -> DataFrame:
    """The ``top`` rows of each ``lang`` by ``score`` and ``a``, and all that tie with the last of them.

    Each language is ranked in parts first, dealt by the columns ``share``, so
    that only the best of each part meet in one task.
    """
    order = [F.desc("score"), F.desc("a")]
    within = Window.partitionBy("lang", "_share").orderBy(*order)
    best = scored.withColumn("_share", F.pmod(F.xxhash64(*share), F.lit(SHARES))).withColumn("_rank", F.rank().over(within)).where(F.col("_rank") <= top)
    return best.withColumn("_rank", F.rank().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("_rank") <= top).drop("_share", "_rank")


def _best(relation: DataFrame, words: DataFrame, langs: list[str], keys: DataFrame, frequent: list[np.ndarray]) -> DataFrame:
    """The strongest phrases of each language, with all that tie with the last of them."""
    floors = FLOORS if keys.count() > FEW_PHRASES else FLOORS[-1:]
    reached = bitmap(_reached(keys)) if len(floors) > 1 else np.zeros(0, np.uint8)
    found = []
    for floor in floors:
        phrases = _phrases(relation, frequent, reached, _needed_levels(words, langs, floor)).checkpoint()
        scored = _scored(_unabsorbed(phrases), phrases, words).where((F.col("score") >= floor) & F.col("lang").isin(langs))
        best = strongest(scored, TOP_PHRASES, F.col("head"), F.col("tail"))
        if floor:
            best = best.checkpoint()
            full = [row.lang for row in best.groupBy("lang").count().where(F.col("count") >= TOP_PHRASES).collect()]
            best, langs = best.where(F.col("lang").isin(full)), [lang for lang in langs if lang not in full]
        found.append(best)
        if floor and not langs:
            break
    return reduce(DataFrame.unionAll, found)


def _spelled(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """Adds the text ``phrase``."""
    numbers = F.expr("filter(array(shiftright(head, 32), head & 4294967295L, shiftright(tail, 32), tail & 4294967295L), x -> x != 0)")
    spelled = (
        phrases.select("*", F.posexplode(numbers).alias("at", "number"))
        .join(words.select("number", "word"), "number")
        .groupBy(*phrases.columns)
        .agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("_words"))
    )
    return spelled.withColumn("phrase", F.array_join(F.col("_words.word"), " ")).drop("_words")


def collocations(docs: DataFrame) -> DataFrame:
    """The strongest phrases of two to four words in each language.

    A phrase needs 30 occurrences.  Cut in two, its score is 2,000,000 times
    its occurrences over those of both parts together, rounded down; the cut
    with the lowest score counts, of equal ones the first.  A phrase is left out
    where a longer one accounts for 80 % of its occurrences.  Returns the first
    2,000 of each language by ``score``, ``a`` and ``phrase``: ``lang``,
    ``rank``, ``phrase``, ``a`` (its occurrences), ``l`` and ``r`` (those of its
    parts), ``n`` (all words of the language) and ``score``.

    A null language is ``und``, a null text is empty, and repeated rows count
    each time.  An empty table gives an empty result, and further columns of
    ``docs`` are ignored.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    context = docs.sparkSession.sparkContext
    vocabulary = _vocabulary(docs).checkpoint()
    totals = vocabulary.where("word is null").select("lang", "n")
    frequent_words = vocabulary.where("word is not null")
    known = context.broadcast(np.unique(frequent_words.select("hash").toArrow().column(0).to_numpy().view(np.uint64)))

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = _numbers(known.value, batch.column(2).to_numpy().view(np.uint64))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(numbers.astype(np.int64)), batch.column(3)], ["lang", "word", "number", "n"])

    words = frequent_words.mapInArrow(numbered, "lang string, word string, number long, n long")
    relation = _relation(docs, known).checkpoint()
    bucket_bits = max(6, ((totals.agg(F.sum("n")).first()[0] or 0) // (4 * GATHERED)).bit_length())

    keys, frequent = [], []
    for length in range(2, MAX_WORDS + 1):
        keys.append(_frequent(relation, frequent, length, bucket_bits).checkpoint())
        frequent.append(bitmap(keys[-1]))

    best = _best(relation, words, [row.lang for row in totals.select("lang").collect()], reduce(DataFrame.unionAll, keys), frequent)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        _spelled(best, words)
        .withColumn("rank", F.row_number().over(order).cast("long"))
        .where(F.col("rank") <= TOP_PHRASES)
        .join(totals, "lang")
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases in the ``documents`` table."""
    return collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
