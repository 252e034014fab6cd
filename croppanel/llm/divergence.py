"""How the sources of a language differ in the terms they use.

Terms are runs of letters.  Counts travel as fixed-width digests of the terms,
never as text.  Afterwards the texts are read once more, only for the terms
that are kept, and each digest gets its smallest and its largest spelling.
Where the two differ, the digest stands for several terms, which are then
counted again one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from croppanel.llm.membership import bitmap, contains
from croppanel.llm.words import ASCII_LOWER, blocks, span_hashes, text_bytes, word_spans

MIN_DOCUMENTS = 3
TOP_TERMS = 200
#: Whole units that the probability 1 stands for.
SCALE = 1_000_000_000
#: Counts that a task gathers before it passes them on.
GATHERED = 1 << 20

_IS_GAP = np.array([c < 128 and not chr(c).isalpha() for c in range(256)])
#: Other values for the bytes of a term, for a second digest.
_OTHER_BYTES = np.random.default_rng(7).permutation(256).astype(np.uint8)
_COUNTED = "lang string, source string, digest long, term string, n long, docs long"


def _terms(data: np.ndarray, second: bool) -> tuple[np.ndarray, ...]:
    """Digest, second digest (0 unless asked for), start and end of each term of a text."""
    found, at = [], 0
    for block in blocks(data):
        lowered = ASCII_LOWER[block]
        starts, ends = word_spans(lowered, _IS_GAP)
        digests = span_hashes(lowered, starts, ends)
        others = span_hashes(_OTHER_BYTES[lowered], starts, ends) if second else np.zeros_like(digests)
        found.append((digests, others, starts + at, ends + at))
        at += len(block)
    return found[0] if len(found) == 1 else tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _count(docs: DataFrame, digest_bits: int, wanted: np.ndarray | None = None, spelled: bool = False) -> DataFrame:
    """Occurrences ``n`` and documents ``docs`` of the terms of (lang, source, text), summed within batches only.

    With ``spelled`` every term has a row of its own and its text.  ``wanted``
    is a bitmap of the digests to count.
    """
    shift = np.uint64(64 - digest_bits)
    shared = docs.sparkSession.sparkContext.broadcast(wanted) if wanted is not None else None

    def summed(names: list[tuple[str, str]], texts: list[np.ndarray], parts: list[np.ndarray]) -> pa.RecordBatch:
        group, key, digest, n, document, start, end = np.concatenate([np.zeros((7, 0), np.uint64), *parts], axis=1)
        order = np.lexsort((key, group))
        group, key, n = group[order], key[order], n[order]
        heads = np.flatnonzero(np.r_[True, (group[1:] != group[:-1]) | (key[1:] != key[:-1])][: len(order)])
        one = order[heads]
        terms = [ASCII_LOWER[texts[d][s:e]].tobytes().decode("utf-8", "replace") for d, s, e in zip(*(x[one].astype(np.int64) for x in (document, start, end)), strict=True)] if spelled else [None] * len(one)
        owners = group[heads].astype(np.int64)
        lang, source = (pa.array([x[k] for x in names], pa.string()).take(pa.array(owners)) for k in range(2))
        counts = (np.add.reduceat(n, heads), np.diff(np.r_[heads, len(order)])) if len(heads) else (n, n)
        return pa.RecordBatch.from_arrays(
            [lang, source, pa.array(digest[one].view(np.int64)), pa.array(terms, pa.string()), *(pa.array(x.astype(np.int64)) for x in counts)],
            ["lang", "source", "digest", "term", "n", "docs"],
        )

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, names, parts, size = list(text_bytes(batch.column(2))), {}, [], 0
            for k, name in enumerate(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)):
                digests, others, starts, ends = _terms(texts[k], spelled)
                digests = digests >> shift << shift
                if shared is not None:
                    chosen = contains(shared.value, digests)
                    digests, others, starts, ends = digests[chosen], others[chosen], starts[chosen], ends[chosen]
                keys, first, n = np.unique(digests ^ others, return_index=True, return_counts=True)
                group = np.full(len(n), names.setdefault(name, len(names)))
                parts.append(np.stack([x.astype(np.uint64) for x in (group, keys, digests[first], n, np.full(len(n), k), starts[first], ends[first])]))
                size += len(n)
                if size >= GATHERED:
                    yield summed(list(names), texts, parts)
                    parts, size = [], 0
            yield summed(list(names), texts, parts)

    return docs.select("lang", "source", "text").mapInArrow(counted, _COUNTED)


def _kept_terms(counts: DataFrame) -> DataFrame:
    """The terms of each language in enough documents, with their counts by source."""
    return (
        counts.groupBy("lang", "digest", "term", "source")
        .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
        .groupBy("lang", "digest", "term")
        .agg(F.sum("docs").alias("docs"), F.collect_list("source").alias("sources"), F.collect_list("n").alias("counts"))
        .where(F.col("docs") >= MIN_DOCUMENTS)
        .drop("docs")
        .checkpoint()
    )


def shares(counts: np.ndarray, totals: np.ndarray | int) -> np.ndarray:
    """``1 + floor(SCALE * (counts + 1) / totals)`` in whole numbers, three digits at a time."""
    rest, result = counts + 1, np.zeros_like(counts)
    for _ in range(3):
        rest = rest * 1000
        result, rest = result * 1000 + rest // totals, rest % totals
    return 1 + result


def _compare(terms: DataFrame, groups: dict[str, dict[str, int]], sizes: dict[str, int]) -> DataFrame:
    """Differences of each source from every other one, and its most over-used terms, for every batch of terms.

    ``groups`` has the occurrences of kept terms by language and source.  Rows
    with an ``item`` belong to a pair of sources, the others to a term.
    """
    shared = terms.sparkSession.sparkContext.broadcast((groups, sizes))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups, sizes = shared.value
        for batch in batches:
            columns: list[list] = [[] for _ in range(6)]

            def put(*values) -> None:
                for column, value in zip(columns, values, strict=True):
                    column.extend(value)

            langs, digests, spelled = (batch.column(k).to_pylist() for k in range(3))
            by_lang: dict[str, list[int]] = {}
            for row, lang in enumerate(langs):
                by_lang.setdefault(lang, []).append(row)
            used, numbers = batch.column(3), batch.column(4)
            for lang, rows in by_lang.items():
                names = list(groups[lang])
                place = {name: k for k, name in enumerate(names)}
                table = np.zeros((len(names), len(rows)), np.int64)
                for column, row in enumerate(rows):
                    table[[place[s] for s in used[row].as_py()], column] = numbers[row].as_py()
                own = shares(table, np.array([[groups[lang][s] + sizes[lang]] for s in names]))
                whole = shares(table.sum(0), sum(groups[lang].values()) + sizes[lang])
                for k, name in enumerate(names):
                    away = ((own[k] - own) ** 2 // own).sum(1)
                    put([lang] * len(names), [name] * len(names), names, [None] * len(names), [None] * len(names), away.tolist())
                    more = np.flatnonzero((table[k] > 0) & (own[k] > whole))
                    value = (own[k][more] - whole[more]) ** 2 // whole[more]
                    if len(more) > TOP_TERMS:
                        best = value >= np.partition(value, -TOP_TERMS)[-TOP_TERMS]
                        more, value = more[best], value[best]
                    put([lang] * len(more), [name] * len(more), [None] * len(more), [digests[rows[m]] for m in more], [spelled[rows[m]] for m in more], value.tolist())
            kinds = [pa.string(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], ["lang", "source", "item", "digest", "term", "value"])

    return terms.select("lang", "digest", "term", "sources", "counts").mapInArrow(compared, "lang string, source string, item string, digest long, term string, value long")


def source_divergence(docs: DataFrame, digest_bits: int = 64) -> DataFrame:
    """Compare the sources of each language by the terms that at least three of its documents hold.

    A term's probability in a group is smoothed by one and counted in units of
    1e-9; the difference of p from q is ``(p - q)^2 / q``, in whole numbers.
    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``:

    * part ``pair``: the differences from the other source ``item``, summed over all terms;
    * part ``term``: the 200 terms used most above the language's own probability.

    Null texts, languages and sources count as empty strings.  Every row counts
    as a document, repeated ones too.  Ties are ranked by ``item``.  A source
    without terms is compared like any other, an empty table gives an empty
    result, and further columns of ``docs`` are ignored.  The sources of one
    language are few enough for a result that lists all their pairs, and every
    task knows their totals.
    """
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    terms = _kept_terms(_count(docs, digest_bits))

    spelled = _count(docs.select(F.lit("").alias("lang"), F.lit("").alias("source"), "text"), digest_bits, bitmap(terms.select("digest")), spelled=True)
    names = spelled.groupBy("digest").agg(F.min("term").alias("name"), F.max("term").alias("last")).checkpoint()
    unclear = names.where("name <> last").select("digest")
    if not unclear.isEmpty():
        apart = _count(docs, digest_bits, bitmap(unclear), spelled=True).join(unclear, "digest", "left_semi")
        terms = terms.join(unclear, "digest", "left_anti").select(*terms.columns).union(_kept_terms(apart).select(*terms.columns)).checkpoint()

    sources = docs.select("lang", "source").distinct()
    totals = terms.select("lang", F.explode(F.arrays_zip("sources", "counts")).alias("x")).groupBy("lang", F.col("x.sources").alias("source")).agg(F.sum("x.counts").alias("n"))
    groups: dict[str, dict[str, int]] = {}
    for row in sources.join(totals, ["lang", "source"], "left").orderBy("lang", "source").toLocalIterator():
        groups.setdefault(row.lang, {})[row.source] = row.n or 0
    sizes = {lang: 0 for lang in groups} | {row.lang: row["count"] for row in terms.groupBy("lang").count().toLocalIterator()}
    found = _compare(terms, groups, sizes).checkpoint()

    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = (
        sources.join(sources.withColumnRenamed("source", "item"), "lang")
        .where("source <> item")
        .join(found.where("item is not null").groupBy("lang", "source", "item").agg(F.sum("value").alias("value")), ["lang", "source", "item"], "left")
        .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0).cast("long")).alias("value"))
    )
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    most = found.where("item is null").withColumn("place", F.rank().over(by_value)).where(F.col("place") <= TOP_TERMS)
    top = (
        most.join(names, "digest")
        .select("lang", "source", F.lit("term").alias("part"), F.coalesce("term", "name").alias("item"), "value")
        .withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= TOP_TERMS)
    )
    return pairs.withColumn("rank", F.row_number().over(ranked)).union(top)


def document_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the sources in the ``documents`` table differ."""
    return source_divergence(spark.read.parquet(f"{data_dir}/documents.parquet"))
