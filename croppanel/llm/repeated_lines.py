"""Repeated lines, also with one word changed, by a deletion-neighbourhood join.

Two lines are the same when they differ by at most one word inserted, deleted
or replaced.  Every line emits the hashes of all its variants with one word
left out, and of itself.  Lines that share a variant are candidates, the words
of each pair are compared, and the earliest line stays.  Lines of fewer than
eight words must be equal, since one word would be too much of them.

An edit of one word leaves the first or the second half of a line as it is.
Lines that share neither with any other line emit no variants.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

MIN_WORDS = 8
#: Rows of 40 bytes that may be sent to every executor; beyond that, the lines are shuffled.
MAX_BROADCAST = 500_000
REPLACED, SHORTER, WHOLE = range(3)


def _lines(docs: DataFrame) -> DataFrame:
    """One row for each line that is not blank; ``line_id`` is a hash of the line."""
    return (
        docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
        .withColumn("line", F.btrim("line", F.lit(" \t\r")))
        .where("line <> ''")
        .select("doc_id", "line_no", F.struct(F.xxhash64("line"), F.xxhash64(F.lit(1), "line")).alias("line_id"), "line")
    )


def _places(lines: DataFrame) -> DataFrame:
    """The lines without their text, but with ``ends``: hashes of what an edit leaves untouched.

    That is the largest power of two of words within half of the line, from its
    start or to its end.  The number is also taken for a line one word shorter,
    so that lines of unequal length have one in common.
    """
    n = F.octet_length("line") - F.octet_length(F.replace("line", F.lit(" "), F.lit(""))) + 1
    half = F.transform(F.array(n, n - 1), lambda x: F.pow(F.lit(2), F.floor(F.log2((x - 1) / 2))).cast("int"))
    ends = F.expr(
        "flatten(transform(half, k -> array(xxhash64(k, substring_index(line, ' ', k)), xxhash64(-k, substring_index(line, ' ', -k)))))"
    )
    return lines.withColumn("half", F.when(n >= MIN_WORDS, F.array_distinct(half)).otherwise(F.array().cast("array<int>"))).select(
        "doc_id", "line_no", "line_id", ends.alias("ends")
    )


def _variants(lines: DataFrame) -> DataFrame:
    """The hashed variants of each line, in time proportional to its words.

    A line is the exclusive or of the hashes of its words with their places.
    REPLACED leaves out the word at one place, SHORTER also moves the later
    words up, and WHOLE is the line itself.
    """
    line = Window.partitionBy("first")
    so_far = line.orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    words = lines.repartition("first").select("first", F.size("words").alias("n"), F.posexplode("words").alias("at", "word")).select(
        "first", "n", "at", F.xxhash64("word", "at").alias("here"), F.xxhash64("word", F.col("at") - 1).alias("moved")
    )
    summed = words.select(
        "*",
        F.bit_xor("here").over(line).alias("all_here"),
        F.bit_xor("moved").over(line).alias("all_moved"),
        F.bit_xor("here").over(so_far).alias("left"),
        F.bit_xor("moved").over(so_far).alias("left_moved"),
    )
    here, shorter = F.col("all_here").bitwiseXOR(F.col("here")), (
        F.col("left").bitwiseXOR(F.col("here")).bitwiseXOR(F.col("all_moved")).bitwiseXOR(F.col("left_moved"))
    )

    def variant(kind: int, key: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), key.alias("key"))

    own = F.when(F.col("at") == 0, F.array(variant(WHOLE, F.xxhash64("n", "all_here")))).otherwise(F.array())
    left_out = F.array(variant(REPLACED, F.xxhash64("n", "at", here)), variant(SHORTER, F.xxhash64(F.col("n") - 1, shorter)))
    return summed.select("first", F.explode(F.concat(left_out, own)).alias("v")).select("first", "v.kind", "v.key")


def _common_start(a: Column, b: Column) -> Column:
    equal = F.zip_with(a, b, lambda x, y: x.eqNullSafe(y))
    return F.when(F.array_position(equal, False) > 0, F.array_position(equal, False) - 1).otherwise(F.size(equal))


def within_one_word(a: Column, b: Column) -> Column:
    """Whether two lists of words differ by at most one insertion, deletion or replacement."""
    longer = F.greatest(F.size(a), F.size(b))
    return (_common_start(a, b) + _common_start(F.reverse(a), F.reverse(b)) >= longer - 1) & (F.abs(F.size(a) - F.size(b)) <= 1)


def _near_lines(lines: DataFrame, firsts: DataFrame) -> DataFrame:
    """Distinct lines with an earlier line within one word: ``line_id``."""
    ends = firsts.where(F.size("ends") > 0).select("line_id", F.explode("ends").alias("end"))
    crowded = ends.groupBy("end").count().where("count > 1").select("end").checkpoint()
    near = ends.join(crowded, "end", "left_semi").select("line_id").distinct()
    found = firsts.join(near, "line_id").select("line_id", "first").checkpoint()
    found = F.broadcast(found) if found.count() <= MAX_BROADCAST else found.hint("shuffle_hash")
    texts = (
        lines.select("line_id", F.struct("doc_id", "line_no").alias("first"), "line")
        .join(found, ["line_id", "first"])
        .select("line_id", "first", F.split("line", " ").alias("words"))
        .checkpoint()
    )
    variants = _variants(texts)
    repeated = variants.groupBy("key").count().where("count > 1").select("key")
    variants = variants.join(repeated, "key", "left_semi").checkpoint()
    earliest = [F.min(F.when(F.col("kind") == kind, F.col("first"))).alias(f"kind_{kind}") for kind in (REPLACED, SHORTER, WHOLE)]
    shared = variants.groupBy("key").agg(*earliest).checkpoint()
    partner = F.when(F.col("kind") == REPLACED, F.col(f"kind_{REPLACED}")).when(F.col("kind") == SHORTER, F.col(f"kind_{WHOLE}"))
    partner = partner.otherwise(F.col(f"kind_{SHORTER}"))
    pairs = (
        variants.join(shared, "key")
        .select("first", partner.alias("earlier"))
        .where(F.col("earlier") < F.col("first"))
        .distinct()
    )
    return (
        pairs.join(texts, "first")
        .join(texts.select(F.col("first").alias("earlier"), F.col("words").alias("earlier_words")), "earlier")
        .where(within_one_word(F.col("words"), F.col("earlier_words")))
        .select("line_id")
        .distinct()
    )


def repeated_lines(docs: DataFrame) -> DataFrame:
    """The lines of each document that repeat an earlier line.

    Words are separated by spaces, and white space around a line does not count.
    Lines are compared over the whole table; ``doc_id`` and then
    the place in the text say which is earlier.  Returns ``doc_id``,
    ``n_lines`` (lines that are not blank), ``n_repeated`` and ``repeated``,
    the sorted places (from 0, blank lines counted) of the lines to remove.
    Null, empty and blank texts have no lines.  An empty table gives an empty
    result, and further columns of ``docs`` are ignored.
    """
    lines = _lines(docs)
    places = _places(lines).checkpoint()
    firsts = (
        places.groupBy("line_id").agg(F.min(F.struct("doc_id", "line_no")).alias("first"), F.min("ends").alias("ends"), F.count("*").alias("copies")).checkpoint()
    )
    near = _near_lines(lines, firsts).withColumn("near", F.lit(True))
    decisions = (
        firsts.join(near, "line_id", "left").where("near or copies > 1").select("line_id", "first", F.coalesce("near", F.lit(False)).alias("near")).checkpoint()
    )
    repeated = F.coalesce(F.col("near") | (F.struct("doc_id", "line_no") != F.col("first")), F.lit(False))
    by_doc = (
        places.join(decisions, "line_id", "left")
        .groupBy("doc_id")
        .agg(F.count("*").alias("n_lines"), F.sort_array(F.collect_list(F.when(repeated, F.col("line_no")))).alias("repeated"))
    )
    no_lines = F.array().cast("array<int>")
    return docs.select("doc_id").join(by_doc, "doc_id", "left").select(
        "doc_id",
        F.coalesce("n_lines", F.lit(0)).alias("n_lines"),
        F.coalesce(F.size("repeated"), F.lit(0)).alias("n_repeated"),
        F.coalesce("repeated", no_lines).alias("repeated"),
    )


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents without the lines that repeat an earlier one."""
    found = repeated_lines(docs).select("doc_id", "repeated")
    kept = F.filter(F.split("text", "\n"), lambda line, at: ~F.array_contains(F.col("repeated"), at))
    return docs.join(found, "doc_id").withColumn("text", F.array_join(kept, "\n")).select(docs.columns)


def repeated_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated lines of the ``documents`` table."""
    return repeated_lines(spark.read.parquet(f"{data_dir}/documents.parquet"))
