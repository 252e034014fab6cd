"""Exact duplicates by content-defined chunk recipes.

A text is cut into chunks at places that its own content names: the first end
of a sentence or line after 1,024 characters.  Each chunk gets a short
identifier, and a document becomes its recipe, the ordered list of chunk
identifiers.  Documents are equal when their recipes are equal.  Only
identifiers are shuffled and compared, never the texts.

An identifier is verified against the SHA-256 digest of its chunk.  Where one
identifier stands for two different chunks, the documents that hold it are
compared by their digests as well.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CHUNKS = r"(?s).{1024,16382}?(?:[.!?]\s|\n)|.{1,16384}+"


def normalised(text: Column) -> Column:
    """The text with A-Z in lower case; null becomes empty."""
    text = F.coalesce(text, F.lit(""))
    only_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))


def _recipes(docs: DataFrame, identifier_bits: int) -> DataFrame:
    chunks = docs.select("doc_id", normalised(F.col("text")).alias("body")).select(
        "doc_id", F.sha2("body", 256).alias("text_sha256"), F.regexp_extract_all("body", F.lit(CHUNKS), F.lit(0)).alias("chunks")
    )
    return chunks.select(
        "doc_id",
        "text_sha256",
        F.transform("chunks", lambda c: F.shiftrightunsigned(F.xxhash64(c), 64 - identifier_bits)).alias("recipe"),
        F.transform("chunks", lambda c: F.unhex(F.sha2(c, 256))).alias("digests"),
    )


def exact_duplicates(docs: DataFrame, identifier_bits: int = 64) -> DataFrame:
    """The group of equal texts that each document belongs to.

    Returns ``doc_id``, ``keep_id`` (largest ``doc_id`` of the group),
    ``group_size``, ``kept`` (true for ``keep_id``) and ``text_sha256`` of the
    text with A-Z in lower case.  Null counts as an empty text, all empty texts
    are one group, and white space is significant.  An empty table gives an
    empty result, and further columns of ``docs`` are ignored.
    """
    recipes = _recipes(docs, identifier_bits).checkpoint()
    chunk = F.explode(F.arrays_zip("recipe", "digests")).alias("chunk")
    shared = (
        recipes.select(chunk)
        .select("chunk.recipe", "chunk.digests")
        .distinct()
        .groupBy("recipe")
        .count()
        .where("count > 1")
        .select(F.col("recipe").alias("identifier"))
        .checkpoint()
    )
    unclear = (
        recipes.select("doc_id", F.explode(F.array_distinct("recipe")).alias("identifier"))
        .join(shared, "identifier", "left_semi")
        .select("doc_id", F.lit(True).alias("unclear"))
        .distinct()
    )
    verified = (
        recipes.join(unclear, "doc_id", "left")
        .select("doc_id", "text_sha256", F.struct("recipe", F.when(F.col("unclear"), F.col("digests")).alias("digests")).alias("recipe"))
        .checkpoint()
    )
    groups = (
        verified.groupBy("recipe")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .where("group_size > 1")
        .checkpoint()
    )
    return (
        verified.join(groups, "recipe", "left")
        .select(
            "doc_id",
            F.coalesce("keep_id", "doc_id").alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
            F.coalesce(F.col("keep_id") == F.col("doc_id"), F.lit(True)).alias("kept"),
            "text_sha256",
        )
    )


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal texts in the ``documents`` table."""
    return exact_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
