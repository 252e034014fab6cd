"""The corpus pipeline: from raw documents to the order in which training reads them.

Each stage is a function of ``(spark, docs, data_dir)`` and works on all
documents that the stage before it kept.  Null texts have no language and go
in the first stage; a row that is repeated counts as one document with the same
``doc_id``, so its copies are kept or dropped together; an empty table passes
through all stages; and further columns are kept until the last one, whatever
their names.  ``run`` writes every stage's result
as Parquet below the shared folder and reads it again for the next stage, so a
lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from croppanel.llm import language
from croppanel.llm.contamination import contaminated_documents
from croppanel.llm.exact_duplicates import exact_duplicates
from croppanel.llm.mixing import mix_sources
from croppanel.llm.near_duplicates import near_duplicates
from croppanel.workspace import run_dir

#: Documents whose language is less certain than this are rejected.
MIN_LANGUAGE_SCORE = 0.4


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters and those whose language cannot be told."""
    return language.with_known_language(docs, language.train(docs), MIN_LANGUAGE_SCORE)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return docs.join(exact_duplicates(docs).where("not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of similar texts."""
    return docs.join(near_duplicates(docs).where("not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain an item of the ``benchmark`` table."""
    found = contaminated_documents(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The reading order of the documents, with sources mixed by temperature."""
    return mix_sources(docs)


STAGES = [
    ("language", keep_known_languages),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("contamination", drop_contaminated),
    ("mixing", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    folder = run_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}_{name.replace(' ', '_')}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
