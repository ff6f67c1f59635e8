"""From raw documents to a training mix, in five stages.

Every stage takes ``(spark, docs, folder)`` and returns a DataFrame. ``run``
writes each result as Parquet to the cluster's shared folder and reads it
back for the next stage, so a lost executor costs no more than its stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.decontamination import benchmark_hits
from vitrine.llm.language_id import language_of, train_language_model
from vitrine.llm.line_dedup import without_repeated_lines
from vitrine.llm.mixing import mixed_documents
from vitrine.llm.similar_documents import similar_documents
from vitrine.session import new_run_id, shared_dir


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    return docs.join(dropped.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters, and those whose language can't be told. The documents' own labels train the model."""
    model = train_language_model(docs)
    return docs.where(language_of(F.col("text"), model)["accepted"])


def first_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take repeated lines out of the texts. A document that has nothing else goes."""
    kept = without_repeated_lines(docs).where((F.col("removed_lines") == 0) | F.col("text").rlike(r"\S"))
    return kept.select(*(F.length("text").cast("long").alias(c) if c == "n_chars" else F.col(c) for c in docs.columns))


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents whose word five-grams are nearly the same, keep the one of smallest id."""
    return _without(docs, similar_documents(docs).where(F.col("class_id") != F.col("doc_id")))


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item."""
    hits = benchmark_hits(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return _without(docs, hits.where(F.col("n_hit") > 0))


def weighted_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or thin the documents so that the sources have their weights."""
    return mixed_documents(docs)


STAGES = [
    ("language ID", known_languages),
    ("line dedup", first_lines),
    ("n-gram Jaccard join", one_of_each_group),
    ("benchmark decontamination", without_benchmarks),
    ("source mixing", weighted_mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The training mix made of ``documents`` in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    at = f"{shared_dir(spark)}/vitrine/corpus-{new_run_id()}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{at}/{number}")
        docs = spark.read.parquet(f"{at}/{number}")
    return docs
