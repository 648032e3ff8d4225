"""From raw documents to a training mixture, in five stages.

Each stage takes the documents that the one before kept. ``run`` writes every stage's result as
Parquet in the shared checkpoint folder and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.llm import benchmarks, mixture, quality, repeats, simhash
from eventide.session import stored


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules and the perplexity band of their language."""
    return quality.keep_good(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates, that of the smallest doc_id."""
    return simhash.keep_one(docs)


def new_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the long passages that an earlier one has; those left empty go."""
    return repeats.without_repeats(docs)


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    return benchmarks.drop_leaks(docs, benchmarks.question_and_answer(items))


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of the mixture, each with the number of words taken of it."""
    return mixture.mix(docs).filter("taken > 0")


STAGES = [("quality rules", good_documents), ("near-duplicates", distinct_documents),
          ("repeated passages", new_passages), ("benchmark decontamination", clean_of_benchmarks),
          ("source mixture", mixed_sources)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The training mixture of the ``documents`` table in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
