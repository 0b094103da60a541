"""The corpus pipeline: from raw documents to shards of a training mix.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents it keeps; ``run``
stores what a stage returns before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.llm.decontamination import remove_contamination
from quayside.llm.mixing import mixed_documents
from quayside.llm.quality import keep_good_documents
from quayside.llm.sharding import sharded_documents
from quayside.llm.similar_sets import one_of_each_class
from quayside.session import stored
from quayside.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return keep_good_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate class."""
    return one_of_each_class(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of benchmark items out of the texts."""
    return remove_contamination(docs, read_table(spark, tables_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take documents from each source up to its share of words, some of them repeatedly."""
    return mixed_documents(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the shard of each document and its place there."""
    return sharded_documents(docs)


STAGES = [
    ("quality rules", filter_quality),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("mixing sources to target weights", mix_to_weights),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
