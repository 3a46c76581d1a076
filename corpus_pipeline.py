"""A corpus pipeline: from the documents table to even shards of a clean mix.

Each stage takes (spark, docs, sf_dir) and returns the documents it keeps. ``run``
writes every stage's result to the shared folder and reads it back for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import decontaminate, jobs, language, mixing, sharding, simhash
from tidemark.llm.common import written
from tidemark.sources import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language is not clear. Dictionaries come from the labelled ones."""
    return language.keep_identified(docs, language.learn(docs))


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, that with the smallest doc_id."""
    return simhash.keep_first(docs, jobs.NEAR_SHINGLE, jobs.NEAR_BITS)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark table."""
    # A row is known by its id and text, so rows without an id aren't taken for each other.
    own = F.xxhash64("doc_id", "text")
    leaks = decontaminate.find_leaks(docs.select(own.alias("doc_id"), "text"), read_table(spark, sf_dir, "benchmark"))
    return docs.join(leaks.select(F.col("doc_id").alias("leaked")).distinct(), own == F.col("leaked"), "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its share of words."""
    return mixing.mixed(docs)


def make_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deal the mix into shards of equal bytes; adds shard, slot and size."""
    return sharding.shard(docs, jobs.SHARDS)


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_near_copy),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
    ("sharding", make_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
