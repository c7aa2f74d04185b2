"""Prepare a text corpus for training: five stages, each over all that the one before kept.

Every stage is written to the session's shared folder and read back, so a lost
executor repeats part of one stage at most. Run it with
``corpus_pipeline.run(spark, folder)``, where ``folder`` holds ``documents`` and
``benchmark`` as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldtally.llm.decontamination import without_benchmark
from fieldtally.llm.language_id import identified
from fieldtally.llm.mixing import mixed
from fieldtally.llm.ngram_jaccard import without_near_duplicates
from fieldtally.llm.queries import table
from fieldtally.llm.sharding import balanced_shards
from fieldtally.llm.tables import stored


def keep_identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts that are in no language, null ones and those without a letter; name the language of the others."""
    return identified(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that repeat ten or more consecutive words of the benchmark, or consist of a shorter item."""
    return without_benchmark(docs, table(spark, folder, "benchmark"), short_within=False)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents of small sources, up to twice, to even out the sources; none is dropped."""
    return mixed(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The shard and slot of every row."""
    return balanced_shards(docs)


STAGES = [
    ("language identification", keep_identified),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
