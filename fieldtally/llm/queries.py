"""Jobs over a folder of corpus tables: each takes (spark, folder) and returns a DataFrame.

The folder holds ``documents``, ``benchmark``, ``embeddings``, ``pages`` and
``labels`` as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.llm.credentials import secrets
from fieldtally.llm.decontamination import contamination_report
from fieldtally.llm.language_id import languages
from fieldtally.llm.mixing import mixture_schedule
from fieldtally.llm.ngram_jaccard import near_duplicates
from fieldtally.llm.score_search import best_matches
from fieldtally.llm.sharding import balanced_shards
from fieldtally.llm.token_counts import token_counts
from fieldtally.llm.toxicity import toxicity_scores
from fieldtally.llm.web_archives import archived_pages


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their five-word shingles."""
    return near_duplicates(table(spark, root, "documents"))


def archived_page_records(spark: SparkSession, root: str) -> DataFrame:
    """All pages written to web archives, and the records read back from them."""
    return archived_pages(table(spark, root, "pages"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats ten or more consecutive words of the benchmark."""
    return contamination_report(table(spark, root, "documents"), table(spark, root, "benchmark"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best inner products for every twentieth vector against all others."""
    return best_matches(table(spark, root, "embeddings"), F.pmod("vec_id", F.lit(20)) == 0)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document; a fifth of the labels is held out."""
    return toxicity_scores(table(spark, root, "documents"), table(spark, root, "labels"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document, with linked parts of credentials."""
    return secrets(table(spark, root, "documents"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document; a third of the labels is held out."""
    return languages(table(spark, root, "documents"))


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """A reading order that uses every document and repeats no source more than twice."""
    return mixture_schedule(table(spark, root, "documents"))


def document_token_counts(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document; ``tokenizer_dir`` defaults to the variable TOKENIZER_DIR."""
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_counts(table(spark, root, "documents"), file, words_apart=True)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 40 even shards, equal texts together."""
    return balanced_shards(table(spark, root, "documents"))
