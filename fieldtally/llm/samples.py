"""Bounded, repeatable samples of labelled documents for fitting small classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A label's rows are dealt into parts of which each gives this many, so that a frequent label is spread over tasks.
_PER_GROUP = 50


def fold(key, folds: int):
    """The held-out fold of a row: the CRC-32 of its id as text, modulo ``folds``."""
    return F.pmod(F.crc32(F.coalesce(key.cast("string"), F.lit(""))), F.lit(folds))


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int) -> list[tuple]:
    """(label, text) of up to ``per_label`` documents of each label of ``labels(doc_id, label)``.

    The rows with the least hashes of doc_id are taken, so a rerun gives the
    same sample. Null labels and null texts are left out.
    """
    groups = -(-per_label // _PER_GROUP)
    order = F.xxhash64("doc_id", F.lit("sample"))
    ranks = Window.partitionBy("label", "part").orderBy("order", "doc_id")
    chosen = (labels.where("label is not null and doc_id is not null").select("doc_id", "label", order.alias("order"))
              .withColumn("part", F.pmod("order", F.lit(groups))).withColumn("rank", F.row_number().over(ranks))
              .where(F.col("rank") <= per_label // groups).groupBy("doc_id").agg(F.max("label").alias("label")))
    rows = (docs.select("doc_id", "text").where("text is not null")
            .join(F.broadcast(chosen), "doc_id").orderBy("doc_id", "text").collect())
    return [(r["label"], r["text"]) for r in rows]
