"""Intermediate tables in the cluster's shared folder, and size-checked semi-joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtally.session import fresh_path

#: Lookups of at most this many narrow rows are copied to every executor.
BROADCAST_ROWS = 500_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    The copy cuts the lineage at a point that outlives any executor, and lets
    several later steps read one computation.
    """
    spark = df.sparkSession
    path = fresh_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` (a stored, narrow table) marked for broadcast if its rows are few; else as it is."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
