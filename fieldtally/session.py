"""Session helpers: the shared folder for materialised tables and streaming progress."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Materialised intermediate tables and streaming progress live there so that
    they survive the loss of any executor. A cluster must name the folder; a
    single-machine (``local``) session without one gets a fresh folder on that
    machine, which is then shared by everything the session runs.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="fieldtally-"))
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return path.rstrip("/")


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused folder name under the shared folder."""
    return "/".join([shared_dir(spark), "fieldtally", *parts, uuid.uuid4().hex])


@contextmanager
def small_reads(spark: SparkSession) -> Iterator[None]:
    """Within this block, tasks read at most 16 MB of a file table each.

    A shuffle into more than 200 partitions holds a task's rows in memory and
    spills them when they don't fit. Rows take about 30 times their size in a
    Parquet file there, so the usual 128 MB are too many. The session's own
    setting returns afterwards.
    """
    name = "spark.sql.files.maxPartitionBytes"
    usual = spark.conf.get(name)
    spark.conf.set(name, "16m")
    try:
        yield
    finally:
        spark.conf.set(name, usual)
