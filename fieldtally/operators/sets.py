"""Set operations."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def union_all_by_name(frames: list[DataFrame]) -> DataFrame:
    """UNION ALL by column name; columns absent from a frame are filled with NULL."""
    if not frames:
        raise ValueError("nothing to union")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
