"""Aggregations, windows and draws with the scoring rules' semantics."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldtally.operators.joins import bounded_broadcast


def data_columns(df: DataFrame) -> list[str]:
    """Columns that carry data; helper columns start with an underscore."""
    return [c for c in df.columns if not c.startswith("_")]


def pieces(df: DataFrame, rows: int) -> int:
    """Number of partitions that hold about ``rows`` rows of ``df`` each, at least one for every core.

    A shuffle into so many partitions sorts and aggregates in memory, however large the table is.
    """
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // rows))


#: Rows that one task compares in memory.
TASK_ROWS = 400_000


def distinct_in_pieces(df: DataFrame, *keys: str, rows: int = TASK_ROWS) -> DataFrame:
    """The different rows of ``df``, compared in partitions on ``keys`` (default: every column) of about ``rows`` rows.

    Better than ``distinct`` where few rows repeat: combining such rows before they move only fills the memory.
    """
    return df.repartition(pieces(df, rows), *(keys or df.columns)).distinct()


def count_items(df: DataFrame, groups: Sequence[str], item: str, name: str) -> DataFrame:
    """Per group the number ``name`` of different values of ``item``, for large groups with many values; groups without any are left out."""
    items = distinct_in_pieces(df.select(*groups, item)).where(F.col(item).isNotNull())
    return items.groupBy(*groups).agg(F.count(F.lit(1)).alias(name))


def distinct_rows(df: DataFrame, order_cols: Sequence[str] = ()) -> DataFrame:
    """Drop whole-row duplicates of the data columns, keeping the least order value.

    Helper columns named in ``order_cols`` survive as their minimum over the
    duplicates, so the first copy's position is kept.
    """
    data = data_columns(df)
    if not order_cols:
        return df.select(*data).distinct()
    return df.groupBy(*data).agg(*[F.min(c).alias(c) for c in order_cols])


def first_per_key(df: DataFrame, key: str, order: Sequence[Column | str]) -> DataFrame:
    """Keep the first row per ``key`` in ``order``; NULL keys form one group."""
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def sum_or_zero(col: Column | str, zero: Column | None = None) -> Column:
    """Sum skipping NULLs; a group whose values are all NULL sums to 0, not NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.sum(c), zero if zero is not None else F.lit(0))


def count_distinct_with_null(col: Column | str) -> Column:
    """Exact distinct count in which NULL counts as one value."""
    c = F.col(col) if isinstance(col, str) else col
    return F.count_distinct(F.struct(c))


def top_k_with_ties(df: DataFrame, group: str, value: str, k: int) -> DataFrame:
    """Rows whose descending rank within ``group`` is at most ``k``; ties at the cut stay.

    ``rank() <= k`` directly after the window lets Spark insert a partial
    per-partition limit before the shuffle, so each group's shuffle carries at
    most ``k`` rows (plus ties) per input partition.
    """
    w = Window.partitionBy(group).orderBy(F.col(value).desc())
    return df.withColumn("_rank", F.rank().over(w)).where(F.col("_rank") <= k).drop("_rank")


def rank_desc_nulls_last(df: DataFrame, group: str, value: str, tiebreak: str,
                         out: str = "rank") -> DataFrame:
    """Rank descending within ``group`` with gaps (1, 1, 3).

    NULL values rank after all non-NULL ones and do not tie: they are ordered
    by ``tiebreak`` ascending.
    """
    v = F.col(value)
    w = Window.partitionBy(group).orderBy(
        v.isNull().asc(), v.desc(), F.when(v.isNull(), F.col(tiebreak)).asc_nulls_last())
    return df.withColumn(out, F.rank().over(w).cast("bigint"))


def rank_all(df: DataFrame, groups: Sequence[str], value: str, broadcast_rows: int) -> DataFrame:
    """Add every row's ``rank`` by descending ``value`` within its group, with gaps (1, 1, 3).

    The window runs over the distinct values of a group, not over its rows, so a
    group with most of the rows isn't gathered in one task. ``df`` is read twice.
    """
    higher = Window.partitionBy(*groups).orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    keys = [*groups, value]
    ranks = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
             .select(*[F.col(k).alias(f"_of_{k}") for k in keys],
                     (F.coalesce(F.sum("_n").over(higher), F.lit(0)) + 1).alias("rank")))
    ranks = bounded_broadcast(ranks, broadcast_rows)
    same = [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys]
    return df.join(ranks, same).drop(*[f"_of_{k}" for k in keys])


def with_least(df: DataFrame, groups: Sequence[str], value: str) -> DataFrame:
    """The rows with the least ``value``, a number, of their group. ``df`` is read twice; there are few groups."""
    least = df.groupBy(*[F.col(g).alias(f"_of_{g}") for g in groups]).agg(F.min(value).alias("_least"))
    same = [F.col(g).eqNullSafe(F.col(f"_of_{g}")) for g in groups]
    return (df.join(F.broadcast(least), reduce(and_, same, F.col(value) == F.col("_least")))
            .drop("_least", *[f"_of_{g}" for g in groups]))


def draw_per_group(df: DataFrame, group: str, hash_col: Column,
                   tiebreak: Sequence[str] = ()) -> DataFrame:
    """Pick one row per non-empty group: the one with the least seeded hash.

    The least hash is found first, as a number, so rows are neither sorted nor
    moved for it; only rows with that hash are then compared whole.
    ``tiebreak`` columns settle hash collisions deterministically.
    """
    data = [c for c in df.columns if c != group]
    df = with_least(df.withColumn("_h", hash_col), [group], "_h")
    packed = F.struct(*[F.col(c).alias(f"_t{i}") for i, c in enumerate(tiebreak)],
                      F.struct(*data).alias("_row"))
    best = df.groupBy(group).agg(F.min(packed).alias("_best"))
    return best.select(F.col(group), *[F.col("_best._row")[c].alias(c) for c in data])
