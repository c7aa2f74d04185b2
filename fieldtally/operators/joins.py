"""Equi-joins where NULL keys match each other, as in the scoring rules.

Spark's ``join(on="k")`` never matches NULL to NULL; these helpers build
``<=>`` conditions instead. Catalyst still plans them as hash or sort-merge
equi-joins, because null-safe equality is extracted as a join key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    Only lookup-sized tables are passed here. The lookup is persisted while it
    is counted, so the count, the broadcast and any other use of it compute it
    once (a lost cached block is recomputed from its lineage). A table over
    the bound is released and returned unmarked; it then joins by shuffle,
    with adaptive skew handling, instead of being copied to every executor.
    """
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    if df.count() <= max_rows:
        return F.broadcast(df)
    df.unpersist()
    return df


def null_safe_condition(left: DataFrame, right: DataFrame,
                        pairs: Sequence[tuple[str, str]]) -> Column:
    """AND of ``left[a] <=> right[b]`` over the key pairs."""
    if not pairs:
        raise ValueError("a join needs at least one key")
    cond = None
    for a, b in pairs:
        term = left[a].eqNullSafe(right[b])
        cond = term if cond is None else cond & term
    return cond


def _check_clashes(left: DataFrame, right: DataFrame, keys_right: Sequence[str]) -> None:
    clash = (set(left.columns) & set(right.columns)) - set(keys_right)
    if clash:
        raise ValueError(f"joined tables share non-key columns: {sorted(clash)}")


def left_lookup_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                     max_broadcast_rows: int | None = None) -> DataFrame:
    """Left outer lookup on differently named keys, NULL matching NULL; drops the right key.

    Duplicate right keys multiply left rows. The right side is broadcast when
    it fits ``max_broadcast_rows``.
    """
    r = right.withColumnRenamed(right_key, "_lookup_key")
    _check_clashes(left, r, ["_lookup_key"])
    if max_broadcast_rows is not None:
        r = bounded_broadcast(r, max_broadcast_rows)
    return left.join(r, left[left_key].eqNullSafe(r["_lookup_key"]), "left").drop("_lookup_key")


def full_join_coalesced(left: DataFrame, right: DataFrame,
                        pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Full outer join on key pairs, NULL matching NULL, each key merged under the left name.

    Unmatched rows keep their own side's key; duplicate keys multiply rows.
    Non-key columns that appear on both sides are rejected.
    """
    renamed = {b: f"_r_{b}" for _, b in pairs}
    r = right
    for b, nb in renamed.items():
        r = r.withColumnRenamed(b, nb)
    _check_clashes(left, r, list(renamed.values()))
    cond = null_safe_condition(left, r, [(a, renamed[b]) for a, b in pairs])
    joined = left.join(r, cond, "full")
    keys_left = [a for a, _ in pairs]
    out = []
    for c in left.columns:
        if c in keys_left:
            b = dict(pairs)[c]
            out.append(F.coalesce(left[c], r[renamed[b]]).alias(c))
        else:
            out.append(left[c])
    out.extend(r[c] for c in r.columns if c not in renamed.values())
    return joined.select(*out)


def semi_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
              max_broadcast_rows: int | None = None) -> DataFrame:
    """Rows of ``left`` whose key occurs in ``right``; never multiplies rows."""
    r = right.select(F.col(right_key).alias("_semi_key")).distinct()
    if max_broadcast_rows is not None:
        r = bounded_broadcast(r, max_broadcast_rows)
    return left.join(r, left[left_key].eqNullSafe(r["_semi_key"]), "left_semi")


def existence_flag(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]],
                   flag: str, max_broadcast_rows: int | None = None) -> DataFrame:
    """Add boolean ``flag``: whether the row's key occurs in ``right``.

    Used where membership is one branch of an OR, so a semi join cannot
    replace it. ``right`` is reduced to its distinct keys, so rows never multiply.
    """
    keys = right.select(*[F.col(b).alias(f"_ex_{i}") for i, (_, b) in enumerate(pairs)]).distinct()
    keys = keys.withColumn("_ex_hit", F.lit(True))
    if max_broadcast_rows is not None:
        keys = bounded_broadcast(keys, max_broadcast_rows)
    cond = null_safe_condition(left, keys, [(a, f"_ex_{i}") for i, (a, _) in enumerate(pairs)])
    joined = left.join(keys, cond, "left")
    return joined.select(*[left[c] for c in left.columns],
                         F.coalesce(keys["_ex_hit"], F.lit(False)).alias(flag))
