"""Even shards that keep linked documents together, by balanced label propagation.

Documents start in shards by hash. In every round, the documents of a linked
group ask to join the shard that holds most of them; a shard takes in no more
than it has room for. Groups larger than a shard fill several. At the end,
documents without links make up for uneven sizes, so that the shards' row counts
differ by one at most.

Shards exchange only narrow rows; texts are read once and never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldtally.llm.tables import small, stored

#: Rows that one task numbers in a row.
_STRETCH_ROWS = 100_000
_TOP = 62


def _uniform(*columns) -> Column:
    """A repeatable random number from 0 to 1."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 1) / F.lit(float(2**63))


def _propagated(linked: DataFrame, shards: int, capacity: int) -> tuple[DataFrame, int]:
    """One round; returns the new labels and how many documents moved.

    A group's members ask for the shard that holds most of them among those with
    room. If more ask than there is room for, some groups are drawn.
    """
    held = stored(linked.groupBy("group", "shard").agg(F.count("*").alias("n")), "shard-votes")
    rooms = F.broadcast(held.groupBy("shard").agg((F.lit(capacity) - F.sum("n")).alias("room")))
    ranked = Window.partitionBy("group").orderBy((F.col("room") <= 0) & (F.col("n") < F.col("size")), F.desc("n"),
                                                 F.xxhash64("group", "shard"))
    best = (held.withColumn("size", F.sum("n").over(Window.partitionBy("group"))).join(rooms, "shard")
            .withColumn("rank", F.row_number().over(ranked)).where("rank = 1"))
    best = stored(best.select("group", F.col("shard").alias("target"), "room", (F.col("size") - F.col("n")).alias("coming")), "shard-targets")
    shares = best.groupBy("target").agg((F.greatest(F.max("room"), F.lit(0)) / F.greatest(F.sum("coming"), F.lit(1))).alias("share"))
    moves = stored(best.join(F.broadcast(shares), "target").where("coming > 0").where(_uniform("group", "target") < F.col("share"))
                   .select("group", "target"), "shard-moves")
    after = linked.join(small(moves), "group", "left").select("own", "group", F.coalesce("target", "shard").alias("shard"))
    return stored(after, "shard-labels"), moves.count()


def _numbered(rows: DataFrame, count: int, shards: int) -> DataFrame:
    """Add ``place``, counted from 0 in every shard in the order of ``order`` (62 bits and a flag above them)."""
    bits = max((count // (shards * _STRETCH_ROWS)).bit_length(), 1)
    rows = rows.withColumn("stretch", F.shiftright("order", _TOP - bits))
    before = Window.partitionBy("shard").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stored(rows.groupBy("shard", "stretch").agg(F.count("*").alias("n"))
                     .select("shard", "stretch", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")), "shard-offsets")
    within = Window.partitionBy("shard", "stretch").orderBy("order")
    return (rows.join(small(offsets), ["shard", "stretch"])
            .withColumn("place", F.col("before") + F.row_number().over(within) - 1).drop("stretch", "before"))


def balanced_shards(docs: DataFrame, shards: int = 40, rounds: int = 5) -> DataFrame:
    """A shard and a slot for every row of ``docs(doc_id, text)``; equal texts are linked.

    Returns ``doc_id, size, text_crc32, law, shard, slot, grown_shard``. ``size`` is
    the text's UTF-8 bytes plus 16. The law is ``rows``: the shards' row counts
    differ by one at most. Slots count from 0 in each shard without gaps.
    ``grown_shard`` is null, as more shards would move rows between old ones. Null
    texts have no bytes and aren't linked; repeated rows get a slot each.
    """
    body = F.coalesce("text", F.lit(""))
    rows = stored(docs.select(
        F.col("doc_id").cast("long"), (F.octet_length(body) + 16).cast("long").alias("size"), F.crc32(body).alias("text_crc32"),
        F.xxhash64("doc_id", "text").alias("own"), F.when(F.col("text").isNotNull(), F.xxhash64("text", F.crc32(body))).alias("group")), "shard-rows")
    count = rows.count()
    capacity = max(count // shards, 1)
    # A group that would fill more than half a shard goes in pieces.
    pieces = F.ceil(F.col("n") * 2 / capacity)
    groups = stored(rows.where("group is not null").groupBy("group").agg(F.count("*").alias("n")).where("n > 1")
                    .select("group", pieces.alias("pieces")), "equal-texts")
    start = F.pmod(F.xxhash64("own", F.lit("shard")), F.lit(shards)).cast("int")
    piece = F.xxhash64("group", F.pmod(F.xxhash64("own", F.lit("piece")), F.col("pieces")))
    linked = stored(rows.join(small(groups), "group").select("own", piece.alias("group"), start.alias("shard")).distinct(), "shard-labels")
    for _ in range(rounds):
        linked, moved = _propagated(linked, shards, capacity)
        if not moved:
            break

    # Linked documents come first in their shard, so that others make up for uneven sizes.
    labels = linked.select("own", F.col("shard").alias("label"))
    flag = F.when(F.col("label").isNull(), F.lit(1 << _TOP)).otherwise(F.lit(0).cast("long"))
    order = flag + F.shiftrightunsigned(F.xxhash64("own", F.lit("order")), 64 - _TOP)
    placed = stored(_numbered(rows.join(small(labels), "own", "left").select(
        "doc_id", "size", "text_crc32", F.coalesce("label", start).alias("shard"), order.alias("order")), count, shards), "shard-places")
    have = {r["shard"]: r["n"] for r in placed.groupBy("shard").agg(F.count("*").alias("n")).collect()}
    # Rows past a shard's quota form one line; shards that lack rows take the next ones from it.
    lines, gaps, surplus, lacking = [], [], 0, 0
    for shard in range(shards):
        quota, own = count // shards + (shard < count % shards), have.get(shard, 0)
        lines.append((shard, quota, surplus))
        surplus += max(own - quota, 0)
        if own < quota:
            gaps.append((lacking, lacking + quota - own, shard, own))
            lacking += quota - own
    spark = docs.sparkSession
    lines = F.broadcast(spark.createDataFrame(lines, "shard int, quota long, before long"))
    gaps = F.broadcast(spark.createDataFrame(gaps, "first long, stop long, new_shard int, own long"))
    line = F.when(F.col("place") >= F.col("quota"), F.col("before") + F.col("place") - F.col("quota"))
    return (placed.join(lines, "shard").withColumn("line", line)
            .join(gaps, (F.col("line") >= F.col("first")) & (F.col("line") < F.col("stop")), "left")
            .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), F.coalesce("new_shard", "shard").alias("shard"),
                    F.coalesce(F.col("own") + F.col("line") - F.col("first"), "place").cast("long").alias("slot"),
                    F.lit(None).cast("int").alias("grown_shard")))
