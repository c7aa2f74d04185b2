"""Near-duplicate documents: an exact Jaccard join on word shingles.

Two documents are linked when their sets of distinct shingles reach the wanted
Jaccard similarity; no link between different sets is lost.

1. One pass over the texts gives each document's set size, a 64-bit id of the
   set, a signature bitmap and the shingles of its *prefix*: similar sets must
   share one of them. Very common shingles are put last in the prefix order, so
   a line or passage that many documents share brings few of them together.
   Equal sets are one node from here on, however many copies there are.
2. Nodes that share a prefix shingle meet; groups with the same members count
   once. Groups of two give a pair; in larger groups every node is first paired
   with a few hubs. Pairs that pass the signature test are compared exactly,
   which joins most of a large group of near copies into one component.
3. Groups that still hold different components go through signature trees
   (``signature_tree``), which skip node pairs that can't overlap enough or are
   already connected. What is left is compared exactly.
4. Links only run within components. To count them, the texts of a component
   meet once more and all their sets are compared exactly, in pairs of blocks;
   only sums leave a task, never the pairs.

A group larger than ``BLOCK`` is dealt out as pairs of blocks, so no task holds
an unbounded group. A set id is a 64-bit hash: among a billion different texts,
the odds that any two are taken as copies are about one in forty.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtally.llm.components import connected_components
from fieldtally.llm.shingles import shingle_sets
from fieldtally.llm.signature_tree import leaves, level_of, signature, similar_pairs, stacked, words_of
from fieldtally.llm.tables import small, stored

#: Most nodes of a group that one task compares at once.
BLOCK = 4096
#: Most nodes of a component, and most shingles, that a block holds while links are counted.
COUNTED_NODES = 1024
COUNTED_SHINGLES = 1 << 20
#: Columns of the table of nodes and shingles that is multiplied at once.
_COLUMNS = 2048
#: Sets that a hub's set is compared with in one block.
PARTNERS = 500
#: Random orders that choose the hubs of groups, so that a node meets about as many.
HUBS = 8
#: A node's first groups, this many, by which pairs of nodes that share several groups are found once.
EARLY = 4
#: Words of the bitmap of group keys that every executor gets; its size is fixed.
_FILTER_WORDS = 1 << 20
#: Shingles in at least this many documents of a task are sent to the end of the prefix order.
COMMON = 3
#: Most common shingles that are looked after; the order stays exact whichever they are.
COMMON_MOST = 100_000
#: Rows of texts or sets that a task turns into its results at once.
_ROWS = 1000
#: Shingles that a task counts at once.
_HELD = 2_000_000
#: Prefixes hold the lowest hashes, so commonness only matters below this share of the hash range.
_COUNTED = np.uint64(int(0.35 * 2**64))


def _small_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, so few at a time that what is made from them stays small."""
    for batch in batches:
        for k in range(0, batch.num_rows, _ROWS):
            yield batch.slice(k, _ROWS)


def _common_in_task(size: int):
    """Count shingles in bounded memory: whenever too many are held, the rarest so far are let go."""

    def merged(keys: np.ndarray, counts: np.ndarray, waiting: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        more = np.concatenate(waiting)
        more.sort()
        first = np.flatnonzero(np.concatenate(([True], more[1:] != more[:-1])))
        more, times = more[first], np.diff(first, append=len(more))
        at = np.minimum(np.searchsorted(keys, more), max(len(keys) - 1, 0))
        known = keys[at] == more if len(keys) else np.zeros(len(more), bool)
        counts[at[known]] += times[known]
        every, sums = np.concatenate([keys, more[~known]]), np.concatenate([counts, times[~known]])
        if len(every) > _HELD:
            keep = sums > np.partition(sums, len(sums) - _HELD // 2)[len(sums) - _HELD // 2]
            every, sums = every[keep], sums[keep]
        order = np.argsort(every)
        return every[order], sums[order]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, waiting, held = np.zeros(0, np.uint64), np.zeros(0, np.int64), [], 0
        for batch in batches:
            for shingles in shingle_sets(batch.column(0), size):
                waiting.append(shingles[:np.searchsorted(shingles, _COUNTED)].copy())
                held += len(waiting[-1])
                if held > _HELD // 4:
                    keys, counts = merged(keys, counts, waiting)
                    waiting, held = [], 0
        if held:
            keys, counts = merged(keys, counts, waiting)
        keep = counts >= COMMON
        yield pa.RecordBatch.from_arrays([pa.array(keys[keep].view(np.int64)), pa.array(counts[keep])],
                                         ["shingle", "documents"])

    return count


def common_shingles(docs: DataFrame, size: int) -> np.ndarray:
    """The most common shingles of the whole corpus, sorted: those that stand out in some task."""
    found = (docs.select("text").mapInArrow(_common_in_task(size), "shingle long, documents long")
             .groupBy("shingle").agg(F.sum("documents").alias("documents")).where("documents >= 8")
             .orderBy(F.desc("documents"), "shingle").limit(COMMON_MOST).select("shingle").toPandas())
    return np.sort(found["shingle"].to_numpy(np.int64).view(np.uint64))


def set_id(shingles: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


PROFILE = "doc_id long, text_hash long, n_shingles long, node long, prefix array<long>, bits binary"


def _profiles(size: int, percent: int, common):
    """Set size and id per document; prefix and bitmap only where a task meets a set first."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        late, seen = common.value, set()
        for batch in _small_batches(batches):
            sizes, nodes, prefixes, bits = [], [], [], []
            for own in shingle_sets(batch.column(2), size):
                node = set_id(own)
                sizes.append(len(own))
                nodes.append(node)
                if node in seen or not len(own):
                    prefixes.append(None)
                    bits.append(None)
                    continue
                seen.add(node)
                length = len(own) - -(-percent * len(own) // 100) + 1
                if len(late):
                    at = np.minimum(np.searchsorted(late, own), len(late) - 1)
                    is_late = late[at] == own
                    rare = own[~is_late]
                    own_order = rare if len(rare) >= length else np.concatenate([rare, own[is_late]])
                else:
                    own_order = own
                prefixes.append(own_order[:length].view(np.int64).copy())
                bits.append(signature(own))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
                 pa.array(prefixes, pa.list_(pa.int64())), pa.array(bits, pa.binary())],
                ["doc_id", "text_hash", "n_shingles", "node", "prefix", "bits"])

    return profile


def profiles(docs: DataFrame, size: int, percent: int) -> DataFrame:
    common = docs.sparkSession.sparkContext.broadcast(common_shingles(docs, size))
    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text")
    return stored(rows.mapInArrow(_profiles(size, percent, common), PROFILE), "profiles")


def _may_match(percent: int):
    """Keep pairs whose signatures leave room for the overlap that the similarity takes."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, n_a, n_b, bits_a, bits_b = (batch.column(i) for i in range(6))
            bits_a, bits_b = bits_a.to_pylist(), bits_b.to_pylist()
            n = np.concatenate([n_a.to_numpy(), n_b.to_numpy()])
            rows = len(bits_a)
            words = np.minimum(np.fromiter(map(len, bits_a), np.int64, rows),
                               np.fromiter(map(len, bits_b), np.int64, rows)) // 8
            good = np.zeros(rows, bool)
            for width in np.unique(words):
                at = np.flatnonzero(words == width)
                k = len(at)
                own = stacked([bits_a[i] for i in at] + [bits_b[i] for i in at], int(width))
                nodes = leaves(own, np.concatenate([n[at], n[at + rows]]), np.arange(2 * k))
                good[at] = nodes.may_match(np.arange(k), np.arange(k, 2 * k), percent)
            yield pa.RecordBatch.from_arrays([a, b], ["a", "b"]).filter(pa.array(good))

    return keep


def _tree_pairs(percent: int):
    """Run signature trees over sorted rows, many groups at a time."""

    def search(rows: dict) -> Iterator[pa.RecordBatch]:
        level = np.maximum(np.frexp(rows["n"].astype(np.float64))[1] - 1, level_of(1))
        for width in np.unique(level):
            # Sets just above a level also meet the slightly smaller ones below it, with shorter bitmaps.
            above = (level == width + 1) & (percent * rows["n"] < 100 * 2.0**(width + 1))
            at = np.flatnonzero((level == width) | above)
            first = np.flatnonzero(np.concatenate(([True], np.any(
                [rows[c][at][1:] != rows[c][at][:-1] for c in ("key", "i", "j")], axis=0))))
            counts = np.diff(first, append=len(at))
            bits = stacked([rows["bits"][i] for i in at], words_of(int(width)))
            for x, y in similar_pairs(bits, rows["n"][at], rows["label"][at], counts, percent, above[at]):
                # A pair that also shares an earlier group is left to that one.
                x, y = at[x], at[y]
                seen = np.zeros(len(x), bool)
                for one in early:
                    for other in early:
                        seen |= (rows[one][x] == rows[other][y]) & (rows[one][x] < rows["key"][x])
                a, b = rows["node"][x[~seen]], rows["node"][y[~seen]]
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])

    early = [f"early_{k}" for k in range(EARLY)]
    names = ("key", "i", "j", "node", "label", "n", *early)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def whole(last: bool):
            table = pa.Table.from_batches(held)
            rows = {c: table.column(c).to_numpy() for c in names}
            end = len(table)
            if not last:  # the last group may go on in the next batch
                differs = np.flatnonzero((rows["key"] != rows["key"][-1]) | (rows["i"] != rows["i"][-1])
                                         | (rows["j"] != rows["j"][-1]))
                end = int(differs[-1]) + 1 if len(differs) else 0
            rows = {c: v[:end] for c, v in rows.items()} | {"bits": table.column("bits")[:end].to_pylist()}
            return rows, [table[end:].combine_chunks().to_batches()[0]] if end < len(table) else []

        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(batch)
            if sum(b.num_rows for b in held) >= BLOCK:
                rows, held = whole(False)
                if len(rows["key"]):
                    yield from search(rows)
        if held:
            rows, held = whole(True)
            yield from search(rows)

    return run


def _with_sets(docs: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """Full shingle sets of the wanted nodes, one row each."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _small_batches(batches):
            own = [s.tobytes() for s in shingle_sets(batch.column(1), size)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(own, pa.binary())], ["node", "shingles"])

    texts = (docs.select(F.xxhash64("text").alias("text_hash"), "text").join(small(wanted), "text_hash")
             .groupBy("node").agg(F.first("text").alias("text")))
    return stored(texts.mapInArrow(sets, "node long, shingles binary"), "shingle-sets")


def _similar(percent: int):
    """Compare the first set of each block, its hub's, with the others; rows are sorted by block."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = np.zeros(0, np.uint64)
        for batch in _small_batches(batches):
            good = []
            for first, other in zip(batch.column(2).to_pylist(), batch.column(3)):
                other = np.frombuffer(other.as_buffer(), np.uint64)
                if first:
                    own = other.copy()
                    good.append(False)
                    continue
                both = np.concatenate([own, other])
                both.sort(kind="stable")
                common = int((both[1:] == both[:-1]).sum())
                good.append(100 * common >= percent * (len(own) + len(other) - common))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(
                pa.array(good, pa.bool_()))

    return keep


def _links(docs: DataFrame, nodes: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs that are truly similar, compared on their whole sets.

    Pairs are dealt into blocks of one hub, the end with more pairs, and up to
    about ``PARTNERS`` others. Each set is sent once to every block that needs it.
    """
    ends = stored(pairs.select("a").union(pairs.select("b")).groupBy(F.col("a").alias("node")).agg(F.count("*").alias("pairs")), "ends")
    wanted = stored(nodes.select("node", "text_hash").join(small(ends.select("node")), "node")
                    .groupBy("node").agg(F.min("text_hash").alias("text_hash")), "wanted")
    sets = _with_sets(docs, wanted, size)
    pairs_of = lambda x: small(ends.select(F.col("node").alias(x), F.col("pairs").alias(f"pairs_{x}")))
    a_first = F.col("pairs_a") >= F.col("pairs_b")
    block = F.pmod(F.xxhash64("node"), F.ceil(F.greatest("pairs_a", "pairs_b") / PARTNERS))
    members = stored(pairs.join(pairs_of("a"), "a").join(pairs_of("b"), "b")
                     .select(F.when(a_first, F.col("a")).otherwise(F.col("b")).alias("hub"),
                             F.when(a_first, F.col("b")).otherwise(F.col("a")).alias("node"), "pairs_a", "pairs_b")
                     .select("hub", "node", block.alias("block")), "compared")
    hubs = members.select("hub", F.col("hub").alias("node"), "block").distinct()
    rows = (members.withColumn("first", F.lit(False)).unionByName(hubs.withColumn("first", F.lit(True))).join(sets, "node")
            .repartition("hub", "block").sortWithinPartitions("hub", "block", F.desc("first"))
            .select("hub", "node", "first", "shingles"))
    return stored(rows.mapInArrow(_similar(percent), "a long, b long"), "links")


def _possible(nodes: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """Pairs whose sizes and signatures allow the similarity; bitmaps travel only with pairs of like sizes."""
    left, right = (nodes.select(F.col("node").alias(x), F.col("n_shingles").alias(f"n_{x}"),
                                F.col("bits").alias(f"bits_{x}")) for x in "ab")
    like = 100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")
    rows = (pairs.join(right.select("b", "n_b"), "b").join(left, "a").where(like).join(right.select("b", "bits_b"), "b")
            .select("a", "b", "n_a", "n_b", "bits_a", "bits_b"))
    return stored(rows.mapInArrow(_may_match(percent), "a long, b long"), "pairs")


def _hub_pairs(members: DataFrame, turn: int) -> DataFrame:
    """Every member of a group with the group's hub, which a few random orders of the nodes settle."""
    order = F.xxhash64("node", F.pmod("key", F.lit(HUBS)), F.lit(turn))
    hubs = members.groupBy("key").agg(F.min(F.struct(order.alias("order"), "node")).alias("hub"))
    return (members.join(hubs.select("key", F.col("hub.node").alias("hub")), "key").where("node <> hub")
            .select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")))


def _mixed(members: DataFrame, labels: DataFrame) -> DataFrame:
    """The groups that hold different components, with each member's ``label``."""
    named = stored(members.join(small(labels), "node", "left")
                   .select("key", "members", "node", F.coalesce("component", "node").alias("label")), "members")
    mixed = (named.groupBy("key").agg(F.min("label").alias("x"), F.max("label").alias("y")).where("x <> y").select("key"))
    return named.join(mixed, "key")


def _of_like_size(nodes: DataFrame, mixed: DataFrame, percent: int) -> DataFrame:
    """Members whose group holds another component's node of nearly their size.

    Sizes fall into steps a little wider than the similarity allows two sets to
    differ, so a node's partners are in its own step or the ones beside it.
    """
    step = F.floor(F.log("n_shingles") / (math.log(100 / percent) + 0.001))
    sized = stored(mixed.join(nodes.select("node", step.alias("step")), "node"), "sized-members")
    near = (sized.select("key", "label", F.explode(F.array(*(F.col("step") + k for k in (-1, 0, 1)))).alias("step"))
            .groupBy("key", "step").agg(F.min("label").alias("x"), F.max("label").alias("y")).where("x <> y")
            .select("key", "step"))
    return stored(sized.join(near, ["key", "step"]).drop("step"), "like-members")


def _remaining_pairs(nodes: DataFrame, mixed: DataFrame, percent: int) -> DataFrame:
    """Pairs within groups that the trees can't rule out and that aren't connected yet."""
    mixed = _of_like_size(nodes, mixed, percent)
    last = F.lit((1 << 63) - 1)
    early = [F.coalesce(F.get("keys", F.lit(k)), last).alias(f"early_{k}") for k in range(EARLY)]
    firsts = mixed.groupBy("node").agg(F.sort_array(F.collect_set("key")).alias("keys")).select("node", *early)
    names = [f"early_{k}" for k in range(EARLY)]
    # A group of more than BLOCK nodes becomes pairs of blocks; each node goes to every pair with its own.
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("node"), blocks).cast("int")
    rows = (mixed.withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
            .select("key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "node", "label")
            .join(firsts.join(nodes.select("node", F.col("n_shingles").alias("n"), "bits"), "node"), "node")
            .select("key", "i", "j", "node", "label", "n", *names, "bits"))
    ordered = rows.repartition("key", "i", "j").sortWithinPartitions("key", "i", "j", "label", "n", "node")
    return stored(ordered.mapInArrow(_tree_pairs(percent), "a long, b long").distinct(), "pairs")


def _filtered(tokens: DataFrame, groups: DataFrame) -> DataFrame:
    """Drop most tokens outside the groups before they are shuffled, with a bitmap of fixed size."""
    word, bit = F.pmod("key", F.lit(_FILTER_WORDS)), F.expr("shiftleft(1L, cast(pmod(shiftright(key, 32), 64) as int))")
    bitmap = groups.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits"))
    return (tokens.join(F.broadcast(bitmap), word == F.col("word")).where(F.col("bits").bitwiseAND(bit) != 0)
            .select("node", "key"))


def _stars(labels: DataFrame) -> DataFrame:
    """Known components as edges: one from each node."""
    return labels.select(F.col("node").alias("a"), F.col("component").alias("b"))


def _in_common(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many shingles each set of ``left`` shares with each set of ``right`` (places in ``sets``)."""
    _, shingle, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shared = holders[shingle] > 1
    owner, column = owner[shared], (np.cumsum(holders > 1) - 1)[shingle[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(left), len(right)), np.float32)  # whole numbers, exact up to 2**24
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, _COLUMNS):
        a, b = np.searchsorted(column, [first, first + _COLUMNS])
        has = np.zeros((len(sets), min(_COLUMNS, int(column[-1]) + 1 - first)), np.float32)
        has[owner[a:b], column[a:b] - first] = 1
        common += has[left] @ has[right].T
    return common


def _count_links(size: int, percent: int):
    """Per node of a pair of blocks, the documents of the linked nodes."""

    def count(rows: pa.Table) -> pa.Table:
        node, first = np.unique(rows["node"].to_numpy(), return_index=True)
        rows = rows.take(pa.array(first))
        own, copies = rows["own"].to_numpy(), rows["copies"].to_numpy()
        sets = [s for chunk in rows["text"].chunks for s in shingle_sets(chunk, size)]
        n = np.array([len(s) for s in sets])
        i, j = rows["i"][0].as_py(), rows["j"][0].as_py()
        left, right = np.flatnonzero(own == i), np.flatnonzero(own == j)
        # Jaccard similarity reaches the limit from this many common shingles on.
        needed = -(-percent * (n[left][:, None] + n[right]) // (100 + percent))
        links = (_in_common(sets, left, right) >= needed) & (left[:, None] != right)
        sums = np.zeros(len(node), np.int64)
        sums[left] = links @ copies[right]
        if i != j:
            sums[right] = links.T @ copies[left]
        return pa.table({"node": node, "n": sums})

    return count


def _link_counts(docs: DataFrame, rooted: DataFrame, size: int, percent: int) -> DataFrame:
    """``node, n_links`` of every node that has copies or links: the other documents that each of its documents is linked with."""
    row = F.xxhash64("doc_id", "text_hash")
    nodes = stored(rooted.where("n_shingles > 0").groupBy("root", "node").agg(
        F.count("*").alias("copies"), F.min(row).alias("row"), F.first("n_shingles").alias("n_shingles")), "component-nodes")
    blocks = F.ceil(F.greatest(F.count("*") / COUNTED_NODES, F.sum("n_shingles") / COUNTED_SHINGLES)).cast("int")
    several = stored(nodes.groupBy("root").agg(F.count("*").alias("nodes"), blocks.alias("blocks")).where("nodes > 1").drop("nodes"), "linked-components")
    wanted = stored(nodes.join(small(several), "root").select(
        "row", "root", "node", "copies", "blocks", F.pmod(F.xxhash64("node"), "blocks").cast("int").alias("own")), "linked-nodes")
    texts = docs.select(F.xxhash64(F.col("doc_id").cast("long"), F.xxhash64("text")).alias("row"), "text").join(small(wanted), "row")
    dealt = (texts.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("root", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "node", "copies", "text"))
    linked = dealt.groupBy("root", "i", "j").applyInArrow(_count_links(size, percent), "node long, n long")
    copies = nodes.where("copies > 1").select("node", (F.col("copies") - 1).alias("n"))
    return stored(linked.union(copies).groupBy("node").agg(F.sum("n").alias("n_links")), "link-counts")


def _rooted(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``doc_id, text_hash, n_shingles, node, root`` per row; linked documents share their root."""
    rows = profiles(docs, size, percent)
    firsts = rows.where("prefix is not null")
    nodes = stored(firsts.groupBy("node").agg(F.first("text_hash").alias("text_hash"),
                                              F.first("n_shingles").alias("n_shingles"),
                                              F.first("bits").alias("bits")), "nodes")
    tokens = firsts.select("node", F.explode("prefix").alias("key"))
    mark = F.shiftright(F.xxhash64("node"), 32)
    groups = stored(tokens.groupBy("key").agg(F.count("*").alias("members"), F.min("node").alias("low"), F.max("node").alias("high"),
                                              F.bit_xor("node").alias("mark"), F.sum(mark).alias("marks"))
                    .where("low <> high").groupBy("members", "low", "high", "mark", "marks").agg(F.min("key").alias("key")), "groups")
    larger = groups.where("members > 2").select("key", "members")
    members = stored(_filtered(tokens, larger).join(larger, "key").distinct(), "members")

    pairs = groups.where("members = 2").select(F.col("low").alias("a"), F.col("high").alias("b"))
    links = _links(docs, nodes, _possible(nodes, pairs.union(_hub_pairs(members, 0)).distinct(), percent), size, percent)
    labels = connected_components(links)
    # A second turn of hubs reaches most near copies that the first ones were too far from.
    mixed = stored(_mixed(members, labels), "mixed-groups")
    more = _links(docs, nodes, _possible(nodes, _hub_pairs(mixed, 1).distinct().join(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")), ["a", "b"], "left_anti"), percent), size, percent)
    labels = connected_components(_stars(labels).union(more))
    rest = _links(docs, nodes, _remaining_pairs(nodes, _mixed(members, labels), percent), size, percent)
    labels = connected_components(_stars(labels).union(rest))

    # Texts without shingles are spread over made-up roots; they only ever name themselves.
    node = F.when(F.col("n_shingles") == 0, F.xxhash64("doc_id")).otherwise(F.col("node"))
    return (rows.select("doc_id", "text_hash", "n_shingles", node.alias("node")).join(small(labels), "node", "left")
            .select("doc_id", "text_hash", "n_shingles", "node", F.coalesce("component", "node").alias("root")))


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, n_links`` for every row of ``docs(doc_id, text, ...)``.

    Words are runs of characters other than ASCII white space, with A-Z
    lower-cased. A set holds the distinct runs of ``size`` words; a shorter text
    is one shingle. Sets of at least ``percent`` per cent Jaccard similarity are
    linked; ``component_id`` is the least doc_id that links reach. ``n_links`` counts
    the other rows that a row is linked with itself, copies included.

    Null, empty and wordless texts have no shingles and stay alone. Repeated
    rows each give a row. A null doc_id never names a component unless the
    component has no other id. Other columns are ignored; an empty table gives
    an empty result.
    """
    rooted = stored(_rooted(docs, size, percent), "rooted")
    names = (rooted.where("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("component_id"), F.count("*").alias("n"))
             .where("n > 1").drop("n"))
    named = (rooted.join(small(stored(names, "component-names")), "root", "left")
             .join(small(_link_counts(docs, rooted, size, percent)), "node", "left"))
    alone = F.col("n_shingles") == 0
    return named.select("doc_id", "n_shingles", F.when(alone, F.col("doc_id")).otherwise(F.coalesce("component_id", "doc_id")).alias("component_id"),
                        F.when(alone, 0).otherwise(F.coalesce("n_links", F.lit(0))).cast("long").alias("n_links"))


def without_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One row of ``docs`` for each group of linked documents, all columns as they are.

    The row with the least doc_id stays; rows without an id only where their group
    has no other. Of repeated rows one stays. Texts without shingles all stay.
    """
    row = F.xxhash64("doc_id", "text_hash")
    rooted = _rooted(docs, size, percent).where("n_shingles > 0").select("root", F.col("doc_id").isNull().alias("late"), "doc_id", row.alias("row"))
    firsts = (rooted.groupBy("root").agg(F.min(F.struct("late", "doc_id", "row")).alias("first"), F.count("*").alias("n"))
              .where("n > 1").select("root", F.col("first.row").alias("kept")))
    members = rooted.join(small(stored(firsts, "kept-documents")), "root")
    marks = stored(members.groupBy("row").agg(F.max(F.col("row") == F.col("kept")).alias("stays"), F.count("*").alias("n"))
                   .where("not stays or n > 1"), "dropped-documents")
    packed = docs.select(F.xxhash64(F.col("doc_id").cast("long"), F.xxhash64("text")).alias("row"), F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("own"))
    single = packed.join(small(marks.select("row")), "row", "left_anti")
    repeated = packed.join(small(marks.where("stays").select("row")), "row").dropDuplicates(["row"])
    return single.unionByName(repeated).select("own.*")
