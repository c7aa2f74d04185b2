"""Exact top-k inner-product search over integer vectors, in order of impact.

Every block of vectors is indexed once: a posting list per component and level of
quantised magnitude names the vectors that have such a value there. Queries read
the lists from the highest level down and add up scores. What unread lists can
still add to a vector follows from the squares not read yet; vectors that can't
reach the k-th best score any more are out. That score is carried from block to
block within a task. Reading stops once few vectors are left, and those are
scored exactly, so results never depend on the order or on the block sizes.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldtally.llm.tables import stored

BLOCK = 8192
QUERY_BLOCK = 2048
#: Blocks that one task searches in turn, so that later ones profit from scores found in earlier ones.
RUN = 4
LEVELS = 16
#: Reading stops when at most this share of a block can still be among the best.
FEW = 0.05
_QUERIES_AT_ONCE = 128
_PAIRS_AT_ONCE = 100_000
_NONE = np.iinfo(np.int64).min


def _postings(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All posting lists in a row, by falling level, then component; and where each starts and ends."""
    size, width = np.abs(vectors), vectors.shape[1]
    cuts = np.quantile(size, np.arange(1, LEVELS) / LEVELS)
    row, component = np.nonzero(vectors)
    place = (LEVELS - 1 - np.searchsorted(cuts, size[row, component])) * width + component
    order = np.argsort(place, kind="stable")
    return row[order].astype(np.int32), np.searchsorted(place[order], np.arange(LEVELS * width + 1))


def _packed(scale: float, rows: int, indexed: bool):
    """Pack vectors into blocks of at most ``rows``, as integers ``floor(scale * x)``, with posting lists if ``indexed``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, rows):
                part = batch.slice(k, rows)
                vectors = part.column(1)
                width = max((len(v) for v in vectors if v.is_valid), default=0)
                ids, own = [], []
                for i, v in zip(part.column(0).to_pylist(), vectors):
                    x = np.asarray(v.values.to_numpy(zero_copy_only=False), np.float64) if v.is_valid and i is not None else None
                    if x is not None and np.isfinite(x).all():
                        ids.append(i)
                        own.append(np.pad(np.floor(scale * x), (0, width - len(x))))
                if ids:
                    values = np.array(own).astype(np.int64)
                    arrays = [np.array(ids, np.int64), values, *(_postings(values) if indexed else ())]
                    yield pa.RecordBatch.from_arrays([pa.array([uuid.uuid4().hex]), *(pa.array([x.tobytes()]) for x in arrays)],
                                                     ["block", "ids", "vectors", "lists", "ends"][:1 + len(arrays)])

    return run


class ImpactIndex:
    """A block of vectors with its posting lists."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, lists: np.ndarray, ends: np.ndarray):
        self.ids, self.vectors, self.lists, self.ends = ids, vectors, lists, ends
        self.squares = (vectors.astype(np.float64)**2).sum(axis=1)

    def _possible(self, queries: np.ndarray, own: np.ndarray, best: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(vector, query) pairs that may be among a query's best."""
        width, k = self.vectors.shape[1], best.shape[1]
        # 32-bit sums of products are exact below 2**24.
        exact = float(np.abs(queries).max(initial=0)) * float(np.abs(self.vectors).max(initial=0)) * width < 2**24
        kind = np.float32 if exact else np.float64
        components, asked = (np.ascontiguousarray(x.T, kind) for x in (self.vectors, queries))
        norms = np.sqrt((queries.astype(np.float64)**2).sum(axis=1))
        scores = np.zeros((len(self.ids), len(queries)), kind)
        unread = self.squares.copy()
        tested = unread.sum()
        for level in range(LEVELS):
            for j in range(width):
                a, b = self.ends[level * width + j:level * width + j + 2]
                if a < b:
                    rows = self.lists[a:b]
                    values = components[j, rows]
                    scores[rows] += values[:, None] * asked[j]
                    unread[rows] -= values.astype(np.float64)**2
            last = level == LEVELS - 1
            if not last and unread.sum() > tested / 4:
                continue  # too little was read since the last test
            tested = unread.sum()
            # The last term covers rounding, also of scores beyond 2**53.
            room = np.sqrt(np.maximum(unread, 0))[:, None] * norms * (1 + 1e-6) + 1e-6 * np.sqrt(self.squares)[:, None] * norms
            kth = best[:, -1].astype(np.float64)
            if (best[:, -1] == _NONE).any() and len(self.ids) > k:
                least = np.where(own, -np.inf, scores - room)
                kth = np.maximum(kth, np.partition(least.T, -k, axis=1)[:, -k])
            possible = (scores + room >= kth) & ~own
            if last or possible.mean() <= FEW:
                return np.nonzero(possible)

    def search(self, query_ids: np.ndarray, queries: np.ndarray, best: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """(query id, vector id, score) of all that may be among the best k per query, ties to smaller ids.

        ``best`` holds each query's k highest scores so far, falling, and takes up new ones.
        """
        k = best.shape[1]
        for a in range(0, len(queries), _QUERIES_AT_ONCE):
            here = slice(a, a + _QUERIES_AT_ONCE)
            part, names = queries[here], query_ids[here]
            v, q = self._possible(part, self.ids[:, None] == names, best[here])
            scores = np.concatenate([np.zeros(0, np.int64), *(
                np.einsum("ij,ij->i", part[q[b:b + _PAIRS_AT_ONCE]], self.vectors[v[b:b + _PAIRS_AT_ONCE]])
                for b in range(0, len(q), _PAIRS_AT_ONCE))])
            order = np.lexsort((self.ids[v], -scores, q))
            place = np.arange(len(order)) - np.searchsorted(q[order], q[order])
            order, place = order[place < k], place[place < k]
            q, v, scores = q[order], v[order], scores[order]
            new = np.full((len(part), k), _NONE)
            new[q, place] = scores
            best[here] = np.sort(np.concatenate([best[here], new], axis=1), axis=1)[:, :-k - 1:-1]
            kept = scores >= best[here][q, -1]
            yield names[q[kept]], self.ids[v[kept]], scores[kept]


def _search(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, best = None, None
        for batch in batches:
            for i in range(batch.num_rows):
                row = [batch.column(c)[i] for c in range(8)]
                q_ids, q_vectors, ids, vectors, ends = (np.frombuffer(row[c].as_buffer(), np.int64) for c in (2, 3, 4, 5, 7))
                lists = np.frombuffer(row[6].as_buffer(), np.int32)
                queries, own = q_vectors.reshape(len(q_ids), -1), vectors.reshape(len(ids), -1)
                # Shorter vectors end in zeros, which add nothing.
                queries = np.pad(queries, ((0, 0), (0, max(own.shape[1] - queries.shape[1], 0))))[:, :own.shape[1]]
                if group != (row[0].as_py(), row[1].as_py()):
                    group, best = (row[0].as_py(), row[1].as_py()), np.full((len(q_ids), k), _NONE)
                for found in ImpactIndex(ids, own, lists, ends).search(q_ids, queries, best):
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["query_id", "vec_id", "score"])

    return run


def _numbered(blocks: DataFrame, name: str) -> tuple[DataFrame, int]:
    """Number the blocks from 0; there is one narrow row per thousands of vectors."""
    numbers = blocks.select("block", (F.row_number().over(Window.orderBy("block")) - 1).alias(name))
    return blocks.join(numbers, "block"), blocks.count()


def best_matches(embeddings: DataFrame, is_query: Column, k: int = 20, scale: float = 64.0) -> DataFrame:
    """``query_id, rank, vec_id, score``: the k best other rows for every row where ``is_query`` holds.

    The score is the inner product of ``floor(scale * x)`` over the components of
    ``embeddings(vec_id, embedding)``; ties go to the smaller vec_id. Null ids and
    vectors that are null or hold null or non-finite components take no part.
    Shorter vectors count as ending in zeros. A repeated vec_id asks once and may
    be found as often as it has rows, but never by itself.
    """
    rows = embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding"))
    schema = "block string, ids binary, vectors binary"
    asked = rows.where(is_query).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    queries, n_queries = _numbered(stored(asked.mapInArrow(_packed(scale, QUERY_BLOCK, False), schema), "queries"), "q")
    index = rows.mapInArrow(_packed(scale, BLOCK, True), schema + ", lists binary, ends binary")
    blocks, n_blocks = _numbered(stored(index, "vector-index"), "b")
    if not n_queries:
        return asked.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    # A block of queries meets a run of vector blocks; the merge join hands over each run in one piece.
    queries = queries.select("q", F.explode(F.sequence(F.lit(0), F.lit((n_blocks - 1) // RUN))).alias("run"),
                             F.col("ids").alias("q_ids"), F.col("vectors").alias("q_vectors"))
    blocks = blocks.select(F.floor(F.col("b") / RUN).cast("int").alias("run"),
                           F.explode(F.sequence(F.lit(0), F.lit(n_queries - 1))).alias("q"), "ids", "vectors", "lists", "ends")
    found = (queries.hint("merge").join(blocks, ["q", "run"])
             .select("q", "run", "q_ids", "q_vectors", "ids", "vectors", "lists", "ends")
             .mapInArrow(_search(k), "query_id long, vec_id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
