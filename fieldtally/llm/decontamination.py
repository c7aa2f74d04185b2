"""Find benchmark passages in training documents with suffix arrays of the training text.

Every task sorts the word suffixes of its documents into a suffix array and
binary-searches each suffix of the benchmark in it. Only training suffixes that
begin like some benchmark suffix are sorted, as no other can match. Documents
stay where they are; the benchmark goes to every task.

A large benchmark goes in parts of bounded size, one after the other. Before
that, one pass with a bitmap of all its windows, whose size is fixed, picks the
few documents that can hold any; only those are searched part by part.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtally.llm.shingles import ALPHANUMERIC, mix64, split_words, text_slices, window_hashes
from fieldtally.llm.tables import small, stored

#: Benchmark text that one pass over the documents carries.
PART_BYTES = 4 << 20
#: Bits of the bitmap that picks documents for a benchmark of several parts.
FILTER_BITS = 1 << 28
#: A training suffix is sorted only if its first words, this many at most, begin a benchmark suffix.
_LEAD = 4
_PAIRS_AT_ONCE = 500_000


def _keys(words: np.ndarray, starts: np.ndarray, ends: np.ndarray, depth: int) -> np.ndarray:
    """The first ``depth`` words of each suffix as byte strings that sort like word sequences."""
    at = starts[:, None] + np.arange(depth)
    inside = at < ends[:, None]
    # A set lowest bit keeps words apart from the zeros after a text's end.
    own = np.where(inside, words[np.minimum(at, len(words) - 1)] | np.uint64(1), np.uint64(0))
    return np.ascontiguousarray(own.astype(">u8")).view(f"S{8 * depth}").ravel()


class Benchmark:
    """The benchmark's words and the distinct windows that its suffixes begin with."""

    def __init__(self, item_ids: list, texts: list, window: int):
        self.window = window
        words, starts, ends, items, sizes = [], [], [], [], []
        total = 0
        for first, data, offsets in text_slices(pa.array(texts, pa.string())):
            found = split_words(data, offsets, ALPHANUMERIC)
            for k, (a, b) in enumerate(zip(found.bounds[:-1].tolist(), found.bounds[1:].tolist())):
                own = min(b - a, window)
                if not own:
                    continue
                count = b - a - own + 1
                starts.append(total + np.arange(count))
                ends.append(np.full(count, total + b - a))
                items.append(np.full(count, first + k))
                sizes.append(np.full(count, own))
                words.append(found.hashes[a:b])
                total += b - a
        empty = [np.zeros(0, np.int64)]
        self.item_ids = item_ids
        self.words = np.concatenate(words or [np.zeros(0, np.uint64)])
        self.starts, self.ends, self.items, self.sizes = (np.concatenate(x or empty) for x in (starts, ends, items, sizes))
        self.leads = {}
        for lead in np.unique(np.minimum(self.sizes, _LEAD)).tolist():
            at = self.starts[np.minimum(self.sizes, _LEAD) == lead]
            self.leads[lead] = np.unique(window_hashes(self.words, lead)[at])
        keys = _keys(self.words, self.starts, self.starts + self.sizes, window) if total else np.zeros(0, "S8")
        self.keys, owner = np.unique(keys, return_inverse=True)
        # Benchmark suffixes by distinct window: suffix_of[first_of[k]:first_of[k + 1]] begin with window k.
        self.suffix_of = np.argsort(owner, kind="stable")
        self.first_of = np.searchsorted(owner[self.suffix_of], np.arange(len(self.keys) + 1))
        self.key_sizes = self.sizes[self.suffix_of[self.first_of[:-1]]]
        #: What sorts just after all suffixes that begin with a window.
        self.after = np.array([k.ljust(8 * n, b"\0") + b"\xff" * (8 * (window - n) + 1)
                               for k, n in zip(self.keys.tolist(), self.key_sizes.tolist())])

    def matches(self, words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(distinct window, word position) of every occurrence in a slice of documents."""
        keep = np.zeros(len(words), bool)
        for lead, known in self.leads.items():
            own = window_hashes(words, lead)
            at = np.minimum(np.searchsorted(known, own), len(known) - 1)
            keep[:len(own)] |= known[at] == own
        starts = np.flatnonzero(keep)
        if not len(starts):
            return starts, starts
        ends = bounds[np.searchsorted(bounds, starts, side="right")]
        suffixes = _keys(words, starts, ends, self.window)
        order = np.argsort(suffixes, kind="stable")
        suffixes = suffixes[order]
        low = np.searchsorted(suffixes, self.keys)
        counts = np.searchsorted(suffixes, self.after) - low
        key = np.repeat(np.arange(len(self.keys)), counts)
        place = np.arange(len(key)) - np.repeat(np.cumsum(counts) - counts, counts)
        return key, starts[order[low[key] + place]]

    def longest(self, words: np.ndarray, bounds: np.ndarray, key: np.ndarray, at: np.ndarray) -> dict[int, tuple]:
        """Per document, its longest verbatim match: (words, document word, item, item word)."""
        best: dict[int, tuple] = {}
        ways = np.diff(self.first_of)[key]
        cuts = np.searchsorted(np.cumsum(ways), np.arange(0, ways.sum(), _PAIRS_AT_ONCE), side="right")
        for a, b in zip(cuts, [*cuts[1:], len(key)]):
            pair = np.repeat(np.arange(a, b), ways[a:b])
            place = np.arange(len(pair)) - np.repeat(np.cumsum(ways[a:b]) - ways[a:b], ways[a:b])
            suffix = self.suffix_of[self.first_of[key[pair]] + place]
            mine, text = self.starts[suffix], at[pair]
            document = np.searchsorted(bounds, text, side="right") - 1
            end, own_end = bounds[document + 1], self.ends[suffix]
            # Matches that go on to the left are counted from where they begin.
            begins = (text == bounds[document]) | (mine == 0)
            begins |= words[text - 1] != self.words[mine - 1]
            begins |= np.concatenate(([True], self.ends[:-1] != self.ends[1:]))[suffix]
            length = self.sizes[suffix].copy()
            open_ = np.flatnonzero(begins)
            while len(open_):
                x, y = text[open_] + length[open_], mine[open_] + length[open_]
                more = (x < end[open_]) & (y < own_end[open_])
                open_, x, y = open_[more], x[more], y[more]
                open_ = open_[words[x] == self.words[y]]
                length[open_] += 1
            order = np.lexsort((mine, text, -length, document))
            for i in order[np.concatenate(([True], document[order][1:] != document[order][:-1]))] if len(order) else []:
                d = int(document[i])
                item = int(self.items[suffix[i]])
                found = (int(length[i]), int(text[i] - bounds[d]), self.item_ids[item],
                         int(mine[i] - self.starts[np.searchsorted(self.items, item)]))
                if d not in best or found[0] > best[d][0]:
                    best[d] = found
        return best


HITS = ("n_words long, hit_words array<int>, items array<long>, "
        "longest struct<words:long,document_word:long,item_id:long,item_word:long>")


def _scan(texts: pa.Array, bench: Benchmark) -> Iterator[tuple[int, np.ndarray, np.ndarray, tuple | None]]:
    """Per text: its words, the positions of hit words, the items found and the longest match."""
    nothing = np.zeros(0, np.int64)
    for _, data, offsets in text_slices(texts):
        found = split_words(data, offsets, ALPHANUMERIC)
        words, bounds = found.hashes, found.bounds
        key, at = bench.matches(words, bounds)
        counts = np.diff(bounds)
        if not len(key):
            yield from ((n, nothing, nothing, None) for n in counts.tolist())
            continue
        # A hit word lies at or after a window's start and before its end.
        open_ = (np.bincount(at, minlength=len(words) + 1)
                 - np.bincount(at + bench.key_sizes[key], minlength=len(words) + 1)[:len(words) + 1])
        hit = np.cumsum(open_)[:len(words)] > 0
        document = np.searchsorted(bounds, at, side="right") - 1
        seen = np.unique(document * len(bench.keys) + key)
        longest = bench.longest(words, bounds, key, at)
        for d, n in enumerate(counts.tolist()):
            if d not in longest:
                yield n, nothing, nothing, None
                continue
            own = seen[np.searchsorted(seen, d * len(bench.keys)):np.searchsorted(seen, (d + 1) * len(bench.keys))]
            items = np.unique(np.concatenate([bench.items[bench.suffix_of[bench.first_of[k]:bench.first_of[k + 1]]]
                                              for k in own - d * len(bench.keys)]))
            yield n, np.flatnonzero(hit[bounds[d]:bounds[d + 1]]), items, longest[d]


class WindowFilter:
    """A bitmap of the windows of any number of items; it may also let others through."""

    def __init__(self):
        self.sizes: set[int] = set()
        self.bits = np.zeros(FILTER_BITS // 8, np.uint8)

    def _places(self, words: np.ndarray, size: int) -> np.ndarray:
        return (mix64(window_hashes(words, size) + np.uint64(size)) % np.uint64(8 * len(self.bits))).astype(np.int64)

    def add(self, bench: Benchmark) -> None:
        for size in np.unique(bench.sizes).tolist():
            self.sizes.add(size)
            at = self._places(bench.words, size)[bench.starts[bench.sizes == size]]
            np.bitwise_or.at(self.bits, at >> 3, (1 << (at & 7)).astype(np.uint8))

    def scan(self, texts: pa.Array) -> Iterator[tuple[int, bool]]:
        """Per text: its number of words, and whether it may hold a window."""
        for _, data, offsets in text_slices(texts):
            found = split_words(data, offsets, ALPHANUMERIC)
            hits = np.zeros(len(found.hashes) + 1, np.int64)
            for size in self.sizes:
                at = self._places(found.hashes, size)
                hits[:len(at)] |= self.bits[at >> 3] >> (at & 7) & 1
            upto = np.concatenate([[0], np.cumsum(hits)])
            yield from zip(np.diff(found.bounds).tolist(), (upto[found.bounds[1:]] > upto[found.bounds[:-1]]).tolist())


def _parts(benchmark: DataFrame, window: int) -> tuple[int, Callable[[int], Benchmark]]:
    """How many parts of about ``PART_BYTES`` of text the benchmark has, and a function that loads one."""
    rows = benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null").distinct()
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-size // PART_BYTES) or 1

    def load(k: int) -> Benchmark:
        own = rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == k).orderBy("item_id", "text").collect()
        return Benchmark([r[0] for r in own], [r[1] for r in own], window)

    return parts, load


def _hits(rows: DataFrame, part) -> DataFrame:
    """Hits of one part in every row of ``rows(doc_id, text_hash, text)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bench = part.value
        kind = pa.struct([("words", pa.int64()), ("document_word", pa.int64()), ("item_id", pa.int64()),
                          ("item_word", pa.int64())])
        for batch in batches:
            n, hit, items, longest = [], [], [], []
            for words, own, found, best in _scan(batch.column(2), bench):
                n.append(words)
                hit.append(own.astype(np.int32))
                items.append(sorted({bench.item_ids[k] for k in found} - {None}))
                longest.append(best and dict(zip(("words", "document_word", "item_id", "item_word"), best)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(n, pa.int64()), pa.array(hit, pa.list_(pa.int32())),
                 pa.array(items, pa.list_(pa.int64())), pa.array(longest, kind)],
                ["doc_id", "text_hash", "n_words", "hit_words", "items", "longest"])

    return rows.mapInArrow(run, f"doc_id long, text_hash long, {HITS}")


def _hits_of_parts(rows: DataFrame, parts: int, load: Callable[[int], Benchmark]) -> tuple[DataFrame, DataFrame]:
    """The number of words of every row, and all parts' hits in those rows that have any.

    The driver and the tasks hold one part at a time.
    """
    context = rows.sparkSession.sparkContext
    windows = WindowFilter()
    for k in range(parts):
        windows.add(load(k))
    windows = context.broadcast(windows)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, possible = zip(*windows.value.scan(batch.column(2))) if batch.num_rows else ((), ())
            text = pa.compute.if_else(pa.array(possible, pa.bool_()), batch.column(2), None)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(n, pa.int64()), text],
                                             ["doc_id", "text_hash", "n_words", "text"])

    picked = stored(rows.mapInArrow(pick, "doc_id long, text_hash long, n_words long, text string"), "benchmark-candidates")
    windows.unpersist()
    found = []
    for k in range(parts):
        part = context.broadcast(load(k))
        found.append(stored(_hits(picked.where("text is not null").select("doc_id", "text_hash", "text"), part)
                            .where("longest is not null"), "benchmark-hits"))
        part.unpersist()
    merged = reduce(DataFrame.unionByName, found).groupBy("doc_id", "text_hash").agg(
        F.array_distinct(F.flatten(F.collect_set("hit_words"))).alias("hit_words"),
        F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"), F.max("longest").alias("longest"),
        F.max("n_words").alias("words"))
    return picked.drop("text"), stored(merged.withColumnsRenamed({"doc_id": "d", "text_hash": "t"}), "benchmark-hits")


def _hashed(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text")


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Per row of ``docs(doc_id, text)``: ``doc_id, n_words, hit_words, items, longest``.

    Words are runs of letters, digits and non-ASCII characters, with A-Z
    lower-cased. ``window`` consecutive words of an item of ``benchmark(item_id,
    text)`` are a window; a shorter item is one whole. ``hit_words`` are the
    positions of document words inside any occurrence of a window, ``items`` the
    distinct ids of items with occurring windows, and ``longest`` the longest
    verbatim match with its place in the document and in the item.

    Null and empty texts have no words. Items without an id count as hits but
    aren't listed. An empty benchmark finds nothing; repeated rows each give a row.
    """
    parts, load = _parts(benchmark, window)
    if parts == 1:
        return _hits(_hashed(docs), docs.sparkSession.sparkContext.broadcast(load(0))).drop("text_hash")
    rows, found = _hits_of_parts(_hashed(docs), parts, load)
    none = lambda c: F.coalesce(c, F.array().cast(found.schema[c].dataType)).alias(c)
    return (rows.join(small(found), F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("text_hash") == F.col("t")), "left")
            .select("doc_id", "n_words", none("hit_words"), none("items"), "longest"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = 10, short_within: bool = True) -> DataFrame:
    """The rows of ``docs`` that share no window with the benchmark, all columns as they are.

    Without ``short_within``, an item shorter than a window removes only texts that
    consist of it: a word or two are found in most longer texts by chance. Null,
    empty and wordless texts stay; repeated rows stay or go together; an empty
    benchmark removes nothing. Columns may have any names.
    """
    parts, load = _parts(benchmark, window)
    if parts > 1:
        _, found = _hits_of_parts(_hashed(docs), parts, load)
        if not short_within:
            found = found.where(F.col("longest.words") >= F.least("words", F.lit(window)))
        key = lambda doc, text: F.xxhash64(doc, text)
        packed = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("own"),
                             key(F.col("doc_id").cast("long"), F.xxhash64("text")).alias("row"))
        return packed.join(small(stored(found.select(key("d", "t").alias("row")), "contaminated")), "row", "left_anti").select("own.*")
    text, part = docs.columns.index("text"), docs.sparkSession.sparkContext.broadcast(load(0))

    def clean_text(n: int, longest: tuple | None) -> bool:
        return longest is None or not short_within and longest[0] < min(n, window)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([clean_text(n, best) for n, *_, best in _scan(batch.column(text), part.value)], pa.bool_()))

    return docs.mapInArrow(clean, docs.schema)


def contamination_report(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """One row of counts per document: words, hit words and items, with a digest of the item ids.

    Odd rows are treated as by ``benchmark_overlaps``.
    """
    ids = F.array_join(F.sort_array(F.transform("items", lambda i: i.cast("string"))), ",")
    return benchmark_overlaps(docs, benchmark, window).select(
        "doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(ids, 256).alias("items_sha256"), (F.size("hit_words") > 0).alias("contaminated"), "longest")
