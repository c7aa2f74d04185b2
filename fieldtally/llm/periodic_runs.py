"""Find stretches of text that repeat the same words over and over.

A run is a stretch of words with period q (words q apart are equal) that can't be
extended. It shows as a maximal pair: its words from the start and from q words
on agree for as long as the run lasts, and the words on their left differ.

Positions whose next words agree form the intervals of the text's LCP tree. They
are taken from depth 16 up, each time twice as deep, for all texts of a batch at
once: equal windows of ``depth`` words are one interval. Within an interval only
neighbours in text order can be a run's pair, because a nearer partner would mean
a shorter period, so neighbours with the same word on their left are passed over
and no list of pairs grows with the square of an interval. The common length of a
pair gives the length of its run; nothing is extended word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtally.llm.shingles import AS_WRITTEN, NOT_SPACE, mix64, split_words, text_slices, window_hashes

RUNS = "array<struct<start: long, length: long, period: long>>"


class _Intervals:
    """Intervals of the LCP tree at one depth: positions in text order, and the number of each one's interval."""

    def __init__(self, depth: int, places: np.ndarray, keys: np.ndarray):
        order = np.argsort(keys, kind="stable")
        same = keys[order][1:] == keys[order][:-1]
        self.depth = depth
        #: Neighbours in text order within an interval.
        self.pairs = places[order][:-1][same], places[order][1:][same]
        several = np.zeros(len(places), bool)
        several[:-1] |= same
        several[1:] |= same
        numbers = np.cumsum(np.concatenate([[True], ~same]))[:len(places)][several]
        in_text = np.argsort(places[order][several])
        self.places, self.numbers = places[order][several][in_text], numbers[in_text]

    def of(self, places: np.ndarray) -> np.ndarray:
        """The interval of each place; 0 where the window occurs once."""
        if not len(self.places):
            return np.zeros(len(places), np.int64)
        at = np.minimum(np.searchsorted(self.places, places), len(self.places) - 1)
        return np.where(self.places[at] == places, self.numbers[at], 0)

    def deeper(self) -> _Intervals:
        second = self.of(self.places + self.depth)
        both = second > 0
        return _Intervals(2 * self.depth, self.places[both], self.numbers[both] * (len(self.places) + 1) + second[both])


def _common(words: np.ndarray, ends: np.ndarray, levels: list[_Intervals], i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """How many words from i and from j on are equal; ``ends`` is where the text of each pair ends."""
    length = np.zeros(len(i), np.int64)
    for level in reversed(levels):
        own = level.of(i + length)
        length += np.where((own > 0) & (own == level.of(j + length)), level.depth, 0)
    going = np.ones(len(i), bool)
    for _ in range(levels[0].depth):
        going &= j + length < ends
        going[going] = words[(i + length)[going]] == words[(j + length)[going]]
        length += going
    return length


def find_runs(words: np.ndarray, bounds: np.ndarray, least: int, times: int) -> np.ndarray:
    """Rows (first word, length, period) of all runs of texts that lie back to back, in order.

    ``bounds`` splits ``words`` by text. A run has at least ``least`` words and ``times`` periods, three or more;
    with fewer, the nearest place that starts alike could lie within the first period.
    """
    if times < 3 or least < times:
        raise ValueError("runs need at least three periods, and as many words")
    none = np.zeros((0, 3), np.int64)
    # A run agrees with itself, one period on, for this many words at least.
    depth = least - least // times
    windows = window_hashes(words, depth)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[:len(windows)]
    places = np.flatnonzero(np.arange(len(windows)) + depth <= bounds[text + 1])
    if not len(places):
        return none
    levels = [_Intervals(depth, places, mix64(windows[places] + text[places].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))]
    while len(levels[-1].places):
        levels.append(levels[-1].deeper())
    first = np.zeros(len(words) + 1, bool)
    first[bounds] = True
    runs = [none]
    for level in reversed(levels):
        i, j = level.pairs
        near = ((times - 1) * (j - i) < 2 * level.depth) & (first[i] | (words[i - 1] != words[j - 1]))
        i, j = i[near], j[near]
        length = _common(words, bounds[text[i] + 1], levels, i, j)
        # Longer pairs were found at their own depth.
        good = (length < 2 * level.depth) & (length >= (times - 1) * (j - i)) & (length + j - i >= least)
        runs.append(np.stack([i, length + j - i, j - i], axis=1)[good])
    found = np.concatenate(runs)
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _runs_of_texts(texts: pa.Array, least: int, times: int) -> tuple[pa.Array, pa.Array]:
    counts, parts, collapsed = [], [np.zeros((0, 3), np.int64)], []
    for _, data, offsets in text_slices(texts):
        words, _, _, bounds = split_words(data, offsets, NOT_SPACE, AS_WRITTEN)
        runs = find_runs(words, bounds, least, times)
        text = np.searchsorted(bounds, runs[:, 0], side="right") - 1
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 0] + runs[:, 1], -1)
        kept = np.cumsum(change) == 0
        repeats = np.bincount(text, minlength=len(offsets) - 1)
        for k in range(len(offsets) - 1):
            own = data[offsets[k]:offsets[k + 1]].tobytes().split()
            if repeats[k]:
                own = [own[i] for i in np.flatnonzero(kept[bounds[k]:bounds[k + 1]])]
            collapsed.append(b" ".join(own))
        parts.append(runs - np.stack([bounds[text], 0 * text, 0 * text], axis=1))
        counts.append(repeats)
    runs = np.concatenate(parts)
    offsets = np.concatenate([[0], np.cumsum(np.concatenate([np.zeros(0, np.int64), *counts]))]).astype(np.int32)
    rows = pa.StructArray.from_arrays([pa.array(runs[:, k]) for k in range(3)], ["start", "length", "period"])
    return pa.ListArray.from_arrays(pa.array(offsets), rows), pa.array(collapsed, pa.binary()).cast(pa.string())


def repeated_stretches(docs: DataFrame, least: int = 24, times: int = 3) -> DataFrame:
    """``doc_id, runs, collapsed`` for every row of ``docs(doc_id, text, ...)``.

    ``runs`` lists all runs of at least ``least`` words and ``times`` (three or
    more) of their smallest period, by start and period; words are whatever stands between ASCII
    white space, numbered from 0. ``collapsed`` is the text with one space between
    words and only the first period of each run.

    Null, empty and wordless texts have no runs and an empty text. Repeated rows
    each give a row; other columns are ignored; an empty table gives an empty result.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), *_runs_of_texts(batch.column(1), least, times)],
                                             ["doc_id", "runs", "collapsed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text")).mapInArrow(search, f"doc_id {kind}, runs {RUNS}, collapsed string")
