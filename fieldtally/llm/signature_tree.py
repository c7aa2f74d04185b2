"""Signature trees: find set pairs that may overlap enough, without comparing all of them.

A set's signature is a bitmap with one bit per element hash. An inner node
holds the OR of its children's bitmaps, their range of set sizes and the most
elements that any of them hides behind shared bits. Two nodes are entered
together only if sets of such sizes could reach the similarity and the common
bits leave room for the overlap it takes. What remains at the leaves is a
superset of the similar pairs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

FANOUT = 8
#: Bitmap words held at once while node pairs are compared.
_WORDS_AT_ONCE = 2 << 20


def level_of(size: int) -> int:
    """Sets of 2**level up to 2**(level+1) elements share a bitmap length."""
    return max(int(size).bit_length() - 1, 5)


def words_of(level: int) -> int:
    """64-bit words of a bitmap: between four and eight bits per element."""
    return (8 << level) // 64


def signature(hashes: np.ndarray) -> bytes:
    """The bitmap of a set."""
    length = 64 * words_of(level_of(len(hashes)))
    bits = np.zeros(length, bool)
    bits[(hashes >> np.uint64(20)) & np.uint64(length - 1)] = True
    return np.packbits(bits, bitorder="little").tobytes()


def folded(bitmaps: np.ndarray, words: int) -> np.ndarray:
    """Bitmaps of rows shortened to ``words`` 64-bit words by OR-ing their halves."""
    while bitmaps.shape[1] > words:
        half = bitmaps.shape[1] // 2
        bitmaps = bitmaps[:, :half] | bitmaps[:, half:]
    return bitmaps


def stacked(bitmaps: list[bytes], words: int) -> np.ndarray:
    """One row of ``words`` 64-bit words per signature, longer ones folded."""
    out = np.empty((len(bitmaps), words), np.uint64)
    lengths = np.fromiter(map(len, bitmaps), np.int64, len(bitmaps))
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        rows = np.frombuffer(b"".join(bitmaps[i] for i in at), np.uint64).reshape(len(at), -1)
        out[at] = folded(rows, words)
    return out


@dataclass
class Nodes:
    """One level of trees: bitmaps, size range, hidden elements and range of labels per node."""

    bits: np.ndarray
    low: np.ndarray
    high: np.ndarray
    hidden: np.ndarray
    label_low: np.ndarray
    label_high: np.ndarray
    guests: np.ndarray
    first_child: np.ndarray | None = None
    children: np.ndarray | None = None

    def may_match(self, x: np.ndarray, y: np.ndarray, percent: int) -> np.ndarray:
        """Whether sets below nodes x and y could be similar, aren't known to be connected and aren't all guests."""
        common = np.bitwise_count(self.bits[x] & self.bits[y]).sum(axis=1, dtype=np.int64)
        most = common + np.minimum(self.hidden[x], self.hidden[y])
        enough = (100 + percent) * most >= percent * (self.low[x] + self.low[y])
        sizes = (100 * self.high[x] >= percent * self.low[y]) & (100 * self.high[y] >= percent * self.low[x])
        known = ((self.label_low[x] == self.label_high[x]) & (self.label_low[y] == self.label_high[y])
                 & (self.label_low[x] == self.label_low[y]))
        return enough & sizes & ~known & ~(self.guests[x] & self.guests[y])


def leaves(bits: np.ndarray, sizes: np.ndarray, labels: np.ndarray, guests: np.ndarray | None = None) -> Nodes:
    hidden = sizes - np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
    return Nodes(bits, sizes, sizes, hidden, labels, labels, np.zeros(len(sizes), bool) if guests is None else guests)


def _grown(below: Nodes, counts: np.ndarray) -> tuple[Nodes, np.ndarray]:
    """The next level up; ``counts`` says how many nodes each tree has below and above."""
    above = -(-counts // FANOUT)
    tree_first = np.cumsum(counts) - counts
    place = np.arange(above.sum()) - np.repeat(np.cumsum(above) - above, above)
    first = np.repeat(tree_first, above) + place * FANOUT
    children = np.diff(first, append=len(below.low))
    up = Nodes(np.bitwise_or.reduceat(below.bits, first, axis=0), np.minimum.reduceat(below.low, first),
               np.maximum.reduceat(below.high, first), np.maximum.reduceat(below.hidden, first),
               np.minimum.reduceat(below.label_low, first), np.maximum.reduceat(below.label_high, first),
               np.logical_and.reduceat(below.guests, first), first, children)
    return up, above


def similar_pairs(bits: np.ndarray, sizes: np.ndarray, labels: np.ndarray, counts: np.ndarray, percent: int,
                  guests: np.ndarray | None = None):
    """Yield (i, j) index arrays of sets in the same tree that may reach ``percent`` Jaccard similarity.

    Rows of one tree are adjacent, ``counts`` of them per tree. Pairs with the
    same label are left out: they are already known to be connected. So are pairs
    of ``guests``, which meet elsewhere.
    """
    if not len(sizes):
        return
    levels = [leaves(bits, sizes, labels, guests)]
    while counts.max() > 1:
        up, counts = _grown(levels[-1], counts)
        levels.append(up)
    at_once = max(_WORDS_AT_ONCE // bits.shape[1], 64)
    roots = np.arange(len(levels[-1].low))
    todo = [(len(levels) - 1, roots, roots)]
    while todo:
        depth, x, y = todo.pop()
        if len(x) > at_once:
            todo += [(depth, x[k:k + at_once], y[k:k + at_once]) for k in range(0, len(x), at_once)]
            continue
        nodes = levels[depth]
        keep = nodes.may_match(x, y, percent)
        x, y = x[keep], y[keep]
        if depth == 0:
            keep = x != y
            if keep.any():
                yield x[keep], y[keep]
        elif len(x):
            # Enter at most at_once child pairs at a time, so that the open list stays short.
            for k in range(0, len(x), max(at_once // FANOUT**2, 1)):
                a, b = x[k:k + max(at_once // FANOUT**2, 1)], y[k:k + max(at_once // FANOUT**2, 1)]
                ways = nodes.children[a] * nodes.children[b]
                pair = np.repeat(np.arange(len(a)), ways)
                way = np.arange(len(pair)) - np.repeat(np.cumsum(ways) - ways, ways)
                i = nodes.first_child[a][pair] + way // nodes.children[b][pair]
                j = nodes.first_child[b][pair] + way % nodes.children[b][pair]
                once = i <= j
                todo.append((depth - 1, i[once], j[once]))
