"""Word and shingle hashes of whole texts, computed over Arrow batches in numpy.

A batch's texts lie back to back in one UTF-8 buffer, so word bounds and hashes
come from a few array passes over that buffer instead of a loop over words.
Buffers are worked through in slices of about ``SLICE_BYTES``. A single longer
text makes a longer slice, whose bytes are still read in blocks of that size: a
word that goes on in the next block carries its hash along. So a very long text
takes memory for its words, not for every byte of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19
#: Windows that are hashed at once.
_WINDOWS = 1 << 17
_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15
_GOLDEN = np.uint64(_BASE)


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (finaliser of the splitmix64 generator)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> np.ndarray:
    out = np.full(max(n, 1), _BASE, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


#: Bytes of words once A-Z are lower-cased: all but white space, or letters, digits and non-ASCII.
_BYTES = np.arange(256, dtype=np.uint8)
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
NOT_SPACE = ~((_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13)))
ALPHANUMERIC = ((LOWER >= 97) & (LOWER <= 122)) | ((_BYTES >= 48) & (_BYTES <= 57)) | (_BYTES >= 128)
FOLDED = mix64(LOWER.astype(np.uint64) + np.uint64(1000))
AS_WRITTEN = mix64(_BYTES.astype(np.uint64) + np.uint64(1000))


def text_slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of runs of texts; null counts as empty."""
    texts = texts.cast(pa.large_string())
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    n = len(texts)
    if not n:
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + n + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1
        last = min(max(last, first + 1), n)
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


class Words(NamedTuple):
    """The words of a slice: hash, first byte and length of each; ``bounds`` splits them by text."""

    hashes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray


def split_words(data: np.ndarray, offsets: np.ndarray, allowed: np.ndarray, values: np.ndarray = FOLDED) -> Words:
    """Words of a slice's texts: runs of ``allowed`` bytes, never across texts.

    With the default ``values``, words that differ only in the case of A-Z have one hash.
    """
    none = np.zeros(0, np.int32)
    sums, starts, lengths = [np.zeros(0, np.uint64)], [none], [none]
    for begin in range(0, len(data), SLICE_BYTES):
        block = data[begin:begin + SLICE_BYTES]
        inside = allowed[block]
        first_of_text = offsets[np.searchsorted(offsets, begin):np.searchsorted(offsets, begin + len(block))] - begin
        new = inside.copy()
        new[1:] &= ~inside[:-1]
        new[first_of_text] = inside[first_of_text]
        first_byte = np.flatnonzero(new)
        if not len(first_byte):
            continue
        at = np.flatnonzero(inside)
        first = np.searchsorted(at, first_byte)
        size = np.diff(first, append=len(at))
        place = np.arange(len(at)) - np.repeat(first, size)
        own = np.add.reduceat(values[block[at]] * _powers(int(size.max()))[place], first)
        if begin and inside[0] and allowed[data[begin - 1]] and not (len(first_of_text) and first_of_text[0] == 0):
            # The last word of the block before goes on here.
            sums[-1][-1:] += own[:1] * np.uint64(pow(_BASE, int(lengths[-1][-1]), 1 << 64))
            lengths[-1][-1] += size[0]
            own, first_byte, size = own[1:], first_byte[1:], size[1:]
        if len(own):
            sums.append(own)
            starts.append((begin + first_byte).astype(np.int32))
            lengths.append(size.astype(np.int32))
    hashes, starts, lengths = np.concatenate(sums), np.concatenate(starts), np.concatenate(lengths)
    for a in range(0, len(hashes), _WINDOWS):
        part = slice(a, a + _WINDOWS)
        hashes[part] = mix64(hashes[part] + lengths[part].astype(np.uint64))
    return Words(hashes, starts, lengths, np.searchsorted(starts, offsets))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive words (empty if there are fewer)."""
    out = np.zeros(max(len(words) - size + 1, 0), np.uint64)
    for a in range(0, len(out), _WINDOWS):
        part = out[a:a + _WINDOWS]
        for k in range(size):
            part *= _GOLDEN
            part += words[a + k:a + k + len(part)]
        part[:] = mix64(part)
    return out


def sequence_hash(words: np.ndarray) -> np.uint64:
    """Hash of a whole word sequence shorter than a window, distinct from window hashes."""
    out = len(words)
    for w in words.tolist():
        out = (out * _BASE + w) & _MASK
    return mix64(np.array([out], np.uint64))[0]


def shingle_sets(texts: pa.Array, size: int, allowed: np.ndarray = NOT_SPACE) -> Iterator[np.ndarray]:
    """Each text's distinct shingle hashes in ascending order.

    A text with fewer than ``size`` words, but some, has its whole word sequence
    as the only shingle; a text without words has none.
    """
    for _, data, offsets in text_slices(texts):
        words, _, _, bounds = split_words(data, offsets, allowed)
        windows = window_hashes(words, size)
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if b - a >= size:
                own = windows[a:b - size + 1]
                own.sort()
                new = np.ones(len(own), bool)
                np.not_equal(own[1:], own[:-1], out=new[1:])
                yield own[new]
            elif b > a:
                yield np.array([sequence_hash(words[a:b])], np.uint64)
            else:
                yield np.zeros(0, np.uint64)
