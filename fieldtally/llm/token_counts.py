"""Exact token counts of whole texts, huge ones included.

A huge text is encoded in overlapping chunks. In an overlap both encodings are
lined up by their offsets and joined at a place where both begin a new piece of
the tokenizer's own splitting, with the same pieces up to the chunk's end: from
such a place on, tokens don't depend on what came before. If the overlap has no
such place, it is widened, and then the chunk.

In other texts a tokenizer that drops white space encodes each word on its own,
so every distinct word is encoded once and its count reused.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fieldtally.llm.shingles import AS_WRITTEN, NOT_SPACE, split_words, text_slices

#: Texts of more UTF-8 bytes are encoded in overlapping chunks.
HUGE_BYTES = 50_000
CHUNK = 1 << 15
OVERLAP = 1 << 9
#: Counts of distinct words that a worker remembers; it starts afresh beyond them.
_REMEMBERED = 800_000


class TokenCounter:
    """Counts the tokens of texts as ``tokenizer.encode`` without added special tokens gives them."""

    def __init__(self, definition: str, words_apart: bool):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.words_apart = words_apart
        self.known: dict[int, int] = {}
        # A special token that a chunk's end cuts in two looks like ordinary text.
        self.margin = max(map(len, (t.content for t in self.tokenizer.get_added_tokens_decoder().values())), default=0) + 1

    def _encode(self, texts: list[str]) -> list[int]:
        return [len(e) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _pieces(self, text: str, start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Places in the text where tokens start, and which of them start a piece."""
        found = self.tokenizer.encode(text[start:end], add_special_tokens=False)
        starts = np.array([a for a, _ in found.offsets], np.int64) + start
        piece = np.array([-1 if w is None else w for w in found.word_ids], np.int64)
        first = np.ones(len(starts), bool)
        first[1:] = (piece[1:] != piece[:-1]) & (starts[1:] > starts[:-1])
        return starts, first

    def count_huge(self, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
        """Tokens of a text, from overlapping chunks joined where both agree."""
        total, begin, start, end = 0, 0, 0, min(chunk, len(text))
        tokens, first = self._pieces(text, start, end)
        while end < len(text):
            width, join = overlap, None
            while join is None and end - width > begin:
                after = end - width
                next_end = min(after + max(chunk, 2 * width), len(text))
                next_tokens, next_first = self._pieces(text, after, next_end)
                join = self._agreed(tokens[first], next_tokens[next_first], after, end - self.margin)
                width *= 2
            if join is None:  # one piece fills the chunk: take a longer one from the same place
                end = min(begin + 2 * (end - begin), len(text))
                tokens, first = self._pieces(text, begin, end)
                continue
            total += int(((tokens >= begin) & (tokens < join)).sum())
            begin, end, tokens, first = join, next_end, next_tokens, next_first
        return total + int((tokens >= begin).sum())

    @staticmethod
    def _agreed(left: np.ndarray, right: np.ndarray, after: int, before: int) -> int | None:
        """The first place past ``after`` from which both split alike up to ``before``."""
        left, right = left[(left > after) & (left < before)], right[(right > after) & (right < before)]
        shared = min(len(left), len(right))
        same = left[len(left) - shared:] == right[len(right) - shared:]
        alike = shared if same.all() else int(same[::-1].argmin())
        # Two pieces in a row, so that the end of the first one is seen by both.
        return int(left[len(left) - alike]) if alike >= 2 else None

    def _by_word(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        found = split_words(data, offsets, NOT_SPACE, AS_WRITTEN)
        keys, at, which = np.unique(found.hashes, return_index=True, return_inverse=True)
        keys = keys.tolist()
        new = [i for i, key in enumerate(keys) if key not in self.known]
        if len(self.known) + len(new) > _REMEMBERED:
            self.known.clear()
            new = range(len(keys))
        starts, ends = found.starts[at], found.starts[at] + found.lengths[at]
        raw = data.tobytes()
        self.known.update(zip((keys[i] for i in new), self._encode([raw[starts[i]:ends[i]].decode() for i in new])))
        counts = np.fromiter(map(self.known.__getitem__, keys), np.int64, len(keys))[which]
        sums = np.concatenate(([0], np.cumsum(counts)))
        return sums[found.bounds[1:]] - sums[found.bounds[:-1]]

    def count(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(UTF-8 bytes, tokens) per text; null counts as empty."""
        sizes, tokens = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for first, data, offsets in text_slices(texts):
            size = np.diff(offsets)
            huge = np.flatnonzero(size > HUGE_BYTES)
            if self.words_apart:
                short = np.repeat(size <= HUGE_BYTES, size)
                own = self._by_word(data[short], np.concatenate(([0], np.cumsum(np.where(size > HUGE_BYTES, 0, size)))))
            else:
                own = np.array(self._encode(["" if n > HUGE_BYTES else texts[first + k].as_py() or ""
                                             for k, n in enumerate(size.tolist())]), np.int64)
            for k in huge.tolist():
                own[k] = self.count_huge(texts[first + k].as_py())
            sizes.append(size)
            tokens.append(own)
        return np.concatenate(sizes), np.concatenate(tokens)


@lru_cache(maxsize=1)
def _counter(definition: str, words_apart: bool) -> TokenCounter:
    """Workers serve many tasks: they keep the tokenizer and the counts of known words."""
    return TokenCounter(definition, words_apart)


def token_counts(docs: DataFrame, tokenizer_file: str, limit: int = 2048, words_apart: bool = False) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``docs(doc_id, text)``.

    ``tokenizer_file`` is a JSON definition, read once by the caller's process.
    Set ``words_apart`` only for tokenizers that drop white space and never join
    text across it. Null texts count as empty: no bytes, no tokens.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(definition.value, words_apart)
        for batch in batches:
            sizes, tokens = counter.count(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes), pa.array(tokens), pa.array(tokens > limit)],
                                             ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
