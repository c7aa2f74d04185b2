"""Toxicity scores from subword embeddings averaged into a linear softmax.

A word's vector is the mean of the vectors of its character n-grams, a text's
that of its words. Embeddings and softmax are trained jointly in numpy. A
misspelt word shares most n-grams with the known one, so it scores alike. For
scoring, embeddings and softmax fold into one number per n-gram.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtally.llm.samples import fold, labelled_sample
from fieldtally.llm.shingles import ALPHANUMERIC, LOWER, Words, mix64, split_words, text_slices

BUCKETS = 1 << 17
_SIZES = (3, 4, 5)
#: N-grams in fewer than one of so many texts of the sample keep a zero vector.
RARE = 300
#: Pull of the embeddings towards zero.
DECAY = 1e-5
#: Marks a word's first and last n-grams.
_EDGES = (60, 62)
_VALUE = mix64(np.arange(256, dtype=np.uint64) + np.uint64(77))
_STEP = np.uint64(0xD6E8FEB86659FD93)


def word_grams(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(word, bucket) of every character n-gram of the given words, with their edges marked."""
    sizes = lengths + 2
    word = np.repeat(np.arange(len(starts)), sizes)
    place = np.arange(len(word)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    left = sizes[word] - place
    own = np.empty(len(word), np.uint8)
    inner = (place > 0) & (left > 1)
    own[inner] = LOWER[data[starts[word[inner]] + place[inner] - 1]]
    own[place == 0], own[left == 1] = _EDGES
    value = _VALUE[own]
    hashes, words, buckets = value.copy(), [], []
    for n in range(2, max(_SIZES) + 1):
        hashes = hashes[:-1] * _STEP + value[n - 1:]
        if n in _SIZES:
            at = np.flatnonzero(left[:len(hashes)] >= n)
            words.append(word[at])
            buckets.append((mix64(hashes[at] + np.uint64(n)) % np.uint64(BUCKETS)).astype(np.int64))
    return np.concatenate(words), np.concatenate(buckets)


def _distinct(found: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct word hashes of a slice, where each first occurs, and the distinct word of each word."""
    return np.unique(found.hashes, return_index=True, return_inverse=True)


class ToxicityModel:
    """One weight per n-gram bucket and a bias: the trained embeddings times the softmax."""

    def __init__(self, weights: np.ndarray, bias: float):
        self.weights, self.bias = weights.astype(np.float32), float(bias)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability of being toxic per text; texts without words get the model's bias."""
        out = [np.zeros(0)]
        for _, data, offsets in text_slices(texts):
            found = split_words(data, offsets, ALPHANUMERIC)
            logits = np.full(len(offsets) - 1, self.bias)
            if len(found.hashes):
                _, first, which = _distinct(found)
                word, bucket = word_grams(data, found.starts[first], found.lengths[first])
                of_word = np.bincount(word, self.weights[bucket], len(first)) / np.bincount(word, minlength=len(first))
                sums = np.concatenate(([0.0], np.cumsum(of_word[which])))
                counts = np.diff(found.bounds)
                logits += (sums[found.bounds[1:]] - sums[found.bounds[:-1]]) / np.maximum(counts, 1)
            out.append(1 / (1 + np.exp(-np.clip(logits, -60, 60))))
        return np.concatenate(out)


def train(sample: list[tuple], base_rate: float | None = None, dimensions: int = 8, steps: int = 120,
          gain: float = 60.0, seed: int = 7) -> ToxicityModel:
    """Fit on (label, text) rows with full-batch Adam steps on embeddings and softmax together.

    ``gain`` scales the mean vector, as a few words decide a long text.
    ``base_rate`` moves the bias from the sample's share of toxic rows to that
    of the labels. A sample with fewer than two labels gives a constant model.
    """
    labels = np.array([row[0] for row in sample], np.float64)
    if not len(labels) or labels.min() == labels.max():
        rate = min(max(base_rate or 0.0, 0.01), 0.99)
        return ToxicityModel(np.zeros(BUCKETS), np.log(rate / (1 - rate)))
    # Sparse matrices: documents by distinct words, and distinct words by n-gram buckets.
    doc, word, share, gram_word, gram = [], [], [], [], []
    known = 0
    for first_doc, data, offsets in text_slices(pa.array([row[1] for row in sample], pa.string())):
        found = split_words(data, offsets, ALPHANUMERIC)
        if not len(found.hashes):
            continue
        _, first, which = _distinct(found)
        counts = np.diff(found.bounds)
        doc.append(first_doc + np.repeat(np.arange(len(counts)), counts))
        share.append(np.repeat(1 / np.maximum(counts, 1), counts))
        word.append(known + which)
        w, b = word_grams(data, found.starts[first], found.lengths[first])
        gram_word.append(known + w)
        gram.append(b)
        known += len(first)
    doc, word, share, gram_word, gram = map(np.concatenate, (doc, word, share, gram_word, gram))
    per_word = 1 / np.maximum(np.bincount(gram_word, minlength=known), 1)
    # N-grams that hardly any text has would only let the model learn its sample by heart.
    in_texts = np.bincount(np.unique(word * len(labels) + doc) // len(labels), minlength=known)
    common = np.bincount(gram, in_texts[gram_word], BUCKETS) >= max(len(labels) // RARE, 1)
    gram_word, gram = gram_word[common[gram]], gram[common[gram]]
    rng = np.random.default_rng(seed)
    embeddings = rng.normal(0, 0.1, (BUCKETS, dimensions)) * common[:, None]
    softmax = rng.normal(0, 0.1, (dimensions, 2))
    bias = np.zeros(2)
    parts = [embeddings, softmax, bias]
    first_moment, second_moment = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    for step in range(1, steps + 1):
        difference = softmax[:, 1] - softmax[:, 0]
        of_word = np.bincount(gram_word, (embeddings @ difference)[gram], known) * per_word
        logits = gain * np.bincount(doc, of_word[word] * share, len(labels)) + bias[1] - bias[0]
        error = (1 / (1 + np.exp(-np.clip(logits, -60, 60))) - labels) / len(labels)
        to_word = np.bincount(word, error[doc] * share, known) * per_word * gain
        to_bucket = np.bincount(gram, to_word[gram_word], BUCKETS) * common
        to_softmax = embeddings.T @ to_bucket
        slopes = [np.outer(to_bucket, difference) + DECAY * embeddings, np.stack([-to_softmax, to_softmax], axis=1),
                  np.array([-error.sum(), error.sum()])]
        for part, slope, m, v in zip(parts, slopes, first_moment, second_moment):
            m += 0.1 * (slope - m)
            v += 0.01 * (slope**2 - v)
            part -= 0.12 * (1 - step / (steps + 1)) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-9)
    offset = 0.0
    if base_rate:
        there, here = np.clip([base_rate, labels.mean()], 1e-4, 1 - 1e-4)
        offset = np.log(there / (1 - there)) - np.log(here / (1 - here))
    return ToxicityModel(gain * (embeddings @ (softmax[:, 1] - softmax[:, 0])), bias[1] - bias[0] + offset)


def toxicity_scores(docs: DataFrame, labels: DataFrame, folds: int = 5, held_out_fold: int = 0,
                    per_label: int = 1500) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs(doc_id, text)``.

    The model learns from up to ``per_label`` documents of each value of
    ``labels(doc_id, toxic)`` outside the held-out fold; only their text is an
    input. A doc_id labelled both ways counts as toxic. Null and empty texts get
    the score of a text without words; without labels every score is alike.
    """
    usable = (labels.where("toxic is not null").where(fold(F.col("doc_id"), folds) != held_out_fold)
              .groupBy("doc_id").agg(F.max(F.col("toxic").cast("int")).alias("label")))
    rate = usable.agg(F.avg("label")).first()[0]
    model = docs.sparkSession.sparkContext.broadcast(train(labelled_sample(docs, usable, per_label), rate))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = model.value.scores(batch.column(2))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(own),
                                              pa.array((own >= 0.5).astype(np.int32))],
                                             ["doc_id", "held_out", "score", "predicted"])

    rows = docs.select(F.col("doc_id").cast("long"), (fold(F.col("doc_id"), folds) == held_out_fold).alias("held_out"), "text")
    return rows.mapInArrow(score, "doc_id long, held_out boolean, score double, predicted int")
