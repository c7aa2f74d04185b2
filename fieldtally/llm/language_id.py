"""Language identification with a convolutional network over bytes.

Filters of several widths slide over the bytes of fixed-length windows; their
strongest responses in a window feed a softmax. The network is trained in numpy
on labelled texts. A text's language is the mean of its windows' probabilities,
weighted by length, over the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtally.llm.samples import fold, labelled_sample
from fieldtally.llm.shingles import text_slices

WINDOW = 128
WIDTHS = (2, 3, 4)
FILTERS = 16
_DIMENSIONS = 8
_STEP = WINDOW - max(WIDTHS) + 1
_WINDOWS_AT_ONCE = 128
UNDETERMINED = "und"


def _byte_classes() -> np.ndarray:
    """64 classes: padding 0, letters a-z 1-26, digits, white space, other ASCII, two-byte leads, the rest."""
    codes = np.full(256, 29, np.int32)
    for upper, lower in zip(range(65, 91), range(97, 123)):
        codes[upper] = codes[lower] = lower - 96
    codes[48:58] = 27
    codes[[9, 10, 11, 12, 13, 32]] = 28
    # Bits 0-4 of a continuation byte: upper and lower case of accented Latin letters fall together.
    codes[128:192] = 32 + (np.arange(128, 192) & 31)
    codes[192:] = 31
    codes[0xC3] = 30
    return codes


CLASSES = _byte_classes()
_IS_LETTER = np.zeros(256, bool)
_IS_LETTER[[*range(65, 91), *range(97, 123)]] = True


def _windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte, length and text of the windows that cover a slice's texts."""
    sizes = np.diff(offsets)
    counts = np.where(sizes > 0, np.maximum(-(-(sizes - WINDOW) // _STEP), 0) + 1, 0)
    text = np.repeat(np.arange(len(sizes)), counts)
    place = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = offsets[text] + place * _STEP
    return starts, np.minimum(offsets[text + 1] - starts, WINDOW), text


def _codes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    at = starts[:, None] + np.arange(WINDOW)
    return np.where(np.arange(WINDOW) < lengths[:, None], CLASSES[data[np.minimum(at, len(data) - 1)]], 0)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


class LanguageModel:
    """A trained network, its filters stored as responses to pairs of neighbouring bytes."""

    def __init__(self, languages: list[str], embedding: np.ndarray, filters: list[np.ndarray],
                 softmax: np.ndarray, bias: np.ndarray):
        self.languages, self.softmax, self.bias = languages, softmax.astype(np.float32), bias.astype(np.float32)
        response = [[embedding @ own[k] for k in range(len(own))] for own in filters]
        pair = lambda own, k: (own[k][:, None] + (own[k + 1] if k + 1 < len(own) else 0 * own[k])[None]).reshape(4096, -1)
        self.first = np.concatenate([pair(own, 0) for own in response], axis=1).astype(np.float32)
        self.second = np.concatenate([pair(own, 2) for own in response if len(own) > 2], axis=1).astype(np.float32)

    def _probabilities(self, codes: np.ndarray) -> np.ndarray:
        pairs = codes[:, :-1] * 64 + codes[:, 1:]
        last = WINDOW - max(WIDTHS) + 1
        response = self.first[pairs[:, :last]]
        response[:, :, -self.second.shape[1]:] += self.second[pairs[:, 2:2 + last]]
        return _softmax(np.maximum(response.max(axis=1), 0) @ self.softmax + self.bias)

    def predict(self, texts: pa.Array) -> Iterator[tuple[str, float]]:
        """(language, probability) per text; ``und`` with 0 for null texts and texts without a letter."""
        for first, data, offsets in text_slices(texts):
            starts, lengths, text = _windows(data, offsets)
            sums = np.zeros((len(offsets) - 1, len(self.languages)))
            for k in range(0, len(starts), _WINDOWS_AT_ONCE):
                part = slice(k, k + _WINDOWS_AT_ONCE)
                own = self._probabilities(_codes(data, starts[part], lengths[part])) * lengths[part, None]
                np.add.at(sums, text[part], own)
            letters = np.concatenate(([0], np.cumsum(_IS_LETTER[data])))
            letters = letters[offsets[1:]] - letters[offsets[:-1]]
            for k, own in enumerate(sums):
                if not letters[k] and not any(map(str.isalpha, texts[first + k].as_py() or "")):
                    yield UNDETERMINED, 0.0
                else:
                    best = int(own.argmax())
                    yield self.languages[best], float(own[best] / own.sum())


def train(sample: list[tuple], windows_per_text: int = 4, epochs: int = 6, seed: int = 7) -> LanguageModel:
    """Fit on (language, text) rows: windows of random place and length, in shuffled batches, with Adam."""
    rng = np.random.default_rng(seed)
    languages = sorted({row[0] for row in sample}) or [UNDETERMINED]
    codes, wanted = [], []
    for first, data, offsets in text_slices(pa.array([row[1] for row in sample], pa.string())):
        text = np.repeat(np.flatnonzero(np.diff(offsets)), windows_per_text)
        room = np.diff(offsets)[text]
        starts = offsets[text] + (rng.random(len(text)) * np.maximum(room - WINDOW, 1)).astype(np.int64)
        lengths = np.minimum(offsets[text + 1] - starts, rng.integers(WINDOW // 8, WINDOW * 2, len(text)).clip(max=WINDOW))
        codes.append(_codes(data, starts, lengths))
        wanted.append(np.array([languages.index(sample[first + k][0]) for k in text], np.int64))
    codes = np.concatenate(codes or [np.zeros((0, WINDOW), np.int64)])
    wanted = np.concatenate(wanted or [np.zeros(0, np.int64)])
    embedding = rng.normal(0, 0.3, (64, _DIMENSIONS))
    filters = [rng.normal(0, 0.3, (width, _DIMENSIONS, FILTERS)) for width in WIDTHS]
    softmax = rng.normal(0, 0.1, (FILTERS * len(WIDTHS), len(languages)))
    bias = np.zeros(len(languages))
    parts = [embedding, *filters, softmax, bias]
    first_moment, second_moment = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    last, step = WINDOW - max(WIDTHS) + 1, 0
    for _ in range(epochs):
        order = rng.permutation(len(codes))
        for k in range(0, len(order), 128):
            own, truth = codes[order[k:k + 128]], wanted[order[k:k + 128]]
            rows = np.arange(len(own))
            vectors = embedding[own]
            strongest, pooled = [], []
            for f in filters:
                response = sum(vectors[:, j:j + last] @ f[j] for j in range(len(f)))
                strongest.append(response.argmax(axis=1))
                pooled.append(np.take_along_axis(response, strongest[-1][:, None], axis=1)[:, 0])
            pooled = np.concatenate(pooled, axis=1)
            active = np.maximum(pooled, 0)
            error = _softmax(active @ softmax + bias)
            error[rows, truth] -= 1
            error /= len(own)
            back = (error @ softmax.T) * (pooled > 0)
            slopes = [np.zeros_like(embedding), *map(np.zeros_like, filters), active.T @ error, error.sum(axis=0)]
            for i, f in enumerate(filters):
                # Only the strongest place of each filter in a window has a slope.
                own_back = back[:, i * FILTERS:(i + 1) * FILTERS]
                for j in range(len(f)):
                    at = own[rows[:, None], strongest[i] + j]
                    slopes[1 + i][j] = np.einsum("bfd,bf->df", embedding[at], own_back)
                    np.add.at(slopes[0], at, own_back[:, :, None] * f[j].T[None])
            step += 1
            for part, slope, m, v in zip(parts, slopes, first_moment, second_moment):
                m += 0.1 * (slope - m)
                v += 0.01 * (slope**2 - v)
                part -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-9)
    return LanguageModel(languages, embedding, filters, softmax, bias)


def fitted(docs: DataFrame, folds: int, held_out_fold: int, per_language: int) -> LanguageModel:
    labels = docs.where(fold(F.col("doc_id"), folds) != held_out_fold).select("doc_id", F.col("lang").alias("label"))
    return train(labelled_sample(docs, labels, per_language))


def languages(docs: DataFrame, folds: int = 3, held_out_fold: int = 1, per_language: int = 1000) -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` for every row of ``docs(doc_id, text, lang)``.

    The network learns from up to ``per_language`` labelled documents of each
    language outside the held-out fold; only the text is an input. Null texts
    and texts without any letter are ``und`` with score 0. Without labels
    every text is ``und``.
    """
    model = docs.sparkSession.sparkContext.broadcast(fitted(docs, folds, held_out_fold, per_language))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(model.value.predict(batch.column(2)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([x[0] for x in found], pa.string()),
                 pa.array([x[1] for x in found], pa.float64())], ["doc_id", "held_out", "lang_pred", "score"])

    rows = docs.select(F.col("doc_id").cast("long"), (fold(F.col("doc_id"), folds) == held_out_fold).alias("held_out"), "text")
    return rows.mapInArrow(predict, "doc_id long, held_out boolean, lang_pred string, score double")


def identified(docs: DataFrame, folds: int = 3, held_out_fold: int = 1, per_language: int = 1000) -> DataFrame:
    """The rows of ``docs`` whose text has a letter; a null ``lang`` becomes the predicted language.

    Given languages and all other columns stay as they are. Where no label could
    be learned from, a null ``lang`` stays null.
    """
    model = docs.sparkSession.sparkContext.broadcast(fitted(docs, folds, held_out_fold, per_language))
    text, lang = docs.columns.index("text"), docs.columns.index("lang")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(model.value.predict(batch.column(text)))
            named = pa.array([None if x[0] == UNDETERMINED else x[0] for x in found], batch.column(lang).type)
            batch = batch.set_column(lang, batch.schema.field(lang), pc.coalesce(batch.column(lang), named))
            # Only texts without a letter score 0, whatever the network could learn.
            yield batch.filter(pa.array([x[1] > 0 for x in found], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
