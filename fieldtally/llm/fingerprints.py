"""Document fingerprints that stay comparable between very unequal texts.

A fingerprint keeps every shingle hash of a text below one fixed threshold, the
same for all texts, so it grows with the text. The hashes that two fingerprints
share are then a fair sample of what the texts share, whichever is longer, and
the fingerprint of several texts together is the union of theirs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from fieldtally.llm.shingles import shingle_sets

#: One shingle in so many is kept.
ONE_IN = 8
#: Bits of a hash that a fingerprint stores.
_BITS = 48


def _kept(texts: pa.Array, size: int, one_in: int) -> pa.Array:
    threshold = np.uint64((1 << 64) // one_in)
    hashes, lengths = [], []
    for own in shingle_sets(texts, size):
        # A text with no hash below the threshold keeps its least one, so that only wordless texts have none.
        below = own[:max(int(np.searchsorted(own, threshold)), 1)]
        hashes.append((below >> np.uint64(64 - _BITS)).astype(np.int64))
        lengths.append(len(below))
    offsets = np.concatenate(([0], np.cumsum(lengths))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.int64), *hashes])))


def fingerprinted(df: DataFrame, texts: dict[str, str], size: int = 5, one_in: int = ONE_IN) -> DataFrame:
    """``df`` with each text column named in ``texts`` replaced by its fingerprint, under the given new name.

    A fingerprint is an array of ascending hashes of runs of ``size`` words
    (anything between ASCII white space; A-Z lower-cased), one in ``one_in`` of
    them. A text of fewer words is one run. Equal texts have equal fingerprints.
    Null, empty and wordless texts have an empty one. Other columns and repeated
    rows stay as they are; an empty table gives an empty result. New names must
    differ from those of the columns that stay.
    """
    others = [c for c in df.columns if c not in texts]
    rows = df.select(*(F.col(f"`{c}`") for c in [*others, *texts]))
    schema = StructType(rows.schema.fields[:len(others)] + [StructField(name, ArrayType(LongType())) for name in texts.values()])

    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [_kept(batch.column(len(others) + k), size, one_in) for k in range(len(texts))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(others)], *kept], [*others, *texts.values()])

    return rows.mapInArrow(fingerprint, schema)


def merged(a: Column, b: Column, one_in: int = ONE_IN) -> Column:
    """The fingerprint of two texts' shingles together."""
    both = F.array_sort(F.array_union(a, b))
    below = F.filter(both, lambda x: x < (1 << _BITS) // one_in)
    return F.when(F.size(below) > 0, below).otherwise(F.slice(both, 1, 1))


def containment(a: Column, b: Column) -> Column:
    """The estimated share of a's shingles that b has too; null if a has none."""
    return F.size(F.array_intersect(a, b)) / F.nullif(F.size(a), F.lit(0))


def likeness(a: Column, b: Column) -> Column:
    """How much of the smaller text the other one holds, from 0 to 1; two texts without words are alike."""
    least = F.least(F.size(a), F.size(b))
    return (F.when(least > 0, F.size(F.array_intersect(a, b)) / least)
            .otherwise((F.size(a) == F.size(b)).cast("double")))
