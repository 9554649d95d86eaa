"""Compact, mergeable fingerprints of texts.

A fingerprint is the bottom-k sketch of a text's shingles: the k smallest
distinct hashes of its runs of five words.  Two sketches merge into that of both
texts together, so parts of a text, or of a table, can be sketched apart.  From
sketches alone one can estimate how many distinct shingles a text has, how much
two texts resemble each other, and how much of one is contained in the other.

Sketching reads the text in tasks; everything done with sketches is a built-in
expression.  A sketch is an ascending array of 31-bit hashes, wide enough for
texts of some ten million words; equal texts have equal sketches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollkeeper.llm.batches import bound_batches, text_slices

SHINGLE_WORDS = 5
SKETCH_SIZE = 128
HASH_RANGE = 2 ** 31
_HASHES_AT_ONCE = 1 << 16


def sketch(text: str, size: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """Lower-cased words split at white space; a shorter text is one shingle, one without words has an empty sketch."""
    words = text.lower().encode("utf-8", "surrogatepass").split()
    smallest = np.empty(0, dtype=np.int32)
    k = min(shingle_words, len(words))
    for start in range(0, len(words) - k + 1 if words else 0, _HASHES_AT_ONCE):
        block = words[start:start + _HASHES_AT_ONCE + k - 1]
        shingles = map(b" ".join, zip(*(block[i:] for i in range(k))))
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, shingles), dtype=np.uint64) >> np.uint64(33)
        smallest = np.unique(np.concatenate([smallest, hashes.astype(np.int32)]))[:size]
    return smallest


def add_sketches(docs: DataFrame, text_cols: dict[str, str], size: int = SKETCH_SIZE,
                 shingle_words: int = SHINGLE_WORDS, keep_texts: bool = True) -> DataFrame:
    """``docs`` with the sketch of each text column under a new name
    (``text_cols``: text column -> new column), with or without the texts.
    Null text counts as empty."""
    kept = [c for c in docs.columns if keep_texts or c not in text_cols]
    names = [*kept, *text_cols.values()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _ in text_slices(batches, column=first_text):
            sketches = [pa.array([sketch(t or "", size, shingle_words) for t in rows.column(c).to_pylist()], pa.list_(pa.int32()))
                        for c in text_cols]
            yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in kept), *sketches], names=names)

    bound_batches(docs.sparkSession)
    source = docs.select(*[c for c in docs.columns if c in kept or c in text_cols])
    first_text = source.columns.index(next(iter(text_cols)))
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name in kept]
                       + [f"`{c}` array<int>" for c in text_cols.values()])
    return source.mapInArrow(run, schema)


def as_text(a: Column) -> Column:
    """A sketch as a string: eight hex digits for each hash."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.lower(F.hex(h)), 8, "0")), "")


def merge(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """The sketch of both texts' shingles together."""
    return F.slice(F.array_sort(F.array_union(a, b)), 1, size)


def distinct_shingles(a: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles: exact below ``size``, else from how
    small the largest kept hash is."""
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise(
        (size - 1) * float(HASH_RANGE) / F.element_at(a, size))


def resemblance(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated share of all shingles of both texts that they have in common
    (0 to 1): the share among the smallest hashes of the union.  Two texts
    without words resemble each other fully."""
    def share(pair: Column) -> Column:
        return F.size(F.array_intersect(pair["all"], pair["both"])) / F.size(pair["all"])

    pair = F.struct(merge(a, b, size).alias("all"), F.array_intersect(a, b).alias("both"))
    return (F.when(a == b, F.lit(1.0)).when((F.size(a) == 0) | (F.size(b) == 0), F.lit(0.0))
            .otherwise(F.transform(F.array(pair), share)[0]))


def containment(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated share of a's shingles that b has too (0 to 1)."""
    common = resemblance(a, b, size) * distinct_shingles(merge(a, b, size), size)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), common / distinct_shingles(a, size)))
