"""Pack tokenised documents into sequences of a fixed length.

Documents are encoded, closed with an end id and, if longer than a sequence,
cut so that only the first piece is shorter.  Which lengths share a sequence is
decided on the histogram of piece lengths alone: all patterns of up to three
lengths that fill a sequence exactly are enumerated, non-negative least squares
fits how often each is repeated, the counts are rounded to what the histogram
holds, and the pieces left over are packed best-fit.  That plan's size depends
on the sequence length, not on the number of documents.  Each piece then finds
its place by its rank among the pieces of its length; ranks are counted in
hashed buckets, so a frequent length is spread over many tasks.
"""

from __future__ import annotations

import json
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollkeeper import storage
from rollkeeper.llm.batches import id_and_text, kept_by_worker, text_slices

#: Pieces ranked by one task at most, on average.
RANKED_TOGETHER = 20_000

#: How byte-level vocabularies split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Beyond these characters, libraries may follow different versions of Unicode.
_UNSETTLED = re.compile("[^\u0000-ͯ -⁯]")
_LONG_RUN = 1000


class ByteEncoder:
    """Ids of a byte-level BPE vocabulary given as tokenizers JSON.

    tiktoken, several times faster, encodes plain text from the same merge
    ranks; texts with rarer characters, very long runs or the string of an added
    token, which has an id of its own, go to tokenizers."""

    def __init__(self, tokenizer_json: str):
        import tiktoken

        self.tokenizer_json = tokenizer_json
        spec = json.loads(tokenizer_json)
        self.added = {t["content"] for t in spec["added_tokens"]}
        visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte_of = {chr(b): b for b in visible}
        byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in byte_of.values())}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in self.added}
        self.fast = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    @cached_property
    def full(self):
        """The tokenizers library's encoder; takes much memory, and few texts need it."""
        from tokenizers import Tokenizer

        return Tokenizer.from_str(self.tokenizer_json)

    def encode(self, text: str) -> np.ndarray:
        words = text.split()
        letters = sum(map(len, words))
        if (max(map(len, words), default=0) < _LONG_RUN and len(text) - letters - len(words) < _LONG_RUN
                and not _UNSETTLED.search(text) and not any(token in text for token in self.added)):
            return self.fast.encode_to_numpy(text)
        return np.array(self.full.encode(text, add_special_tokens=False).ids, dtype=np.uint32)


def tokenised_pieces(docs: DataFrame, tokenizer_json: str, length: int, end_id: int, id_col: str, text_col: str,
                     with_ids: bool) -> DataFrame:
    """(id, piece, start, length, ids_crc32[, ids]) of every document's pieces."""
    source, id_type = id_and_text(docs, id_col, text_col)
    shared = docs.sparkSession.sparkContext.broadcast({"json": tokenizer_json})
    fields = ["id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = kept_by_worker(shared, lambda: ByteEncoder(shared.value["json"]))
        for rows, texts in text_slices(batches):
            row, piece, start, size, crc, kept = [], [], [], [], [], []
            for i, text in enumerate(texts):
                ids = np.append(encoder.encode(text), end_id).astype("<u4")
                cuts = [0, *range((len(ids) - 1) % length + 1, len(ids) + 1, length)]
                for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    part = ids[a:b].tobytes()
                    row.append(i), piece.append(k), start.append(a), size.append(b - a), crc.append(zlib.crc32(part))
                    if with_ids:
                        kept.append(part)
            columns = [rows.column(0).take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                       pa.array(size, pa.int64()), pa.array(crc, pa.int64())] + [pa.array(kept, pa.binary())] * with_ids
            yield pa.RecordBatch.from_arrays(columns, names=fields)

    return source.mapInArrow(run, f"id {id_type}, piece int, start long, length long, ids_crc32 long"
                             + ", ids binary" * with_ids)


def full_patterns(length: int) -> np.ndarray:
    """All ways to fill ``length`` with one, two or three lengths, as rows a <= b <= c; zeros stand for nothing."""
    a, b = np.meshgrid(np.arange(length + 1), np.arange(length + 1), indexing="ij")
    c = length - a - b
    fits = (a <= b) & (b <= c)
    return np.stack([a[fits], b[fits], c[fits]], axis=1)


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray, steps: int = 300) -> np.ndarray:
    """Non-negative least squares: repeats x >= 0 of the patterns whose lengths
    add up closest to ``histogram``.  Multiplicative updates keep x positive and
    never increase the squared error."""
    def lengths_used(x: np.ndarray) -> np.ndarray:
        used = sum(np.bincount(patterns[:, k], weights=x, minlength=len(histogram)) for k in range(patterns.shape[1]))
        used[0] = 0
        return used

    def seen_by_patterns(h: np.ndarray) -> np.ndarray:
        return h[patterns].sum(axis=1)

    target = histogram.astype(float)
    target[0] = 0
    aim = seen_by_patterns(target)
    x = np.where((target[patterns] > 0).sum(axis=1) == (patterns > 0).sum(axis=1), 1.0, 0.0)
    for _ in range(steps):
        x *= aim / np.maximum(seen_by_patterns(lengths_used(x)), 1e-12)
    return x


def plan_sequences(histogram: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """(lengths in one sequence, number of such sequences) for a histogram of
    piece lengths 0..L; every piece is placed exactly once."""
    length = len(histogram) - 1
    left = histogram.astype(np.int64).tolist()
    left[0] = 0
    plan: list[tuple[tuple[int, ...], int]] = []
    if sum(left):
        patterns = full_patterns(length)
        repeats = fit_repeats(patterns, np.array(left))
        order = np.argsort(-repeats, kind="stable")
        order = order[repeats[order] > 0]
        shapes = [tuple(v for v in p if v) for p in patterns[order].tolist()]
        for rounded in (np.ceil(repeats[order] - 0.5).astype(np.int64).tolist(), [max(left)] * len(order)):
            # First the rounded fit, then whatever full sequences the rest still allows.
            for shape, wanted in zip(shapes, rounded):
                n = min([wanted, *(left[v] // shape.count(v) for v in shape)])
                if n > 0:
                    plan.append((shape, n))
                    for v in shape:
                        left[v] -= n
    return plan + _best_fit(left, length)


def _best_fit(left: list[int], length: int) -> list[tuple[tuple[int, ...], int]]:
    """Longest pieces first, each into the fullest sequence with room; equal cases are moved together."""
    room: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    for size in range(length, 0, -1):
        while left[size]:
            space = next((s for s in range(size, length) if room[s]), None)
            if space is None:
                each = min(length // size, left[size])
                n = left[size] // each
                room[length - each * size].append(((size,) * each, n))
                left[size] -= each * n
            else:
                shape, n = room[space].pop()
                taken = min(n, left[size])
                if n > taken:
                    room[space].append((shape, n - taken))
                room[space - size].append((shape + (size,), taken))
                left[size] -= taken
    return [x for group in room.values() for x in group]


def _slots(plan: list[tuple[tuple[int, ...], int]], length: int) -> np.ndarray:
    """Rows (length, first rank, first sequence, offset), sorted: the pieces of a
    length take their slots in order of rank."""
    used, rows, sequence = [0] * (length + 1), [], 0
    for shape, n in plan:
        offset = 0
        for v in shape:
            rows.append((v, used[v], sequence, offset))
            used[v] += n
            offset += v
        sequence += n
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 4)


def place(pieces: DataFrame, length: int) -> DataFrame:
    """Add (sequence_id, offset) to a stored table of pieces (id, piece, length, ...)."""
    histogram = np.zeros(length + 1, dtype=np.int64)
    for size, n in pieces.groupBy("length").count().collect():  # at most ``length`` rows
        histogram[size] = n
    slots = pieces.sparkSession.sparkContext.broadcast(_slots(plan_sequences(histogram), length))
    buckets = int(histogram.sum()) // RANKED_TOGETHER + 1

    spread = pieces.withColumn("bucket", F.pmod(F.xxhash64("id", "piece"), F.lit(buckets)))
    before = (spread.groupBy("length", "bucket").count()
              .select("length", "bucket", (F.sum("count").over(Window.partitionBy("length").orderBy("bucket"))
                                           - F.col("count")).alias("before")))
    ranked = (spread.withColumn("rank", F.row_number().over(Window.partitionBy("length", "bucket").orderBy("id", "piece")))
              .join(before, ["length", "bucket"])
              .select(*pieces.columns, (F.col("before") + F.col("rank") - 1).alias("rank")))
    names = [*pieces.columns, "sequence_id", "offset"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, first, sequence, offset = slots.value.T
        key = (size << 44) + first
        for batch in batches:
            rank = batch.column("rank").to_numpy()
            at = np.searchsorted(key, (batch.column("length").to_numpy() << 44) + rank, side="right") - 1
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sequence[at] + rank - first[at]),
                                              pa.array(offset[at])], names=names)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInArrow(run, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_file: str, length: int = 1024, end_id: int = 2, id_col: str = "doc_id",
                   text_col: str = "text", with_ids: bool = True, work_dir: str | None = None) -> DataFrame:
    """One row per piece: (id, piece, start, length, ids_crc32, sequence_id,
    offset), and the piece's token ids as little-endian unsigned 32-bit integers
    if ``with_ids``.  Null text counts as empty and yields the end id alone;
    repeated rows are packed as often as they come; no rows, no sequences."""
    work = work_dir or storage.new_work_dir(docs.sparkSession, "packing")
    with open(tokenizer_file, encoding="utf-8") as f:  # a vocabulary: a megabyte or two
        vocabulary = f.read()
    pieces = storage.stored(tokenised_pieces(docs, vocabulary, length, end_id, id_col, text_col, with_ids), f"{work}/pieces")
    return place(pieces, length).withColumnRenamed("id", id_col)
