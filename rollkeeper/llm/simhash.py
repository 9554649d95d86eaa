"""Near-duplicate texts by SimHash.

A text's 64-bit fingerprint is the bitwise majority of its shingles' hashes;
texts whose fingerprints differ in at most ``max_distance`` bits are linked,
and linked texts form groups.

Links are found by the general pigeonhole principle.  The 64 bits are cut into
parts; if two fingerprints differ in at most T bits, then for any radii
r_1..r_m >= -1 that sum to T - m + 1, some part i differs in at most r_i bits
(-1 leaves the part out).  Bits that vary together go into one part, so that
the other parts stay selective.  For each fingerprint, dynamic programming
picks the radii with the fewest expected candidates, read from a histogram of
all fingerprints: a part whose value is common gets a small radius or none.
The fingerprint is then looked up under every part value within its radii, and
candidates are verified on all 64 bits inside the join.

Only distinct fingerprints take part, so exact copies cost one row; the driver
sees only the bit statistics and histograms, whose size is fixed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollkeeper import storage
from rollkeeper.llm.batches import bound_batches
from rollkeeper.operators.graph import linked_components

BITS = 64
#: Histograms look at this many bits of a part.
HISTOGRAM_BITS = 16
#: Sending one lookup through a shuffle costs about as much as comparing this many candidates.
LOOKUP_COST = 50.0
_HASHES_AT_ONCE = 1 << 16


def simhash(text: bytes, shingle_words: int = 3, seed: int = 42) -> int:
    """Fingerprint of a UTF-8 text: A-Z lower-cased, words split at ASCII white
    space, shingles joined by a space and counted as often as they occur.  A
    shorter text is one shingle; without any word the fingerprint is zero."""
    words = text.lower().split()
    if not words:
        return 0
    k = min(shingle_words, len(words))
    n = len(words) - k + 1
    ones = np.zeros(BITS, dtype=np.int64)
    for start in range(0, n, _HASHES_AT_ONCE):
        block = words[start:start + _HASHES_AT_ONCE + k - 1]
        shingles = map(b" ".join, zip(*(block[i:] for i in range(k))))
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, seed) for s in shingles), dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """(id, fp): the fingerprint of every text as a signed 64-bit number.  Null text counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((simhash(t.as_py() or b"", shingle_words) for t in batch.column(1)), dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], names=["id", "fp"])

    bound_batches(docs.sparkSession)
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    return source.mapInArrow(run, f"id {source.schema['id'].dataType.simpleString()}, fp long")


def _bits_of(fps: np.ndarray) -> np.ndarray:
    return np.unpackbits(fps.astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def bit_correlation(fps: DataFrame) -> np.ndarray:
    """Absolute correlation of every two bits over all rows of ``fps`` (fp)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = np.zeros((BITS + 1, BITS), dtype=np.int64)
        for batch in batches:
            fp = batch.column(0).to_numpy()
            for start in range(0, len(fp), 1 << 16):
                x = _bits_of(fp[start:start + (1 << 16)]).astype(np.float64)
                both[:BITS] += np.rint(x.T @ x).astype(np.int64)
                both[BITS, 0] += len(x)
        flat = both.ravel()
        cells = np.flatnonzero(flat)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(flat[cells])], names=["cell", "n"])

    both = np.zeros((BITS + 1) * BITS)
    for cell, n in fps.select("fp").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n")).collect():
        both[cell] = n
    n, both = max(both[BITS * BITS], 1.0), both[:BITS * BITS].reshape(BITS, BITS)
    mean = np.diag(both) / n
    spread = np.sqrt(mean * (1 - mean))
    return np.abs(both / n - np.outer(mean, mean)) / np.maximum(np.outer(spread, spread), 1e-9)


def group_bits(correlation: np.ndarray, parts: int) -> list[list[int]]:
    """Cut the bits into ``parts`` groups of nearly equal size; each group grows
    by the free bit that correlates most with it."""
    free, groups = set(range(BITS)), []
    for i in range(parts):
        size = BITS // parts + (i < BITS % parts)
        pairs = [(correlation[a, b], -a, -b) for a, b in combinations(sorted(free), 2)]
        group = [-max(pairs)[1]] if pairs else [min(free)]
        free.discard(group[0])
        while len(group) < size:
            best = max(free, key=lambda b: (correlation[b, group].sum(), -b))
            group.append(best)
            free.discard(best)
        groups.append(group)
    return groups


def number_of_parts(rows: int, max_distance: int) -> int:
    """The number of parts with the least expected work for evenly spread fingerprints."""
    def work(parts: int) -> float:
        radii = [(max_distance + 1) // parts - 1 + (i < (max_distance + 1) % parts) for i in range(parts)]
        width = BITS // parts
        return sum(sum(math.comb(width, d) for d in range(r + 1)) * (LOOKUP_COST + rows / 2 ** width) for r in radii)
    return min(range(2, max_distance + 2), key=work) if max_distance else 1


def expected_candidates(histogram: np.ndarray, width: int, max_distance: int) -> np.ndarray:
    """cost[s, v]: work to look up part value v within radius s - 1 (s = 0: not
    at all).  ``histogram`` counts the first HISTOGRAM_BITS bits of the values."""
    seen = min(width, HISTOGRAM_BITS)
    at = np.zeros((max_distance + 1, len(histogram)))
    at[0] = histogram / 2.0 ** (width - seen)
    values = np.arange(len(histogram))
    for bit in range(width):
        flipped = at[:-1][:, values ^ (1 << bit)] if bit < seen else at[:-1]
        at[1:] = at[1:] + flipped
    lookups = np.cumsum([math.comb(width, d) for d in range(max_distance + 1)])
    return np.vstack([np.zeros(len(histogram)), np.cumsum(at, axis=0) + LOOKUP_COST * lookups[:, None]])


def allocate_radii(costs: list[np.ndarray], max_distance: int) -> np.ndarray:
    """For every row, the radii (one per part) with the least total cost.
    ``costs[i][s]``: each row's cost of radius s - 1 in part i; the s of all
    parts must sum to max_distance + 1."""
    rows, total = costs[0].shape[1], max_distance + 1
    best = np.full((total + 1, rows), np.inf)
    best[0] = 0
    choices = []
    for cost in costs:
        options = np.full((total + 1, total + 1, rows), np.inf)
        for spent in range(total + 1):
            for s in range(spent + 1):
                options[spent, s] = best[spent - s] + cost[s]
        choices.append(options.argmin(axis=1))
        best = options.min(axis=1)
    radii, left = np.empty((len(costs), rows), dtype=np.int64), np.full(rows, total)
    for i in reversed(range(len(costs))):
        s = choices[i][left, np.arange(rows)]
        radii[i] = s - 1
        left = left - s
    return radii


def similar_fingerprints(fps: DataFrame, max_distance: int, work_dir: str) -> DataFrame:
    """Links (a, b) between the distinct values of ``fps`` (fp) that differ in 1
    to ``max_distance`` bits; a link may come twice, once from either end."""
    spark = fps.sparkSession
    parts = number_of_parts(fps.count(), max_distance)
    groups = group_bits(bit_correlation(fps), parts)
    order = np.concatenate([np.array(g) for g in groups])
    widths = [len(g) for g in groups]
    offsets = np.concatenate([[0], np.cumsum(widths)[:-1]]).tolist()

    def arrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:  # the bits of a part come to lie side by side
            bits = _bits_of(batch.column(0).to_numpy())[:, order]
            moved = np.packbits(np.ascontiguousarray(bits), bitorder="little").view("<i8")
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(moved)], names=["fp", "arranged"])

    table = storage.stored(fps.select("fp").mapInArrow(arrange, "fp long, arranged long"), f"{work_dir}/arranged")

    def part_value(i: int):
        shifted = F.shiftrightunsigned("arranged", offsets[i])
        return shifted.bitwiseAND(F.lit((1 << widths[i]) - 1)) if parts > 1 else F.col("arranged")

    indexed = table.select("fp", F.explode(F.array(*[F.struct(F.lit(i).alias("part"), part_value(i).alias("value"))
                                                     for i in range(parts)])).alias("k")).select("k.*", "fp")
    seen = [min(w, HISTOGRAM_BITS) for w in widths]
    histograms = [np.zeros(1 << s) for s in seen]
    for i, v, n in (indexed.groupBy("part", F.col("value").bitwiseAND(F.lit((1 << HISTOGRAM_BITS) - 1)).alias("v"))
                    .count().collect()):
        histograms[i][v] = n
    shared = spark.sparkContext.broadcast([expected_candidates(h, w, max_distance).astype(np.float32)
                                           for h, w in zip(histograms, widths)])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flips = [[np.array([sum(1 << b for b in c) for d in range(r + 1) for c in combinations(range(w), d)],
                           dtype=np.uint64) for r in range(max_distance + 1)] for w in widths]
        for batch in batches:
            fp, moved = batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64)
            values = [(moved >> np.uint64(o)) & np.uint64((1 << w) - 1) for o, w in zip(offsets, widths)]
            costs = [c[:, (v & np.uint64((1 << s) - 1)).astype(np.int64)] for c, v, s in zip(shared.value, values, seen)]
            radii = allocate_radii(costs, max_distance)
            for i in range(parts):
                for r in range(max_distance + 1):
                    rows = np.flatnonzero(radii[i] == r)
                    for some in np.array_split(rows, 1 + len(rows) * len(flips[i][r]) // 1_000_000) if len(rows) else []:
                        near = (values[i][some][:, None] ^ flips[i][r][None, :]).view(np.int64)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(near.size, i, dtype=np.int32)), pa.array(near.ravel()),
                             pa.array(np.repeat(fp[some], near.shape[1]))], names=["part", "value", "probe"])

    lookups = table.mapInArrow(look_up, "part int, value long, probe long")
    apart = F.bit_count(F.col("fp").bitwiseXOR(F.col("probe")))
    return (lookups.join(indexed, (lookups.part == indexed.part) & (lookups.value == indexed.value)
                         & (apart <= max_distance) & (apart > 0))
            .select(F.col("probe").alias("a"), F.col("fp").alias("b")))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                    max_distance: int = 3, work_dir: str | None = None) -> DataFrame:
    """One row per row of ``docs``: (id, fingerprint as 16 hex digits,
    component_id = smallest id of all texts reachable over links).

    Empty and null texts share fingerprint zero and are linked like any other.
    Repeated rows come back repeated; a null id never names a group unless all
    ids of the group are null.  An empty table gives an empty result."""
    work = work_dir or storage.new_work_dir(docs.sparkSession, "simhash")
    prints = storage.stored(fingerprints(docs, id_col, text_col, shingle_words), f"{work}/prints")
    distinct = storage.stored(prints.groupBy("fp").agg(F.min("id").alias("first_id")), f"{work}/distinct")
    linked = linked_components(similar_fingerprints(distinct, max_distance, work), work)
    storage.remove_own(docs.sparkSession, f"{work}/arranged")
    labelled = distinct.join(linked.withColumnRenamed("node", "fp"), "fp", "left")
    groups = (labelled.where("component_id is not null").groupBy("component_id")
              .agg(F.min("first_id").alias("group_id")))
    labels = (labelled.join(groups, "component_id", "left")
              .select("fp", F.coalesce("group_id", "first_id").alias("component_id")))
    return (prints.join(labels, "fp")
            .select(F.col("id").alias(id_col), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"))
