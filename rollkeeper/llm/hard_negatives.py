"""Mine hard negatives: rows of another label that score almost as high for an anchor as its positives.

Anchors are compared with all rows, but few scores are computed.  The anchors
of a block are joined by a minimum spanning tree.  An anchor's score for a row
differs from its parent's by at most the length of the edge between them times
the row's norm, so the parent's score, or its bounds, bound the child's.  Only
rows whose bounds overlap the scores wanted are scored again: at first those that could
be among the best positives found so far, then those in the window below a positive.

Rows are dealt to shards of bounded size that stay where they are; the blocks of
anchors, a small part of the rows, visit every shard one after the other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollkeeper import storage

_ROWS_TOGETHER = 4096
PACKED = "ids binary, labels array<string>, vectors binary"
VISITORS = f"{PACKED}, parents binary, edges binary, positives array<array<struct<id:long,score:double>>>"


@dataclass
class Rows:
    """Rows of a shard or anchors of a block: equally long arrays."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray

    @classmethod
    def unpack(cls, row) -> Rows:
        ids = np.frombuffer(row.ids, dtype=np.int64)
        return cls(ids, np.asarray(row.labels, dtype=object), np.frombuffer(row.vectors, dtype=np.float64).reshape(len(ids), -1))


def packed(rows: pd.DataFrame) -> dict:
    lengths = set(map(len, rows["vector"]))
    if len(lengths) > 1:
        raise ValueError(f"vectors must have one length, found {sorted(lengths)}")
    return {"ids": rows["id"].to_numpy(np.int64).tobytes(), "labels": rows["label"].tolist(),
            "vectors": np.stack(rows["vector"].to_numpy()).astype(np.float64).tobytes()}


def spanning_tree(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(order, parent, edge) of a minimum spanning tree: parents come before their
    children, ``parent`` counts in that order (-1: the root), ``edge`` is the distance to the parent."""
    squares = (x ** 2).sum(axis=1)
    apart = squares[:, None] + squares - 2 * (x @ x.T)
    order, nearest, parent = [0], np.zeros(len(x), dtype=int), [-1]
    distance = apart[0].copy()
    distance[0] = np.inf
    for _ in range(len(x) - 1):
        new = int(distance.argmin())
        parent.append(int(nearest[new]))
        closer = (apart[new] < distance) & np.isfinite(distance)
        distance[closer], nearest[closer] = apart[new][closer], len(order)
        distance[new] = np.inf
        order.append(new)
    order, parent = np.array(order), np.array(parent)
    return order, parent, np.linalg.norm(x[order] - x[order[np.maximum(parent, 0)]], axis=1)


def scores_within(anchors: np.ndarray, parent: np.ndarray, edge: np.ndarray, x: np.ndarray, allowed: Callable[[int], np.ndarray],
                  window: Callable[[int], tuple[float, float]]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each anchor in tree order the allowed rows whose score may lie in its window, and their exact scores.
    ``window`` is asked when the anchor's turn comes, so it may narrow as scores are found."""
    norm = np.linalg.norm(x, axis=1)
    sizes = np.linalg.norm(anchors, axis=1)
    low, high = np.empty((2, len(anchors), len(x)))
    for k, anchor in enumerate(anchors):
        least, most = window(k)
        if parent[k] < 0:
            low[k] = high[k] = x @ anchor
        else:
            slack = norm * (edge[k] * (1 + 1e-9) + 1e-9 * (sizes[k] + sizes[parent[k]]))  # with room for rounding
            low[k], high[k] = low[parent[k]] - slack, high[parent[k]] + slack
        rows = np.flatnonzero(allowed(k) & (high[k] >= least) & (low[k] <= most))
        if parent[k] >= 0:
            low[k, rows] = high[k, rows] = x[rows] @ anchor
        yield k, rows, low[k, rows]


class Best:
    """The few best (score, id) seen: highest score first, ties to the smaller id."""

    def __init__(self, size: int):
        self.size, self.scores, self.ids = size, np.zeros(0), np.zeros(0, dtype=np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.append(self.scores, scores), np.append(self.ids, ids)
        best = np.lexsort((ids, -scores))[:self.size]
        self.scores, self.ids = scores[best], ids[best]

    @property
    def least(self) -> float:
        """A score below this one can't be among the best any more."""
        return self.scores[-1] if len(self.scores) == self.size else -np.inf


def _visit(shard: Rows, block: Rows, parent: np.ndarray, edge: np.ndarray, same_label: bool,
           window: Callable[[int], tuple[float, float]]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(anchor, row ids, scores) over all parts of a shard."""
    for start in range(0, len(shard.ids), _ROWS_TOGETHER):
        part = slice(start, start + _ROWS_TOGETHER)
        ids, labels = shard.ids[part], shard.labels[part]

        def allowed(k: int) -> np.ndarray:
            return ((labels == block.labels[k]) == same_label) & (ids != block.ids[k])

        for k, rows, scores in scores_within(block.vectors, parent, edge, shard.vectors[part], allowed, window):
            yield k, ids[rows], scores


def best_positives(shard: Rows, block: Rows, parent: np.ndarray, edge: np.ndarray, count: int) -> pd.DataFrame:
    """(anchor_id, id, score): the shard's best rows of each anchor's own label."""
    best = [Best(count) for _ in block.ids]
    for k, ids, scores in _visit(shard, block, parent, edge, True, lambda k: (best[k].least, np.inf)):
        best[k].add(scores, ids)
    return pd.DataFrame({"anchor_id": np.repeat(block.ids, [len(b.ids) for b in best]),
                         "id": np.concatenate([b.ids for b in best]), "score": np.concatenate([b.scores for b in best])})


def best_negatives(shard: Rows, block: Rows, parent: np.ndarray, edge: np.ndarray, positives: list, count: int,
                   least: float, most: float) -> pd.DataFrame:
    """(anchor_id, positive_id, positive_score, id, score): the shard's best rows of other labels in each positive's window."""
    best = [[Best(count) for _ in own] for own in positives]

    def window(k: int) -> tuple[float, float]:
        edges = [(max(least * p["score"] / 100, b.least), most * p["score"] / 100) for p, b in zip(positives[k], best[k])]
        edges = [(low, high) for low, high in edges if low <= high]
        if not edges:
            return np.inf, -np.inf
        room = 1e-9 * max(abs(x) for pair in edges for x in pair)
        return min(low for low, _ in edges) - room, max(high for _, high in edges) + room

    for k, ids, scores in _visit(shard, block, parent, edge, False, window):
        for p, b in zip(positives[k], best[k]):
            inside = (100 * scores >= least * p["score"]) & (100 * scores <= most * p["score"])
            b.add(scores[inside], ids[inside])
    found = [(a, p["id"], p["score"], i, s) for a, own, bests in zip(block.ids, positives, best)
             for p, b in zip(own, bests) for i, s in zip(b.ids, b.scores)]
    return pd.DataFrame(found, columns=["anchor_id", "positive_id", "positive_score", "id", "score"])


def usable(rows: DataFrame, id_col: str, label_col: str, vector_col: str) -> DataFrame:
    """(id, label, vector) of the rows whose id and label are present and whose vector is finite; repeated rows count once."""
    sound = F.forall("vector", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return (rows.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"),
                        F.col(vector_col).cast("array<double>").alias("vector"))
            .where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.coalesce(sound, F.lit(False)) & (F.size("vector") > 0))
            .distinct())


def build_shards(rows: DataFrame, shard_rows: int, path: str) -> DataFrame:
    """Pack (id, label, vector) rows into shards of about ``shard_rows``, one row for each."""
    rows = storage.stored(rows, f"{path}/rows")
    shards = rows.count() // shard_rows + 1

    def pack(some: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([{"shard": int(some["shard"].iloc[0]), **packed(some.sort_values("label"))}])

    dealt = rows.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"))
    return storage.stored(dealt.repartition(shards, "shard").groupBy("shard").applyInPandas(pack, f"shard int, {PACKED}"), f"{path}/shards")


def visit_shards(shards: DataFrame, anchors: DataFrame, block_rows: int, work: Callable, schema: str) -> DataFrame:
    """Apply ``work(shard, block, parent, edge, positives)`` to every shard and block of
    ``anchors`` (id, label, vector, positives).  Each shard is read once."""
    def block(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), block_rows):
                some = batch.iloc[start:start + block_rows]
                order, parent, edge = spanning_tree(np.stack(some["vector"].to_numpy()))
                some = some.iloc[order]
                yield pd.DataFrame([{**packed(some), "parents": parent.astype(np.int64).tobytes(), "edges": edge.tobytes(),
                                     "positives": [list(p) for p in some["positives"]]}])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard = None
        for batch in batches:
            for row in batch.itertuples():
                if row.parents is None:
                    shard = Rows.unpack(row)
                else:
                    yield work(shard, Rows.unpack(row), np.frombuffer(row.parents, dtype=np.int64),
                               np.frombuffer(row.edges), row.positives)

    numbers = [r[0] for r in shards.select("shard").collect()]
    visitors = (anchors.sortWithinPartitions("label").mapInPandas(block, VISITORS)
                .withColumn("shard", F.explode(F.array(*map(F.lit, numbers)).cast("array<int>"))))
    return (shards.unionByName(visitors, allowMissingColumns=True)
            .repartition(max(1, len(numbers)), "shard").sortWithinPartitions("shard", F.col("parents").isNotNull())
            .mapInPandas(run, schema))


def mine(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, least: float = 50, most: float = 95,
         id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding", shard_rows: int = 8192,
         block_rows: int = 128, work_dir: str | None = None) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    An anchor's positives are the ``positives`` rows of its label with the highest inner
    product, itself excepted.  For each of them come the ``negatives`` highest rows of other
    labels that score between ``least`` and ``most`` percent of the positive's score, ranked from 1.
    Ties go to the smaller id; fewer rows come back if there are fewer.

    Rows without id or label, or whose vector is null, empty or holds a null or non-finite
    component, take no part, also as anchors.  Repeated rows count once; an id with several
    vectors counts by its best score.  All vectors must have one length, else the job fails."""
    spark = vectors.sparkSession
    work = work_dir or storage.new_work_dir(spark, "hard-negatives")
    shards = build_shards(usable(vectors, id_col, label_col, vector_col), shard_rows, work)
    anchors = storage.stored(usable(anchors, id_col, label_col, vector_col), f"{work}/anchors")
    pairs = "array<struct<id:long,score:double>>"

    found = visit_shards(shards, anchors.withColumn("positives", F.array().cast(pairs)), block_rows,
                         lambda shard, block, parent, edge, _: best_positives(shard, block, parent, edge, positives),
                         "anchor_id long, id long, score double")
    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    chosen = storage.stored(
        found.groupBy("anchor_id", "id").agg(F.max("score").alias("score"))
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= positives)
        .groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("id", "score")).alias("positives")), f"{work}/positives")

    found = visit_shards(shards, anchors.join(chosen, "id"), block_rows,
                         lambda shard, block, parent, edge, own: best_negatives(shard, block, parent, edge, own, negatives, least, most),
                         "anchor_id long, positive_id long, positive_score double, id long, score double")
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
    return (found.groupBy("anchor_id", "positive_id", "positive_score", "id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))
