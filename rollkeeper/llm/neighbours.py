"""Approximate nearest neighbours by largest inner product.

Distinct vectors are dealt to shards of bounded size, and each shard gets a
hierarchical navigable small-world graph, kept as flat arrays of neighbour
numbers.  Graphs are loaded once, and blocks of queries visit them one after the other;
each query's best candidates are scored exactly and merged.

Inner products are turned into distances by one extra component that brings
every vector to the same length.  Nodes are ordered by level, so each layer is
a prefix of the node list and one array holds a layer's links.  Points are
inserted, and queries answered, many at a time with numpy.  A vector that
occurs often is one node with its smallest ids, which is all a result can hold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollkeeper import storage

_INSERTED_TOGETHER = 256
INDEX_SCHEMA = ("shard int, nodes int, size int, vectors binary, layer_sizes array<int>, links array<binary>, "
                "ids binary, id_starts binary")


def choose_links(near: np.ndarray, similarity: np.ndarray, vectors: np.ndarray, links: int) -> np.ndarray:
    """For each row of candidates (-1: none), up to ``links`` that are nearer to
    the row's point than to any candidate chosen before; free places are filled
    with the nearest of the rest."""
    order = np.argsort(-similarity, axis=1, kind="stable")
    near, similarity = np.take_along_axis(near, order, 1), np.take_along_axis(similarity, order, 1)
    x = vectors[np.maximum(near, 0)]
    between = x @ x.transpose(0, 2, 1)
    rows, width = near.shape
    chosen, count, closest = np.zeros((rows, width), dtype=bool), np.zeros(rows, dtype=int), np.full((rows, width), -np.inf)
    for j in range(width):
        take = (near[:, j] >= 0) & (closest[:, j] < similarity[:, j]) & (count < links)
        chosen[:, j] = take
        count += take
        closest = np.where(take[:, None], np.maximum(closest, between[:, j]), closest)
    rank = np.where(near < 0, 2 * width, np.where(chosen, 0, width)) + np.arange(width)
    best = np.argsort(rank, axis=1)[:, :links]
    out = np.take_along_axis(near, best, 1)
    return np.pad(out, ((0, 0), (0, links - out.shape[1])), constant_values=-1)


def search_layer(queries: np.ndarray, entries: np.ndarray, beam: int, vectors: np.ndarray, links: np.ndarray,
                 expanded_together: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` best nodes found for each query, nearest first, with their
    similarities; -1 where fewer were reached."""
    n, nodes = len(queries), len(links)
    seen = np.zeros((n, nodes + 1), dtype=bool)
    found = np.full((n, beam), -1)
    score = np.full((n, beam), -np.inf)
    width = min(beam, entries.shape[1])
    found[:, :width] = entries[:, :width]
    score[:, :width] = np.where(found[:, :width] >= 0,
                                np.einsum("qd,qed->qe", queries, vectors[np.maximum(found[:, :width], 0)]), -np.inf)
    np.put_along_axis(seen, np.where(found >= 0, found, nodes), True, 1)
    open_ = found >= 0
    active = np.arange(n)
    together = min(expanded_together, beam)
    while len(active):
        pick = np.argpartition(np.where(open_[active], -score[active], np.inf), together - 1, axis=1)[:, :together]
        rows = active[:, None]
        ready = open_[rows, pick]
        open_[rows, pick] = False
        new = np.where(ready[:, :, None], links[found[rows, pick]], -1).reshape(len(active), -1)
        new = np.where((new >= 0) & ~seen[rows, new], new, -1)
        new.sort(axis=1)
        new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
        seen[rows, np.where(new >= 0, new, nodes)] = True
        new_score = np.where(new >= 0, np.einsum("qd,qed->qe", queries[active], vectors[np.maximum(new, 0)]), -np.inf)
        every, every_score = np.hstack([found[active], new]), np.hstack([score[active], new_score])
        every_open = np.hstack([open_[active], new >= 0])
        keep = np.argpartition(-every_score, beam - 1, axis=1)[:, :beam]
        found[active], score[active] = np.take_along_axis(every, keep, 1), np.take_along_axis(every_score, keep, 1)
        open_[active] = np.take_along_axis(every_open, keep, 1)
        active = active[open_[active].any(axis=1)]
    order = np.argsort(-score, axis=1, kind="stable")
    return np.take_along_axis(found, order, 1), np.take_along_axis(score, order, 1)


def build_graph(vectors: np.ndarray, links: int = 16, beam: int = 64, seed: int = 0) -> tuple[np.ndarray, list[np.ndarray]]:
    """(order, layers): ``layers[l][i]`` are the neighbours of node i in layer l,
    and node i is ``vectors[order[i]]``.  All vectors must have one length."""
    rng = np.random.default_rng(seed)
    level = np.floor(-np.log(np.maximum(rng.random(len(vectors)), 1e-12)) / np.log(links)).astype(int)
    order = np.argsort(-level, kind="stable")
    level, x = level[order], np.ascontiguousarray(vectors[order])
    sizes = [int((level >= layer).sum()) for layer in range(int(level[0]) + 1)]
    layers = [np.full((n, links * (2 if layer == 0 else 1)), -1) for layer, n in enumerate(sizes)]
    start = 1
    while start < len(x):
        end = min(len(x), start + min(start, _INSERTED_TOGETHER), *(s for s in sizes if s > start))
        new, entries = x[start:end], np.zeros((end - start, 1), dtype=int)
        for layer in range(len(layers) - 1, -1, -1):
            if layer > level[start]:
                entries, _ = search_layer(new, entries, 1, x, layers[layer][:min(start, sizes[layer])])
                continue
            near, similarity = search_layer(new, entries, beam, x, layers[layer][:start])
            entries = near
            peers = new @ new.T  # points inserted together may link to earlier ones among them
            peers[np.triu_indices(len(new))] = -np.inf
            ids = np.where(np.isfinite(peers), np.arange(start, end), -1)
            best = np.argsort(-peers, axis=1)[:, :layers[layer].shape[1]]
            near = np.hstack([near, np.take_along_axis(ids, best, 1)])
            similarity = np.hstack([similarity, np.take_along_axis(peers, best, 1)])
            chosen = choose_links(near, similarity, x, links)
            layers[layer][start:end, :links] = chosen
            _link_back(x, layers[layer], chosen, start)
        start = end
    return order, layers


def _link_back(x: np.ndarray, layer: np.ndarray, chosen: np.ndarray, start: int) -> None:
    """Add the new points to their neighbours' lists, thinning lists that run over."""
    source = np.repeat(np.arange(start, start + len(chosen)), chosen.shape[1])
    target = chosen.ravel()
    source, target = source[target >= 0], target[target >= 0]
    order = np.argsort(target, kind="stable")
    target, source = target[order], source[order]
    nodes, first, count = np.unique(target, return_index=True, return_counts=True)
    for some in np.array_split(np.arange(len(nodes)), len(nodes) // 1024 + 1) if len(nodes) else []:
        incoming = np.full((len(some), int(count[some].max())), -1)
        place = np.arange(incoming.shape[1])
        there = place < count[some][:, None]
        incoming[there] = source[(first[some][:, None] + place)[there]]
        both = np.hstack([layer[nodes[some]], incoming])
        similarity = np.where(both >= 0, np.einsum("nd,ncd->nc", x[nodes[some]], x[np.maximum(both, 0)]), -np.inf)
        layer[nodes[some]] = choose_links(both, similarity, x, layer.shape[1])


def search_graph(queries: np.ndarray, vectors: np.ndarray, layers: list[np.ndarray], beam: int) -> np.ndarray:
    """The best ``beam`` nodes for each query, nearest first."""
    entries = np.zeros((len(queries), 1), dtype=int)
    for layer in layers[:0:-1]:
        entries, _ = search_layer(queries, entries, 1, vectors, layer)
    return search_layer(queries, entries, min(beam, len(vectors)), vectors, layers[0])[0]


def usable(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector) of the rows whose vector is present, finite and not zero."""
    v = F.col("vector")
    sound = F.forall(v, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return (rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<float>").alias("vector"))
            .where(F.col("id").isNotNull() & v.isNotNull() & sound & F.exists(v, lambda x: x != 0)))


def build_index(vectors: DataFrame, longest: float, kept_ids: int, shard_rows: int, path: str) -> DataFrame:
    """Write one graph per shard over the distinct vectors of ``vectors`` (id, vector)."""
    by_vector = Window.partitionBy("vector").orderBy("id")
    nodes = (vectors.distinct().withColumn("place", F.row_number().over(by_vector)).where(F.col("place") <= kept_ids)
             .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")))
    nodes = storage.stored(nodes, f"{path}/nodes")
    rows, cores = nodes.count(), vectors.sparkSession.sparkContext.defaultParallelism
    shards = max(rows // shard_rows, min(cores, rows // 4096)) + 1  # enough for all cores, if they are worth it

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        x = np.stack(rows["vector"].to_numpy()).astype(np.float32)
        rest = np.sqrt(np.maximum(longest ** 2 - (x.astype(float) ** 2).sum(axis=1), 0))
        order, layers = build_graph(np.hstack([x, rest[:, None]]).astype(np.float32))
        ids = [np.asarray(rows["ids"].iloc[i], dtype=np.int64) for i in order]
        return pd.DataFrame([{
            "shard": int(rows["shard"].iloc[0]), "nodes": len(x), "size": x.shape[1], "vectors": x[order].tobytes(),
            "layer_sizes": [len(a) for a in layers], "links": [a.astype("<i4").tobytes() for a in layers],
            "ids": np.concatenate(ids).tobytes(), "id_starts": np.cumsum([0, *map(len, ids)]).astype(np.int64).tobytes()}])

    graphs = (nodes.withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int"))
              .repartition(shards, "shard").groupBy("shard").applyInPandas(build, INDEX_SCHEMA))
    return storage.stored(graphs, f"{path}/graphs")


@dataclass
class Graph:
    """A shard's graph as it is searched: vectors brought to one length, and the ids of each node."""

    vectors: np.ndarray
    lengthened: np.ndarray
    layers: list[np.ndarray]
    ids: np.ndarray
    starts: np.ndarray

    @classmethod
    def load(cls, row, longest: float) -> Graph:
        nodes, size = int(row.nodes), int(row.size)
        x = np.frombuffer(row.vectors, dtype=np.float32).reshape(nodes, size)
        rest = np.sqrt(np.maximum(longest ** 2 - (x.astype(float) ** 2).sum(axis=1), 0))
        layers = [np.frombuffer(b, dtype="<i4").reshape(int(n), -1).astype(np.int64) for b, n in zip(row.links, row.layer_sizes)]
        return cls(x, np.hstack([x, rest[:, None]]).astype(np.float32), layers,
                   np.frombuffer(row.ids, dtype=np.int64), np.frombuffer(row.id_starts, dtype=np.int64))

    def nearest(self, block, k: int, beam: int) -> pd.DataFrame:
        """The k best rows found for each query of a block, itself excepted, by exact score and id."""
        query_ids = np.frombuffer(block.query_ids, dtype=np.int64)
        q = np.frombuffer(block.query_vectors, dtype=np.float32).reshape(len(query_ids), -1)
        found = search_graph(np.hstack([q, np.zeros((len(q), 1), dtype=np.float32)]), self.lengthened, self.layers,
                             max(beam, k + 1))[:, :k + 1]
        which, column = np.nonzero(found >= 0)
        node = found[which, column]
        score = np.einsum("nd,nd->n", q[which].astype(float), self.vectors[node].astype(float))
        copies = self.starts[node + 1] - self.starts[node]
        offset = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
        out = pd.DataFrame({"query_id": np.repeat(query_ids[which], copies),
                            "id": self.ids[np.repeat(self.starts[node], copies) + offset], "score": np.repeat(score, copies)})
        out = out[out["query_id"] != out["id"]].sort_values(["query_id", "score", "id"], ascending=[True, False, True])
        return out.groupby("query_id").head(k)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
            shard_rows: int = 65_536, beam: int = 160, block_rows: int = 512, work_dir: str | None = None) -> DataFrame:
    """(query_id, rank, id, score): for every row of ``queries`` its ``k`` nearest
    rows of ``vectors`` found, itself excepted, by inner product in double
    precision; ties go to the smaller id, and fewer rows come back if there are fewer.

    Vectors that are null, all zero, or hold a null or non-finite component take
    no part.  All others must have one length.  Repeated rows count once; an id with
    several vectors counts by its best score.  ``shard_rows`` bounds the memory
    of a graph, ``beam`` trades speed for recall."""
    spark = vectors.sparkSession
    work = work_dir or storage.new_work_dir(spark, "neighbours")
    result = "query_id long, id long, score double"
    candidates = usable(vectors, id_col, vector_col)
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double")))
    longest = candidates.agg(F.max(length)).first()[0]
    if longest is None:
        return spark.createDataFrame([], f"query_id long, rank int, {id_col} long, score double")
    index = build_index(candidates, longest, k + 1, shard_rows, work)

    def block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, block_rows):
                some = batch.slice(start, block_rows)
                flat = some.column("vector").flatten().to_numpy(zero_copy_only=False).astype("<f4")
                yield pa.RecordBatch.from_arrays(
                    [pa.array([some.column("id").to_numpy().tobytes()], pa.binary()), pa.array([flat.tobytes()], pa.binary())],
                    names=["query_ids", "query_vectors"])

    shards = [r[0] for r in index.select("shard").collect()]
    blocks = (usable(queries, id_col, vector_col).distinct().mapInArrow(block, "query_ids binary, query_vectors binary")
              .withColumn("shard", F.explode(F.array(*map(F.lit, shards)))))
    visits = (index.unionByName(blocks, allowMissingColumns=True).repartition(len(shards), "shard")
              .sortWithinPartitions("shard", F.col("query_ids").isNotNull()))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        graph = None
        for batch in batches:
            for row in batch.itertuples():
                if row.query_ids is None:
                    graph = Graph.load(row, longest)
                else:
                    yield graph.nearest(row, k, beam)

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (visits.mapInPandas(search, result)
            .groupBy("query_id", "id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
