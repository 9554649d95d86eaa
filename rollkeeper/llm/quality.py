"""Score the quality of texts.

Words are described by random indexing: every word has a fixed sparse vector of
ones and minus ones, and a word's context vector is the sum of those of its
neighbours over the whole corpus.  Words share hashed rows, so the table has a
fixed size however many words there are.  A text is the mean of its words'
context vectors, with the mean products of words one and two apart, which
tell repetition from prose.  A network with one hidden layer, trained with numpy on
a bounded sample of labelled texts, turns that into a score; its temperature is
set on texts kept out of training, so that scores read as probabilities.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollkeeper.llm.batches import bound_batches, id_and_text, kept_by_worker, text_slices
from rollkeeper.llm.samples import labelled_texts

ROWS = 1 << 14
SIZE = 32
WINDOW = 2
_WORDS = re.compile(r"\w+|[^\w\s]+")


class WordRows(dict):
    """Word -> row of the vector table; remembers a bounded number of words."""

    def __missing__(self, word: str) -> int:
        if len(self) > 500_000:
            self.clear()
        row = self[word] = xxhash.xxh32_intdigest(word.encode("utf-8", "surrogatepass")) % ROWS
        return row

    def of(self, text: str) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, _WORDS.findall(text)), dtype=np.int64)


def index_vectors(seed: int = 7) -> np.ndarray:
    """Four random signs among ``SIZE`` places for every row; the last row, for gaps, is zero."""
    rng = np.random.default_rng(seed)
    vectors = np.zeros((ROWS + 1, SIZE), dtype=np.float32)
    places = rng.random((ROWS, SIZE)).argpartition(4, axis=1)[:, :4]
    vectors[np.arange(ROWS)[:, None], places] = rng.choice([-1.0, 1.0], (ROWS, 4))
    return vectors


def context_vectors(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """The normalised context vector of every row, learnt from all texts."""
    shared = docs.sparkSession.sparkContext.broadcast({})
    names = ["row", "n", *(f"v{i}" for i in range(SIZE))]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows_of, index = kept_by_worker(shared, lambda: (WordRows(), index_vectors()))
        total, seen = np.zeros((ROWS + 1, SIZE)), np.zeros(ROWS + 1, dtype=np.int64)
        gap = np.full(WINDOW, ROWS)
        for _, texts in text_slices(batches, chars=1_000_000):
            words = np.concatenate([x for t in texts for x in (rows_of.of(t), gap)])
            around, context = index[words], np.zeros((len(words), SIZE), dtype=np.float32)
            for step in range(1, WINDOW + 1):
                context[step:] += around[:-step]
                context[:-step] += around[step:]
            order = np.argsort(words.astype(np.uint16), kind="stable")
            found, first = np.unique(words[order], return_index=True)
            total[found] += np.add.reduceat(context[order], first, axis=0)
            seen += np.bincount(words, minlength=ROWS + 1)
        used = np.flatnonzero(seen[:ROWS])
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen[used]), *map(pa.array, total[used].T.astype(np.float32))],
                                         names=names)

    bound_batches(docs.sparkSession)
    parts = docs.select(F.col(text_col).cast("string").alias("text")).mapInArrow(
        count, "row long, n long, " + ", ".join(f"{v} float" for v in names[2:]))
    sums = parts.groupBy("row").agg(*[F.sum(c).alias(c) for c in names[1:]]).toPandas()  # at most ROWS rows
    vectors, seen = np.zeros((ROWS, SIZE)), np.zeros(ROWS)
    at = sums["row"].to_numpy(dtype=np.int64)
    vectors[at], seen[at] = sums[names[2:]].to_numpy(), sums["n"].to_numpy()
    vectors -= seen[:, None] * vectors.sum(axis=0) / max(seen.sum(), 1.0)  # what any word has around it
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pooled(rows: np.ndarray, vectors: np.ndarray, at_once: int = 1 << 18) -> np.ndarray:
    """A text's features: mean word vector, mean products of words one and two apart, and whether it has words."""
    if not len(rows):
        return np.zeros(3 * SIZE + 1)
    sums = np.zeros((3, SIZE))
    for start in range(0, len(rows), at_once):
        x = vectors[rows[start:start + at_once + 2]]
        sums[0] += x[:at_once].sum(axis=0)
        for step in (1, 2):
            ahead = x[step:at_once + step]
            sums[step] += np.einsum("ij,ij->j", x[:len(ahead)], ahead)
    return np.concatenate([(sums / np.maximum(len(rows) - np.arange(3), 1)[:, None]).ravel(), [1.0]])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


@dataclass
class Network:
    """Standardised inputs -> tanh layer -> one logit, divided by the temperature.
    Training sees both classes as equally frequent; ``prior`` is the log odds of
    class 1 among all labelled rows."""
    mean: np.ndarray
    spread: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0
    prior: float = 0.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        return np.tanh((x - self.mean) / self.spread @ w1 + b1) @ w2 + b2[0]

    def probability(self, x: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(x) / self.temperature + self.prior)


def train_network(x: np.ndarray, y: np.ndarray, hidden: int = 32, epochs: int = 60, rate: float = 0.01,
                  decay: float = 1e-4, seed: int = 0) -> Network:
    """Adam on the log loss with classes weighted equally; every fifth row sets the temperature only."""
    rng = np.random.default_rng(seed)
    kept_out = np.arange(len(x)) % 5 == 4
    net = Network(x.mean(axis=0), x.std(axis=0) + 1e-6,
                  [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), np.zeros(hidden),
                   rng.normal(0, hidden ** -0.5, hidden), np.zeros(1)])
    z, t = (x[~kept_out] - net.mean) / net.spread, y[~kept_out].astype(float)
    balance = np.where(t > 0, 0.5 / max(t.mean(), 1e-9), 0.5 / max(1 - t.mean(), 1e-9))
    first, second, step = [0 * w for w in net.weights], [0 * w for w in net.weights], 0
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(z)), max(1, len(z) // 128)):
            w1, b1, w2, b2 = net.weights
            h = np.tanh(z[rows] @ w1 + b1)
            error = balance[rows] * (_sigmoid(h @ w2 + b2[0]) - t[rows]) / max(len(rows), 1)
            back = np.outer(error, w2) * (1 - h * h)
            step += 1
            for i, g in enumerate([z[rows].T @ back + decay * w1, back.sum(axis=0), h.T @ error + decay * w2,
                                   np.array([error.sum()])]):
                first[i] = 0.9 * first[i] + 0.1 * g
                second[i] = 0.999 * second[i] + 0.001 * g * g
                net.weights[i] = net.weights[i] - rate * (first[i] / (1 - 0.9 ** step)) / (
                    np.sqrt(second[i] / (1 - 0.999 ** step)) + 1e-8)
    if kept_out.any():
        logits, truth = net.logits(x[kept_out]), y[kept_out]
        choices = np.geomspace(0.25, 8, 41)
        weight = np.where(truth > 0, 0.5 / max(truth.mean(), 1e-9), 0.5 / max(1 - truth.mean(), 1e-9))
        loss = [-(weight * np.log(np.maximum(_sigmoid(np.where(truth > 0, logits, -logits) / c), 1e-12))).mean()
                for c in choices]
        net.temperature = float(choices[int(np.argmin(loss))])
    return net


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, per_class: int = 3000,
                  max_chars: int = 20_000, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality") -> DataFrame:
    """(id, score, predicted) for every row of ``docs``: score is the probability
    of label 1, predicted is 1 from ``threshold`` on.

    ``labels`` (id, label) are the rows to learn from; about ``per_class`` texts
    of either label of at most ``max_chars`` characters are used.  Word vectors
    come from all texts.  Null and empty texts get the score of a text without
    words; with labels of one class only, every score is that class."""
    vectors = context_vectors(docs, text_col)
    texts, truth, sizes = labelled_texts(docs, labels, label_col, per_class, max_chars, id_col, text_col)
    rows_of, y = WordRows(), np.array([int(t) for t in truth])
    net = None
    if len(set(truth)) > 1:
        net = train_network(np.array([pooled(rows_of.of(t), vectors) for t in texts]), y)
        net.prior = float(np.log(sizes[1] / sizes[0]))
    constant = float(y[0]) if len(y) else 0.5
    shared = docs.sparkSession.sparkContext.broadcast({"vectors": vectors, "net": net})
    source, id_type = id_and_text(docs, id_col, text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows_of = kept_by_worker(shared, WordRows)
        for rows, texts in text_slices(batches):
            x = np.array([pooled(rows_of.of(t), shared.value["vectors"]) for t in texts])
            score = shared.value["net"].probability(x) if shared.value["net"] else np.full(len(x), constant)
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(score), pa.array((score >= threshold).astype(np.int32))],
                                             names=["id", "score", "predicted"])

    return source.mapInArrow(run, f"id {id_type}, score double, predicted int").withColumnRenamed("id", id_col)
