"""Find toxic spans in texts with a linear-chain conditional random field.

Texts are labelled as a whole, so tokens are labelled first: a word counts as
toxic if the word itself or its beginning is used almost only in toxic texts,
and in too many of them for chance, however rare it is; near copies of a text
are no further evidence.  The field is then trained on those tagged tokens.
Its features are hashed words and word beginnings, so it also tags inflected
forms it has never seen; transitions let neighbours support each other.

Scoring runs forward and backward sums over every whole text, cut into
sentences.  The marginal probability of each token gives the spans' offsets,
and their total gives the text's score through a logistic curve fitted on the
training texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from rollkeeper.llm.batches import id_and_text, kept_by_worker, text_slices
from rollkeeper.llm.samples import labelled_texts

FEATURES = 1 << 18
BEGINNINGS = (3, 4, 5, 6)
_TOKENS = re.compile(r"[^\W\d_]+|[.!?\n]")
_STOPS = frozenset(".!?\n")


def features(word: str) -> list[int]:
    """Hashed features of a lower-cased word: itself and its beginnings."""
    parts = [f"{word}$", *(word[:k] for k in BEGINNINGS if k <= len(word))]
    parts += [""] * (1 + len(BEGINNINGS) - len(parts))
    return [xxhash.xxh32_intdigest(p.encode("utf-8", "surrogatepass")) % (FEATURES - 1) + 1 if p else 0 for p in parts]


def _log_odds(weights: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Each word's log odds of being toxic by itself; feature 0 only fills gaps, its weight is the bias."""
    return np.where(table > 0, weights[table], 0.0).sum(axis=1) + weights[0]


def _chains(tokens: list[str]) -> np.ndarray:
    """Each word's chain number; stops end a chain and are not counted."""
    chains, chain = [], 0
    for token in tokens:
        if token in _STOPS:
            chain += 1
        else:
            chains.append(chain)
    return np.array(chains, dtype=np.int64)


def _layout(chain: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Order for stepping through all chains at once, longest chains first: the
    words' row and step, and how many chains reach each step."""
    _, first, row, size = np.unique(chain, return_index=True, return_inverse=True, return_counts=True)
    step = np.arange(len(chain)) - first[row]
    place = np.empty(len(size), dtype=np.int64)
    place[np.argsort(-size, kind="stable")] = np.arange(len(size))
    reach = len(size) - np.searchsorted(np.sort(size), np.arange(size.max()), side="right") if len(size) else []
    return place[row], step, list(reach)


def marginals(emission: np.ndarray, chain: np.ndarray, transition: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(P(word is toxic), summed transition probabilities (2, 2)) over all chains.

    ``emission``: each word's log odds of the toxic state; ``transition``: log
    weights between the states.  ``chain`` must not decrease.  Chains of similar
    length are worked through together, so a long one costs no room beside short ones."""
    found, pairs = np.zeros(len(emission)), np.zeros((2, 2))
    if len(emission):
        _, row, size = np.unique(chain, return_inverse=True, return_counts=True)
        magnitude = np.frexp(size.astype(float))[1][row]
        for m in np.unique(magnitude):
            own = magnitude == m
            found[own], own_pairs = _similar_marginals(emission[own], chain[own], transition)
            pairs += own_pairs
    return found, pairs


def _similar_marginals(emission: np.ndarray, chain: np.ndarray, transition: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    row, step, reach = _layout(chain)
    score = np.zeros((len(reach), reach[0]))
    score[step, row] = np.clip(emission, -30, 30)
    weight = np.stack([np.ones_like(score), np.exp(score)], axis=-1)
    move = np.exp(transition)
    forward = np.empty_like(weight)
    forward[0] = weight[0] / weight[0].sum(axis=-1, keepdims=True)
    for t in range(1, len(reach)):
        n = reach[t]
        x = forward[t - 1, :n] @ move * weight[t, :n]
        forward[t, :n] = x / x.sum(axis=-1, keepdims=True)
    backward = np.ones_like(weight)
    pairs = np.zeros((2, 2))
    for t in range(len(reach) - 2, -1, -1):
        n = reach[t + 1]
        ahead = weight[t + 1, :n] * backward[t + 1, :n]
        joint = forward[t, :n, :, None] * move * ahead[:, None, :]
        pairs += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        x = ahead @ move.T
        backward[t, :n] = x / x.sum(axis=-1, keepdims=True)
    both = forward[step, row] * backward[step, row]
    return both[:, 1] / both.sum(axis=-1), pairs


@dataclass
class Tagger:
    weights: np.ndarray
    transition: np.ndarray
    curve: tuple[float, float] = (1.0, 0.0)

    def score(self, evidence: np.ndarray) -> np.ndarray:
        """Each text's probability of being toxic."""
        a, b = self.curve
        return 1 / (1 + np.exp(-np.clip(a * evidence + b, -50, 50)))


def evidence_of(found: np.ndarray, document: np.ndarray, documents: int) -> np.ndarray:
    """Each text's evidence: the logarithm of its summed squared marginals, so
    that many slight doubts don't add up to a toxic word."""
    return np.log(np.bincount(document, weights=found ** 2, minlength=documents) + 1e-3)


def origins(document: np.ndarray, word: np.ndarray, words: int, toxic: np.ndarray, hashes: int = 32) -> np.ndarray:
    """For each text the first text of its label that it is a near copy of, or itself.
    Near copies share half of their MinHash values over runs of three words or more."""
    rng, texts = np.random.default_rng(0), np.arange(len(toxic))
    filled, start = np.unique(document, return_index=True)
    second = np.append(document[1:] == document[:-1], False)  # whether the text has one more word, or two
    third = np.append(second[1:] & second[:-1], False)
    least = np.empty((len(filled), hashes), dtype=np.uint32)
    for k in range(hashes):
        a, b, c = rng.integers(0, 1 << 32, (3, words), dtype=np.uint32)
        runs = a[word] ^ np.where(second, np.roll(b[word], -1), 0) ^ np.where(third, np.roll(c[word], -2), 0)
        least[:, k] = np.minimum.reduceat(runs, start)
    for i, text in enumerate(filled):
        alike = (least[:i] == least[i]).sum(axis=1) * 2 >= hashes
        alike &= toxic[filled[:i]] == toxic[text]
        if alike.any():
            texts[text] = texts[filled[alike.argmax()]]
    return texts


def toxic_features(word_features: np.ndarray, document: np.ndarray, word: np.ndarray, toxic: np.ndarray,
                   least_evidence: float = 25.0, least_share: float = 0.97) -> np.ndarray:
    """Which features mark a word as toxic: those that are toxic in ``least_share``
    of their uses (both classes weighted equally), and whose log-likelihood ratio
    rules out chance.  Uses are a text's distinct words; the ratio counts texts,
    near copies once."""
    source = origins(document, word, len(word_features), toxic)
    used = np.unique(document * len(word_features) + word)  # a word counts once in a text
    doc, word = used // len(word_features), used % len(word_features)

    def uses(of_class: np.ndarray) -> np.ndarray:
        by_word = np.bincount(word[of_class[doc]], minlength=len(word_features))
        return np.bincount(word_features.ravel(), weights=np.repeat(by_word, word_features.shape[1]), minlength=FEATURES)

    toxic_rate, other_rate = uses(toxic) / max(toxic.sum(), 1), uses(~toxic) / max((~toxic).sum(), 1)
    share = toxic_rate / np.maximum(toxic_rate + other_rate, 1e-12)

    pairs = np.unique(source[doc][:, None] * FEATURES + word_features[word], axis=None)
    feature, doc = pairs % FEATURES, pairs // FEATURES
    bad = np.bincount(feature[toxic[doc]], minlength=FEATURES).astype(float)
    good = np.bincount(feature[~toxic[doc]], minlength=FEATURES).astype(float)
    first = source == np.arange(len(source))
    n_bad, n_good = max((first & toxic).sum(), 1), max((first & ~toxic).sum(), 1)

    def log_likelihood(k: np.ndarray, n: float, p: np.ndarray) -> np.ndarray:
        return k * np.log(np.maximum(p, 1e-12)) + (n - k) * np.log(np.maximum(1 - p, 1e-12))

    overall = (bad + good) / (n_bad + n_good)
    evidence = 2 * (log_likelihood(bad, n_bad, bad / n_bad) + log_likelihood(good, n_good, good / n_good)
                    - log_likelihood(bad, n_bad, overall) - log_likelihood(good, n_good, overall))
    marked = (evidence >= least_evidence) & (share >= least_share)
    marked[0] = False
    return marked


def train_tagger(texts: list[str], toxic: np.ndarray, rounds: int = 10, rate: float = 0.5, decay: float = 1e-3) -> Tagger:
    """Maximum conditional likelihood by AdaGrad over all training chains at once.
    Exact copies with the same label are used once."""
    unique = sorted({(t, bool(y)): i for i, (t, y) in enumerate(zip(texts, toxic))}.values())
    texts, toxic = [texts[i] for i in unique], toxic[unique]
    number: dict[str, int] = {}
    word, document, chain, last = [], [], [], 0
    for i, text in enumerate(texts):
        tokens = _TOKENS.findall(text)
        own = [number.setdefault(t.lower(), len(number)) for t in tokens if t not in _STOPS]
        word.append(np.array(own, dtype=np.int64)), document.append(np.full(len(own), i))
        chain.append(_chains(tokens) + last)
        last = int(chain[-1][-1]) + 1 if len(own) else last
    word, document, chain = map(np.concatenate, (word, document, chain))
    table = np.array([features(w) for w in number], dtype=np.int64).reshape(-1, 1 + len(BEGINNINGS))
    marked = toxic_features(table, document, word, toxic)
    tagged = marked[table].any(axis=1)[word].astype(float)

    weights, transition = np.where(marked, 4.0, 0.0), np.zeros((2, 2))
    weights[0] = -5.0  # every word's bias
    seen, seen_moves = np.full(FEATURES, 1e-3), np.full((2, 2), 1e-3)
    inside = np.append(chain[1:] == chain[:-1], False)
    here, ahead = tagged[:-1][inside[:-1]].astype(int), tagged[1:][inside[:-1]].astype(int)
    true_moves = np.bincount(here * 2 + ahead, minlength=4).reshape(2, 2)
    for _ in range(rounds):
        found, pairs = marginals(_log_odds(weights, table)[word], chain, transition)
        by_word = np.bincount(word, weights=tagged - found, minlength=len(table))
        gradient = np.bincount(table.ravel(), weights=np.repeat(by_word, table.shape[1]), minlength=FEATURES)
        gradient[0] = by_word.sum()
        gradient -= decay * weights
        moves = true_moves - pairs - decay * transition
        seen += gradient ** 2
        seen_moves += moves ** 2
        weights += rate * gradient / np.sqrt(seen)
        transition += rate * moves / np.sqrt(seen_moves)
    tagger = Tagger(weights, transition)
    found, _ = marginals(_log_odds(weights, table)[word], chain, transition)
    tagger.curve = _fit_curve(evidence_of(found, document, len(texts)), toxic)
    return tagger


def _fit_curve(x: np.ndarray, y: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Logistic regression on one input by Newton steps, with a slight pull towards zero."""
    design, theta = np.stack([x, np.ones_like(x)], axis=1), np.zeros(2)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(design @ theta, -30, 30)))
        gradient = design.T @ (p - y) + 0.1 * theta
        theta -= np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + 0.1 * np.eye(2), gradient)
    return float(theta[0]), float(theta[1])


class WordScores(dict):
    """Word, as written -> log odds of the toxic state; remembers a bounded number of words."""

    def __init__(self, tagger: Tagger):
        super().__init__()
        self.tagger = tagger

    def __missing__(self, word: str) -> float:
        if len(self) > 500_000:
            self.clear()
        score = self[word] = float(_log_odds(self.tagger.weights, np.array([features(word.lower())]))[0])
        return score


def tag_texts(texts: list[str], scores: WordScores, least: float = 0.5) -> tuple[np.ndarray, list[list[dict]]]:
    """Each text's score, and the spans whose words are toxic with probability ``least`` or more."""
    emission, document, chain, last = [], [], [], 0
    for i, text in enumerate(texts):
        tokens = _TOKENS.findall(text)
        own = np.array([scores[t] for t in tokens if t not in _STOPS])
        emission.append(own), document.append(np.full(len(own), i)), chain.append(_chains(tokens) + last)
        last = int(chain[-1][-1]) + 1 if len(own) else last
    emission, document, chain = map(np.concatenate, (emission, document, chain))
    found, _ = marginals(emission, chain, scores.tagger.transition)
    spans: list[list[dict]] = [[] for _ in texts]
    starts = np.searchsorted(document, np.arange(len(texts) + 1))
    for i in np.unique(document[found >= least]):
        marked = set(np.flatnonzero(found[starts[i]:starts[i + 1]] >= least).tolist())
        words = (m for m in _TOKENS.finditer(texts[i]) if m.group() not in _STOPS)
        spans[i] = [{"start": m.start(), "end": m.end()} for k, m in enumerate(words) if k in marked]
    return scores.tagger.score(evidence_of(found, document, len(texts))), spans


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.5, toxic_texts: int = 600,
                   other_texts: int = 2400, max_chars: int = 20_000, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic") -> DataFrame:
    """(id, score, predicted, spans) for every row of ``docs``; spans are the
    toxic words' (start, end) in code points, end exclusive.

    ``labels`` (id, label) are the rows to learn from; about ``toxic_texts``
    and ``other_texts`` of at most ``max_chars`` characters are used.  Null and empty
    texts have no toxic words and score accordingly; with labels of one class
    only, every score is that class."""
    texts, truth, sizes = labelled_texts(docs, labels, label_col, {1: toxic_texts, 0: other_texts}, max_chars, id_col, text_col)
    tagger = train_tagger(texts, np.array([int(t) for t in truth]) == 1) if len(set(truth)) > 1 else None
    constant = float(truth[0]) if truth else 0.0
    shared = docs.sparkSession.sparkContext.broadcast({"tagger": tagger})
    source, id_type = id_and_text(docs, id_col, text_col)
    span_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tagger = shared.value["tagger"]
        words = kept_by_worker(shared, lambda: WordScores(tagger)) if tagger else None
        for rows, texts in text_slices(batches, chars=1_000_000):
            score, spans = tag_texts(texts, words) if tagger else (np.full(len(texts), constant), [[] for _ in texts])
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(score), pa.array((score >= threshold).astype(np.int32)), pa.array(spans, span_type)],
                names=["id", "score", "predicted", "spans"])

    schema = f"id {id_type}, score double, predicted int, spans array<struct<start:long,end:long>>"
    return source.mapInArrow(run, schema).withColumnRenamed("id", id_col)
