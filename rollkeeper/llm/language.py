"""Identify the language of texts with unigram models over subword pieces.

Every language has a probability for each piece of one fixed public vocabulary.
A word's likelihood is the sum over all ways to cut it into pieces, found by a
forward pass over its characters; a text's is the product over its words.  The
piece probabilities are fitted by expectation-maximisation: forward and
backward sums give each piece's expected count over all segmentations of the
training words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rollkeeper.llm.batches import id_and_text, kept_by_worker, text_slices
from rollkeeper.llm.samples import labelled_texts

UNKNOWN = "und"
#: Sums over longer words carry a scale of their own, since they may be too small for a floating-point number.
_UNSCALED = 24
_WORDS = re.compile(r"[^\W\d_]+")
_MIX = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str) -> list[str]:
    """Lower-cased runs of letters, each behind a word mark; a text whose runs
    hold no true letter (only number forms) has no words."""
    words = _WORDS.findall(text.lower())
    if not any(c.isalpha() for w in words for c in w):
        return []
    return [f"▁{w}" for w in words]


def vocabulary_pieces(model: bytes) -> list[str]:
    """The vocabulary's lower-case pieces of letters."""
    import sentencepiece

    sp = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = (sp.id_to_piece(i) for i in range(sp.get_piece_size()) if not (sp.is_control(i) or sp.is_byte(i)))
    return sorted({p for p in pieces if p == p.lower() and re.fullmatch(r"▁?[^\W\d_]*", p) and p})


class PieceLattice:
    """All segmentations of many words at once.  ``prob`` is (pieces + 1,
    languages); the last row is for single characters outside the vocabulary."""

    def __init__(self, pieces: list[str], prob: np.ndarray):
        self.prob, self.unknown = prob, len(pieces)
        self.longest = max(map(len, pieces), default=1)
        hashed = np.array([int(self._hash(self._codes([p], len(p)))[0]) for p in pieces], dtype=np.uint64)
        self.order = np.argsort(hashed)
        self.hashed = hashed[self.order]

    @staticmethod
    def _codes(words: list[str], width: int) -> np.ndarray:
        return np.array(words, dtype=f"<U{width}").view("<u4").reshape(len(words), width).astype(np.uint64)

    @staticmethod
    def _hash(codes: np.ndarray) -> np.ndarray:
        value = np.full(codes.shape[0], codes.shape[1], dtype=np.uint64)
        for k in range(codes.shape[1]):
            value = (value ^ (codes[:, k] + np.uint64(1))) * _MIX
            value ^= value >> np.uint64(29)
        return value

    def edges(self, words: list[str], width: int) -> dict[int, np.ndarray]:
        """size -> the pieces of so many characters, by place and word; -1 where there is none."""
        codes, found = self._codes(words, width), {}
        for size in range(1, min(width, self.longest) + 1):
            windows = np.lib.stride_tricks.sliding_window_view(codes, size, axis=1)
            hashed = self._hash(windows.reshape(-1, size))
            at = np.minimum(np.searchsorted(self.hashed, hashed), len(self.hashed) - 1)
            piece = np.where(self.hashed[at] == hashed, self.order[at], self.unknown if size == 1 else -1)
            found[size] = np.ascontiguousarray(piece.reshape(len(words), -1).T)
        return found

    def sums(self, words: int, width: int, edges: dict[int, np.ndarray], backward: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """sums[k]: probability of all ways to write the first k characters (or the last k), by word and
        language; those of long words are to be multiplied by exp(scale[k])."""
        table = np.vstack([self.prob, np.zeros(self.prob.shape[1])])  # row -1: no such piece
        sums, scale = np.ones((width + 1, words, self.prob.shape[1])), np.zeros((width + 1, words, 1))
        for k in range(1, width + 1):
            sizes = range(1, min(k, self.longest) + 1)
            terms = (sums[k - size] * table[edges[size][width - k if backward else k - size]] for size in sizes)
            if width <= _UNSCALED:
                sums[k] = sum(terms)
                continue
            total = sum(term * np.exp(scale[k - size] - scale[k - 1]) for size, term in zip(sizes, terms))
            largest = total.max(axis=1, keepdims=True)
            sums[k], scale[k] = total / largest, scale[k - 1] + np.log(largest)
        return sums, scale

    def log_likelihood(self, words: list[str]) -> np.ndarray:
        """log P(word | language), shape (words, languages)."""
        out = np.empty((len(words), self.prob.shape[1]))
        for width, rows in _by_length(words):
            some = [words[i] for i in rows]
            sums, scale = self.sums(len(some), width, self.edges(some, width))
            out[rows] = np.log(np.maximum(sums[-1], 1e-300)) + scale[-1]
        return out

    def expected_counts(self, words: list[str], counts: np.ndarray) -> np.ndarray:
        """Expected uses of every piece when each word comes ``counts`` (words, languages) times."""
        total = np.zeros((self.prob.shape[0] + 1, self.prob.shape[1]))
        table = np.vstack([self.prob, np.zeros(self.prob.shape[1])])
        for width, rows in _by_length(words):
            some = [words[i] for i in rows]
            edges = self.edges(some, width)
            before, scale = self.sums(len(some), width, edges)
            after, scale_after = self.sums(len(some), width, edges, backward=True)
            weight = counts[rows] / np.maximum(before[-1], 1e-300)
            for size, pieces in edges.items():
                for start, piece in enumerate(pieces):
                    rest = width - start - size
                    share = weight * before[start] * table[piece] * after[rest]
                    if width > _UNSCALED:
                        share *= np.exp(scale[start] + scale_after[rest] - scale[-1])
                    for k in range(total.shape[1]):
                        total[:, k] += np.bincount(piece % len(total), weights=share[:, k], minlength=len(total))
        return total[:-1]


def _by_length(words: list[str], characters: int = 200_000) -> Iterator[tuple[int, np.ndarray]]:
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    for width in np.unique(lengths):
        rows, at_once = np.flatnonzero(lengths == width), max(1, characters // int(width))
        for start in range(0, len(rows), at_once):
            yield int(width), rows[start:start + at_once]


def fit_pieces(pieces: list[str], texts: list[str], labels: list[str], rounds: int = 3,
               smoothing: float = 0.1) -> tuple[list[str], np.ndarray]:
    """(languages, piece probabilities) by expectation-maximisation over the training words."""
    languages = sorted(set(labels))
    seen = [Counter() for _ in languages]
    for text, label in zip(texts, labels):
        seen[languages.index(label)].update(words_of(text))
    words = sorted(set().union(*seen))
    counts = np.array([[c[w] for c in seen] for w in words], dtype=float).reshape(len(words), len(languages))
    prob = np.full((len(pieces) + 1, len(languages)), 1.0 / (len(pieces) + 1))
    for _ in range(rounds):
        expected = PieceLattice(pieces, prob).expected_counts(words, counts) + smoothing
        prob = expected / expected.sum(axis=0)
    return languages, prob


class LanguageScorer:
    """Adds up word likelihoods; remembers a bounded number of words."""

    def __init__(self, pieces: list[str], prob: np.ndarray, languages: list[str], remembered_words: int = 500_000):
        self.lattice, self.languages, self.size = PieceLattice(pieces, prob), languages, remembered_words
        self.row: dict[str, int] = {}
        self.table = np.empty((remembered_words, len(languages)), dtype=np.float32)

    def _learn(self, words: set[str]) -> None:
        new = [w for w in words if w not in self.row]
        if len(self.row) + len(new) > self.size:
            self.row.clear()
            new = list(words)
        if len(new) > len(self.table):
            self.table = np.empty((len(new), len(self.languages)), dtype=np.float32)
        if new:
            first = len(self.row)
            self.table[first:first + len(new)] = self.lattice.log_likelihood(new)
            self.row.update(zip(new, range(first, first + len(new))))

    def predict(self, texts: list[str]) -> tuple[list[str], list[float], list[float | None]]:
        """Most likely language of each text, its posterior, all languages being equally likely beforehand,
        and the text's negative log-likelihood per character in it."""
        split = [words_of(t) for t in texts]
        self._learn(set().union(*split))
        names, scores, costs = [], [], []
        for words in split:
            if not words or not self.languages:
                names.append(UNKNOWN), scores.append(0.0), costs.append(None)
                continue
            total = self.table[np.fromiter(map(self.row.__getitem__, words), dtype=np.int64)].sum(axis=0, dtype=float)
            best = int(total.argmax())
            names.append(self.languages[best]), scores.append(float(1 / np.exp(total - total[best]).sum()))
            costs.append(float(-total[best] / sum(map(len, words))))
        return names, scores, costs


def typical_costs(scorer: LanguageScorer, texts: list[str]) -> dict[str, float]:
    """Each language's median negative log-likelihood per character over the texts taken for it."""
    found: dict[str, list[float]] = {}
    for start in range(0, len(texts), 256):
        for name, _, cost in zip(*scorer.predict(texts[start:start + 256])):
            if cost is not None:
                found.setdefault(name, []).append(cost)
    return {name: float(np.median(costs)) for name, costs in found.items()}


def identify_language(docs: DataFrame, labels: DataFrame, model_file: str, per_language: int = 1000,
                      max_chars: int = 20_000, id_col: str = "doc_id", text_col: str = "text",
                      label_col: str = "lang") -> DataFrame:
    """(id, lang_pred, score, strangeness) for every row of ``docs``; score is the language's posterior
    among those learnt.  Strangeness is the text's negative log-likelihood per character as a multiple
    of what is typical of the language: about 1, and well over 2 for a language that was not learnt.

    ``labels`` (id, language) are the rows to learn from; about ``per_language``
    texts of each language of at most ``max_chars`` characters are used.  Texts
    that are null or hold no letter are ``und`` with score 0 and null strangeness."""
    with open(model_file, "rb") as f:  # a vocabulary: well under a megabyte
        pieces = vocabulary_pieces(f.read())
    texts, truth, _ = labelled_texts(docs, labels, label_col, per_language, max_chars, id_col, text_col)
    languages, prob = fit_pieces(pieces, texts, truth) if texts else ([], np.ones((len(pieces) + 1, 0)))
    typical = typical_costs(LanguageScorer(pieces, prob, languages), texts)
    shared = docs.sparkSession.sparkContext.broadcast({"model": (pieces, prob, languages), "typical": typical})
    source, id_type = id_and_text(docs, id_col, text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = kept_by_worker(shared, lambda: LanguageScorer(*shared.value["model"]))
        typical = shared.value["typical"]
        for rows, texts in text_slices(batches, chars=1_000_000):
            names, scores, costs = scorer.predict(texts)
            # A language that no training text was taken for has no typical cost.
            strange = [None if c is None else c / typical[n] if typical.get(n) else float("inf") for n, c in zip(names, costs)]
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64()),
                                              pa.array(strange, pa.float64())], names=["id", "lang_pred", "score", "strangeness"])

    return source.mapInArrow(run, f"id {id_type}, lang_pred string, score double, strangeness double").withColumnRenamed("id", id_col)
