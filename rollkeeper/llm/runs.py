"""Find periodic runs of words in texts: stretches that repeat a short passage over and over.

Every run starts from a Lyndon word, the least rotation of its repeated passage
under one of the two orders of the alphabet.  So each word's longest Lyndon
word, under both orders, is a candidate period, and extending it as far as the
words repeat, to the left and to the right, gives the run.  Both extensions are
longest common extensions of two positions: lowest common ancestors in suffix
trees of the text and of its reversal, answered in constant time from the tree's
Euler tour.

Trees are only grown over the parts of a text that can hold a run.  In a run of
length L and period q, with L >= max(24, 3 * q), every 8 words starting inside it
come again q words later or earlier, so the run lies inside one stretch of such
repeated places, whatever the text's length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollkeeper.llm.batches import id_and_text, text_slices

SHORTEST_RUN = 24
LEAST_REPEATS = 3
#: Words compared to find repeated places.  With the limits above every place of a run is covered:
#: max(24, 3 * q) >= 2 * q + _PLACE - 1 for every period q.
_PLACE = 8
_WORDS_PER_TREE = 100_000
_MIX = np.uint64(0x9E3779B97F4A7C15)


class SuffixTree:
    """Ukkonen's suffix tree of a sequence whose last symbol occurs nowhere else.

    ``start``, ``end`` and ``origin`` say which part of the sequence labels the
    edge into a node, and where the suffix starts that the edge was cut from; so
    ``start - origin`` is the length of the path above the edge."""

    def __init__(self, symbols: list[int]):
        size, width = len(symbols), max(symbols) + 1
        start, end, link, parent, origin = [0], [0], [0], [0], [0]
        child: dict[int, int] = {}
        leaves: list[int] = []
        node = edge = length = waiting = 0
        for i, symbol in enumerate(symbols):
            waiting += 1
            unlinked = 0
            while waiting:
                if not length:
                    edge = i
                key = node * width + symbols[edge]
                below = child.get(key)
                if below is None:
                    child[key] = len(start)
                    leaves.append(len(start))
                    start.append(i), end.append(size), link.append(0), parent.append(node), origin.append(i - waiting + 1)
                    if unlinked:
                        link[unlinked], unlinked = node, 0
                else:
                    first = start[below]
                    span = min(end[below], i + 1) - first
                    if length >= span:
                        edge, length, node = edge + span, length - span, below
                        continue
                    if symbols[first + length] == symbol:
                        length += 1
                        if unlinked:
                            link[unlinked] = node
                        break
                    inner = child[key] = len(start)
                    start.append(first), end.append(first + length), link.append(0)
                    parent.append(node), origin.append(origin[below])
                    start[below], parent[below] = first + length, inner
                    child[inner * width + symbols[first + length]] = below
                    child[inner * width + symbol] = len(start)
                    leaves.append(len(start))
                    start.append(i), end.append(size), link.append(0), parent.append(inner), origin.append(i - waiting + 1)
                    if unlinked:
                        link[unlinked] = inner
                    unlinked = inner
                waiting -= 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    edge = i - waiting + 1
        self.symbols = np.array(symbols)
        self.leaves = np.array(leaves)  # leaves appear in the order of their suffixes
        self.start, self.parent, self.origin = map(np.array, (start, parent, origin))

    def tour(self, order: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """First visits of an Euler tour that takes children by their symbol's ``order``.

        (rank, shared): each suffix's place among the leaves, and for each leaf the
        length of the path it shares with the leaf before it."""
        first_symbol = self.symbols[self.start]
        key = first_symbol if order is None else order[first_symbol]
        nodes = np.arange(1, len(self.start))
        nodes = nodes[np.lexsort((-key[1:], self.parent[1:]))]  # the last one pushed is visited first
        bounds = np.searchsorted(self.parent[nodes], np.arange(len(self.start) + 1)).tolist()
        children = nodes.tolist()
        visits, todo = [], [0]
        while todo:
            node = todo.pop()
            visits.append(node)
            if bounds[node] < bounds[node + 1]:
                todo.extend(children[bounds[node]:bounds[node + 1]])
        visit = np.empty(len(visits), dtype=np.int64)
        visits = np.array(visits)
        visit[visits] = np.arange(len(visits))
        at = visit[self.leaves]
        rank = np.empty(len(at), dtype=np.int64)
        rank[np.argsort(at)] = np.arange(len(at))
        # The first node visited after a leaf hangs on the lowest common ancestor of that leaf and the next.
        top = visits[np.append(1, np.sort(at)[:-1] + 1)]
        return rank, self.start[top] - self.origin[top]


class CommonExtensions:
    """How far the symbols after two positions agree, for many pairs at once."""

    def __init__(self, rank: np.ndarray, shared: np.ndarray):
        self.rank, self.least = rank, [shared]
        step = 1
        while 2 * step <= len(shared):
            self.least.append(np.minimum(self.least[-1][:-step], self.least[-1][step:]))
            step *= 2
        self.starts = np.cumsum([0, *map(len, self.least)])
        self.least = np.concatenate(self.least)

    def __call__(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        a, b = self.rank[one], self.rank[other]
        a, b = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp((b - a).astype(float))[1] - 1
        row = self.starts[level]
        return np.minimum(self.least[row + a], self.least[row + b - (1 << level)])


def next_smaller(rank: np.ndarray) -> np.ndarray:
    """For each place the next one whose rank is smaller; the number of places if there is none."""
    ranks, after, open_ = rank.tolist(), [len(rank)] * len(rank), []
    for i, r in enumerate(ranks):
        while open_ and ranks[open_[-1]] > r:
            after[open_.pop()] = i
        open_.append(i)
    return np.array(after)


def runs_of(stretches: list[np.ndarray]) -> np.ndarray:
    """Every run of every stretch of word numbers: rows of (stretch, start, length, period)."""
    marks = len(stretches) + 1  # one mark before, between and after stretches, each of its own kind
    symbols = np.concatenate([[0], *(np.append(s + marks, k + 1) for k, s in enumerate(stretches))])
    first = np.cumsum([1, *(len(s) + 1 for s in stretches)])
    tree = SuffixTree(symbols.tolist())
    ascending, shared = tree.tour()
    order = np.arange(int(symbols.max()) + 1)
    order[marks:] = order[marks:][::-1]
    descending, _ = tree.tour(order)
    ahead = CommonExtensions(ascending, shared)
    back = CommonExtensions(*SuffixTree(symbols[::-1].tolist()).tour())

    word = np.flatnonzero(symbols >= marks)
    start = np.concatenate([word, word])
    end = np.concatenate([next_smaller(ascending)[word], next_smaller(descending)[word]])
    period, last = end - start, len(symbols) - 1
    left = back(last - (start - 1), last - (end - 1))
    right = ahead(start, end)
    length = left + period + right
    found = length >= np.maximum(SHORTEST_RUN, LEAST_REPEATS * period)
    start, length, period = (start - left)[found], length[found], period[found]
    stretch = np.searchsorted(first, start, side="right") - 1
    return np.unique(np.stack([stretch, start - first[stretch], length, period], axis=1), axis=0)


def repeated_places(words: np.ndarray, document: np.ndarray) -> np.ndarray:
    """Whether the 8 words from each place on occur again in the same document (places near its end have fewer: no)."""
    value = (words.astype(np.uint64) + np.uint64(1)) * _MIX
    value ^= value >> np.uint64(31)
    for step in (1, 2, 4):
        value = value[:-step] * (_MIX + np.uint64(2 * step)) + value[step:]
        value ^= value >> np.uint64(29)
    whole = document[:len(value)] == document[_PLACE - 1:]
    value = value ^ (document[:len(value)].astype(np.uint64) * _MIX)
    place = np.flatnonzero(whole)
    place = place[np.argsort(value[place], kind="stable")]
    same = value[place[1:]] == value[place[:-1]]
    repeated = np.zeros(len(words), dtype=bool)
    repeated[place[1:][same]] = True
    repeated[place[:-1][same]] = True
    return repeated


def find_in_texts(texts: list[bytes]) -> Iterator[tuple[np.ndarray, bytes]]:
    """For each text its runs, rows of (start, length, period), and the text with every run cut to one period."""
    number: dict[bytes, int] = {}
    split = [t.split() for t in texts]  # bytes split at blanks and at the control characters 9 to 13 only
    sizes = np.array([len(s) for s in split], dtype=np.int64)
    total = int(sizes.sum())
    words = np.fromiter((number.setdefault(w, len(number)) for s in split for w in s), dtype=np.int64, count=total)
    document = np.repeat(np.arange(len(texts)), sizes)
    first = np.cumsum(sizes) - sizes
    found = np.zeros((0, 4), dtype=np.int64)
    if total >= SHORTEST_RUN:
        repeated = np.append(repeated_places(words, document), False).astype(np.int8)
        turns = np.flatnonzero(np.diff(repeated, prepend=0))
        begin, end = turns[::2], turns[1::2] + _PLACE - 1
        # Repeated places of neighbouring documents never touch: a document's last 7 places are not repeated.
        long_enough = end - begin >= SHORTEST_RUN
        found = np.vstack([found, *_runs_between(words, begin[long_enough], end[long_enough])])
    owner = document[found[:, 0]] if len(found) else found[:, 0]
    bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
    for k, own in enumerate(split):
        runs = found[bounds[k]:bounds[k + 1], :3] - [first[k], 0, 0]
        runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
        if len(runs):
            inside = np.zeros(len(own) + 1, dtype=np.int64)
            np.add.at(inside, runs[:, 0] + runs[:, 2], 1)
            np.add.at(inside, runs[:, 0] + runs[:, 1], -1)
            own = [own[i] for i in np.flatnonzero(np.cumsum(inside[:-1]) == 0)]
        yield runs, b" ".join(own)


def _runs_between(words: np.ndarray, begin: np.ndarray, end: np.ndarray) -> Iterator[np.ndarray]:
    """Runs inside the stretches, as (start, length, period, 0), several stretches to a tree."""
    at = 0
    while at < len(begin):
        to = at + max(1, int(np.searchsorted(np.cumsum(end[at:] - begin[at:]), _WORDS_PER_TREE)))
        stretches = [np.unique(words[b:e], return_inverse=True)[1] for b, e in zip(begin[at:to], end[at:to])]
        runs = runs_of(stretches)
        yield np.stack([begin[at:to][runs[:, 0]] + runs[:, 1], runs[:, 2], runs[:, 3], np.zeros(len(runs), dtype=np.int64)], axis=1)
        at = to


def find_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, runs, collapsed) for every row of ``docs``.

    Words are separated by blanks, tabs and line breaks.  A run is a stretch of
    words with smallest period q, at least 24 words and three periods long, that
    no neighbouring word extends; ``runs`` holds (start, length, period) in words,
    by start and then period.  ``collapsed`` is the text's words, joined by single
    blanks, without those that only repeat a run's first period.  Null and empty
    texts have no runs and an empty ``collapsed``; repeated rows are each answered."""
    source, id_type = id_and_text(docs, id_col, text_col)
    run_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches, chars=2_000_000):
            runs, collapsed = zip(*find_in_texts([t.encode() for t in texts]))
            starts = pa.array(np.cumsum([0, *map(len, runs)]), pa.int32())
            flat = np.vstack(runs)
            fields = pa.StructArray.from_arrays([pa.array(flat[:, k]) for k in range(3)], fields=list(run_type.value_type))
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.ListArray.from_arrays(starts, fields, type=run_type), pa.array(collapsed, pa.binary()).cast(pa.string())],
                names=["id", "runs", "collapsed"])

    schema = f"id {id_type}, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    return source.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def strongest(runs: Column | str) -> Column:
    """The run that repeats most often, by its exact length / period; the first of equals; null if there is none."""
    runs = F.col(runs) if isinstance(runs, str) else runs
    return F.aggregate(runs, F.get(runs, F.lit(0)),
                       lambda best, r: F.when(r["length"] * best["period"] > best["length"] * r["period"], r).otherwise(best))
