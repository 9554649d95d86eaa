"""Periodic runs against a direct search over all periods."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from rollkeeper.llm import runs


def direct_runs(words: list) -> list[tuple[int, int, int]]:
    """(start, length, period) by comparing every word with the one a period later."""
    found = []
    for q in range(1, len(words) // 3 + 1):
        start = None
        for i in range(len(words) - q + 1):
            same = i + q < len(words) and words[i] == words[i + q]
            if same and start is None:
                start = i
            elif not same and start is not None:
                length = i - start + q
                inside = any(s <= start and s + n >= start + length for s, n, p in found if q % p == 0)
                if length >= max(24, 3 * q) and not inside:
                    found.append((start, length, q))
                start = None
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up_words(rng: random.Random) -> list[str]:
    """Words of a small vocabulary, with stretches that repeat themselves."""
    kinds, words = rng.choice([1, 2, 3, 30]), []
    while len(words) < rng.choice([0, 5, 23, 24, 60, 150]):
        part = [f"w{rng.randrange(kinds)}" for _ in range(rng.randint(1, 12))]
        words += [part[i % len(part)] for i in range(rng.choice([len(part), rng.randint(1, 60)]))]
    return words


def test_runs_match_a_direct_search(spark):
    rng = random.Random(1)
    texts = [made_up_words(rng) for _ in range(600)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r for r in runs.find_runs(docs).withColumn("best", runs.strongest("runs")).collect()}
    assert sum(bool(got[i].runs) for i in got) > 100
    for i, words in enumerate(texts):
        expected = direct_runs(words)
        assert [tuple(r) for r in got[i].runs] == expected
        repeated = {k for s, n, q in expected for k in range(s + q, s + n)}
        assert got[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in repeated)
        most = max((n / q for _, n, q in expected), default=None)
        assert (got[i].best and got[i].best.length / got[i].best.period) == most


def test_suffix_tree_extensions():
    text = [2, 3, 2, 3, 2, 4, 2, 3, 2, 3, 5, 1]
    ahead = runs.CommonExtensions(*runs.SuffixTree(text).tour())
    pairs = [(i, j) for i in range(len(text)) for j in range(len(text)) if i != j]
    for (i, j), found in zip(pairs, ahead(*map(runs.np.array, zip(*pairs)))):
        assert found == next((k for k in range(len(text)) if max(i, j) + k >= len(text) or text[i + k] != text[j + k]))


def test_odd_texts(spark, odd_docs):
    got = {r.doc_id: r for r in runs.find_runs(odd_docs).collect()}
    assert runs.find_runs(odd_docs).count() == odd_docs.count()
    assert all(not got[i].runs for i in (1, 2, 3, 5, 7)) and got[1].collapsed == got[7].collapsed == ""
    assert [tuple(r) for r in got[6].runs] == [(0, 30_000, 1)] and got[6].collapsed == "word"
    assert runs.find_runs(odd_docs.where("false")).count() == 0
    # Only blanks and the control characters 9 to 13 end a word.
    wide = spark.createDataFrame([(1, "a b " * 30)], "doc_id long, text string")
    assert runs.find_runs(wide).select(F.size("runs")).first()[0] == 1
