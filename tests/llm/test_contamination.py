"""Benchmark items in documents against a direct comparison of all windows."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from rollkeeper.llm import contamination, jobs


def words_of(text: str | None) -> list[str]:
    ascii_lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower)


def direct_search(docs: list, items: list, window: int = 10) -> dict:
    windows: dict[tuple, set] = {}
    for item, text in items:
        words = words_of(text)
        size = min(window, len(words))
        for s in range(len(words) - size + 1 if size else 0):
            windows.setdefault(tuple(words[s:s + size]), set()).add(item)
    expected = {}
    for doc, text in docs:
        words, hit, found = words_of(text), set(), set()
        for size in set(map(len, windows)):
            for s in range(len(words) - size + 1):
                if tuple(words[s:s + size]) in windows:
                    hit |= set(range(s, s + size))
                    found |= windows[tuple(words[s:s + size])]
        expected[doc] = (len(words), len(hit), sorted(str(i) for i in found if i is not None))
    return expected


def test_items_match_a_direct_search(spark):
    rng = random.Random(2)
    vocabulary = ["le", "É", "été", "x1", "the", "a", "of", "Z"]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([0, 1, 2, 3, 5, 9, 10, 11, 25])))) for i in range(40)]
    items += [(100, items[7][1]), (101, None), (102, "..."), (None, "only here once and without any number at all")]
    docs = [(i, rng.choice([" ", ", ", "\n"]).join(rng.choices(vocabulary, k=rng.randint(0, 60)) + words_of(rng.choice(items)[1])))
            for i in range(200)]
    docs += [(900, None), (901, ""), (902, "Only HERE once, and without any number at all!")]
    found = contamination.find_items(spark.createDataFrame(docs, "doc_id long, text string").withColumn("items", F.lit("x")),
                                     spark.createDataFrame(items, "item_id long, text string"))
    got = {r.doc_id: (r.n_words, r.n_hit, r.items) for r in found.collect()}
    assert got == direct_search(docs, items)
    assert got[902] == (9, 9, [])


def test_places_are_found_without_broadcast(spark):
    """A benchmark too large to broadcast gives the same result."""
    docs = spark.createDataFrame([(1, "one two three four five six"), (None, "two three four"), (2, "six five")], "doc_id long, text string")
    items = spark.createDataFrame([(5, "three four"), (6, "two three four five")], "item_id long, text string")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = {tuple(map(str, r)) for r in contamination.find_items(docs, items).collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert got == {("1", "6", "4", "['5', '6']"), ("None", "3", "2", "['5']"), ("2", "2", "0", "[]")}


def test_empty_tables_and_repeated_rows(spark, odd_docs):
    items = spark.createDataFrame([(1, "one two three")], "item_id long, text string")
    assert contamination.find_items(odd_docs.where("false"), items).count() == 0
    assert contamination.find_items(odd_docs, items.where("false")).where("n_hit = 0").count() == odd_docs.count()
    assert contamination.find_items(odd_docs, items).where("n_hit = 3").count() == 3


def test_job_counts_and_digests(spark, work_dir):
    spark.createDataFrame([(1, "a b c"), (2, "z")], "doc_id long, text string").write.parquet(f"{work_dir}/documents.parquet")
    spark.createDataFrame([(10, "b"), (9, "b c")], "item_id long, text string").write.parquet(f"{work_dir}/benchmark.parquet")
    got = {r.doc_id: r for r in jobs.benchmark_overlap(spark, work_dir).collect()}
    digest = spark.range(1).select(F.sha2(F.lit("10,9"), 256)).first()[0]
    assert (got[1].n_hit, got[1].n_items, got[1].items_sha256, got[1].contaminated) == (2, 2, digest, True)
    assert (got[2].n_hit, got[2].n_items, got[2].contaminated) == (0, 0, False)
