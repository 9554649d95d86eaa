"""Find benchmark items in documents by exact containment of their word windows.

An item's windows are its runs of ten consecutive words; a shorter item is one
window.  A window can only occur where all of its shingles (runs of three
words) do, so it is enough to look for one of them, and the rarest finds the
fewest places.  The join is therefore prefix-filtered: shingles are ordered by how
often the documents have them, each window joins by its first, and a place is
kept if the whole window fits between the document's ends.  Last, every place is
compared word by word.

All steps are built-in expressions.  Documents are never shuffled to find places:
the benchmark's side of a join is stored first, so Spark broadcasts it if its
size allows and sorts both sides otherwise.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollkeeper import storage

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """ASCII letters (lower-cased), ASCII digits and all characters beyond ASCII make words; null has none."""
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lowered, SEPARATORS), "")


def shingle_keys(words: str, size: int) -> Column:
    """A hash of every ``size`` consecutive words of the array column ``words``, in order."""
    starts = F.slice(words, F.lit(1), F.greatest(F.size(words) - (size - 1), F.lit(0)))
    return F.transform(starts, lambda w, i: F.xxhash64(w, *[F.get(F.col(words), i + k) for k in range(1, size)]))


def placed_shingles(rows: DataFrame, words: str, sizes: list[int], *kept: str) -> DataFrame:
    """``kept`` columns, size, place and key of every shingle of these sizes."""
    by_size = F.array(*[F.struct(F.lit(s).alias("size"), shingle_keys(words, s).alias("keys")) for s in sizes])
    return (rows.select(*kept, F.explode(by_size).alias("of"))
            .select(*kept, "of.size", F.posexplode("of.keys").alias("place", "key")))


def item_windows(items: DataFrame, window: int, id_col: str, text_col: str) -> DataFrame:
    """(words, items): every distinct window, with the items that have it."""
    split = items.select(F.col(id_col).cast("string").alias("item"), words_of(F.col(text_col)).alias("all"))
    length = F.least(F.size("all"), F.lit(window))
    starts = F.sequence(F.lit(1), F.size("all") - length + 1)
    return (split.where(F.size("all") > 0)
            .select("item", F.explode(F.transform(starts, lambda s: F.slice("all", s, length))).alias("words"))
            .groupBy("words").agg(F.sort_array(F.collect_set("item")).alias("items")))


def find_items(docs: DataFrame, items: DataFrame, window: int = 10, shingle: int = 3, id_col: str = "doc_id",
               text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text",
               work_dir: str | None = None) -> DataFrame:
    """(id, n_words, n_hit, items) for every row of ``docs``: its words, how many of them lie in an
    occurrence of some window of ``items``, and the ids of the items with such windows, as sorted text.

    Null and empty texts have no words.  Items without words are never found; an
    item without an id is found but not named.  Repeated rows are each answered."""
    spark = docs.sparkSession
    work = work_dir or storage.new_work_dir(spark, "contamination")
    windows = storage.stored(item_windows(items, window, item_id_col, item_text_col), f"{work}/windows")
    sizes = sorted(r[0] for r in windows.select(F.least(F.size("words"), F.lit(shingle))).distinct().collect())
    # Rows are told apart by id and text, whether or not ids repeat.
    rows = docs.select(F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text")).alias("row"),
                       words_of(F.col(text_col)).alias("words"))
    if not sizes:
        return rows.select(F.col("row.id").alias(id_col), F.size("words").cast("long").alias("n_words"),
                           F.lit(0).cast("long").alias("n_hit"), F.array().cast("array<string>").alias("items"))
    in_docs = placed_shingles(rows.withColumn("n_words", F.size("words")), "words", sizes, "row", "n_words")
    in_windows = storage.stored(placed_shingles(windows, "words", sizes, "words", "items")
                                .where(F.col("size") == F.least(F.size("words"), F.lit(shingle))), f"{work}/shingles")

    wanted = storage.stored(in_windows.select("size", "key").distinct(), f"{work}/keys")
    counts = in_docs.join(wanted, ["size", "key"]).groupBy("size", "key").agg(F.count(F.lit(1)).alias("uses"))
    rarest = F.min(F.struct(F.coalesce("uses", F.lit(0)).alias("uses"), "place", "key", "size")).alias("first")
    prefixes = storage.stored(
        in_windows.join(counts, ["size", "key"], "left").groupBy("words", "items").agg(rarest).where(F.col("first.uses") > 0)
        .select("first.size", "first.key", F.col("first.place").alias("offset"), "words", "items"), f"{work}/prefixes")

    start = F.col("place") - F.col("offset")
    places = storage.stored(
        in_docs.join(prefixes, ["size", "key"]).where((start >= 0) & (start + F.size("words") <= F.col("n_words")))
        .groupBy("row").agg(F.sort_array(F.collect_list(F.struct(start.alias("start"), "words", "items"))).alias("places")),
        f"{work}/places")

    hits = F.filter("places", lambda p: F.slice("words", p["start"] + 1, F.size(p["words"])) == p["words"])
    found = (rows.join(places, "row", "left")
             .select("row", F.size("words").cast("long").alias("n_words"),
                     F.coalesce(hits, F.array().cast(places.schema["places"].dataType)).alias("hits")))
    covered = F.aggregate("hits", F.struct(F.lit(0).alias("upto"), F.lit(0).cast("long").alias("n")), lambda seen, p: F.struct(
        F.greatest(seen["upto"], p["start"] + F.size(p["words"])).alias("upto"),
        (seen["n"] + F.greatest(p["start"] + F.size(p["words"]) - F.greatest(seen["upto"], p["start"]), F.lit(0))).alias("n")))["n"]
    return found.select(F.col("row.id").alias(id_col), "n_words", covered.alias("n_hit"),
                        F.array_sort(F.array_distinct(F.flatten(F.transform("hits", lambda p: p["items"])))).alias("items"))
