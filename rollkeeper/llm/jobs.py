"""The operators applied to a folder of tables: ``documents``, ``labels``, ``embeddings``, ``benchmark``.

Public vocabularies are read from the folder that the environment variable
TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollkeeper import storage
from rollkeeper.llm import contamination, language, neighbours, packing, pieces, quality, secrets, simhash, toxicity


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(parts: int) -> Column:
    """A document's fold, from its id: one is held out, the others are learnt from."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its SimHash fingerprint and its near-duplicate group."""
    return simhash.near_duplicates(documents(spark, data_dir))


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its quality score, learnt from four fifths of the labels."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(fold(5) != 0)
    return (quality.score_quality(documents(spark, data_dir), labels)
            .select("doc_id", (fold(5) == 0).alias("held_out"), "score", "predicted"))


def secret_spans(spark: SparkSession, data_dir: str, ledger_path: str | None = None) -> DataFrame:
    """Every document with the secrets found in it, counted by kind and as a digest.  With the
    ledger of an earlier call, only texts and rule versions that it lacks are scanned."""
    ledger = ledger_path or storage.new_work_dir(spark, "secret-ledger")
    found = secrets.scan_versions(documents(spark, data_dir), ledger, ["doc_id"])
    text = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, ("assign", "access", "hex")), F.sha2(text, 256).alias("base_sha256"),
                        text.alias("spans"))


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's subword ids and what they decode to, as digests."""
    encoded = pieces.encode_texts(documents(spark, data_dir), vocabulary("piece_bpe_32k.model"))
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"), "corrected")


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, learnt from the declared ones of two thirds of the documents."""
    docs = documents(spark, data_dir)
    return (language.identify_language(docs, docs.where(fold(3) != 1), vocabulary("piece_bpe_32k.model"))
            .select("doc_id", (fold(3) == 1).alias("held_out"), "lang_pred", "score"))


def toxic_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity score and toxic words, learnt from four fifths of the labels."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(fold(5) != 0)
    return (toxicity.score_toxicity(documents(spark, data_dir), labels)
            .select("doc_id", (fold(5) == 0).alias("held_out"), "score", "predicted", "spans"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return neighbours.nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 1024 tokens."""
    return packing.pack_documents(documents(spark, data_dir), vocabulary("byte_bpe_50k.json"), with_ids=False)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's words that also stand in a benchmark item, ten in a row, and the items concerned."""
    found = contamination.find_items(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
