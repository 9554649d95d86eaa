"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and works on what the stage before it
kept; ``docs`` has the columns of the ``documents`` table, and so has every
result but the last.  ``run`` applies all stages, each result being written to
the shared folder and read again.  An empty table passes through every stage;
extra columns are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollkeeper import storage
from rollkeeper.llm import language, packing, quality, secrets, simhash
from rollkeeper.llm.jobs import documents, vocabulary


def _keep(docs: DataFrame, kept_ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is in ``kept_ids``."""
    return docs.join(kept_ids.select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return _keep(docs, quality.score_quality(docs, labels).where("predicted = 1"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without text in a language of the corpus: those without letters, and those
    at least twice as unlikely, character by character, as is typical of the closest language."""
    found = language.identify_language(docs, docs, vocabulary("piece_bpe_32k.model"))
    return _keep(docs, found.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= 0.5) & (F.col("strangeness") < 2)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, once."""
    return _keep(docs, simhash.near_duplicates(docs).where("doc_id = component_id")).dropDuplicates(["doc_id"])


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace every secret in the texts by a mask."""
    found = secrets.scan_versions(docs, storage.new_work_dir(spark, "secret-ledger"), ["doc_id"]).where(F.size("spans") > 0)
    by_text = found.select(F.col("blob").alias("_blob"), F.col("spans").alias("_spans")).dropDuplicates(["_blob"])
    marked = docs.withColumn("_blob", F.sha2("text", 256)).join(by_text, "_blob", "left")
    has_secret = F.col("_spans").isNotNull()
    return (marked.withColumn("text", F.when(has_secret, secrets.mask_spans(F.col("text"), F.col("_spans"))).otherwise(F.col("text")))
            .withColumn("n_chars", F.when(has_secret, F.char_length("text").cast("long")).otherwise(F.col("n_chars")))
            .select(docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens; one row per piece, with its token ids."""
    return packing.pack_documents(docs, vocabulary("byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("language identification", keep_known_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("secret scan", mask_secrets),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``data_dir``."""
    docs, work = documents(spark, data_dir), storage.new_work_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        done = storage.stored(stage(spark, docs, data_dir), f"{work}/{i}")
        if i:
            storage.remove_own(spark, f"{work}/{i - 1}")
        docs = done
    return docs
