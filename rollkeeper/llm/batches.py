"""Walking over texts in Arrow batches with bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rows per Arrow batch, unless the session sets its own number: whole texts are
#: long, and a batch is held several times over, in the JVM and in the worker.
BATCH_ROWS = 1000
_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"

T = TypeVar("T")


def bound_batches(spark: SparkSession) -> None:
    """Make the session's Arrow batches small enough for whole texts, if it still has Spark's default."""
    if spark.conf.get(_BATCH_SETTING) == "10000":
        spark.conf.set(_BATCH_SETTING, str(BATCH_ROWS))


def kept_by_worker(shared: Broadcast, build: Callable[[], T]) -> T:
    """What ``build`` makes, once for each Python worker: a worker keeps the
    broadcast dict for its later tasks, and the object with it."""
    if "built" not in shared.value:
        shared.value["built"] = build()
    return shared.value["built"]


def text_slices(batches: Iterator[pa.RecordBatch], column: int = -1, rows: int = 256,
                chars: int = 4_000_000) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Cut batches into slices of at most ``rows`` rows and about ``chars``
    characters (one longer text stays whole), each with its texts; null is empty."""
    for batch in batches:
        start, texts, size = 0, [], 0
        for i, value in enumerate(batch.column(column)):
            text = value.as_py() or ""
            texts.append(text)
            size += len(text)
            if len(texts) == rows or size >= chars or i == batch.num_rows - 1:
                yield batch.slice(start, len(texts)), texts
                start, texts, size = i + 1, [], 0


def id_and_text(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, str]:
    """(id, text) of ``docs``, and the id column's type."""
    bound_batches(docs.sparkSession)
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return source, source.schema["id"].dataType.simpleString()
