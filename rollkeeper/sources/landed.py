"""Register files as they were received, in a folder that Spark can read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollkeeper.sources.archives import CP437_HIGH, LATIN1_HIGH


def received_files(spark: SparkSession, folder: str) -> DataFrame:
    """All files under ``folder`` in the columns of ``roll_deliveries``: zip
    archives, and text files that were unpacked before they landed.  Spark
    holds a file as one value, so each must be smaller than 2 GB."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
            .select(F.element_at(F.split("path", "/"), -1).alias("archive_name"),
                    F.col("modificationTime").alias("received_at"), "content"))


def surname_list(spark: SparkSession, path: str) -> DataFrame:
    """The surname statistics from comma-separated text in code page 437 with a
    header line, in the columns of ``surname_stats``; shares stay text."""
    types = {"rank": "bigint", "count": "bigint", "prop100k": "double", "cum_prop100k": "double"}
    text = spark.read.csv(path, header=True, encoding="ISO-8859-1", escape='"')
    return text.select(*[F.col(c).try_cast(types[c]).alias(c) if c in types else
                         F.translate(F.col(c), LATIN1_HIGH, CP437_HIGH).alias(c) for c in text.columns])
