"""The landed tables of a register data folder.

A data folder holds one Parquet table per name: ``roll_extracts`` (monthly
extracts as text, one row per line), ``roll_deliveries`` (zip archives as
received), ``roll_later_deliveries`` (the archives of further publications),
``vote_history`` (one row per ballot) and ``surname_stats``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EXTRACTS = "roll_extracts"
DELIVERIES = "roll_deliveries"
LATER_DELIVERIES = "roll_later_deliveries"
VOTES = "vote_history"
SURNAMES = "surname_stats"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, EXTRACTS)


def deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, DELIVERIES)


def later_publications(spark: SparkSession, data_dir: str) -> list[dt.date]:
    """The dates of the further publications, oldest first (a few a month)."""
    later = read_table(spark, data_dir, LATER_DELIVERIES)
    return sorted(r[0] for r in later.select("published_on").distinct().collect())


def later_deliveries(spark: SparkSession, data_dir: str, published_on: dt.date) -> DataFrame:
    """The archives of one further publication, in the columns of ``roll_deliveries``."""
    later = read_table(spark, data_dir, LATER_DELIVERIES)
    return later.where(F.col("published_on") == F.lit(published_on)).drop("published_on")


def votes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, VOTES)


def surname_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SURNAMES)


def register_columns(raw_extracts: DataFrame) -> list[str]:
    """The register's known columns, in file order (all but the extract date)."""
    return [c for c in raw_extracts.columns if c != "extracted_on"]


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that arrives in fewer partitions than the cluster has
    cores (a landed table written as one large row group) before CPU-heavy
    per-row work; large multi-file inputs pass through untouched."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df
