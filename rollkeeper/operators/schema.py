"""Stored schema of the change history, and reconciling a snapshot with it.

Types follow from column names alone: 'date' in the name (any case) gives
a date, the integer columns bigint, everything else text.  Only the key is
required.  Once the history exists its columns are fixed: a snapshot with a
column the history lacks stops the run before anything is written, and
history columns the snapshot no longer has are null-filled.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, LongType, StringType, StructField, StructType

from rollkeeper.config import DEFAULT_CONFIG, RegisterConfig


class NewColumnsError(ValueError):
    """The snapshot carries columns the history does not have."""

    def __init__(self, columns: list[str]):
        super().__init__(f"snapshot has columns the history lacks: {columns}")
        self.columns = columns


class EmptySnapshotError(ValueError):
    """An empty snapshot would close every voter; it is refused."""


def stored_type(name: str, cfg: RegisterConfig = DEFAULT_CONFIG) -> DataType:
    if "date" in name.lower():
        return DateType()
    if name in cfg.integer_columns:
        return LongType()
    return StringType()


def schema_from_names(columns: Iterable[str], cfg: RegisterConfig = DEFAULT_CONFIG) -> StructType:
    """The stored schema: type by name, only the key not nullable."""
    return StructType([StructField(c, stored_type(c, cfg), c != cfg.key) for c in columns])


def schema_table(spark: SparkSession, columns: Iterable[str], cfg: RegisterConfig = DEFAULT_CONFIG) -> DataFrame:
    """The stored schema as rows: column_name, position, data_type, required."""
    rows = [(f.name, i + 1, f.dataType.simpleString(), not f.nullable)
            for i, f in enumerate(schema_from_names(columns, cfg).fields)]
    return spark.createDataFrame(rows, "column_name string, position int, data_type string, required boolean")


def new_columns(snapshot_columns: Iterable[str], target_columns: Iterable[str]) -> list[str]:
    target = set(target_columns)
    return [c for c in snapshot_columns if c not in target]


def reject_new_columns(snapshot_columns: Iterable[str], target_columns: Iterable[str]) -> None:
    extra = new_columns(snapshot_columns, target_columns)
    if extra:
        raise NewColumnsError(extra)


def align_to_target(snapshot: DataFrame, target: StructType) -> DataFrame:
    """Target columns in target order: the snapshot's column cast to the
    target type, or a typed null where the snapshot lacks it."""
    have = set(snapshot.columns)
    return snapshot.select(*[
        (F.col(f.name).cast(f.dataType) if f.name in have else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in target.fields])


def require_key(df: DataFrame, key: str = DEFAULT_CONFIG.key) -> DataFrame:
    """Fail the job (at write time) on any row with a null key."""
    checked = F.when(F.col(key).isNull(), F.raise_error(F.lit(f"{key} is required but null")).cast("bigint")) \
               .otherwise(F.col(key))
    return df.withColumn(key, checked)


def refuse_empty(snapshot: DataFrame) -> None:
    if snapshot.isEmpty():
        raise EmptySnapshotError("refusing an empty snapshot: it would close every open version")
