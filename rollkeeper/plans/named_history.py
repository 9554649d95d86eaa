"""The change history as a table of Spark's catalog, found by name instead of by path.

``NamedHistory(spark, "register_history")`` keeps three kinds of tables:

* ``register_history``: every version, partitioned by closing month;
* ``register_history_runs``: the ledger, one row per published run;
* ``register_history_staged_...``: what a run has prepared.  A run drops these
  tables when it ends, also when it fails.

The monthly protocol is that of ``HistoryStore``.  A run that finds no table of the
name creates it from its own snapshot.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollkeeper import storage
from rollkeeper.config import DEFAULT_CONFIG, RegisterConfig
from rollkeeper.operators.schema import align_to_target
from rollkeeper.operators.scd2 import PARTITION_COLUMN
from rollkeeper.plans.history import LEDGER_SCHEMA, HistoryStore

OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"


class NamedHistory(HistoryStore):
    """A register change history under a table name.  New tables are stored below
    ``location``, or in the warehouse folder if there is none."""

    def __init__(self, spark: SparkSession, name: str, cfg: RegisterConfig = DEFAULT_CONFIG, location: str | None = None):
        super().__init__(spark, name, cfg)
        self.name = name
        self.runs_table = f"{name}_runs"
        self.location = location

    def _exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(table)

    def _save(self, table: str, rows: DataFrame, partition: str | None = None) -> None:
        """Create the table, or replace it; a partitioned one keeps the partitions that ``rows`` lacks."""
        writer = storage.compact_writer(rows)
        if partition and self._exists(table):
            # An insert by name takes the mode from the session alone.
            with storage.settings(self.spark, {OVERWRITE_MODE: "dynamic"}), storage.unsorted_partitions(self.spark):
                rows.select(*self.spark.table(table).columns).write.mode("overwrite").insertInto(table)
            return
        if self.location:
            writer = writer.option("path", f"{self.location}/{table}")
        with storage.unsorted_partitions(self.spark):
            (writer.partitionBy(partition) if partition else writer).format("parquet").saveAsTable(table)

    def exists(self) -> bool:
        return self._exists(self.name)

    def ledger(self) -> DataFrame:
        if not self._exists(self.runs_table):
            return self.spark.createDataFrame([], LEDGER_SCHEMA)
        return self.spark.table(self.runs_table).select(*LEDGER_SCHEMA.fieldNames())

    def _read_data(self, schema: StructType) -> DataFrame:
        return align_to_target(self.spark.table(self.name), schema)

    def _write_data(self, rows: DataFrame) -> None:
        self._save(self.name, rows, PARTITION_COLUMN)

    def _write_ledger(self, entry: DataFrame, run_date: dt.date) -> None:
        self._save(self.runs_table, entry, "run_date")

    def _data_folder(self) -> str:
        described = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}")
        return described.where(F.col("col_name") == "Location").first().data_type

    def _staging_table(self, part: str) -> str:
        return f"{self.name}_staged_{part}"

    def _write_staged(self, run_date: dt.date, part: str, rows: DataFrame) -> None:
        self._staged_here.add(self._staging_table(part))
        self._save(self._staging_table(part), rows)

    def _read_staged(self, run_date: dt.date, part: str, schema: StructType) -> DataFrame | None:
        table = self._staging_table(part)
        return align_to_target(self.spark.table(table), schema) if self._exists(table) else None

    def _drop_staged(self, run_date: dt.date) -> None:
        for table in sorted(self._staged_here):  # what a killed process left stays until a run replaces it
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")
        self._staged_here.clear()

    def _stage_and_publish(self, snapshot: DataFrame, run_date: dt.date, published: list, *args, **kwargs):
        if not published and self.exists() and self._manifest(run_date) is None:
            raise ValueError(f"table {self.name} exists but is no change history: {self.runs_table} has no runs")
        try:
            return super()._stage_and_publish(snapshot, run_date, published, *args, **kwargs)
        finally:
            self._drop_staged(run_date)
