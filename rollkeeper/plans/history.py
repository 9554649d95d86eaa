"""The change-history table and its monthly run protocol.

Layout under the store folder::

    data/valid_to_month=__HIVE_DEFAULT_PARTITION__/   open versions
    data/valid_to_month=2023-03-01/                   versions closed that month
    _staging/<run date>/changed, _staging/<run date>/manifest
    _runs/<run date>/                                 one ledger row per published run

A run never updates in place.  It *stages* the keys it changes, the versions it
opens and the full new contents of its closing month (including rows an earlier run
closed in the same month), records the counts in a manifest, then *publishes*: the
open versions that stay, with the staged rows, replace those two partitions by dynamic
partition overwrite -- every other closing month stays untouched.  Finally it appends a
ledger row and drops its staging.  Versions that stay open, most of the history, are
written once a run.

That order makes runs restartable and idempotent:

* a run date already in the ledger is skipped;
* a staged run with a manifest is published again from staging.  That is harmless, even
  after a stop between the two partitions: the versions that stay open are those that the run
  neither opened nor closed, and they are the same before and after it;
* a run stopped before its manifest is staged again from the unchanged
  history.

Staging is itself the materialisation that cuts the lineage between runs:
every step reads the previous history from storage, never from a plan.

Every stored version carries the run that opened it and the run that closed it.
So the last run can be *replaced*: without the versions it opened, and with those it
closed open again, the two partitions are what they were before it, and the
corrected snapshot is folded into that state.  Such a run, and the first one, stages both
partitions in full.

``NamedHistory`` keeps the same history as tables of Spark's catalog.
"""

from __future__ import annotations

import datetime as dt
import json
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DateType, LongType, StringType, StructField, StructType

from rollkeeper import storage
from rollkeeper.config import DEFAULT_CONFIG, VALID_TO, RegisterConfig
from rollkeeper.functions.dates import as_date, closing_date
from rollkeeper.operators.schema import (
    align_to_target, new_columns, refuse_empty, reject_new_columns, require_key, schema_from_names)
from rollkeeper.operators.scd2 import (
    CLOSED_BY, OPENED_BY, PARTITION_COLUMN, STORE_COLUMNS, apply_step, change_flags, changes, with_first_load_dates,
    with_run_dates)

log = logging.getLogger(__name__)

BROADCAST_KEYS = 2_000_000  # changed keys that are copied to every executor, some 50 bytes each
NO_MONTH = "__HIVE_DEFAULT_PARTITION__"  # how Spark names the folder of a null partition value

LEDGER_SCHEMA = StructType([
    StructField("run_date", DateType()), StructField("kind", StringType()),
    StructField("closed", LongType()), StructField("added", LongType()),
    StructField("open_after", LongType()), StructField("total_after", LongType()),
    StructField("schema_json", StringType()),
    StructField("publication", DateType()),  # the register's publication that the run applied
    StructField("partitions", ArrayType(StructType([  # what the history holds after the run
        StructField("closing_month", DateType()), StructField("files", LongType()),
        StructField("bytes", LongType()), StructField("rows", LongType())]))),
])


@dataclass(frozen=True)
class RunReport:
    run_date: dt.date
    outcome: str   # 'first_load', 'incremental', 'replaced', 'resumed' or 'skipped'
    closed: int
    added: int
    open_after: int
    total_after: int


def _full_schema(schema: StructType) -> StructType:
    return StructType([*schema.fields, *(StructField(c, DateType()) for c in STORE_COLUMNS)])


class HistoryStore:
    """A register change history stored as Parquet, partitioned by closing month."""

    def __init__(self, spark: SparkSession, path: str, cfg: RegisterConfig = DEFAULT_CONFIG):
        self.spark = spark
        self.path = path.rstrip("/")
        self.cfg = cfg
        self.data_path = f"{self.path}/data"
        self.ledger_path = f"{self.path}/_runs"
        self.staging_path = f"{self.path}/_staging"
        self._staged_here: set[str] = set()

    # ---- where things are stored ---------------------------------------------

    def ledger(self) -> DataFrame:
        """One row per published run."""
        if not self.exists():
            return self.spark.createDataFrame([], LEDGER_SCHEMA)
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(f"{self.ledger_path}/*")

    def exists(self) -> bool:
        return bool(storage.list_names(self.spark, self.ledger_path))

    def _read_data(self, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.data_path)

    def _write_data(self, rows: DataFrame) -> None:
        """Replace the partitions that ``rows`` has, and no others."""
        with storage.unsorted_partitions(self.spark):
            (storage.compact_writer(rows).option("partitionOverwriteMode", "dynamic")
             .partitionBy(PARTITION_COLUMN).parquet(self.data_path))

    def _write_ledger(self, entry: DataFrame, run_date: dt.date) -> None:
        entry.write.mode("overwrite").parquet(f"{self.ledger_path}/{run_date:%Y-%m-%d}")

    def _data_folder(self) -> str:
        return self.data_path

    def _staged(self, run_date: dt.date) -> str:
        return f"{self.staging_path}/{run_date:%Y-%m-%d}"

    def _write_staged(self, run_date: dt.date, part: str, rows: DataFrame) -> None:
        folder = self._staged(run_date)
        if not storage.exists(self.spark, folder):
            self._staged_here.add(folder)
        storage.compact_writer(rows).parquet(f"{folder}/{part}")

    def _read_staged(self, run_date: dt.date, part: str, schema: StructType) -> DataFrame | None:
        """A complete part of a staged run, if there is one."""
        folder = f"{self._staged(run_date)}/{part}"
        return self.spark.read.schema(schema).parquet(folder) if storage.exists(self.spark, f"{folder}/_SUCCESS") else None

    def _drop_staged(self, run_date: dt.date) -> None:
        folder = self._staged(run_date)
        if folder in self._staged_here:  # what a stopped run left is not this run's to delete
            storage.remove_own(self.spark, folder)
            self._staged_here.discard(folder)

    # ---- reading -----------------------------------------------------------

    def published(self) -> list:
        """Ledger rows in run order (one per published run: a short list)."""
        return sorted(self.ledger().collect(), key=lambda r: r.run_date)

    def schema(self) -> StructType:
        return self._schema_after(self._last_run())

    def _last_run(self):
        runs = self.published()
        if not runs:
            raise FileNotFoundError(f"no history at {self.path}")
        return runs[-1]

    @staticmethod
    def _schema_after(run) -> StructType:
        return StructType.fromJson(json.loads(run.schema_json))

    def _stored(self, run=None, schema: StructType | None = None) -> DataFrame:
        """Every version as stored, after the last run.  A replaced run can leave a
        closing month without rows; its files are no part of the history any more."""
        run = run or self._last_run()
        rows = self._read_data(_full_schema(schema or self._schema_after(run)))
        if run.partitions is None:
            return rows
        months = [F.lit(p.closing_month) for p in run.partitions if p.closing_month]
        return rows.where(F.col(PARTITION_COLUMN).isNull() | F.col(PARTITION_COLUMN).isin(*months))

    def read(self) -> DataFrame:
        """Every version of every voter."""
        return self._stored().drop(*STORE_COLUMNS)

    def open_rows(self) -> DataFrame:
        """Open versions; reads only the open partition."""
        return self._stored().where(F.col(PARTITION_COLUMN).isNull()).drop(*STORE_COLUMNS)

    def closed_in(self, month: dt.date) -> DataFrame:
        """Versions closed in one month; reads only that partition."""
        return self._stored().where(F.col(PARTITION_COLUMN) == F.lit(month)).drop(*STORE_COLUMNS)

    # ---- running -------------------------------------------------------------

    def run(self, snapshot: DataFrame, run_date: dt.date | str, publication: dt.date | None = None,
            widen: bool = False, stored: bool = False) -> RunReport:
        """Fold one enriched snapshot (validity dates empty) into the history.

        ``publication`` tells which publication of the register the snapshot is; by default
        that of the run date.  With ``widen``, columns that only the snapshot has are added
        to the history, empty in every stored version, instead of stopping the run.  A snapshot
        that is ``stored`` as it is gets read there; of any other the run keeps a copy to work on."""
        run_date = as_date(run_date)
        published = self._finish_replacement()
        done = next((r for r in published if r.run_date == run_date), None)
        if done:
            log.info("run %s already published: skipped", run_date)
            return RunReport(run_date, "skipped", 0, 0, done.open_after, done.total_after)
        if published and published[-1].run_date > run_date:
            raise ValueError(f"run {run_date} is older than the last published run {published[-1].run_date}")
        return self._stage_and_publish(snapshot, run_date, published, publication or run_date, widen, stored=stored)

    def replace(self, snapshot: DataFrame, run_date: dt.date | str, publication: dt.date | str,
                stored: bool = False) -> RunReport:
        """Put a corrected snapshot in the place of the one that the last run, of ``run_date``,
        applied, as if the faulty one had never reached the history.

        The ledger then says that the run stands for ``publication``; asking for that again
        changes nothing.  An empty snapshot or a new column leaves everything as it was."""
        run_date, publication = as_date(run_date), as_date(publication)
        published = self._finish_replacement()
        if not published or published[-1].run_date != run_date:
            raise ValueError(f"only the last run can be replaced, and that is not the run of {run_date}")
        last = published[-1]
        if last.publication == publication:
            return RunReport(run_date, "skipped", 0, 0, last.open_after, last.total_after)
        if last.publication is None:
            raise ValueError(f"run {run_date} did not record which versions it opened and closed")
        return self._stage_and_publish(snapshot, run_date, published[:-1], publication, replaced=last, stored=stored)

    def stage(self, snapshot: DataFrame, run_date: dt.date | str):
        """Only stage a run (the first half of ``run``); publishing is left
        to a later ``run`` with the same run date."""
        run_date = as_date(run_date)
        return self._manifest(run_date) or self._stage(snapshot, run_date, self.published(), run_date)

    def copy_to(self, path: str) -> HistoryStore:
        """An independent copy of the history and its ledger in a new folder."""
        copy = HistoryStore(self.spark, path, self.cfg)
        with storage.unsorted_partitions(self.spark):
            storage.compact_writer(self._stored()).mode("error").partitionBy(PARTITION_COLUMN).parquet(copy.data_path)
        for run in self.published():
            copy._write_ledger(self.spark.createDataFrame([run], LEDGER_SCHEMA), run.run_date)
        return copy

    def _stage_and_publish(self, snapshot: DataFrame, run_date: dt.date, published: list, publication: dt.date,
                           widen: bool = False, replaced=None, stored: bool = False) -> RunReport:
        manifest = self._manifest(run_date)
        outcome = "resumed"
        if manifest is None or manifest.publication != publication:
            manifest = self._stage(snapshot, run_date, published, publication, widen, replaced, stored)
            outcome = "replaced" if replaced else manifest.kind
        manifest = self._publish(manifest)
        log.info("run %s published: %d versions closed, %d added, %d open, %d stored",
                 run_date, manifest.closed, manifest.added, manifest.open_after, manifest.total_after)
        return RunReport(run_date, outcome, manifest.closed, manifest.added, manifest.open_after, manifest.total_after)

    def _finish_replacement(self) -> list:
        """Published runs, after publishing a replacement that a stopped job had staged in full."""
        published = self.published()
        if published:
            staged = self._manifest(published[-1].run_date)
            if staged and staged.kind == "replacement" and staged.publication != published[-1].publication:
                self._publish(staged)
                return self.published()
        return published

    def _manifest(self, run_date: dt.date):
        manifest = self._read_staged(run_date, "manifest", LEDGER_SCHEMA)
        return manifest.where(F.col("run_date") == F.lit(run_date)).first() if manifest is not None else None

    def _before(self, last, run_date: dt.date, replaced) -> tuple[DataFrame, DataFrame]:
        """The open versions and those closed in the run's month, as they were before the run."""
        month = F.col(PARTITION_COLUMN)
        rows = self._stored(replaced or last, self._schema_after(last))
        open_rows = rows.where(month.isNull())
        closed = rows.where(month == F.lit(closing_date(run_date)))
        if replaced:
            earlier = ~F.col(OPENED_BY).eqNullSafe(F.lit(run_date))
            of_run = F.col(CLOSED_BY).eqNullSafe(F.lit(run_date))
            never = F.lit(None).cast("date")
            open_rows = open_rows.where(earlier).unionByName(
                closed.where(of_run).withColumns({VALID_TO: never, CLOSED_BY: never, PARTITION_COLUMN: never}))
            closed = closed.where(~of_run)
        return open_rows.drop(PARTITION_COLUMN), closed.drop(PARTITION_COLUMN)

    def _stage(self, snapshot: DataFrame, run_date: dt.date, published: list, publication: dt.date,
               widen: bool = False, replaced=None, stored: bool = False):
        cfg = self.cfg
        key = cfg.key
        opened = {OPENED_BY: F.lit(run_date), CLOSED_BY: F.lit(None).cast("date")}
        if not published:
            kind = "first_load"
            schema = snapshot.schema
            refuse_empty(snapshot)
            rows = (require_key(with_first_load_dates(snapshot, cfg), key)
                    .withColumns({**opened, "_change": F.lit("added"), PARTITION_COLUMN: F.lit(None).cast("date")}))
            before = []
        else:
            kind = "incremental"
            last = published[-1]
            schema = self._schema_after(last)
            if widen:
                added = new_columns(snapshot.columns, schema.fieldNames())
                log.info("run %s adds columns to the history: %s", run_date, added)
                schema = StructType([*schema.fields, *schema_from_names(added, cfg).fields])
                last = Row(**{**last.asDict(), "schema_json": schema.json()})
            reject_new_columns(snapshot.columns, schema.fieldNames())
            aligned = align_to_target(snapshot, schema)
            dated = require_key(with_run_dates(aligned, run_date, cfg), key).withColumns(opened)
            # The step reads the snapshot twice (fingerprints, then the rows to
            # insert).  A bad key fails at the first, before anything of the
            # history is touched.
            if not stored:
                self._write_staged(run_date, "incoming", dated)
                dated = self._read_staged(run_date, "incoming", dated.schema)
            refuse_empty(dated)
            open_rows, closed = self._before(last, run_date, replaced)
            rows = apply_step(open_rows, dated, run_date, closed, key, self._changes(open_rows, dated, run_date)).rows
            rows = rows.withColumn(CLOSED_BY, F.when(F.col("_change") == "closed", F.lit(run_date)).otherwise(F.col(CLOSED_BY)))
            before = last.partitions or self._count_by_month(last)
            if not replaced:
                rows = rows.where(F.col("_change") != "kept")
        change = F.col("_change")
        observed = Observation(f"step_{run_date:%Y%m%d}")
        rows = rows.observe(
            observed,
            F.count(F.when(change == "closed", 1)).alias("closed"),
            F.count(F.when(change == "added", 1)).alias("added"),
            F.count(F.when(change.isin("kept", "added"), 1)).alias("open_after"),
            F.count(F.when(change.isin("closed", "earlier"), 1)).alias("closed_in_month"))
        in_full = replaced or not published
        self._write_staged(run_date, "rows" if in_full else "changed", rows.drop("_change"))
        m = observed.get
        open_after = m["open_after"]
        if not in_full:
            open_after += sum(p.rows for p in before if p.closing_month is None) - m["closed"]
        month = closing_date(run_date)
        counts = {p.closing_month: p.rows for p in before if p.closing_month not in (None, month)}
        counts |= {None: open_after, month: m["closed_in_month"]}
        manifest = (run_date, "replacement" if replaced else kind, m["closed"], m["added"], open_after, sum(counts.values()),
                    schema.json(), publication, [(c, None, None, n) for c, n in counts.items() if n])
        self._write_staged(run_date, "manifest", self.spark.createDataFrame([manifest], LEDGER_SCHEMA).coalesce(1))
        return self._manifest(run_date)

    def _changes(self, open_rows: DataFrame, snapshot: DataFrame, run_date: dt.date) -> DataFrame:
        """The keys that the step changes, stored so that their number is known: a usual month's go to every
        task, and the wide rows stay where they are; more are hashed, so that those rows need no sort."""
        found = changes(change_flags(open_rows, snapshot, self.cfg.key))
        self._write_staged(run_date, "changes", found)
        return self._staged_changes(run_date)

    def _staged_changes(self, run_date: dt.date) -> DataFrame:
        found = self._read_staged(run_date, "changes", StructType([
            StructField(self.cfg.key, LongType()), StructField("stale", BooleanType()), StructField("add", BooleanType())]))
        return found.hint("broadcast" if found.count() <= BROADCAST_KEYS else "shuffle_hash")

    def _count_by_month(self, run) -> list:
        """Rows of each partition, for a history whose ledger doesn't tell."""
        return (self._stored(run).groupBy(F.col(PARTITION_COLUMN).alias("closing_month"))
                .agg(F.count(F.lit(1)).alias("rows")).collect())

    def _new_contents(self, manifest) -> DataFrame:
        """All rows of the two partitions that a staged run replaces."""
        schema = _full_schema(self._schema_after(manifest))
        changed = self._read_staged(manifest.run_date, "changed", schema) if manifest.kind == "incremental" else None
        if changed is None:
            return self._read_staged(manifest.run_date, "rows", schema)
        of_run = F.col(OPENED_BY).eqNullSafe(F.lit(manifest.run_date))  # there if publishing was stopped half-way
        closed = self._staged_changes(manifest.run_date).where("stale").select(self.cfg.key)
        kept = self._read_data(schema).where(F.col(PARTITION_COLUMN).isNull() & ~of_run).join(closed, self.cfg.key, "left_anti")
        return kept.select(*schema.fieldNames()).unionByName(changed)

    def _publish(self, manifest):
        """Put the new rows in place and write the ledger row, with the files that now hold them."""
        self._write_data(self._new_contents(manifest))
        files = storage.partition_files(self.spark, self._data_folder())
        entry = manifest.asDict()
        entry["partitions"] = [(p.closing_month, *files[str(p.closing_month or NO_MONTH)], p.rows) for p in manifest.partitions]
        if manifest.kind == "replacement":
            entry["kind"] = "incremental" if self._has_run_before(manifest.run_date) else "first_load"
        self._write_ledger(self.spark.createDataFrame([tuple(entry.values())], LEDGER_SCHEMA).coalesce(1), manifest.run_date)
        self._drop_staged(manifest.run_date)
        return manifest

    def _has_run_before(self, run_date: dt.date) -> bool:
        return any(r.run_date < run_date for r in self.published())
