"""End-to-end pipelines: files to typed snapshot, snapshot to history.

* ``typed_extracts``      landed text extracts -> typed rows
* ``load_delivery``       zipped delivery -> typed snapshot (+ quarantine)
* ``enriched_extracts``   every extract enriched in one pass, materialised
* ``enriched_delivery``   the delivery loaded and enriched, materialised
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rollkeeper import storage
from rollkeeper.config import DEFAULT_CONFIG, RegisterConfig
from rollkeeper.functions.cleaning import coerce_by_name, is_missing
from rollkeeper.operators.enrich import enrich_snapshot
from rollkeeper.sources import landed, tables
from rollkeeper.sources.archives import ParsedParts, collect_headers, parse_parts, register_lines

PROVENANCE = ("archive_name", "member_name", "line_no")

#: An archive is one value of many megabytes.  In batches of Spark's usual size a task would hold thousands at once.
ONE_ARCHIVE_AT_A_TIME = {"spark.sql.parquet.columnarReaderBatchSize": "8", "spark.sql.execution.arrow.maxRecordsPerBatch": "1"}


def drop_missing_keys(rows: DataFrame, cfg: RegisterConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rows whose key cell is present (not null, not a missing token), as text."""
    return rows.where(~is_missing(F.col(cfg.key), cfg.missing_tokens))


def typed_extracts(raw: DataFrame, cfg: RegisterConfig = DEFAULT_CONFIG) -> DataFrame:
    """Landed extracts with keyless rows dropped and every column typed by name."""
    return coerce_by_name(drop_missing_keys(tables.spread(raw), cfg), cfg)


def extract(typed: DataFrame, extracted_on: dt.date | str) -> DataFrame:
    """One extract's rows, without the extract date."""
    return typed.where(F.col("extracted_on") == F.lit(extracted_on).cast("date")).drop("extracted_on")


def extract_dates(raw: DataFrame) -> list[dt.date]:
    """The extract dates present (one per month: a short list)."""
    return sorted(r[0] for r in raw.select("extracted_on").distinct().collect())


# ---- deliveries ----------------------------------------------------------------

@dataclass
class LoadedDelivery:
    """A delivery turned into rows, with its work tables."""

    parts: ParsedParts
    text_rows: DataFrame      # stacked text with provenance, keyless rows included
    rows: DataFrame           # typed, keyless rows dropped, with provenance
    snapshot: DataFrame       # typed, public columns only
    quarantined: DataFrame

    @property
    def columns(self) -> list[str]:
        return self.parts.columns


def land_register_lines(deliveries: DataFrame, work_dir: str, cfg: RegisterConfig = DEFAULT_CONFIG,
                        multiline: bool = False) -> DataFrame:
    """Expand and decode the register members once, into a work table; every
    later step (headers, parsing, quarantine) reads that table."""
    path = f"{work_dir}/lines"
    with storage.settings(deliveries.sparkSession, ONE_ARCHIVE_AT_A_TIME):
        storage.compact_writer(register_lines(deliveries, cfg, multiline)).parquet(path)
    return deliveries.sparkSession.read.parquet(path)


def load_delivery(deliveries: DataFrame, work_dir: str, cfg: RegisterConfig = DEFAULT_CONFIG,
                  lines: DataFrame | None = None, columns: Iterable[str] | None = None,
                  multiline: bool = False, store_text: bool = True) -> LoadedDelivery:
    """Zipped delivery -> typed register snapshot.

    Members are selected by the file-name token, decoded from code page 437,
    stacked by header name; over-long lines are quarantined, keyless lines
    dropped, and every column typed by name.  A key that is present but not
    an integer fails the job.  ``columns`` limits what is stored and typed to
    those columns and the key.  With ``multiline``, quoted fields may hold line breaks.
    Without ``store_text``, lines are parsed and typed in one go: for a snapshot that is read once.
    """
    lines = lines if lines is not None else land_register_lines(deliveries, work_dir, cfg, multiline)
    parts = parse_parts(lines, collect_headers(lines), multiline)
    # Unless the snapshot is used only once, the stacked text is stored: typing then runs as
    # its own stage, and every use of the snapshot starts from columnar text.
    wanted = set(parts.columns if columns is None else columns) | {cfg.key}
    text_rows = parts.rows.select(*PROVENANCE, *[c for c in parts.columns if c in wanted])
    if store_text:
        text_rows = storage.stored(text_rows, f"{work_dir}/stacked", storage.compact_writer)
    rows = coerce_by_name(drop_missing_keys(text_rows, cfg), cfg, require_key=True, passthrough=PROVENANCE)
    snapshot = rows.drop(*PROVENANCE)
    return LoadedDelivery(parts, text_rows, rows, snapshot, parts.quarantined)


def write_delivery(loaded: LoadedDelivery, work_dir: str, enrich: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Store the typed snapshot (as ``enrich`` completes it, if given) and the quarantined lines side by side,
    with a one-row ``load_report`` (rows loaded, over-long lines skipped) next
    to them; returns the stored snapshot.
    Nothing is kept if a key fails to parse (the write job aborts)."""
    spark = loaded.snapshot.sparkSession
    seen = Observation("delivery_load")
    snapshot = loaded.snapshot.observe(seen, F.count(F.lit(1)).alias("rows"))
    with storage.compiled_methods(spark):
        storage.compact_writer(enrich(snapshot) if enrich else snapshot).parquet(f"{work_dir}/snapshot")
    quarantine = Observation("delivery_quarantine")
    (loaded.quarantined.observe(quarantine, F.count(F.lit(1)).alias("lines"))
     .write.mode("overwrite").parquet(f"{work_dir}/quarantine"))
    storage.store_report(spark, f"{work_dir}/load_report",
                         {"rows_loaded": seen.get["rows"], "overlong_lines": quarantine.get["lines"]})
    return spark.read.parquet(f"{work_dir}/snapshot")


def enrich_landed_files(spark: SparkSession, folder: str, surname_file: str, votes: DataFrame, run_year: int,
                        work_dir: str | None = None, cfg: RegisterConfig = DEFAULT_CONFIG) -> DataFrame:
    """The enriched register snapshot from files as they were received: zip archives and
    loose text parts anywhere below ``folder``, and the surname list as a text file.
    Skipped and loaded rows are counted in the work folder's ``load_report``."""
    work = work_dir or storage.new_work_dir(spark, "landed-files")
    snapshot = write_delivery(load_delivery(landed.received_files(spark, folder), work, cfg), work)
    return enrich_snapshot(snapshot, votes, landed.surname_list(spark, surname_file), run_year, cfg)


# ---- enrichment and history ------------------------------------------------------------

def enriched_extracts(spark: SparkSession, data_dir: str, work_dir: str, dates: list[dt.date],
                      cfg: RegisterConfig = DEFAULT_CONFIG) -> DataFrame:
    """The extracts of these dates typed and enriched in one pass (run year = extract
    year), stored partitioned by extract date so each monthly step reads
    only its own month."""
    typed = typed_extracts(tables.extracts(spark, data_dir).where(F.col("extracted_on").isin(dates)), cfg)
    enriched = enrich_snapshot(typed, tables.votes(spark, data_dir), tables.surname_stats(spark, data_dir),
                               F.year("extracted_on"), cfg, keep=("extracted_on",))
    path = f"{work_dir}/enriched_extracts"
    with storage.unsorted_partitions(spark), storage.compiled_methods(spark):
        storage.compact_writer(enriched).partitionBy("extracted_on").parquet(path)
    return spark.read.parquet(path)


def enriched_delivery(spark: SparkSession, data_dir: str, work_dir: str, run_year: int,
                      cfg: RegisterConfig = DEFAULT_CONFIG, deliveries: DataFrame | None = None) -> DataFrame:
    """These archives (by default those of ``roll_deliveries``) loaded, enriched and stored in that form alone."""
    loaded = load_delivery(tables.deliveries(spark, data_dir) if deliveries is None else deliveries, work_dir, cfg,
                           store_text=False)
    votes, surnames = tables.votes(spark, data_dir), tables.surname_stats(spark, data_dir)
    return write_delivery(loaded, work_dir, lambda snapshot: enrich_snapshot(snapshot, votes, surnames, run_year, cfg))
