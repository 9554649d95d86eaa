"""Jobs that build or read the register change history.

The schedule: the landed extracts in date order (the first a first load),
then the delivery at its run date, then further publications.  Reports over the
history read the stored table; within one Spark session a data folder's history is
built once and then read, until a file of the input tables changes.  A longer
history starts from a copy of the longest one already built.
"""

from __future__ import annotations

import datetime as dt
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollkeeper import storage
from rollkeeper.config import DEFAULT_CONFIG, VALID_FROM, VALID_TO
from rollkeeper.functions.dates import as_date
from rollkeeper.operators import scd2
from rollkeeper.operators.enrich import enrich_snapshot
from rollkeeper.operators.schema import align_to_target, new_columns, reject_new_columns
from rollkeeper.operators.versions import version_steps
from rollkeeper.plans.delivery import DELIVERY_DATE
from rollkeeper.plans.history import HistoryStore, RunReport
from rollkeeper.plans.named_history import NamedHistory
from rollkeeper.plans.pipelines import (
    enriched_delivery, enriched_extracts, extract, extract_dates, typed_extracts)
from rollkeeper.sources import tables
from rollkeeper.sources.archives import collect_headers, header_lines, stacked_columns

CFG = DEFAULT_CONFIG
RUN_YEAR = 2023

_built: dict[tuple, HistoryStore] = {}
_lock = threading.Lock()


def extract_runs(spark: SparkSession, data_dir: str) -> list[dt.date]:
    """The run dates of the landed extracts, oldest first."""
    return sorted(extract_dates(tables.extracts(spark, data_dir)))


def build_history(spark: SparkSession, data_dir: str, extracts: list[dt.date], delivery_date: dt.date | None = None,
                  history_path: str | None = None) -> tuple[HistoryStore, list[RunReport]]:
    """Fold the extracts of these dates, and the delivery as of ``delivery_date``,
    into the history at ``history_path`` (a new one by default), in date order.

    Runs the history already has are skipped, and so are extracts older than its
    last run; a staged run is published again.  So a stopped build resumes, and
    an existing history is updated instead of built anew."""
    work = storage.new_work_dir(spark, "history")
    store = HistoryStore(spark, history_path or f"{work}/history", CFG)
    done = [r.run_date for r in store.published()]
    pending = [d for d in extracts if not done or d > max(done)]
    enriched = enriched_extracts(spark, data_dir, work, pending, CFG) if pending else None
    reports = []
    for d in sorted({*pending, *([delivery_date] if delivery_date else [])}):
        if d == delivery_date:
            snapshot = enriched_delivery(spark, data_dir, work, d.year, CFG) if d not in done else None
            reports.append(store.run(snapshot, d, stored=True))
        else:
            reports.append(store.run(extract(enriched, d), d, stored=True))
    return store, reports


def history(spark: SparkSession, data_dir: str, extracts: list[dt.date], delivery_date: dt.date | None = None) -> HistoryStore:
    """The history after these runs, for reports.  A session builds it once for
    as long as the files of its input tables stay the same."""
    inputs = _input_state(spark, data_dir, tables.EXTRACTS, tables.DELIVERIES, tables.VOTES, tables.SURNAMES)
    with _lock:
        if (inputs, tuple(extracts), delivery_date) not in _built:
            shorter = [runs for state, runs, delivered in _built
                       if state == inputs and runs and not delivered and runs == tuple(extracts[:len(runs)])]
            path = None
            if shorter:
                path = f"{storage.new_work_dir(spark, 'history')}/history"
                _built[inputs, max(shorter, key=len), None].copy_to(path)
            _built[inputs, tuple(extracts), delivery_date] = build_history(spark, data_dir, extracts, delivery_date, path)[0]
        return _built[inputs, tuple(extracts), delivery_date]


def _input_state(spark: SparkSession, data_dir: str, *names: str) -> tuple:
    return spark.sparkContext.applicationId, *(storage.file_state(spark, tables.table_path(data_dir, n)) for n in names)


# ---- building the history -------------------------------------------------------------

def enrich_register_snapshot(spark: SparkSession, data_dir: str, extracted_on=dt.date(2023, 3, 6)) -> DataFrame:
    """One typed extract with turnout scores, age band, surname class and
    empty validity dates."""
    e = as_date(extracted_on)
    rows = extract(typed_extracts(tables.extracts(spark, data_dir), CFG), e)
    return enrich_snapshot(rows, tables.votes(spark, data_dir), tables.surname_stats(spark, data_dir), e.year, CFG)


def scd2_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """History created from the first extract: every row opens a version."""
    return history(spark, data_dir, extract_runs(spark, data_dir)[:1]).read()


def scd2_apply_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """History after the first extract and the second applied to it."""
    return history(spark, data_dir, extract_runs(spark, data_dir)[:2]).read()


def score_band_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open and closed versions per turnout score and age band after two runs."""
    h = history(spark, data_dir, extract_runs(spark, data_dir)[:2]).read()
    state = F.when(F.col(VALID_TO).isNull(), "open").otherwise("closed")
    return h.groupBy(state.alias("state"), "PVG", "AGE_RANGE").agg(F.count(F.lit(1)).alias("versions"))


def scd2_replay_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """History backfilled from every landed extract in date order."""
    return history(spark, data_dir, extract_runs(spark, data_dir)).read()


def register_history_run(spark: SparkSession, data_dir: str, run_date: dt.date = DELIVERY_DATE,
                         history_path: str | None = None) -> DataFrame:
    """The monthly run: fold the delivery, as of ``run_date``, into the change
    history at ``history_path``, after any older extract it still lacks.  Without
    a path, the history is built from the landed extracts first."""
    extracts = [d for d in extract_runs(spark, data_dir) if d < run_date]
    if history_path is None:
        return history(spark, data_dir, extracts, run_date).read()
    return build_history(spark, data_dir, extracts, run_date, history_path)[0].read()


def scd2_resume_after_stop(spark: SparkSession, data_dir: str, history_path: str | None = None) -> DataFrame:
    """All runs through the restartable protocol.  Called again with the same
    ``history_path`` after a stop, it skips published runs and publishes staged
    ones, and ends with the history of an uninterrupted run."""
    extracts = [d for d in extract_runs(spark, data_dir) if d < DELIVERY_DATE]
    return build_history(spark, data_dir, extracts, DELIVERY_DATE, history_path)[0].read()


# ---- further publications --------------------------------------------------------------

def enriched_publication(spark: SparkSession, data_dir: str, published_on: dt.date, run_year: int) -> DataFrame:
    """One further publication of the register, loaded and enriched like a delivery."""
    work = storage.new_work_dir(spark, f"publication-{published_on}")
    return enriched_delivery(spark, data_dir, work, run_year, CFG, tables.later_deliveries(spark, data_dir, published_on))


def apply_publications(spark: SparkSession, data_dir: str, store: HistoryStore, until: dt.date | None = None) -> list[RunReport]:
    """Fold every further publication (up to ``until``) that no run has applied yet into
    the history, oldest first, each at its own date.  Repeating it changes nothing."""
    applied = {r.publication or r.run_date for r in store.published()}
    pending = [p for p in tables.later_publications(spark, data_dir) if p not in applied and (until is None or p <= until)]
    return [store.run(enriched_publication(spark, data_dir, p, p.year), p, stored=True) for p in pending]


def stored_history(spark: SparkSession, data_dir: str, history_path: str | None = None) -> HistoryStore:
    """The history at ``history_path``, first built up to the delivery if there is none;
    without a path, a copy that the caller may change."""
    if history_path is None:
        return _full(spark, data_dir).copy_to(f"{storage.new_work_dir(spark, 'history')}/history")
    store = HistoryStore(spark, history_path, CFG)
    if not store.exists():
        store = _full(spark, data_dir).copy_to(history_path)
    return store


def _caught_up(spark: SparkSession, data_dir: str) -> HistoryStore:
    """A history with every publication applied, built once a session like ``history``."""
    inputs = _input_state(spark, data_dir, tables.EXTRACTS, tables.DELIVERIES, tables.VOTES, tables.SURNAMES, tables.LATER_DELIVERIES)
    if (inputs, None, None) not in _built:
        store = stored_history(spark, data_dir)
        apply_publications(spark, data_dir, store)
        _built[inputs, None, None] = store
    return _built[inputs, None, None]


def history_catch_up(spark: SparkSession, data_dir: str, history_path: str | None = None, until: dt.date | None = None) -> DataFrame:
    """The change history after every publication not yet applied (up to ``until``).

    With ``history_path`` the history stored there is updated in place: late
    deliveries are folded in by date, and what its ledger already has is skipped, also
    after a stop.  Without, the result is that of a fresh history."""
    if history_path is None and until is None:
        return _caught_up(spark, data_dir).read()
    store = stored_history(spark, data_dir, history_path)
    apply_publications(spark, data_dir, store, until)
    return store.read()


def history_replace_month(spark: SparkSession, data_dir: str, run_date: dt.date = DELIVERY_DATE,
                          publication: dt.date = dt.date(2023, 4, 24), history_path: str | None = None) -> DataFrame:
    """The change history after the last run, of ``run_date``, was replaced by a corrected
    publication, as if the faulty delivery had never reached it."""
    store = stored_history(spark, data_dir, history_path)
    store.replace(enriched_publication(spark, data_dir, publication, run_date.year), run_date, publication, stored=True)
    return store.read()


def widen_history(spark: SparkSession, data_dir: str, history_path: str, run_date: dt.date = DELIVERY_DATE) -> DataFrame:
    """The history stored at ``history_path`` after the delivery of ``run_date``, whose new columns it takes in.

    The columns are empty in every version stored before; a voter with a value in one gets a
    new version.  The run's log names them.  Calling it again changes nothing."""
    store = HistoryStore(spark, history_path, CFG)
    if all(r.run_date != run_date for r in store.published()):
        work = storage.new_work_dir(spark, "widened")
        store.run(enriched_delivery(spark, data_dir, work, run_date.year, CFG), run_date, widen=True, stored=True)
    return store.read()


def named_history_table(spark: SparkSession, data_dir: str, table: str | None = None,
                        installed: dt.date = dt.date(2023, 3, 1)) -> DataFrame:
    """The monthly service on a fresh installation: the history under a table name, created by the
    first extract since ``installed`` and updated by the delivery and every further publication.

    Called again with the same ``table`` it applies only what is new.  Without a name, a new
    table in a work folder is used."""
    location = None if table else storage.new_work_dir(spark, "named-history")
    store = NamedHistory(spark, table or f"register_history_{location[-12:]}", CFG, location)
    work = storage.new_work_dir(spark, "installation")
    done = {r.run_date for r in store.published()}
    pending = [d for d in extract_runs(spark, data_dir) if installed <= d < DELIVERY_DATE and d not in done]
    if pending:
        enriched = enriched_extracts(spark, data_dir, work, pending, CFG)
        for d in pending:
            store.run(extract(enriched, d), d, stored=True)
    if DELIVERY_DATE not in done:
        store.run(enriched_delivery(spark, data_dir, work, DELIVERY_DATE.year, CFG), DELIVERY_DATE, stored=True)
    apply_publications(spark, data_dir, store)
    return store.read()


# ---- the monthly step in detail ---------------------------------------------------------

def _incoming(spark: SparkSession, data_dir: str) -> tuple[HistoryStore, DataFrame]:
    """The backfilled history and the delivery enriched, aligned to the
    history and dated for the delivery run."""
    store = history(spark, data_dir, extract_runs(spark, data_dir))
    work = storage.new_work_dir(spark, "incoming")
    snapshot = enriched_delivery(spark, data_dir, work, RUN_YEAR, CFG)
    schema = store.schema()
    reject_new_columns(snapshot.columns, schema.fieldNames())
    return store, scd2.with_run_dates(align_to_target(snapshot, schema), DELIVERY_DATE, CFG)


def stale_payload_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Voters whose open version the delivery no longer matches, with their open rows."""
    store, incoming = _incoming(spark, data_dir)
    return scd2.stale_payload_keys(store.open_rows(), incoming, CFG.key)


def new_payload_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery rows the monthly step inserts."""
    store, incoming = _incoming(spark, data_dir)
    return scd2.new_payload_rows(store.open_rows(), incoming, CFG.key)


def reject_new_columns_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered columns (with the derived ones) that the history lacks."""
    store = history(spark, data_dir, extract_runs(spark, data_dir))
    delivered = stacked_columns(collect_headers(header_lines(tables.deliveries(spark, data_dir), CFG)))
    incoming = [*delivered, *CFG.derived_columns, VALID_FROM, VALID_TO]
    extra = new_columns(incoming, store.schema().fieldNames())
    return spark.createDataFrame([(c,) for c in extra], "column_name string")


def align_to_target_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enriched delivery in the history's column order and types,
    null-filling history columns it lacks."""
    store = history(spark, data_dir, extract_runs(spark, data_dir))
    work = storage.new_work_dir(spark, "align")
    snapshot = enriched_delivery(spark, data_dir, work, RUN_YEAR, CFG)
    schema = store.schema()
    reject_new_columns(snapshot.columns, schema.fieldNames())
    return align_to_target(snapshot, schema)


# ---- reports over the history ------------------------------------------------------------

def _full(spark: SparkSession, data_dir: str) -> HistoryStore:
    return history(spark, data_dir, [d for d in extract_runs(spark, data_dir) if d < DELIVERY_DATE], DELIVERY_DATE)


def open_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The open versions; reads only the open partition."""
    return _full(spark, data_dir).open_rows()


def register_as_of_date(spark: SparkSession, data_dir: str, day=dt.date(2023, 2, 15)) -> DataFrame:
    """Versions valid on ``day`` (started on or before it, not ended by it)."""
    d = F.lit(as_date(day))
    h = _full(spark, data_dir).read()
    return h.where((F.col(VALID_FROM).isNull() | (F.col(VALID_FROM) <= d))
                   & (F.col(VALID_TO).isNull() | (F.col(VALID_TO) > d)))


def monthly_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: versions closed and added, rows open and stored afterwards,
    as recorded in the ledger when each run published."""
    return _full(spark, data_dir).ledger().select("run_date", "closed", "added", "open_after", "total_after")


def history_compaction_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and closing month: the files, bytes and rows that the history held after the run, as
    recorded when it published.  Many small files in the open partition call for compaction."""
    held = _caught_up(spark, data_dir).ledger().select("run_date", F.explode("partitions").alias("p"))
    return held.select("run_date", "p.closing_month", "p.files", "p.bytes", "p.rows")


def voter_version_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per voter, the steps of the change history and the columns that changed at each."""
    return version_steps(_full(spark, data_dir).read(), CFG.key)


def history_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Voters with several open versions or a version ending before it starts."""
    h = _full(spark, data_dir).read()
    inverted = F.col(VALID_FROM).isNotNull() & F.col(VALID_TO).isNotNull() & (F.col(VALID_TO) < F.col(VALID_FROM))
    return (h.groupBy(CFG.key)
            .agg(F.count(F.lit(1)).alias("versions"), F.count(F.when(F.col(VALID_TO).isNull(), 1)).alias("open_versions"),
                 F.count(F.when(inverted, 1)).alias("inverted"))
            .where((F.col("open_versions") > 1) | (F.col("inverted") > 0)))


def precinct_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per precinct over the open versions: voters, active, party split and
    the mean general turnout score."""
    rows = _full(spark, data_dir).open_rows()
    per_voter = (rows.groupBy("PRECINCT_NAME", CFG.key)
                 .agg(F.bool_or(F.col("VOTER_STATUS") == "Active").alias("active"),
                      *[F.bool_or(F.col("PARTY") == p).alias(p.lower()) for p in ("DEM", "REP", "UAF")],
                      F.sum(F.regexp_extract("PVG", r"^PVG([0-9]+)$", 1).cast("double")).alias("pvg_sum"),
                      F.count(F.lit(1)).alias("n")))
    return (per_voter.groupBy("PRECINCT_NAME")
            .agg(F.count(F.lit(1)).alias("voters"),
                 *[F.count(F.when(F.col(c), 1)).alias(c) for c in ("active", "dem", "rep", "uaf")],
                 (F.sum("pvg_sum") / F.sum("n")).alias("mean_pvg")))
