"""Type-2 slowly changing dimension over register snapshots.

One row per version of a voter.  A version is *open* while VALID_TO_DATE is
null; its *payload* is every column but the two validity dates (the key
included).  A monthly step with open rows O and snapshot rows N:

1. K = keys having an open payload that equals no payload of N (changed or
   removed voters).  Every open row of a key in K closes on the first day of
   the run's month.
2. O' = the open rows still open.
3. A = keys having a payload in N that equals no payload of O'.  Every
   snapshot row of a key in A is inserted, as often as it occurs.

Payloads compare with nulls equal.  Because all three steps are per key,
they reduce to per-key flags computed by two aggregations over payload
fingerprints, with no join on payload columns:

* stale(k)   = some open payload of k is absent from N
* unseen(k)  = some snapshot payload of k is absent from O
* present(k) = k has snapshot rows
* add(k)     = present(k) if stale(k) else unseen(k)

(if k is stale, O' holds nothing of k, so every snapshot payload is new).
A fingerprint is SHA-256 of the lengths of a row's values, nulls marked, and
the values as text.  That tells any two payloads apart, so equal fingerprints mean
equal payloads (up to a SHA-256 collision).  Only (key, fingerprint, side) rows are shuffled for the
decision; partial aggregation collapses repeated rows map-side, and the
payloads of one hot key spread over tasks by fingerprint.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollkeeper.config import DEFAULT_CONFIG, VALID_FROM, VALID_TO, VALIDITY_COLUMNS, RegisterConfig
from rollkeeper.functions.dates import closing_date, latest_action, valid_from_floor

PARTITION_COLUMN = "valid_to_month"
#: Stored beside every version: the runs that opened and closed it.
OPENED_BY, CLOSED_BY = "opened_by_run", "closed_by_run"
STORE_COLUMNS = (OPENED_BY, CLOSED_BY, PARTITION_COLUMN)


def payload_columns(columns: Iterable[str]) -> list[str]:
    return [c for c in columns if c not in VALIDITY_COLUMNS and c not in STORE_COLUMNS]


def payload_fingerprint(columns: Iterable[str]) -> Column:
    """SHA-256 of the payload (binary, 32 bytes): the length of every value, or - for a null, then the values as text."""
    values = [F.col(c).cast("string") for c in columns]
    lengths = [F.coalesce(F.octet_length(v).cast("string"), F.lit("-")) for v in values]
    return F.unhex(F.sha2(F.concat(F.concat_ws(",", *lengths), F.lit(":"), F.concat_ws("", *values)), 256))


def change_flags(open_rows: DataFrame, snapshot: DataFrame, key: str = DEFAULT_CONFIG.key) -> DataFrame:
    """Per key of O or N: stale, add (see module doc)."""
    cols = payload_columns(snapshot.columns)
    o = open_rows.select(key, payload_fingerprint(cols).alias("fp"),
                         F.lit(True).alias("in_o"), F.lit(False).alias("in_n"))
    n = snapshot.select(key, payload_fingerprint(cols).alias("fp"),
                        F.lit(False).alias("in_o"), F.lit(True).alias("in_n"))
    per_payload = (o.unionByName(n)
                   .groupBy(key, "fp")
                   .agg(F.bool_or("in_o").alias("in_o"), F.bool_or("in_n").alias("in_n")))
    per_key = (per_payload.groupBy(key)
               .agg(F.bool_or(F.col("in_o") & ~F.col("in_n")).alias("stale"),
                    F.bool_or(F.col("in_n") & ~F.col("in_o")).alias("unseen"),
                    F.bool_or("in_n").alias("present")))
    return per_key.select(
        key, "stale",
        F.when(F.col("stale"), F.col("present")).otherwise(F.col("unseen")).alias("add"))


def stale_keys(open_rows: DataFrame, snapshot: DataFrame, key: str = DEFAULT_CONFIG.key) -> DataFrame:
    return change_flags(open_rows, snapshot, key).where("stale").select(key)


def stale_payload_keys(open_rows: DataFrame, snapshot: DataFrame, key: str = DEFAULT_CONFIG.key) -> DataFrame:
    """Keys whose open versions the step closes, with how many open rows each has."""
    return (open_rows.join(stale_keys(open_rows, snapshot, key), key, "left_semi")
            .groupBy(key).agg(F.count(F.lit(1)).alias("open_rows")))


def new_payload_rows(open_rows: DataFrame, snapshot: DataFrame, key: str = DEFAULT_CONFIG.key) -> DataFrame:
    """Snapshot rows the step inserts (new, changed, returning or reverted voters)."""
    adds = change_flags(open_rows, snapshot, key).where("add").select(key)
    return snapshot.join(adds, key, "left_semi")


def with_first_load_dates(snapshot: DataFrame, cfg: RegisterConfig = DEFAULT_CONFIG) -> DataFrame:
    """First load: a version starts at the latest action date, with no floor."""
    return (snapshot.withColumn(VALID_FROM, latest_action(cfg.action_date_columns))
            .withColumn(VALID_TO, F.lit(None).cast("date")))


def with_run_dates(snapshot: DataFrame, run_date: dt.date, cfg: RegisterConfig = DEFAULT_CONFIG) -> DataFrame:
    """Later runs: the latest action date, raised to at least the first of
    the month holding (run date - 30 days); that floor when all are null."""
    floor = valid_from_floor(run_date, cfg.valid_from_lookback_days)
    start = F.greatest(latest_action(cfg.action_date_columns), F.lit(floor))
    return snapshot.withColumn(VALID_FROM, start).withColumn(VALID_TO, F.lit(None).cast("date"))


@dataclass
class StepResult:
    """The rows a step writes: the new open set and the closing month, with
    a ``_change`` column ('kept', 'closed', 'added', 'earlier')."""

    rows: DataFrame
    closing_month: dt.date


def changes(flags: DataFrame) -> DataFrame:
    """The flags of the keys that the step changes."""
    return flags.where(F.col("stale") | F.col("add"))


def apply_step(open_rows: DataFrame, snapshot: DataFrame, run_date: dt.date,
               closed_this_month: DataFrame | None = None,
               key: str = DEFAULT_CONFIG.key, flags: DataFrame | None = None) -> StepResult:
    """Fold a dated snapshot (VALID_FROM_DATE already set) into the open rows.

    Returns every row of the two partitions the step touches: the open
    partition (kept and added rows) and the closing month (rows closed now,
    plus ``closed_this_month``, those an earlier run this month closed).
    ``flags``: the ``changes`` of these rows, if they have been worked out already.
    """
    close = closing_date(run_date)
    flags = change_flags(open_rows, snapshot, key) if flags is None else flags
    stale = flags.where("stale").select(key, F.lit(True).alias("_stale"))
    adds = flags.where("add").select(key)
    columns = open_rows.columns
    marked = (open_rows.join(stale, key, "left")
              .select(*[F.when(F.col("_stale"), F.lit(close)).alias(VALID_TO) if c == VALID_TO else F.col(c)
                        for c in columns],
                      F.when(F.col("_stale"), F.lit("closed")).otherwise(F.lit("kept")).alias("_change")))
    added = (snapshot.join(adds, key, "left_semi")
             .select(*columns, F.lit("added").alias("_change")))
    rows = marked.unionByName(added)
    if closed_this_month is not None:
        rows = rows.unionByName(closed_this_month.select(*columns, F.lit("earlier").alias("_change")))
    return StepResult(rows.withColumn(PARTITION_COLUMN, F.trunc(VALID_TO, "month")), close)
