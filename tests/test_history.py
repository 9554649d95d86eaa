"""The change history: worked cases of the monthly step and the run protocol."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rollkeeper import storage
from rollkeeper.operators.schema import EmptySnapshotError, NewColumnsError
from rollkeeper.plans.history import HistoryStore
from rollkeeper.plans.named_history import NamedHistory

SCHEMA = ("VOTER_ID bigint, PARTY string, REGISTRATION_DATE date, PARTY_AFFILIATION_DATE date, "
          "EFFECTIVE_DATE date, VALID_FROM_DATE date, VALID_TO_DATE date")


def d(s):
    return dt.date.fromisoformat(s) if s else None


def snapshot(spark, rows):
    """rows: (key, party, latest action date) -> an enriched-shaped snapshot."""
    return spark.createDataFrame([(k, p, d(a), None, None, None, None) for k, p, a in rows], SCHEMA)


FIRST = [(1, "A", "2020-01-01"), (2, "A", "2020-01-01"), (3, "A", "2020-01-01"), (4, "A", "2020-01-01"),
         (6, None, "2020-01-01"), (7, "A", None), (9, "A", "2020-01-01"), (9, "B", "2020-01-01")]
SECOND = [(1, "A", "2020-01-01"), (2, "B", "2020-01-01"), (3, "B", "2023-03-10"), (5, "A", "2023-02-20"),
          (6, None, "2020-01-01"), (7, "B", None), (8, "A", "2020-01-01"), (8, "B", "2020-01-01"),
          (9, "A", "2020-01-01")]
EXPECTED = [
    (1, "A", "2020-01-01", None),
    (2, "A", "2020-01-01", "2023-03-01"), (2, "B", "2023-02-01", None),
    (3, "A", "2020-01-01", "2023-03-01"), (3, "B", "2023-03-10", None),
    (4, "A", "2020-01-01", "2023-03-01"),
    (5, "A", "2023-02-20", None),
    (6, None, "2020-01-01", None),
    (7, "A", None, "2023-03-01"), (7, "B", "2023-02-01", None),
    (8, "A", "2023-02-01", None), (8, "B", "2023-02-01", None),
    (9, "A", "2020-01-01", "2023-03-01"), (9, "B", "2020-01-01", "2023-03-01"), (9, "A", "2023-02-01", None),
]


def rows_of(store):
    return Counter((r.VOTER_ID, r.PARTY, r.VALID_FROM_DATE, r.VALID_TO_DATE) for r in store.read().collect())


def expected_rows(rows):
    return Counter((k, p, d(f), d(t)) for k, p, f, t in rows)


@pytest.fixture()
def store(spark, work_dir):
    s = HistoryStore(spark, f"{work_dir}/history")
    first = s.run(snapshot(spark, FIRST), dt.date(2023, 2, 15))
    assert first.outcome == "first_load" and first.added == len(FIRST)
    return s


def test_worked_cases(spark, store):
    report = store.run(snapshot(spark, SECOND), dt.date(2023, 3, 15))
    assert rows_of(store) == expected_rows(EXPECTED)
    assert (report.closed, report.added) == (6, 7)   # keys 2, 3, 4, 7 and both rows of 9 close
    assert report.open_after == sum(1 for r in EXPECTED if r[3] is None)
    assert report.total_after == len(EXPECTED)


def test_repeated_run_and_same_snapshot_change_nothing(spark, store):
    store.run(snapshot(spark, SECOND), dt.date(2023, 3, 15))
    before = rows_of(store)
    assert store.run(snapshot(spark, SECOND), dt.date(2023, 3, 15)).outcome == "skipped"
    again = store.run(snapshot(spark, SECOND), dt.date(2023, 3, 20))
    assert (again.closed, again.added) == (0, 0)
    assert rows_of(store) == before


def test_new_column_stops_before_any_write(spark, store):
    before = rows_of(store)
    wider = snapshot(spark, SECOND).withColumn("NEW_FIELD", F.lit("x"))
    with pytest.raises(NewColumnsError, match="NEW_FIELD"):
        store.run(wider, dt.date(2023, 3, 15))
    assert rows_of(store) == before
    assert [r.run_date for r in store.published()] == [dt.date(2023, 2, 15)]


def test_dropped_column_is_null_filled_and_versions_values(spark, store):
    narrower = snapshot(spark, FIRST).drop("PARTY")
    store.run(narrower, dt.date(2023, 3, 15))
    open_rows = store.open_rows().collect()
    assert all(r.PARTY is None for r in open_rows)
    closed_keys = {r.VOTER_ID for r in store.read().where(F.col("VALID_TO_DATE").isNotNull()).collect()}
    assert closed_keys == {1, 2, 3, 4, 7, 9}   # every key whose PARTY held a value


def test_empty_snapshot_is_refused(spark, store):
    with pytest.raises(EmptySnapshotError):
        store.run(snapshot(spark, []), dt.date(2023, 3, 15))


def test_second_run_in_a_month_keeps_rows_closed_by_the_first(spark, store):
    store.run(snapshot(spark, SECOND), dt.date(2023, 3, 15))
    closed_first = store.closed_in(dt.date(2023, 3, 1)).count()
    third = [r for r in SECOND if r[0] != 1]          # voter 1 leaves later in March
    store.run(snapshot(spark, third), dt.date(2023, 3, 28))
    assert store.closed_in(dt.date(2023, 3, 1)).count() == closed_first + 1
    store.run(snapshot(spark, SECOND), dt.date(2023, 4, 15))  # voter 1 returns in April
    assert store.closed_in(dt.date(2023, 3, 1)).count() == closed_first + 1
    assert store.read().where("VOTER_ID = 1 AND VALID_TO_DATE IS NULL").count() == 1


def test_resume_after_a_stop_between_staging_and_publishing(spark, work_dir):
    uninterrupted = HistoryStore(spark, f"{work_dir}/a")
    uninterrupted.run(snapshot(spark, FIRST), dt.date(2023, 2, 15))
    uninterrupted.run(snapshot(spark, SECOND), dt.date(2023, 3, 15))

    resumed = HistoryStore(spark, f"{work_dir}/b")
    resumed.run(snapshot(spark, FIRST), dt.date(2023, 2, 15))
    resumed.stage(snapshot(spark, SECOND), dt.date(2023, 3, 15))      # the job stops here
    assert rows_of(resumed) == Counter((k, p, d(a), None) for k, p, a in FIRST)
    # Restarted with the same inputs: the first run is skipped, the staged one published.
    assert resumed.run(snapshot(spark, FIRST), dt.date(2023, 2, 15)).outcome == "skipped"
    assert resumed.run(snapshot(spark, SECOND), dt.date(2023, 3, 15)).outcome == "resumed"
    assert rows_of(resumed) == rows_of(uninterrupted)


def test_null_key_fails(spark, work_dir):
    s = HistoryStore(spark, f"{work_dir}/nullkey")
    with pytest.raises(Exception, match="required"):
        s.run(snapshot(spark, [(None, "A", "2020-01-01")]), dt.date(2023, 2, 15))


# ---- replacing the last run --------------------------------------------------------------

MARCH, FAULTY = dt.date(2023, 3, 15), [(1, "X", "2020-01-01"), (4, "A", "2020-01-01"), (11, "A", "2023-03-02")]


def test_replaced_run_leaves_no_trace(spark, store, work_dir):
    store.run(snapshot(spark, FAULTY), MARCH)
    assert rows_of(store) != expected_rows(EXPECTED)
    report = store.replace(snapshot(spark, SECOND), MARCH, "2023-03-20")
    assert rows_of(store) == expected_rows(EXPECTED)
    assert (report.outcome, report.closed, report.added, report.total_after) == ("replaced", 6, 7, len(EXPECTED))
    assert [(r.run_date, r.publication) for r in store.published()] == [
        (dt.date(2023, 2, 15), dt.date(2023, 2, 15)), (MARCH, dt.date(2023, 3, 20))]
    assert store.replace(snapshot(spark, FAULTY), MARCH, "2023-03-20").outcome == "skipped"
    assert rows_of(store) == expected_rows(EXPECTED)
    assert not storage.exists(spark, f"{store.path}/_staging/2023-03-15")


def test_replacement_keeps_what_an_earlier_run_of_the_month_did(spark, store, work_dir):
    store.run(snapshot(spark, SECOND), dt.date(2023, 3, 10))
    expected = store.copy_to(f"{work_dir}/expected")
    expected.run(snapshot(spark, FIRST), MARCH)
    store.run(snapshot(spark, FAULTY), MARCH)
    store.replace(snapshot(spark, FIRST), MARCH, dt.date(2023, 3, 20))
    assert rows_of(store) == rows_of(expected)


def test_replacement_that_closes_nothing_empties_the_month(spark, store):
    store.run(snapshot(spark, FAULTY), MARCH)
    store.replace(snapshot(spark, FIRST), MARCH, "2023-03-20")
    assert rows_of(store) == expected_rows([(*r, None) for r in FIRST])
    assert store.closed_in(dt.date(2023, 3, 1)).count() == 0
    store.run(snapshot(spark, SECOND), dt.date(2023, 3, 28))  # the month's old files don't come back
    assert rows_of(store) == expected_rows(EXPECTED)


def test_refused_replacement_changes_nothing(spark, store):
    store.run(snapshot(spark, FAULTY), MARCH)
    before, runs = rows_of(store), store.published()
    with pytest.raises(EmptySnapshotError):
        store.replace(snapshot(spark, []), MARCH, "2023-03-20")
    with pytest.raises(NewColumnsError, match="NEW_FIELD"):
        store.replace(snapshot(spark, SECOND).withColumn("NEW_FIELD", F.lit("x")), MARCH, "2023-03-20")
    with pytest.raises(ValueError, match="only the last run"):
        store.replace(snapshot(spark, SECOND), dt.date(2023, 2, 15), "2023-03-20")
    assert rows_of(store) == before and store.published() == runs


def test_stopped_replacement_is_finished_by_the_next_run(spark, store):
    store.run(snapshot(spark, FAULTY), MARCH)
    runs = store.published()
    store._stage(snapshot(spark, SECOND), MARCH, runs[:-1], dt.date(2023, 3, 20), replaced=runs[-1])  # the job stops here
    report = HistoryStore(spark, store.path).run(snapshot(spark, SECOND), dt.date(2023, 3, 28))
    assert (report.closed, report.added) == (0, 0) and rows_of(store) == expected_rows(EXPECTED)


def test_widened_history_takes_new_columns(spark, store):
    wider = snapshot(spark, FIRST).withColumn("SUFFIX", F.when(F.col("VOTER_ID") == 2, "JR"))
    report = store.run(wider, MARCH, widen=True)
    assert (report.closed, report.added) == (1, 1)
    got = {(r.VOTER_ID, r.SUFFIX, r.VALID_TO_DATE) for r in store.read().where("VOTER_ID < 3").collect()}
    assert got == {(1, None, None), (2, None, dt.date(2023, 3, 1)), (2, "JR", None)}


def test_ledger_tells_files_and_rows_of_every_partition(spark, store):
    store.run(snapshot(spark, SECOND), MARCH)
    store.run(snapshot(spark, FIRST), dt.date(2023, 4, 15))
    for run in store.published():
        assert sum(p.rows for p in run.partitions) == run.total_after
        assert all(p.files >= 1 and p.bytes >= 1 for p in run.partitions)
    listed = storage.partition_files(spark, store.data_path)
    assert {str(p.closing_month or "__HIVE_DEFAULT_PARTITION__"): (p.files, p.bytes) for p in run.partitions} == listed
    counted = {r[0]: r[1] for r in store.read().groupBy("VALID_TO_DATE").count().collect()}
    assert {p.closing_month: p.rows for p in run.partitions} == counted


# ---- the history under a table name --------------------------------------------------------

def test_named_history(spark, work_dir):
    named = NamedHistory(spark, "register_history_test", location=work_dir)
    assert not named.exists()
    assert named.run(snapshot(spark, FIRST), dt.date(2023, 2, 15)).outcome == "first_load"
    staged = [t.name for t in spark.catalog.listTables() if "staged" in t.name]
    assert named.exists() and not staged
    again = NamedHistory(spark, "register_history_test", location=work_dir)
    assert again.run(snapshot(spark, SECOND), MARCH).outcome == "incremental"
    assert rows_of(named) == expected_rows(EXPECTED)
    again.run(snapshot(spark, [r for r in SECOND if r[0] != 1]), dt.date(2023, 3, 28))  # a second run in one month
    third = [(*r[:3], "2023-03-01") if r[0] == 1 else r for r in EXPECTED]
    assert rows_of(named) == expected_rows(third)
    assert again.run(snapshot(spark, FIRST), dt.date(2023, 3, 28)).outcome == "skipped"
    with pytest.raises(NewColumnsError):
        again.run(snapshot(spark, SECOND).withColumn("NEW_FIELD", F.lit("x")), dt.date(2023, 4, 15))
    with pytest.raises(EmptySnapshotError):
        again.run(snapshot(spark, []), dt.date(2023, 4, 15))
    assert not [t.name for t in spark.catalog.listTables() if "staged" in t.name]
    assert spark.table("register_history_test").where("valid_to_month IS NULL").count() == again.open_rows().count()
    assert rows_of(named) == expected_rows(third)
    again.run(snapshot(spark, FIRST), dt.date(2023, 4, 15))  # March's versions stay
    assert again.closed_in(dt.date(2023, 3, 1)).count() == sum(r[3] is not None for r in third)
    assert [r.run_date.month for r in again.published()] == [2, 3, 3, 4]


def test_a_table_that_is_no_history_is_left_alone(spark, work_dir):
    spark.range(3).write.option("path", f"{work_dir}/other").saveAsTable("other_table_test")
    with pytest.raises(ValueError, match="no change history"):
        NamedHistory(spark, "other_table_test", location=work_dir).run(snapshot(spark, FIRST), MARCH)
    assert spark.table("other_table_test").count() == 3


def test_storing_by_month_sorts_no_rows(spark, store):
    name, seen = "spark.sql.maxConcurrentOutputFileWriters", []
    before, write = spark.conf.get(name), storage.writer
    rows = store._stored()
    with storage.unsorted_partitions(spark):
        seen.append(spark.conf.get(name))
        write(rows).partitionBy("valid_to_month").parquet(f"{store.path}-copy")
    assert int(seen[0]) > 0 and spark.conf.get(name) == before
    assert spark.read.parquet(f"{store.path}-copy").count() == len(FIRST)


@pytest.mark.parametrize("broadcast_keys", [0, 100])
def test_many_changed_keys_give_the_same_history(spark, store, monkeypatch, broadcast_keys):
    monkeypatch.setattr("rollkeeper.plans.history.BROADCAST_KEYS", broadcast_keys)
    test_worked_cases(spark, store)


def test_run_stopped_between_two_partitions_is_published_again(spark, store):
    """A job that stops while it publishes may leave the new open versions beside the old closing month."""
    manifest = store.stage(snapshot(spark, SECOND), MARCH)
    staged = storage.list_names(spark, f"{store.path}/_staging/2023-03-15")
    assert "changed" in staged and "rows" not in staged  # versions that stay open are not staged
    contents = store._new_contents(manifest)
    store._write_data(contents.where("valid_to_month IS NULL"))
    report = HistoryStore(spark, store.path).run(snapshot(spark, SECOND), MARCH)
    assert report.outcome == "resumed" and rows_of(store) == expected_rows(EXPECTED)
    assert report.open_after == store.open_rows().count() and report.total_after == len(EXPECTED)


def test_stored_snapshot_is_not_copied(spark, store, work_dir):
    second = storage.stored(snapshot(spark, SECOND), f"{work_dir}/second")
    store._stage(second, MARCH, store.published(), MARCH, stored=True)
    assert "incoming" not in storage.list_names(spark, f"{store.path}/_staging/2023-03-15")
    assert store.run(second, MARCH, stored=True).outcome == "resumed" and rows_of(store) == expected_rows(EXPECTED)
