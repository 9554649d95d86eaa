"""Tables that grow: folders of part files, new months, corrected data and restarts."""

from __future__ import annotations

import datetime as dt
import zipfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rollkeeper import storage
from rollkeeper.functions.cleaning import coerce_float_text
from rollkeeper.plans import histories, register
from rollkeeper.sources import tables
from rollkeeper.streaming import ballots, register as register_stream


def rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def landed(spark, test_data_root):
    """The small tables, stored as folders of several files."""
    source, target = f"{test_data_root}/sf0.001", storage.new_work_dir(spark, "landed")
    for name in (tables.EXTRACTS, tables.DELIVERIES, tables.VOTES, tables.SURNAMES):
        tables.read_table(spark, source, name).repartition(3).write.parquet(tables.table_path(target, name))
    return source, target


def test_streams_read_tables_stored_as_folders(spark, landed, work_dir):
    source, target = landed
    counts = ballots.stream_ballots_by_load_window(spark, target, work_dir)
    assert rows(counts) == rows(ballots.stream_ballots_by_load_window(spark, source))
    assert counts.agg(F.sum("ballots")).first()[0] == tables.votes(spark, source).count()
    # A restart in the same folder finds nothing new; a ballot that lands later is added once.
    assert rows(ballots.stream_ballots_by_load_window(spark, target, work_dir)) == rows(counts)
    last = tables.votes(spark, target).orderBy(F.desc("LOADED_AT")).limit(1)
    last.write.mode("append").parquet(tables.table_path(target, tables.VOTES))
    more = ballots.stream_ballots_by_load_window(spark, target, work_dir).agg(F.sum("ballots")).first()[0]
    assert more == tables.votes(spark, source).count() + 1


def test_late_rows_of_a_published_extract_stop_the_feed(spark, landed, work_dir):
    _, target = landed
    sink = register_stream.ExtractFold(histories.HistoryStore(spark, f"{work_dir}/history"), target, work_dir)
    first = tables.extracts(spark, target).where("extracted_on = date'2023-01-09'")
    sink(first, 0)
    before = rows(sink.store.read())
    sink(first, 0)  # the same batch again, after a restart
    assert rows(sink.store.read()) == before
    with pytest.raises(ValueError, match="more of its rows"):
        sink(first.limit(5), 1)


def test_an_existing_history_is_updated_month_by_month(spark, test_data_root, landed, work_dir):
    source, target = landed
    path, april, may = f"{work_dir}/history", dt.date(2023, 4, 10), dt.date(2023, 5, 8)
    first = histories.register_history_run(spark, source, april, path)
    assert rows(first) == rows(histories.register_history_run(spark, source))
    # Next month's delivery arrives in place of the old one.
    later = tables.read_table(spark, source, "roll_later_deliveries").where(F.col("published_on") == F.lit(may)).drop("published_on")
    month = storage.new_work_dir(spark, "month")
    later.write.parquet(tables.table_path(month, tables.DELIVERIES))
    for name in (tables.EXTRACTS, tables.VOTES, tables.SURNAMES):
        tables.read_table(spark, source, name).write.parquet(tables.table_path(month, name))
    histories.register_history_run(spark, month, may, path)
    store = histories.HistoryStore(spark, path)
    assert [r.run_date for r in store.published()][-2:] == [april, may] and len(store.published()) == 5
    assert store.published()[-1].closed > 0 and store.published()[-1].added > 0


def test_a_run_removes_its_own_staging_only(spark, work_dir):
    store = histories.HistoryStore(spark, f"{work_dir}/history")
    snapshot = spark.createDataFrame([(1, "A", None, None, None, None, None)],
                                     "VOTER_ID long, PARTY string, REGISTRATION_DATE date, PARTY_AFFILIATION_DATE date, "
                                     "EFFECTIVE_DATE date, VALID_FROM_DATE date, VALID_TO_DATE date")
    store.run(snapshot, dt.date(2023, 2, 15))
    assert storage.list_names(spark, store.staging_path) == []
    store.stage(snapshot, dt.date(2023, 3, 15))  # then the job stops, and a new one takes over
    assert histories.HistoryStore(spark, store.path).run(snapshot, dt.date(2023, 3, 15)).outcome == "resumed"
    assert storage.list_names(spark, store.staging_path) == ["2023-03-15"]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_float_text_keeps_every_digit(spark, ansi):
    cells = {"123": "123.0", "400127.0": "400127.0", "1.250": "1.25", "0": "0.0", "-0.0": "0.0", "007": "7.0", ".5": "0.5",
             "123456789012345678901234": "123456789012345678901234.0", "1.2e3": "1200.0", "-2E-2": "-0.02", "12A": None, "": None}
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame([(c,) for c in cells], "cell string")
        assert {r[0]: r[1] for r in df.select("cell", coerce_float_text("cell")).collect()} == cells
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_a_county_without_readable_keys_is_reported(spark, landed, work_dir):
    source, _ = landed
    row = tables.extracts(spark, source).limit(1).withColumn("VOTER_ID", F.lit("12A")).withColumn("COUNTY_CODE", F.lit("63"))
    row.write.parquet(tables.table_path(work_dir, tables.EXTRACTS))
    got = register.county_register_summary(spark, work_dir).collect()
    assert [tuple(r)[1:] for r in got] == [(63, 0, 0, 0, 0)]
