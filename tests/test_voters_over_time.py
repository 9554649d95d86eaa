"""Voters followed over the register's snapshots and over the change history: made-up
registers worked out by hand."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest

from rollkeeper.operators.enrich import participation_matrix
from rollkeeper.operators.mailing import mailing_list
from rollkeeper.operators.removals import removals
from rollkeeper.operators.reregistered import former_ids, rescored
from rollkeeper.operators.versions import version_steps
from rollkeeper.plans import histories, pipelines

JAN, FEB, MAR, APR = (dt.date(2023, m, 5) for m in (1, 2, 3, 4))


def test_removals(spark):
    rows = [
        # 1 leaves in February and returns in April; 2 leaves for good and comes back as 20 and 21.
        (JAN, 1, "Ann", "Lee", 1980, "Active"), (APR, 1, "Ann", "Lee", 1980, "Active"),
        (JAN, 2, " bob ", "Núñez", 1970, "Inactive"), (JAN, 2, " bob ", "Núñez", 1970, "Inactive"),
        (MAR, 21, "BOB", "NÚÑEZ", 1970, "Active"), (APR, 21, "BOB", "NÚÑEZ", 1970, "Active"),
        (APR, 20, "Bob", "núñez ", 1970, "Active"),
        # 3 is always there; 4 shares its name and leaves in March, but 3 is no new id.
        *((d, 3, "Cy", "Ray", 1990, "Active") for d in (JAN, FEB, MAR, APR)), (FEB, 4, "Cy", "Ray", 1990, None),
        # 5 leaves in April without a name, as does the new id 6; 7 leaves when the person's new id is an accent away.
        (MAR, 5, None, "Poe", 1960, "Active"), (APR, 6, None, "Poe", 1960, "Active"),
        (MAR, 7, "Eve", "Nunez", 1970, "Active"), (APR, 8, "Eve", "Núnez", 1970, "Active"),
        (JAN, None, "No", "Key", 1950, "Active"),
    ]
    snapshots = spark.createDataFrame(
        rows, "published_on date, VOTER_ID long, FIRST_NAME string, LAST_NAME string, BIRTH_YEAR long, VOTER_STATUS string")
    got = Counter(tuple(r) for r in removals(snapshots, [JAN, FEB, MAR, APR]).collect())
    assert got == Counter([
        (FEB, 1, True, APR, None), (FEB, 2, False, None, 20), (MAR, 4, False, None, None),
        (APR, 5, True, None, None), (APR, 7, True, None, None)])


def test_scores_follow_a_voter_to_new_ids(spark, work_dir):
    # 1 became 2, then 3, then 4, as did 5; 6 became 7, which is gone as well; 8 and 9 point at each other.
    links = spark.createDataFrame([(2, 1), (3, 2), (4, 3), (4, 3), (4, 5), (7, 6), (8, 9), (9, 8)], "voter long, former long")
    former = former_ids(links, work_dir)
    assert sorted(map(tuple, former.collect())) == [(2, 1), (3, 1), (3, 2), (4, 1), (4, 2), (4, 3), (4, 5), (7, 6), (8, 9), (9, 8)]
    general, primary = dt.date(2022, 11, 8), dt.date(2022, 6, 28)
    votes = spark.createDataFrame([(1, general), (1, general), (4, general), (5, primary), (6, general), (8, general)],
                                  "VOTER_ID long, ELECTION_DATE date")
    snapshots = spark.createDataFrame(
        [(1, dt.date(2010, 5, 1)), (2, None), (4, dt.date(2023, 2, 1)), (4, dt.date(2023, 2, 1)), (5, dt.date(2012, 1, 1)),
         (8, dt.date(2023, 1, 1)), (9, None)], "VOTER_ID long, REGISTRATION_DATE date")
    last = spark.createDataFrame([(4,), (4,), (8,), (10,), (None,)], "VOTER_ID long")
    got = sorted(map(tuple, rescored(snapshots, last, former, votes).collect()))
    assert got == [(4, [1, 2, 3, 5], dt.date(2010, 5, 1), "PVG3", "PVP1"), (8, [9], dt.date(2023, 1, 1), "PVG5", "PVP5")]


def test_mailing_list(spark):
    # Made-up voters and addresses.
    home, abroad = ("1 a  St ", "Vail", "CO", 501, "501", None), ("2 B ST", None, " ", None, "k1a 0b1", "Canada")
    rows = [(1, "Active", "PVG3", "Ann", "Lee", *home), (1, "Active", "PVG3", "Ann", "Lee", *home), (1, "Active", "PVG3", "Ann", "Lee", *abroad),
            (2, "Active", "PVG4", None, "ray", "1 A ST", "VAIL ", "co", 501, "00501", " "), (3, "Active", "PVG4", None, " ", *home),
            (4, "Active", "PVG2", "Too", "Rare", *home), (5, "Inactive", "PVG4", "Not", "Active", *home), (6, None, "PVG4", "No", "Status", *home),
            (7, "Active", "PVG4", "No", "Address", "  ", "VAIL", "CO", 501, "501", None)]
    snapshot = spark.createDataFrame(rows, "VOTER_ID long, VOTER_STATUS string, PVG string, FIRST_NAME string, LAST_NAME string, "
                                     "MAILING_ADDRESS_1 string, MAILING_CITY string, MAILING_STATE string, MAILING_ZIP_CODE long, "
                                     "delivered_postcode string, MAILING_COUNTRY string")
    assert sorted(map(tuple, mailing_list(snapshot, ["PVG3", "PVG4"]).collect())) == [
        ("1 A ST", "VAIL", "CO", "00501", None, 3, ["ANN LEE", "RAY"]), ("2 B ST", None, None, "K1A 0B1", "CANADA", 1, ["ANN LEE"])]


def test_version_steps(spark):
    def day(text):
        return dt.date.fromisoformat(text) if text else None

    rows = [
        (1, "A", 10, "2020-01-01", "2023-02-01"), (1, "A", None, "2023-02-01", "2023-03-01"), (1, "A", None, "2023-03-01", None),
        (2, "B", 10, None, None), (2, "B", 10, None, None),                                    # one step, a repeated row
        (3, "A", 1, "2020-01-01", "2023-03-01"), (3, "B", 1, "2019-01-01", "2023-03-01"),  # two records at once,
        (3, "B", 1, "2023-03-01", None), (3, "A", 1, "2023-03-02", None), (3, "A", 1, "2023-03-02", None),  # then the same two
        (4, "a", 1, "2020-01-01", "2023-03-01"), (4, "A", 2, "2023-03-01", None),
    ]
    history = spark.createDataFrame([(k, p, n, day(f), day(t)) for k, p, n, f, t in rows],
                                    "VOTER_ID long, PARTY string, PRECINCT long, VALID_FROM_DATE date, VALID_TO_DATE date")
    got = {(r.VOTER_ID, r.step): (str(r.valid_from), str(r.valid_to), r.versions, r.changed_columns)
           for r in version_steps(history).collect()}
    assert got == {
        (1, 1): ("2020-01-01", "2023-02-01", 1, None), (1, 2): ("2023-02-01", "2023-03-01", 1, ["PRECINCT"]),
        (1, 3): ("2023-03-01", "None", 1, []), (2, 1): ("None", "None", 2, None),
        (3, 1): ("2019-01-01", "2023-03-01", 2, None), (3, 2): ("2023-03-01", "None", 3, []),
        (4, 1): ("2020-01-01", "2023-03-01", 1, None), (4, 2): ("2023-03-01", "None", 1, ["PARTY", "PRECINCT"])}


def test_steps_of_one_record_compare_its_values_directly(spark):
    march = dt.date(2023, 3, 1)
    history = spark.createDataFrame(
        [(1, "A", None, None, march), (1, None, None, None, None), (2, "A", 1, None, march), (2, "A", 1, None, None), (2, "A", 2, None, None)],
        "VOTER_ID long, PARTY string, PRECINCT long, VALID_FROM_DATE date, VALID_TO_DATE date")
    steps = version_steps(history)
    assert "PARTY <=>" in steps._jdf.queryExecution().optimizedPlan().toString()
    assert {(r.VOTER_ID, r.step): r.changed_columns for r in steps.collect()} == {
        (1, 1): None, (1, 2): ["PARTY"], (2, 1): None, (2, 2): ["PRECINCT"]}


def test_participation_matrix(spark):
    votes = spark.createDataFrame(
        [(1, dt.date(2022, 11, 8)), (1, dt.date(2022, 11, 8)), (1, dt.date(2016, 6, 28)), (1, dt.date(2021, 11, 2)),
         (2, None), (3, dt.date(2021, 11, 2)), (None, dt.date(2022, 11, 8))], "VOTER_ID long, ELECTION_DATE date")
    matrix = participation_matrix(votes)
    assert matrix.columns == ["VOTER_ID", "2022-11-08", "2020-11-03", "2018-11-06", "2016-11-08", "2014-11-04",
                              "2022-06-28", "2020-06-30", "2018-06-26", "2016-06-28"]
    assert sorted(map(tuple, matrix.collect())) == [(1, 2, 0, 0, 0, 0, 0, 0, 0, 1), (2, *[0] * 9)]


@pytest.fixture(scope="module")
def rows_by_text():
    return lambda df: Counter(map(str, df.collect()))


def test_publications_apply_once_in_any_portions(spark, small_dir, work_dir, rows_by_text):
    before = histories.register_history_run(spark, small_dir)
    all_at_once = rows_by_text(histories.history_catch_up(spark, small_dir))
    path = os.path.join(work_dir, "history")
    histories.history_catch_up(spark, small_dir, path, until=dt.date(2023, 4, 24))
    assert rows_by_text(histories.history_catch_up(spark, small_dir, path)) == all_at_once
    assert rows_by_text(histories.history_catch_up(spark, small_dir, path)) == all_at_once
    assert not rows_by_text(before.where("VALID_TO_DATE IS NOT NULL")) - all_at_once


def test_replaced_month_equals_the_corrected_delivery_alone(spark, small_dir, work_dir, rows_by_text):
    april, corrected = dt.date(2023, 4, 10), dt.date(2023, 4, 24)
    alone = histories.history(spark, small_dir, histories.extract_runs(spark, small_dir)).copy_to(f"{work_dir}/alone")
    alone.run(histories.enriched_publication(spark, small_dir, corrected, 2023), april)
    assert rows_by_text(histories.history_replace_month(spark, small_dir, april, corrected)) == rows_by_text(alone.read())


def test_enriched_delivery_is_stored_once_as_it_is_read(spark, small_dir, work_dir):
    found = pipelines.enriched_delivery(spark, small_dir, work_dir, 2023)
    stored = spark.read.parquet(f"{work_dir}/snapshot")
    assert found.columns == stored.columns and {"PVG", "RACE", "VALID_TO_DATE"} <= set(stored.columns)
    assert all(f"{work_dir}/snapshot/" in name and ".zstd." in name for name in found.inputFiles())
    assert spark.read.parquet(f"{work_dir}/load_report").first().rows_loaded == found.count() > 0
