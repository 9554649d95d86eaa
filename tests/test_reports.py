"""Reports over a made-up register of a few voters, against results worked out by hand."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

import pytest

from rollkeeper import storage
from rollkeeper.plans import delivery, histories, register
from rollkeeper.plans.pipelines import load_delivery
from rollkeeper.sources import landed, tables
from rollkeeper.sources.archives import header_lines, schema_drift

COLUMNS = ["VOTER_ID", "COUNTY_CODE", "LAST_NAME", "FIRST_NAME", "REGISTRATION_DATE", "EFFECTIVE_DATE", "PHONE_NUM",
           "ADDRESS_LIBRARY_ID", "RESIDENTIAL_ADDRESS", "PRECINCT_NAME", "VOTER_STATUS", "BIRTH_YEAR", "PARTY",
           "PARTY_AFFILIATION_DATE"]

# Voter 1 changes party, 2 moves, 3 leaves; 4 is voter 1 under a new id; 5 is new; 6 comes twice, once with another party.
JANUARY = """1,5,MUÑOZ,ANA,1/5/2020,,3035550001,100,1 A ST,10,Active,1990,DEM,1/5/2020
2,5,HARIN,BO,3/2/2021,,,101,2 B ST,10,Active,1960,REP,3/2/2021
3,6,ZORBEL,CY,,,,102,3 C ST,11,Active,1950,UAF,
6,7,HARIN,FI,5/6/2019,,,106,6 F ST,12,Active,1970,DEM,5/6/2019"""
APRIL = """1,5,MUÑOZ,ANA,1/5/2020,,3035550001,100,1 A ST,10,Active,1990,UAF,2/1/2023
2,5,HARIN,BO,3/2/2021,,,100,1 A ST,10,Active,1960,REP,3/2/2021
4,6,Muñoz,ANA,3/15/2023,,3035550001,103,4 D ST,11,Active,1990,DEM,3/15/2023
5,6,QXQ,DEE,3/20/2023,,,104,5 E ST,11,Inactive,2000,UAF,3/20/2023
6,7,HARIN,FI,5/6/2019,,,106,6 F ST,12,Active,1970,DEM,5/6/2019
,6,KEYLESS,GUS,,,,107,7 G ST,11,Active,1980,REP,
7,6,TOO,LONG,,,,107,7 G ST,11,Active,1980,REP,,more"""
SECOND_PART = ["PARTY", "VOTER_ID", *[c for c in COLUMNS if c not in ("PARTY", "VOTER_ID", "PHONE_NUM")]]
SECOND = "REP,6,7,HARIN,FI,5/6/2019,,106,6 F ST,12,Active,1970,5/6/2019"
PART1, PART2 = (f"EX-003_Master_Voter_List_Part{i}.txt" for i in (1, 2))


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def text_of(header: list[str], lines: str) -> bytes:
    return "\r\n".join([",".join(header), *lines.split("\n"), ""]).encode("cp437")


@pytest.fixture(scope="module")
def made_up(spark):
    """A data folder with the four tables."""
    folder = storage.new_work_dir(spark, "made-up")
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as zf:
        zf.writestr(PART1, text_of(COLUMNS, APRIL))
        zf.writestr(PART2, text_of(SECOND_PART, SECOND))
    rows = [(day("2023-01-09"), *[cell or None for cell in line.split(",")]) for line in JANUARY.split("\n")]
    ballots = [(1, "2022-11-08", "General", None), (1, "2022-06-28", "Primary", "DEM"), (2, "2020-11-03", "General", None),
               (3, "2022-11-08", "General", None), (9, "2022-11-08", "General", None), (9, "2018-11-06", "General", None)]
    loaded_at = dt.datetime(2022, 12, 1)
    for name, df in {
        tables.EXTRACTS: spark.createDataFrame(rows, "extracted_on date, " + ", ".join(f"{c} string" for c in COLUMNS)),
        tables.DELIVERIES: spark.createDataFrame([("april.zip", dt.datetime(2023, 4, 10), bytearray(buffer.getvalue()))] * 2,
                                                 "archive_name string, received_at timestamp, content binary"),
        tables.VOTES: spark.createDataFrame(
            [(v, day(d), kind, f"{d} {kind}", "Mail Ballot", party, 5, loaded_at) for v, d, kind, party in ballots],
            "VOTER_ID long, ELECTION_DATE date, ELECTION_TYPE string, ELECTION_DESCRIPTION string, VOTING_METHOD string, "
            "PARTY string, COUNTY_CODE long, LOADED_AT timestamp"),
        tables.SURNAMES: spark.createDataFrame(
            [("HARIN", 1, 900, "85.0", "1.0", "1.0", "1.0"), ("MUNOZ", 2, 500, "4.0", "1.0", "1.0", "92.0"),
             ("ZORBEL", 3, 100, "50.0", "30.0", "(S)", "10.0")],
            "name string, rank long, count long, pctwhite string, pctblack string, pctapi string, pcthispanic string"),
    }.items():
        df.write.parquet(tables.table_path(folder, name))
    return folder


def test_register_as_of_a_date(spark, made_up):
    rows = histories.register_as_of_date(spark, made_up).select("VOTER_ID", "PARTY", "VALID_TO_DATE").collect()
    closed = day("2023-04-01")
    assert sorted(map(tuple, rows)) == [(1, "DEM", closed), (2, "REP", closed), (3, "UAF", closed), (6, "DEM", None)]


def test_schema_follows_the_column_names(spark, made_up):
    found = {r.column_name: (r.position, r.data_type, r.required) for r in delivery.schema_from_names(spark, made_up).collect()}
    assert list(found) == [*COLUMNS, "PVG", "PVP", "AGE_RANGE", "RACE", "VALID_FROM_DATE", "VALID_TO_DATE"]
    assert found["VOTER_ID"] == (1, "bigint", True)
    assert found["REGISTRATION_DATE"] == (5, "date", False)
    assert found["RACE"] == (18, "string", False)


def test_archived_month_keeps_text_and_keyless_rows(spark, made_up):
    rows = delivery.archive_register_snapshot(spark, made_up).select("VOTER_ID", "LAST_NAME", "REGISTRATION_DATE", "snapshot_month")
    month = day("2023-04-01")
    assert sorted(map(tuple, rows.collect()), key=repr) == sorted([
        ("1", "MUÑOZ", day("2020-01-05"), month), ("2", "HARIN", day("2021-03-02"), month), ("4", "Muñoz", day("2023-03-15"), month),
        ("5", "QXQ", day("2023-03-20"), month), ("6", "HARIN", day("2019-05-06"), month), ("6", "HARIN", day("2019-05-06"), month),
        (None, "KEYLESS", None, month)], key=repr)


def test_load_is_reported(spark, made_up, work_dir):
    from rollkeeper.plans.pipelines import write_delivery
    write_delivery(load_delivery(tables.deliveries(spark, made_up), work_dir), work_dir)
    assert [r.asDict() for r in spark.read.parquet(f"{work_dir}/load_report").collect()] == [{"rows_loaded": 6, "overlong_lines": 1}]


def test_received_files_load_like_the_table(spark, made_up, work_dir, tmp_path):
    (tmp_path / "in" / "loose").mkdir(parents=True)
    (tmp_path / "in" / "loose" / PART2).write_bytes(text_of(SECOND_PART, SECOND))
    (tmp_path / "in" / "layout notes.txt").write_bytes(b"Not register data.\r\n")
    with zipfile.ZipFile(tmp_path / "in" / "april part.zip", "w") as zf:
        zf.writestr(PART1, text_of(COLUMNS, APRIL))
    files = landed.received_files(spark, str(tmp_path / "in"))
    got = load_delivery(files, work_dir).snapshot.collect()
    assert sorted(map(repr, got)) == sorted(map(repr, delivery.load_register_delivery(spark, made_up).collect()))
    drift = {r.archive_name: r.extra for r in schema_drift(header_lines(files), COLUMNS[1:]).collect()}
    assert drift == {"april part.zip": ["VOTER_ID"], PART2: ["VOTER_ID"]}


def test_landed_files_are_enriched(spark, made_up, tmp_path):
    from rollkeeper.plans.pipelines import enrich_landed_files
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / PART1).write_bytes(text_of(COLUMNS, APRIL))
    # Made-up surnames, one with a quoted comma.
    (tmp_path / "names.csv").write_bytes(
        'name,rank,count,pctwhite,pctapi,pctblack,pcthispanic\r\n"A ""B"", C",1,9,(S),1,1,1\r\nMUÑOZ,2,8,3,4,5,80\r\n'.encode("cp437"))
    rows = enrich_landed_files(spark, str(tmp_path / "in"), str(tmp_path / "names.csv"), tables.votes(spark, made_up), 2023)
    classes = {r.LAST_NAME: r.RACE for r in rows.collect()}
    assert classes["MUÑOZ"] == "Hispanic" and set(classes.values()) == {"Hispanic", None}
    assert landed.surname_list(spark, str(tmp_path / "names.csv")).first().name == 'A "B", C'


def test_surname_list_from_text(spark, tmp_path):
    (tmp_path / "names.csv").write_bytes("name,rank,count,pctwhite\r\nPEÑA,7,120,(S)\r\nNA,8,110,81.5\r\n".encode("cp437"))
    rows = landed.surname_list(spark, str(tmp_path / "names.csv")).collect()
    assert [tuple(r) for r in rows] == [("PEÑA", 7, 120, "(S)"), ("NA", 8, 110, "81.5")]


def test_data_quality_tells_missing_from_invalid(spark, work_dir):
    rows = [(day("2023-01-09"), "1", "1/5/2020", "(303) 5"), (day("2023-01-09"), " 1.0", "13/45/2020", None),
            (day("2023-01-09"), "x", None, "ext."), (day("2023-02-09"), "2", "2020-01-05", "")]
    df = spark.createDataFrame(rows, "extracted_on date, VOTER_ID string, REGISTRATION_DATE string, PHONE_NUM string")
    df.write.parquet(tables.table_path(work_dir, tables.EXTRACTS))
    got = {(r.extracted_on.month, r.column_name): tuple(r[2:]) for r in register.register_data_quality(spark, work_dir).collect()}
    # rows, missing, invalid, distinct typed values
    assert got == {(1, "VOTER_ID"): (3, 0, 1, 1), (1, "REGISTRATION_DATE"): (3, 1, 1, 1), (1, "PHONE_NUM"): (3, 1, 1, 1),
                   (2, "VOTER_ID"): (1, 0, 0, 1), (2, "REGISTRATION_DATE"): (1, 0, 0, 1), (2, "PHONE_NUM"): (1, 1, 0, 0)}
