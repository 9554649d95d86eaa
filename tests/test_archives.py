"""Zipped deliveries built in the test: member selection, decoding, field
counting, stacking by header, quarantine and typing."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

import pytest
from pyspark.sql import functions as F

from rollkeeper import storage
from rollkeeper.plans.pipelines import ONE_ARCHIVE_AT_A_TIME, load_delivery
from rollkeeper.sources.archives import (
    _split_records, archive_members, header_lines, member_lines, parse_parts, register_lines, schema_drift)


def zip_bytes(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, data in members.items():
            zf.writestr(name, data)
    return buf.getvalue()


# Made-up register parts in code page 437 with CRLF line ends.
PART1 = (b"VOTER_ID,LAST_NAME,PARTY\r\n"
         b"1,MU\xa5OZ,X\r\n"            # byte A5 is N with tilde in code page 437
         b"2,SHORT\r\n"                  # short line: PARTY null
         b"3,LONG,X,extra\r\n"           # over-long: quarantined
         b'4,"A ""B"", C",X\r\n'         # quoted field with doubled quotes and a comma
         b",NOKEY,X\r\n"                 # keyless: dropped
         b"5,NA,NA\r\n")                 # missing-value tokens
PART2 = (b"PARTY,VOTER_ID\r\n"           # reordered header, LAST_NAME absent
         b"Y,0006\r\n"
         b"Z,7.0\r\n")
NOTES = b"Layout notes, not register data.\r\n"


@pytest.fixture()
def deliveries(spark):
    a = zip_bytes({"EX-003_Master_Voter_List_Part1.txt": PART1, "EX-003 Notes.txt": NOTES})
    b = zip_bytes({"ex-003_master_voter_list_part2.TXT": PART2})
    ts = dt.datetime(2023, 4, 10, 6, 0, 0)
    rows = [("A.zip", ts, a), ("B.ZIP", ts, b), ("B.ZIP", ts + dt.timedelta(hours=5), b)]  # B received twice
    return spark.createDataFrame(rows, "archive_name string, received_at timestamp, content binary")


def test_members_listed_once_with_token_match(spark, deliveries):
    got = {(r.archive_name, r.member_name): (r.matched, r.bytes) for r in archive_members(deliveries).collect()}
    assert got == {("A.zip", "EX-003_Master_Voter_List_Part1.txt"): (True, len(PART1)),
                   ("A.zip", "EX-003 Notes.txt"): (False, len(NOTES)),
                   ("B.ZIP", "ex-003_master_voter_list_part2.TXT"): (True, len(PART2))}


def test_lines_round_trip_to_member_bytes(spark, deliveries):
    rows = member_lines(deliveries).collect()
    by_member: dict = {}
    for r in rows:
        by_member.setdefault((r.archive_name, r.member_name), []).append((r.line_no, bytes(r.line)))
    for key, lines in by_member.items():
        lines.sort()
        assert [n for n, _ in lines] == list(range(1, len(lines) + 1))
        original = {"EX-003_Master_Voter_List_Part1.txt": PART1, "EX-003 Notes.txt": NOTES,
                    "ex-003_master_voter_list_part2.TXT": PART2}[key[1]]
        assert b"".join(line + b"\r\n" for _, line in lines) == original


def test_decoding_keeps_accents(spark, deliveries):
    lines = {r.line for r in register_lines(deliveries).collect()}
    assert "1,MUÑOZ,X" in lines
    for text in lines:
        assert text.encode("cp437") in PART1 + PART2


def test_load_stacks_by_name_and_types(spark, deliveries, work_dir):
    loaded = load_delivery(deliveries, work_dir)
    assert loaded.columns == ["VOTER_ID", "LAST_NAME", "PARTY"]
    got = sorted(tuple(r) for r in loaded.snapshot.collect())
    assert got == [(1, "MUÑOZ", "X"), (2, "SHORT", None), (4, 'A "B", C', "X"), (5, None, None),
                   (6, None, "Y"), (7, None, "Z")]
    q = loaded.quarantined.collect()
    assert [(r.line_no, r.fields, r.header_fields, r.line) for r in q] == [(4, 4, 3, "3,LONG,X,extra")]


def test_snapshot_read_once_is_typed_without_storing_its_text(spark, deliveries, work_dir):
    loaded = load_delivery(deliveries, f"{work_dir}/once", store_text=False)
    assert sorted(tuple(r) for r in loaded.snapshot.collect()) == [
        (1, "MUÑOZ", "X"), (2, "SHORT", None), (4, 'A "B", C', "X"), (5, None, None), (6, None, "Y"), (7, None, "Z")]
    assert not storage.exists(spark, f"{work_dir}/once/stacked")


def test_fields_are_taken_by_place_without_an_array_of_them_all(spark):
    lines = spark.createDataFrame(
        [("a.zip", "m", 1, "VOTER_ID,PARTY", "h"), ("a.zip", "m", 2, "1,A", "h"), ("a.zip", "n", 1, "PARTY,COUNTY,VOTER_ID", "g"),
         ("a.zip", "n", 2, "B,X,2", "g"), ("a.zip", "n", 3, "C", "g")],
        "archive_name string, member_name string, line_no long, line string, header string")
    rows = parse_parts(lines).rows
    assert "array(" not in rows._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(((r.VOTER_ID, r.PARTY, r.COUNTY) for r in rows.collect()), key=str) == [
        ("1", "A", None), ("2", "B", "X"), (None, "C", None)]


def test_unparseable_key_fails_the_load(spark, work_dir):
    bad = zip_bytes({"EX-003_Master_Voter_List_Part9.txt": b"VOTER_ID,PARTY\r\nabc,X\r\n"})
    df = spark.createDataFrame([("C.zip", dt.datetime(2023, 4, 10), bad)],
                               "archive_name string, received_at timestamp, content binary")
    with pytest.raises(Exception, match="does not parse as an integer"):
        load_delivery(df, work_dir).snapshot.collect()


def test_delivery_table_loads_in_full(spark, small_dir, work_dir):
    deliveries = spark.read.parquet(f"{small_dir}/roll_deliveries.parquet")
    loaded = load_delivery(deliveries, work_dir)
    snap = loaded.snapshot
    assert snap.where(F.col("VOTER_ID").isNull()).count() == 0
    assert set(snap.columns) >= {"VOTER_ID", "LAST_NAME", "SPL_ID", "PARTY_AFFILIATION_DATE"}
    assert loaded.quarantined.count() > 0


def test_two_archives_of_one_name_load_each_line_once(spark):
    def archive(text):  # made-up register lines
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as zf:
            zf.writestr("EX-003_Master_Voter_List_Part1.txt", text)
        return bytearray(buffer.getvalue())

    day = dt.datetime(2023, 4, 10)
    deliveries = spark.createDataFrame(
        [("a.zip", day, archive("VOTER_ID,PARTY\r\n1,A\r\n2,B\r\n")), ("a.zip", day, archive("PARTY,VOTER_ID\r\nC,3\r\n"))],
        "archive_name string, received_at timestamp, content binary")
    rows = parse_parts(register_lines(deliveries)).rows.select("VOTER_ID", "PARTY").collect()
    assert sorted(map(tuple, rows)) == [("1", "A"), ("2", "B"), ("3", "C")]


# ---- quoted line breaks, large archives, quoted headers ---------------------------------------

TOWN = "EX-003_Master_Voter_List_Part1.txt"


def delivery_of(spark, members: dict[str, bytes], **packing):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", **packing) as zf:
        for name, data in members.items():
            zf.writestr(name, data)
    return spark.createDataFrame([("a.zip", dt.datetime(2023, 4, 10), buffer.getvalue())],
                                 "archive_name string, received_at timestamp, content binary")


def test_a_quoted_line_break_stays_in_its_field(spark, work_dir):
    # Made-up records: two-line addresses, doubled quotes, an over-long record and an inch mark inside a plain field.
    text = (b'VOTER_ID,"ADDRESS",PARTY\r\n1,"12 Elm St\nUnit 5",X\r\n2,"3 ""Old"" Rd\r\n,Rear",Y\r\n'
            b'3,"a\nb",Z,extra\r\n4,6" Pipe Ln,X\r\n5,"",""\r\n')
    deliveries = delivery_of(spark, {TOWN: text})
    loaded = load_delivery(deliveries, f"{work_dir}/records", multiline=True)
    assert sorted(map(tuple, loaded.snapshot.collect())) == [
        (1, "12 Elm St\nUnit 5", "X"), (2, '3 "Old" Rd\r\n,Rear', "Y"), (4, '6" Pipe Ln', "X"), (5, None, None)]
    assert [r.fields for r in loaded.quarantined.collect()] == [4]
    # Without the option a line is a line: the torn record's second half has no readable key.
    assert register_lines(deliveries).count() == 9


@pytest.mark.parametrize("size", [1, 2, 3, 7, 1000])
def test_records_do_not_depend_on_block_borders(size):
    text = b'a,"b\r\nc",d\r\n"x""\n",y\n\nlast,"open\n'
    blocks = (text[i:i + size] for i in range(0, len(text), size))
    assert [r for part in _split_records(blocks) for r in part] == [b'a,"b\r\nc",d', b'"x""\n",y', b"", b'last,"open\n']


@pytest.mark.parametrize("method", [zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2])
def test_one_archive_spreads_over_tasks(spark, method):
    members = {f"part{i}.txt": b"".join(b"%d,%d\r\n" % (i, k) for k in range(50)) for i in range(12)}
    lines = member_lines(delivery_of(spark, members, compression=method)).withColumn("task", F.spark_partition_id()).collect()
    assert len({r.task for r in lines}) > 1
    for name, data in members.items():
        own = sorted((r.line_no, bytes(r.line)) for r in lines if r.member_name == name)
        assert b"".join(line + b"\r\n" for _, line in own) == data


def test_a_damaged_member_fails(spark):
    deliveries = delivery_of(spark, {TOWN: bytes(range(256)) * 40}, compression=zipfile.ZIP_DEFLATED)
    content = bytearray(deliveries.first().content)
    content[100] ^= 0xFF  # deliberately corrupted for the test
    damaged = deliveries.withColumn("content", F.lit(bytes(content)))
    with pytest.raises(Exception, match="checksum|too early|Error -3"):
        member_lines(damaged).collect()


def test_drift_reads_quoted_headers(spark):
    lines = header_lines(delivery_of(spark, {TOWN: b'"PARTY","VOTER_ID","New, one"\r\n1,2,3\r\n'}))
    assert [tuple(r)[2:] for r in schema_drift(lines, ["VOTER_ID", "PARTY", "COUNTY"]).collect()] == [(["COUNTY"], ["New, one"], True)]


def test_lines_are_not_shuffled_by_their_header(spark):
    lines = spark.createDataFrame([("a.zip", "m", 1, "VOTER_ID,PARTY", "h"), ("a.zip", "m", 2, "1,A", "h")],
                                  "archive_name string, member_name string, line_no long, line string, header string")
    rows = parse_parts(lines).rows
    assert "Exchange hashpartitioning(header" not in rows._jdf.queryExecution().executedPlan().toString()
    assert [(r.VOTER_ID, r.PARTY) for r in rows.collect()] == [("1", "A")]


def test_archives_reach_a_task_one_at_a_time(spark, work_dir):
    spark.range(50).selectExpr("'x' AS archive_name", "id").coalesce(1).write.parquet(f"{work_dir}/archives")
    sizes = spark.read.parquet(f"{work_dir}/archives").mapInPandas(lambda batches: (b.iloc[:1].assign(id=len(b)) for b in batches),
                                                                  "archive_name string, id long")
    with storage.settings(spark, ONE_ARCHIVE_AT_A_TIME):
        assert {r.id for r in sizes.collect()} == {1}
