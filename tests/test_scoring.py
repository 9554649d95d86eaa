"""Turnout scores, age bands and surname classes on hand-made voters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from rollkeeper.operators.enrich import enrich_snapshot, surname_classes


def d(s):
    return dt.date.fromisoformat(s) if s else None


def votes_frame(spark, rows):
    return spark.createDataFrame([(k, d(e)) for k, e in rows], "VOTER_ID bigint, ELECTION_DATE date")


def test_turnout_scores(spark):
    all_nine = ["2022-11-08", "2020-11-03", "2018-11-06", "2016-11-08", "2014-11-04",
                "2022-06-28", "2020-06-30", "2018-06-26", "2016-06-28"]
    cases = [  # key, registered, ballots, PVG, PVP
        (1, "2010-01-01", all_nine, "PVG4", "PVP4"),
        (2, "2010-01-01", [], "PVG0", "PVP0"),
        (3, "2010-01-01", [None], "PVG0", "PVP0"),
        (4, "2010-01-01", ["2014-11-04"], "PVG0", "PVP0"),
        (5, "2010-01-01", ["2020-11-03", "2020-11-03"], "PVG2", "PVP0"),
        (6, "2022-08-01", ["2022-11-08"], "PVG1", "PVP0"),
        (7, "2022-11-08", [], "PVG0", "PVP0"),
        (8, "2022-11-09", ["2020-11-03"], "PVG5", "PVP5"),
        (9, None, ["2022-06-28"], "PVG0", "PVP1"),
    ]
    snap = spark.createDataFrame([(k, d(r), 1980, "X") for k, r, _, _, _ in cases],
                                 "VOTER_ID bigint, REGISTRATION_DATE date, BIRTH_YEAR bigint, LAST_NAME string")
    votes = votes_frame(spark, [(k, e) for k, _, b, _, _ in cases for e in b])
    stats = spark.createDataFrame([], "name string, pctwhite string, pctapi string, pctblack string, pcthispanic string")
    got = {r.VOTER_ID: (r.PVG, r.PVP) for r in enrich_snapshot(snap, votes, stats, 2023).collect()}
    assert got == {k: (g, p) for k, _, _, g, p in cases}


def test_age_bands(spark):
    expected = {None: "0", 2006: "0", 2005: "18-24", 1999: "18-24", 1998: "25-34", 1989: "25-34",
                1988: "35-44", 1979: "35-44", 1978: "45-54", 1969: "45-54", 1968: "55-61", 1962: "55-61",
                1961: ">62", 1900: ">62", 0: ">62"}
    snap = spark.createDataFrame([(i, y) for i, y in enumerate(expected)], "VOTER_ID bigint, BIRTH_YEAR bigint") \
        .withColumn("REGISTRATION_DATE", F.lit(None).cast("date")).withColumn("LAST_NAME", F.lit(None).cast("string"))
    votes = votes_frame(spark, [])
    stats = spark.createDataFrame([], "name string, pctwhite string, pctapi string, pctblack string, pcthispanic string")
    got = {r.BIRTH_YEAR: r.AGE_RANGE for r in enrich_snapshot(snap, votes, stats, 2023).collect()}
    assert got == expected


def test_surname_classes(spark):
    # Invented surnames and shares.
    stats = spark.createDataFrame([
        ("ASIA", "3", "80", "3", "3"),
        ("EDGE", "79.99", "3", "3", "3"),
        ("SUPP", "(S)", "(S)", "(S)", "(S)"),
        ("BOTH", "80", "3", "3", "80"),
        ("NANS", "NaN", "3", "3", "3"),
        ("HISP", "3", "(S)", "3", "90.5"),
    ], "name string, pctwhite string, pctapi string, pctblack string, pcthispanic string")
    got = {r.LAST_NAME: r.RACE for r in surname_classes(stats).collect()}
    assert got == {"ASIA": "Asian", "EDGE": "norace", "SUPP": "norace", "BOTH": "White", "NANS": "norace",
                   "HISP": "Hispanic"}
    snap = spark.createDataFrame([(1, "ASIA"), (2, "Asia"), (3, None), (4, "UNLISTED")],
                                 "VOTER_ID bigint, LAST_NAME string") \
        .withColumn("REGISTRATION_DATE", F.lit(None).cast("date")).withColumn("BIRTH_YEAR", F.lit(None).cast("bigint"))
    stats_with_null = stats.unionByName(spark.createDataFrame([(None, "90", "3", "3", "3")], stats.schema))
    out = {r.VOTER_ID: r.RACE for r in enrich_snapshot(snap, votes_frame(spark, []), stats_with_null, 2023).collect()}
    assert out == {1: "Asian", 2: None, 3: None, 4: None}
