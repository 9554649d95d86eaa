"""Turnout reports against a plain count over the same rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

from rollkeeper.config import DEFAULT_CONFIG as CFG
from rollkeeper.plans import delivery, turnout
from rollkeeper.sources import tables


def _inputs(spark, folder):
    snapshot = delivery.delivered_snapshot(spark, folder, "turnout_test").select("VOTER_ID", "COUNTY_CODE", "REGISTRATION_DATE")
    rows = [r for r in snapshot.collect() if r.VOTER_ID is not None and r.REGISTRATION_DATE is not None]
    return rows, [(v.VOTER_ID, v.ELECTION_DATE) for v in tables.votes(spark, folder).collect()]


def test_county_turnout_trend(spark, small_dir):
    rows, votes = _inputs(spark, small_dir)
    voted, expected = set(votes), {}
    for kind, dates in (("General", CFG.scored_generals), ("Primary", CFG.scored_primaries)):
        for day in (dt.date.fromisoformat(str(d)) for d in dates):
            counties = defaultdict(set)
            for r in rows:
                if r.REGISTRATION_DATE < day:
                    counties[r.COUNTY_CODE].add(r.VOTER_ID)
            for county, ids in counties.items():
                n = sum((i, day) in voted for i in ids)
                expected[day, county] = (kind, len(ids), n, n / len(ids))
    got = {(r.ELECTION_DATE, r.COUNTY_CODE): tuple(r)[2:] for r in turnout.county_turnout_trend(spark, small_dir).collect()}
    assert got == expected


def test_turnout_score_backtest(spark, small_dir):
    rows, votes = _inputs(spark, small_dir)
    earlier = {dt.date(2020, 11, 3), dt.date(2018, 11, 6), dt.date(2016, 11, 8), dt.date(2014, 11, 4)}
    past, target = Counter(v for v, d in votes if d in earlier), dt.date(2022, 11, 8)
    scored = {(r.VOTER_ID, f"PVG{5 if r.REGISTRATION_DATE > dt.date(2020, 11, 3) else past[r.VOTER_ID]}")
              for r in rows if r.REGISTRATION_DATE < target}
    voters, voted = Counter(s for _, s in scored), Counter(s for v, s in scored if (v, target) in set(votes))
    got = {r.PVG: tuple(r)[1:] for r in turnout.turnout_score_backtest(spark, small_dir).collect()}
    assert got == {s: (n, voted[s], voted[s] / n) for s, n in voters.items()}
