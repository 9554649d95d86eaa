"""Jobs whose result plain SQL can state, checked against that SQL run in
DuckDB over the same tables (the small scale and the odd-rows copy)."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import pytest

from rollkeeper.plans import histories, register, votes

CASES = {
    "turnout_by_election_county": (votes.turnout_by_election_county, votes.TURNOUT_BY_ELECTION_COUNTY_SQL),
    "vote_method_share": (votes.vote_method_share, votes.VOTE_METHOD_SHARE_SQL),
    "late_vote_records": (votes.late_vote_records, votes.LATE_VOTE_RECORDS_SQL),
    "first_time_voters": (votes.first_time_voters, votes.FIRST_TIME_VOTERS_SQL),
    "duplicate_vote_records": (votes.duplicate_vote_records, votes.DUPLICATE_VOTE_RECORDS_SQL),
    "participation_matrix": (votes.participation_matrix, votes.PARTICIPATION_MATRIX_SQL),
    "filter_election_votes": (votes.filter_election_votes, votes.FILTER_ELECTION_VOTES_SQL),
    "normalize_missing_tokens": (register.normalize_missing_tokens, register.NORMALIZE_MISSING_TOKENS_SQL),
    "drop_missing_keys": (register.drop_missing_keys, register.DROP_MISSING_KEYS_SQL),
    "parse_dates_lenient": (register.parse_dates_lenient, register.PARSE_DATES_LENIENT_SQL),
    "coerce_integers": (register.coerce_integers, register.COERCE_INTEGERS_SQL),
    "coerce_float_text": (register.coerce_float_text, register.COERCE_FLOAT_TEXT_SQL),
    "clean_phone": (register.clean_phone, register.CLEAN_PHONE_SQL),
    "coerce_by_name": (register.coerce_by_name, register.COERCE_BY_NAME_SQL),
    "invalid_key_report": (register.invalid_key_report, register.INVALID_KEY_REPORT_SQL),
    "count_loaded_rows": (register.count_loaded_rows, register.COUNT_LOADED_ROWS_SQL),
    "max_registration_date": (register.max_registration_date, register.MAX_REGISTRATION_DATE_SQL),
    "register_data_quality": (register.register_data_quality, register.REGISTER_DATA_QUALITY_SQL),
    "duplicate_voter_ids": (register.duplicate_voter_ids, register.DUPLICATE_VOTER_IDS_SQL),
    "inactive_voter_report": (register.inactive_voter_report, register.INACTIVE_VOTER_REPORT_SQL),
    "county_register_summary": (register.county_register_summary, register.COUNTY_REGISTER_SUMMARY_SQL),
    "age_band": (register.age_band, register.AGE_BAND_SQL),
    "general_turnout_score": (register.general_turnout_score, register.GENERAL_TURNOUT_SCORE_SQL),
    "primary_turnout_score": (register.primary_turnout_score, register.PRIMARY_TURNOUT_SCORE_SQL),
    "classify_surnames": (register.classify_surnames, register.CLASSIFY_SURNAMES_SQL),
    "surname_class_per_voter": (register.surname_class_per_voter, register.SURNAME_CLASS_PER_VOTER_SQL),
    "valid_from_date": (register.valid_from_date, register.VALID_FROM_DATE_SQL),
    "enrich_register_snapshot": (histories.enrich_register_snapshot, register.ENRICH_REGISTER_SNAPSHOT_SQL),
    "scd2_first_load": (histories.scd2_first_load, register.SCD2_FIRST_LOAD_SQL),
    "score_band_crosstab": (histories.score_band_crosstab, register.SCORE_BAND_CROSSTAB_SQL),
}


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def duckdb_rows(folder: str, sql: str):
    duckdb = pytest.importorskip("duckdb")
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, test_data_root, name, scale):
    folder = os.path.join(test_data_root, scale)
    job, sql = CASES[name]
    df = job(spark, folder)
    got = Counter(tuple(norm(x) for x in r) for r in df.collect())
    columns, rows = duckdb_rows(folder, sql)
    assert list(df.columns) == list(columns)
    assert got == Counter(tuple(norm(x) for x in r) for r in rows)
