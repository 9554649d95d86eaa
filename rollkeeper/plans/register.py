"""Jobs over the landed monthly extracts: typing, cleaning, quality reports.

The extracts arrive as text; every job here types them with the same
by-name rules (``rollkeeper.functions.cleaning``).  Counts of distinct
voters are computed as distinct-then-count: one shuffle on (group, voter)
with flags, then a small count, instead of one expansion per distinct
aggregate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollkeeper.config import DEFAULT_CONFIG
from rollkeeper.functions import cleaning as C
from rollkeeper.functions.dates import as_date, latest_action, valid_from_floor
from rollkeeper.functions.scoring import age_band as _age_band
from rollkeeper.functions.scoring import turnout_label
from rollkeeper.operators.enrich import participation_counts, surname_classes
from rollkeeper.operators.scd2 import payload_fingerprint
from rollkeeper.plans.pipelines import drop_missing_keys as _drop_missing_keys
from rollkeeper.plans.pipelines import extract, typed_extracts
from rollkeeper.plans.reference_sql import (
    PARTICIPATION_SQL, REGISTER_COLUMNS, SURNAME_CLASS_SQL, TYPED_EXTRACTS_SQL, sql_date, sql_float_text,
    sql_integer, sql_missing, sql_phone, sql_present, sql_typed)
from rollkeeper.sources import tables

CFG = DEFAULT_CONFIG
DEFAULT_EXTRACT = dt.date(2023, 3, 6)


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.extracts(spark, data_dir)


def _columns(raw: DataFrame) -> list[str]:
    return tables.register_columns(raw)


def _typed(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_extracts(_raw(spark, data_dir), CFG)


def _typed_extract(spark: SparkSession, data_dir: str, extracted_on) -> DataFrame:
    return extract(_typed(spark, data_dir), as_date(extracted_on))


# ---- cleaning steps --------------------------------------------------------

def normalize_missing_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every register cell that is exactly a missing-value token becomes null."""
    raw = _raw(spark, data_dir)
    return raw.select("extracted_on", *[C.null_missing(c, CFG.missing_tokens).alias(c) for c in _columns(raw)])


NORMALIZE_MISSING_TOKENS_SQL = "SELECT extracted_on, " + ", ".join(
    f"{sql_present(c)} AS {c}" for c in REGISTER_COLUMNS) + " FROM roll_extracts"


def drop_missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose VOTER_ID cell is present, all columns as text."""
    return _drop_missing_keys(_raw(spark, data_dir), CFG)


DROP_MISSING_KEYS_SQL = f"SELECT * FROM roll_extracts WHERE NOT {sql_missing('VOTER_ID')}"


def parse_dates_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three action dates parsed as M/D/YYYY or YYYY-MM-DD; else null."""
    raw = _raw(spark, data_dir)
    return raw.select("extracted_on", "VOTER_ID", *[
        C.parse_date_lenient(C.null_missing(c, CFG.missing_tokens), CFG.date_formats).alias(c)
        for c in CFG.action_date_columns])


PARSE_DATES_LENIENT_SQL = ("SELECT extracted_on, VOTER_ID, " + ", ".join(
    f"{sql_date(c)} AS {c}" for c in DEFAULT_CONFIG.action_date_columns) + " FROM roll_extracts")


def coerce_integers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twelve integer columns as bigint; junk and fractions null."""
    rows = _drop_missing_keys(_raw(spark, data_dir), CFG)
    return rows.select("extracted_on", F.col("VOTER_ID").alias("VOTER_ID_TEXT"), *[
        C.coerce_integer(C.null_missing(c, CFG.missing_tokens)).alias(c) for c in CFG.integer_columns])


COERCE_INTEGERS_SQL = ("SELECT extracted_on, VOTER_ID AS VOTER_ID_TEXT, " + ", ".join(
    f"{sql_integer(c)} AS {c}" for c in DEFAULT_CONFIG.integer_columns)
    + f" FROM roll_extracts WHERE NOT {sql_missing('VOTER_ID')}")


def coerce_float_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """SPL_ID as plain decimal text with a fraction digit ('123' -> '123.0')."""
    rows = _drop_missing_keys(_raw(spark, data_dir), CFG)
    return rows.select("extracted_on", "VOTER_ID",
                       C.coerce_float_text(C.null_missing("SPL_ID", CFG.missing_tokens)).alias("SPL_ID"))


COERCE_FLOAT_TEXT_SQL = (f"SELECT extracted_on, VOTER_ID, {sql_float_text('SPL_ID')} AS SPL_ID "
                         f"FROM roll_extracts WHERE NOT {sql_missing('VOTER_ID')}")


def clean_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phone numbers reduced to their digits; null when none."""
    return _raw(spark, data_dir).select("extracted_on", "VOTER_ID",
                                        C.clean_phone("PHONE_NUM", CFG.missing_tokens).alias("PHONE_NUM"))


CLEAN_PHONE_SQL = f"SELECT extracted_on, VOTER_ID, {sql_phone('PHONE_NUM')} AS PHONE_NUM FROM roll_extracts"


def coerce_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed extract rows with every column typed by its name."""
    return _typed(spark, data_dir)


COERCE_BY_NAME_SQL = TYPED_EXTRACTS_SQL


# ---- reports -------------------------------------------------------------------

def invalid_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Present keys that do not read as whole numbers, per extract."""
    rows = _drop_missing_keys(_raw(spark, data_dir), CFG)
    return (rows.where(C.coerce_integer(F.col("VOTER_ID")).isNull())
            .groupBy("extracted_on", "VOTER_ID").agg(F.count(F.lit(1)).alias("rows")))


INVALID_KEY_REPORT_SQL = (f"SELECT extracted_on, VOTER_ID, count(*) AS rows FROM roll_extracts "
                          f"WHERE NOT {sql_missing('VOTER_ID')} AND ({sql_integer('VOTER_ID')}) IS NULL "
                          f"GROUP BY extracted_on, VOTER_ID")


def count_loaded_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per extract: rows read, rows with a key, and distinct typed keys."""
    raw = _raw(spark, data_dir)
    keyed = ~C.is_missing("VOTER_ID", CFG.missing_tokens)
    key = F.when(keyed, C.coerce_integer(F.col("VOTER_ID")))
    per_key = (raw.groupBy("extracted_on", key.alias("k"))
               .agg(F.count(F.lit(1)).alias("n"), F.count(F.when(keyed, 1)).alias("loaded")))
    return (per_key.groupBy("extracted_on")
            .agg(F.sum("n").alias("rows_read"), F.sum("loaded").alias("rows_loaded"),
                 F.count("k").alias("voters")))


COUNT_LOADED_ROWS_SQL = f"""
SELECT extracted_on, count(*) AS rows_read,
       count(*) FILTER (WHERE NOT {sql_missing('VOTER_ID')}) AS rows_loaded,
       count(DISTINCT CASE WHEN NOT {sql_missing('VOTER_ID')} THEN {sql_integer('VOTER_ID')} END) AS voters
FROM roll_extracts GROUP BY extracted_on
"""


def max_registration_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest parsed registration date per extract, and how far behind it is."""
    reg = C.parse_date_lenient(C.null_missing("REGISTRATION_DATE", CFG.missing_tokens), CFG.date_formats)
    return (_raw(spark, data_dir).groupBy("extracted_on")
            .agg(F.max(reg).alias("latest_registration"))
            .withColumn("days_behind", F.datediff("extracted_on", "latest_registration").cast("int")))


MAX_REGISTRATION_DATE_SQL = f"""
SELECT extracted_on, latest_registration, CAST(extracted_on - latest_registration AS INTEGER) AS days_behind
FROM (SELECT extracted_on, max({sql_date('REGISTRATION_DATE')}) AS latest_registration
      FROM roll_extracts GROUP BY extracted_on)
"""


def register_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per extract and column: rows, missing cells, present-but-invalid cells
    and distinct typed values.  Columns are unpivoted into (column, cell)
    rows and then typed, one expression per kind of column; the distinct count is a
    two-phase aggregation on the value, so one column with many values spreads over tasks."""
    raw = tables.spread(_raw(spark, data_dir))
    by_kind: dict[str, list[str]] = {}
    for c in _columns(raw):
        by_kind.setdefault(C.column_kind(c, CFG), []).append(c)
    cells = raw.select("extracted_on", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("cell")) for c in _columns(raw)])))
    value = F.coalesce(*[F.when(F.col("column_name").isin(names), C.typed_cell(names[0], CFG, F.col("cell")).cast("string"))
                         for names in by_kind.values()])
    missing = C.is_missing("cell", CFG.missing_tokens)
    return (cells.select("extracted_on", "column_name", missing.alias("missing"), value.alias("value"))
            .groupBy("extracted_on", "column_name")
            .agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("missing"), 1)).alias("missing"),
                 F.count(F.when(~F.col("missing") & F.col("value").isNull(), 1)).alias("invalid"),
                 F.countDistinct("value").alias("distinct_values")))


def _quality_sql() -> str:
    parts = []
    for c in REGISTER_COLUMNS:
        typed = f"CAST(({sql_typed(c)}) AS VARCHAR)"
        parts.append(
            f"SELECT extracted_on, '{c}' AS column_name, count(*) AS rows, "
            f"count(*) FILTER (WHERE {sql_missing(c)}) AS missing, "
            f"count(*) FILTER (WHERE NOT {sql_missing(c)} AND {typed} IS NULL) AS invalid, "
            f"count(DISTINCT {typed}) AS distinct_values FROM roll_extracts GROUP BY extracted_on")
    return "\nUNION ALL\n".join(parts)


REGISTER_DATA_QUALITY_SQL = _quality_sql()


def duplicate_voter_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys with several rows in one extract, and how many distinct typed
    rows they have (1: exact repeats only).  Rows are compared through a
    fingerprint of the whole typed row, so only (key, fingerprint) moves."""
    typed = _typed(spark, data_dir).where(F.col("VOTER_ID").isNotNull())
    cols = [c for c in typed.columns if c != "extracted_on"]
    per_row = (typed.select("extracted_on", "VOTER_ID", payload_fingerprint(cols).alias("fp"))
               .groupBy("extracted_on", "VOTER_ID", "fp").agg(F.count(F.lit(1)).alias("n")))
    return (per_row.groupBy("extracted_on", "VOTER_ID")
            .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_payloads"))
            .where(F.col("rows") > 1))


DUPLICATE_VOTER_IDS_SQL = f"""
WITH t AS ({TYPED_EXTRACTS_SQL}),
d AS (SELECT *, count(*) AS n FROM t WHERE VOTER_ID IS NOT NULL GROUP BY ALL)
SELECT extracted_on, VOTER_ID, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_payloads
FROM d GROUP BY extracted_on, VOTER_ID HAVING sum(n) > 1
"""


def inactive_voter_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per extract, county, voter status and status reason."""
    return (_typed(spark, data_dir)
            .groupBy("extracted_on", "COUNTY_CODE", "VOTER_STATUS", "STATUS_REASON")
            .agg(F.count(F.lit(1)).alias("rows")))


INACTIVE_VOTER_REPORT_SQL = f"""
SELECT extracted_on, COUNTY_CODE, VOTER_STATUS, STATUS_REASON, count(*) AS rows
FROM ({TYPED_EXTRACTS_SQL}) GROUP BY ALL
"""


def county_register_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per extract and county: voters, active voters, voters with a phone,
    voters mailing abroad (distinct readable keys each).  A county whose keys
    are all unreadable is reported with zeros."""
    per_voter = (_typed(spark, data_dir)
                 .groupBy("extracted_on", "COUNTY_CODE", "VOTER_ID")
                 .agg(F.bool_or(F.col("VOTER_STATUS") == "Active").alias("active"),
                      F.bool_or(F.col("PHONE_NUM").isNotNull()).alias("phone"),
                      F.bool_or(F.col("MAILING_COUNTRY").isNotNull()).alias("abroad")))
    return (per_voter.groupBy("extracted_on", "COUNTY_CODE")
            .agg(F.count("VOTER_ID").alias("voters"), F.count(F.when(F.col("active"), F.col("VOTER_ID"))).alias("active"),
                 F.count(F.when(F.col("phone"), F.col("VOTER_ID"))).alias("with_phone"),
                 F.count(F.when(F.col("abroad"), F.col("VOTER_ID"))).alias("abroad")))


COUNTY_REGISTER_SUMMARY_SQL = f"""
SELECT extracted_on, COUNTY_CODE, count(DISTINCT VOTER_ID) AS voters,
       count(DISTINCT VOTER_ID) FILTER (WHERE VOTER_STATUS = 'Active') AS active,
       count(DISTINCT VOTER_ID) FILTER (WHERE PHONE_NUM IS NOT NULL) AS with_phone,
       count(DISTINCT VOTER_ID) FILTER (WHERE MAILING_COUNTRY IS NOT NULL) AS abroad
FROM ({TYPED_EXTRACTS_SQL}) GROUP BY extracted_on, COUNTY_CODE
"""


def approx_distinct_voters_by_county(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct voters per extract and county:
    fixed memory per group, mergeable partial sketches."""
    return (_typed(spark, data_dir)
            .groupBy("extracted_on", "COUNTY_CODE")
            .agg(F.approx_count_distinct("VOTER_ID", rsd).cast("double").alias("approx_voters")))


# ---- derived attributes of one extract ---------------------------------------------

def age_band(spark: SparkSession, data_dir: str, extracted_on=DEFAULT_EXTRACT, run_year: int = 2023) -> DataFrame:
    """Age band of each row of one extract."""
    rows = _typed_extract(spark, data_dir, extracted_on)
    return rows.select("VOTER_ID", "BIRTH_YEAR", _age_band(F.col("BIRTH_YEAR"), run_year, CFG).alias("AGE_RANGE"))


AGE_BAND_SQL = f"""
SELECT VOTER_ID, BIRTH_YEAR,
       CASE WHEN 2023 - BIRTH_YEAR >= 62 THEN '>62' WHEN 2023 - BIRTH_YEAR >= 55 THEN '55-61'
            WHEN 2023 - BIRTH_YEAR >= 45 THEN '45-54' WHEN 2023 - BIRTH_YEAR >= 35 THEN '35-44'
            WHEN 2023 - BIRTH_YEAR >= 25 THEN '25-34' WHEN 2023 - BIRTH_YEAR >= 18 THEN '18-24' ELSE '0' END AS AGE_RANGE
FROM ({TYPED_EXTRACTS_SQL}) WHERE extracted_on = DATE '2023-03-06'
"""


def _scores(spark: SparkSession, data_dir: str, extracted_on) -> DataFrame:
    rows = _typed_extract(spark, data_dir, extracted_on).select("VOTER_ID", "REGISTRATION_DATE")
    return rows.join(participation_counts(tables.votes(spark, data_dir), CFG), "VOTER_ID", "left")


def general_turnout_score(spark: SparkSession, data_dir: str, extracted_on=DEFAULT_EXTRACT) -> DataFrame:
    """PVG of each row of one extract."""
    s = _scores(spark, data_dir, extracted_on)
    return s.select("VOTER_ID", "REGISTRATION_DATE",
                    turnout_label("PVG", F.col("REGISTRATION_DATE"), F.col("general_votes"), CFG.score_cutoff,
                                  CFG.new_registrant_score).alias("PVG"))


def primary_turnout_score(spark: SparkSession, data_dir: str, extracted_on=DEFAULT_EXTRACT) -> DataFrame:
    """PVP of each row of one extract (new registrants: after the newest general)."""
    s = _scores(spark, data_dir, extracted_on)
    return s.select("VOTER_ID", "REGISTRATION_DATE",
                    turnout_label("PVP", F.col("REGISTRATION_DATE"), F.col("primary_votes"), CFG.score_cutoff,
                                  CFG.new_registrant_score).alias("PVP"))


def _score_sql(prefix: str, column: str) -> str:
    return f"""
SELECT t.VOTER_ID, t.REGISTRATION_DATE,
       '{prefix}' || CAST(CASE WHEN t.REGISTRATION_DATE > DATE '2022-11-08' THEN 5 ELSE coalesce(h.{column}, 0) END AS VARCHAR) AS {prefix}
FROM ({TYPED_EXTRACTS_SQL}) t LEFT JOIN ({PARTICIPATION_SQL}) h ON t.VOTER_ID = h.VOTER_ID
WHERE t.extracted_on = DATE '2023-03-06'
"""


GENERAL_TURNOUT_SCORE_SQL = _score_sql("PVG", "g")
PRIMARY_TURNOUT_SCORE_SQL = _score_sql("PVP", "p")


def classify_surnames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class label of every listed surname."""
    return surname_classes(tables.surname_stats(spark, data_dir), CFG)


CLASSIFY_SURNAMES_SQL = SURNAME_CLASS_SQL


def surname_class_per_voter(spark: SparkSession, data_dir: str, extracted_on=DEFAULT_EXTRACT) -> DataFrame:
    """Surname class of each row of one extract, by exact surname."""
    rows = _typed_extract(spark, data_dir, extracted_on).select("VOTER_ID", "LAST_NAME")
    classes = surname_classes(tables.surname_stats(spark, data_dir), CFG)
    return rows.join(classes, "LAST_NAME", "left").select("VOTER_ID", "LAST_NAME", "RACE")


SURNAME_CLASS_PER_VOTER_SQL = f"""
SELECT t.VOTER_ID, t.LAST_NAME, s.RACE
FROM ({TYPED_EXTRACTS_SQL}) t LEFT JOIN ({SURNAME_CLASS_SQL}) s ON t.LAST_NAME = s.LAST_NAME
WHERE t.extracted_on = DATE '2023-03-06'
"""


def valid_from_date(spark: SparkSession, data_dir: str, extracted_on=DEFAULT_EXTRACT,
                    run_date=DEFAULT_EXTRACT) -> DataFrame:
    """Version start of each row of one extract for a run on ``run_date``."""
    floor = valid_from_floor(as_date(run_date), CFG.valid_from_lookback_days)
    rows = _typed_extract(spark, data_dir, extracted_on)
    latest = latest_action(CFG.action_date_columns)
    return rows.select("VOTER_ID", latest.alias("latest_action"),
                       F.greatest(latest, F.lit(floor)).alias("VALID_FROM_DATE"))


VALID_FROM_DATE_SQL = f"""
SELECT VOTER_ID, latest_action, greatest(coalesce(latest_action, DATE '2023-02-01'), DATE '2023-02-01') AS VALID_FROM_DATE
FROM (SELECT VOTER_ID,
             CASE WHEN coalesce(REGISTRATION_DATE, PARTY_AFFILIATION_DATE, EFFECTIVE_DATE) IS NULL THEN NULL
                  ELSE greatest(coalesce(REGISTRATION_DATE, DATE '0001-01-01'), coalesce(PARTY_AFFILIATION_DATE, DATE '0001-01-01'),
                                coalesce(EFFECTIVE_DATE, DATE '0001-01-01')) END AS latest_action
      FROM ({TYPED_EXTRACTS_SQL}) WHERE extracted_on = DATE '2023-03-06')
"""


def _enriched_sql(extracted_on: str) -> str:
    cols = ", ".join(f"t.{c}" for c in REGISTER_COLUMNS)
    return f"""
SELECT {cols},
       'PVG' || CAST(CASE WHEN t.REGISTRATION_DATE > DATE '2022-11-08' THEN 5 ELSE coalesce(h.g, 0) END AS VARCHAR) AS PVG,
       'PVP' || CAST(CASE WHEN t.REGISTRATION_DATE > DATE '2022-11-08' THEN 5 ELSE coalesce(h.p, 0) END AS VARCHAR) AS PVP,
       CASE WHEN 2023 - t.BIRTH_YEAR >= 62 THEN '>62' WHEN 2023 - t.BIRTH_YEAR >= 55 THEN '55-61'
            WHEN 2023 - t.BIRTH_YEAR >= 45 THEN '45-54' WHEN 2023 - t.BIRTH_YEAR >= 35 THEN '35-44'
            WHEN 2023 - t.BIRTH_YEAR >= 25 THEN '25-34' WHEN 2023 - t.BIRTH_YEAR >= 18 THEN '18-24' ELSE '0' END AS AGE_RANGE,
       s.RACE
FROM ({TYPED_EXTRACTS_SQL}) t
LEFT JOIN ({PARTICIPATION_SQL}) h ON t.VOTER_ID = h.VOTER_ID
LEFT JOIN ({SURNAME_CLASS_SQL}) s ON t.LAST_NAME = s.LAST_NAME
WHERE t.extracted_on = DATE '{extracted_on}'
"""


# The 2023-03-06 extract enriched, validity dates empty.
ENRICH_REGISTER_SNAPSHOT_SQL = (f"SELECT *, CAST(NULL AS DATE) AS VALID_FROM_DATE, CAST(NULL AS DATE) AS VALID_TO_DATE "
                                f"FROM ({_enriched_sql('2023-03-06')})")

# First load of the change history from the 2023-01-09 extract: versions
# start at the latest non-null action date.
SCD2_FIRST_LOAD_SQL = f"""
SELECT *,
       CASE WHEN coalesce(REGISTRATION_DATE, PARTY_AFFILIATION_DATE, EFFECTIVE_DATE) IS NULL THEN NULL
            ELSE greatest(coalesce(REGISTRATION_DATE, DATE '0001-01-01'), coalesce(PARTY_AFFILIATION_DATE, DATE '0001-01-01'),
                          coalesce(EFFECTIVE_DATE, DATE '0001-01-01')) END AS VALID_FROM_DATE,
       CAST(NULL AS DATE) AS VALID_TO_DATE
FROM ({_enriched_sql('2023-01-09')})
"""


_PAYLOAD = ", ".join([*REGISTER_COLUMNS, "PVG", "PVP", "AGE_RANGE", "RACE"])

# Open and closed versions per score and age band after the first load
# (2023-01-09) and the monthly step for 2023-02-06, stated with set
# differences (EXCEPT compares rows with nulls equal).
SCORE_BAND_CROSSTAB_SQL = f"""
WITH o AS ({_enriched_sql('2023-01-09')}),
n AS ({_enriched_sql('2023-02-06')}),
k AS (SELECT DISTINCT VOTER_ID FROM (SELECT {_PAYLOAD} FROM o EXCEPT SELECT {_PAYLOAD} FROM n)),
still AS (SELECT * FROM o WHERE VOTER_ID NOT IN (SELECT VOTER_ID FROM k)),
a AS (SELECT DISTINCT VOTER_ID FROM (SELECT {_PAYLOAD} FROM n EXCEPT SELECT {_PAYLOAD} FROM still)),
h AS (SELECT PVG, AGE_RANGE, CASE WHEN VOTER_ID IN (SELECT VOTER_ID FROM k) THEN 'closed' ELSE 'open' END AS state FROM o
      UNION ALL
      SELECT PVG, AGE_RANGE, 'open' AS state FROM n WHERE VOTER_ID IN (SELECT VOTER_ID FROM a))
SELECT state, PVG, AGE_RANGE, count(*) AS versions FROM h GROUP BY state, PVG, AGE_RANGE
"""
