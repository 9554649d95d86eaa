"""Building blocks of the reference SQL that states, in plain DuckDB SQL over
the landed tables, what several register jobs return.  Tests run the
reference SQL beside the Spark job and compare the rows.

The typing rules here restate those of ``rollkeeper.functions.cleaning``
independently, in SQL.
"""

from __future__ import annotations

from rollkeeper.config import DEFAULT_CONFIG

# The register's columns in file order, as landed in roll_extracts.
REGISTER_COLUMNS: tuple[str, ...] = (
    "VOTER_ID", "COUNTY_CODE", "COUNTY", "LAST_NAME", "FIRST_NAME", "MIDDLE_NAME", "NAME_SUFFIX",
    "REGISTRATION_DATE", "EFFECTIVE_DATE", "PHONE_NUM", "HOUSE_NUM", "STREET_NAME", "STREET_TYPE",
    "UNIT_TYPE", "UNIT_NUM", "ADDRESS_LIBRARY_ID", "RESIDENTIAL_ADDRESS", "RESIDENTIAL_CITY",
    "RESIDENTIAL_STATE", "RESIDENTIAL_ZIP_CODE", "RESIDENTIAL_ZIP_PLUS", "MAILING_ADDRESS_1",
    "MAILING_CITY", "MAILING_STATE", "MAILING_ZIP_CODE", "MAILING_ZIP_PLUS", "MAILING_COUNTRY",
    "PRECINCT_NAME", "PRECINCT", "SPL_ID", "VOTER_STATUS_ID", "VOTER_STATUS", "STATUS_REASON",
    "BIRTH_YEAR", "GENDER", "PARTY", "PARTY_AFFILIATION_DATE", "CONGRESSIONAL", "STATE_SENATE",
    "STATE_HOUSE",
)

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in DEFAULT_CONFIG.missing_tokens)
_NUMERAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def sql_missing(c: str) -> str:
    return f"({c} IS NULL OR {c} IN ({_TOKENS}))"


def sql_present(c: str) -> str:
    return f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END"


def sql_date(c: str) -> str:
    v = sql_present(c)
    return (f"CASE WHEN regexp_matches({v}, '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}$') "
            f"THEN CAST(try_strptime({v}, '%m/%d/%Y') AS DATE) "
            f"WHEN regexp_matches({v}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') "
            f"THEN CAST(try_strptime({v}, '%Y-%m-%d') AS DATE) END")


def sql_integer(c: str) -> str:
    v = f"trim({sql_present(c)})"
    d = f"try_cast({v} AS DECIMAL(38,18))"
    return (f"CASE WHEN regexp_matches({v}, '{_NUMERAL}') AND {d} % 1 = 0 "
            f"THEN try_cast({d} AS BIGINT) END")


def sql_float_text(c: str) -> str:
    v = f"trim({sql_present(c)})"
    d = f"try_cast({v} AS DECIMAL(38,18))"
    stripped = f"regexp_replace(CAST({d} AS VARCHAR), '0+$', '')"
    return (f"CASE WHEN regexp_matches({v}, '{_NUMERAL}') "
            f"THEN regexp_replace({stripped}, '\\.$', '.0') END")


def sql_phone(c: str) -> str:
    return f"nullif(regexp_replace({sql_present(c)}, '[^0-9]', '', 'g'), '')"


def sql_typed(c: str) -> str:
    if "date" in c.lower():
        return sql_date(c)
    if c in DEFAULT_CONFIG.integer_columns:
        return sql_integer(c)
    if c in DEFAULT_CONFIG.float_text_columns:
        return sql_float_text(c)
    if c == DEFAULT_CONFIG.phone_column:
        return sql_phone(c)
    return sql_present(c)


TYPED_SELECT = ",\n    ".join(f"{sql_typed(c)} AS {c}" for c in REGISTER_COLUMNS)

# Rows kept by drop_missing_keys, every column typed by name.
TYPED_EXTRACTS_SQL = f"""
SELECT extracted_on,
    {TYPED_SELECT}
FROM roll_extracts
WHERE NOT {sql_missing('VOTER_ID')}
"""

# Ballot counts per voter in the four scored generals and primaries.
PARTICIPATION_SQL = """
SELECT VOTER_ID,
       count(*) FILTER (WHERE ELECTION_DATE IN ('2022-11-08', '2020-11-03', '2018-11-06', '2016-11-08')) AS g,
       count(*) FILTER (WHERE ELECTION_DATE IN ('2022-06-28', '2020-06-30', '2018-06-26', '2016-06-28')) AS p
FROM vote_history GROUP BY VOTER_ID
"""

# Surname class per listed surname.
SURNAME_CLASS_SQL = """
SELECT name AS LAST_NAME,
       CASE WHEN try_cast(pctwhite AS DOUBLE) >= 80 AND NOT isnan(try_cast(pctwhite AS DOUBLE)) THEN 'White'
            WHEN try_cast(pctapi AS DOUBLE) >= 80 AND NOT isnan(try_cast(pctapi AS DOUBLE)) THEN 'Asian'
            WHEN try_cast(pctblack AS DOUBLE) >= 80 AND NOT isnan(try_cast(pctblack AS DOUBLE)) THEN 'Black'
            WHEN try_cast(pcthispanic AS DOUBLE) >= 80 AND NOT isnan(try_cast(pcthispanic AS DOUBLE)) THEN 'Hispanic'
            ELSE 'norace' END AS RACE
FROM surname_stats
"""
