"""Settings of the register pipeline.

Everything a job needs to know about the register lives in one frozen
object, so that jobs take it as a parameter and tests can vary it.  The
defaults describe the state master voter list as the monthly job uses it.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


# Cells that read as missing: the default missing-value markers of the
# pandas CSV reader, matched case-sensitively against the whole cell.
MISSING_TOKENS: tuple[str, ...] = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "n/a", "nan", "null",
)

# Register columns stored as 64-bit integers.
INTEGER_COLUMNS: tuple[str, ...] = (
    "VOTER_ID", "COUNTY_CODE", "PRECINCT_NAME", "ADDRESS_LIBRARY_ID", "HOUSE_NUM",
    "RESIDENTIAL_ZIP_CODE", "RESIDENTIAL_ZIP_PLUS", "BIRTH_YEAR", "PRECINCT",
    "VOTER_STATUS_ID", "MAILING_ZIP_CODE", "MAILING_ZIP_PLUS",
)

# Register columns stored as the text of a floating-point number.
FLOAT_TEXT_COLUMNS: tuple[str, ...] = ("SPL_ID",)

# Elections of interest, newest first.  Only the first four of each list are
# scored; the oldest general is read but never counted.
GENERAL_ELECTIONS: tuple[str, ...] = (
    "2022-11-08", "2020-11-03", "2018-11-06", "2016-11-08", "2014-11-04",
)
PRIMARY_ELECTIONS: tuple[str, ...] = (
    "2022-06-28", "2020-06-30", "2018-06-26", "2016-06-28",
)

# Age bands as (label, lowest age, highest age exclusive); ages outside all
# bands (under 18, or no birth year) get the fallback label.
AGE_BANDS: tuple[tuple[str, int, int | None], ...] = (
    ("18-24", 18, 25), ("25-34", 25, 35), ("35-44", 35, 45),
    ("45-54", 45, 55), ("55-61", 55, 62), (">62", 62, None),
)
AGE_FALLBACK = "0"

# Surname classes in precedence order: (label, share column).  The first
# share at or above the threshold wins; a listed surname with none gets
# the fallback label.
SURNAME_CLASSES: tuple[tuple[str, str], ...] = (
    ("White", "pctwhite"), ("Asian", "pctapi"), ("Black", "pctblack"),
    ("Hispanic", "pcthispanic"),
)
SURNAME_THRESHOLD = 80.0
SURNAME_FALLBACK = "norace"

# Columns whose latest value dates a voter's last registration action.
ACTION_DATE_COLUMNS: tuple[str, ...] = (
    "REGISTRATION_DATE", "PARTY_AFFILIATION_DATE", "EFFECTIVE_DATE",
)

# Substring (any case) that marks a register member inside a delivery.
MEMBER_TOKEN = "ex-003_master_voter_list"

KEY = "VOTER_ID"
DERIVED_COLUMNS: tuple[str, ...] = ("PVG", "PVP", "AGE_RANGE", "RACE")
VALID_FROM = "VALID_FROM_DATE"
VALID_TO = "VALID_TO_DATE"
VALIDITY_COLUMNS: tuple[str, ...] = (VALID_FROM, VALID_TO)


@dataclass(frozen=True)
class RegisterConfig:
    """All knobs of the pipeline; the defaults are the register's own."""

    key: str = KEY
    missing_tokens: tuple[str, ...] = MISSING_TOKENS
    integer_columns: tuple[str, ...] = INTEGER_COLUMNS
    float_text_columns: tuple[str, ...] = FLOAT_TEXT_COLUMNS
    phone_column: str = "PHONE_NUM"
    surname_column: str = "LAST_NAME"
    birth_year_column: str = "BIRTH_YEAR"
    registration_column: str = "REGISTRATION_DATE"
    generals: tuple[str, ...] = GENERAL_ELECTIONS
    primaries: tuple[str, ...] = PRIMARY_ELECTIONS
    scored_elections: int = 4
    new_registrant_score: int = 5
    age_bands: tuple[tuple[str, int, int | None], ...] = AGE_BANDS
    age_fallback: str = AGE_FALLBACK
    surname_classes: tuple[tuple[str, str], ...] = SURNAME_CLASSES
    surname_threshold: float = SURNAME_THRESHOLD
    surname_fallback: str = SURNAME_FALLBACK
    action_date_columns: tuple[str, ...] = ACTION_DATE_COLUMNS
    member_token: str = MEMBER_TOKEN
    valid_from_lookback_days: int = 30
    date_formats: tuple[str, ...] = ("M/d/yyyy", "yyyy-MM-dd")
    derived_columns: tuple[str, ...] = DERIVED_COLUMNS
    extra: dict = field(default_factory=dict, compare=False)

    @property
    def scored_generals(self) -> tuple[str, ...]:
        return self.generals[: self.scored_elections]

    @property
    def scored_primaries(self) -> tuple[str, ...]:
        return self.primaries[: self.scored_elections]

    @property
    def elections(self) -> tuple[str, ...]:
        return self.generals + self.primaries

    @property
    def score_cutoff(self) -> dt.date:
        """Registrations after the newest general count as new registrants."""
        return dt.date.fromisoformat(self.generals[0])


DEFAULT_CONFIG = RegisterConfig()
