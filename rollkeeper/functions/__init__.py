"""Column expressions: pure functions from Columns to Columns.

Everything here compiles to built-in Spark expressions, so it stays inside
whole-stage code generation; nothing calls back into Python per row.
"""

from rollkeeper.functions.cleaning import (
    clean_phone,
    coerce_by_name,
    coerce_float_text,
    coerce_integer,
    is_missing,
    null_missing,
    parse_date_lenient,
    parse_date_strict,
    require_integer_key,
)
from rollkeeper.functions.scoring import age_band, surname_class, turnout_label
from rollkeeper.functions.dates import closing_date, latest_action, valid_from_floor

__all__ = [
    "age_band", "clean_phone", "closing_date", "coerce_by_name", "coerce_float_text",
    "coerce_integer", "is_missing", "latest_action", "null_missing", "parse_date_lenient",
    "parse_date_strict", "require_integer_key", "surname_class", "turnout_label",
    "valid_from_floor",
]
