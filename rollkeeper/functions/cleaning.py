"""Cleaning and typing of register text cells.

A register arrives with every cell as text.  Each column is typed by its
name: date-named columns become dates, the integer columns 64-bit integers,
the float-text columns canonical decimal text, the phone column its digits,
and everything else stays text.  Whole-cell missing-value markers become
null first, everywhere.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from rollkeeper.config import DEFAULT_CONFIG, RegisterConfig

# A decimal numeral: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent.  Surrounding spaces are trimmed first.
NUMERAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Shapes accepted by each date format; the formatter alone would accept
# surrounding text or over-long years.
DATE_SHAPES = {
    "M/d/yyyy": r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z",
    "MM/dd/yyyy": r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z",
    "yyyy-MM-dd": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
}

# Wide enough for every 64-bit integer with room for 18 fraction digits.
_EXACT_DECIMAL = "decimal(38,18)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: Column | str, tokens: Iterable[str] = DEFAULT_CONFIG.missing_tokens) -> Column:
    """True when the cell is null or exactly one of the missing-value tokens."""
    c = _col(c)
    return c.isNull() | c.isin(list(tokens))


def null_missing(c: Column | str, tokens: Iterable[str] = DEFAULT_CONFIG.missing_tokens) -> Column:
    """The cell unchanged, or null when it is a missing-value token."""
    c = _col(c)
    return F.when(~c.isin(list(tokens)), c)


def parse_date_lenient(c: Column | str, formats: Iterable[str] = DEFAULT_CONFIG.date_formats) -> Column:
    """First format whose shape and calendar both fit; null otherwise."""
    c = _col(c)
    attempts = []
    for fmt in formats:
        shape = DATE_SHAPES.get(fmt)
        attempts.append(F.when(c.rlike(shape), _shaped_date(c, fmt)) if shape else F.try_to_date(c, fmt))
    return F.coalesce(*attempts) if len(attempts) > 1 else attempts[0]


def _shaped_date(c: Column, fmt: str) -> Column:
    """A cell in the shape of ``fmt`` as a date, null if the calendar lacks it.  Casting year-month-day text
    takes a fraction of the time that a format's parser needs."""
    if not fmt.startswith("y"):
        c = F.concat_ws("-", F.substring_index(c, "/", -1), F.substring_index(c, "/", 1),
                        F.substring_index(F.substring_index(c, "/", 2), "/", -1))
    return c.try_cast("date")


def parse_date_strict(c: Column | str, column_name: str, fmt: str = "M/d/yyyy",
                      tokens: Iterable[str] = DEFAULT_CONFIG.missing_tokens) -> Column:
    """Month/day/year; a missing cell is null and any other bad cell fails the job."""
    c = _col(c)
    shape = DATE_SHAPES.get(fmt)
    parsed = F.try_to_date(c, fmt)
    if shape:
        parsed = F.when(c.rlike(shape), parsed)
    bad = ~is_missing(c, tokens) & parsed.isNull()
    message = F.concat(F.lit(f"{column_name}: not a {fmt} date: '"), c, F.lit("'"))
    return F.when(bad, F.raise_error(message).cast("date")).otherwise(parsed)


def _exact_number(c: Column) -> Column:
    trimmed = F.trim(c)
    return F.when(trimmed.rlike(NUMERAL_PATTERN), trimmed.try_cast(_EXACT_DECIMAL))


# Most cells are integers as a bigint prints them and take a direct cast.  So do plain
# integers short enough to fit; only other numerals (fractions, exponents, very
# long digit runs) go through the exact decimal.
PLAIN_INTEGER_PATTERN = r"^[+-]?[0-9]{1,18}$"


def _prints_as_integer(c: Column) -> Column:
    """True for the text of a bigint: no spaces, plus sign or leading zeros."""
    return c.try_cast("bigint").cast("string") == c


def coerce_integer(c: Column | str) -> Column:
    """Whole-valued numerals as bigint ('12.0', '00501', '1e3', ' 7'); others null."""
    trimmed = F.trim(_col(c))
    number = _exact_number(_col(c))
    return (F.when(_prints_as_integer(_col(c)), _col(c).try_cast("bigint"))
            .when(trimmed.rlike(PLAIN_INTEGER_PATTERN), trimmed.try_cast("bigint"))
            .when(number % 1 == 0, number.try_cast("bigint")))


def _without_exponent(cell: Column) -> Column:
    """A numeral with an exponent as plain digits: the point moves through the text.  Exponents of four
    digits and more are beyond every floating-point number: null."""
    whole = F.regexp_extract(cell, r"^[+-]?([0-9]*)", 1)
    digits = F.concat(whole, F.regexp_extract(cell, r"^[+-]?[0-9]*\.([0-9]*)", 1))
    point = F.length(whole) + F.regexp_extract(cell, r"[eE]([+-]?[0-9]{1,3})$", 1).try_cast("int")
    before = F.greatest(1 - point, F.lit(0))
    padded = F.concat(F.repeat(F.lit("0"), before), digits, F.repeat(F.lit("0"), F.greatest(point - F.length(digits), F.lit(0))))
    return F.concat(F.regexp_extract(cell, r"^([+-]?)", 1), F.substring(padded, F.lit(1), point + before), F.lit("."),
                    F.substring(padded, point + before + 1, F.length(padded)))


def coerce_float_text(c: Column | str) -> Column:
    """Numerals as plain decimal text with one or more fraction digits: '123' -> '123.0'.

    The text is built from the cell's own digits, so it has any length and does
    not depend on how the session prints decimals."""
    cell = F.trim(_col(c))
    digits = F.when(cell.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"), cell).when(cell.rlike(NUMERAL_PATTERN), _without_exponent(cell))
    # Each step takes the one before it once: generated code grows with every mention of an expression.
    number = F.regexp_extract(digits, r"^\+?(-?[0-9]*\.?[0-9]*)", 1)
    for pattern, instead in ((r"^(-?)0+(?=[0-9])", "$1"), (r"^(-?)\.", "$10."), (r"^(-?[0-9]+)\.?$", "$1.0"),
                             (r"(\.[0-9]+?)0+$", "$1"), (r"^-0\.0$", "0.0")):
        number = F.regexp_replace(number, pattern, instead)
    return F.when(_prints_as_integer(_col(c)), F.concat(_col(c), F.lit(".0"))).otherwise(number)


def clean_phone(c: Column | str, tokens: Iterable[str] = DEFAULT_CONFIG.missing_tokens) -> Column:
    """Digits of the cell in order; null when missing or digit-free."""
    digits = F.regexp_replace(null_missing(c, tokens), r"[^0-9]", "")
    return F.nullif(digits, F.lit(""))


def column_kind(name: str, cfg: RegisterConfig = DEFAULT_CONFIG) -> str:
    """Type rule by name; the first match wins: date, integer, float text, phone, text."""
    if "date" in name.lower():
        return "date"
    if name in cfg.integer_columns:
        return "integer"
    if name in cfg.float_text_columns:
        return "float_text"
    if name == cfg.phone_column:
        return "phone"
    return "text"


def typed_cell(name: str, cfg: RegisterConfig = DEFAULT_CONFIG, source: Column | None = None) -> Column:
    """The typed value of one text column, following ``column_kind``."""
    raw = F.col(name) if source is None else source
    cell = null_missing(raw, cfg.missing_tokens)
    kind = column_kind(name, cfg)
    if kind == "date":
        return parse_date_lenient(cell, cfg.date_formats)
    if kind == "integer":
        return coerce_integer(cell)
    if kind == "float_text":
        return coerce_float_text(cell)
    if kind == "phone":
        return clean_phone(raw, cfg.missing_tokens)
    return cell


def require_integer_key(raw: Column, name: str, cfg: RegisterConfig = DEFAULT_CONFIG) -> Column:
    """The key as bigint; a present key that does not parse fails the job."""
    parsed = coerce_integer(null_missing(raw, cfg.missing_tokens))
    message = F.concat(F.lit(f"{name} does not parse as an integer: '"), raw, F.lit("'"))
    return F.when(parsed.isNull() & raw.isNotNull(), F.raise_error(message).cast("bigint")).otherwise(parsed)


def coerce_by_name(df: DataFrame, cfg: RegisterConfig = DEFAULT_CONFIG,
                   require_key: bool = False, passthrough: Iterable[str] = ()) -> DataFrame:
    """Type every text column by its name; other columns (and those named
    in ``passthrough``) are kept as they are.

    Two projections: missing-value tokens become null first, then each
    column is typed from its cleaned value.  Keeping them apart stops the
    token test from being repeated inside every typing expression, which
    keeps the generated code of wide registers compact.

    With ``require_key`` a key cell that is present but unreadable fails the
    job instead of silently becoming null.
    """
    keep = set(passthrough)
    typed_names = [f.name for f in df.schema.fields
                   if f.name not in keep and isinstance(f.dataType, StringType)]
    todo = set(typed_names)
    cleaned = df.select(*[null_missing(F.col(c), cfg.missing_tokens).alias(c) if c in todo else F.col(c)
                          for c in df.columns])
    out = []
    for name in df.columns:
        if name not in todo:
            out.append(F.col(name))
        elif require_key and name == cfg.key:
            out.append(require_integer_key(F.col(name), name, cfg).alias(name))
        else:
            out.append(_typed_clean(name, cfg).alias(name))
    return cleaned.select(*out)


def _typed_clean(name: str, cfg: RegisterConfig) -> Column:
    """Typed value of a column whose missing tokens are already null."""
    cell = F.col(name)
    kind = column_kind(name, cfg)
    if kind == "date":
        return parse_date_lenient(cell, cfg.date_formats)
    if kind == "integer":
        return coerce_integer(cell)
    if kind == "float_text":
        return coerce_float_text(cell)
    if kind == "phone":
        return F.nullif(F.regexp_replace(cell, r"[^0-9]", ""), F.lit(""))
    return cell
