"""One piece of mail per address of a register snapshot."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollkeeper.config import DEFAULT_CONFIG, RegisterConfig


def printed(column: str | Column) -> Column:
    """Text as it is printed: upper case, trimmed, one space for several; null if nothing is left."""
    return F.nullif(F.trim(F.regexp_replace(F.upper(column), " +", " ")), F.lit(""))


def printed_postcode(typed: Column, delivered: Column) -> Column:
    """A whole number with leading zeros to five digits; other text, such as a foreign postcode, as it was delivered."""
    digits = typed.cast("string")
    return F.when(typed.isNull(), printed(delivered)).when(F.length(digits) < 5, F.lpad(digits, 5, "0")).otherwise(digits)


def mailing_list(rows: DataFrame, wanted: Iterable[str], cfg: RegisterConfig = DEFAULT_CONFIG) -> DataFrame:
    """(address, city, state, postcode, country, voters, names): one row per mailing address of
    the active voters whose PVG is ``wanted``.

    ``rows`` are scored snapshot rows with ``delivered_postcode``, the postcode's own text (null if missing).
    Letter case and spacing never split an address, repeated rows change nothing, rows without an
    address are left out, and a voter with two addresses is listed at both."""
    name = printed(F.concat_ws(" ", printed("FIRST_NAME"), printed(cfg.surname_column)))
    place = {"address": printed("MAILING_ADDRESS_1"), "city": printed("MAILING_CITY"), "state": printed("MAILING_STATE"),
             "postcode": printed_postcode(F.col("MAILING_ZIP_CODE"), F.col("delivered_postcode")), "country": printed("MAILING_COUNTRY")}
    return (rows.where((F.col("VOTER_STATUS") == "Active") & F.col("PVG").isin(*wanted))
            .select(cfg.key, name.alias("name"), *[c.alias(n) for n, c in place.items()])
            .where("address IS NOT NULL")
            .groupBy(*place)
            .agg(F.countDistinct(cfg.key).alias("voters"), F.array_sort(F.collect_set("name")).alias("names")))
