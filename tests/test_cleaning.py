"""Cell cleaning and typing rules on hand-made cells."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rollkeeper.functions import cleaning as C


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_missing_tokens_are_whole_cell_and_case_sensitive(spark):
    values = ["nan", "NULL", "NA", "", None, "Nan", "banana", " NA", "NONE", "7", "#N/A", "<NA>"]
    got = one_column(spark, values, lambda c: C.null_missing(c))
    assert got == [None, None, None, None, None, "Nan", "banana", " NA", "NONE", "7", None, None]


def test_lenient_dates(spark):
    values = ["1/5/2020", "01/05/2020", "2020-01-05", "02/30/2020", "junk", "00/00/0000", " 1/5/2020",
              "1/5/20201", None]
    got = one_column(spark, values, lambda c: C.parse_date_lenient(c))
    jan5 = dt.date(2020, 1, 5)
    assert got == [jan5, jan5, jan5, None, None, None, None, None, None]


def test_strict_dates_fail_on_junk(spark):
    ok = one_column(spark, ["01/05/2020", "NA", None, "1/5/2020"], lambda c: C.parse_date_strict(c, "D"))
    assert ok == [dt.date(2020, 1, 5), None, None, dt.date(2020, 1, 5)]
    with pytest.raises(Exception, match="not a M/d/yyyy date"):
        one_column(spark, ["01/05/2020", "junk"], lambda c: C.parse_date_strict(c, "D"))


def test_integers(spark):
    values = ["12.0", "00501", "1e3", " 7", "12A", "12.5", "P-UNK", "K1A 0B1", "9223372036854775807",
              "9223372036854775808", "100000144E0", "-3", None]
    got = one_column(spark, values, lambda c: C.coerce_integer(c))
    assert got == [12, 501, 1000, 7, None, None, None, None, 9223372036854775807, None, 100000144, -3, None]


def test_float_text(spark):
    values = ["123", "400127.0", "12345678", "1.25", "x", "1e3", None]
    got = one_column(spark, values, lambda c: C.coerce_float_text(c))
    assert got == ["123.0", "400127.0", "12345678.0", "1.25", None, "1000.0", None]


def test_phone(spark):
    # Made-up numbers in the fictional 555 exchange.
    values = ["(303) 555-0142", "+1 303 555 0142", "303.555.0142 x12", "NONE", "NA", None, "1.#IND"]
    got = one_column(spark, values, lambda c: C.clean_phone(c))
    assert got == ["3035550142", "13035550142", "303555014212", None, None, None, None]


def test_coerce_by_name_types_by_column_name(spark):
    df = spark.createDataFrame(
        [("0123", "7", "1/5/2020", "(303) 555-0142", "400127", "NA", "x"),
         ("12.0", "", "junk", "NONE", "1.5", "KARVEL", None)],
        "VOTER_ID string, COUNTY_CODE string, UPDATED_DATE string, PHONE_NUM string, SPL_ID string, "
        "LAST_NAME string, OTHER string")
    out = C.coerce_by_name(df)
    assert [f.dataType.simpleString() for f in out.schema.fields] == \
        ["bigint", "bigint", "date", "string", "string", "string", "string"]
    rows = [tuple(r) for r in out.collect()]
    assert rows == [(123, 7, dt.date(2020, 1, 5), "3035550142", "400127.0", None, "x"),
                    (12, None, None, None, "1.5", "KARVEL", None)]


def test_required_key_fails_on_unreadable_key(spark):
    df = spark.createDataFrame([("abc",)], "VOTER_ID string")
    with pytest.raises(Exception, match="does not parse as an integer"):
        C.coerce_by_name(df, require_key=True).collect()


def test_float_text_with_exponents(spark):
    cells = {"1e25": "10000000000000000000000000.0", "2.5e-20": "0.000000000000000000025", "-1.25E1": "-12.5", "400127E0": "400127.0",
             ".5e1": "5.0", "00.10e+2": "10.0", "0e5": "0.0", "1e9999": None, "e5": None}
    df = spark.createDataFrame([(c,) for c in cells], "cell string")
    assert {r.cell: r.text for r in df.select("cell", C.coerce_float_text("cell").alias("text")).collect()} == cells


def test_typing_a_column_stays_small_code():
    # The JVM interprets methods that grow too long: an expression must not repeat its parts over and over.
    assert str(C.coerce_float_text(F.lit("cell"))).count("cell") < 40


def test_cells_that_print_otherwise_type_as_before(spark):
    values = ["7\n", "\t7", "+5", "-0", "007", "-.50", "5.", "999999999999999999999"]
    assert one_column(spark, values, C.coerce_integer) == [7, None, 5, 0, 7, None, 5, None]
    assert one_column(spark, values, C.coerce_float_text) == ["7.0", None, "5.0", "0.0", "7.0", "-0.5", "5.0", "999999999999999999999.0"]
    dates = ["2020-01-05\n", "1/5/2020\n", "2/29/2023", "2/29/2024", "2020-02-30"]
    assert one_column(spark, dates, C.parse_date_lenient) == [None, None, None, dt.date(2024, 2, 29), None]
