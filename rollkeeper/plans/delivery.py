"""Jobs over the zipped monthly delivery (roll_deliveries).

Every job that reads the delivery's rows first lands the decoded register
lines once into a work table (zip expansion is the only Python step), then
parses from that table; the typed snapshot is derived by built-in
expressions only.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rollkeeper import storage
from rollkeeper.config import DEFAULT_CONFIG
from rollkeeper.functions import cleaning as C
from rollkeeper.functions.scoring import age_band
from rollkeeper.operators import sketches
from rollkeeper.operators.enrich import with_surname_class, with_turnout_scores
from rollkeeper.operators.graph import connected_components, with_component_size
from rollkeeper.operators.mailing import mailing_list
from rollkeeper.operators.matching import unlisted_surname_classes
from rollkeeper.operators.model import fit_and_score, turnout_features
from rollkeeper.operators.schema import schema_table
from rollkeeper.plans.pipelines import (
    PROVENANCE, LoadedDelivery, drop_missing_keys, land_register_lines, load_delivery, write_delivery)
from rollkeeper.sources import tables
from rollkeeper.sources.archives import (
    archive_members, collect_headers, header_lines, member_lines, parse_parts, schema_drift, stacked_columns)

CFG = DEFAULT_CONFIG
DELIVERY_DATE = dt.date(2023, 4, 10)


def _lines(spark: SparkSession, data_dir: str, purpose: str) -> tuple[DataFrame, str]:
    work = storage.new_work_dir(spark, purpose)
    return land_register_lines(tables.deliveries(spark, data_dir), work, CFG), work


def delivered(spark: SparkSession, data_dir: str, purpose: str = "delivery",
              columns: Iterable[str] | None = None) -> tuple[LoadedDelivery, str]:
    """The delivery parsed and typed (lazily, over landed lines); only
    ``columns`` and the key, if given."""
    lines, work = _lines(spark, data_dir, purpose)
    return load_delivery(tables.deliveries(spark, data_dir), work, CFG, lines, columns), work


def delivered_snapshot(spark: SparkSession, data_dir: str, purpose: str = "delivery",
                       columns: Iterable[str] | None = None) -> DataFrame:
    return delivered(spark, data_dir, purpose, columns)[0].snapshot


# ---- archives and lines -----------------------------------------------------

def scan_matching_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members of every distinct archive: whether the name carries the
    register token, and the uncompressed size."""
    return archive_members(tables.deliveries(spark, data_dir), CFG)


def expand_zip_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of every member of every distinct archive, raw bytes."""
    return member_lines(tables.deliveries(spark, data_dir)).drop("header")


def decode_member_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register members' lines decoded from code page 437."""
    return _lines(spark, data_dir, "decode")[0].drop("header")


def quarantine_overlong_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data lines with more fields than their member's header, stored with
    their count in a ``quarantine_report`` next to them."""
    lines, work = _lines(spark, data_dir, "quarantine")
    parts = parse_parts(lines, collect_headers(lines))
    seen = Observation("quarantine")
    parts.quarantined.observe(seen, F.count(F.lit(1)).alias("lines")).write.mode("overwrite") \
        .parquet(f"{work}/quarantine")
    storage.store_report(spark, f"{work}/quarantine_report", {"overlong_lines": seen.get["lines"]})
    return spark.read.parquet(f"{work}/quarantine")


def union_parts_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register parts stacked by column name, all text, over-long lines left out."""
    lines, _ = _lines(spark, data_dir, "union")
    parts = parse_parts(lines, collect_headers(lines))
    return parts.rows.select(*parts.columns)


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each register member's header against the register's known columns."""
    known = tables.register_columns(tables.extracts(spark, data_dir))
    return schema_drift(header_lines(tables.deliveries(spark, data_dir), CFG), known)


def delivery_header_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct header of the delivery: how many members and data lines carry it.  Quotes
    around names make no other header; order, letter case and spaces do."""
    lines, _ = _lines(spark, data_dir, "headers")
    names = spark.createDataFrame([(h.header, ",".join(h.columns)) for h in collect_headers(lines)], "header string, names string")
    is_first = F.col("line_no") == 1
    counts = lines.groupBy("header").agg(F.count(F.when(is_first, 1)).alias("members"), F.count(F.when(~is_first, 1)).alias("lines"))
    return (counts.join(names, "header").groupBy(F.col("names").alias("header"))
            .agg(F.sum("members").alias("members"), F.sum("lines").alias("lines")))


def parse_dates_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """The DATE columns parsed strictly as month/day/year: a present cell
    that does not parse fails the job."""
    lines, _ = _lines(spark, data_dir, "strict_dates")
    parts = parse_parts(lines, collect_headers(lines))
    dates = [c for c in parts.columns if "DATE" in c]
    return parts.rows.select("VOTER_ID", *[C.parse_date_strict(F.col(c), c).alias(c) for c in dates])


def archive_register_snapshot(spark: SparkSession, data_dir: str, snapshot_month: dt.date = dt.date(2023, 4, 1),
                              archive_dir: str | None = None) -> DataFrame:
    """Store the delivered month as a lightly typed archive partition:
    DATE columns parsed strictly, all else text with missing cells null.
    Replaces only that month's partition; rows and latest registration date
    are stored in an ``archive_report`` in the work folder."""
    lines, work = _lines(spark, data_dir, "archive")
    parts = parse_parts(lines, collect_headers(lines))
    cols = []
    for c in parts.columns:
        cell = C.null_missing(F.col(c), CFG.missing_tokens)
        cols.append((C.parse_date_strict(cell, c) if "DATE" in c else cell).alias(c))
    rows = parts.rows.select(*cols, F.lit(snapshot_month).alias("snapshot_month"))
    target = archive_dir or f"{work}/archive"
    seen = Observation("archive")
    measured = rows.observe(seen, F.count(F.lit(1)).alias("rows"),
                            F.max("REGISTRATION_DATE").alias("latest_registration"))
    with storage.unsorted_partitions(spark):
        (storage.writer(measured).option("partitionOverwriteMode", "dynamic")
         .partitionBy("snapshot_month").parquet(target))
    latest = seen.get["latest_registration"]
    storage.store_report(spark, f"{work}/archive_report", {"snapshot_month": str(snapshot_month), "rows": seen.get["rows"],
                                                           "latest_registration": str(latest or "")})
    stored = spark.read.parquet(target).where(F.col("snapshot_month") == F.lit(snapshot_month))
    return stored.select(*parts.columns, "snapshot_month")


def load_register_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed register snapshot of the delivery, stored with its
    quarantined lines; fails without writing if a key does not parse."""
    loaded, work = delivered(spark, data_dir, "load")
    return write_delivery(loaded, work)


def schema_from_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored schema of the history derived from the delivered column names."""
    columns = stacked_columns(collect_headers(header_lines(tables.deliveries(spark, data_dir), CFG)))
    return schema_table(spark, [*columns, *CFG.derived_columns, "VALID_FROM_DATE", "VALID_TO_DATE"], CFG)


# ---- reports on the delivered register ------------------------------------------

def households_by_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses shared by two or more voters, with voters and surnames."""
    snap = delivered_snapshot(spark, data_dir, "households", ["ADDRESS_LIBRARY_ID", "LAST_NAME"])
    return (snap.where(F.col("ADDRESS_LIBRARY_ID").isNotNull())
            .groupBy("ADDRESS_LIBRARY_ID")
            .agg(F.countDistinct("VOTER_ID").alias("voters"), F.countDistinct("LAST_NAME").alias("surnames"))
            .where(F.col("voters") >= 2))


def household_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Voters grouped into linked households: shared address id, or shared
    phone number and surname, chained transitively."""
    loaded, work = delivered(spark, data_dir, "household_components", ["ADDRESS_LIBRARY_ID", "PHONE_NUM", "LAST_NAME"])
    snap = loaded.snapshot.where(F.col("VOTER_ID").isNotNull())
    by_address = snap.select("VOTER_ID", F.concat(F.lit("A|"), F.col("ADDRESS_LIBRARY_ID").cast("string"))
                             .alias("group_key"))
    by_phone = snap.select("VOTER_ID", F.concat(F.lit("P|"), F.col("PHONE_NUM"), F.lit("|"), F.col("LAST_NAME"))
                           .alias("group_key"))
    nodes = snap.select("VOTER_ID").distinct()
    comps = connected_components(by_address.unionByName(by_phone), nodes, work)
    return with_component_size(comps)


def likely_voter_mailing_list(spark: SparkSession, data_dir: str, wanted: Iterable[str] = ("PVG3", "PVG4")) -> DataFrame:
    """One piece of mail per address: its active voters with one of the ``wanted`` turnout scores."""
    columns = ["VOTER_STATUS", "FIRST_NAME", "LAST_NAME", "REGISTRATION_DATE", "MAILING_ADDRESS_1", "MAILING_CITY", "MAILING_STATE",
               "MAILING_ZIP_CODE", "MAILING_COUNTRY"]
    loaded, _ = delivered(spark, data_dir, "mailing_list", columns)
    as_delivered = loaded.text_rows.drop(*PROVENANCE).withColumn("delivered_postcode", C.null_missing("MAILING_ZIP_CODE", CFG.missing_tokens))
    rows = C.coerce_by_name(drop_missing_keys(as_delivered, CFG), CFG, require_key=True, passthrough=["delivered_postcode"])
    return mailing_list(with_turnout_scores(rows, tables.votes(spark, data_dir), CFG), wanted, CFG)


def voters_without_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered voters with no ballot at all in the vote history."""
    snap = delivered_snapshot(spark, data_dir, "no_history", [])
    voters = snap.where(F.col("VOTER_ID").isNotNull()).select("VOTER_ID").distinct()
    return voters.join(tables.votes(spark, data_dir).select("VOTER_ID"), "VOTER_ID", "left_anti")


def registration_growth_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """New registrations (distinct voters) per registration month and county."""
    snap = delivered_snapshot(spark, data_dir, "growth", ["REGISTRATION_DATE", "COUNTY_CODE"])
    return (snap.where(F.col("REGISTRATION_DATE").isNotNull())
            .groupBy(F.trunc("REGISTRATION_DATE", "month").alias("month"), "COUNTY_CODE")
            .agg(F.countDistinct("VOTER_ID").alias("registrations")))


def surname_class_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered rows per county and surname class (null: unlisted or no surname)."""
    snap = delivered_snapshot(spark, data_dir, "coverage", ["COUNTY_CODE", CFG.surname_column])
    classed = with_surname_class(snap, tables.surname_stats(spark, data_dir), CFG)
    return classed.groupBy("COUNTY_CODE", "RACE").agg(F.count(F.lit(1)).alias("rows"))


def turnout_rate_by_age_band(spark: SparkSession, data_dir: str, election: str = "2022-11-08",
                             run_year: int = 2023) -> DataFrame:
    """Share of delivered voters in each age band who voted in ``election``."""
    snap = delivered_snapshot(spark, data_dir, "age_turnout", ["BIRTH_YEAR"])
    banded = (snap.where(F.col("VOTER_ID").isNotNull())
              .select(age_band(F.col("BIRTH_YEAR"), run_year, CFG).alias("AGE_RANGE"), "VOTER_ID").distinct())
    voted = (tables.votes(spark, data_dir).where(F.col("ELECTION_DATE") == F.lit(election).cast("date"))
             .select("VOTER_ID").distinct().withColumn("voted", F.lit(True)))
    return (banded.join(voted, "VOTER_ID", "left")
            .groupBy("AGE_RANGE")
            .agg(F.count(F.lit(1)).alias("voters"), F.count(F.col("voted")).alias("voted"))
            .withColumn("rate", F.col("voted") / F.col("voters")))


def primary_crossover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary ballots by ballot party against the voter's delivered party."""
    snap = delivered_snapshot(spark, data_dir, "crossover", ["PARTY"])
    pairs = snap.select("VOTER_ID", F.col("PARTY").alias("register_party")).distinct()
    ballots = (tables.votes(spark, data_dir)
               .where(F.col("ELECTION_TYPE").isin("Primary", "Presidential Primary"))
               .select("VOTER_ID", "ELECTION_DATE", F.col("PARTY").alias("ballot_party")))
    return (ballots.join(pairs, "VOTER_ID")
            .groupBy("ELECTION_DATE", "register_party", "ballot_party")
            .agg(F.count(F.lit(1)).alias("ballots")))


def approx_birth_year_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate birth-year quartiles per county."""
    return sketches.quartiles(delivered_snapshot(spark, data_dir, "quantiles", ["COUNTY_CODE", "BIRTH_YEAR"]), "COUNTY_CODE", "BIRTH_YEAR")


def approx_top_surnames(spark: SparkSession, data_dir: str, support: float = 0.005) -> DataFrame:
    """Surnames holding at least 0.5% of delivered rows, counted in one pass."""
    loaded, _ = delivered(spark, data_dir, "top_surnames", ["LAST_NAME"])
    return sketches.heavy_hitters(loaded.snapshot, "LAST_NAME", support=support)


def stratified_register_sample(spark: SparkSession, data_dir: str, fraction: float = 0.01,
                               seed: int = 20230410) -> DataFrame:
    """A reproducible Bernoulli sample of delivered rows at the same rate in
    every county; the coin of a row is keyed on its source line."""
    loaded, _ = delivered(spark, data_dir, "sample")
    sample = sketches.bernoulli_sample(loaded.rows, fraction, seed, list(PROVENANCE))
    return sample.drop(*PROVENANCE)


def turnout_model(spark: SparkSession, data_dir: str, target: dt.date = dt.date(2022, 11, 8),
                  registered_before: dt.date = dt.date(2022, 10, 1)) -> DataFrame:
    """Probability of each delivered voter (registered before October 2022)
    voting in the 2022 general, from earlier ballots and register data."""
    loaded, work = delivered(spark, data_dir, "turnout_model",
                             ["REGISTRATION_DATE", "BIRTH_YEAR", "PARTY", "VOTER_STATUS"])
    snap = loaded.snapshot
    voters = snap.where(F.col("VOTER_ID").isNotNull() & (F.col("REGISTRATION_DATE") < F.lit(registered_before)))
    # Features are stored once: fitting makes several passes over them.
    turnout_features(voters, tables.votes(spark, data_dir), target, CFG) \
        .write.mode("overwrite").parquet(f"{work}/features")
    scored, _ = fit_and_score(spark.read.parquet(f"{work}/features"))
    return scored


def surname_class_for_unlisted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated surname class for delivered surnames the list lacks."""
    snap = delivered_snapshot(spark, data_dir, "unlisted", [CFG.surname_column])
    return unlisted_surname_classes(snap, tables.surname_stats(spark, data_dir), CFG)
