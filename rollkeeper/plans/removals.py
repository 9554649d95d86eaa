"""Jobs that follow voters over every snapshot of the register."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollkeeper import storage
from rollkeeper.config import DEFAULT_CONFIG
from rollkeeper.operators.removals import removals
from rollkeeper.operators.reregistered import former_ids, rescored
from rollkeeper.plans.delivery import DELIVERY_DATE
from rollkeeper.plans.pipelines import extract_dates, load_delivery, typed_extracts
from rollkeeper.sources import tables

CFG = DEFAULT_CONFIG
PERSON_COLUMNS = ("VOTER_ID", "FIRST_NAME", "LAST_NAME", "BIRTH_YEAR", "VOTER_STATUS")


def register_snapshots(spark: SparkSession, data_dir: str, columns: tuple[str, ...]) -> tuple[DataFrame, list[dt.date]]:
    """(published_on, columns) of the landed extracts, the delivery and all further
    publications, typed alike and stored, with their dates in order."""
    work = storage.new_work_dir(spark, "snapshots")
    raw = tables.extracts(spark, data_dir).select("extracted_on", *columns)
    typed = typed_extracts(raw, CFG).withColumnRenamed("extracted_on", "published_on").select("published_on", *columns)
    dates = extract_dates(raw)
    deliveries = {DELIVERY_DATE: tables.deliveries(spark, data_dir)}
    deliveries |= {d: tables.later_deliveries(spark, data_dir, d) for d in tables.later_publications(spark, data_dir)}
    for published_on, archives in deliveries.items():
        loaded = load_delivery(archives, f"{work}/{published_on}", CFG, columns=columns)
        typed = typed.unionByName(loaded.snapshot.select(F.lit(published_on).alias("published_on"), *columns))
    return storage.stored(typed, f"{work}/typed"), sorted([*dates, *deliveries])


def removed_voters_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every removal from the register: whether the voter was active, when they last voted,
    whether they came back, and under which new id they may have registered again."""
    snapshots, dates = register_snapshots(spark, data_dir, PERSON_COLUMNS)
    votes = tables.votes(spark, data_dir).groupBy("VOTER_ID").agg(F.max("ELECTION_DATE").alias("last_election"))
    return (removals(snapshots, dates, CFG).join(votes, "VOTER_ID", "left")
            .select("removed_on", "VOTER_ID", "was_active", "last_election", "returned_on", "new_voter_id"))


def reregistered_turnout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turnout scores of voters who registered again under a new id, with the ballots and the
    first registration of their former ids, so that they don't count as new registrants."""
    snapshots, dates = register_snapshots(spark, data_dir, (*PERSON_COLUMNS, CFG.registration_column))
    links = (removals(snapshots, dates, CFG).where("new_voter_id IS NOT NULL AND returned_on IS NULL")
             .select(F.col("new_voter_id").alias("voter"), F.col(CFG.key).alias("former")))
    former = former_ids(links, storage.new_work_dir(spark, "former-ids"))
    last = snapshots.where(F.col("published_on") == F.lit(dates[-1]))
    return rescored(snapshots, last, former, tables.votes(spark, data_dir), CFG)
