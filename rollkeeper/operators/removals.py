"""Voters who drop out of the register, followed over its snapshots."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollkeeper.config import DEFAULT_CONFIG, RegisterConfig


def same_name(column: str) -> Column:
    """A name as it is compared: without letter case and surrounding spaces."""
    return F.lower(F.trim(column))


def removals(snapshots: DataFrame, dates: list[dt.date], cfg: RegisterConfig = DEFAULT_CONFIG) -> DataFrame:
    """(removed_on, key, was_active, returned_on, new_voter_id): one row for each time that a voter
    is missing from a snapshot while the one just before has them.

    ``snapshots`` holds all snapshots, told apart by ``published_on``; ``dates`` are their
    dates in order.  ``new_voter_id`` is the smallest id that appears for the first time on
    ``removed_on`` or later and has the removed voter's names and birth year there.
    Rows without a key are ignored, null names never match, and repeated rows change nothing.

    New ids are reduced to the smallest for each person and date before the join,
    so persons of a common name meet a few rows each, not each other."""
    key, last = cfg.key, len(dates) - 1
    numbers = F.create_map(*[x for i, d in enumerate(dates) for x in (F.lit(d), F.lit(i))])
    date_of = F.array(*map(F.lit, dates))
    person = F.struct(same_name("FIRST_NAME").alias("first"), same_name(cfg.surname_column).alias("last"),
                      F.col(cfg.birth_year_column).alias("born"))
    known = F.col("person.first").isNotNull() & F.col("person.last").isNotNull() & F.col("person.born").isNotNull()
    rows = snapshots.where(F.col(key).isNotNull()).select(
        key, numbers[F.col("published_on")].alias("at"), person.alias("person"), (F.col("VOTER_STATUS") == "Active").alias("active"))
    by_voter = Window.partitionBy(key).orderBy("at")
    presence = (rows.groupBy(key, "at").agg(F.coalesce(F.bool_or("active"), F.lit(False)).alias("was_active"),
                                            F.collect_set(F.when(known, F.col("person"))).alias("persons"))
                .select("*", F.lead("at").over(by_voter).alias("next"), (F.row_number().over(by_voter) == 1).alias("is_first")))

    new = (presence.where(F.col("is_first") & (F.col("at") > 0)).select(key, F.col("at").alias("since"), F.explode("persons").alias("person"))
           .groupBy("person", "since").agg(F.min(key).alias("new_voter_id")))
    gone = presence.where((F.col("at") < last) & (F.coalesce("next", F.lit(last + 2)) > F.col("at") + 1))
    matched = (gone.select(key, "at", F.explode("persons").alias("person")).join(new, "person")
               .where(F.col("since") > F.col("at"))
               .groupBy(key, "at").agg(F.min("new_voter_id").alias("new_voter_id")))
    return gone.join(matched, [key, "at"], "left").select(
        F.get(date_of, F.col("at") + 1).alias("removed_on"), key, "was_active",
        F.get(date_of, F.col("next")).alias("returned_on"), "new_voter_id")
