"""Turnout over time, and how well past turnout predicts it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollkeeper.config import DEFAULT_CONFIG
from rollkeeper.plans.delivery import delivered_snapshot
from rollkeeper.sources import tables

CFG = DEFAULT_CONFIG


def county_turnout_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scored election and county: voters registered before it, those of
    them who voted, and the rate.  A voter listed in two counties counts in both."""
    elections = F.array(*[F.struct(F.lit(str(d)).cast("date").alias("ELECTION_DATE"), F.lit(kind).alias("election_type"))
                          for kind, dates in (("General", CFG.scored_generals), ("Primary", CFG.scored_primaries)) for d in dates])
    voters = (delivered_snapshot(spark, data_dir, "turnout_trend", ["COUNTY_CODE", "REGISTRATION_DATE"]).where(F.col("VOTER_ID").isNotNull())
              .groupBy("COUNTY_CODE", "VOTER_ID").agg(F.min("REGISTRATION_DATE").alias("registered_on")))
    dates = [F.lit(str(d)).cast("date") for d in (*CFG.scored_generals, *CFG.scored_primaries)]
    ballots = (tables.votes(spark, data_dir).where(F.col("ELECTION_DATE").isin(*dates))
               .groupBy("VOTER_ID").agg(F.collect_set("ELECTION_DATE").alias("voted_in")))  # at most one entry per election
    took_part = F.coalesce(F.array_contains("voted_in", F.col("e.ELECTION_DATE")), F.lit(False))
    return (voters.join(ballots, "VOTER_ID", "left").withColumn("e", F.explode(elections))
            .where(F.col("registered_on") < F.col("e.ELECTION_DATE"))
            .groupBy("e.ELECTION_DATE", "COUNTY_CODE", "e.election_type")
            .agg(F.count(F.lit(1)).alias("registered"), F.count_if(took_part).alias("voted"))
            .withColumn("rate", F.col("voted") / F.col("registered")))


def turnout_score_backtest(spark: SparkSession, data_dir: str, election: dt.date = dt.date(2022, 11, 8),
                           earlier: tuple[dt.date, ...] = (dt.date(2020, 11, 3), dt.date(2018, 11, 6), dt.date(2016, 11, 8),
                                                           dt.date(2014, 11, 4))) -> DataFrame:
    """Score voters by the four general elections before ``election``, as the
    turnout score would have then, and compare each score with who voted in it.
    Those registered after the newest earlier election are new registrants."""
    registered = F.col("REGISTRATION_DATE")
    voters = (delivered_snapshot(spark, data_dir, "turnout_backtest", ["REGISTRATION_DATE"])
              .where(F.col("VOTER_ID").isNotNull() & (registered < F.lit(election)))
              .select("VOTER_ID", (registered > F.lit(max(earlier))).alias("is_new")).distinct())
    date = F.col("ELECTION_DATE")
    ballots = (tables.votes(spark, data_dir).where(date.isin(election, *earlier)).groupBy("VOTER_ID")
               .agg(F.count_if(date.isin(*earlier)).alias("past"), F.bool_or(date == F.lit(election)).alias("took_part")))
    score = F.when(F.col("is_new"), F.lit(CFG.new_registrant_score).cast("string")).otherwise(
        F.coalesce("past", F.lit(0)).cast("string"))
    return (voters.join(ballots, "VOTER_ID", "left")
            .select("VOTER_ID", F.concat(F.lit("PVG"), score).alias("PVG"), F.coalesce("took_part", F.lit(False)).alias("took_part"))
            .distinct().groupBy("PVG").agg(F.count(F.lit(1)).alias("voters"), F.count_if(F.col("took_part")).alias("voted"))
            .withColumn("rate", F.col("voted") / F.col("voters")))
