"""Streaming jobs over the vote history as ballots are loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollkeeper import storage
from rollkeeper.config import DEFAULT_CONFIG, RegisterConfig
from rollkeeper.functions.scoring import turnout_label
from rollkeeper.plans.delivery import delivered_snapshot
from rollkeeper.sources import tables
from rollkeeper.streaming.sinks import BatchUpdates, run_to_end, table_stream

CFG = DEFAULT_CONFIG


def ballots_by_load_window(ballots: DataFrame, window: str = "1 hour", lateness: str = "2 days") -> DataFrame:
    """Ballots per election in tumbling windows of load time.  The
    watermark bounds state: ballots loaded more than ``lateness`` behind
    the newest load time seen are dropped rather than reopening old windows."""
    return (ballots.withWatermark("LOADED_AT", lateness)
            .groupBy(F.window("LOADED_AT", window), "ELECTION_DATE")
            .agg(F.count(F.lit(1)).alias("ballots")))


def stream_ballots_by_load_window(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Hourly ballot counts per election over the vote history read as a
    stream; the current count of every window."""
    work = work_dir or storage.new_work_dir(spark, "ballot_windows")
    counts = ballots_by_load_window(table_stream(spark, data_dir, tables.VOTES))
    flat = counts.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                         "ELECTION_DATE", "ballots")
    sink = BatchUpdates(f"{work}/updates", ["window_start", "window_end", "ELECTION_DATE"])
    run_to_end(flat.writeStream.outputMode("update").foreachBatch(sink)
               .option("checkpointLocation", f"{work}/checkpoint"))
    return sink.latest(spark)


def running_participation(ballots: DataFrame, cfg: RegisterConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per voter, running ballot counts in the scored generals and primaries."""
    date = F.col("ELECTION_DATE")
    generals = [F.lit(d).cast("date") for d in cfg.scored_generals]
    primaries = [F.lit(d).cast("date") for d in cfg.scored_primaries]
    return (ballots.where(date.isin(*generals) | date.isin(*primaries))
            .groupBy("VOTER_ID")
            .agg(F.count(F.when(date.isin(*generals), 1)).alias("general_votes"),
                 F.count(F.when(date.isin(*primaries), 1)).alias("primary_votes")))


def stream_turnout_scores(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """PVG and PVP of each delivered voter, maintained as ballots stream in.
    Counts live in the streaming state, checkpointed in ``work_dir``, so a
    restart resumes without losing or double-counting ballots."""
    work = work_dir or storage.new_work_dir(spark, "turnout_stream")
    sink = BatchUpdates(f"{work}/counts", ["VOTER_ID"])
    run_to_end(running_participation(table_stream(spark, data_dir, tables.VOTES), CFG)
               .writeStream.outputMode("update").foreachBatch(sink)
               .option("checkpointLocation", f"{work}/checkpoint"))
    voters = (delivered_snapshot(spark, data_dir, "turnout_stream_voters", ["REGISTRATION_DATE"])
              .where(F.col("VOTER_ID").isNotNull()).select("VOTER_ID", "REGISTRATION_DATE").distinct())
    counts = sink.latest(spark) if storage.list_names(spark, f"{work}/counts") else None
    joined = voters.join(counts, "VOTER_ID", "left") if counts is not None else \
        voters.withColumn("general_votes", F.lit(None).cast("long")).withColumn("primary_votes", F.lit(None).cast("long"))
    reg = F.col("REGISTRATION_DATE")
    return joined.select(
        "VOTER_ID", "REGISTRATION_DATE",
        turnout_label("PVG", reg, F.col("general_votes"), CFG.score_cutoff, CFG.new_registrant_score).alias("PVG"),
        turnout_label("PVP", reg, F.col("primary_votes"), CFG.score_cutoff, CFG.new_registrant_score).alias("PVP"))
