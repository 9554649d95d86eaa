"""Voters who registered again under a new id, with what their former ids did."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollkeeper import storage
from rollkeeper.config import DEFAULT_CONFIG, RegisterConfig
from rollkeeper.functions.scoring import turnout_label
from rollkeeper.operators.enrich import participation_counts


def former_ids(links: DataFrame, work_dir: str) -> DataFrame:
    """(voter, former): every id that leads to ``voter`` over one link (former, voter) or several.

    Each round joins the paths known so far with themselves, which doubles their length, so the
    rounds grow with the logarithm of the longest chain.  Each is written out."""
    spark = links.sparkSession
    paths = storage.stored(links.select("voter", "former").where("voter != former").distinct(), f"{work_dir}/paths0")
    known, round_no = paths.count(), 0
    while True:
        round_no += 1
        later = paths.select(F.col("voter").alias("last"), F.col("former").alias("voter"))
        longer = later.join(paths, "voter").where("last != former").select(F.col("last").alias("voter"), "former")
        paths = storage.stored(paths.unionByName(longer).distinct(), f"{work_dir}/paths{round_no}")
        storage.remove_own(spark, f"{work_dir}/paths{round_no - 1}")
        found = paths.count()
        if found == known:
            return paths
        known = found


def rescored(snapshots: DataFrame, last: DataFrame, former: DataFrame, votes: DataFrame,
             cfg: RegisterConfig = DEFAULT_CONFIG) -> DataFrame:
    """(key, former_ids, registered_on, PVG, PVP) of the voters of ``last`` who have a former id:
    the turnout scores over the ballots of all their ids, counted from the earliest registration
    on any row of theirs in ``snapshots``.  Repeated register rows change nothing; repeated ballots count."""
    key = cfg.key
    voters = last.select(F.col(key).alias("voter")).where("voter IS NOT NULL").distinct()
    held = former.join(voters, "voter", "left_semi")
    ids = held.select("voter", F.col("former").alias(key), F.col("former").alias("former_id"))
    ids = ids.unionByName(held.select("voter", F.col("voter").alias(key), F.lit(None).cast("bigint").alias("former_id")).distinct())
    registered = snapshots.groupBy(key).agg(F.min(cfg.registration_column).alias("registered_on"))
    together = (ids.join(registered, key, "left").join(participation_counts(votes, cfg), key, "left")
                .groupBy("voter")
                .agg(F.array_sort(F.collect_set("former_id")).alias("former_ids"), F.min("registered_on").alias("registered_on"),
                     F.sum("general_votes").alias("generals"), F.sum("primary_votes").alias("primaries")))

    def score(name: str, ballots: str):
        return turnout_label(name, F.col("registered_on"), F.col(ballots), cfg.score_cutoff, cfg.new_registrant_score).alias(name)

    return together.select(F.col("voter").alias(key), "former_ids", "registered_on", score("PVG", "generals"), score("PVP", "primaries"))
