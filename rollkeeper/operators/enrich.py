"""Enrichment of a typed register snapshot.

Adds the general and primary turnout scores (from the vote history), the age
band and the surname class, then empty validity dates: the row shape the
change history stores.

Plan shape: the vote history is reduced to one row per voter *before* the
join (partial aggregation map-side, so a voter with many ballots never moves
more than one row per task); the join with the surname classes is left to
adaptive execution, which broadcasts them when they measure small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollkeeper.config import DEFAULT_CONFIG, VALID_FROM, VALID_TO, RegisterConfig
from rollkeeper.functions.scoring import age_band, surname_class, turnout_label

def filter_election_votes(votes: DataFrame, cfg: RegisterConfig = DEFAULT_CONFIG) -> DataFrame:
    """Ballots of the configured elections, or with no election date."""
    dates = [F.lit(d).cast("date") for d in cfg.elections]
    return votes.where(F.col("ELECTION_DATE").isNull() | F.col("ELECTION_DATE").isin(*dates))


def participation_matrix(votes: DataFrame, cfg: RegisterConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per voter and one column per configured election, named by its date, with
    the voter's ballots in it.

    Columns follow the settings, not the data: an election without ballots is a
    column of zeros.  Repeated ballots count, and a voter whose ballots have no date has zeros only.
    Ballots of other elections, and those without a voter, are left out."""
    date = F.col("ELECTION_DATE")
    return (filter_election_votes(votes, cfg)
            .groupBy(F.col("VOTER_ID").cast("bigint").alias(cfg.key))
            .agg(*[F.count(F.when(date == F.lit(d).cast("date"), 1)).alias(d) for d in cfg.elections])
            .where(F.col(cfg.key).isNotNull()))


def participation_counts(votes: DataFrame, cfg: RegisterConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per voter, ballots in the scored generals and in the scored primaries
    (repeated rows count, so a score can exceed the number of elections)."""
    generals = [F.lit(d).cast("date") for d in cfg.scored_generals]
    primaries = [F.lit(d).cast("date") for d in cfg.scored_primaries]
    date = F.col("ELECTION_DATE")
    return (filter_election_votes(votes, cfg)
            .where(date.isin(*generals) | date.isin(*primaries))
            .groupBy(F.col("VOTER_ID").cast("bigint").alias(cfg.key))
            .agg(F.count(F.when(date.isin(*generals), 1)).alias("general_votes"),
                 F.count(F.when(date.isin(*primaries), 1)).alias("primary_votes")))


def surname_classes(stats: DataFrame, cfg: RegisterConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per listed surname: LAST_NAME and its class label.  The label
    is a statistic about the surname, not a fact about any person."""
    return stats.select(F.col("name").alias(cfg.surname_column), surname_class(cfg).alias("RACE"))


def with_surname_class(df: DataFrame, stats: DataFrame, cfg: RegisterConfig = DEFAULT_CONFIG) -> DataFrame:
    """RACE of the exact, case-sensitive surname; null when unlisted or null."""
    return df.join(surname_classes(stats, cfg), cfg.surname_column, "left")


def with_turnout_scores(df: DataFrame, votes: DataFrame, cfg: RegisterConfig = DEFAULT_CONFIG) -> DataFrame:
    """PVG and PVP labels from the voter's ballot counts."""
    counts = participation_counts(votes, cfg).hint("shuffle_hash")  # one small row per voter: the wide rows need no sort
    joined = df.join(counts, cfg.key, "left")
    reg = F.col(cfg.registration_column)
    return (joined
            .withColumn("PVG", turnout_label("PVG", reg, F.col("general_votes"), cfg.score_cutoff,
                                             cfg.new_registrant_score))
            .withColumn("PVP", turnout_label("PVP", reg, F.col("primary_votes"), cfg.score_cutoff,
                                             cfg.new_registrant_score))
            .drop("general_votes", "primary_votes"))


def enrich_snapshot(snapshot: DataFrame, votes: DataFrame, stats: DataFrame, run_year,
                    cfg: RegisterConfig = DEFAULT_CONFIG, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed snapshot -> snapshot columns (file order), PVG, PVP, AGE_RANGE,
    RACE, and null VALID_FROM_DATE / VALID_TO_DATE.  ``run_year`` is an int
    or a Column (such as the year of the extract date).  ``keep`` names
    extra columns (such as the extract date) carried in front."""
    columns = [c for c in snapshot.columns if c not in keep]
    scored = with_turnout_scores(snapshot, votes, cfg)
    classed = with_surname_class(scored, stats, cfg)
    return classed.select(
        *keep, *columns, "PVG", "PVP",
        age_band(F.col(cfg.birth_year_column), run_year, cfg).alias("AGE_RANGE"),
        "RACE",
        F.lit(None).cast("date").alias(VALID_FROM),
        F.lit(None).cast("date").alias(VALID_TO))
