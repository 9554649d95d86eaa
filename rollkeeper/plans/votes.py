"""Reports over the vote history (one row per recorded ballot).

All are single aggregations: partial aggregation runs map-side, so a hot
county or election never moves more than one row per group and task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollkeeper.config import DEFAULT_CONFIG
from rollkeeper.operators import enrich
from rollkeeper.sources import tables

VOTE_COLUMNS = ("VOTER_ID", "ELECTION_DATE", "ELECTION_TYPE", "ELECTION_DESCRIPTION", "VOTING_METHOD",
                "PARTY", "COUNTY_CODE", "LOADED_AT")


def utc_date(ts) -> F.Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def filter_election_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ballots of the nine configured elections, or with no election date."""
    return enrich.filter_election_votes(tables.votes(spark, data_dir), DEFAULT_CONFIG).select(*VOTE_COLUMNS)


FILTER_ELECTION_VOTES_SQL = """
SELECT VOTER_ID, ELECTION_DATE, ELECTION_TYPE, ELECTION_DESCRIPTION, VOTING_METHOD, PARTY, COUNTY_CODE, LOADED_AT
FROM vote_history
WHERE ELECTION_DATE IS NULL OR ELECTION_DATE IN ('2022-11-08', '2020-11-03', '2018-11-06', '2016-11-08',
      '2014-11-04', '2022-06-28', '2020-06-30', '2018-06-26', '2016-06-28')
"""


def participation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every voter's ballots in each configured election, one column per election."""
    return enrich.participation_matrix(tables.votes(spark, data_dir), DEFAULT_CONFIG)


PARTICIPATION_MATRIX_SQL = """
SELECT VOTER_ID,
       count(*) FILTER (ELECTION_DATE = '2022-11-08') AS "2022-11-08",
       count(*) FILTER (ELECTION_DATE = '2020-11-03') AS "2020-11-03",
       count(*) FILTER (ELECTION_DATE = '2018-11-06') AS "2018-11-06",
       count(*) FILTER (ELECTION_DATE = '2016-11-08') AS "2016-11-08",
       count(*) FILTER (ELECTION_DATE = '2014-11-04') AS "2014-11-04",
       count(*) FILTER (ELECTION_DATE = '2022-06-28') AS "2022-06-28",
       count(*) FILTER (ELECTION_DATE = '2020-06-30') AS "2020-06-30",
       count(*) FILTER (ELECTION_DATE = '2018-06-26') AS "2018-06-26",
       count(*) FILTER (ELECTION_DATE = '2016-06-28') AS "2016-06-28"
FROM vote_history
WHERE ELECTION_DATE IS NULL OR ELECTION_DATE IN ('2022-11-08', '2020-11-03', '2018-11-06', '2016-11-08',
      '2014-11-04', '2022-06-28', '2020-06-30', '2018-06-26', '2016-06-28')
GROUP BY VOTER_ID
"""


def turnout_by_election_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ballots and distinct voters per election and county."""
    return (tables.votes(spark, data_dir)
            .where(F.col("ELECTION_DATE").isNotNull())
            .groupBy("ELECTION_DATE", "COUNTY_CODE")
            .agg(F.count(F.lit(1)).alias("ballots"), F.countDistinct("VOTER_ID").alias("voters")))


TURNOUT_BY_ELECTION_COUNTY_SQL = """
SELECT ELECTION_DATE, COUNTY_CODE, count(*) AS ballots, count(DISTINCT VOTER_ID) AS voters
FROM vote_history WHERE ELECTION_DATE IS NOT NULL GROUP BY ELECTION_DATE, COUNTY_CODE
"""


def vote_method_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ballots per voting method in each election and their share of it."""
    per_method = (tables.votes(spark, data_dir)
                  .where(F.col("ELECTION_DATE").isNotNull())
                  .groupBy("ELECTION_DATE", "VOTING_METHOD")
                  .agg(F.count(F.lit(1)).alias("ballots")))
    total = F.sum("ballots").over(Window.partitionBy("ELECTION_DATE"))
    return per_method.withColumn("share", F.col("ballots") / total)


VOTE_METHOD_SHARE_SQL = """
SELECT ELECTION_DATE, VOTING_METHOD, ballots,
       ballots / sum(ballots) OVER (PARTITION BY ELECTION_DATE) AS share
FROM (SELECT ELECTION_DATE, VOTING_METHOD, count(*) AS ballots FROM vote_history
      WHERE ELECTION_DATE IS NOT NULL GROUP BY ELECTION_DATE, VOTING_METHOD)
"""


def late_vote_records(spark: SparkSession, data_dir: str, lag_days: int = 60) -> DataFrame:
    """Ballots loaded at least ``lag_days`` after their election, with the delay."""
    votes = tables.votes(spark, data_dir)
    days = F.datediff(utc_date(F.col("LOADED_AT")), F.col("ELECTION_DATE"))
    return (votes.where(F.col("ELECTION_DATE").isNotNull())
            .select(*VOTE_COLUMNS, days.cast("int").alias("days_late"))
            .where(F.col("days_late") >= lag_days))


LATE_VOTE_RECORDS_SQL = """
SELECT * FROM (
  SELECT VOTER_ID, ELECTION_DATE, ELECTION_TYPE, ELECTION_DESCRIPTION, VOTING_METHOD, PARTY, COUNTY_CODE, LOADED_AT,
         CAST(floor(epoch(LOADED_AT) / 86400) AS INTEGER) - CAST(ELECTION_DATE - DATE '1970-01-01' AS INTEGER) AS days_late
  FROM vote_history WHERE ELECTION_DATE IS NOT NULL)
WHERE days_late >= 60
"""


def first_time_voters(spark: SparkSession, data_dir: str, election: str = "2022-11-08") -> DataFrame:
    """Voters whose earliest dated ballot is in ``election``, with its county."""
    day = F.lit(election).cast("date")
    return (tables.votes(spark, data_dir)
            .where(F.col("ELECTION_DATE").isNotNull())
            .groupBy("VOTER_ID")
            .agg(F.min("ELECTION_DATE").alias("first"),
                 F.min(F.when(F.col("ELECTION_DATE") == day, F.col("COUNTY_CODE"))).alias("county"))
            .where(F.col("first") == day)
            .select("VOTER_ID", "county"))


FIRST_TIME_VOTERS_SQL = """
SELECT VOTER_ID, min(COUNTY_CODE) FILTER (WHERE ELECTION_DATE = DATE '2022-11-08') AS county
FROM vote_history WHERE ELECTION_DATE IS NOT NULL
GROUP BY VOTER_ID HAVING min(ELECTION_DATE) = DATE '2022-11-08'
"""


def duplicate_vote_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Voter-election pairs with several ballots: how many, how many are
    exact repeats, and how many voting methods they show.

    Rows are first collapsed to distinct rows with their multiplicity (a
    map-side combine), then counted per pair."""
    votes = tables.votes(spark, data_dir).where(F.col("ELECTION_DATE").isNotNull())
    distinct_rows = votes.groupBy(*VOTE_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return (distinct_rows.groupBy("VOTER_ID", "ELECTION_DATE")
            .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
                 F.countDistinct("VOTING_METHOD").alias("methods"))
            .where(F.col("rows") > 1)
            .select("VOTER_ID", "ELECTION_DATE", "rows",
                    (F.col("rows") - F.col("distinct_rows")).alias("exact_repeats"), "methods"))


DUPLICATE_VOTE_RECORDS_SQL = """
SELECT VOTER_ID, ELECTION_DATE, CAST(sum(n) AS BIGINT) AS rows, CAST(sum(n) - count(*) AS BIGINT) AS exact_repeats,
       count(DISTINCT VOTING_METHOD) AS methods
FROM (SELECT VOTER_ID, ELECTION_DATE, ELECTION_TYPE, ELECTION_DESCRIPTION, VOTING_METHOD, PARTY, COUNTY_CODE,
             LOADED_AT, count(*) AS n
      FROM vote_history WHERE ELECTION_DATE IS NOT NULL
      GROUP BY ALL)
GROUP BY VOTER_ID, ELECTION_DATE HAVING sum(n) > 1
"""
