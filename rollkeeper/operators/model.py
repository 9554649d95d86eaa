"""Turnout model: probability that a voter votes in a target election.

Features come only from the register and from ballots in elections before
the target: turnout in each earlier general and primary, total earlier
ballots, age, years since registration, party and status.  A logistic
regression (Spark ML) is fitted on the voters themselves; its area under
the ROC curve is checked on a held-out split in the tests.
"""

from __future__ import annotations

import datetime as dt

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollkeeper.config import DEFAULT_CONFIG, RegisterConfig

PARTIES = ("DEM", "REP", "UAF")


def turnout_features(voters: DataFrame, votes: DataFrame, target: dt.date,
                     cfg: RegisterConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per voter: label (voted in ``target``) and numeric features
    that use no ballot on or after ``target``."""
    earlier = [d for d in cfg.generals + cfg.primaries if dt.date.fromisoformat(d) < target]
    date = F.col("ELECTION_DATE")
    history = (votes.where(date.isNotNull())
               .groupBy("VOTER_ID")
               .agg(F.max(F.when(date == F.lit(target), 1).otherwise(0)).alias("label"),
                    F.count(F.when(date < F.lit(target), 1)).alias("earlier_ballots"),
                    F.countDistinct(F.when(date < F.lit(target), date)).alias("earlier_elections"),
                    *[F.max(F.when(date == F.lit(d).cast("date"), 1).otherwise(0)).alias(f"v_{d.replace('-', '')}")
                      for d in earlier]))
    feats = [c for c in history.columns if c not in ("VOTER_ID", "label")]
    reg = F.col("REGISTRATION_DATE")
    per_voter = (voters.groupBy("VOTER_ID")
                 .agg(F.max("BIRTH_YEAR").alias("birth_year"), F.min(reg).alias("registered"),
                      F.max("PARTY").alias("party"), F.max("VOTER_STATUS").alias("status")))
    joined = per_voter.join(history, "VOTER_ID", "left")
    age = F.when(F.col("birth_year") > 1900, F.lit(target.year) - F.col("birth_year"))
    return joined.select(
        "VOTER_ID", F.coalesce("label", F.lit(0)).cast("double").alias("label"),
        *[F.coalesce(c, F.lit(0)).cast("double").alias(c) for c in feats],
        F.coalesce(age, F.lit(50)).cast("double").alias("age"),
        F.coalesce(F.datediff(F.lit(target), F.col("registered")) / 365.25, F.lit(0)).cast("double").alias("years_registered"),
        *[(F.col("party") == p).cast("double").alias(f"party_{p}") for p in PARTIES],
        (F.col("status") == "Active").cast("double").alias("active"))


@dataclass(frozen=True)
class TurnoutModel:
    """A fitted logistic regression over standardised features."""

    columns: tuple[str, ...]
    means: tuple[float, ...]
    scales: tuple[float, ...]
    weights: tuple[float, ...]
    intercept: float

    def probability(self) -> Column:
        """P(vote) as a built-in expression: no UDF, so it stays in
        generated code and ships no model object to the executors."""
        margin = F.lit(self.intercept)
        for c, m, s, w in zip(self.columns, self.means, self.scales, self.weights):
            margin = margin + F.lit(w) * ((F.coalesce(F.col(c), F.lit(0.0)) - F.lit(m)) / F.lit(s))
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))

    def score(self, features: DataFrame) -> DataFrame:
        return features.select("VOTER_ID", self.probability().alias("probability"))


def fit(features: DataFrame) -> TurnoutModel:
    """Standardise the features (one aggregate pass), then fit a logistic
    regression with Spark ML."""
    cols = [c for c in features.columns if c not in ("VOTER_ID", "label")]
    stats = features.agg(*[F.mean(c).alias(f"m_{c}") for c in cols],
                         *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).first()
    means = tuple(float(stats[f"m_{c}"] or 0.0) for c in cols)
    scales = tuple(float(stats[f"s_{c}"] or 0.0) or 1.0 for c in cols)
    standard = features.select(
        "label", *[((F.coalesce(F.col(c), F.lit(0.0)) - F.lit(m)) / F.lit(sd)).alias(c)
                   for c, m, sd in zip(cols, means, scales)])
    assembled = VectorAssembler(inputCols=cols, outputCol="features").transform(standard)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01).fit(assembled)
    return TurnoutModel(tuple(cols), means, scales, tuple(float(w) for w in lr.coefficients.toArray()),
                        float(lr.intercept))


def fit_and_score(features: DataFrame) -> tuple[DataFrame, TurnoutModel]:
    """Fit on the voters and return (VOTER_ID, probability) and the model."""
    model = fit(features)
    return model.score(features), model
