"""One-pass, bounded-memory summaries of register columns.

* distinct voters: HyperLogLog++ (``approx_count_distinct``)
* quantiles: Greenwald-Khanna (``percentile_approx``)
* frequent values: frequent-items sketch (``approx_top_k``)
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, column: str, support: float = 0.005, tracked: int = 20_000) -> DataFrame:
    """Frequent non-null values of ``column``, found in one pass over the data:
    all that hold at least ``support`` of the rows, and none far below.

    ``tracked`` bounds the sketch's memory; its counts are off by at most a few
    times n / tracked, well under a thousandth of the rows."""
    values = df.select(F.col(column).cast("string").alias("value")).where("value is not null")
    found = values.agg(F.count(F.lit(1)).alias("n"), F.expr(f"approx_top_k(value, {int(2 / support)}, {tracked})").alias("top"))
    return (found.select("n", F.explode("top").alias("t")).where(F.col("t.count") >= (support - 0.0005) * F.col("n"))
            .select(F.col("t.item").alias(column), F.col("t.count").cast("double").alias("approx_rows")))


def quartiles(df: DataFrame, group: str, column: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate 25th, 50th and 75th percentiles per group (rank error
    at most n / accuracy)."""
    q = F.percentile_approx(F.col(column), [0.25, 0.5, 0.75], accuracy)
    return (df.where(F.col(column).isNotNull()).groupBy(group).agg(q.alias("q"))
            .select(group, *[F.col("q")[i].cast("double").alias(n) for i, n in enumerate(("p25", "p50", "p75"))]))


def bernoulli_sample(df: DataFrame, fraction: float, seed: int, identity: list[str]) -> DataFrame:
    """Keep each row independently with probability ``fraction``.  The coin
    is a hash of the seed and the row's identity (its source line), so the
    same seed keeps the same rows however the data is partitioned or
    recomputed after a lost executor."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in identity])
    u = (F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53))
    return df.where(u < F.lit(fraction))
