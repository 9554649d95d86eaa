"""Reading a change history voter by voter: which columns changed from step to step."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollkeeper.config import DEFAULT_CONFIG, VALID_FROM, VALID_TO
from rollkeeper.operators.scd2 import payload_columns


def version_steps(history: DataFrame, key: str = DEFAULT_CONFIG.key) -> DataFrame:
    """(key, step, valid_from, valid_to, versions, changed_columns).

    A voter's versions that end on the same day form one step; steps count from 1 by
    that day, the open versions last.  ``changed_columns`` lists the columns whose set of
    distinct values differs from the step before (a null is a value): null for the
    first step, empty if the voter left and came back unchanged.  Repeated rows only
    count in ``versions``.

    A step's rows are gathered as a set of distinct rows: as many as the voter had
    different records at once."""
    columns = [c for c in payload_columns(history.columns) if c != key]
    steps = history.groupBy(key, F.col(VALID_TO).alias("valid_to")).agg(
        F.min(VALID_FROM).alias("valid_from"), F.count(F.lit(1)).alias("versions"),
        F.collect_set(F.struct(*columns)).alias("rows"))
    order = Window.partitionBy(key).orderBy(F.col("valid_to").asc_nulls_last())
    steps = steps.select("*", F.row_number().over(order).cast("long").alias("step"), F.lag("rows").over(order).alias("before"))

    def values(rows: str, column: str) -> Column:
        return F.array_sort(F.array_distinct(F.transform(rows, lambda r: F.struct(r[column]))))

    def differs(column: str) -> Column:
        """Most steps hold one record: its value tells without building sets."""
        return (F.when(single, ~F.col("before")[0][column].eqNullSafe(F.col("rows")[0][column]))
                .otherwise(values("before", column) != values("rows", column)))

    single = (F.size("before") == 1) & (F.size("rows") == 1)
    changed = F.array_compact(F.array(*[F.when(differs(c), c) for c in columns]))
    return steps.select(key, "step", "valid_from", "valid_to", "versions",
                        F.when(F.col("before").isNotNull(), changed).alias("changed_columns"))
