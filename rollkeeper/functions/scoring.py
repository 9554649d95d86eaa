"""Derived register attributes: turnout scores, age bands, surname classes."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollkeeper.config import DEFAULT_CONFIG, RegisterConfig


def turnout_label(prefix: str, registration: Column, votes: Column, cutoff: dt.date,
                  new_registrant_score: int = 5) -> Column:
    """'PVG3'-style label: the vote count, or the new-registrant score when
    registered strictly after the cutoff.  No history counts as 0; a null
    registration date falls through to the count."""
    score = F.when(registration > F.lit(cutoff), F.lit(new_registrant_score)) \
             .otherwise(F.coalesce(votes, F.lit(0)))
    return F.concat(F.lit(prefix), score.cast("string"))


def age_band(birth_year: Column, run_year: int | Column, cfg: RegisterConfig = DEFAULT_CONFIG) -> Column:
    """Band of (run year - birth year), ignoring birthdays; fallback when none fits."""
    year = run_year if isinstance(run_year, Column) else F.lit(run_year)
    age = year - birth_year
    expr = None
    for label, low, high in cfg.age_bands:
        cond = age >= low if high is None else (age >= low) & (age < high)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(cfg.age_fallback)


def share(c: Column | str) -> Column:
    """A percentage cell as a double; non-numbers (such as '(S)' or NaN) are null."""
    c = F.col(c) if isinstance(c, str) else c
    number = c.try_cast("double")
    return F.nanvl(number, F.lit(None).cast("double"))


def surname_class(cfg: RegisterConfig = DEFAULT_CONFIG, columns: Iterable[tuple[str, str]] | None = None) -> Column:
    """Label of the first class (in precedence order) whose share reaches the threshold."""
    expr = None
    for label, column in (columns or cfg.surname_classes):
        cond = share(column) >= cfg.surname_threshold
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(cfg.surname_fallback)
