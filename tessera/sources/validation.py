"""Row validation with a quarantine output.

A job declares its checks as ``(reason, condition)`` pairs.  A row is valid
when every condition is true; a condition that is false or NULL fails the
row, and the first failing check names the reason.  Both outputs come from
one projection of the input, so every row lands in exactly one of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REASON = "reason"


def failure_reason(checks: Sequence[tuple[str, Column]]) -> Column:
    """The name of the first check that does not hold, NULL when all hold."""
    reason = F.lit(None).cast("string")
    for name, cond in reversed(list(checks)):
        reason = F.when(~F.coalesce(cond, F.lit(False)), F.lit(name)).otherwise(reason)
    return reason


def annotate(df: DataFrame, checks: Sequence[tuple[str, Column]]) -> DataFrame:
    """The input with a ``reason`` column: NULL for valid rows."""
    return df.withColumn(REASON, failure_reason(checks))


def split_valid(df: DataFrame, checks: Sequence[tuple[str, Column]]) -> tuple[DataFrame, DataFrame]:
    """(valid rows without the reason column, quarantined rows with it)."""
    marked = annotate(df, checks)
    valid = marked.filter(F.col(REASON).isNull()).drop(REASON)
    quarantined = marked.filter(F.col(REASON).isNotNull())
    return valid, quarantined


def finite(c: Column) -> Column:
    """True for a non-null number that is not NaN (Spark orders NaN above all numbers)."""
    return c.isNotNull() & ~F.isnan(c)
