"""Distributed exact quantiles and ranks. Spark's built-in exact percentiles buffer each group in one task's memory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwright.algorithms.timeline import Timeline


def cumulative_distribution(
    df: DataFrame, keys: Sequence[str], column: str, *aggregates: Column
) -> Timeline:
    """Return cumulative counts per group and distinct non-null value of `column`, for aggregating with `quantile`.

    `occurrences` counts the rows with the value, `at_or_below` those with at most the value, and
    `total` all non-null rows in the group. `aggregates` are computed per group and value.
    """
    counts = (
        df.where(F.isnotnull(column))
        .groupBy(*keys, column)
        .agg(F.count("*").alias("occurrences"), *aggregates)
    )
    return (
        Timeline.of_computed(counts, keys, [column])
        .with_running(at_or_below=("sum", "occurrences"))
        .with_overall(total=("sum", "occurrences"))
    )


def quantile(column: str, percent: int) -> Column:
    """Aggregate a `cumulative_distribution` to the smallest value with at least `percent`% of rows at or below it."""
    return F.min(F.expr(f"if(at_or_below * 100 >= total * {percent}, {column}, NULL)"))


def median(column: str) -> Column:
    """Aggregate a `cumulative_distribution` to its median, using the lower middle value for an even count."""
    return quantile(column, 50)
