"""Aggregates for all year ranges at once. There are only a few hundred valid years, which bounds every window here."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def all_year_ranges(bounds: DataFrame) -> DataFrame:
    """Return every ``year_from`` <= ``year_to`` pair within ``bounds``, a single row of ``min_year, max_year``."""
    start_years = bounds.withColumn(
        "year_from", F.explode(F.sequence("min_year", "max_year"))
    )
    return start_years.select(
        "year_from", F.explode(F.sequence("year_from", "max_year")).alias("year_to")
    )


def expanding_range_window() -> WindowSpec:
    """Return a window over the :func:`all_year_ranges` rows with the same ``year_from``, up to the current row."""
    return (
        Window.partitionBy("year_from")
        .orderBy("year_to")
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def count_first_appearances(df: DataFrame, value_col: str, count_col: str) -> DataFrame:
    """Count the distinct values that appear in ``year_to`` for the first time since ``year_from``.

    ``year_from`` is the year after the value's previous appearance, or 0 if there was none.
    """
    years = df.groupBy(value_col).agg(
        F.sort_array(F.collect_set(F.col("year").cast("int"))).alias("years")
    )
    year_from = F.coalesce(F.get("years", F.col("index") - 1) + 1, F.lit(0)).alias(
        "year_from"
    )
    appearances = years.select("years", F.posexplode("years").alias("index", "year_to"))
    return appearances.groupBy(year_from, "year_to").agg(F.count("*").alias(count_col))


def count_distinct_per_range(
    appearance_dfs: Sequence[DataFrame], bounds: DataFrame
) -> DataFrame:
    """Return exact distinct counts for all ranges, given one :func:`count_first_appearances` result per count column.

    A value is counted once per range, at its first appearance there: the year in the range whose previous appearance
    precedes the range. Two running sums add those up, so the source rows are scanned once rather than once per range.
    """
    range_counts = all_year_ranges(bounds)
    for df in appearance_dfs:
        range_counts = range_counts.unionByName(df, allowMissingColumns=True)
    count_cols = range_counts.columns[2:]
    year_from_window = (
        Window.partitionBy("year_to")
        .orderBy("year_from")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        range_counts.groupBy("year_from", "year_to")
        .agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_cols))
        .withColumns({name: F.sum(name).over(year_from_window) for name in count_cols})
        .filter(F.col("year_from") > 0)
        .withColumns(
            {name: F.sum(name).over(expanding_range_window()) for name in count_cols}
        )
    )
