"""Percentage calculation and formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as an unrounded percentage of ``total``. Dividing last preserves exact ties for rounding."""
    return F.try_divide(part * 100.0, total)


def format_percent(part: Column, total: Column) -> Column:
    """Format a percentage to one decimal place with half-even rounding, e.g. '12.5%', regardless of locale."""
    return F.concat(
        F.bround(percent(part, total), 1).cast("decimal(12,1)").cast("string"),
        F.lit("%"),
    )
