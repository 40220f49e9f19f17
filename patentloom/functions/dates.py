"""Date parsing and year range helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Dates outside this range are treated as typos. It matches the range of nanosecond timestamps,
# so every accepted date can be converted to pandas.
MIN_DATE = "1677-09-22"
MAX_DATE = "2262-04-11"

# Fallback year range, used when neither the caller nor the data provides one.
DEFAULT_YEARS = (1976, 2024)


def parse_day(text: Column) -> Column:
    """Parse a year-month-day string, allowing an unpadded month and day. Return null if invalid or out of range."""
    parsed_date = text.try_cast("date")
    is_well_formed = text.rlike(r"\A[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z")
    return F.when(is_well_formed & parsed_date.between(MIN_DATE, MAX_DATE), parsed_date)


def year_between(year: Column, start_year: int, end_year: int) -> Column:
    """Check whether a year is within an inclusive range.

    The bounds are formatted as four-digit strings because casting the column would prevent predicate pushdown.
    """
    return year.between(
        *(f"{min(max(bound, 0), 9999):04d}" for bound in (start_year, end_year))
    )


def longest_run(years: Column) -> Column:
    """Return the length of the longest consecutive run in an array of distinct integer years, or 0 if it is empty."""

    def update_run(acc: Column, year: Column) -> Column:
        run_length = F.when(year == acc["year"] + 1, acc["run"] + 1).otherwise(1)
        return F.struct(
            year.alias("year"),
            run_length.alias("run"),
            F.greatest(acc["best"], run_length).alias("best"),
        )

    initial_state = F.expr("named_struct('year', 0, 'run', 0, 'best', 0)")
    return F.aggregate(
        F.sort_array(years), initial_state, update_run, lambda acc: acc["best"]
    )
