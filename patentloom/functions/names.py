"""Formatting and normalization of person and company names."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from patentloom.placeholders import UNKNOWN


def strip_white_space(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's ``trim`` only removes ASCII spaces."""
    return F.regexp_replace(
        text, r"\A\p{IsWhite_Space}+|(?<!\p{IsWhite_Space})\p{IsWhite_Space}++\z", ""
    )


def full_name(
    first_name: Column, last_name: Column, trim: Callable[[Column], Column] = F.trim
) -> Column:
    """Join first and last name with a space and trim the result. Return 'Unknown' if it is empty."""
    name = trim(F.concat_ws(" ", first_name, last_name))
    return F.when(name != "", name).otherwise(UNKNOWN)


def reduced_name(name: Column) -> Column:
    """Normalize a name to lowercase letters and digits, so that matching ignores spacing and punctuation."""
    return F.regexp_replace(F.lower(name), r"[^\p{L}\p{Nd}]+", "")


def words(text: Column) -> Column:
    """Split text into lowercase words, defined as maximal runs of letters."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)
