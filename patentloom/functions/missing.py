"""Detection and normalization of null markers in the dumps."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values treated as null on an exact match, in addition to the empty string. These are the pandas CSV reader defaults.
NULL_MARKERS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier. Safe for names with dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Format a string as a SQL literal. Dollar signs are also escaped, since Spark would substitute ``${...}``."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def build_in_predicate(name: str, values: Iterable[str]) -> str:
    """Build an IN predicate as a SQL string, which takes one JVM call instead of one per value."""
    return f"{quoted(name)} IN ({', '.join(map(literal, values))})"


def is_null_marker(name: str) -> Column:
    """Check whether the named column exactly matches a null marker, without trimming."""
    return F.expr(build_in_predicate(name, NULL_MARKERS))


def null_if_missing(name: str, markers: Iterable[str] = NULL_MARKERS) -> Column:
    """Replace empty strings and null markers with null in the named string column."""
    return F.expr(
        f"IF({build_in_predicate(name, ['', *markers])}, NULL, {quoted(name)}) AS {quoted(name)}"
    )
