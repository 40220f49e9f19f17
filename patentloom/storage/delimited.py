"""CSV and TSV exports that preserve every character of every value."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from patentloom.storage import files

# Escape quotes by doubling them, write null as an empty field, and preserve surrounding spaces and embedded newlines.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# A multiline CSV file is not splittable and is read by a single task, so cap its size on write.
_RECORDS_PER_FILE = 1_000_000


def write_delimited(rows: DataFrame, folder: str, separator: str = ",") -> None:
    """Write rows to a new folder of part files, each with a header. File name order preserves any input sort order."""
    rows.write.options(
        **_CSV_OPTIONS, sep=separator, maxRecordsPerFile=_RECORDS_PER_FILE
    ).csv(folder)


def read_delimited(
    spark: SparkSession, folder: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a CSV export. Without a schema, column names come from the header and all columns are strings."""
    # By default, the parser treats a NUL character inside quotes as an escape character and drops it.
    reader = spark.read.options(**_CSV_OPTIONS, charToEscapeQuoteEscaping='"')
    return reader.csv(folder, schema, multiLine=True, mode="FAILFAST")


def read_merged_text(spark: SparkSession, folder: str) -> str:
    """Concatenate the part files of a small export in order, keeping only the first header."""
    first, *rest = (
        files.read_text(spark, files.join(folder, part))
        for part in files.list_names(spark, folder, "part-*")
    )
    return first + "".join(text.partition("\n")[2] for text in rest)
