"""Load a TSV dump from a single file, a folder or a list of files.

An initial scan, run entirely in Spark, extracts each file's header and checks that every line is one plain record.
Such *regular* files are read with Spark's CSV reader, using input splits and column pruning. Files it would misparse
(mainly those with quoted newlines) and files that may fail validation fall back to :mod:`patentloom.sources.dumps`.
"""

import logging
from collections import Counter, defaultdict
from contextlib import ExitStack
from dataclasses import dataclass
from operator import itemgetter
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from patentloom.functions import tsv
from patentloom.functions.missing import quoted
from patentloom.operators.joins import union_all
from patentloom.sources.dumps import load_in_chunks, read_lines
from patentloom.sources.layouts import Source, Strictness
from patentloom.sources.tsv import missing_fields
from patentloom.storage import files
from patentloom.storage.scratch import Snapshot

log = logging.getLogger(__name__)

# Files that differ from most of the dump are passed to the readers by path. Above these limits, all are read in chunks.
MAX_NAMED_FILES, MAX_HEADERS = 10_000, 16
_CSV_OPTIONS = {"sep": "\t", "header": True, "escape": '"', "recursiveFileLookup": True}


@dataclass(frozen=True)
class Dump:
    """Parsed records, materialized in scratch storage. ``is_empty`` means the dump has no header or records."""

    rows: DataFrame
    is_empty: bool
    cleanups: ExitStack

    def release(self) -> None:
        """Free the scratch storage. Call only when ``rows`` is no longer needed."""
        self.cleanups.close()


def _inspect_files(
    spark: SparkSession, path: str | list[str], source: Source
) -> DataFrame:
    """Return ``file_name`` and ``header`` for every file with a record. ``header`` is null for irregular files."""
    line = F.col("line")
    header = F.col("header")
    widths = F.col("widths")
    lines_df = read_lines(spark, path).selectExpr(
        "_metadata.file_path AS file_name",
        "if(_metadata.file_block_start = 0, monotonically_increasing_id(), NULL) AS place",
        r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS line",
    )
    reject_extra_fields = source.strictness >= Strictness.EXACT
    width = (
        F.size(tsv.fields(line))
        if reject_extra_fields or source.tells_absent_from_empty
        else F.lit(0)
    )
    file_stats_df = (
        lines_df.filter(line != "")
        .groupBy("file_name")
        .agg(
            F.min_by(line, "place").alias("first_line"),
            F.bool_and(tsv.is_plain_record(line)).alias("is_plain"),
            F.collect_set(width).alias("widths"),
        )
        .withColumn("header", tsv.header(F.col("first_line")))
    )
    missing_required = missing_fields(
        [field for field in source.fields if field.required], header
    )
    is_regular = (
        F.col("is_plain") & (F.size(header) > 0) & (F.size(missing_required) == 0)
    )
    if reject_extra_fields:
        is_regular &= F.array_max(widths) == F.size(header)
    if source.tells_absent_from_empty:
        is_regular &= F.array_min(widths) == F.size(header)
    return file_stats_df.select("file_name", F.when(is_regular, header).alias("header"))


def _group_files_by_header(
    headers_df: DataFrame,
) -> tuple[tuple[str, ...], dict[tuple[str, ...], list[str]]]:
    """Return the most common header and the other file names grouped by header. Irregular files use ``()``."""
    if len(rows := headers_df.take(MAX_NAMED_FILES + 1)) <= MAX_NAMED_FILES:
        common_header = max(
            Counter(map(_get_header, rows)).items(), key=itemgetter(1, 0), default=[()]
        )[0]
    else:
        common_header = _get_header(
            headers_df.groupBy("header")
            .count()
            .orderBy(F.desc("count"), "header")
            .first()
        )
        rows = headers_df.filter(
            F.coalesce("header", F.array()) != F.lit([*common_header])
        ).take(MAX_NAMED_FILES + 1)
    other_files = defaultdict(list)
    for row in (row for row in rows if _get_header(row) != common_header):
        other_files[_get_header(row)].append(row["file_name"])
    return (
        (common_header, other_files)
        if len(rows) <= MAX_NAMED_FILES and len(other_files) < MAX_HEADERS
        else ((), {})
    )


def _get_header(row: Row) -> tuple[str, ...]:
    return tuple(row["header"] or ())


def read_with_csv_reader(
    spark: SparkSession,
    source: Source,
    header: tuple[str, ...],
    path: str | list[str],
    chosen: Column | bool,
) -> DataFrame:
    """Read the source's fields from the regular files matching the ``chosen`` filter, which must share ``header``."""
    # Spark requires column names to be non-empty and unique, ignoring case.
    names = (
        header
        if len({name.lower() for name in header} - {""}) == len(header)
        else map(str, range(len(header)))
    )
    schema = StructType([StructField(name, StringType()) for name in names])
    columns = []
    for field in source.fields:
        if (name := field.pick(header)) is None:
            log.warning(
                "A file of %s has no column for %s; going on with defaults.",
                source.dumps[0],
                field.name,
            )
        value = (
            "string(NULL)"
            if name is None
            else f"coalesce({quoted(schema.names[header.index(name)])}, '')"
        )
        columns.append(f"{value} AS {quoted(field.name)}")
    return (
        spark.read.options(**_CSV_OPTIONS)
        .csv(path, schema)
        .filter(F.lit(chosen))
        .selectExpr(*columns)
    )


def load_dump(spark: SparkSession, path: str | list[str], source: Source) -> Dump:
    """Validate and parse a dump. Raises :class:`SourceError` with the file name and reason if any file is rejected."""
    file_headers = Snapshot(_inspect_files(spark, path, source))
    common_header, other_files = _group_files_by_header(file_headers.rows)
    file_headers.release()

    groups = {
        header: ([files.escape_glob(unquote(name)) for name in names], True)
        for header, names in other_files.items()
    }
    groups[common_header] = path, ~F.col("_metadata.file_path").isin(
        [name for names in other_files.values() for name in names]
    )
    with ExitStack() as cleanups:
        dfs, is_empty = [], False
        if () in groups:
            irregular = load_in_chunks(spark, source, *groups.pop(()))
            cleanups.callback(irregular.release)
            dfs, is_empty = [irregular.rows.drop("file_name")], not irregular.figures[
                "lines"
            ]
        if groups:
            regular = Snapshot(
                union_all(
                    read_with_csv_reader(spark, source, header, *group)
                    for header, group in groups.items()
                )
            )
            cleanups.callback(regular.release)
            dfs.append(regular.rows)
        return Dump(union_all(dfs), is_empty, cleanups.pop_all())
