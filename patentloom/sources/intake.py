"""Ingestion jobs that land, validate and load the table of input patent files."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patentloom.functions.missing import null_if_missing
from patentloom.sources import tsv
from patentloom.sources.folder import SourceFolder
from patentloom.sources.landing import land_files
from patentloom.sources.layouts import INPUT_FILES, PATENTS, Strictness
from patentloom.storage.scratch import create_scratch_folder
from patentloom.storage.store import Store

log = logging.getLogger(__name__)


def _read_input_files(spark: SparkSession, source_dir: str) -> DataFrame:
    return SourceFolder(spark, source_dir).read_verbatim(INPUT_FILES)


def _select_patent_records(rows: DataFrame) -> DataFrame:
    values = (null_if_missing(field.name) for field in PATENTS.fields)
    return rows.select("file_name", *values).withColumnRenamed(
        "filing_date", "raw_date"
    )


def check_headers(files_df: DataFrame) -> DataFrame:
    """Return each uncompressed file's header, its resolved id, title and date columns, and any missing fields."""
    header = F.col("header")
    id_field, title_field, date_field = PATENTS.fields
    return tsv.files_to_texts(files_df).select(
        "file_name",
        header.alias("header_names"),
        id_field.pick_per_row(header).alias("id_column"),
        title_field.pick_per_row(header).alias("title_column"),
        date_field.pick_per_row(header).alias("date_column"),
        tsv.missing_fields(PATENTS.fields, header).alias("missing_columns"),
    )


def check_structure(files_df: DataFrame) -> DataFrame:
    """Return total and malformed record counts per uncompressed file, with its strict and legacy check results."""
    counts_df = (
        tsv.split_records(tsv.files_to_texts(files_df))
        .groupBy("file_name")
        .agg(
            F.count_if("is_data").alias("record_count"),
            F.count_if(F.col("extra_fields") < 0).alias("short_records"),
            F.count_if(F.col("extra_fields") > 0).alias("surplus_records"),
            F.bool_or("open_quote").alias("open_quote"),
            F.bool_and((F.col("width") > 0) & ~F.col("open_quote")).alias("strict_ok"),
        )
    )
    return counts_df.withColumn(
        "legacy_ok", F.col("strict_ok") & (F.col("surplus_records") == 0)
    )


def load_strictly(
    files_df: DataFrame, strictness: Strictness = Strictness.STRICT
) -> DataFrame:
    """Load patent records from all uncompressed files. If any is rejected, fail with its name and the reason."""
    return _select_patent_records(
        tsv.load(tsv.files_to_texts(files_df), PATENTS.fields, strictness).rows
    )


def land_raw_files(
    spark: SparkSession, source_dir: str, raw_dir: str | None = None
) -> DataFrame:
    """Land the input files in ``raw_dir``, unpacking archives where needed. Reruns skip files already landed."""
    return land_files(
        _read_input_files(spark, source_dir),
        raw_dir or create_scratch_folder(spark, "raw").path,
    )


def tsv_header_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report how each input file's header maps to the expected fields, without loading any records."""
    return check_headers(_read_input_files(spark, source_dir))


def tsv_strict_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report which input files would fail structural validation under the current and legacy ingestion rules."""
    return check_structure(_read_input_files(spark, source_dir))


def tsv_lenient_load(
    spark: SparkSession, source_dir: str, report_dir: str | None = None
) -> DataFrame:
    """Load every recoverable patent record from the input files.

    Files missing a required column are skipped and listed in the ``refused_files`` table in ``report_dir``.
    """
    files_df = _read_input_files(spark, source_dir)
    report = Store(spark, report_dir)
    with report.revise() as revision:
        rejected_df = (
            check_headers(files_df)
            .select("file_name", "missing_columns")
            .filter(F.size("missing_columns") > 0)
        )
        revision.replace("refused_files", rejected_df)
    if count := report.read("refused_files").count():
        log.warning(
            "%d files lack a required column; see refused_files in %s.",
            count,
            report.root,
        )
    return _select_patent_records(
        tsv.read_fields(tsv.files_to_texts(files_df), PATENTS.fields)
    )


def tsv_strict_load(
    spark: SparkSession,
    source_dir: str,
    legacy: bool = False,
    report_dir: str | None = None,
    abort: bool = False,
) -> DataFrame:
    """Load all records from input files that pass header and structure validation, skipping other files entirely.

    Rejected files are listed with the reason in the ``refused_files`` table in ``report_dir``. If ``abort`` is set,
    any rejected file fails the load after the report is written.
    """
    files_df = _read_input_files(spark, source_dir)
    strictness = Strictness.EXACT if legacy else Strictness.STRICT
    report = Store(spark, report_dir)
    with report.revise() as revision:
        revision.replace(
            "refused_files",
            tsv.find_rejected_files(
                tsv.files_to_texts(files_df), PATENTS.fields, strictness
            ),
        )
    rejected_df = report.read("refused_files")
    if count := rejected_df.count():
        log.warning(
            "%d files are refused; see refused_files in %s.", count, report.root
        )
    return load_strictly(
        files_df if abort else files_df.join(rejected_df, "file_name", "left_anti"),
        strictness,
    )


def legacy_tsv_load(
    spark: SparkSession,
    source_dir: str,
    report_dir: str | None = None,
    abort: bool = False,
) -> DataFrame:
    """Load the input files using the legacy rules, which also reject a file if any record has extra fields."""
    return tsv_strict_load(spark, source_dir, True, report_dir, abort)
