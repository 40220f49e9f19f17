"""Parse TSV text into rows, resolving columns from each file's own header.

The functions here take a *texts* DataFrame, in which each row holds complete records from one file:

``file_name``   the file that the text belongs to
``text``        the raw records
``header``      the file's column names
``has_header``  whether the text's first record is the header
``open_quote``  whether the text ends inside a quote that the file never closes
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patentloom.errors import SourceError
from patentloom.functions import tsv
from patentloom.sources.layouts import Field, Strictness
from patentloom.storage.scratch import Snapshot

log = logging.getLogger(__name__)


def files_to_texts(files_df: DataFrame) -> DataFrame:
    """Convert a table of ``file_name`` and ``content``, with one whole file per row, to a texts DataFrame.

    Each file must fit in a single column value. Larger files are read from disk by :mod:`patentloom.sources.dumps`.
    """
    content = F.col("content")
    return files_df.filter(content.isNotNull()).select(
        "file_name",
        content.alias("text"),
        tsv.header(content).alias("header"),
        F.lit(True).alias("has_header"),
        tsv.ends_in_quotes(content).alias("open_quote"),
    )


def missing_fields(fields: Sequence[Field], header: Column) -> Column:
    """Return an array of the field names that have no matching column in the header."""
    names = [
        F.when(field.pick_per_row(header).isNull(), field.name) for field in fields
    ]
    return F.array_compact(F.array(*names).cast("array<string>"))


def split_records(texts_df: DataFrame, **per_file_columns: Column) -> DataFrame:
    """Explode texts into one row per record, including headers. A text with no records still produces one row.

    ``is_data`` flags data records, and ``extra_fields`` is a record's field count minus its header's.
    ``per_file_columns`` are evaluated once per text and repeated on each of its rows.
    """
    enriched_df = texts_df.withColumns({"width": F.size("header"), **per_file_columns})
    passthrough_columns = [
        name for name in enriched_df.columns if name not in ("text", "header")
    ]
    record = F.col("record")
    return (
        enriched_df.select(
            *passthrough_columns,
            F.posexplode_outer(tsv.records(F.col("text"))).alias("index", "record"),
        )
        .withColumn("fields", tsv.fields(record))
        .withColumn(
            "is_data",
            record.isNotNull() & ~(F.col("has_header") & (F.col("index") == 0)),
        )
        .withColumn(
            "extra_fields", F.when(F.col("is_data"), F.size("fields") - F.col("width"))
        )
    )


def _field_positions(fields: Sequence[Field]) -> Column:
    header = F.col("header")
    return F.array(
        *(
            F.array_position(header, field.pick_per_row(header)).cast("int")
            for field in fields
        )
    )


def _field_values(fields: Sequence[Field]) -> list[Column]:
    return [
        tsv.unquote(F.try_element_at("fields", F.col("positions")[index])).alias(
            field.name
        )
        for index, field in enumerate(fields)
    ]


def read_fields(texts_df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Return ``file_name`` and the fields of every complete record, skipping files missing a required field."""
    required = [field for field in fields if field.required]
    has_required = F.size(missing_fields(required, F.col("header"))) == 0
    records_df = split_records(
        texts_df.withColumn("text", F.when(has_required, F.col("text"))),
        positions=_field_positions(fields),
    )
    return records_df.filter("is_data").select("file_name", *_field_values(fields))


def check_records(texts_df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Parse the rows of :func:`split_records` into fields and validation columns, without rejecting any."""
    missing_required = missing_fields(
        [field for field in fields if field.required], F.col("header")
    )
    records_df = split_records(
        texts_df,
        positions=_field_positions(fields),
        lacks_column=F.size(missing_required) > 0,
    )
    return records_df.select(
        "file_name",
        *_field_values(fields),
        "is_data",
        "lacks_column",
        "open_quote",
        "extra_fields",
    )


def _file_rejection_reason(fields: Sequence[Field], strictness: Strictness) -> Column:
    """Return the file-level rejection reason, or null if there is none. Individual records are not checked."""
    header = F.col("header")
    missing_required = F.array_join(
        missing_fields([field for field in fields if field.required], header), ", "
    )
    return (
        F.when(F.size(header) == 0, "it has no header")
        .when(
            missing_required != "",
            F.concat(F.lit("it has no column for "), missing_required),
        )
        .when(
            F.col("open_quote") & F.lit(strictness >= Strictness.STRICT),
            "a quote is never closed",
        )
    )


def _rejection_message(reason: Column) -> Column:
    return F.concat("file_name", F.lit(" is refused: "), reason)


def _record_rejection_reason(strictness: Strictness) -> Column:
    has_extra_fields = (F.col("extra_fields") > 0) & F.lit(
        strictness >= Strictness.EXACT
    )
    return F.coalesce(
        "problem", F.when(has_extra_fields, "a record has more fields than the header")
    )


def find_rejected_files(
    texts_df: DataFrame, fields: Sequence[Field], strictness: Strictness
) -> DataFrame:
    """Return ``file_name, reason`` for every file that :func:`load` would reject."""
    records_df = split_records(
        texts_df, problem=_file_rejection_reason(fields, strictness)
    )
    return (
        records_df.groupBy("file_name")
        .agg(F.min(_record_rejection_reason(strictness)).alias("reason"))
        .dropna(subset="reason")
    )


def load(
    texts_df: DataFrame, fields: Sequence[Field], strictness: Strictness
) -> Snapshot:
    """Materialize ``file_name`` and every record's fields in scratch storage, validating the files in the same pass.

    Raises :class:`SourceError` with the file name and reason if any file is rejected. Optional fields missing from
    a file are set to null and logged as a warning.
    """
    missing_optional = F.array_join(
        missing_fields(
            [field for field in fields if not field.required], F.col("header")
        ),
        ", ",
    )
    records_df = split_records(
        texts_df,
        positions=_field_positions(fields),
        problem=_file_rejection_reason(fields, strictness),
        absent=F.when(missing_optional != "", missing_optional),
    )
    diagnostics = F.struct(
        _record_rejection_reason(strictness).alias("problem"), "absent", "is_data"
    ).alias("_remarks")
    snapshot = Snapshot(
        records_df.select("file_name", *_field_values(fields), diagnostics),
        refusal=F.min(_rejection_message(F.col("_remarks.problem"))),
        absence=F.min(
            F.concat("file_name", F.lit(" has no column for "), "_remarks.absent")
        ),
        lines=F.count("*"),
    )
    if error_message := snapshot.figures["refusal"]:
        snapshot.release()
        raise SourceError(f"{error_message}.")
    if warning_message := snapshot.figures["absence"]:
        log.warning("%s; going on with defaults.", warning_message)
    snapshot.rows = snapshot.rows.filter("_remarks.is_data").drop("_remarks")
    return snapshot
