"""Atomically load a delivery of patent files and archives, quarantining files that fail validation."""

import logging
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patentloom.errors import SourceError
from patentloom.functions.missing import null_if_missing
from patentloom.operators.joins import skew_join
from patentloom.sources import tsv
from patentloom.sources.dumps import chunks_to_texts
from patentloom.sources.intake import land_raw_files
from patentloom.sources.landing import read_landed
from patentloom.sources.layouts import PATENTS
from patentloom.storage.scratch import materialize, create_scratch_folder
from patentloom.storage.store import Store
from patentloom.warehouse.cleaning import normalise_dates

log = logging.getLogger(__name__)

DELIVERED = "delivered_patents"
QUARANTINE = "quarantine"


@dataclass(frozen=True)
class Delivery:
    """Parsed ``records`` and validation results (``verdicts``): each ``file_name`` and its ``fault``, null if valid."""

    records: DataFrame
    verdicts: DataFrame

    @classmethod
    def parse(cls, chunks: DataFrame, legacy: bool = False) -> Self:
        """Parse and validate file chunks from :func:`read_landed`. Any null text marks its file as unreadable."""
        readability = chunks.select("file_name", F.isnull("text").alias("unreadable"))
        parsed = tsv.check_records(
            chunks_to_texts(chunks.dropna(subset="text")), PATENTS.fields
        )
        field_exprs = {
            field.name: null_if_missing(field.name) for field in PATENTS.fields
        }
        rows = materialize(
            parsed.withColumns(field_exprs).unionByName(
                readability, allowMissingColumns=True
            )
        )
        records = rows.filter("is_data").select("file_name", *field_exprs)

        duplicate_ids = (
            records.dropna(subset="patent_id")
            .groupBy("file_name", "patent_id")
            .count()
            .filter(F.col("count") > 1)
        )
        fault = (
            F.when(F.bool_or("unreadable"), "unreadable")
            .when(F.coalesce(F.bool_or("lacks_column"), F.lit(True)), "missing_column")
            .when(F.bool_or("open_quote"), "open_quote")
            .when(F.max("count") > 1, "repeated_id")
            .when((F.max("extra_fields") > 0) & F.lit(legacy), "surplus_fields")
        )
        check_results = rows.unionByName(duplicate_ids, allowMissingColumns=True)
        return cls(
            records,
            materialize(check_results.groupBy("file_name").agg(fault.alias("fault"))),
        )

    @property
    def faults(self) -> DataFrame:
        """The ``file_name, fault`` of each file that failed validation."""
        return self.verdicts.dropna(subset="fault")

    def without_faulty_files(self) -> "Delivery":
        """Return a delivery containing only the valid files."""
        records = skew_join(self.records, self.faults, "file_name", "left_anti")
        return Delivery(records, self.verdicts.filter(F.isnull("fault")))

    def load(self, store: Store) -> None:
        """Overwrite the stored table with the cleaned records. If any file is invalid, raise without writing."""
        if invalid_file := self.faults.orderBy("file_name").first():
            raise SourceError(
                f"The delivery is refused: {invalid_file['file_name']} has the fault {invalid_file['fault']}."
            )
        with store.revise() as revision:
            revision.replace(DELIVERED, normalise_dates(self.records))


def delivery_ingest(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    raw_dir: str | None = None,
    abort: bool = False,
    legacy: bool = False,
) -> DataFrame:
    """Land the source files and load them atomically; if validation fails, retry with only the valid files.

    A file is invalid if it is unreadable or has a missing column, an unclosed quote or a duplicate patent id. With
    ``legacy``, a record with extra fields also invalidates it. Invalid files are listed in the ``quarantine`` table,
    and records are written to ``delivered_patents``. With ``abort``, the job fails instead of retrying. Returns one row
    per file with its fault, the attempt that loaded it, and its counts of stored rows and rows with a filing date.
    """
    raw_dir = raw_dir or create_scratch_folder(spark, "raw").path
    store = Store(spark, output_dir)
    delivery = Delivery.parse(
        read_landed(land_raw_files(spark, source_dir, raw_dir), raw_dir), legacy
    )
    with store.revise() as revision:
        revision.replace(QUARANTINE, delivery.faults)
    attempt = 1
    try:
        delivery.load(store)
    except SourceError as error:
        if abort:
            raise
        log.warning(
            "%s Loading it without the files listed in %s.",
            error,
            store.paths()[QUARANTINE],
        )
        attempt = 2
        delivery.without_faulty_files().load(store)

    stored_by_file = store.read(DELIVERED).groupBy("file_name")
    counts = stored_by_file.agg(
        F.count("*").alias("stored_rows"), F.count("filing_date").alias("dated_rows")
    )
    load_results = delivery.verdicts.withColumn(
        "attempt", F.when(F.isnull("fault"), attempt)
    )
    return load_results.join(counts, "file_name", "left").fillna(
        0, ["stored_rows", "dated_rows"]
    )
