"""Streaming jobs for new and corrected patent records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patentloom.sources import layouts
from patentloom.sources.folder import SourceFolder
from patentloom.storage.scratch import Snapshot
from patentloom.storage.store import Revision, Store
from patentloom.streaming.runner import process_available_batches, deduplicate_stream
from patentloom.streaming.tables import read_matching_rows
from patentloom.warehouse.build import Table
from patentloom.warehouse.merges import REVISION_COLUMNS, select_newer_revisions
from patentloom.warehouse.model import DerivedWarehouse

LATE_AFTER_HOURS = 24


def _years_table(rows: DataFrame) -> Table:
    return Table("patent_years", rows, ["patent_id"], is_sorted=True)


def _update_patent_years(revision: Revision, updates: DataFrame) -> None:
    """Upsert each patent's year, incrementing the count for its new year and decrementing that of its previous one."""
    stored = read_matching_rows(revision, "patent_years", updates, ["patent_id"])
    changes = Snapshot(select_newer_revisions(updates, stored, "year"))
    deltas = changes.rows.select(
        F.expr("stack(2, year, 1L, stored.year, -1L) AS (year, patent_count)")
    )
    trend = revision.read("yearly_trend").unionByName(deltas.dropna()).groupBy("year")
    revision.replace(
        "yearly_trend",
        trend.agg(F.sum("patent_count").alias("patent_count")).filter(
            "patent_count > 0"
        ),
    )
    _years_table(changes.rows.select("patent_id", "year", *REVISION_COLUMNS)).upsert(
        revision
    )
    changes.release()


def stream_yearly_trend(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update patent counts per year from corrections that can add a patent or change its year."""
    sources = SourceFolder(spark, source_dir)
    store = Store(spark, output_dir)
    if "patent_years" not in store:
        with store.revise() as revision:
            _years_table(
                DerivedWarehouse(sources).patent_headers.select("patent_id", "year")
            ).write(revision)
            dated_patents = revision.read("patent_years").dropna(subset="year")
            revision.replace(
                "yearly_trend",
                dated_patents.groupBy("year").agg(F.count("*").alias("patent_count")),
            )
    updates = sources.stream(layouts.PATENT_UPDATES, files_per_batch, store.root)
    process_available_batches(
        updates.select("patent_id", "filing_date", *REVISION_COLUMNS),
        store,
        "yearly_trend",
        _update_patent_years,
    )
    return store.read("yearly_trend")


def stream_update_activity(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally count updates, distinct patents and late-arriving updates per revision day.

    Streaming aggregations do not support distinct counts, so each update is unpivoted into two rows: one for the
    update and one for its patent on that day. After deduplication, plain counts give exact distinct counts.
    """
    sources = SourceFolder(spark, source_dir)
    store = Store(spark, output_dir)
    updates = sources.stream(
        layouts.PATENT_UPDATES, files_per_batch, store.root
    ).dropna(subset="revised_at")
    is_late = f"received_at > revised_at + INTERVAL {LATE_AFTER_HOURS} HOURS"
    unpivoted = updates.select(
        F.col("revised_at").cast("date").alias("revision_day"),
        F.expr(
            f"stack(2, update_id, {is_late}, NULL, NULL, NULL, patent_id) AS (update_id, is_late, patent_id)"
        ),
    )
    daily_counts = (
        deduplicate_stream(unpivoted)
        .groupBy("revision_day")
        .agg(
            F.count("update_id").alias("updates"),
            F.count("patent_id").alias("patents"),
            F.count_if("is_late").alias("late_updates"),
        )
    )
    table_name = "update_activity"
    process_available_batches(
        daily_counts,
        store,
        table_name,
        lambda revision, batch: revision.upsert(table_name, batch, ["revision_day"]),
        mode="update",
    )
    return store.read(table_name)
