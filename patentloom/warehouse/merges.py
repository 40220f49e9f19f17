"""Incremental updates to a stored warehouse between full builds.

Every merge is atomic and idempotent, and writes only the changed rows.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patentloom.operators.joins import skew_join
from patentloom.operators.probes import KeyFilter
from patentloom.session import run_concurrently
from patentloom.sources import layouts
from patentloom.sources.folder import SourceFolder
from patentloom.storage.scratch import Snapshot, materialize
from patentloom.storage.store import Revision, Store
from patentloom.warehouse import cleaning
from patentloom.warehouse.build import (
    by_year_table,
    inventors_table,
    link_tables,
    patents_table,
    write_tables,
)
from patentloom.warehouse.keys import record_key_violations
from patentloom.warehouse.model import (
    RELATIONSHIPS,
    DerivedWarehouse,
    StoredWarehouse,
    Warehouse,
)

_PATENT_COLUMNS = ["patent_id", "title", "filing_date", "year", "abstract"]
_LINK_TABLES = {
    "inventor": ("patent_inventor", "rel_id"),
    "assignee": ("patent_assignee", "company_id"),
}
REVISION_COLUMNS = {"revised_at": "timestamp_ntz", "update_id": "bigint"}


def _revision_sort_key() -> Column:
    """Order a patent's revisions by timestamp, then update id. Nulls sort first, so the original record is oldest."""
    return F.struct(*REVISION_COLUMNS)


def with_revision_columns(patents: DataFrame) -> DataFrame:
    """Add any missing revision columns as typed nulls."""
    missing_columns = {
        name: F.lit(None).cast(dtype)
        for name, dtype in REVISION_COLUMNS.items()
        if name not in patents.columns
    }
    return patents.withColumns(missing_columns)


def select_newer_revisions(
    updates: DataFrame, stored: DataFrame, *stored_columns: str
) -> DataFrame:
    """Return each patent's latest update, cleaned, unless ``stored`` has the same or a newer revision.

    The output struct ``stored`` contains the ``stored_columns`` of the existing row and is null for a new patent.
    """
    updates_by_patent = updates.dropna(subset="patent_id").groupBy("patent_id")
    latest = updates_by_patent.agg(
        F.max_by(
            F.struct(*updates.drop("patent_id").columns), _revision_sort_key()
        ).alias("update")
    )
    existing = with_revision_columns(stored).select(
        "patent_id",
        F.struct(_revision_sort_key().alias("recency"), *stored_columns).alias(
            "stored"
        ),
    )
    joined = cleaning.normalise_dates(latest.select("patent_id", "update.*")).join(
        existing, "patent_id", "left"
    )
    return joined.filter(
        F.isnull("stored") | (_revision_sort_key() > F.col("stored.recency"))
    )


def update_link_partitions(revision: Revision, new_years: DataFrame) -> None:
    """Move each patent's links to the year partition given in ``new_years`` (``patent_id, year``, unique by id)."""
    tables = [
        name
        for name in ("patent_inventor", "patent_assignee", RELATIONSHIPS)
        if name in revision
    ]
    if not tables or new_years.isEmpty():
        return
    key_filter = KeyFilter(new_years, "patent_id")
    for name in tables:
        links = revision.read(name, key_filter.narrow).drop("year")
        by_year_table(name, cleaning.with_years(links, new_years)).upsert(revision)


def merge_patents(store: Store, updates: DataFrame, abstracts: DataFrame) -> None:
    """Upsert new and corrected records into the stored patents. A stored abstract takes precedence over ``abstracts``.

    If a patent's year changes, its links move to the new partition in the same commit.
    """
    key_filter = KeyFilter(updates, "patent_id")
    newer = select_newer_revisions(
        updates, store.read("patents", key_filter.narrow), "abstract", "year"
    )
    newer = cleaning.attach_abstracts(
        newer, key_filter.narrow(abstracts, is_sorted=False)
    )
    year_changed = ~F.col("year").eqNullSafe(F.col("stored.year"))
    newer = newer.withColumns(
        {"abstract": F.coalesce("stored.abstract", "abstract"), "moved": year_changed}
    )
    changes = Snapshot(newer.select(*_PATENT_COLUMNS, *REVISION_COLUMNS, "moved"))
    with store.revise() as revision:
        patents_table(changes.rows.drop("moved")).upsert(revision)
        update_link_partitions(revision, changes.rows.filter("moved"))
    changes.release()


def replace_patents(store: Store, patents: DataFrame) -> None:
    """Overwrite the stored patents, and move any stored links to their patents' current year partitions."""
    with store.revise() as revision:
        patents_table(patents).write(revision)
        years = cleaning.patent_years(revision.read("patents"))
        if "patents" in store:
            years = years.subtract(store.read("patents").select(*years.columns))
        update_link_partitions(revision, years)


def merge_inventors(
    store: Store, mentions: DataFrame, locations: DataFrame | None
) -> DataFrame:
    """Upsert a delivery of inventor mentions into the inventors table, creating it if needed.

    Returns the whole table with the ``status`` of each row: 'inserted', 'updated' or 'unchanged'.
    """
    incoming = cleaning.deduplicate_inventors(
        cleaning.attach_mention_countries(mentions, locations)
    )
    if "inventors" not in store:
        write_tables(store, [inventors_table(incoming)])
        return StoredWarehouse(store).inventors.withColumn("status", F.lit("inserted"))

    stored = store.read("inventors")
    before = stored.select(F.struct("*").alias("before"))
    join_condition = F.col("inventor_id").eqNullSafe(F.col("before.inventor_id"))
    merge_exprs = {
        column: F.greatest(column, f"before.{column}")
        for column in cleaning.INVENTOR_PARTS
    }
    merged = cleaning.with_inventor_labels(
        incoming.join(before, join_condition, "left").withColumns(merge_exprs)
    )
    labels_changed = (F.col("name") != F.col("before.name")) | (
        F.col("country") != F.col("before.country")
    )
    status = (
        F.when(F.isnull("before"), "inserted")
        .when(labels_changed, "updated")
        .otherwise("unchanged")
    )
    changed_rows = merged.filter(~F.struct(*stored.columns).eqNullSafe(F.col("before")))
    changes = materialize(changed_rows.select(*stored.columns, status.alias("status")))
    with store.revise() as revision:
        inventors_table(changes.drop("status")).upsert(revision)

    statuses = changes.select(F.col("inventor_id").alias("changed_id"), "status")
    inventors = StoredWarehouse(store).inventors
    return (
        inventors.join(
            statuses, F.col("inventor_id").eqNullSafe(F.col("changed_id")), "left"
        )
        .drop("changed_id")
        .fillna("unchanged", "status")
    )


def filter_known_links(candidate_links: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return the links whose patent is in the warehouse, with its ``year``. Only referenced patents are shuffled."""
    referenced_patents = warehouse.rows_among(
        "patent_headers", KeyFilter(candidate_links, "patent_id")
    )
    return cleaning.with_years(
        candidate_links, cleaning.patent_years(referenced_patents)
    )


def append_links(revision: Revision, links: DataFrame) -> None:
    """Append ``side, patent_id, linked_id, year`` rows to the link table for their side, and check foreign keys."""
    batch = Snapshot(links)
    links_by_table = {
        table: batch.rows.filter(F.col("side") == side).select(
            "patent_id", F.col("linked_id").alias(id_column), "year"
        )
        for side, (table, id_column) in _LINK_TABLES.items()
    }
    run_concurrently(
        revision.spark,
        *(
            partial(by_year_table(*table).append, revision)
            for table in links_by_table.items()
        ),
    )
    record_key_violations(revision, links_by_table)
    batch.release()


def backfill_links(
    store: Store, candidate_links: DataFrame, late_patents: DataFrame
) -> DataFrame:
    """Append and return the ``candidate_links`` (``side, patent_id, linked_id``) of late-arriving patents.

    ``late_patents`` contains ``patent_id, year``. A patent's links are always loaded together, so a side that already
    has any link for that patent is skipped.
    """
    patent_years = materialize(
        cleaning.patent_years(late_patents.dropna(subset="patent_id"))
    )
    key_filter = KeyFilter(patent_years, "patent_id")
    warehouse = StoredWarehouse(store).of_ids(key_filter)
    stored_links = cleaning.union_links(
        warehouse.inventor_links, warehouse.company_links
    )
    loaded_keys = (
        cleaning.filter_known_patents(stored_links, patent_years)
        .select("side", "patent_id")
        .distinct()
    )
    late_links = cleaning.with_years(
        key_filter.narrow(candidate_links, is_sorted=False), patent_years
    )
    missing_links = skew_join(
        late_links, loaded_keys, ["side", "patent_id"], "left_anti"
    )
    backfilled_links = materialize(
        missing_links.select("side", "patent_id", "linked_id", "year")
    )
    with store.revise() as revision:
        append_links(revision, backfilled_links)
    return backfilled_links.drop("year")


def patent_upsert(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the update feed into the stored patents, keeping each patent's latest revision, and return the table.

    If ``warehouse_dir`` has no patents table yet, it is first loaded from ``source_dir``.
    """
    sources = SourceFolder(spark, source_dir)
    store = Store(spark, warehouse_dir)
    if "patents" not in store:
        write_tables(store, [patents_table(DerivedWarehouse(sources).patents)])
    merge_patents(
        store, sources.read(layouts.PATENT_UPDATES), sources.read(layouts.ABSTRACTS)
    )
    return store.read("patents").select(*_PATENT_COLUMNS, "update_id")


def inventor_delivery_merge(
    spark: SparkSession, source_dir: str, warehouse_dir: str
) -> DataFrame:
    """Upsert a new delivery's inventor mentions into the inventors table, and return all rows with their status."""
    sources = SourceFolder(spark, source_dir)
    mentions = sources.read(layouts.INVENTORS)
    locations = sources.read_optional(layouts.LOCATIONS)
    return merge_inventors(Store(spark, warehouse_dir), mentions, locations)


def late_link_backfill(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Backfill and return previously dropped links whose patent has since arrived in the update feed.

    If ``warehouse_dir`` has no link tables yet, they are first loaded from ``source_dir``. If it has a patents table,
    a late-arriving patent's links are deferred until :func:`patent_upsert` has stored that patent.
    """
    derived = DerivedWarehouse(SourceFolder(spark, source_dir))
    store = Store(spark, warehouse_dir)
    if "patent_inventor" not in store:
        write_tables(
            store, link_tables(derived, cleaning.patent_years(derived.patent_headers))
        )
    updates = derived.sources.read(layouts.PATENT_UPDATES)
    key_filter = KeyFilter(updates, "patent_id")
    late_patents = select_newer_revisions(
        updates, key_filter.narrow(derived.patent_headers, is_sorted=False)
    ).filter(F.isnull("stored"))
    if "patents" in store:
        late_patents = store.read("patents", key_filter.narrow).join(
            late_patents, "patent_id", "left_semi"
        )
    return backfill_links(
        store,
        cleaning.union_links(derived.inventor_mentions, derived.company_mentions),
        late_patents,
    )
