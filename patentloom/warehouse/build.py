"""Ingestion jobs that build a stored warehouse and its CSV exports from a source folder.

Patents and their links are partitioned by patent year, and every table is sorted by id. Year range filters therefore
benefit from partition pruning, and id lookups read only the Parquet pages that contain those ids.
"""

from collections.abc import Sequence
from contextlib import closing, suppress
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patentloom.errors import ConflictError, DuplicateKeyError
from patentloom.operators.joins import union_all
from patentloom.placeholders import NO_ABSTRACT, UNKNOWN, UNKNOWN_ASSIGNEE, UNKNOWN_ID
from patentloom.session import run_concurrently
from patentloom.sources import layouts
from patentloom.sources.folder import SourceFolder
from patentloom.storage import files
from patentloom.storage.delimited import write_delimited
from patentloom.storage.store import Revision, Store
from patentloom.warehouse import schema
from patentloom.warehouse.cleaning import INVENTOR_PARTS, union_links, with_years
from patentloom.warehouse.model import (
    LEADING_NOTE,
    LEADING_PATENTS,
    RELATIONSHIPS,
    DerivedLegacyWarehouse,
    DerivedWarehouse,
    Location,
    StoredWarehouse,
    Warehouse,
    open_warehouse,
)

EXPORTS = {
    "patents": "clean_patents",
    "inventors": "clean_inventors",
    "companies": "clean_companies",
}
_WAREHOUSE_SOURCES = (
    layouts.PATENTS,
    layouts.ABSTRACTS,
    layouts.INVENTORS,
    layouts.LOCATIONS,
    layouts.ASSIGNEES,
    layouts.ASSIGNEE_NAMES,
    layouts.LEGACY_PATENTS,
    layouts.LEGACY_ABSTRACTS,
    layouts.LEGACY_INVENTORS,
    layouts.LEGACY_ASSIGNEES,
    layouts.LEGACY_INVENTOR_LINKS,
    layouts.LEGACY_ASSIGNEE_LINKS,
    layouts.LEGACY_APPLICATIONS,
)


@dataclass(frozen=True)
class Table:
    """A DataFrame to write and its storage layout. Upserts match on ``key``, which need not be unique."""

    name: str
    rows: DataFrame
    key: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    is_sorted: bool = False

    @property
    def arranged(self) -> DataFrame:
        """The rows laid out for writing. Sorted tables are range-partitioned so each file covers its own key range."""
        if not self.is_sorted:
            return (
                self.rows.hint("rebalance", *self.partition_by)
                if self.partition_by
                else self.rows
            )
        # Use the input partition id as a tiebreaker, so that a hot key can be split across multiple files.
        sort_columns = [*self.partition_by, *self.key]
        return self.rows.repartitionByRange(
            *sort_columns, F.spark_partition_id()
        ).sortWithinPartitions(*sort_columns)

    def write(self, revision: Revision, export: bool = False) -> None:
        """Overwrite the stored table and, if ``export`` is set, its CSV export."""
        revision.replace(self.name, self.arranged, self.key, self.partition_by)
        if export:
            write_export(revision, self.name)

    def append(self, revision: Revision) -> None:
        """Append the rows to the stored table, creating it if it does not exist."""
        if self.name in revision:
            revision.append(self.name, self.arranged)
        else:
            self.write(revision)

    def upsert(self, revision: Revision, delete_keys: DataFrame | None = None) -> None:
        """Insert the rows, replacing all stored rows that match their keys, or that match ``delete_keys`` if given."""
        revision.upsert(self.name, self.arranged, self.key, delete_keys)


def write_export(revision: Revision, table_name: str) -> None:
    """Overwrite a table's CSV export, if it has one, with the table's current contents."""
    if table_name in EXPORTS:
        export_rows = revision.read(table_name).select(
            *schema.load_relations(revision)[table_name].columns
        )
        write_delimited(export_rows, revision.new_path(EXPORTS[table_name]))


def by_year_table(name: str, rows: DataFrame) -> Table:
    """Define a patent or link table, partitioned by the patent's ``year`` and sorted by ``patent_id``."""
    return Table(name, rows, key=["patent_id"], partition_by=["year"], is_sorted=True)


def patents_table(patents: DataFrame) -> Table:
    """Define the patents table."""
    return by_year_table("patents", patents)


def inventors_table(inventors: DataFrame) -> Table:
    """Define the inventors table. The current layout includes name parts so that incremental loads can be merged in."""
    return Table("inventors", inventors, key=["inventor_id"], is_sorted=True)


def companies_table(companies: DataFrame) -> Table:
    """Define the companies table, which holds each company's name variants."""
    return Table("companies", companies, key=["company_id"], is_sorted=True)


def link_tables(derived: DerivedWarehouse, patents: DataFrame) -> list[Table]:
    """Define the inventor and assignee link tables for ``patents``, whose ids must be unique."""
    inventors = derived.inventor_mentions.withColumnRenamed("inventor_id", "rel_id")
    mentions_by_table = {
        "patent_inventor": inventors,
        "patent_assignee": derived.company_mentions,
    }
    return [
        by_year_table(name, with_years(mentions, patents))
        for name, mentions in mentions_by_table.items()
    ]


def write_tables(store: Store, tables: Sequence[Table]) -> None:
    """Overwrite the given tables concurrently and commit them as one new version of the store."""
    with store.revise() as revision:
        run_concurrently(
            store.spark, *(partial(table.write, revision) for table in tables)
        )


def require_unique_patents(patents: DataFrame) -> None:
    """Raise ``DuplicateKeyError`` for the first duplicate patent id in sort order, if any. Null ids are ignored."""
    counts = patents.select("patent_id").dropna().groupBy("patent_id").count()
    if duplicate := counts.filter(F.col("count") > 1).orderBy("patent_id").first():
        raise DuplicateKeyError(
            f"The patent id {duplicate['patent_id']!r} occurs {duplicate['count']} times."
        )


def note_leading_patents(revision: Revision, patents: DataFrame) -> None:
    """Record the upper bound of the first ``LEADING_PATENTS`` sorted patent ids in the revision's metadata."""
    leading_ids = (
        patents.select("patent_id").orderBy("patent_id").limit(LEADING_PATENTS)
    )
    revision.notes[LEADING_NOTE] = leading_ids.agg(F.max("patent_id")).first()[0]


def _write_warehouse(
    store: Store,
    derived: Warehouse,
    dimensions: list[Table],
    links: list[Table],
    slim: bool,
    export: bool,
    once: bool,
) -> None:
    """Write a full warehouse as one version. Link tables are written only after patent ids pass a uniqueness check."""
    patents = patents_table(derived.patent_headers if slim else derived.patents)
    with store.revise(from_scratch=True) as revision:
        schema.save_relations(
            revision,
            schema.LEGACY_RELATIONS if derived.is_legacy else schema.CURRENT_RELATIONS,
        )

        def build_write_tasks(tables: list[Table]) -> list[partial]:
            tables = [
                replace(table, is_sorted=False) if slim or once else table
                for table in tables
            ]
            tables = [
                replace(table, partition_by=()) if once else table for table in tables
            ]
            return [
                partial(table.write, revision, export=export and not slim)
                for table in tables
            ]

        def validate_and_write_links() -> None:
            require_unique_patents(derived.patent_headers)
            run_concurrently(store.spark, *build_write_tasks(links))

        metadata_tasks = (
            []
            if slim or once
            else [partial(note_leading_patents, revision, derived.patent_headers)]
        )
        run_concurrently(
            store.spark,
            validate_and_write_links,
            *build_write_tasks([patents, *dimensions]),
            *metadata_tasks,
        )


def open_sources(sources: SourceFolder, slim: bool = False) -> DerivedWarehouse:
    """Validate and parse the sources, and return the warehouse derived from them."""
    required = [
        layouts.PATENTS,
        layouts.INVENTORS,
        layouts.ASSIGNEES,
        *([] if slim else [layouts.ABSTRACTS]),
    ]
    sources.preload(required, optional=[layouts.LOCATIONS, layouts.ASSIGNEE_NAMES])
    return DerivedWarehouse(sources)


def build_warehouse(
    sources: SourceFolder,
    store: Store,
    slim: bool = False,
    export: bool = True,
    once: bool = False,
) -> StoredWarehouse:
    """Clean the sources and overwrite the store's entire contents with the result.

    A ``slim`` warehouse is intended for reports and dashboards: it has no abstracts or CSV exports and is not sorted
    by id. ``export=False`` skips only the exports. ``once`` skips sorting and partitioning by year, for a warehouse
    that will be read in a single full scan.
    """
    with closing(sources):
        derived = open_sources(sources, slim)
        dimensions = [
            inventors_table(derived.inventors_with_parts),
            companies_table(derived.companies),
        ]
        _write_warehouse(
            store,
            derived,
            dimensions,
            link_tables(derived, derived.patent_headers),
            slim,
            export,
            once,
        )
    return StoredWarehouse(store)


def build_legacy_warehouse(
    sources: SourceFolder,
    store: Store,
    slim: bool = False,
    export: bool = True,
    once: bool = False,
) -> StoredWarehouse:
    """Like :func:`build_warehouse`, for sources in the legacy layout."""
    derived = DerivedLegacyWarehouse(sources)
    with closing(sources):
        required = [
            layouts.LEGACY_PATENTS,
            layouts.LEGACY_INVENTORS,
            layouts.LEGACY_ASSIGNEES,
            *derived.link_sources,
        ]
        sources.preload(required if slim else [*required, layouts.LEGACY_ABSTRACTS])
        dimensions = [
            inventors_table(derived.inventors),
            companies_table(derived.companies),
        ]
        links = by_year_table(RELATIONSHIPS, derived.dated_relationships())
        _write_warehouse(store, derived, dimensions, [links], slim, export, once)
    return StoredWarehouse(store)


def get_or_build_warehouse(
    spark: SparkSession,
    location: Location,
    legacy: bool = False,
    slim: bool = True,
    reuse_dir: str | None = None,
) -> StoredWarehouse:
    """Return the warehouse stored at ``location``, or build one in scratch storage if it is a source folder.

    If ``reuse_dir`` is given, the warehouse is built there instead and reused until the source files change.
    """
    warehouse = open_warehouse(spark, location, legacy)
    if isinstance(warehouse, StoredWarehouse):
        return warehouse
    build_fn = build_legacy_warehouse if warehouse.is_legacy else build_warehouse
    if not reuse_dir:
        return build_fn(warehouse.sources, Store(spark), slim, once=slim)
    variant = f"{'legacy' if warehouse.is_legacy else 'current'}-{'slim' if slim else 'whole'}"
    cache_dir = files.join(
        reuse_dir, f"{variant}-{warehouse.sources.fingerprint(_WAREHOUSE_SOURCES)}"
    )
    if "patents" not in (store := Store(spark, cache_dir)):
        with suppress(ConflictError):
            build_fn(warehouse.sources, store, slim)
    return StoredWarehouse(Store(spark, cache_dir))


def _compute_table_stats(
    name: str, rows: DataFrame, id_column: str, is_default: Column
) -> DataFrame:
    return rows.agg(
        F.lit(name).alias("table_name"),
        F.count("*").alias("row_count"),
        F.count_distinct(id_column).alias("distinct_ids"),
        F.count_if(is_default).alias("default_rows"),
    )


def _compute_view_stats(warehouse: Warehouse) -> DataFrame:
    """Compute the relationships view's statistics from per-patent link counts, avoiding the many-to-many join."""
    links = union_links(warehouse.inventor_links, warehouse.company_links)
    is_inventor = F.col("side") == "inventor"
    counts = links.groupBy("patent_id").agg(
        F.count_if(is_inventor).alias("staff"), F.count_if(~is_inventor).alias("owners")
    )
    return counts.filter("staff > 0").selectExpr(
        f"'{RELATIONSHIPS}' AS table_name",
        "coalesce(sum(staff * greatest(owners, 1)), 0) AS row_count",
        "count(patent_id) AS distinct_ids",
        "coalesce(sum(staff) FILTER (WHERE owners = 0), 0) AS default_rows",
    )


def summarise(warehouse: StoredWarehouse) -> DataFrame:
    """Return each table's row count, distinct id count and number of rows where cleaning filled in a default."""
    company_id = F.col("company_id")
    stat_specs = [
        ("inventors", warehouse.inventors, "inventor_id", F.col("country") == UNKNOWN),
        (
            "companies",
            warehouse.companies,
            "company_id",
            F.col("name") == UNKNOWN_ASSIGNEE,
        ),
    ]
    if warehouse.is_legacy:
        has_unknown_id = (F.col("inventor_id") == UNKNOWN_ID) | (
            company_id == UNKNOWN_ID
        )
        stat_specs += [
            ("patents", warehouse.patents, "patent_id", F.col("title") == UNKNOWN),
            (RELATIONSHIPS, warehouse.relationships, "patent_id", has_unknown_id),
        ]
    else:
        stat_specs += [
            (
                "patents",
                warehouse.patents,
                "patent_id",
                F.col("abstract") == NO_ABSTRACT,
            ),
            (
                "patent_inventor",
                warehouse.inventor_links,
                "patent_id",
                F.col("inventor_id") == UNKNOWN_ID,
            ),
            (
                "patent_assignee",
                warehouse.company_links,
                "patent_id",
                company_id == UNKNOWN_ID,
            ),
        ]
    table_stats = [_compute_table_stats(*spec) for spec in stat_specs]
    return union_all(
        table_stats
        if warehouse.is_legacy
        else [*table_stats, _compute_view_stats(warehouse)]
    )


def warehouse_build(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the warehouse from Parquet tables or TSV dumps, register its views and return table statistics."""
    warehouse = build_warehouse(
        SourceFolder(spark, source_dir), Store(spark, warehouse_dir)
    )
    warehouse.register_views()
    return summarise(warehouse)


def legacy_warehouse_build(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the four tables of the legacy layout and return table statistics."""
    return summarise(
        build_legacy_warehouse(
            SourceFolder(spark, source_dir), Store(spark, warehouse_dir)
        )
    )


def legacy_warehouse_build_from_lists(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the legacy warehouse, ignoring any link files and deriving links from the applications' id lists."""
    sources = SourceFolder(
        spark,
        source_dir,
        without=[layouts.LEGACY_INVENTOR_LINKS, layouts.LEGACY_ASSIGNEE_LINKS],
    )
    return summarise(build_legacy_warehouse(sources, Store(spark, warehouse_dir)))
