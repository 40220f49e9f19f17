"""Update a stored warehouse to a new full release of the dumps, logging every added and removed row.

A release carries no change information: inventors are disambiguated again and company ids are reassigned. Checksums
are therefore summed per id to find the ids that may differ from the stored data. Their rows are cleaned as in a build
and compared in full, and only the rows of the ids that actually changed are written.
"""

import logging
from collections.abc import Callable
from contextlib import ExitStack, closing
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patentloom.errors import StorageError
from patentloom.operators.joins import skew_join, union_all
from patentloom.placeholders import NO_ABSTRACT
from patentloom.session import run_concurrently
from patentloom.sources import layouts
from patentloom.sources.folder import SourceFolder
from patentloom.storage.scratch import Snapshot, materialize
from patentloom.storage.store import Revision, Store
from patentloom.warehouse import build, keys
from patentloom.warehouse.cleaning import attach_abstracts, with_years
from patentloom.warehouse.model import DerivedWarehouse, open_stored
from patentloom.warehouse.schema import load_relations

log = logging.getLogger(__name__)

CHANGE_LOG = "release_changes"
_LOG_SCHEMA = (
    "version long, table_name string, row_id string, row map<string, string>, removed_rows long, added_rows long, "
    "dangling boolean"
)
# Number of 32-bit words of a row's SHA-256 used as its checksum. Sums do not overflow for up to 2**31 rows per id.
_CHECKSUM_WORDS = 4
# Rewrite a table when its changed ids exceed this fraction of its rows, because a large change set slows down reads.
REWRITE_THRESHOLD = 0.25


def _create_scoped_snapshot(cleanups: ExitStack, rows: DataFrame) -> Snapshot:
    """Create a snapshot with a row count, to be released when the update ends."""
    snapshot = Snapshot(rows, count=F.count("*"))
    cleanups.callback(snapshot.release)
    return snapshot


def _union_signed_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    return old.withColumn("gain", F.lit(-1)).unionByName(
        new.withColumn("gain", F.lit(1)), allowMissingColumns=True
    )


def _compute_net_changes(signed_rows: DataFrame) -> DataFrame:
    """Return the distinct rows whose net change in count (``gain``) is non-zero."""
    return (
        signed_rows.groupBy(*signed_rows.drop("gain").columns)
        .agg(F.sum("gain").alias("gain"))
        .filter("gain != 0")
    )


def _filter_by_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Filter ``rows`` to the given ids with a null-safe semi join."""
    return rows.join(
        ids.toDF("wanted_id"),
        F.col(ids.columns[0]).eqNullSafe(F.col("wanted_id")),
        "left_semi",
    )


def _checksum(*columns: str) -> Column:
    """Hash the column names and values. Values are hashed as bytes so that invalid UTF-8 strings do not collide."""
    parts = (
        part.cast("string").cast("binary")
        for name in columns
        for part in (F.lit(name), F.col(name))
    )
    return F.sha2(F.to_json(F.array(*parts)), 256).alias("checksum")


def _checksum_mismatch() -> Column:
    """Aggregate the ``checksum`` of signed rows into a flag for whether the stored and incoming rows differ."""
    words = (
        F.conv(F.substring("checksum", 8 * i + 1, 8), 16, 10).cast("long")
        for i in range(_CHECKSUM_WORDS)
    )
    return F.greatest(*(F.sum(F.col("gain") * word) != 0 for word in words)).alias(
        "unbalanced"
    )


def _find_changed_ids(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    return (
        _union_signed_rows(old, new)
        .groupBy(key)
        .agg(_checksum_mismatch())
        .filter("unbalanced")
        .select(key)
    )


class _TableDiff:
    """The row-level diff between one stored table and the release."""

    def __init__(
        self,
        store: Store,
        table: build.Table,
        size: int,
        candidate_ids: DataFrame,
        get_rows: Callable[[DataFrame], DataFrame],
        cleanups: ExitStack,
    ):
        """Diff only ``candidate_ids``, fetched with ``get_rows``. The release's ``table`` has about ``size`` rows."""
        (self._id,), self.name, self._table = table.key, table.name, table
        self._stored = store.read(table.name)
        candidate_ids = _create_scoped_snapshot(cleanups, candidate_ids).rows
        self._due = _create_scoped_snapshot(cleanups, get_rows(candidate_ids)).rows
        signed_rows = _union_signed_rows(
            _filter_by_ids(self._stored.select(*self._due.columns), candidate_ids),
            self._due,
        )
        self._differences = _create_scoped_snapshot(
            cleanups, _compute_net_changes(signed_rows)
        ).rows
        self._ids = _create_scoped_snapshot(
            cleanups, self._differences.select(self._id).distinct()
        )
        self.count = self._ids.figures["count"]
        self._is_large = self.count > REWRITE_THRESHOLD * size

    def apply(self, revision: Revision) -> None:
        """Update the stored table, and its export if it has one, to match the release."""
        if self._is_large:
            self._table.write(revision)
        else:
            rows = _filter_by_ids(self._due, self._ids.rows).unionByName(
                self._stored.limit(0), allowMissingColumns=True
            )
            replace(self._table, rows=rows).upsert(revision, self._ids.rows)
        if build.EXPORTS.get(self.name) in revision.paths():
            build.write_export(revision, self.name)

    def entries(self, revision: Revision, cleanups: ExitStack) -> DataFrame:
        """Return the change log entries, checking the foreign keys of added rows against the tables in ``revision``."""
        columns = load_relations(revision)[self.name].columns
        changes = _create_scoped_snapshot(
            cleanups, _compute_net_changes(self._differences.select(*columns, "gain"))
        )
        checked = changes.rows.withColumn("dangling", F.lit(False))
        for column, violations in keys.find_foreign_key_violations(
            revision, self.name, changes.rows.filter("gain > 0")
        ).items():
            joined = skew_join(
                checked,
                violations.withColumnRenamed("missing_id", column),
                column,
                "left",
            )
            checked = joined.withColumn(
                "dangling", F.expr("dangling OR link_rows IS NOT NULL")
            ).drop("link_rows")
        return checked.select(
            F.lit(revision.version).cast("long").alias("version"),
            F.lit(self.name).alias("table_name"),
            F.col(self._id).alias("row_id"),
            F.map_from_arrays(F.lit(columns), F.array(*columns)).alias("row"),
            F.expr("greatest(-gain, 0) AS removed_rows"),
            F.expr("greatest(gain, 0) AS added_rows"),
            F.expr("dangling AND gain > 0 AS dangling"),
        )


def _diff_patents(
    store: Store, derived: DerivedWarehouse, cleanups: ExitStack
) -> _TableDiff:
    """Diff the patents, checksumming headers and abstracts separately to avoid shuffling unchanged patents' text."""
    headers = derived.patent_headers
    abstracts = derived.sources.read(layouts.ABSTRACTS).dropna(subset="patent_id")
    header_hash = _checksum(*headers.columns)
    abstract_hash = _checksum("abstract")
    checksums = F.explode(
        F.array(header_hash, F.when(F.col("abstract") != NO_ABSTRACT, abstract_hash))
    ).alias("checksum")
    incoming = headers.select("patent_id", header_hash).union(
        abstracts.select("patent_id", abstract_hash)
    )
    candidate_ids = _find_changed_ids(
        store.read("patents").select("patent_id", checksums), incoming, "patent_id"
    )

    def get_rows(ids: DataFrame) -> DataFrame:
        return attach_abstracts(
            _filter_by_ids(headers, ids), _filter_by_ids(abstracts, ids)
        )

    return _TableDiff(
        store,
        build.patents_table(derived.patents),
        headers.count(),
        candidate_ids,
        get_rows,
        cleanups,
    )


def _diff_links(
    store: Store,
    name: str,
    mentions: DataFrame,
    headers: DataFrame,
    cleanups: ExitStack,
) -> _TableDiff:
    """Diff a link table. A patent's links differ only if its mentions or year changed, or if it was removed."""
    checksum = _checksum(*mentions.columns)
    year = F.coalesce("year", F.lit(""))
    stored = store.read(name).select("patent_id", checksum, year.alias("year"))
    by_patent = _union_signed_rows(
        stored, mentions.select("patent_id", checksum)
    ).groupBy("patent_id")
    patent_stats = by_patent.agg(
        _checksum_mismatch(),
        F.min("year").alias("earliest"),
        F.max("year").alias("latest"),
    )
    stats_with_year = patent_stats.join(
        headers.select("patent_id", year.alias("year")), "patent_id", "left"
    )
    year_changed = (
        "earliest IS NOT NULL AND NOT (earliest <=> year AND latest <=> year)"
    )
    candidate_ids = stats_with_year.filter(
        f"unbalanced AND year IS NOT NULL OR {year_changed}"
    ).select("patent_id")

    def get_rows(ids: DataFrame) -> DataFrame:
        return with_years(_filter_by_ids(mentions, ids), _filter_by_ids(headers, ids))

    table = build.by_year_table(name, with_years(mentions, headers))
    return _TableDiff(store, table, mentions.count(), candidate_ids, get_rows, cleanups)


def _diff_dimension(
    store: Store, table: build.Table, cleanups: ExitStack
) -> _TableDiff:
    """Diff the inventors or companies. Each row derives from many mentions, so the full table is cleaned first."""
    (key,), incoming = table.key, _create_scoped_snapshot(cleanups, table.rows)
    checksums = (
        df.select(key, _checksum(*incoming.rows.columns))
        for df in (store.read(table.name), incoming.rows)
    )
    table, candidate_ids = replace(table, rows=incoming.rows), _find_changed_ids(
        *checksums, key
    )
    return _TableDiff(
        store,
        table,
        incoming.figures["count"],
        candidate_ids,
        partial(_filter_by_ids, incoming.rows),
        cleanups,
    )


def apply_release(store: Store, sources: SourceFolder) -> DataFrame:
    """Update the five stored tables to match a build from ``sources``, and return the new change log entries.

    The ``release_changes`` table logs each distinct ``row`` that was removed or added, with its count in
    ``removed_rows`` or ``added_rows``. An added link is ``dangling`` if it violates a foreign key. Tables, exports and
    log are committed atomically, so an interrupted update can be rerun. A release with no changes writes nothing.
    """
    spark = store.spark
    with closing(sources), ExitStack() as cleanups:
        derived = build.open_sources(sources)
        build.require_unique_patents(derived.patent_headers)
        headers = derived.patent_headers
        inventors = derived.inventor_mentions.toDF("patent_id", "rel_id")
        diffs = run_concurrently(
            spark,
            partial(_diff_patents, store, derived, cleanups),
            partial(
                _diff_dimension,
                store,
                build.inventors_table(derived.inventors_with_parts),
                cleanups,
            ),
            partial(
                _diff_dimension,
                store,
                build.companies_table(derived.companies),
                cleanups,
            ),
            partial(
                _diff_links, store, "patent_inventor", inventors, headers, cleanups
            ),
            partial(
                _diff_links,
                store,
                "patent_assignee",
                derived.company_mentions,
                headers,
                cleanups,
            ),
        )
        if not (changes := [diff for diff in diffs if diff.count]):
            return spark.createDataFrame([], _LOG_SCHEMA)
        with store.revise() as revision:
            update_metadata = partial(
                build.note_leading_patents, revision, derived.patent_headers
            )
            run_concurrently(
                spark,
                update_metadata,
                *(partial(change.apply, revision) for change in changes),
            )
            entries = run_concurrently(
                spark,
                *(partial(change.entries, revision, cleanups) for change in changes),
            )
            revision.append(CHANGE_LOG, union_all(entries))
    new_entries = store.read(CHANGE_LOG).filter(F.col("version") == store.version)
    if (
        dangling_count := new_entries.filter("dangling")
        .agg(F.sum("added_rows"))
        .first()[0]
    ):
        log.warning(
            "%d added links point at no stored row; see the table %s of %s.",
            dangling_count,
            CHANGE_LOG,
            store.root,
        )
    return new_entries


def summarise_changes(store: Store, entries: DataFrame) -> DataFrame:
    """Count the removed, added, currently stored and dangling added rows per table and id in the log entries."""
    per_id = entries.groupBy("table_name", "row_id").agg(
        F.sum("removed_rows").alias("removed_rows"),
        F.sum("added_rows").alias("added_rows"),
        F.sum(F.when(F.col("dangling"), F.col("added_rows")).otherwise(0)).alias(
            "dangling_rows"
        ),
    )
    stored_ids = union_all(
        store.read(name).select(
            F.lit(name).alias("table"), F.col(relation.columns[0]).alias("id")
        )
        for name, relation in load_relations(store).items()
        if not relation.view
    )
    # Materialize the changed ids so their size is known: a small set is broadcast, avoiding a shuffle of stored ids.
    per_id = materialize(per_id)
    join_condition = F.expr("table_name = table AND row_id <=> id")
    stored_counts = (
        stored_ids.join(per_id, join_condition, "left_semi")
        .groupBy("table", "id")
        .count()
    )
    stored_rows = F.zeroifnull("count").alias("stored_rows")
    return per_id.join(stored_counts, join_condition, "left").select(
        *per_id.columns[:-1], stored_rows, "dangling_rows"
    )


def release_update(
    spark: SparkSession, source_dir: str, warehouse_dir: str
) -> DataFrame:
    """Atomically update the stored warehouse to the full release in ``source_dir``, and return a change summary.

    Corrections that are not in the release are reverted, as they would be by a rebuild.
    """
    warehouse = open_stored(spark, warehouse_dir)
    if warehouse.is_legacy:
        raise StorageError(
            f"{warehouse_dir} has the older layout, of which there are no new releases."
        )
    return summarise_changes(
        warehouse.store, apply_release(warehouse.store, SourceFolder(spark, source_dir))
    )
