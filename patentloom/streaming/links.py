"""Streaming jobs for inventor and assignee mentions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patentloom.operators.joins import fanout_join, union_all
from patentloom.operators.probes import KeyFilter
from patentloom.plans.catalog import PROLIFIC_THRESHOLD
from patentloom.sources import layouts
from patentloom.sources.folder import SourceFolder
from patentloom.storage.scratch import Snapshot
from patentloom.storage.store import Revision, Store
from patentloom.streaming.runner import process_available_batches, deduplicate_stream
from patentloom.streaming.tables import increment_counts, read_matching_rows
from patentloom.warehouse.build import Table
from patentloom.warehouse.cleaning import (
    MENTION_KEY,
    union_links,
    filter_known_patents,
    extract_candidate_links,
)
from patentloom.warehouse.merges import append_links, filter_known_links
from patentloom.warehouse.model import DerivedWarehouse, StoredWarehouse


def stream_link_load(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append new mentions of known patents to the two link tables and return the union of both tables.

    ``output_dir`` may be an existing warehouse, provided ``source_dir`` contains only mentions that arrived after it
    was built. Mentions are then validated against that warehouse's patents, and ids missing from its other tables
    are logged in ``key_findings``.
    """
    sources = SourceFolder(spark, source_dir)
    store = Store(spark, output_dir)
    if "patents" in store:
        reference_warehouse = StoredWarehouse(store)
    else:
        sources.preload([layouts.PATENTS])
        reference_warehouse = DerivedWarehouse(sources)
    mentions = union_links(
        extract_candidate_links(
            sources.stream(layouts.INVENTORS, files_per_batch, store.root),
            "inventor_id",
        ),
        extract_candidate_links(
            sources.stream(layouts.ASSIGNEES, files_per_batch, store.root), "company_id"
        ),
    )

    def load_batch(revision: Revision, batch: DataFrame) -> None:
        append_links(revision, filter_known_links(batch, reference_warehouse))

    process_available_batches(mentions, store, "links", load_batch)
    warehouse = StoredWarehouse(store)
    return union_links(warehouse.inventor_links, warehouse.company_links)


def stream_inventor_counts(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    threshold: int = PROLIFIC_THRESHOLD,
) -> DataFrame:
    """Incrementally update exact patent counts per inventor and return them with a ``prolific`` flag.

    State is keyed by both inventor and patent, so inventors with many patents do not skew the state partitions.
    """
    sources = SourceFolder(spark, source_dir)
    store = Store(spark, output_dir)
    patents = sources.read(layouts.PATENTS)
    pairs = (
        sources.stream(layouts.INVENTORS, files_per_batch, store.root)
        .select("patent_id", "inventor_id")
        .dropna()
    )
    table_name = "inventor_counts"
    key = ["inventor_id"]

    def count_new_pairs(revision: Revision, new_pairs: DataFrame) -> None:
        valid_pairs = filter_known_patents(
            new_pairs,
            KeyFilter(new_pairs, "patent_id").narrow(patents, is_sorted=False),
        )
        increments = valid_pairs.groupBy(*key).agg(F.count("*").alias("patent_count"))
        increment_counts(revision, table_name, increments, key)

    process_available_batches(
        deduplicate_stream(pairs), store, table_name, count_new_pairs
    )
    return store.read(table_name).withColumn(
        "prolific", F.col("patent_count") > threshold
    )


def _join_ids_to_names(id_rows: DataFrame, name_rows: DataFrame) -> DataFrame:
    """Join the company ids in ``id_rows`` to the names in ``name_rows`` on ``mention`` (many-to-many)."""
    ids = id_rows.drop("name").dropna()
    names = name_rows.drop("company_id").dropna()
    return fanout_join(ids, names, "mention", "inner", like=ids)


def stream_company_names(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update mention counts per company name variant from separate streams of ids and raw names.

    Rows are buffered indefinitely in the ``spelling_parts`` table so that they can match late arrivals. Unlike the
    state of a stream-stream join, this lets a skewed mention with many ids and names be joined across many tasks.
    """
    sources = SourceFolder(spark, source_dir)
    store = Store(spark, output_dir)
    ids = sources.stream(layouts.ASSIGNEES, files_per_batch, store.root).dropna()
    names = sources.stream(layouts.ASSIGNEE_NAMES, files_per_batch, store.root).dropna()
    table_name = "company_spellings"
    buffer_table = "spelling_parts"
    key = ["company_id", "name"]
    mention_key = F.to_json(F.array(*MENTION_KEY)).alias("mention")
    ids_and_names = ids.unionByName(names, allowMissingColumns=True).select(
        mention_key, *key
    )

    def count_new_matches(revision: Revision, batch: DataFrame) -> None:
        stored = (
            read_matching_rows(revision, buffer_table, batch, ["mention"])
            if buffer_table in revision
            else batch.limit(0)
        )
        buffered = Snapshot(stored)
        matches = union_all(
            [
                _join_ids_to_names(batch, buffered.rows.unionByName(batch)),
                _join_ids_to_names(buffered.rows, batch),
            ]
        )
        increments = matches.groupBy(*key).agg(F.count("*").alias("mentions"))
        increment_counts(revision, table_name, increments, key)
        Table(buffer_table, batch, ["mention"], is_sorted=True).append(revision)
        buffered.release()

    process_available_batches(
        deduplicate_stream(ids_and_names), store, table_name, count_new_matches
    )
    return store.read(table_name)
