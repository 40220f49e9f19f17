"""Stored tables are partitioned by year and sorted by ID, so queries can skip irrelevant data."""

import re
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from patentloom.plans import catalog, dashboard, report
from patentloom.sources.folder import SourceFolder
from patentloom.storage.store import Store
from patentloom.streaming.links import stream_link_load
from patentloom.warehouse import build, merges
from patentloom.warehouse.lookups import get_patent_records
from tests.checks import to_multiset, final_plan, rows_scanned
from tests.inputs import write_tables

PANELS = [
    dashboard.dashboard_frame,
    dashboard.dashboard_metrics,
    dashboard.dashboard_top_inventors,
    dashboard.dashboard_country_share,
]
PATENTS = 120_000
FIRST_ID = 10_000_000
PAGE = 2100


@pytest.fixture(scope="module")
def large(spark, tmp_path_factory):
    """Build a warehouse with four years of patents, each with three inventors and one assignee."""
    ids = [str(FIRST_ID + i * 7919 % PATENTS) for i in range(PATENTS)]
    source_dir = write_tables(
        tmp_path_factory.mktemp("large"),
        raw_patents=[
            (pid, f"{2000 + (int(pid) - FIRST_ID) * 4 // PATENTS}-01-01", "Title")
            for pid in ids
        ],
        raw_inventors=[
            (pid, f"i{int(pid) // step}", "Jo", "Lee")
            for pid in ids
            for step in (1, 2, 3)
        ],
        raw_assignees=[(pid, "0", f"c{int(pid) % 50}") for pid in ids],
    )
    return build.build_warehouse(
        SourceFolder(spark, source_dir), Store(spark), export=False
    )


@pytest.mark.parametrize(
    "builder", [build.build_warehouse, build.build_legacy_warehouse]
)
def test_panels_prune_link_partitions_by_year(
    spark, settings, awkward_dir, computed, builder
):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    stored = builder(SourceFolder(spark, awkward_dir), Store(spark))
    derived = build.open_warehouse(spark, awkward_dir, stored.is_legacy)
    for panel in PANELS:
        expected = to_multiset(panel(spark, derived, (2020, 2021)))
        computed.clear()
        result = panel(spark, stored, (2020, 2021))
        plans = "\n".join(map(final_plan, [result, *computed]))
        filters = re.findall(
            r"/patent_(?:inventor|assignee|relationships)\], PartitionFilters: \[(.*?)\]",
            plans,
        )
        assert filters and all(
            ">= 2020" in predicate and "<= 2021" in predicate for predicate in filters
        )
        assert to_multiset(result) == expected


def test_single_year_dashboard_scans_one_year_of_links(spark, large):
    scanned = rows_scanned(
        dashboard.dashboard_top_inventors(spark, large, (2001, 2001))
    )
    assert 0 < scanned["patent_inventor"] <= 2 * 3 * PATENTS / 4


def test_files_are_sorted_and_duplicate_links_are_spread_across_files(
    spark, settings, large
):
    for name, key in [
        ("patents", "patent_id"),
        ("patent_inventor", "patent_id"),
        ("inventors", "inventor_id"),
    ]:
        for path in large.store.read(name).inputFiles():
            ids = pq.ParquetFile(Path.from_uri(path)).read([key])[key].to_pylist()
            assert ids == sorted(ids)
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    duplicates = spark.range(8000, numPartitions=8).selectExpr(
        "'1' AS patent_id", "'i' AS rel_id", "'2000' AS year"
    )
    build.write_tables(
        store := Store(spark), [build.by_year_table("links", duplicates)]
    )
    assert len(store.read("links").inputFiles()) > 4


@pytest.mark.parametrize("preview", [catalog.join_sample, report.report_join_sample])
def test_preview_scans_few_pages_of_large_tables(spark, large, computed, preview):
    result = preview(spark, large)
    scanned = sum(map(rows_scanned, [result, *computed]), Counter())
    assert all(
        0 < scanned[table] <= 2 * PAGE
        for table in ("patents", "patent_inventor", "patent_assignee")
    )
    assert scanned["inventors"] <= 6 * PAGE
    assert [row["patent_id"] for row in result.collect()] == [
        str(FIRST_ID + i // 3) for i in range(100)
    ]


def test_lookup_scans_one_page_per_id(spark, large, computed):
    ids = [str(FIRST_ID + i) for i in range(500, PATENTS, 10_000)]
    result = get_patent_records(spark, large, [*ids, "absent"])
    scanned = sum(map(rows_scanned, [result, *computed]), Counter())
    assert all(
        0 < scanned[table] <= len(ids) * PAGE
        for table in ("patents", "patent_inventor", "patent_assignee")
    )
    assert {
        row["patent_id"]: len(row["inventors"])
        for row in result.filter("found").collect()
    } == dict.fromkeys(ids, 3)


@pytest.mark.parametrize("size", [5, 1500])
def test_small_link_batch_shuffles_only_matching_patents(spark, settings, large, size):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    batch = spark.range(FIRST_ID - 2, FIRST_ID + size).selectExpr(
        "string(id) AS patent_id", "'x' AS linked_id"
    )
    known_links = merges.filter_known_links(batch, large)
    assert (
        0 < rows_scanned(known_links)["patents"] <= PAGE and known_links.count() == size
    )
    pre_shuffle_plan = (
        final_plan(known_links).partition("FileScan")[0].rpartition("Exchange")[2]
    )
    assert "patent_id" in re.search(r"Filter (.*)", pre_shuffle_plan)[1]
