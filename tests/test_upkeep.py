"""Tests for data skipping in selective queries on tables updated since their build, and for compaction."""

from collections import Counter
from datetime import datetime

import pytest

from patentloom.errors import StorageError
from patentloom.plans import catalog, report
from patentloom.sources.folder import SourceFolder
from patentloom.storage import files
from patentloom.storage import store as store_module
from patentloom.storage.delimited import read_delimited
from patentloom.storage.store import Store
from patentloom.streaming.links import stream_link_load
from patentloom.streaming.tables import increment_counts, read_matching_rows
from patentloom.warehouse import build, merges
from patentloom.warehouse.lookups import get_patent_records
from patentloom.warehouse.model import StoredWarehouse
from patentloom.warehouse.upkeep import warehouse_compact
from tests.checks import to_multiset, rows_scanned
from tests.inputs import write_part, write_tables

KEYS, FIRST_ID, PAGE = 60_000, 10_000_000, 2100
# One scan each for the base and the change sets, plus a scan of the replaced keys for each.
SCANS = 4


def ids(spark, count: int, *columns: str):
    """Return the first ``count`` patent IDs in a deterministic, non-sequential order."""
    return spark.range(count).selectExpr(
        f"string({FIRST_ID} + id * 7919 % {count}) AS patent_id", *columns
    )


def test_small_batch_scans_one_page_per_change_set_before_and_after_compaction(
    spark, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_CHANGE_SETS", 2)
    store, key_columns = Store(spark), ["patent_id"]
    for expected_count in (1, 2, 3):
        with store.revise() as revision:
            increment_counts(
                revision, "uses", ids(spark, KEYS, "1L AS uses"), key_columns
            )
            matched_df = read_matching_rows(
                revision, "uses", ids(spark, 3), key_columns
            )
            assert 0 < rows_scanned(matched_df).total() <= SCANS * PAGE
            assert to_multiset(matched_df) == to_multiset(
                (str(FIRST_ID + offset), expected_count) for offset in range(3)
            )


@pytest.mark.parametrize("size", [5, 1500])
def test_small_link_batch_skips_updates_to_unrelated_patents(spark, size):
    build.write_tables(
        store := Store(spark), [build.patents_table(ids(spark, KEYS, "'2000' AS year"))]
    )
    with store.revise() as revision:
        build.patents_table(ids(spark, KEYS, "'2001' AS year")).upsert(revision)
    known_links_df = merges.filter_known_links(
        ids(spark, size, "'x' AS linked_id"), StoredWarehouse(store)
    )
    assert 0 < rows_scanned(known_links_df).total() <= SCANS * PAGE
    assert Counter(row["year"] for row in known_links_df.collect()) == {"2001": size}


@pytest.fixture(scope="module")
def corrected(spark) -> StoredWarehouse:
    """Build a warehouse with one inventor and one assignee per patent, then upsert every row of every table."""

    def make_tables(name: str) -> list[build.Table]:
        df = ids(spark, KEYS, f"'{name}' AS name", "'2000' AS year")
        patent_exprs = [
            "name AS title",
            "'2000-01-01' AS filing_date",
            "year",
            "name AS abstract",
        ]
        return [
            build.patents_table(df.selectExpr("patent_id", *patent_exprs)),
            build.inventors_table(
                df.selectExpr("patent_id AS inventor_id", "name", "'US' AS country")
            ),
            build.companies_table(df.selectExpr("patent_id AS company_id", "name")),
            build.by_year_table(
                "patent_inventor",
                df.selectExpr("patent_id", "patent_id AS rel_id", "year"),
            ),
            build.by_year_table(
                "patent_assignee",
                df.selectExpr("patent_id", "patent_id AS company_id", "year"),
            ),
        ]

    build.write_tables(store := Store(spark), make_tables("Old"))
    with store.revise() as revision:
        for table in make_tables("New"):
            table.upsert(revision)
        build.note_leading_patents(revision, revision.read("patents"))
    return StoredWarehouse(store)


@pytest.mark.parametrize("preview", [catalog.join_sample, report.report_join_sample])
def test_preview_skips_updates_to_later_patents(spark, corrected, computed, preview):
    result_df = preview(spark, corrected)
    scanned = sum(map(rows_scanned, [result_df, *computed]), Counter())
    assert len(scanned) == 10 and max(scanned.values()) <= (SCANS - 1) * PAGE
    assert to_multiset(result_df) == to_multiset(
        (str(FIRST_ID + offset), "New", "New", "New") for offset in range(100)
    )


@pytest.mark.parametrize("size", [3, 1500])
def test_lookup_skips_updates_to_unrelated_inventors_and_assignees(
    spark, corrected, computed, size
):
    patent_ids = [str(FIRST_ID + offset) for offset in range(size)]
    result_df = get_patent_records(spark, corrected, patent_ids)
    scanned = sum(map(rows_scanned, [result_df, *computed]), Counter())
    assert all(
        0 < scanned[f"{table}.changes"] <= (SCANS - 1) * PAGE
        for table in ("patents", "inventors", "companies")
    )
    expected = [
        ("New", [(patent_id, "New", "US")], [(patent_id, ["New"])])
        for patent_id in patent_ids
    ]
    assert to_multiset(
        result_df.select("title", "inventors", "companies")
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    "test",
    ["= '10000007'", "IN ('10000007', '0')", "BETWEEN '10000007' AND '100000075'"],
)
def test_sql_key_predicate_skips_updates_to_other_keys(corrected, test):
    result_df = corrected.sql(
        f"SELECT patent_id, title FROM patents WHERE patent_id {test}"
    )
    assert 0 < rows_scanned(result_df).total() <= SCANS * PAGE
    assert to_multiset(result_df) == to_multiset([("10000007", "New")])


@pytest.mark.parametrize("most_change_sets", [2, 32])
def test_upsert_on_composite_key_is_null_safe(spark, monkeypatch, most_change_sets):
    monkeypatch.setattr(store_module, "MAX_CHANGE_SETS", most_change_sets)
    keys, store, latest_steps = (
        [("a", "b"), ("a", None), (None, "b"), (None, None)],
        Store(spark),
        {},
    )
    for step, upserted_keys in enumerate([keys, keys[:2], keys[1:3], keys[3:]]):
        latest_steps |= dict.fromkeys(upserted_keys, step)
        df = spark.createDataFrame(
            [(*key, step) for key in upserted_keys],
            "one string, other string, step int",
        )
        with store.revise() as revision:
            revision.upsert("pairs", df, ["one", "other"])
        assert to_multiset(store.read("pairs")) == to_multiset(
            (*key, latest) for key, latest in latest_steps.items()
        )


def test_compaction_preserves_rows_restores_partitions_and_allows_later_merges_and_streams(
    spark, tmp_path, monkeypatch
):
    warehouse_dir = str(tmp_path / "warehouse")
    revised_at = datetime(2026, 2, 1)
    source_dir = write_tables(
        tmp_path / "source",
        raw_patents=[("1", "2019-01-01", "Lamp"), ("2", "2020-01-01", "Pump")],
        raw_inventors=[("1", "a", "Jo", "Lee")],
        raw_assignees=[("2", "0", "c")],
        patent_updates=[(7, "1", "2021-05-05", "Better lamp", revised_at, revised_at)],
    )
    incremental_dir = write_tables(tmp_path / "later", raw_inventors=[("2", "a")])
    build.build_warehouse(SourceFolder(spark, source_dir), Store(spark, warehouse_dir))
    stream_link_load(spark, incremental_dir, warehouse_dir)
    merges.patent_upsert(spark, source_dir, warehouse_dir)
    version = Store(spark, warehouse_dir).version

    def inject_failure(*_):
        raise RuntimeError("made-up stop")

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="made-up stop"
    ):
        patch.setattr(build, "note_leading_patents", inject_failure)
        warehouse_compact(spark, warehouse_dir)
    assert not any(
        row["rewritten"]
        for row in warehouse_compact(spark, warehouse_dir, min_share=100).collect()
    )
    assert Store(spark, warehouse_dir).version == version

    rewritten = {
        row["table_name"]
        for row in warehouse_compact(spark, warehouse_dir).collect()
        if row["rewritten"]
    }
    store = Store(spark, warehouse_dir)
    assert rewritten == {"patents", "patent_inventor", "patent_assignee"}
    assert all(list(store.layers(name)[1]) == ["base"] for name in rewritten)
    assert files.list_names(spark, store.paths()["patent_inventor"], "year=*") == [
        "year=2020",
        "year=2021",
    ]
    assert to_multiset(store.read("patent_inventor")) == to_multiset(
        [("1", "a", "2021"), ("2", "a", "2020")]
    )
    assert to_multiset(
        read_delimited(spark, store.path("clean_patents")).select("title")
    ) == to_multiset([("Better lamp",), ("Pump",)])
    warehouse_compact(spark, warehouse_dir, min_share=0)
    assert Store(spark, warehouse_dir).version == version + 1

    write_part(incremental_dir, "raw_assignees", [("1", "0", "c")])
    links = [
        (link_type, patent_id, linked_id)
        for link_type, linked_id in (("inventor", "a"), ("assignee", "c"))
        for patent_id in "12"
    ]
    assert to_multiset(
        stream_link_load(spark, incremental_dir, warehouse_dir)
    ) == to_multiset(links)
    write_part(
        incremental_dir,
        "patent_updates",
        [(6, "1", "2018-01-01", "Outdated lamp", datetime(2026, 1, 1), revised_at)],
    )
    titles_df = merges.patent_upsert(spark, incremental_dir, warehouse_dir).select(
        "title"
    )
    assert to_multiset(titles_df) == to_multiset([("Better lamp",), ("Pump",)])


def test_compaction_requires_existing_warehouse(spark, tmp_path):
    with pytest.raises(StorageError, match="build one first"):
        warehouse_compact(spark, str(tmp_path))
