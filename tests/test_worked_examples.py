"""Test jobs on small synthetic inputs with ties, defaults and duplicates against hand-computed results."""

import pytest

from patentloom.cli import discover_jobs
from patentloom.errors import SourceError
from patentloom.plans import catalog, dashboard, quality
from patentloom.sources import intake
from patentloom.storage.store import Store
from tests.checks import to_multiset
from tests.inputs import write_part, write_tables

TABLES = {
    "raw_patents": [
        ("1", "2019-3-1", "Pump"),
        ("2", "2025-01-07", "Valve"),
        ("3", "2025-02-30", "NA"),
        ("4", "2025-05-06", "Seal"),
    ],
    "raw_abstracts": [("1", "It pumps.")],
    "raw_locations": [("us", "US"), ("de", "DE"), ("na", "NA")],
    "raw_inventors": [
        ("1", "a", "Ann", "Lee", "us", "0"),
        ("1", "a", "Ann", "Lee", "us", "0"),
        ("1", "b", "Ann", "Lee", "de", "1"),
        ("2", "a", "Ann", "Lee", "us", "0"),
        ("2", "c", "Bo", "Ray", "na", "1"),
        ("3", "d", None, " ", "de", "0"),
        ("3", None, None, None, None, "1"),
        ("9", "a", "Ann", "Lee", "us", "0"),
        ("N/A", "c", "Bo", "Ray", "na", "7"),
    ],
    "raw_assignees": [
        ("1", "0", "x"),
        ("3", "0", "x"),
        ("3", "1", None),
        ("4", "0", "y"),
    ],
    "raw_assignee_names": [("1", "0", "Acme"), ("3", "0", "ACME")],
}


@pytest.fixture
def folder(tmp_path) -> str:
    return write_tables(tmp_path / "source", **TABLES)


def test_profile_counts_nulls_empty_strings_and_na_markers_separately(spark, tmp_path):
    titles = [None, None, "", "NA", "nan", "#N/A N/A", " None", "Null", " ", "Pump"]
    source_dir = write_tables(
        tmp_path,
        raw_patents=[
            (str(patent_id), "NULL", title) for patent_id, title in enumerate(titles)
        ],
    )
    profile = {
        row[:2]: row[2:]
        for row in quality.missing_value_profile(spark, source_dir).collect()
    }
    assert profile.pop(("raw_patents", "patent_id")) == (10, 0, 0, 0)
    assert profile.pop(("raw_patents", "patent_date")) == (10, 0, 0, 10)
    assert profile.pop(("raw_patents", "patent_title")) == (10, 2, 1, 3)
    assert list(profile.values()) == [(0, 0, 0, 0)] * 18


def test_legacy_build_cross_joins_inventor_and_assignee_id_lists(spark, tmp_path):
    source_dir = write_tables(
        tmp_path,
        **TABLES,
        legacy_inventors=[
            ("a", "Ann", "Lee", "US"),
            ("a", "Ann", "Lee", "NA"),
            ("b", "Bo", "Ray", "DE"),
        ],
        legacy_assignees=[("x", "Acme"), ("y", None), (None, "Nobody")],
        legacy_applications=[
            ("1", "a|b|a", "x|y"),
            ("1", "a", "x"),
            ("2", "b", None),
            ("9", "a", "x"),
        ],
    )
    # Patent 1 yields 2 x 2 pairs. Patent 2 yields one pair, whose empty company ID does not count as a default.
    assert to_multiset(
        discover_jobs()["legacy_warehouse_build_from_lists"](spark, source_dir)
    ) == to_multiset(
        [
            ("patents", 4, 4, 1),
            ("inventors", 3, 2, 1),
            ("companies", 2, 2, 1),
            ("patent_relationships", 5, 2, 0),
        ]
    )


def test_duplicate_legacy_inventor_is_counted_once(spark, tmp_path):
    patents = [(str(patent_id),) for patent_id in range(101)]
    tables = {
        "raw_patents": patents,
        "raw_inventors": [(*patent, "a") for patent in patents],
    }
    source_dir = write_tables(
        tmp_path,
        **tables,
        legacy_inventors=[("a", "Ann", "Lee", "US"), ("a", "A.", "Lee", "US")] * 2,
    )
    result_df = catalog.legacy_query_catalog_run(
        spark, source_dir, only="prolific_by_country"
    )
    assert to_multiset(result_df) == to_multiset([("prolific_by_country", 1, 101)])


def test_quarantine_preserves_full_raw_rows(spark, folder, tmp_path):
    quality.link_load_audit(spark, folder, str(tmp_path / "audit"))
    quarantine_df = Store(spark, str(tmp_path / "audit")).read("quarantine")
    result_df = quarantine_df.select(
        "reason",
        "raw_row.patent_id",
        "raw_row.inventor_sequence",
        "raw_row.location_id",
    )
    assert to_multiset(result_df) == to_multiset(
        [("no_patent_id", "N/A", "7", "na"), ("unknown_patent", "9", "0", "us")]
    )


def test_strict_loads_report_rejected_files_and_can_abort(spark, tmp_path):
    header = "patent_id\tpatent_title\tpatent_date\n"
    report_dir = str(tmp_path / "report")
    # All files except the first are intentionally malformed.
    contents = {
        "good": header + "1\ta\tb",
        "wide": header + "2\ta\tb\tc",
        "open": header + '3\t"a',
        "empty": "",
    }
    source_dir = write_tables(
        tmp_path,
        patent_files=[(f"{name}.tsv", text) for name, text in contents.items()],
    )
    assert to_multiset(
        intake.legacy_tsv_load(spark, source_dir, report_dir)
    ) == to_multiset([("good.tsv", "1", "a", "b")])
    assert dict(Store(spark, report_dir).read("refused_files").collect()) == {
        "wide.tsv": "a record has more fields than the header",
        "open.tsv": "a quote is never closed",
        "empty.tsv": "it has no header",
    }
    with pytest.raises(SourceError, match="empty.tsv is refused"):
        intake.tsv_strict_load(spark, source_dir, abort=True)


def test_dashboard_is_rebuilt_only_when_source_changes(spark, folder):
    initial_df = dashboard.dashboard_refresh(spark, folder)
    assert (
        dashboard.dashboard_refresh(spark, folder).inputFiles()
        == initial_df.inputFiles()
    )
    write_part(folder, "raw_patents", [("5", "2020-01-01", "Gear")])
    refreshed_df = dashboard.dashboard_refresh(spark, folder)
    totals = [
        df.filter("label = 'Total Patents'").first()
        for df in (initial_df, refreshed_df)
    ]
    assert [total["amount"] for total in totals] == [3, 4]
