"""Test analyses, audits, merges and the legacy schema on six synthetic patents against hand-computed results.

Inventors a and b share a name, and a appears with two spellings and two countries. Patents 2 and 3 share a date,
4 has two assignees, 5 has an invalid date, 6 has no links, 7 is inserted by an update and 9 appears only in
orphan links. No source patent is dated 2021.
"""

from datetime import date, datetime

import pytest

from patentloom.cli import discover_jobs
from tests.checks import to_multiset
from tests.inputs import write_tables

NO_ABSTRACT = "No abstract available"
NO_COMPANY = "Unknown Assignee"


def january(day: int) -> datetime:
    return datetime(2026, 1, day)


TABLES = {
    "raw_patents": [
        ("1", "2019-3-1", "Pump"),
        ("2", "2020-03-01", "Valve"),
        ("3", "2020-03-01", " Seal "),
        ("4", "2022-01-04", "NA"),
        ("5", "2025-02-30", "Gear"),
        ("6", "2022-06-07", "Belt"),
    ],
    "raw_abstracts": [("1", "It pumps."), ("2", "NA"), ("7", "It is new.")],
    "raw_locations": [("us", "US"), ("de", "DE"), ("jp", "JP"), ("na", "NA")],
    "raw_inventors": [
        ("1", "a", "Ann", "Lee", "us", "0"),
        ("1", "a", "Ann", "Lee", "us", "0"),
        ("1", "b", "Ann", "Lee", "de", "1"),
        ("2", "a", "A.", "Lee", "de", "0"),
        ("2", "b", "Ann", "Lee", "de", "1"),
        ("2", "c", "Bo", "Ray", "jp", "2"),
        ("3", "a", "Ann", "Lee", "us", "0"),
        ("4", "a", "Ann", "Lee", "us", "0"),
        ("4", None, "Cy", None, None, "1"),
        ("5", "d", None, " ", "na", "0"),
        ("9", "e", "Ed", "Orr", "de", "0"),
    ],
    # The assignee ID columns are from the 2025, 2023 and 2024 releases, in that order.
    "raw_assignees": [
        ("1", "0", "x", "x", "x"),
        ("2", "0", "y", "v", "w"),
        ("3", "0", "x", "x", "x"),
        ("4", "0", "x", "u", "x"),
        ("4", "1", "y", "u", "w"),
        ("5", "0", "z", "t", "s"),
        ("5", "1", None, None, None),
        ("9", "0", "q", None, "s"),
    ],
    "raw_assignee_names": [
        ("1", "0", "Acme"),
        ("3", "0", "Acme"),
        *[("4", "0", "ACME")] * 3,
        ("2", "0", "Bolt"),
        ("4", "1", "BOLT"),
    ],
    "legacy_inventors": [
        *[("a", "Ann", "Lee", "US")] * 2,
        ("b", "\tBea", "Fox\xa0", "NA"),
        (None, None, " ", "DE"),
    ],
    "legacy_assignees": [("x", "Acme"), ("x", " acme"), ("y", "None"), ("", "Lost")],
    "legacy_assignee_links": [
        ("1", "x"),
        ("1", "x"),
        ("2", "y"),
        ("4", "x"),
        ("5", None),
        ("6", "k"),
        ("9", "x"),
    ],
    "legacy_applications": [("1", "a|a|NA", "x|"), ("1", " b", "NA"), ("9", "a", "x")],
    "patent_updates": [
        *[(1, "1", "2021-01-05", "Pump II", january(2), january(2))] * 2,
        (2, "1", "2018-01-02", "Old pump", january(1), january(9)),
        (3, "2", "2020-03-01", "Tap", january(2), january(3)),
        (4, "2", "soon", "NA", january(2), january(2)),
        (5, "7", "2022-2-1", "Cog", None, january(2)),
        (6, "N/A", "2022-02-01", "Nut", january(2), january(2)),
    ],
}

INVENTORS = [
    ("a", "Ann Lee", "US"),
    ("b", "Ann Lee", "DE"),
    ("c", "Bo Ray", "JP"),
    ("d", "Unknown", "Unknown"),
    ("e", "Ed Orr", "DE"),
    (None, "Cy", "Unknown"),
]
PUMP = ("1", "Pump", date(2019, 3, 1), "It pumps.", 2019)
VALVE = ("2", "Valve", date(2020, 3, 1), NO_ABSTRACT, 2020)
UNTITLED = ("4", "Unknown", date(2022, 1, 4), NO_ABSTRACT, 2022)
EXPECTED_JOINED_ROWS = [
    *[("1", "Pump", "Ann Lee", "Acme"), ("1", "Pump", "Ann Lee", "ACME")] * 3,
    *(
        ("2", "Valve", name, assignee)
        for name in ("Ann Lee", "Ann Lee", "Bo Ray")
        for assignee in ("Bolt", "BOLT")
    ),
    *(("3", " Seal ", "Ann Lee", assignee) for assignee in ("Acme", "ACME")),
    *(
        ("4", None, "Ann Lee", assignee)
        for assignee in ("Acme", "ACME", "Bolt", "BOLT")
    ),
    ("5", "Gear", "Unknown", NO_COMPANY),
]
EXPECTED_SUMMARY = """\
Total Patents: 6
Top Inventors:
  Ann Lee - 4
  Ann Lee - 2
  nan - 1
  Bo Ray - 1
  Unknown - 1
Top Companies:
  ACME - 3
  Acme - 3
  BOLT - 2
  Bolt - 2
  nan - 1
Top Countries (by inventor nationality):
  US - 66.67% share
  DE - 33.33% share
  JP - 16.67% share
"""

EXPECTED_RESULTS = {
    "clean_inventors": INVENTORS,
    "inventors_without_locations": [
        (inventor_id, name, "Unknown") for inventor_id, name, _ in INVENTORS
    ],
    "companies_without_names": [
        (company_id, NO_COMPANY) for company_id in ("x", "y", "z", "q", None)
    ],
    "legacy_clean_patents": [
        PUMP,
        VALVE,
        ("3", " Seal ", date(2020, 3, 1), NO_ABSTRACT, 2020),
        UNTITLED,
        ("5", "Gear", None, NO_ABSTRACT, None),
        ("6", "Belt", date(2022, 6, 7), NO_ABSTRACT, 2022),
    ],
    "legacy_clean_inventors": [
        *[("a", "Ann Lee", "US")] * 2,
        ("b", "Bea Fox", "Unknown"),
        (None, "Unknown", "DE"),
    ],
    "legacy_clean_companies": [("x", "Acme"), ("x", " acme"), ("y", NO_COMPANY)],
    "legacy_links_from_files": [
        ("1", "a", "x"),
        ("1", "b", "x"),
        ("2", "a", "y"),
        ("2", "b", "y"),
        ("2", "c", "y"),
        ("3", "a", "UNKNOWN"),
        ("4", "a", "x"),
        ("4", "UNKNOWN", "x"),
        ("5", "d", "UNKNOWN"),
        ("6", "UNKNOWN", "k"),
    ],
    "legacy_links_from_lists": [
        ("1", "a", "x"),
        ("1", "a", ""),
        ("1", "NA", "x"),
        ("1", "NA", ""),
        ("1", " b", ""),
    ],
    "legacy_dashboard_frame": [
        *[(*PUMP, "Ann Lee", "Acme", "US"), (*PUMP, "Ann Lee", " acme", "US")] * 2,
        (*PUMP, "Bea Fox", "Acme", "Unknown"),
        (*PUMP, "Bea Fox", " acme", "Unknown"),
        *[(*VALVE, "Ann Lee", NO_COMPANY, "US")] * 2,
        (*VALVE, "Bea Fox", NO_COMPANY, "Unknown"),
        *[(*UNTITLED, "Ann Lee", "Acme", "US"), (*UNTITLED, "Ann Lee", " acme", "US")]
        * 2,
    ],
    "join_sample": EXPECTED_JOINED_ROWS,
    "report_join_sample": [
        *EXPECTED_JOINED_ROWS,
        *(("4", None, None, assignee) for assignee in ("Acme", "ACME", "Bolt", "BOLT")),
        ("5", "Gear", "Unknown", None),
        ("6", "Belt", None, None),
    ],
    "report_top_inventors": [
        ("Ann Lee", 4, 1),
        ("Ann Lee", 2, 2),
        (None, 1, 3),
        ("Bo Ray", 1, 4),
        ("Unknown", 1, 5),
    ],
    "report_top_companies": [
        ("ACME", 3, 1),
        ("Acme", 3, 2),
        ("BOLT", 2, 3),
        ("Bolt", 2, 4),
        (None, 1, 5),
        (NO_COMPANY, 1, 6),
    ],
    "report_country_share": [
        ("US", 4, 66.67, "57.1%"),
        ("DE", 2, 33.33, "28.6%"),
        ("JP", 1, 16.67, "14.3%"),
    ],
    "report_console_summary": list(enumerate(EXPECTED_SUMMARY.splitlines(), 1)),
    "report_bundle": [
        (
            6,
            [("Ann Lee", 4), ("Ann Lee", 2), (None, 1), ("Bo Ray", 1), ("Unknown", 1)],
            [
                ("ACME", 3),
                ("Acme", 3),
                ("BOLT", 2),
                ("Bolt", 2),
                (None, 1),
                (NO_COMPANY, 1),
            ],
            [("US", 66.67), ("DE", 33.33), ("JP", 16.67)],
        )
    ],
    "legacy_report_bundle": [
        (
            6,
            [("Ann Lee", 4), ("Bea Fox", 2)],
            [(" acme", 2), ("Acme", 2), (NO_COMPANY, 1)],
            [("US", 66.67)],
        )
    ],
    "dashboard_all_ranges": [
        (2019, 2019, 1, 1, 2),
        (2019, 2020, 3, 2, 4),
        (2019, 2021, 3, 2, 4),
        (2019, 2022, 5, 3, 5),
        (2020, 2020, 2, 2, 4),
        (2020, 2021, 2, 2, 4),
        (2020, 2022, 4, 3, 5),
        (2021, 2021, 0, 0, 0),
        (2021, 2022, 2, 2, 5),
        (2022, 2022, 2, 2, 5),
    ],
    "dashboard_refresh": [
        ("metric", "Total Patents", 5, None),
        ("metric", "Unique Inventors", 3, None),
        ("metric", "Unique Companies", 5, None),
        ("inventor", "Ann Lee", 4, None),
        ("inventor", "Bo Ray", 1, None),
        ("country", "US", 4, "57.1%"),
        ("country", "DE", 2, "28.6%"),
        ("country", "JP", 1, "14.3%"),
        ("year", "2019", 1, None),
        ("year", "2020", 2, None),
        ("year", "2022", 2, None),
    ],
    "legacy_dashboard_refresh": [
        ("metric", "Total Patents", 3, None),
        ("metric", "Unique Inventors", 2, None),
        ("metric", "Unique Companies", 3, None),
        ("inventor", "Ann Lee", 3, None),
        ("inventor", "Bea Fox", 2, None),
        ("country", "US", 3, "60.0%"),
        ("country", "Unknown", 2, "40.0%"),
        ("year", "2019", 1, None),
        ("year", "2020", 1, None),
        ("year", "2022", 1, None),
    ],
    "warehouse_build": [
        ("patents", 6, 6, 5),
        ("inventors", 6, 5, 2),
        ("companies", 7, 4, 3),
        ("patent_inventor", 10, 5, 1),
        ("patent_assignee", 7, 5, 1),
        ("patent_relationships", 13, 5, 0),
    ],
    "legacy_warehouse_build": [
        ("patents", 6, 6, 1),
        ("inventors", 4, 2, 1),
        ("companies", 3, 2, 1),
        ("patent_relationships", 10, 6, 4),
    ],
    "clean_csv_export": [
        ("clean_patents", "patent_id", 6, 0, 6),
        ("clean_patents", "title", 6, 1, 23),
        ("clean_patents", "filing_date", 6, 1, 50),
        ("clean_patents", "year", 6, 1, 20),
        ("clean_patents", "abstract", 6, 0, 114),
        ("clean_inventors", "inventor_id", 6, 1, 5),
        ("clean_inventors", "name", 6, 0, 35),
        ("clean_inventors", "country", 6, 0, 22),
        ("clean_companies", "company_id", 7, 1, 6),
        ("clean_companies", "name", 7, 0, 64),
    ],
    "year_range_extract": [
        ("1", "Pump", "2019-03-01", "2019", "It pumps."),
        ("2", "Valve", "2020-03-01", "2020", NO_ABSTRACT),
        ("3", " Seal ", "2020-03-01", "2020", NO_ABSTRACT),
        ("4", None, "2022-01-04", "2022", NO_ABSTRACT),
        ("6", "Belt", "2022-06-07", "2022", NO_ABSTRACT),
    ],
    "key_violations": [
        ("clean_companies", "x", 2, 2),
        ("clean_companies", "y", 2, 2),
        ("legacy_clean_inventors", "a", 2, 1),
        ("legacy_clean_companies", "x", 2, 2),
    ],
    "orphan_links": [
        ("inventor_links", "rel_id", "UNKNOWN", 1),
        ("assignee_links", "company_id", "UNKNOWN", 1),
        ("legacy_links_from_files", "inventor_id", "c", 1),
        ("legacy_links_from_files", "inventor_id", "d", 1),
        ("legacy_links_from_files", "inventor_id", "UNKNOWN", 2),
        ("legacy_links_from_files", "company_id", "k", 1),
        ("legacy_links_from_files", "company_id", "UNKNOWN", 2),
    ],
    "coverage_by_year": [
        ("2019", 1, 1, 1, 1, 1, 1),
        ("2020", 2, 2, 0, 2, 2, 2),
        ("2022", 2, 1, 0, 1, 1, 1),
        (None, 1, 1, 0, 1, 0, 1),
    ],
    "inventor_conflicts": [("a", 2, 1, ["DE", "US"], "Ann Lee", "US")],
    "inventor_homonyms": [("Ann Lee", 2, 4, 4)],
    "assignee_id_drift": [
        ("20230630", "20240930", "x", "x", 2, "merged"),
        ("20230630", "20240930", "v", "w", 1, "merged"),
        ("20230630", "20240930", "u", "x", 1, "mixed"),
        ("20230630", "20240930", "u", "w", 1, "mixed"),
        ("20230630", "20240930", "t", "s", 1, "renamed"),
        ("20240930", "20251231", "x", "x", 3, "same"),
        ("20240930", "20251231", "w", "y", 2, "renamed"),
        ("20240930", "20251231", "s", "z", 1, "split"),
        ("20240930", "20251231", "s", "q", 1, "split"),
    ],
    "legacy_migration_diff": [
        ("3", ["x"], [], 0),
        ("4", ["y"], [], 1),
        ("5", ["z"], [], 0),
        ("6", [], ["k"], 0),
    ],
    "country_year_trend": [
        ("US", "2019", 1, 100.0, 1, 1),
        ("DE", "2019", 1, 100.0, 1, 1),
        ("US", "2020", 2, 100.0, 1, 1),
        ("DE", "2020", 1, 50.0, 0, 2),
        ("JP", "2020", 1, 50.0, 1, 2),
        ("US", "2022", 1, 50.0, 1, 1),
    ],
    "top_inventors_per_country": [
        ("US", 1, "a", "Ann Lee", 4),
        ("DE", 1, "b", "Ann Lee", 2),
        ("JP", 1, "c", "Bo Ray", 1),
    ],
    "fractional_country_counts": [
        ("US", 4, 17 / 6, 1700 / 36),
        ("DE", 2, 5 / 6, 500 / 36),
        ("JP", 1, 1 / 3, 100 / 18),
        ("Unknown", 2, 2, 100 / 3),
    ],
    "country_collaboration": [
        ("DE", "US", 2, 0.5),
        ("DE", "JP", 1, 0.5),
        ("JP", "US", 1, 0.25),
    ],
    "company_canonical_ranking": [
        ("x", "Acme", 2, 3, 1),
        ("y", "BOLT", 2, 2, 2),
        ("z", NO_COMPANY, 0, 1, 3),
    ],
    "top_companies_per_year": [
        ("2019", 1, "x", "Acme", 1),
        ("2020", 1, "x", "Acme", 1),
        ("2020", 2, "y", "BOLT", 1),
        ("2022", 1, "x", "Acme", 1),
        ("2022", 2, "y", "BOLT", 1),
    ],
    "company_portfolios": [
        ("x", 3, 1, 2, 2, "DE", "2019", "2022"),
        ("y", 2, 1, 3, 3, "DE", "2020", "2022"),
        ("z", 1, 0, 1, 0, None, None, None),
    ],
    "company_concentration": [
        ("2019", 1, 1, 1.0, 1.0),
        ("2020", 2, 2, 1.0, 0.5),
        ("2022", 2, 2, 1.0, 0.5),
    ],
    "company_trend_forecast": [("x", 4, -0.1, 2023, 0.5), ("y", 3, 0.0, 2023, 2 / 3)],
    "inventor_careers": [
        ("a", 4, 1, "2019-03-01", "2022-01-04", 3, 2),
        ("b", 2, 0, "2019-03-01", "2020-03-01", 2, 2),
        ("c", 1, 0, "2020-03-01", "2020-03-01", 1, 1),
        ("d", 1, 1, None, None, 0, 0),
    ],
    "inventor_moves": [
        ("a", "2", "2020-03-01", "x", "y", 366),
        ("a", "3", "2020-03-01", "y", "x", 0),
        ("b", "2", "2020-03-01", "x", "y", 366),
    ],
    "team_size_by_year": [
        ("2019", 1, 2.0, 2.0, 2, 1),
        ("2020", 2, 2.0, 2.0, 3, 1),
        ("2022", 1, 1.0, 1.0, 1, 0),
    ],
    "patent_upsert": [
        ("1", "Pump II", "2021-01-05", "2021", "It pumps.", 1),
        ("2", None, None, None, NO_ABSTRACT, 4),
        ("3", " Seal ", "2020-03-01", "2020", NO_ABSTRACT, None),
        ("4", None, "2022-01-04", "2022", NO_ABSTRACT, None),
        ("5", "Gear", None, None, NO_ABSTRACT, None),
        ("6", "Belt", "2022-06-07", "2022", NO_ABSTRACT, None),
        ("7", "Cog", "2022-02-01", "2022", "It is new.", 5),
    ],
    "stream_yearly_trend": [("2020", 1), ("2021", 1), ("2022", 3)],
    "stream_update_activity": [
        (date(2026, 1, 1), 1, 1, 1),
        (date(2026, 1, 2), 4, 2, 0),
    ],
    "stream_inventor_counts": [
        ("a", 4, False),
        ("b", 2, False),
        ("c", 1, False),
        ("d", 1, False),
    ],
    "stream_company_names": [
        ("x", "Acme", 2),
        ("x", "ACME", 1),
        ("y", "Bolt", 1),
        ("y", "BOLT", 1),
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("six_patents"), **TABLES)


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_job_returns_expected_rows(spark, folder, name):
    assert to_multiset(discover_jobs()[name](spark, folder)) == to_multiset(
        EXPECTED_RESULTS[name]
    )


@pytest.mark.parametrize("name", ["prolific_by_country", "report_prolific_by_country"])
def test_prolific_inventors_need_over_100_patents_and_shared_patents_count_per_inventor(
    spark, tmp_path, name
):
    patents = [(str(patent_id),) for patent_id in range(101)]
    locations = {"a": "us", "b": "us", "homeless": None, None: "us"}
    prolific_rows = [
        (*patent, inventor_id, "Ann", "Lee", location_id)
        for patent in patents
        for inventor_id, location_id in locations.items()
    ]
    at_threshold_rows = [
        (*patent, "c", "Bo", "Ray", "us") for patent in patents[:100]
    ] * 2
    tables = {
        "raw_patents": patents,
        "raw_inventors": prolific_rows + at_threshold_rows,
        "raw_locations": [("us", "US")],
    }
    assert to_multiset(
        discover_jobs()[name](spark, write_tables(tmp_path, **tables))
    ) == to_multiset([("US", 2, 202), ("Unknown", 1, 101)])


def test_company_names_match_within_edit_distance_two_ignoring_case_and_punctuation(
    spark, tmp_path
):
    names = {
        "v": "Acme Corpora",
        "w": "Acme C",
        "x": "Acme Corp",
        "y": "ACME-corp.",
        "z": "Acme Co",
    }
    source_dir = write_tables(
        tmp_path,
        raw_assignees=[
            (str(patent_id), "0", company_id)
            for patent_id, company_id in enumerate(names)
        ],
        raw_assignee_names=[
            (str(patent_id), "0", name) for patent_id, name in enumerate(names.values())
        ],
    )
    assert to_multiset(
        discover_jobs()["similar_company_names"](spark, source_dir)
    ) == to_multiset([("x", "y", 0), ("x", "z", 2), ("y", "z", 2)])


def test_late_arriving_patent_links_are_backfilled_once_despite_repeated_updates(
    spark, tmp_path
):
    source_dir = write_tables(
        tmp_path,
        raw_patents=[("1",)],
        raw_inventors=[("1", "a"), ("8", "b"), ("9", "a"), ("9", "a"), ("9", "NA")],
        raw_assignees=[("9", "0", "x"), (" 9", "0", "y")],
        patent_updates=[
            (update_id, patent_id, None, None, None, january(2))
            for update_id, patent_id in enumerate("199")
        ],
    )
    expected = [
        *[("inventor", "9", "a")] * 2,
        ("inventor", "9", "UNKNOWN"),
        ("assignee", "9", "x"),
    ]
    assert to_multiset(
        discover_jobs()["late_link_backfill"](spark, source_dir)
    ) == to_multiset(expected)
