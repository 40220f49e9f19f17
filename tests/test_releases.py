from random import Random

import pytest
from patentloom.plans.dashboard import dashboard_frame
from patentloom.warehouse.build import warehouse_build
from patentloom.warehouse.releases import release_update
from patentloom.warehouse.sql_access import SqlSession
from tests.checks import assert_matches_reference, to_multiset
from tests.inputs import write_tables
from tests.test_sql_access import TABLE_DEFINITIONS

OLD_RELEASE = {
    "raw_patents": [
        ("1", "2020-01-01", "Ladder"),
        ("2", "2020-01-01", "Gone"),
        (None, None, "A"),
        (None, None, "B"),
    ],
    "raw_inventors": [("1", "a", "Al")] * 3 + [("2", "a", "Al"), ("1", None, "Cy")],
    "raw_assignees": [("1", "0", "old")],
}
NEW_RELEASE = {
    "raw_patents": [
        ("1", "2021-01-01", "Ladder"),
        ("3", "2021-01-01", "New"),
        (None, None, "A"),
    ],
    "raw_inventors": [
        ("1", "a", "Al"),
        ("1", None, "Cy"),
        ("3", None, "Di"),
        ("3", None, "Di"),
    ],
    "raw_assignees": [("1", "0", "new")],
}
EXPECTED_CHANGES = [
    ("patents", "1", 1, 1, 1, 0),
    ("patents", "2", 1, 0, 0, 0),
    ("patents", "3", 0, 1, 1, 0),
    ("patents", None, 1, 0, 1, 0),
    ("inventors", None, 1, 1, 1, 0),
    ("companies", "old", 1, 0, 0, 0),
    ("companies", "new", 0, 1, 1, 0),
    ("patent_inventor", "1", 2, 0, 2, 0),
    ("patent_inventor", "2", 1, 0, 0, 0),
    ("patent_inventor", "3", 0, 2, 2, 2),
    ("patent_assignee", "1", 1, 1, 1, 0),
]


def assert_matches_full_build(spark, warehouse_dir: str, source_dir: str) -> None:
    session = SqlSession(spark, warehouse_dir)
    for name, definition in TABLE_DEFINITIONS.items():
        assert_matches_reference(session.sql(f"TABLE {name}"), source_dir, definition)


def test_release_update_does_not_shuffle_unchanged_patent_text(
    spark, tmp_path, request, settings
):
    rng = Random(0)
    warehouse_dir = str(tmp_path / "warehouse")
    # Use random titles and abstracts so that they do not compress.
    patents = [(str(i), "2020-01-01", rng.randbytes(500).hex()) for i in range(200)]
    abstracts = [(str(i), rng.randbytes(2500).hex()) for i in range(200)]
    old_dir = write_tables(
        tmp_path / "earlier", raw_patents=patents, raw_abstracts=abstracts
    )
    new_dir = write_tables(
        tmp_path / "later",
        raw_patents=patents,
        raw_abstracts=[("0", "New"), *abstracts[2:]],
    )
    warehouse_build(spark, old_dir, warehouse_dir)
    shuffled = request.getfixturevalue("shuffled")
    settings({"spark.sql.autoBroadcastJoinThreshold": "8k"})

    changes = release_update(spark, new_dir, warehouse_dir)

    assert to_multiset(changes) == to_multiset(
        [("patents", "0", 1, 1, 1, 0), ("patents", "1", 1, 1, 1, 0)]
    )
    assert sum(shuffle.size for shuffle in shuffled) < 200 * 5000 / 4
