import pytest

from patentloom.errors import StorageError
from patentloom.warehouse.build import warehouse_build
from patentloom.warehouse.lookups import patent_lookup, get_patent_records
from tests.checks import to_multiset
from tests.inputs import write_tables


def test_lookup_returns_expected_records(spark, tmp_path):
    source_dir = write_tables(
        tmp_path / "source",
        raw_patents=[
            ("1", "2020-1-5", "Ladder"),
            ("D2", "undated", None),
            ("3", "2021-01-01", "Valve"),
        ],
        raw_abstracts=[("1", "It folds.")],
        raw_locations=[("l", "DE")],
        raw_inventors=[
            ("1", "b", "Bo", "Ng", "l"),
            ("1", "b"),
            ("1", "a", "Al"),
            ("1", None),
            ("D2", "a"),
            ("9", "a"),
        ],
        raw_assignees=[
            ("1", "0", "c"),
            ("1", "1", "B"),
            ("3", "0", None),
            ("D2", "0", "c"),
        ],
        raw_assignee_names=[("1", "0", "acme"), ("D2", "0", "ACME")],
    )
    warehouse_dir = str(tmp_path / "warehouse")
    warehouse_build(spark, source_dir, warehouse_dir)
    al = ("a", "Al", "Unknown")
    bo = ("b", "Bo Ng", "DE")
    acme = ("c", ["ACME", "acme"])
    expected = [
        (
            "1",
            True,
            "Ladder",
            "2020-01-05",
            "It folds.",
            [al, bo],
            [("B", ["Unknown Assignee"]), acme],
        ),
        ("D2", True, None, None, "No abstract available", [al], [acme]),
        ("3", True, "Valve", "2021-01-01", "No abstract available", [], []),
        *(
            (missing_id, False, None, None, None, None, None)
            for missing_id in ("d2", " 1", "9")
        ),
    ]
    assert to_multiset(
        get_patent_records(
            spark, warehouse_dir, ["1", "1", "D2", "3", "d2", " 1", "9", None]
        )
    ) == to_multiset(expected)
    assert to_multiset(get_patent_records(spark, warehouse_dir, "D2,9")) == to_multiset(
        [expected[1], expected[-1]]
    )
    assert not to_multiset(get_patent_records(spark, warehouse_dir, []))
    with pytest.raises(StorageError, match="no stored warehouse"):
        get_patent_records(spark, source_dir, "1")
