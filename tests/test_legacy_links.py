from patentloom.warehouse.build import get_or_build_warehouse
from patentloom.warehouse.schema import RELATIONSHIPS
from tests.checks import to_multiset
from tests.inputs import write_tables


def test_inventor_assignee_cross_product_is_shuffled_only_on_write(
    spark, tmp_path, shuffled
):
    inventors, assignees = (
        [("1", f"{prefix}{i}") for i in range(10)] for prefix in "ic"
    )
    source_dir = write_tables(
        tmp_path,
        raw_patents=[("1", "2020-01-01"), ("2", None)],
        raw_inventors=[*inventors, ("2", "i0"), ("absent", "i0")],
        legacy_assignee_links=assignees,
    )
    expected = [
        ("1", inventor, assignee, 2020)
        for _, inventor in inventors
        for _, assignee in assignees
    ] + [("2", "i0", "UNKNOWN", None)]

    stored = get_or_build_warehouse(
        spark, source_dir, legacy=True, slim=False
    ).store.read(RELATIONSHIPS)

    assert to_multiset(stored) == to_multiset(expected)
    assert sum(
        shuffle.rows
        for shuffle in shuffled
        if {"inventor_id", "company_id"} <= shuffle.columns
    ) == len(expected)
