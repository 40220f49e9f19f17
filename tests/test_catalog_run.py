from patentloom.plans import catalog, counts
from tests.checks import to_multiset
from tests.inputs import write_tables


def test_prolific_by_country_ignores_duplicate_links_and_unknown_patents(
    spark, tmp_path
):
    links = [
        ("1", "real"),
        ("2", "real"),
        ("1", "repeated"),
        ("1", "repeated"),
        ("1", "astray"),
        ("9", "astray"),
    ]
    source_dir = write_tables(
        tmp_path, raw_patents=[("1",), ("2",)], raw_inventors=links
    )
    assert to_multiset(
        catalog.prolific_by_country(spark, source_dir, threshold=1)
    ) == to_multiset([("Unknown", 1, 2)])
