import pytest

from patentloom.plans import catalog
from patentloom.sources.folder import SourceFolder
from patentloom.storage.store import Store
from patentloom.warehouse import merges
from tests.checks import to_multiset
from tests.inputs import write_tables

MENTION_SCHEMA = (
    "inventor_id string, name_first string, name_last string, location_id string"
)


def test_inventor_batches_are_merged_per_field(spark):
    store = Store(spark)
    locations = spark.createDataFrame(
        [("l1", "DE")], "location_id string, country string"
    )
    first_batch = [
        ("a", "Zed", "Abel", None),
        ("b", None, None, None),
        ("c", "Cy", "Ng", "l1"),
        (None, "Al", None, None),
    ]
    second_batch = [
        ("a", "Ann", "Young", None),
        ("b", "Bo", None, "l1"),
        ("c", "Cy", "Ng ", None),
        ("d", None, None, None),
        (None, "Bo", None, None),
    ]
    merges.merge_inventors(
        store, spark.createDataFrame(first_batch, MENTION_SCHEMA), locations
    )

    merged = merges.merge_inventors(
        store, spark.createDataFrame(second_batch, MENTION_SCHEMA), locations
    )
    replayed = merges.merge_inventors(
        store, spark.createDataFrame(second_batch, MENTION_SCHEMA), locations
    )

    expected = [
        ("a", "Zed Young", "Unknown", "updated"),
        ("b", "Bo", "DE", "updated"),
        ("c", "Cy Ng", "DE", "unchanged"),
        ("d", "Unknown", "Unknown", "inserted"),
        (None, "Bo", "Unknown", "updated"),
    ]
    assert to_multiset(merged) == to_multiset(expected)
    assert to_multiset(replayed) == to_multiset(
        (*row[:3], "unchanged") for row in expected
    )
