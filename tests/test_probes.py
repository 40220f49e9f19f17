import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from patentloom.operators import probes
from patentloom.operators.probes import KeyFilter, covering_ranges
from tests.checks import to_multiset

EDGE_CASE_KEYS = [
    "",
    " ",
    "it's",
    "back\\",
    "${spark.master}",
    "\\u0041",
    "a\nb",
    "\0",
    "𝛌",
    "\uffff",
]
LONG_KEYS = ["x" * 48, "x" * 48 + "a", "x" * 48 + "\U0010ffffz"]
NUMBERS = [str(number) for number in range(2000)]


@given(st.sets(st.text("abc", max_size=4), min_size=1), st.integers(1, 5))
def test_ranges_cover_all_keys(keys, max_ranges):
    ranges = covering_ranges(sorted(keys), max_ranges)
    assert len(ranges) == min(max_ranges, len(keys))
    assert all(any(low <= key <= high for low, high in ranges) for key in keys)


def test_ranges_split_at_id_prefix_boundaries():
    assert covering_ranges(["1001", "1007", "99", "D5", "D6"], 3) == [
        ("1001", "1007"),
        ("99", "99"),
        ("D5", "D6"),
    ]


@pytest.mark.parametrize(
    "wanted",
    [
        [],
        EDGE_CASE_KEYS,
        LONG_KEYS[1:],
        random.Random(0).sample(NUMBERS, 700) + EDGE_CASE_KEYS,
    ],
)
def test_key_filter_keeps_only_matching_rows(spark, wanted):
    table = spark.createDataFrame(
        [(key,) for key in [*EDGE_CASE_KEYS, *LONG_KEYS, *NUMBERS, None]], "id string"
    )
    key_filter = KeyFilter(
        spark.createDataFrame(
            [(key,) for key in [*wanted, *wanted, None]], "key string"
        ),
        "key",
    )
    assert to_multiset(key_filter.narrow(table, "id")) == to_multiset(
        (key,) for key in wanted
    )


def test_key_filter_matches_invalid_utf8_keys(spark):
    table = spark.sql(
        "SELECT string(unhex(hex)) AS id FROM VALUES ('ff'), ('fe'), ('41') AS t(hex)"
    )
    assert to_multiset(
        KeyFilter(table.filter("hex(id) = 'FF'"), "id")
        .narrow(table)
        .selectExpr("hex(id)")
    ) == to_multiset([("FF",)])


def test_key_filter_is_skipped_only_when_distinct_keys_exceed_limit(spark, monkeypatch):
    monkeypatch.setattr(probes, "MAX_KEYS", 5)
    table = spark.range(100).selectExpr("string(id) AS id")
    assert (
        KeyFilter(table.selectExpr("string(int(id) % 5) AS id"), "id")
        .narrow(table)
        .count()
        == 5
    )
    assert KeyFilter(table.limit(6), "id").narrow(table) is table
