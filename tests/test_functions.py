from datetime import date

import pytest
from pyspark.sql import functions as F

from patentloom.functions.dates import longest_run, parse_day, year_between
from patentloom.functions.missing import NULL_MARKERS, null_if_missing
from patentloom.functions.names import full_name, reduced_name, strip_white_space, words
from patentloom.functions.shares import percent, format_percent

VALUE = "value"


@pytest.fixture
def apply(spark):
    def evaluate(column_fn, values, data_type="string"):
        df = spark.createDataFrame(
            [(value,) for value in values], f"{VALUE} {data_type}"
        )
        return [row[0] for row in df.select(column_fn(F.col(VALUE))).collect()]

    return evaluate


def test_null_markers_require_exact_match(apply):
    non_markers = [" None", "Null", "na", " ", "NA|NA"]
    actual = apply(
        lambda _: null_if_missing(VALUE), [*NULL_MARKERS, "", None, *non_markers]
    )
    assert actual == [None] * (len(NULL_MARKERS) + 2) + non_markers


def test_parse_day_accepts_boundary_dates(apply):
    valid_dates = {
        "2020-1-5": date(2020, 1, 5),
        "1677-09-22": date(1677, 9, 22),
        "2262-4-11": date(2262, 4, 11),
    }
    assert apply(parse_day, valid_dates) == list(valid_dates.values())


def test_parse_day_returns_null_for_invalid_or_out_of_range_dates(apply):
    invalid_dates = [
        "1677-09-21",
        "2262-04-12",
        "0000-00-00",
        "2021-02-29",
        "2020-01",
        "2020-01-05T",
        "2020-01-05\n",
        "+2020-1-5",
    ]
    assert apply(parse_day, invalid_dates) == [None] * len(invalid_dates)


@pytest.mark.parametrize(
    "first, last, expected",
    [
        (1999, 2000, [True, True]),
        (2000, 1999, [False, False]),
        (-5, 10000, [True, True]),
        (300, 1999, [True, False]),
    ],
)
def test_year_between_compares_numerically(apply, first, last, expected):
    assert (
        apply(lambda year: year_between(year, first, last), ["1999", "2000"])
        == expected
    )
    assert (
        apply(lambda year: year_between(year, first, last), [1999, 2000], "int")
        == expected
    )


def test_longest_run_counts_consecutive_years(apply):
    assert apply(
        longest_run, [[], [2000], [2005, 2001, 2004, 2000, 2003]], "array<int>"
    ) == [0, 1, 3]


def test_full_name_with_default_and_custom_trim(apply):
    names = [
        ("Ann", "Lee"),
        (None, "Lee"),
        (" ", None),
        ("\u00a0Ann ", "Lee\t"),
        ("\t", None),
    ]
    data_type = "struct<first:string,last:string>"
    space_trimmed = apply(
        lambda name: full_name(name["first"], name["last"]), names, data_type
    )
    whitespace_trimmed = apply(
        lambda name: full_name(name["first"], name["last"], strip_white_space),
        names,
        data_type,
    )
    assert space_trimmed == ["Ann Lee", "Lee", "Unknown", "\u00a0Ann  Lee\t", "\t"]
    assert whitespace_trimmed == ["Ann Lee", "Lee", "Unknown", "Ann  Lee", "Unknown"]


def test_reduced_name_and_words_preserve_unicode_letters(apply):
    assert apply(reduced_name, ["Gerät & Co. 3½"]) == ["gerätco3"]
    assert apply(words, ["Two-way 型 LENS_2x"]) == [["two", "way", "型", "lens", "x"]]


def test_percentages_round_ties_without_precision_loss(apply):
    assert apply(
        lambda numerator: format_percent(numerator, F.lit(2000)),
        [1, 3, 140, 2000],
        "long",
    ) == ["0.0%", "0.2%", "7.0%", "100.0%"]
    assert apply(
        lambda numerator: F.round(percent(numerator, F.lit(20000)), 2),
        [201, 535],
        "long",
    ) == [1.01, 2.68]
    assert apply(
        lambda numerator: F.bround(percent(numerator, F.lit(20000)), 2),
        [201, 535],
        "long",
    ) == [1.0, 2.68]
