"""Ordinary dump files use Spark's CSV reader and match the exact reader's output. All test files are synthetic."""

import csv
import random
import re
from dataclasses import replace
from itertools import product

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from patentloom.errors import SourceError
from patentloom.functions.tsv import is_plain_record
from patentloom.sources import dumps, scan
from patentloom.sources.layouts import Field, Source, Strictness
from patentloom.sources.scan import load_dump
from tests.brute_force import read_tsv
from tests.checks import to_multiset
from tests.inputs import tsv_text
from tests.test_plans import planned

HEADER = ["a", "b", "c", "d"]
SOURCE = Source("table", ("dump.tsv",), (Field("d"), Field("b")), Strictness.LENIENT)
VERBATIM_SOURCE = replace(SOURCE, tells_absent_from_empty=True)


def expected_rows(text: str) -> list[tuple]:
    (header, *records), _ = read_tsv(text)
    return [
        tuple(dict(zip(header, record)).get(name) for name in "db")
        for record in records
    ]


def random_file(
    rng: random.Random, characters: list[str], field_counts: list[int]
) -> str:
    def generate_field() -> str:
        value = "".join(rng.choices(characters, k=rng.randint(0, 5)))
        must_quote = value.startswith('"') or re.search("[\t\r\n]", value)
        return (
            '"' + value.replace('"', '""') + '"'
            if must_quote or rng.random() < 0.3
            else value
        )

    lines = [
        "\t".join(generate_field() for _ in range(rng.choice(field_counts)))
        for _ in range(rng.randint(0, 60))
    ]
    header = "\t".join(rng.choice([HEADER, HEADER, HEADER[::-1]]))
    newline = rng.choice(["\n", "\r\n"])
    return (
        rng.choice(["", newline * 3])
        + newline.join([header, *lines])
        + rng.choice(["", newline])
    )


@pytest.mark.parametrize(
    "split_bytes, most_named",
    [("128m", 10_000), ("301", 10_000), ("128m", 55), ("128m", 3)],
)
def test_mixed_files_match_reference_parser(
    spark, settings, tmp_path, monkeypatch, split_bytes, most_named
):
    monkeypatch.setattr(scan, "MAX_NAMED_FILES", most_named)
    settings({"spark.sql.files.maxPartitionBytes": split_bytes})
    rng, plain_chars = random.Random(most_named), [
        "x",
        "é",
        "𝛌",
        '"',
        '"',
        "\t",
        "\\",
        " ",
        "#",
        ",",
        "'",
        "\x01",
        "\u2028",
    ]
    texts = [random_file(rng, plain_chars, [4]) for _ in range(45)]
    texts += [
        random_file(rng, [*plain_chars, extra], [0, 1, 4, 4, 5])
        for extra in ("\n", "\r\n", "\0", "x")
        for _ in range(4)
    ]
    for i, text in enumerate(texts):
        (tmp_path / f"part [{i}] 100% ü.tsv").write_bytes(text.encode())
    expected = [row for text in texts for row in expected_rows(text)]
    assert to_multiset(
        load_dump(spark, str(tmp_path), VERBATIM_SOURCE).rows
    ) == to_multiset(expected)


def test_csv_reader_parses_all_short_plain_records(spark, tmp_path):
    lines = [
        "".join(line)
        for length in range(1, 11)
        for line in product('"\tx', repeat=length)
    ]
    plain_records = spark.createDataFrame(pa.table({"line": lines})).filter(
        is_plain_record(F.col("line"))
    )
    text = "\n".join(["\t".join(HEADER), *plain_records.toArrow()["line"].to_pylist()])
    (tmp_path / "dump.tsv").write_text(text)
    expected = [tuple(value or "" for value in row) for row in expected_rows(text)]
    assert len(expected) > 20_000
    assert to_multiset(
        scan.read_with_csv_reader(spark, SOURCE, tuple(HEADER), str(tmp_path), True)
    ) == to_multiset(expected)


@pytest.mark.parametrize("quoting", [csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
def test_ordinary_dump_avoids_python_udfs_and_prunes_columns(
    spark, settings, tmp_path, computed, quoting
):
    settings({"spark.sql.files.maxPartitionBytes": "4k"})
    rows = [(str(i), 'a "b"\tc', "unread", "") for i in range(1000)] + [
        ("short", "b"),
        tuple("wider"),
    ]
    (tmp_path / "dump.tsv").write_bytes(
        tsv_text(HEADER, rows, "\r\n", quoting).encode()
    )
    conf_before = spark.conf.getAll
    assert to_multiset(load_dump(spark, str(tmp_path), SOURCE).rows) == {
        ("", 'a "b"\tc'): 1000,
        ("", "b"): 1,
        ("e", "i"): 1,
    }
    prescan_plan, parse_plan = map(planned, computed)
    assert (
        not re.search("Python|Arrow", prescan_plan + parse_plan)
        and "Exchange" not in parse_plan
    )
    assert (
        "FileScan csv" in parse_plan
        and "ReadSchema: struct<b:string,d:string>" in parse_plan
    )
    assert computed[1].rdd.getNumPartitions() > 4 and spark.conf.getAll == conf_before


def test_only_file_with_quoted_newline_needs_boundary_scan(spark, tmp_path, computed):
    rows = [("1", "plain"), ("2", "plain"), ("3", "two\nlines")]
    for name, value in rows:
        (tmp_path / f"{name}.tsv").write_text(tsv_text(HEADER, [("", value, "", name)]))
    conf_before = spark.conf.getAll
    assert to_multiset(load_dump(spark, str(tmp_path), SOURCE).rows) == to_multiset(
        rows
    )
    assert [path[-5:] for path in computed[1].inputFiles()] == [
        "3.tsv"
    ] and spark.conf.getAll == conf_before


def test_accepts_irregular_headers_and_rejects_schema_mismatches(spark, tmp_path):
    (tmp_path / "odd.tsv").write_text("\tB\tb\td\tx.`y\n1\t2\t3\t4\t5\t6\n")
    assert to_multiset(load_dump(spark, str(tmp_path), SOURCE).rows) == to_multiset(
        [("4", "2")]
    )
    with pytest.raises(
        SourceError, match="odd.tsv is refused: a record has more fields"
    ):
        load_dump(spark, str(tmp_path), replace(SOURCE, strictness=Strictness.EXACT))
    (tmp_path / "narrow.tsv").write_text("b\n1\n")
    with pytest.raises(
        SourceError, match="narrow.tsv is refused: it has no column for d"
    ):
        load_dump(spark, str(tmp_path), SOURCE)


@pytest.mark.parametrize("start", ["", "\n" * 80])
def test_header_can_span_chunks_and_start_in_later_split(
    spark, settings, tmp_path, monkeypatch, start
):
    monkeypatch.setattr(dumps, "LINES_PER_CHUNK", 1)
    settings({"spark.sql.files.maxPartitionBytes": "50"})
    (tmp_path / "dump.tsv").write_text(start + 'b\t"a\nlong\nname"\td\n1\t2\t3\n')
    assert to_multiset(load_dump(spark, str(tmp_path), SOURCE).rows) == to_multiset(
        [("3", "1")]
    )
