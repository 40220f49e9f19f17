"""Tests that chunked reads of dump files return the same records as sequential reads. All files are synthetic."""

import csv
import gzip
import random

import pytest

from patentloom.sources import tsv
from patentloom.sources.dumps import read_dump_columns, read_dump_texts
from patentloom.sources.layouts import Field
from tests.brute_force import read_tsv
from tests.checks import to_multiset, final_plan
from tests.inputs import tsv_text

HEADER = ["a", "b", "c"]
FIELDS = [Field(name) for name in HEADER]


def random_file(rng: random.Random) -> str:
    def random_value() -> str:
        return "".join(
            rng.choices(
                ["x", "é", "𝛌", '"', '"', "\t", "\n", "\n", "\r\n", "\\", " "],
                k=rng.randint(0, 9),
            )
        )

    rows = [
        tuple(random_value() for _ in range(rng.choice([1, 3, 3, 3, 4])))
        for _ in range(rng.randint(0, 25))
    ]
    text = tsv_text(
        rng.sample(HEADER, 3),
        rows,
        rng.choice(["\n", "\r\n"]),
        rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
    )
    suffix = rng.choice(
        [
            "",
            'bare " quote\tno line end',
            '1\t"never closed\n' + "2\t3\n" * rng.randint(0, 9),
        ]
    )
    return rng.choice(["", "\n" * 7]) + text + suffix


def expected_rows(text: str) -> list[tuple]:
    (header, *records), _ = read_tsv(text)
    return [
        tuple(dict(zip(header, record)).get(name) for name in HEADER)
        for record in records
    ]


@pytest.mark.parametrize(
    "lines_per_chunk, split_bytes",
    [(1, "128m"), (3, "128m"), (4096, "97"), (4096, "128m")],
)
def test_parsed_records_are_independent_of_chunk_and_split_size(
    spark, settings, tmp_path, lines_per_chunk, split_bytes
):
    rng = random.Random(lines_per_chunk)
    contents = {f"file:{tmp_path}/part-{i}.tsv": random_file(rng) for i in range(30)}
    for name, text in contents.items():
        (tmp_path / name.rsplit("/", 1)[1]).write_bytes(text.encode())
    settings({"spark.sql.files.maxPartitionBytes": split_bytes})

    chunks_df = read_dump_texts(spark, str(tmp_path), lines_per_chunk)

    expected = [
        (name, *row) for name, text in contents.items() for row in expected_rows(text)
    ]
    assert to_multiset(tsv.read_fields(chunks_df, FIELDS)) == to_multiset(expected)
    unclosed_quote_files = [
        (name,) for name, text in contents.items() if read_tsv(text)[1]
    ]
    assert to_multiset(
        chunks_df.filter("open_quote").select("file_name")
    ) == to_multiset(unclosed_quote_files)


def test_chunk_size_is_bounded_when_boundaries_fall_inside_quotes(spark, tmp_path):
    rows = [(str(i), "two\nlines", "x") for i in range(2000)]
    path = tmp_path / "dump.tsv"
    path.write_text(tsv_text(HEADER, rows) + '1\t"never closed\n' + "2\t3\t4\n" * 2000)
    chunks_df = read_dump_texts(spark, str(path), lines_per_chunk=10)
    assert chunks_df.selectExpr("max(length(text))").first()[0] < 200
    assert to_multiset(
        tsv.read_fields(chunks_df, FIELDS).drop("file_name")
    ) == to_multiset(rows)


def test_reads_columns_and_rows_from_gzipped_part_files(spark, tmp_path):
    rows = [("1", "a\r\nb", "c")]
    (tmp_path / "part-0.tsv.gz").write_bytes(
        gzip.compress(tsv_text(HEADER, rows, "\r\n", csv.QUOTE_ALL).encode())
    )
    assert read_dump_columns(spark, str(tmp_path)) == HEADER
    assert to_multiset(
        tsv.read_fields(read_dump_texts(spark, str(tmp_path)), FIELDS).drop("file_name")
    ) == to_multiset(rows)


def test_text_is_not_shuffled_and_chunks_are_bounded_in_bytes(
    spark, settings, tmp_path
):
    rows = [(str(i), "x" * 500, 'a "b"') for i in range(400)]
    (tmp_path / "dump.tsv").write_text(tsv_text(HEADER, rows))
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.files.maxPartitionBytes": "50k",
        }
    )
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "5"})
    chunks_df = read_dump_texts(spark, str(tmp_path), bytes_per_chunk=4000)
    assert chunks_df.selectExpr("max(length(text))").first()[0] < 4600
    parsed_df = tsv.read_fields(chunks_df, FIELDS).drop("file_name")
    assert to_multiset(parsed_df) == to_multiset(rows)
    assert "ShuffleQueryStage" not in final_plan(parsed_df)


def test_read_fails_when_input_splits_change_between_scans(spark, settings, tmp_path):
    (tmp_path / "dump.tsv").write_text(
        tsv_text(HEADER, [("1", "two\nlines", "3")] * 50)
    )
    chunks_df = read_dump_texts(spark, str(tmp_path))
    settings({"spark.sql.files.maxPartitionBytes": "300"})
    with pytest.raises(Exception, match="changed while it was read"):
        tsv.read_fields(chunks_df, FIELDS).collect()
