"""Tests that deliveries are loaded atomically. All files, including the corrupt ones, are synthetic."""

import pytest

from patentloom.errors import SourceError
from patentloom.sources.dumps import BYTES_PER_CHUNK
from patentloom.sources.intake import land_raw_files
from patentloom.sources.landing import read_landed
from patentloom.storage.store import Store
from patentloom.warehouse.deliveries import (
    DELIVERED,
    QUARANTINE,
    Delivery,
    delivery_ingest,
)
from tests.checks import to_multiset
from tests.inputs import FILES, write_tables, zip_content

HEADER = "patent_id\ttitle\tfiling_date\n"


def test_reports_first_error_per_file_and_loads_valid_files(spark, tmp_path):
    extra_files = [
        ("twice.tsv", HEADER + "1\tA\n1\tB\n"),
        ("twice and open.tsv", HEADER + '1\tA\n1\tB\n2\t"C'),
        ("_no ids.tsv", HEADER + "NA\tA\t2020-1-5\nNA\tB\npatent_id\tC\n"),
        (
            "latin.tsv.zip",
            None,
            zip_content("latin.tsv", (HEADER + "1\tÜ\n").encode("latin-1")),
        ),
    ]
    files_by_error = {
        "unreadable": ["cut", "other member", "nothing", "latin"],
        "missing_column": [
            "open header",
            "padded",
            "blank",
            "empty",
            "null",
            "../outside",
        ],
        "open_quote": ["open", "twice and open"],
        "repeated_id": ["twice"],
    }
    expected_counts = {
        "plain": (2, 1),
        "crlf": (4, 0),
        "widths": (4, 0),
        "spellings": (1, 0),
        "header only": (0, 0),
    }
    expected_counts |= {"packed": (1, 0), "_no ids": (3, 1)}
    assert to_multiset(
        delivery_ingest(spark, write_tables(tmp_path, patent_files=FILES + extra_files))
    ) == to_multiset(
        [
            (f"{name}.tsv", error, None, 0, 0)
            for error, names in files_by_error.items()
            for name in names
        ]
        + [
            (f"{name}.tsv", None, 2, *counts)
            for name, counts in expected_counts.items()
        ]
    )


def test_aborted_load_reports_error_and_leaves_table_unchanged(spark, tmp_path):
    output_dir = str(tmp_path / "output")
    source_dir = write_tables(
        tmp_path, patent_files=[("wide.tsv", HEADER + "1\tA\t2020-1-5\tsurplus\n")]
    )
    assert to_multiset(
        delivery_ingest(spark, source_dir, output_dir, abort=True)
    ) == to_multiset([("wide.tsv", None, 1, 1, 1)])

    with pytest.raises(SourceError, match="wide.tsv has the fault surplus_fields"):
        delivery_ingest(spark, source_dir, output_dir, abort=True, legacy=True)

    assert to_multiset(Store(spark, output_dir).read(DELIVERED)) == to_multiset(
        [("wide.tsv", "1", "A", "2020-01-05", "2020")]
    )
    assert to_multiset(Store(spark, output_dir).read(QUARANTINE)) == to_multiset(
        [("wide.tsv", "surplus_fields")]
    )


def test_large_files_are_read_in_chunks_and_validated_per_file(spark, tmp_path):
    title = "Ü line\n" * 150 + "end"
    raw_dir = str(tmp_path / "raw")
    text = HEADER + "".join(f'{i}\t"{title}"\n' for i in range(2000))
    input_files = [
        ("_large.tsv", text),
        ("twice.tsv", text + "0\tA"),
        ("open.tsv", text + 'x\t"A'),
        (
            "latin.tsv.zip",
            None,
            zip_content("latin.tsv", text.encode() + "x\tÜ".encode("latin-1")),
        ),
    ]
    chunks_df = read_landed(
        land_raw_files(
            spark, write_tables(tmp_path, patent_files=input_files), raw_dir
        ),
        raw_dir,
    )
    assert max(len(row[-1] or "") for row in chunks_df.collect()) <= BYTES_PER_CHUNK

    delivery = Delivery.parse(chunks_df)
    expected_errors = {
        "_large.tsv": None,
        "twice.tsv": "repeated_id",
        "open.tsv": "open_quote",
        "latin.tsv": "unreadable",
    }
    assert dict(delivery.verdicts.collect()) == expected_errors
    valid_df = delivery.without_faulty_files().records.select("patent_id", "title")
    assert to_multiset(valid_df) == to_multiset((str(i), title) for i in range(2000))


def test_empty_delivery_loads_no_rows(spark, empty_dir):
    assert delivery_ingest(spark, empty_dir).collect() == []
