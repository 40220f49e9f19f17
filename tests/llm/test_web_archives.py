"""Tests for reading and writing web archives. All pages, records and corrupt packages are synthetic."""

import gzip
import hashlib
import io
import json
import zipfile
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from patentloom.errors import SourceError
from patentloom.llm import archive_writer, queries, warc, zip_directory
from patentloom.llm.archive_reader import WebArchive, resolve_revisits
from patentloom.llm.archive_writer import write_packages
from patentloom.llm.definitions import ARCHIVED_PAGES_SQL
from patentloom.llm.zip_directory import CorruptArchiveError, members
from tests.checks import to_multiset
from tests.llm.corpus import create_documents_df, generate_text

SCHEMA = "page_id long, url string, html string"


def build_zip(
    contents: dict[str, bytes], deflated: tuple[str, ...] = (), comment: bytes = b""
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.comment = comment
        for name, content in contents.items():
            archive.writestr(
                name,
                content,
                zipfile.ZIP_DEFLATED if name in deflated else zipfile.ZIP_STORED,
            )
    return buffer.getvalue()


def extract_zip(data: bytes) -> dict[str, bytes]:
    def read_range(start: int, size: int) -> bytes:
        return data[start : start + size]

    return {
        member.name: read_range(member.data_offset(read_range), member.size)
        for member in members(read_range, len(data))
    }


def build_warc_response(page_id: int, body: bytes, http_headers: bytes = b"") -> bytes:
    fields = {
        "WARC-Type": "response",
        "WARC-Target-URI": f"<http://example.org/{page_id}>",
    }
    fields |= {
        "WARC-Payload-Digest": f"sha1:{page_id}",
        "content-TYPE": "application/http;\r\n msgtype=response",
    }
    return warc.serialise_record(
        fields, b"HTTP/1.0 404 Gone\r\n" + http_headers + b"\r\n" + body
    )


def build_cdx_index(warc_name: str, records: list[bytes]) -> bytes:
    byte_ranges = [
        {"offset": str(sum(map(len, records[:i]))), "length": len(record)}
        for i, record in enumerate(records)
    ]
    return "\n".join(
        f"key 2020 {json.dumps({'filename': warc_name, **byte_range})}"
        for byte_range in byte_ranges
    ).encode()


@pytest.mark.parametrize("zip64", [False, True])
def test_reads_central_directory_in_chunks_with_eocd_signature_in_comment(
    monkeypatch, zip64
):
    monkeypatch.setattr(zip_directory, "_DIRECTORY_BYTES_PER_READ", 200)
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 20)
    contents = {f"földer/{i}": bytes([i]) * i for i in range(60)}
    data = build_zip(contents, comment=b"PK\x05\x06 only looks like the end record")
    assert (b"PK\x06\x06" in data) == zip64 and extract_zip(data) == contents
    assert extract_zip(build_zip({})) == {}


@given(st.integers(0, 300), st.binary(max_size=4), st.booleans())
def test_corrupt_directory_raises_only_corrupt_archive_error(offset, noise, truncate):
    data = build_zip({"a.warc": b"x" * 20, "b.cdx": b"y"})
    try:
        extract_zip(
            data[:offset]
            if truncate
            else data[:offset] + noise + data[offset + len(noise) :]
        )
    except CorruptArchiveError as exc:
        assert str(exc)


@given(st.lists(st.binary(max_size=60), max_size=4), st.integers(1, 400), st.booleans())
def test_split_records_is_independent_of_chunk_size(bodies, chunk_size, compressed):
    records = [
        (
            gzip.compress(build_warc_response(0, body))
            if compressed
            else build_warc_response(0, body)
        )
        for body in bodies
    ]
    data = b"".join(records)
    assert (
        list(
            warc.split_records(
                data[offset : offset + chunk_size]
                for offset in range(0, len(data), chunk_size)
            )
        )
        == records
    )
    assert [warc.Record.parse(record).payload for record in records] == bodies


def test_range_read_fetches_record_beyond_4gb_offset(spark, tmp_path):
    record = gzip.compress(build_warc_response(1, b"far"))
    with (tmp_path / "sparse.wacz").open("wb") as file:
        file.seek(5 << 30)
        with zipfile.ZipFile(file, "w") as archive:
            archive.writestr("archive/a.warc.gz", record)
            archive.writestr(
                "indexes/index.cdx", build_cdx_index("a.warc.gz", [record])
            )
    (row,) = WebArchive(spark, str(tmp_path)).records().collect()
    assert row.start > 5 << 30 and (row.url, row.status, row.payload) == (
        "http://example.org/1",
        404,
        b"far",
    )


def test_reads_third_party_packages_with_or_without_indexes(spark, tmp_path):
    uncompressed = [
        build_warc_response(i, f"WARC/1.1\r\n\r\n{i}".encode()) for i in range(40)
    ]
    uncompressed[3] = build_warc_response(
        3,
        b"c\r\nWARC/1.1\r\n\r\n\r\n1;x\r\n3\r\n0\r\n\r\n",
        b"Transfer-Encoding: chunked\r\n",
    )
    revisit = warc.serialise_record(
        {
            "WARC-Type": "revisit",
            "WARC-Target-URI": "again",
            "WARC-Payload-Digest": "sha1:7",
        },
        b"",
    )
    gzipped = [gzip.compress(record) for record in [*uncompressed, revisit]]
    first_package = {
        "archive/a.warc": b"".join(uncompressed[:10]),
        "indexes/index.cdxj": build_cdx_index("a.warc", uncompressed[:10]),
    }
    second_package = {
        "archive/a.warc.gz": b"".join(gzipped[10:20]),
        "indexes/a.cdx": build_cdx_index("a.warc.gz", gzipped[10:20]),
        "archive/b.warc.gz": b"".join(gzipped[20:30]),
        "indexes/b.cdx.gz": gzip.compress(
            build_cdx_index("archive/b.warc.gz", gzipped[20:30])
        ),
        "archive/unlisted.warc.gz": b"".join(gzipped[35:]),
        "unlisted.warc": b"".join(uncompressed[30:35]),
    }
    (tmp_path / "day 1%").mkdir()
    (tmp_path / "day 1%" / "one.wacz").write_bytes(build_zip(first_package))
    (tmp_path / "two.zip").write_bytes(
        build_zip(second_package, deflated=("indexes/a.cdx",))
    )
    records_df = WebArchive(spark, str(tmp_path), block_bytes=100).records()
    expected = [(f"http://example.org/{i}", f"WARC/1.1\r\n\r\n{i}") for i in range(40)]
    resolved_df = resolve_revisits(records_df, text=F.col("payload").cast("string"))
    assert to_multiset(resolved_df.select("url", "text")) == to_multiset(
        [*expected, ("again", expected[7][1])]
    )


def test_corruption_raises_or_is_reported(spark, tmp_path):
    records = [
        gzip.compress(build_warc_response(1, b"sound")),
        gzip.compress(build_warc_response(2, b"spoilt"))[:-9] + bytes(9),
    ]
    contents = {
        "a.warc.gz": b"".join(records),
        "a.cdx": build_cdx_index("a.warc.gz", records),
    }
    packages = {
        "record": build_zip(contents),
        "cut": build_zip(contents)[:-30],
        "deflated": build_zip(
            {"a.warc": build_warc_response(1, b"")}, deflated=("a.warc",)
        ),
        "astray": build_zip({"a.cdx": build_cdx_index("absent.warc", records)}),
    }
    for name, data in packages.items():
        (tmp_path / f"{name}.wacz").write_bytes(data)
    with pytest.raises(SourceError, match="astray.wacz is damaged"):
        WebArchive(spark, str(tmp_path))
    archive = WebArchive(spark, str(tmp_path), skip_damaged=True)
    assert {Path(row.package).stem for row in archive.problems.collect()} == {
        "cut",
        "deflated",
        "astray",
    }
    result_df = archive.records().select(
        F.col("payload").cast("string"), F.isnull("problem")
    )
    assert to_multiset(result_df) == to_multiset([("sound", True), (None, False)])


def test_pages_round_trip_and_packages_open_with_standard_tools(spark, tmp_path):
    pages = [
        (n, f"https://www.example.org/{n}", generate_text(n if n % 3 else 0, 300, "xb"))
        for n in range(90)
    ]
    written = write_packages(
        create_documents_df(spark, pages, SCHEMA), str(tmp_path), package_bytes=10_000
    ).collect()
    assert len(written) > 6 and sum(row.records for row in written) == 90
    assert sorted(path.name for path in tmp_path.iterdir()) == sorted(
        Path(row.package).name for row in written
    )
    for path in tmp_path.iterdir():
        with zipfile.ZipFile(path) as package:
            for resource in json.loads(package.read("datapackage.json"))["resources"]:
                assert (
                    resource["hash"]
                    == "sha256:"
                    + hashlib.sha256(package.read(resource["path"])).hexdigest()
                )
            assert gzip.decompress(package.read("archive/data.warc.gz")).startswith(
                b"WARC/1.1\r\n"
            )

    archive = WebArchive(spark, str(tmp_path))
    resolved_df = resolve_revisits(
        archive.records(), html=F.col("payload").cast("string")
    )
    assert to_multiset(
        resolved_df.select(F.col("page_id").cast("long"), "url", "html")
    ) == to_multiset(pages)
    assert to_multiset(resolved_df.select("record_type", "refers_to")) == {
        ("response", None): 61,
        ("revisit", "87"): 29,
    }
    assert to_multiset(
        archive.records(archive.index.filter("url_key = 'org,example)/5'")).select(
            "page_id"
        )
    ) == to_multiset([("5",)])


def test_single_package_is_read_across_multiple_partitions(spark, tmp_path):
    pages_df = spark.range(7000, numPartitions=1).selectExpr(
        "id AS page_id", "string(id) AS url", "string(id) AS html"
    )
    assert write_packages(pages_df, str(tmp_path)).count() == 1
    partition_counts = (
        WebArchive(spark, str(tmp_path))
        .records()
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert (
        sum(count for _, count in partition_counts) == 7000
        and max(count for _, count in partition_counts) < 2000
    )


def test_commit_is_idempotent_and_failed_write_leaves_no_packages(spark, tmp_path):
    (tmp_path / "staging").mkdir()
    (tmp_path / "staging" / "a").write_text("whole")
    for _ in range(2):
        assert (
            len(
                list(
                    archive_writer._commit_packages(
                        f"{tmp_path}/staging", str(tmp_path), iter([("a", 1, 5)])
                    )
                )
            )
            == 1
        )
    assert (tmp_path / "a").read_text() == "whole"

    failing_df = spark.range(9).selectExpr(
        "id AS page_id", "'' AS html", "if(id < 8, '', raise_error('made up')) AS url"
    )
    with pytest.raises(Exception, match="made up"):
        write_packages(failing_df, str(tmp_path / "packages"))
    assert not list((tmp_path / "packages").glob("*.wacz"))


def test_handles_edge_case_rows(spark, tmp_path):
    below_min = "é" * 499 + "x"
    at_min = "é" * 500
    huge = "𝛌" * 2_000_000
    payloads = [
        (1, None, None),
        (2, "", None),
        (3, below_min, None),
        (4, below_min, None),
        (5, at_min, 7),
        (None, at_min, 7),
    ]
    payloads += [
        (7, at_min, None),
        (7, at_min, None),
        (7, at_min, 7),
        (8, huge, 9),
        (9, huge, None),
    ]
    urls = [
        None,
        "",
        "a b\r\nWARC-Type: revisit",
        "<ü>",
        "x" * 100_000,
        None,
        "b",
        "b",
        "a",
        "c",
        None,
    ]
    pages_df = create_documents_df(
        spark,
        [(page_id, url, html) for (page_id, html, _), url in zip(payloads, urls)],
        SCHEMA,
    )
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    encoded = [
        (page_id, (html or "").encode(), refers_to)
        for page_id, html, refers_to in payloads
    ]
    expected = [
        (
            page_id,
            len(data),
            hashlib.sha1(data).hexdigest(),
            "revisit" if refers_to else "response",
            refers_to,
        )
        for page_id, data, refers_to in encoded
    ]
    assert to_multiset(queries.archived_pages(spark, str(tmp_path))) == to_multiset(
        expected
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    create_documents_df(spark, [], SCHEMA).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert queries.archived_pages(spark, str(tmp_path)).count() == 0


def test_archived_pages_matches_reference_sql(spark, sample_dir, sample_database):
    expected = sample_database.sql(ARCHIVED_PAGES_SQL)
    result_df = queries.archived_pages(spark, sample_dir)
    assert result_df.columns == expected.columns and to_multiset(
        result_df
    ) == to_multiset(expected.fetchall())
