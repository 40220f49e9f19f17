"""Write web pages as WACZ packages: uncompressed ZIP files that contain a WARC file and its index."""

import base64
import hashlib
import json
import re
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

from pyarrow.fs import FileType
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patentloom.llm import warc
from patentloom.llm.frames import Stored, resolve_filesystem, map_rows, sparse_left_join
from patentloom.storage import files

_ARCHIVE, _INDEX = "data.warc.gz", "index.cdx.gz"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_UNSAFE_HEADER_CHARS = re.compile(r"[^!-;=?-~]+")
_COMPRESSION_LEVEL = 3

# Each package's index is sorted in memory and split into blocks that separate tasks can read.
_INDEX_BYTES_PER_PACKAGE = 32 << 20
_LINES_PER_BLOCK = 3000


def _build_capture_ids(
    date: str, digest: str, page_id: int | None, url: str | None
) -> tuple[str, str]:
    """Return a capture's target URI and record ID.

    Both are deterministic, so a revisit record can reference its response record without reading it.
    """
    target = _UNSAFE_HEADER_CHARS.sub(
        lambda match: quote(match[0]), url or "about:blank"
    )
    return (
        target,
        f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date} {digest} {page_id} {target}').urn}>",
    )


def _build_records(
    date: str, pages: Iterator[tuple]
) -> Iterator[tuple[bytes, str, dict]]:
    """Yield the compressed WARC record, target URI and index fields for each page."""
    for page_id, url, payload, size, digest, original in pages:
        digest = "sha1:" + base64.b32encode(digest).decode()
        target, record_id = _build_capture_ids(date, digest, page_id, url)
        fields = {
            "WARC-Type": "revisit" if original else "response",
            "WARC-Record-ID": record_id,
            "WARC-Date": date,
            "WARC-Target-URI": target,
            "WARC-Page-ID": page_id,
            "WARC-Payload-Digest": digest,
            "Content-Type": "application/http; msgtype=response",
        }
        if original:
            fields["WARC-Refers-To-Target-URI"], fields["WARC-Refers-To"] = (
                _build_capture_ids(date, digest, **original)
            )
            fields |= {"WARC-Refers-To-Date": date, "WARC-Profile": _REVISIT_PROFILE}
        record = warc.serialise_record(fields, _HTTP_HEAD % size + (payload or b""))
        index_fields = {
            "mime": "warc/revisit" if original else "text/html",
            "status": 200,
            "digest": digest,
        }
        yield zlib.compress(
            record, _COMPRESSION_LEVEL, warc.GZIP_WBITS
        ), target, index_fields


class _PackageWriter:
    """Writer for a single WACZ package."""

    def __init__(self, archive: zipfile.ZipFile, date: str):
        self._archive, self._date = archive, date
        self._resources: list[dict] = []
        self._index: list[str] = []
        self.targets: list[str] = []

    def fill(self, records: Iterator[tuple[bytes, str, dict]], max_bytes: int) -> None:
        """Write records until ``max_bytes`` or the index size limit is reached, then add the index and metadata."""
        self._add(f"archive/{_ARCHIVE}", self._take(records, max_bytes))
        self._add_index()
        pages = ({"url": target, "ts": self._date} for target in self.targets)
        lines = map(
            json.dumps,
            chain(
                [{"format": "json-pages-1.0", "id": "pages", "title": "All Pages"}],
                pages,
            ),
        )
        self._add("pages/pages.jsonl", [_encode_lines(lines)])
        manifest = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": self._resources,
        }
        self._archive.writestr("datapackage.json", json.dumps(manifest))

    def _take(
        self, records: Iterator[tuple[bytes, str, dict]], max_bytes: int
    ) -> Iterator[bytes]:
        offset = index_bytes = 0
        for record, target, index_fields in records:
            line = warc.format_cdxj_line(
                target,
                self._date,
                **index_fields,
                filename=_ARCHIVE,
                offset=offset,
                length=len(record),
            )
            self._index.append(line)
            self.targets.append(target)
            offset = offset + len(record)
            index_bytes = index_bytes + len(line)
            yield record
            if offset >= max_bytes or index_bytes >= _INDEX_BYTES_PER_PACKAGE:
                return

    def _add_index(self) -> None:
        self._index.sort()
        blocks, offset = [], 0
        block_index = [
            f"!meta 0 {json.dumps({'format': 'cdxj-gzip-1.0', 'filename': _INDEX})}"
        ]
        for start in range(0, len(self._index), _LINES_PER_BLOCK):
            lines = self._index[start : start + _LINES_PER_BLOCK]
            blocks.append(
                zlib.compress(_encode_lines(lines), _COMPRESSION_LEVEL, warc.GZIP_WBITS)
            )
            key, timestamp, _ = lines[0].split(" ", 2)
            block_index.append(
                f"{key} {timestamp} {json.dumps({'offset': offset, 'length': len(blocks[-1])})}"
            )
            offset += len(blocks[-1])
        self._add(f"indexes/{_INDEX}", blocks)
        self._add("indexes/index.idx", [_encode_lines(block_index)])

    def _add(self, path: str, chunks: Iterable[bytes]) -> None:
        digest, size = hashlib.sha256(), 0
        with self._archive.open(path, "w", force_zip64=True) as member:
            for chunk in chunks:
                digest.update(chunk)
                size += member.write(chunk)
        name = path.rpartition("/")[2]
        self._resources.append(
            {
                "name": name,
                "path": path,
                "hash": f"sha256:{digest.hexdigest()}",
                "bytes": size,
            }
        )


def _encode_lines(lines: Iterable[str]) -> bytes:
    return "".join(f"{line}\n" for line in lines).encode()


def _write(
    staging: str, date: str, package_bytes: int, pages: Iterator[tuple]
) -> Iterator[tuple]:
    """Write packages to the staging folder, using unique names to avoid collisions between task attempts."""
    filesystem, staging_dir = resolve_filesystem(staging)
    records = _build_records(date, pages)
    for first_record in records:
        name = f"{uuid.uuid4().hex}.wacz"
        with (
            filesystem.open_output_stream(
                f"{staging_dir}/{name}", buffer_size=1 << 20
            ) as stream,
            zipfile.ZipFile(stream, "w") as archive,
        ):
            writer = _PackageWriter(archive, date)
            writer.fill(chain([first_record], records), package_bytes)
        yield name, len(writer.targets), filesystem.get_file_info(
            f"{staging_dir}/{name}"
        ).size


def _commit_packages(
    staging: str, target: str, written: Iterator[tuple]
) -> Iterator[tuple]:
    """Move packages from task attempts that Spark accepted to ``target``. Retries skip packages already moved."""
    (filesystem, staging_dir), target_dir = (
        resolve_filesystem(staging),
        resolve_filesystem(target)[1],
    )
    for name, *stats in written:
        if filesystem.get_file_info(f"{target_dir}/{name}").type == FileType.NotFound:
            filesystem.move(f"{staging_dir}/{name}", f"{target_dir}/{name}")
        yield f"{target}/{name}", *stats


def write_packages(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    package_bytes: int = 1 << 30,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Append packages to ``folder`` with one record per ``page_id, url, html`` row; return ``package, records, bytes``.

    The payload is the UTF-8 encoded HTML (empty for null) and is held in memory on one worker regardless of size.
    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the highest ``page_id``, then
    ``url``, is written as a response record and the others as revisit records that reference it. Null IDs sort lowest,
    and rows that match on all three columns produce identical records. A null or empty URL becomes ``about:blank``,
    and characters that are unsafe in a header are percent-encoded. Other columns are ignored, and empty input produces
    no packages.
    """
    spark = pages.sparkSession
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    df = pages.selectExpr(
        "bigint(page_id)",
        "string(url)",
        "binary(coalesce(string(html), '')) AS payload",
    )
    df = df.selectExpr("*", "length(payload) AS size", "unhex(sha1(payload)) AS digest")
    capture_key = F.struct("page_id", "url")
    by_digest = df.filter(F.col("size") >= min_revisit_bytes).groupBy("digest")
    duplicates_df = by_digest.agg(
        F.max(capture_key).alias("original"), F.count("*").alias("pages")
    ).filter("pages > 1")

    staging = files.ManagedFolder(spark, folder, "_writing")
    staging_uri = files.to_uri(spark, staging.path)
    target_uri = files.to_uri(spark, folder)
    try:
        with Stored(duplicates_df.drop("pages")) as originals:
            original = F.when(F.col("original") != capture_key, F.col("original"))
            payload = F.when(original.isNull(), F.col("payload"))
            records_df = sparse_left_join(df, originals, "digest").select(
                "page_id", "url", payload, "size", "digest", original
            )
            write_fn = partial(_write, staging_uri, date, package_bytes)
            written = Stored(
                map_rows(records_df, write_fn, "name string, records long, bytes long")
            )
        with written:
            commit_fn = partial(_commit_packages, staging_uri, target_uri)
            return Stored(
                map_rows(
                    written.rows, commit_fn, "package string, records long, bytes long"
                )
            ).rows
    finally:
        staging.remove()
