"""Reader for ZIP-packaged web archives, such as WACZ, that does not require extracting them.

Reading has three stages, each repartitioned separately: list members and index blocks from the ZIP directories, parse
the indexes to locate each record, and fetch the records by byte range. This lets many tasks read one large package in
parallel, and filtering the index limits which records are fetched.
"""

import json
import re
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patentloom.errors import SourceError
from patentloom.llm import warc
from patentloom.llm.frames import (
    Stored,
    resolve_filesystem,
    map_rows,
    prefilter_by_keys,
)
from patentloom.llm.zip_directory import (
    DEFLATED,
    STORED,
    CorruptArchiveError,
    ZipMember,
    RangeReader,
    members,
)
from patentloom.operators.joins import skew_join, repartition_by_keys, union_all

_FILE_ROLE_PATTERNS = {
    "archive": re.compile(r".*\.warc(\.gz)?"),
    "index": re.compile(r".*\.cdxj?(\.gz)?"),
    "guide": re.compile(r".*\.idx"),
}
_CHUNK_BYTES = 1 << 16
# Records at most _GAP_BYTES apart are coalesced into one request of up to roughly _REQUEST_BYTES.
_REQUEST_BYTES, _GAP_BYTES = 4 << 20, 16 << 10

_INDEX_ENTRY_SCHEMA = "url string, mime string, status string, digest string, filename string, offset string, length string"
_PARTS_SCHEMA = "package string, role string, name string, method int, start long, size long, problem string"
_RECORDS_SCHEMA = (
    "package string, start long, problem string, record_type string, record_id string, url string, date string, "
    "page_id string, stated_digest string, refers_to_id string, status int, content_type string, "
    "content_encoding string, payload binary"
)


@contextmanager
def _open_package(package: str) -> Iterator[tuple[RangeReader, int]]:
    filesystem, path = resolve_filesystem(package)
    with filesystem.open_input_file(path) as file:
        yield lambda start, size: file.read_at(size, start), file.size()


def _read_chunks(read: RangeReader, start: int, size: int) -> Iterator[bytes]:
    for offset in range(0, size, _REQUEST_BYTES):
        data = read(start + offset, min(_REQUEST_BYTES, size - offset))
        yield from (
            data[pos : pos + _CHUNK_BYTES] for pos in range(0, len(data), _CHUNK_BYTES)
        )


def _read_index_range(
    read: RangeReader, name: str, method: int, start: int, size: int
) -> Iterator[str]:
    """Yield the lines in a byte range of an index, skipping blank lines and ``!meta`` lines."""
    chunks = _read_chunks(read, start, size)
    remainder = b""
    chunks = warc.inflate(chunks, -zlib.MAX_WBITS) if method == DEFLATED else chunks
    chunks = warc.inflate(chunks, warc.GZIP_WBITS) if name.endswith(".gz") else chunks
    for chunk in chain(chunks, [b"\n"]):
        *lines, remainder = (remainder + chunk).split(b"\n")
        yield from (
            line.decode(errors="replace")
            for line in lines
            if line.strip() and not line.startswith(b"!meta ")
        )


def _iter_index_blocks(
    read: RangeReader,
    index: ZipMember,
    secondary_index: ZipMember | None,
    block_bytes: int,
) -> Iterator[tuple[int, int]]:
    """Yield independently readable byte ranges of an index, split by its secondary index or at line boundaries."""
    start = index.data_offset(read)
    if index.method == STORED and not index.name.endswith(".gz"):
        end = start + index.size
        while start < end:
            block_end = min(start + block_bytes, end)
            while (
                lookahead := read(block_end, min(_CHUNK_BYTES, end - block_end))
            ) and b"\n" not in lookahead:
                block_end += len(lookahead)
            block_end += lookahead.find(b"\n") + 1
            yield start, block_end - start
            start = block_end
    elif index.method == STORED and secondary_index:
        for line in _read_index_range(
            read,
            secondary_index.name,
            secondary_index.method,
            secondary_index.data_offset(read),
            secondary_index.size,
        ):
            block = json.loads(line.split(" ", 2)[-1])
            yield start + int(block["offset"]), int(block["length"])
    else:
        yield start, index.size


def _list_package_parts(
    read: RangeReader, file_size: int, block_bytes: int
) -> Iterator[tuple]:
    """Yield ``role, name, method, start, size`` for each WARC file and index block in a package."""
    members_by_role = {"index": {}, "guide": {}}
    for member in members(read, file_size):
        if not (
            role := next(
                (
                    role
                    for role, pattern in _FILE_ROLE_PATTERNS.items()
                    if pattern.fullmatch(member.name)
                ),
                None,
            )
        ):
            continue
        if member.encrypted or member.method not in (
            (STORED,) if role == "archive" else (STORED, DEFLATED)
        ):
            raise CorruptArchiveError(
                f"{member.name} is encrypted or packed so that it cannot be read by range"
            )
        if role == "archive":
            yield role, member.name, member.method, member.data_offset(
                read
            ), member.size
        else:
            members_by_role[role][member.name] = member
    for name, index in members_by_role["index"].items():
        for block in _iter_index_blocks(
            read,
            index,
            members_by_role["guide"].get(name.rpartition(".cdx")[0] + ".idx"),
            block_bytes,
        ):
            yield "index", name, index.method, *block


def _parts(block_bytes: int, packages: Iterator[tuple]) -> Iterator[tuple]:
    for (package,) in packages:
        with _open_package(package) as (read, file_size):
            try:
                yield from (
                    (package, *part, None)
                    for part in _list_package_parts(read, file_size, block_bytes)
                )
            except (ValueError, KeyError, zlib.error) as error:
                yield package, None, None, None, None, None, str(error)


def _build_index_lines(
    read: RangeReader, name: str, start: int, size: int
) -> Iterator[str]:
    offset = 0
    for data in warc.split_records(_read_chunks(read, start, size)):
        record = warc.Record.parse(data)
        if record.url and record.fields.get("warc-type") in (
            "response",
            "revisit",
            "resource",
        ):
            metadata = {
                "status": record.status,
                "digest": record.fields.get("warc-payload-digest"),
            }
            location = {"filename": name, "offset": offset, "length": len(data)}
            yield warc.format_cdxj_line(
                record.url, record.fields.get("warc-date", "0"), **metadata, **location
            )
        offset += len(data)


def _read_index_lines(parts: Iterator[tuple]) -> Iterator[tuple]:
    """Yield index lines for each part, reading them from index blocks or generating them by scanning WARC files."""
    for package, role, name, method, start, size in parts:
        with _open_package(package) as (read, _):
            scan = (
                partial(_read_index_range, read, name, method)
                if role == "index"
                else partial(_build_index_lines, read, name)
            )
            try:
                yield from ((package, line, None) for line in scan(start, size))
            except (CorruptArchiveError, zlib.error) as error:
                yield package, None, f"{name}: {error}"


def _coalesce_ranges(
    ranges: Iterable[tuple[int, int]],
) -> Iterator[list[tuple[int, int]]]:
    """Group sorted ``(start, end)`` byte ranges into batches of nearby ranges, one batch per request."""
    batch = []
    for start, end in ranges:
        if batch and (
            start - batch[-1][1] > _GAP_BYTES or end - batch[0][0] > _REQUEST_BYTES
        ):
            yield batch
            batch = []
        batch.append((start, end))
    if batch:
        yield batch


def _parse_record(data: bytes) -> tuple:
    error_message = None
    try:
        record = warc.Record.parse(data)
    except (CorruptArchiveError, zlib.error) as error:
        record, error_message = warc.Record({}, None, {}, None), str(error)
    get_warc_header = record.fields.get
    get_http_header = record.http_fields.get
    return (
        *(
            error_message,
            get_warc_header("warc-type"),
            get_warc_header("warc-record-id"),
            record.url,
            get_warc_header("warc-date"),
            get_warc_header("warc-page-id"),
        ),
        *(
            get_warc_header("warc-payload-digest"),
            get_warc_header("warc-refers-to"),
            record.status,
        ),
        *(
            get_http_header("content-type", get_warc_header("content-type")),
            get_http_header("content-encoding"),
            record.payload,
        ),
    )


def _fetch_records(places: Iterator[tuple]) -> Iterator[tuple]:
    for package, locations in groupby(places, itemgetter(0)):
        with _open_package(package) as (read, _):
            for batch in _coalesce_ranges(
                (start, start + length) for _, start, length in locations
            ):
                batch_start = batch[0][0]
                data = read(batch_start, max(end for _, end in batch) - batch_start)
                for start, end in batch:
                    yield package, start, *_parse_record(
                        data[start - batch_start : end - batch_start]
                    )


def _base_name(path: Column | str) -> Column:
    return F.substring_index(path, "/", -1).alias("archive")


class WebArchive:
    """Reads the ``.wacz`` and ``.zip`` packages in a directory tree. Executors open them through pyarrow.

    WARC files may be uncompressed or gzipped per record, but must be stored without ZIP compression. CDXJ indexes may
    be compressed or uncompressed. An unindexed WARC file is scanned once, by a single task. A corrupt ZIP directory or
    index raises :class:`SourceError`; with ``skip_damaged``, the package is listed in ``problems`` instead and its
    valid parts are still read. An empty directory produces no records.

    ``index`` has the columns ``package, archive, url_key, timestamp, url, mime, status, digest``, plus the ``start``
    offset and ``length`` of the record within the package.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        skip_damaged: bool = False,
        block_bytes: int = 1 << 20,
    ):
        reader = spark.read.format("binaryFile").options(
            pathGlobFilter="*.{wacz,zip}", recursiveFileLookup=True
        )
        packages = repartition_by_keys(
            reader.load(source_dir).select(
                F.col("_metadata.file_path").alias("package")
            ),
            "package",
        )
        parts = Stored(
            map_rows(packages, partial(_parts, block_bytes), _PARTS_SCHEMA)
        ).rows
        self._archives = parts.filter("role = 'archive'").select(
            "*", _base_name("name")
        )

        index_entries = self._entries(parts.filter("role = 'index'"))
        indexed_archives_df = index_entries.rows.select("package", "archive").distinct()
        with Stored(
            self._archives.join(
                indexed_archives_df, ["package", "archive"], "left_anti"
            )
        ) as unindexed:
            entry_frames = (
                [index_entries, self._entries(unindexed.rows)]
                if unindexed.count
                else [index_entries]
            )
        entries_df = union_all(frame.rows for frame in entry_frames)
        self._bytes = sum(frame.figures["bytes"] or 0 for frame in entry_frames)
        self.index = entries_df.filter(F.isnull("problem")).drop("problem")
        self.problems = union_all(
            df.select("package", "problem") for df in (parts, entries_df)
        ).dropna()
        if not skip_damaged and (
            first_error := self.problems.orderBy("package", "problem").first()
        ):
            raise SourceError(
                f"{first_error['package']} is damaged: {first_error['problem']}."
            )

    def _entries(self, parts: DataFrame) -> Stored:
        blocks_df = repartition_by_keys(parts, "package", "start").select(
            "package", "role", "name", "method", "start", "size"
        )
        lines_df = map_rows(
            blocks_df, _read_index_lines, "package string, line string, problem string"
        )
        url_key, timestamp, metadata_json = (
            F.get(F.split("line", " ", 3), i) for i in range(3)
        )
        split_df = lines_df.withColumns(
            {
                "url_key": url_key,
                "timestamp": timestamp,
                "facts": F.from_json(metadata_json, _INDEX_ENTRY_SCHEMA),
            }
        )
        parsed_df = split_df.select("*", "facts.*", _base_name("facts.filename"))
        archives_df = self._archives.groupBy("package", "archive").agg(
            *(
                F.when(F.count("*") == 1, F.max(name)).alias(name)
                for name in ("start", "size")
            )
        )
        offset, length = (F.col(name).try_cast("long") for name in ("offset", "length"))
        is_in_bounds = (
            (offset >= 0) & (length > 0) & (F.try_add(offset, length) <= F.col("size"))
        )
        entries_df = skew_join(
            parsed_df, archives_df, ["package", "archive"], "left"
        ).select(
            *("package", "archive", "url_key", "timestamp", "url", "mime", "digest"),
            F.col("status").try_cast("int").alias("status"),
            F.try_add("start", offset).alias("start"),
            length.alias("length"),
            F.coalesce(
                "problem",
                F.when(is_in_bounds, None).otherwise(
                    "an index line points at no record"
                ),
            ).alias("problem"),
        )
        return Stored(
            entries_df, bytes=F.sum(F.when(F.isnull("problem"), F.col("length")))
        )

    def records(self, entries_df: DataFrame | None = None) -> DataFrame:
        """Fetch the record fields and ``payload`` for each given row of ``index``, or for all rows by default.

        Each record is loaded in full by a single worker. Unreadable records have ``problem`` set and null fields.
        """
        locations_df = (self.index if entries_df is None else entries_df).select(
            "package", "start", "length"
        )
        num_partitions = int(
            locations_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        split_bytes = min(
            max(self._bytes // (16 * num_partitions), _GAP_BYTES), 4 * _REQUEST_BYTES
        )
        partitioned_df = repartition_by_keys(
            locations_df.withColumn("stretch", F.expr(f"start DIV {split_bytes}")),
            "package",
            "stretch",
        )
        return map_rows(
            partitioned_df.sortWithinPartitions("package", "start").drop("stretch"),
            _fetch_records,
            _RECORDS_SCHEMA,
        )


def resolve_revisits(records_df: DataFrame, **derived_columns: Column) -> DataFrame:
    """Replace ``payload`` with ``derived_columns`` and resolve revisit records to their original responses.

    A revisit inherits the response's derived columns, and its ``page_id`` as ``refers_to``. The join key is the record
    id, or the digest if the revisit references no id. These columns are null if the response is not in ``records_df``.
    """
    derived_df = Stored(records_df.withColumns(derived_columns).drop("payload")).rows
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits_df = (
        derived_df.filter(is_revisit)
        .drop(*derived_columns)
        .withColumn("link", F.coalesce("refers_to_id", "stated_digest"))
    )
    responses_df = derived_df.filter("record_type = 'response'").select(
        F.explode(F.array("record_id", "stated_digest")).alias("link"),
        F.struct(F.col("page_id").alias("refers_to"), *derived_columns).alias(
            "original"
        ),
    )
    candidates_df = prefilter_by_keys(
        responses_df, Stored(revisits_df.select("link").distinct()), "link"
    )
    resolved_df = skew_join(
        revisits_df,
        candidates_df.groupBy("link").agg(F.max("original").alias("original")),
        "link",
        "left",
    )
    return derived_df.filter(~is_revisit).unionByName(
        resolved_df.select("*", "original.*").drop("link", "original"), True
    )
