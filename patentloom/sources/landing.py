"""Write input files to a raw landing folder from the executors.

Each file is written under a hidden temporary name and renamed on completion, so a target path never holds a partial
file, even after an executor is lost or the job is stopped.
"""

import hashlib
import io
import lzma
import sys
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patentloom.errors import SourceError
from patentloom.operators.joins import repartition_by_keys
from patentloom.sources.dumps import BYTES_PER_CHUNK
from patentloom.storage import files
from patentloom.storage.scratch import materialize

ARCHIVE_SUFFIX = ".zip"
_BLOCK_BYTES = 1 << 20
_MAX_NAME_LENGTH = 200
_RECEIPT_SCHEMA = "file_name string, origin string, byte_count bigint, sha256 string"
_RECEIPT_ARROW_SCHEMA = pa.schema(
    {
        "file_name": "string",
        "origin": "string",
        "byte_count": "int64",
        "sha256": "string",
    }
)

# Exceptions that zipfile raises for an archive that is truncated, corrupt, encrypted or missing the member.
_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    KeyError,
    OSError,
    RuntimeError,
    ValueError,
)


class _ArchiveReadError(Exception):
    """Distinguishes archive read errors from write errors, which must fail the task."""


def landed_name(target: str) -> str:
    """Return the target's file name in the raw folder, sanitized to prevent path traversal."""
    name = quote(target, safe=" ")
    if name and not name.startswith(".") and len(name) <= _MAX_NAME_LENGTH:
        return name
    return "%%" + hashlib.sha256(target.encode()).hexdigest()


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _read_blocks(stream: BinaryIO) -> Iterator[bytes]:
    with stream:
        yield from iter(lambda: stream.read(_BLOCK_BYTES), b"")


def _read_member_blocks(archive: BinaryIO, member: str) -> Iterator[bytes]:
    try:
        with archive, zipfile.ZipFile(archive) as zip_file:
            yield from _read_blocks(zip_file.open(member))
    except _ARCHIVE_ERRORS as exc:
        raise _ArchiveReadError from exc


def _read_input_blocks(input_file: dict) -> Iterable[bytes]:
    if input_file["origin"] == "plain":
        return [input_file["payload"] or b""]
    if archive_uri := input_file.get("archive_uri"):
        fs, path = _resolve_filesystem(archive_uri)
        return _read_member_blocks(fs.open_input_file(path), input_file["target"])
    return _read_member_blocks(
        io.BytesIO(input_file["payload"] or b""), input_file["target"]
    )


def _tee_to_file(
    fs: FileSystem, folder: str, path: str, blocks: Iterable[bytes]
) -> Iterator[bytes]:
    """Yield the blocks while writing them to ``path``."""
    temp_path = f"{folder}/.{uuid4().hex}.partial"
    stream = fs.open_output_stream(temp_path, compression=None)
    try:
        with stream:
            for block in blocks:
                stream.write(block)
                yield block
    except BaseException:
        fs.delete_file(temp_path)
        raise
    fs.move(temp_path, path)


def _land_file(fs: FileSystem, folder: str, input_file: dict) -> dict:
    path = f"{folder}/{landed_name(input_file['target'])}"
    if fs.get_file_info(path).type == FileType.File:
        blocks = _read_blocks(fs.open_input_stream(path, compression=None))
    else:
        blocks = _tee_to_file(fs, folder, path, _read_input_blocks(input_file))
    digest, size = hashlib.sha256(), 0
    try:
        for block in blocks:
            digest.update(block)
            size += len(block)
    except _ArchiveReadError:
        return {"file_name": input_file["target"], "origin": "broken"}
    return {
        "file_name": input_file["target"],
        "origin": input_file["origin"],
        "byte_count": size,
        "sha256": digest.hexdigest(),
    }


def _land_all(files_df: DataFrame, raw_dir: str) -> DataFrame:
    raw_uri = files.to_uri(files_df.sparkSession, raw_dir)

    def land_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, folder = _resolve_filesystem(raw_uri)
        fs.create_dir(folder)
        for batch in batches:
            receipts = [
                _land_file(fs, folder, input_file) for input_file in batch.to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(receipts, schema=_RECEIPT_ARROW_SCHEMA)

    return files_df.mapInArrow(land_batches, _RECEIPT_SCHEMA)


def land_files(files_df: DataFrame, raw_dir: str) -> DataFrame:
    """Eagerly land a table of ``file_name``, ``content`` and ``zip_bytes``, returning one receipt row per target.

    An archive ``x.zip`` is unpacked only if the input has no uncompressed ``x``, and existing targets are not
    overwritten. An unreadable archive is reported with origin 'broken' and does not block other files.
    """
    is_archive = F.col("file_name").endswith(ARCHIVE_SUFFIX)
    plain_df = files_df.filter(~is_archive).select(
        F.col("file_name").alias("target"),
        F.lit("plain").alias("origin"),
        F.col("content").cast("binary").alias("payload"),
    )
    archives_df = files_df.filter(is_archive).select(
        F.left(F.col("file_name"), F.length("file_name") - len(ARCHIVE_SUFFIX)).alias(
            "target"
        ),
        F.lit("zip").alias("origin"),
        F.col("zip_bytes").alias("payload"),
    )
    to_unpack_df = archives_df.join(plain_df.select("target"), "target", "left_anti")
    return materialize(_land_all(plain_df.unionByName(to_unpack_df), raw_dir))


def _read_lines_between(stream: BinaryIO, start: int, end: int) -> bytes:
    """Read the complete lines that begin in the byte range ``[start, end)``."""
    with io.BufferedReader(stream) as reader:
        if start:
            reader.seek(start - 1)
            if not reader.readline(end - start).endswith(b"\n"):
                return b""
        text = reader.read(end - reader.tell())
        return text if text.endswith(b"\n") else text + reader.readline()


def read_landed(
    receipts_df: DataFrame, raw_dir: str, bytes_per_chunk: int = BYTES_PER_CHUNK
) -> DataFrame:
    """Read files from :func:`land_files` in parallel, as chunks for :func:`patentloom.sources.dumps.chunks_to_texts`.

    Every file has at least one chunk. A chunk's ``text`` is null if it is invalid UTF-8 or the file is broken. Spark's
    built-in reader is unsuitable because it skips or decompresses files based on their sender-controlled names.
    """
    raw_uri = files.to_uri(receipts_df.sparkSession, raw_dir)

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, folder = _resolve_filesystem(raw_uri)
        for split in (split for batch in batches for split in batch.to_pylist()):
            name = split["file_name"]
            start = split["part"] * bytes_per_chunk
            text = None
            if split["origin"] != "broken":
                stream = fs.open_input_file(f"{folder}/{landed_name(name)}")
                text = _read_lines_between(stream, start, start + bytes_per_chunk)
            yield pa.record_batch(
                {
                    "file_name": [name],
                    "part": [split["part"]],
                    "text": pa.array([text], pa.binary()),
                }
            )

    last_part = F.floor(F.greatest(F.col("byte_count") - 1, F.lit(0)) / bytes_per_chunk)
    splits_df = receipts_df.select(
        "file_name", "origin", F.explode(F.sequence(F.lit(0), last_part)).alias("part")
    )
    chunks_df = repartition_by_keys(splits_df, "file_name", "part").mapInArrow(
        read_batches, "file_name string, part long, text binary"
    )
    return chunks_df.select(
        "file_name",
        F.struct(F.lit(0).alias("offset"), "part").alias("chunk"),
        F.lit(bytes_per_chunk).alias("split_bytes"),
        F.try_validate_utf8(F.col("text").cast("string")).alias("text"),
    )


def unpack_archive(
    spark: SparkSession, archive_path: str, member: str, raw_dir: str
) -> str:
    """Stream one member of a stored archive into ``raw_dir`` and return its path.

    A compressed stream is not splittable, so this runs as a single task; the unpacked file is read in parallel.
    """
    archive_df = spark.range(1, numPartitions=1).select(
        F.lit(member).alias("target"),
        F.lit("zip").alias("origin"),
        F.lit(files.to_uri(spark, archive_path)).alias("archive_uri"),
    )
    if _land_all(archive_df, raw_dir).first()["origin"] == "broken":
        raise SourceError(f"{archive_path} is unreadable or does not hold {member}.")
    return files.join(raw_dir, landed_name(member))


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
