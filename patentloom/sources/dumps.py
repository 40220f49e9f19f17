"""Parallel reader for TSV files with newlines inside quoted fields.

Spark's CSV reader processes a multiline file in a single task. This module instead reads it in ordinary splits and
packs the lines into chunks. The first scan computes whether each chunk ends inside quotes, for both possible start
states. A window over those two flags alone resolves the actual quote state at every chunk boundary. A second scan then
processes each chunk in the task that read it: only the chunk summaries and the chunks that share a record are shuffled.
"""

import sys
from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patentloom.functions import tsv
from patentloom.operators.joins import broadcast_if_small, skew_join
from patentloom.session import default_settings
from patentloom.sources.layouts import Source
from patentloom.sources.tsv import load
from patentloom.storage.scratch import Snapshot

LINES_PER_CHUNK = 16_384
BYTES_PER_CHUNK = 1 << 20
_CHUNK_KEY = ["file_name", "chunk"]
_CHUNK_SCHEMA = (
    "file_name string, offset long, split_bytes long, part long, text binary"
)
_MIN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"


def _runs(*columns: np.ndarray) -> Iterator[tuple[int, int]]:
    """Return the start and end index of each run of consecutive rows that are equal in all columns."""
    changes = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return pairwise([0, *(np.flatnonzero(changes) + 1).tolist(), len(columns[0])])


def _iter_chunk_fragments(
    batches: Iterator[pa.RecordBatch], max_lines: int, max_bytes: int
) -> Iterator[tuple[tuple, bytes]]:
    """Yield consecutive lines with their chunk key, which depends on their position in the split, not on batching."""
    split, lines_read, bytes_read = None, 0, 0
    for batch in filter(len, batches):
        for start, end in _runs(
            batch["file_name"].dictionary_encode().indices.to_numpy(),
            batch["offset"].to_numpy(),
        ):
            current_split = tuple(
                batch[name][start].as_py()
                for name in ("file_name", "offset", "split_bytes")
            )
            if current_split != split:
                split = current_split
                lines_read = 0
                bytes_read = 0
            lines = batch["line"][start:end]
            sizes = pc.binary_length(lines).to_numpy()
            byte_offsets = bytes_read + np.cumsum(sizes, dtype=np.int64) - sizes
            part_ids = (
                lines_read + np.arange(len(lines))
            ) // max_lines + byte_offsets // max_bytes
            lines_read = lines_read + len(lines)
            bytes_read = bytes_read + int(sizes.sum())
            for first, last in _runs(part_ids):
                joined = pc.binary_join(
                    pa.ListArray.from_arrays([first, last], lines),
                    pa.scalar(b"", lines.type),
                )
                yield (*split, int(part_ids[first])), joined[0].as_py()


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Recursively read the lines of the files at ``path`` into ``value``. Only LF is treated as a line separator."""
    return spark.read.text(path, lineSep="\n", recursiveFileLookup=True)


def _read_chunks(raw_lines: DataFrame, max_lines: int, max_bytes: int) -> DataFrame:
    """Pack consecutive lines into chunks without a shuffle. ``chunk`` is the sort key within each file."""
    lines = raw_lines.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("offset"),
        F.col("_metadata.file_block_length").alias("split_bytes"),
        F.concat("value", F.lit("\n")).cast("binary").alias("line"),
    )

    def pack_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, fragments in groupby(
            _iter_chunk_fragments(batches, max_lines, max_bytes), itemgetter(0)
        ):
            row = [*key, b"".join(fragment for _, fragment in fragments)]
            yield pa.record_batch(
                [[value] for value in row],
                ["file_name", "offset", "split_bytes", "part", "text"],
            )

    return lines.mapInArrow(pack_chunks, _CHUNK_SCHEMA).select(
        "file_name",
        F.struct("offset", "part").alias("chunk"),
        "split_bytes",
        F.col("text").cast("string"),
    )


def _summarise_chunks(chunks: DataFrame) -> DataFrame:
    """Compute a compact summary of each chunk independently. Only a file's first split can contain its header."""
    text = F.col("text")
    is_blank = text.rlike(r"\A(?:\r?\n)*+\z")
    return chunks.select(
        *_CHUNK_KEY,
        "split_bytes",
        is_blank.alias("is_blank"),
        tsv.ends_in_quotes(text).alias("open_from_outside"),
        tsv.ends_in_quotes(text, starts_in_quotes=True).alias("open_from_inside"),
        F.length(tsv.extract_record_continuation(text)).alias("rest"),
        F.when((F.col("chunk.offset") == 0) & ~is_blank, tsv.header(text)).alias(
            "first_record"
        ),
    )


def _resolve_boundaries(summaries: DataFrame) -> DataFrame:
    """Resolve each chunk's start and end quote state and attach its file's header.

    ``spill`` is the number of leading characters that complete an earlier record, or null if that record spans
    the whole chunk. ``closes_in`` is the later chunk that completes a record left open at the end.
    """
    file_window = Window.partitionBy("file_name").orderBy("chunk")
    cumulative = file_window.rowsBetween(Window.unboundedPreceding, 0)
    following = (
        Window.partitionBy("file_name")
        .orderBy(F.desc("chunk"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    # A chunk either resets the quote state regardless of its start state, preserves it, or flips it. So the state
    # after a chunk is the state at the last reset, flipped once for every flipping chunk since.
    from_outside = F.col("open_from_outside")
    from_inside = F.col("open_from_inside")
    odd_flips = F.count_if(from_outside & ~from_inside).over(cumulative) % 2 == 1
    last_reset = F.last(
        F.when(from_outside == from_inside, from_outside != F.col("odd_flips")),
        ignorenulls=True,
    ).over(cumulative)
    ends_open = F.coalesce(last_reset, F.lit(False)) != F.col("odd_flips")
    continuation_len = F.when(
        F.lag("ends_open", 1, False).over(file_window), F.nullif("rest", F.lit(0))
    ).otherwise(0)
    closing_chunk = F.last(
        F.when(F.col("spill").isNotNull(), F.col("chunk")), ignorenulls=True
    ).over(following)
    return (
        summaries.withColumns(
            {
                "odd_flips": odd_flips,
                "filled": F.count_if(~F.col("is_blank")).over(cumulative),
            }
        )
        .filter(F.col("filled") > 0)
        .withColumn("ends_open", ends_open)
        .select(
            *_CHUNK_KEY,
            "split_bytes",
            "ends_open",
            continuation_len.alias("spill"),
            F.coalesce(F.first("first_record").over(cumulative), F.array()).alias(
                "header"
            ),
            (F.row_number().over(file_window) == 1).alias("has_header"),
        )
        .withColumn("closes_in", F.when(F.col("ends_open"), closing_chunk))
    )


def _has_partial_record() -> Column:
    return F.col("ends_open") | ~F.col("spill").eqNullSafe(0)


def _scan_boundaries(chunks: DataFrame) -> Snapshot:
    """Eagerly compute chunk boundaries, keeping only each file's first chunk and the few with partial records."""
    return Snapshot(
        _resolve_boundaries(_summarise_chunks(chunks)).filter(
            F.col("has_header") | _has_partial_record()
        ),
        names=F.coalesce(
            F.sum(F.when(F.col("has_header"), F.size("header") + 1)), F.lit(0)
        ),
        cuts=F.count_if(_has_partial_record()),
        straddling=F.count("closes_in"),
        headless=F.count_if(F.col("has_header") & (F.size("header") == 0)),
    )


def _with_boundaries(chunks: DataFrame, boundaries: Snapshot) -> DataFrame:
    """Join the columns from :func:`_resolve_boundaries` onto the chunks."""
    headers = boundaries.rows.filter("has_header").selectExpr(
        "file_name", "header", "chunk AS head", "split_bytes AS seen"
    )
    partial_chunks = boundaries.rows.filter(_has_partial_record()).select(
        *_CHUNK_KEY, "ends_open", "spill", "closes_in"
    )
    same_splits = (F.col("chunk.offset") != F.col("head.offset")) | (
        F.col("split_bytes") == F.col("seen")
    )
    split_error = F.raise_error(
        F.concat(
            "file_name", F.lit(" or the size of its splits changed while it was read.")
        )
    )
    return (
        skew_join(
            chunks,
            broadcast_if_small(headers, boundaries.figures["names"]),
            "file_name",
        )
        .join(
            broadcast_if_small(partial_chunks, boundaries.figures["cuts"]),
            _CHUNK_KEY,
            "left",
        )
        .filter(F.col("chunk") >= F.col("head"))
        .withColumns(
            {
                "has_header": F.when(
                    same_splits, F.col("chunk") == F.col("head")
                ).otherwise(split_error),
                "spill": F.when(F.isnull("ends_open"), 0).otherwise(F.col("spill")),
                "ends_open": F.coalesce("ends_open", F.lit(False)),
            }
        )
    )


def _reassemble_records(chunks: DataFrame, boundaries: Snapshot) -> DataFrame:
    annotated = _with_boundaries(chunks, boundaries)
    continuation_len = F.col("spill")
    closes_in = F.col("closes_in")
    remaining_text = F.substr(
        F.col("text"), F.coalesce(continuation_len, F.lit(0)) + 1
    ).alias("text")
    complete = annotated.filter(
        closes_in.isNull() & continuation_len.isNotNull()
    ).select(
        "file_name",
        remaining_text,
        "header",
        "has_header",
        F.col("ends_open").alias("open_quote"),
    )
    if not boundaries.figures["straddling"]:
        return complete

    opening = F.struct(closes_in.alias("meets_in"), remaining_text, "has_header")
    closing = F.struct(
        F.col("chunk").alias("meets_in"),
        F.left(F.col("text"), continuation_len).alias("text"),
        F.lit(False).alias("has_header"),
    )
    fragments = F.array_compact(
        F.array(
            F.when(closes_in.isNotNull(), opening),
            F.when(continuation_len > 0, closing),
        )
    )
    reassembled = (
        annotated.filter(closes_in.isNotNull() | (continuation_len > 0))
        .select(*_CHUNK_KEY, "header", F.inline(fragments))
        .groupBy("file_name", "header", "meets_in")
        .agg(
            F.array_join(
                F.sort_array(F.collect_list(F.struct("chunk", "text")))["text"], ""
            ).alias("text"),
            F.bool_or("has_header").alias("has_header"),
            F.lit(False).alias("open_quote"),
        )
    )
    return complete.unionByName(reassembled.drop("meets_in"))


def _build_texts(chunks: DataFrame, boundaries: Snapshot) -> DataFrame:
    texts = _reassemble_records(chunks, boundaries)
    if not (num_missing := boundaries.figures["headless"]):
        return texts
    # If no chunk summary captured a file's complete header, parse it from the first reassembled text.
    first_texts = texts.filter(F.col("has_header") & (F.size("header") == 0))
    headers = broadcast_if_small(
        first_texts.select("file_name", tsv.header(F.col("text")).alias("late")),
        num_missing,
    )
    return (
        skew_join(texts, headers, "file_name", "left")
        .withColumn("header", F.coalesce("late", "header"))
        .drop("late")
    )


def chunks_to_texts(chunks: DataFrame) -> DataFrame:
    """Build texts from ``file_name, chunk, split_bytes, text`` chunks, split at any newline, even inside quotes."""
    return _build_texts(chunks, _scan_boundaries(chunks))


def read_dump_texts(
    spark: SparkSession,
    path: str | list[str],
    lines_per_chunk: int = LINES_PER_CHUNK,
    bytes_per_chunk: int = BYTES_PER_CHUNK,
) -> DataFrame:
    """Read the texts (see :mod:`patentloom.sources.tsv`) of a dump: a file, a folder or a list of files."""
    chunks = _read_chunks(read_lines(spark, path), lines_per_chunk, bytes_per_chunk)
    return _build_texts(chunks, _scan_boundaries(chunks))


def load_in_chunks(
    spark: SparkSession, source: Source, path: str | list[str], chosen: Column | bool
) -> Snapshot:
    """Validate and parse the files matching the ``chosen`` filter, as :func:`patentloom.sources.tsv.load` does."""
    chunks = _read_chunks(
        read_lines(spark, path).filter(F.lit(chosen)), LINES_PER_CHUNK, BYTES_PER_CHUNK
    )
    # Pin this setting: its default varies with the available executors, so two scans could split a file differently.
    with default_settings(
        spark, {_MIN_PARTITIONS_KEY: str(spark.sparkContext.defaultParallelism)}
    ):
        boundaries = _scan_boundaries(chunks)
        try:
            return load(
                _build_texts(chunks, boundaries), source.fields, source.strictness
            )
        finally:
            boundaries.release()


def read_dump_columns(spark: SparkSession, path: str) -> list[str]:
    """Return the column names from the header of a dump's first file, reading only its first lines."""
    lines = spark.read.text(path, recursiveFileLookup=True)
    first_line = (
        lines.filter(F.col("value") != "").select(tsv.header(F.col("value"))).first()
    )
    return first_line[0] if first_line else []


# Pickle this module's functions by value so the executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
