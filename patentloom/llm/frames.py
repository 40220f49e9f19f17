"""DataFrame steps that the text operators share."""

from collections.abc import Callable, Iterator, Sequence
from sys import getsizeof
from typing import Self

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from patentloom.llm.arrays import to_offsets
from patentloom.operators.joins import skew_join
from patentloom.session import default_settings
from patentloom.storage.scratch import Snapshot

Batches = Iterator[pa.RecordBatch]

DOCUMENT_KEY_TYPE = "struct<anonymous: boolean, doc_id: long, text_hash: long>"
MAX_BROADCAST_KEYS = 1_000_000
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 << 20
_SNAPSHOT_WRITE_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


class Stored(Snapshot):
    """A counted snapshot in the shared folder. The shuffle files behind it are freed as soon as it is written.

    As a context manager it gives its space back at the end.
    """

    def __init__(self, rows: DataFrame, **figures: Column):
        with default_settings(rows.sparkSession, _SNAPSHOT_WRITE_CONF):
            super().__init__(rows, count=F.count("*"), **figures)
        self.count: int = self.figures["count"]

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self.release()


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """The file system and path by which a task reaches a location that Spark names."""
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def select_texts(docs: DataFrame) -> DataFrame:
    """Only ``doc_id`` and ``text``, so that no other column can clash with a working name."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def document_key() -> Column:
    """Tells documents apart even where ids repeat or are null, and orders them by id, those without one last."""
    doc_id = F.col("doc_id").cast("long")
    text_hash = F.xxhash64(F.col("text").cast("string"))
    return F.struct(
        doc_id.isNull().alias("anonymous"),
        doc_id.alias("doc_id"),
        text_hash.alias("text_hash"),
    )


def to_keyed_texts(docs: DataFrame) -> DataFrame:
    """``doc``, the :func:`document_key`, and ``text``."""
    return select_texts(docs).select(document_key().alias("doc"), "text")


def digest(text: Column | str) -> Column:
    """The first 128 bits of SHA-256, which stand in for a text wherever only equality matters."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Have Spark hand Python 2 MB at a time, which bounds its memory, unless the session names its own size."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def at_least(size: int, batches: Batches) -> Batches:
    """The batches joined up to ``size`` bytes each, for work that gains from seeing more rows at once."""
    held = []
    for batch in batches:
        held.append(batch)
        if sum(part.nbytes for part in held) >= size:
            joined, held = pa.concat_batches(held), []
            yield joined
    if held:
        yield pa.concat_batches(held)


def row_by_row(batches: Batches) -> Batches:
    """The rows as batches of their own, for rows that are large."""
    return (batch.slice(row, 1) for batch in batches for row in range(batch.num_rows))


def map_batches(
    rows: DataFrame,
    function: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    regroup: Callable[[Batches], Batches] = iter,
) -> DataFrame:
    """Turn every non-empty batch of rows into the columns of ``schema``."""
    limit_arrow_batch_size(rows.sparkSession)
    layout = to_arrow_schema(StructType.fromDDL(schema))

    def mapped(batches: Batches) -> Batches:
        for batch in regroup(batch for batch in batches if batch.num_rows):
            yield pa.RecordBatch.from_arrays(list(function(batch)), schema=layout)
        # Workers are reused, and would carry their greatest need into every later stage.
        pa.default_memory_pool().release_unused()

    mapped.__name__ = getattr(function, "func", function).__name__
    return rows.mapInArrow(mapped, schema)


def map_rows(
    rows: DataFrame, function: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str
) -> DataFrame:
    """Stream a task's rows through a function that keeps state between them. They travel in batches of about 2 MB."""
    limit_arrow_batch_size(rows.sparkSession)
    layout = to_arrow_schema(StructType.fromDDL(schema))

    def as_batch(held: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*zip(*held, strict=True)], schema=layout)

    def mapped(batches: Batches) -> Batches:
        columns = (
            (column.to_pylist() for column in batch.columns) for batch in batches
        )
        held, size = [], 0
        for row in function(
            row for batch in columns for row in zip(*batch, strict=True)
        ):
            held.append(row)
            size += sum(map(getsizeof, row))
            if size >= _BATCH_BYTES:
                yield as_batch(held)
                held, size = [], 0
        if held:
            yield as_batch(held)

    mapped.__name__ = getattr(function, "func", function).__name__
    return rows.mapInArrow(mapped, schema)


def _join_on_key_hash(
    rows: DataFrame, key: Column, listing: DataFrame, how: str
) -> DataFrame:
    hashes = F.broadcast(listing.select(F.xxhash64(*listing.columns).alias("listed")))
    return rows.join(hashes, F.xxhash64(key) == hashes["listed"], how)


def prefilter_by_keys(rows: DataFrame, wanted: Stored, on: str) -> DataFrame:
    """The rows that may join ``wanted``. Up to ``MAX_BROADCAST_KEYS`` of those spare all other rows the shuffle."""
    if wanted.count > MAX_BROADCAST_KEYS:
        return rows
    return _join_on_key_hash(rows, F.col(on), wanted.rows.select(on), "left_semi")


def sparse_left_join(rows: DataFrame, notes: Stored, on: str) -> DataFrame:
    """A left join that shuffles only the rows with a note, if there are at most ``MAX_BROADCAST_KEYS`` notes."""
    joined = skew_join(prefilter_by_keys(rows, notes, on), notes.rows, on, "left")
    if notes.count > MAX_BROADCAST_KEYS:
        return joined
    return joined.unionByName(
        _join_on_key_hash(rows, F.col(on), notes.rows.select(on), "left_anti"),
        allowMissingColumns=True,
    )


def join_document_annotations(docs: DataFrame, notes: Stored) -> DataFrame:
    """``row``, a struct of all columns of a document, beside the notes on its ``doc`` key."""
    return sparse_left_join(
        docs.select(document_key().alias("doc"), F.struct("*").alias("row")),
        notes,
        "doc",
    )


def rewritten(
    text: Column, edits: Column, rewrite: Callable[[str, list], str]
) -> Column:
    """``rewrite(text, edits)``, or the text itself, which then stays out of Python, where the edits are null."""

    @F.arrow_udf("string")
    def rewrite_all(texts: pa.Array, lists: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), lists.to_pylist(), strict=True)
        return pa.array(
            [None if one is None else rewrite(one, own) for one, own in pairs],
            pa.string(),
        )

    return F.coalesce(rewrite_all(F.when(edits.isNotNull(), text), edits), text)


class IndexedFrame(Stored):
    """Stored rows with their ``position`` from 0 in a given order, without bringing them into one task."""

    def __init__(self, rows: DataFrame, *order: Column | str):
        # The generated id holds the partition above bit 33 and the row's place in it below.
        super().__init__(
            rows.orderBy(*order).withColumn("position", F.monotonically_increasing_id())
        )
        placed = self.rows.withColumn("_part", F.shiftright("position", 33))
        sizes = placed.groupBy("_part").count().toArrow().sort_by("_part")
        shifts = to_offsets(sizes["count"].to_numpy())[:-1] - (
            sizes["_part"].to_numpy() << 33
        )
        per_partition = rows.sparkSession.createDataFrame(
            pa.table({"_part": sizes["_part"], "_shift": shifts})
        )
        shifted = placed.join(F.broadcast(per_partition), "_part")
        self.rows = shifted.withColumn(
            "position", F.col("position") + F.col("_shift")
        ).drop("_part", "_shift")
