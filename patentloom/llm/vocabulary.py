"""Encode a corpus as frequency-ranked word ids, using a distributed vocabulary that need not fit on one machine.

Documents are packed into dictionary-encoded chunks. Each dictionary is hash-partitioned into slices (``parcels``), one
per vocabulary partition, to co-locate equal words. A slice is one row, so Spark shuffles thousands of words at a time.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patentloom.llm.arrays import (
    from_binary,
    concat_ranges,
    run_offsets,
    to_binary,
    to_lists,
)
from patentloom.llm.frames import Stored, at_least, map_batches, row_by_row
from patentloom.llm.packing import pack, unpack
from patentloom.llm.words import EncodedWords

END_OF_TEXT = "\n"
PART_BYTES = 4 << 20
_CHUNK_BYTES = 7 << 20
_WORD_HASH_BITS = 28
_DICTIONARY_COLUMNS = ("words", "lots", "counts")
_CHUNK_SCHEMA = (
    "doc_ids array<long>, training array<boolean>, lengths array<int>, codes binary, entries binary,"
    " words binary, lots binary, counts binary"
)
_PARTITION_SCHEMA = (
    "part long, words binary, steps array<struct<count: long, n_words: long>>"
)


def _pack_values(values: np.ndarray) -> pa.BinaryArray:
    return pack(values, np.array([0, len(values)]))


def _concat_words(words: pa.Array) -> pa.BinaryArray:
    data, offsets = from_binary(words)
    return to_binary(data, offsets[[0, -1]])


def _split_words(concatenated: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
    """Return the individual words, each with its trailing space, and the offsets of each row's words."""
    data, offsets = from_binary(concatenated)
    word_offsets = np.append(0, np.flatnonzero(data == ord(" ")) + 1)
    return to_binary(data, word_offsets), np.searchsorted(word_offsets, offsets)


def _tokenise_batch(batch: pa.RecordBatch) -> list:
    words = EncodedWords.of(batch["text"])
    is_training = batch["training"].to_numpy(zero_copy_only=False)
    codes = np.insert(words.codes, words.offsets[1:], len(words.vocabulary))
    lengths = np.diff(words.offsets) + 1
    words = words._replace(
        vocabulary=pa.concat_arrays([words.vocabulary, pa.array([END_OF_TEXT])])
    )
    counts = np.bincount(
        codes[np.repeat(is_training, lengths)], minlength=len(words.vocabulary)
    )
    hashes = (words.vocabulary_hashes() >> 64 - _WORD_HASH_BITS).view(np.int64)
    hash_order = np.argsort(hashes)
    return [
        *(
            to_lists(values, [0, len(values)])
            for values in (batch["doc_id"], is_training, lengths)
        ),
        _pack_values(codes),
        _pack_values(hash_order),
        _concat_words(
            pc.binary_join_element_wise(words.vocabulary.take(hash_order), "", " ")
        ),
        _pack_values(np.diff(hashes[hash_order], prepend=0)),
        _pack_values(counts[hash_order]),
    ]


def tokenise(docs: DataFrame, is_training: Column) -> Stored:
    """Tokenise documents into one ``chunk`` per few megabytes of text, with an end-of-text token after each document.

    Each chunk's dictionary is sorted by hash, and ``entries`` maps each dictionary word to its value in ``codes``.
    """
    flagged = docs.select(
        F.col("doc_id").cast("long"),
        F.col("text").cast("string"),
        F.coalesce(is_training, F.lit(False)).alias("training"),
    )
    chunks = map_batches(
        flagged, _tokenise_batch, _CHUNK_SCHEMA, partial(at_least, _CHUNK_BYTES)
    )
    return Stored(
        chunks.withColumn("chunk", F.monotonically_increasing_id()),
        bytes=F.sum(F.length("words")),
    )


def _partition_words(parts: int, row: pa.RecordBatch) -> list:
    partition_ids = unpack(row["lots"])[0].cumsum() * parts >> _WORD_HASH_BITS
    offsets = run_offsets(partition_ids)
    data, word_offsets = from_binary(_split_words(row["words"])[0])
    chunk_ids = np.repeat(row["chunk"].to_numpy(), len(offsets) - 1)
    return [
        chunk_ids,
        partition_ids[offsets[:-1]],
        to_binary(data, word_offsets[offsets]),
        pack(unpack(row["counts"])[0], offsets),
    ]


def _count_words(parcels: pa.Table) -> pa.Table:
    """Return one partition's training words in descending count order, and the number of words with each count."""
    encoded = _split_words(parcels["words"].combine_chunks())[0].dictionary_encode()
    counts = np.bincount(
        encoded.indices, unpack(parcels["counts"].combine_chunks())[0]
    ).astype(np.int64)
    word_counts = pa.record_batch({"word": encoded.dictionary, "count": counts}).filter(
        counts > 0
    )
    word_counts = word_counts.sort_by([("count", "descending"), ("word", "ascending")])
    runs = run_offsets(word_counts["count"].to_numpy())
    histogram = pa.StructArray.from_arrays(
        [word_counts["count"].take(runs[:-1]), np.diff(runs)], ["count", "n_words"]
    )
    columns = [
        parcels["part"][:1],
        _concat_words(word_counts["word"]),
        to_lists(histogram, [0, len(histogram)]),
    ]
    return pa.table(columns, ["part", "words", "steps"])


def _lookup_word_ids(parcels: pa.Table, part: pa.Table) -> pa.Table:
    words, offsets = _split_words(parcels["words"].combine_chunks())
    ids = np.zeros(len(words), np.int64)
    if part.num_rows:
        first_ids, n_words = (
            field.to_numpy() for field in part["steps"][0].values.flatten()
        )
        indices = (
            pc.index_in(words, _split_words(part["words"].combine_chunks())[0])
            .fill_null(-1)
            .to_numpy()
        )
        ids = np.append(concat_ranges(first_ids, n_words), 0)[indices]
    return parcels.select(["chunk", "part"]).append_column("ids", pack(ids, offsets))


class Vocabulary:
    """Vocabulary of the chunks' training words, with ids assigned from 1 in descending count order.

    ``steps`` holds the ``first_id`` and ``n_words`` for each ``count``. It stays small because a corpus of n tokens
    has fewer than sqrt(2n) distinct counts.
    """

    def __init__(self, chunks: Stored):
        self._n_parts = max(1, math.ceil((chunks.figures["bytes"] or 0) / PART_BYTES))
        with Stored(
            self._parcels(chunks)
            .groupBy("part")
            .applyInArrow(_count_words, _PARTITION_SCHEMA)
        ) as parts:
            histograms = parts.rows.select("part", F.inline("steps"))
            totals = (
                histograms.groupBy("count")
                .agg(F.sum("n_words").alias("n_words"))
                .toArrow()
            )
            totals = totals.sort_by([("count", "descending")])
            n_words = totals["n_words"].to_numpy()
            self.steps = totals.append_column(
                "first_id", pa.array(n_words.cumsum() - n_words + 1)
            )

            first_ids = histograms.sparkSession.createDataFrame(
                self.steps.drop_columns("n_words")
            )
            id_offset = F.sum("n_words").over(
                Window.partitionBy("count").orderBy("part")
            ) - F.col("n_words")
            id_ranges = histograms.join(first_ids, "count").withColumn(
                "first_id", F.col("first_id") + id_offset
            )
            sorted_ranges = F.sort_array(
                F.collect_list(F.struct("first_id", "n_words"))
            ).alias("steps")
            self._parts = Stored(
                parts.rows.drop("steps").join(
                    id_ranges.groupBy("part").agg(sorted_ranges), "part"
                )
            )

    def _parcels(self, chunks: Stored) -> DataFrame:
        dictionaries = chunks.rows.select("chunk", *_DICTIONARY_COLUMNS)
        partitioner = partial(_partition_words, self._n_parts)
        return map_batches(
            dictionaries,
            partitioner,
            "chunk long, part long, words binary, counts binary",
            row_by_row,
        )

    def encode(self, chunks: Stored) -> Stored:
        """Replace each chunk's dictionary with the packed ``ids`` of its words, using 0 for out-of-vocabulary words."""
        grouped_words = self._parcels(chunks).drop("counts").groupBy("part")
        word_ids = grouped_words.cogroup(self._parts.rows.groupBy("part")).applyInArrow(
            _lookup_word_ids, "chunk long, part long, ids binary"
        )
        ids = word_ids.groupBy("chunk").agg(
            F.sort_array(F.collect_list(F.struct("part", "ids")))["ids"].alias("ids")
        )
        return Stored(
            chunks.rows.drop(*_DICTIONARY_COLUMNS).join(ids.hint("merge"), "chunk")
        )

    def release(self) -> None:
        """Free the storage used by the materialized vocabulary."""
        self._parts.release()
