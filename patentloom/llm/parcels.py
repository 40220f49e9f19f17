"""Route n-grams from chunks to the shards of a trie, and route the responses back.

A *message* is one row of packed n-grams from one sender to one destination, given in the ``shard`` column. If every
chunk sent to every shard, the message count would grow quadratically with the corpus, so each sender is limited to
``MAX_FAN_OUT`` destinations. With more shards, a destination is a group of consecutive shards: its messages are
coalesced into chunk-sized bundles, whose duplicate n-grams are merged before being forwarded. Responses follow the
same hops in reverse.
"""

from collections.abc import Callable
from functools import partial
from itertools import count, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patentloom.llm.arrays import (
    from_binary,
    run_offsets,
    to_binary,
    to_lists,
    to_offsets,
)
from patentloom.llm.frames import Batches, Stored, at_least, map_batches, row_by_row
from patentloom.llm.ngrams import Chunk, Statistics, Tally
from patentloom.llm.packing import pack, pack_sorted, unpack, unpack_sorted

MAX_FAN_OUT = 4096
BUNDLE_BYTES = 6 << 20
RESPONSE_SCHEMA = "chunk long, shard long, values binary"


def strides(n_shards: int) -> tuple[int, ...]:
    """Return the number of shards per destination at each hop, using the fewest hops that reach ``n_shards``."""
    hops = next(hops for hops in count(1) if MAX_FAN_OUT**hops >= n_shards)
    fan_out = next(fan_out for fan_out in count(1) if fan_out**hops >= n_shards)
    return tuple(fan_out**hop for hop in reversed(range(hops)))


def ngram_columns(order: int) -> list[str]:
    """Return the names of the message columns that hold the n-grams."""
    return [f"word_{position}" for position in range(order)]


def partition_by_shard(messages: DataFrame) -> DataFrame:
    """Partition and sort messages by destination. Any task can serve any destination, so a skewed one may be split."""
    return messages.hint("rebalance", "shard").sortWithinPartitions("shard")


def split_batches_by_shard(batches: Batches) -> Batches:
    """Split each batch wherever the ``shard`` value changes."""
    for batch in batches:
        yield from (
            batch.slice(start, end - start)
            for start, end in pairwise(run_offsets(batch["shard"].to_numpy()))
        )


def _coalesce_shard_batches(size: int, batches: Batches) -> Batches:
    for _, shard_batches in groupby(
        split_batches_by_shard(batches), lambda batch: batch["shard"][0].as_py()
    ):
        yield from at_least(size, shard_batches)


def _build_message_schema(order: int, kind: str, last: str) -> str:
    return ", ".join(
        ["shard long", *(f"{name} {kind}" for name in ngram_columns(order)), last]
    )


def _pack_messages(tally: Tally, sender: pa.Array | None = None) -> list:
    """Pack a tally into one message per destination. The last column is ``sender`` if given, otherwise the counts."""
    shards = tally.shards[tally.dealt]
    offsets = run_offsets(shards)
    last_column = (
        pack(tally.counts[tally.dealt], offsets)
        if sender is None
        else sender.to_numpy().repeat(len(offsets) - 1)
    )
    return [
        shards[offsets[:-1]],
        *pack_sorted([column[tally.dealt] for column in tally.grams], offsets),
        last_column,
    ]


def _emit_counts(shared: Broadcast, row: pa.RecordBatch) -> list:
    return _pack_messages(
        Chunk.of(row, only_training=True).tally(Statistics(*shared.value))
    )


def _forward_counts(shared: Broadcast, stride: int, bundle: pa.RecordBatch) -> list:
    statistics = Statistics(*shared.value)
    tally = Tally.of(
        unpack_sorted(bundle.select(ngram_columns(statistics.order)).columns)[0],
        statistics,
        stride,
    )
    counts = np.add.reduceat(
        unpack(bundle["counts"])[0][tally.tokens], to_offsets(tally.counts)[:-1]
    )
    return _pack_messages(tally._replace(counts=counts))


def route_counts_to_shards(chunks: DataFrame, shared: Broadcast) -> DataFrame:
    """Return messages with the training n-grams and their ``counts``, each addressed to a single shard."""
    statistics = Statistics(*shared.value)
    schema = _build_message_schema(statistics.order, "binary", "counts binary")
    rebatch = partial(_coalesce_shard_batches, BUNDLE_BYTES)
    messages = map_batches(chunks, partial(_emit_counts, shared), schema, row_by_row)
    for stride in statistics.strides[1:]:
        messages = map_batches(
            partition_by_shard(messages),
            partial(_forward_counts, shared, stride),
            schema,
            rebatch,
        )
    return messages


def _emit_requests(shared: Broadcast, row: pa.RecordBatch) -> list:
    return _pack_messages(Chunk.of(row).tally(Statistics(*shared.value)), row["chunk"])


def _nest_requests(bundle: pa.RecordBatch) -> list:
    return [
        bundle["shard"][:1],
        *(to_lists(column, [0, len(column)]) for column in bundle.columns[1:]),
    ]


def _unpack_requests(
    shared: Broadcast, stride: int, row: pa.RecordBatch
) -> tuple[Tally, np.ndarray]:
    statistics = Statistics(*shared.value)
    ngrams, offsets = unpack_sorted(
        [row[name].flatten() for name in ngram_columns(statistics.order)]
    )
    return Tally.of(ngrams, statistics, stride), offsets


def _forward_requests(shared: Broadcast, stride: int, row: pa.RecordBatch) -> list:
    return _pack_messages(_unpack_requests(shared, stride, row)[0], row["chunk"])


def unpack_responses(tally: Tally, row: pa.RecordBatch) -> np.ndarray:
    """Unpack the responses in the ``answers`` column into one row of values per input n-gram of the tally."""
    return (
        from_binary(row["answers"].flatten())[0]
        .reshape(len(tally.dealt), -1)
        .take(tally.places(), axis=0)
    )


def _route_responses_back(shared: Broadcast, stride: int, row: pa.RecordBatch) -> list:
    tally, offsets = _unpack_requests(shared, stride, row)
    values = unpack_responses(tally, row)
    senders = row["senders"].flatten()
    return [
        senders,
        row["shard"].to_numpy().repeat(len(senders)),
        to_binary(values.ravel(), offsets * values.shape[1]),
    ]


def _join_responses(senders: DataFrame, responses: Stored) -> DataFrame:
    values_by_shard = F.sort_array(F.collect_list(F.struct("shard", "values")))[
        "values"
    ]
    return senders.join(
        responses.rows.groupBy("chunk")
        .agg(values_by_shard.alias("answers"))
        .hint("merge"),
        "chunk",
    )


def fetch_ngram_values(
    chunks: DataFrame, shared: Broadcast, lookup_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Look up the n-grams of each chunk and add the responses as an ``answers`` column.

    ``lookup_fn`` maps requests addressed to single shards to rows matching ``RESPONSE_SCHEMA``.
    """
    statistics = Statistics(*shared.value)
    relay_hops = []
    schema = _build_message_schema(statistics.order, "binary", "chunk long")
    bundle_schema = _build_message_schema(
        statistics.order, "array<binary>", "senders array<long>"
    )
    requests = map_batches(chunks, partial(_emit_requests, shared), schema, row_by_row)
    for stride in statistics.strides[1:]:
        nested_requests = map_batches(
            partition_by_shard(requests),
            _nest_requests,
            bundle_schema,
            partial(_coalesce_shard_batches, BUNDLE_BYTES),
        )
        # Materialize the bundles so that they are identical on the return path, even if tasks are retried.
        relay_hops.append(
            (
                stride,
                bundles := Stored(
                    nested_requests.withColumn("chunk", F.monotonically_increasing_id())
                ),
            )
        )
        requests = map_batches(
            bundles.rows, partial(_forward_requests, shared, stride), schema, row_by_row
        )
    responses = Stored(lookup_fn(requests))
    for stride, bundles in reversed(relay_hops):
        with bundles, responses:
            joined = _join_responses(bundles.rows, responses)
            responses = Stored(
                map_batches(
                    joined,
                    partial(_route_responses_back, shared, stride),
                    RESPONSE_SCHEMA,
                    row_by_row,
                )
            )
    return _join_responses(chunks, responses)
