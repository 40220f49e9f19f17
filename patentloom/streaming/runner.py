"""Exactly-once streaming writes to a store."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patentloom.errors import StorageError
from patentloom.session import default_settings
from patentloom.storage import files
from patentloom.storage.scratch import Snapshot
from patentloom.storage.store import Revision, Store

# Defaults that the session config can override. State is never evicted, so it must stay off the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count costs an extra lookup per write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def process_available_batches(
    stream: DataFrame,
    store: Store,
    name: str,
    apply_batch: Callable[[Revision, DataFrame], None],
    mode: str = "append",
) -> None:
    """Run ``apply_batch`` on every available micro-batch, committing each as a new version of the store.

    The batch id is committed atomically with the batch's changes. If the job stops before Spark checkpoints the batch,
    the replay only rebuilds Spark's state and is not applied again. The checkpoint is kept under the store's root, so
    it cannot be paired with the store of another run by mistake.
    """
    spark = store.spark
    last_batch_key = f"last batch of {name}"
    checkpoint_dir = files.join(store.root, "checkpoints", name)
    if last_batch_key in store.notes and not files.exists(spark, checkpoint_dir):
        raise StorageError(
            f"The checkpoint {checkpoint_dir} is gone; start this stream afresh in a new output folder."
        )

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        # Read the batch back in the caller's session so it is evaluated once, has size statistics and can use AQE.
        snapshot = Snapshot(batch, reader=spark)
        try:
            if batch_id > store.notes.get(last_batch_key, -1):
                with store.revise() as revision:
                    apply_batch(revision, snapshot.rows)
                    revision.notes[last_batch_key] = batch_id
        finally:
            snapshot.release()

    writer = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(commit_batch)
        .trigger(availableNow=True)
    )
    with default_settings(spark, _STATE_SETTINGS):
        query = writer.start(checkpointLocation=checkpoint_dir)
    try:
        query.awaitTermination()
    finally:
        query.stop()


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each distinct row in the micro-batch where it first appears.

    Spark's streaming deduplication shuffles all duplicates of a row to one task, so each Arrow batch is deduplicated
    before the shuffle to limit skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates()
