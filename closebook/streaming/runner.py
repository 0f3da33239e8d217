"""Exactly-once delivery of micro-batches into a store."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from closebook.errors import StoreError
from closebook.sources.store import Draft, Store

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_STATE_CONF = {
    _STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_batch_commits(
    stream: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[DataFrame, Draft], None],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that writes each micro-batch in a single commit using ``process_batch``.

    Spark replays a batch if the query stopped before checkpointing it. Each commit records the
    batch ID, so already committed batches are skipped and replays are idempotent.
    """
    checkpoint = f"{store.location}/checkpoints/{name}"
    batch_id_key = f"{name}_batch"
    if batch_id_key in store.snapshot().notes and not store.files.exists(checkpoint):
        raise StoreError(
            f"{checkpoint} is gone, so input would be skipped or counted twice"
        )

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= store.snapshot().notes.get(batch_id_key, -1):
            # Stateful operators only commit their state if the batch is fully consumed.
            batch.write.format("noop").mode("append").save()
            return
        with store.commit() as draft:
            process_batch(batch, draft)
            draft.notes[batch_id_key] = batch_id

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream.writeStream.outputMode(output_mode).trigger(**trigger)
    return writer.foreachBatch(commit_batch).start(checkpointLocation=checkpoint)


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in this context, unless a provider is set."""
    has_provider = spark.conf.get(_STATE_STORE_PROVIDER_KEY, None) is not None
    added_keys = (
        []
        if has_provider
        else [key for key in _ROCKSDB_STATE_CONF if spark.conf.get(key, None) is None]
    )
    for key in added_keys:
        spark.conf.set(key, _ROCKSDB_STATE_CONF[key])
    try:
        yield
    finally:
        for key in added_keys:
            spark.conf.unset(key)
