"""Write a stream to a store in micro-batches.

Bars can be corrected weeks later and late data must never be dropped, so no watermark could evict
Spark's built-in streaming state. State is kept in Parquet tables instead. Every store compares
incoming rows with its existing state, so updates are order-independent and idempotent: replaying
a batch after a restart has no effect.
"""

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


class Store(Protocol):
    """A result persisted under ``path`` whose updates are idempotent and order-independent."""

    path: str

    def update(self, batch: DataFrame, /) -> None: ...

    def read(self) -> DataFrame: ...


def checkpointed_writer(
    stream: DataFrame, checkpoint_dir: str, interval: str | None
) -> DataStreamWriter:
    """Return a writer that triggers every ``interval``, or uses ``availableNow`` if none is given."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return stream.writeStream.option("checkpointLocation", checkpoint_dir).trigger(
        **trigger
    )


def start_store_stream(
    stream: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Start a query that updates the store, resuming from the checkpoint under the store's path."""
    writer = checkpointed_writer(stream, f"{store.path}/checkpoint", interval)
    return writer.foreachBatch(lambda batch, _: store.update(batch)).start()


def process_available(stream: DataFrame, store: Store) -> DataFrame:
    """Update the store with all currently available input and return its contents."""
    start_store_stream(stream, store).awaitTermination()
    return store.read()


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in running:
            query.stop()
