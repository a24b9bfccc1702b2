"""Write streams to versioned datasets with exactly-once semantics for each micro-batch."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reelrank.settings import StreamSettings
from reelrank.sources.scratch import scratch_scope
from reelrank.sources.store import Store, Version

BatchHandler = Callable[[Version, DataFrame], object]

# State is unbounded without a watermark, so use RocksDB to keep it off the JVM heap.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def deduplicate_stream(stream: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Deduplicate a stream on ``keys`` (all columns by default), however far apart the duplicates arrive.

    ``dropDuplicates`` alone would shuffle all copies of a row to one task, so each task deduplicates locally first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            arrow_table = pa.Table.from_batches([batch])
            yield from arrow_table.group_by(
                arrow_table.column_names, use_threads=False
            ).aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        keys or stream.columns
    )


def start_stream(
    stream: DataFrame,
    store: Store,
    dataset: str,
    process_batch: BatchHandler,
    settings: StreamSettings,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that publishes one dataset version per micro-batch, written by ``process_batch``.

    Spark replays the unfinished batch on restart. Each version records its batch id, so a batch that was
    committed just before the query stopped is detected and not applied twice.
    """

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = store.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        current = store.current(dataset)
        metadata = current.notes if current else {}
        if metadata.get("query_id", query_id) != query_id:
            raise RuntimeError(
                f"{dataset} was written under another checkpoint, so batch numbers don't match"
            )
        if metadata.get("batch_id", -1) >= batch_id:
            # Stateful operators commit their state only when their output is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(store.spark), store.publish(
            dataset, query_id=query_id, batch_id=batch_id
        ) as version:
            process_batch(version, batch_df)

    writer = stream.writeStream.outputMode(mode).foreachBatch(publish_batch)
    writer = writer.option("checkpointLocation", f"{store.root}/{dataset}/checkpoint")
    if settings.trigger_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{settings.trigger_seconds} seconds")
    with _temporary_conf_defaults(store.spark, STATE_DEFAULTS):
        return writer.start()


def await_streams(
    *queries: StreamingQuery, meanwhile: Callable[[], object] = lambda: None
) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error.

    The ``meanwhile`` callback runs after every poll, including the final one, and does not block the queries.
    """
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
            meanwhile()
    finally:
        for query in queries:
            query.stop()


def run_stream(
    stream: DataFrame,
    store: Store,
    dataset: str,
    process_batch: BatchHandler,
    settings: StreamSettings,
    mode: str = "append",
) -> None:
    """Run a stream until it terminates, and ensure the dataset exists even if no files have arrived."""
    await_streams(start_stream(stream, store, dataset, process_batch, settings, mode))
    ensure_published(stream, store, dataset, process_batch)


def ensure_published(
    stream: DataFrame, store: Store, dataset: str, process_batch: BatchHandler
) -> None:
    """Publish an empty batch if the dataset has no committed version, so readers get empty tables, not an error."""
    if store.current(dataset) is None:
        with scratch_scope(store.spark), store.publish(dataset) as version:
            process_batch(version, store.spark.createDataFrame([], stream.schema))


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs, so a query started inside the block inherits them."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
