"""Write a stream to a store with exactly-once semantics.

Each micro-batch's changes are committed atomically with its batch ID. After a restart, Spark
redelivers the last batch unless it was recorded as complete; the batch ID in the store then
determines whether it still needs to be applied. The stream's checkpoint is kept in the store,
since neither is valid without the other.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from spendwatch.errors import LoadError
from spendwatch.schema import FEED_SCHEMA
from spendwatch.session import is_single_process, overridden
from spendwatch.sources.replay import Replay
from spendwatch.sources.scratch import scratch_scope, stage
from spendwatch.sources.store import Draft, Store
from spendwatch.sources.tables import read_feed

BATCH_BYTES = 32 << 30

# Per-ID state eventually exceeds the heap, so use RocksDB unless the session overrides it.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_CHANGELOG_SETTING = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
)


def read_stream(
    spark: SparkSession,
    input_dir: str,
    schema: str = FEED_SCHEMA,
    batch_bytes: int | None = BATCH_BYTES,
) -> DataFrame:
    """Stream Parquet files recursively from ``input_dir``, using the feed schema by default.

    A backlog is read oldest file first, in batches of about ``batch_bytes`` (one batch if None).
    """
    rate_limit_options = (
        {} if batch_bytes is None else {"maxBytesPerTrigger": batch_bytes}
    )
    return (
        spark.readStream.schema(schema)
        .options(recursiveFileLookup=True, **rate_limit_options)
        .parquet(input_dir)
    )


def commit_batches(
    stream_df: DataFrame,
    store: Store,
    apply_batch: Callable[[DataFrame, Draft], None],
    every: str | None = None,
    stateful: bool = True,
) -> StreamingQuery:
    """Start a query that applies each micro-batch and commits it to the store.

    ``every`` is a trigger interval such as "1 minute". Without it, the query processes all
    available data and stops.

    The batches of a ``stateful`` stream are staged so that its state advances exactly once per
    batch, even if the batch is read several times or has already been applied.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(), store.draft() as draft:
            last_batch_id = draft.notes.get("batch", -1)
            if batch_id not in (last_batch_id, last_batch_id + 1):
                raise LoadError(
                    f"{store.root} is at batch {last_batch_id}, its stream at {batch_id}"
                )
            input_df = stage(batch_df, store.spark) if stateful else batch_df
            if batch_id > last_batch_id:
                apply_batch(input_df, draft)
                draft.commit(batch=batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with overridden(
        stream_df.sparkSession,
        _get_state_store_settings(stream_df.sparkSession, bool(every)),
    ):
        return writer.option(
            "checkpointLocation", str(store.root / "_checkpoint")
        ).start()


def replay(start_query: Callable[[], StreamingQuery], *sources: Replay) -> None:
    """Deliver the sources batch by batch, resuming the query from its checkpoint after each."""
    while any([source.land_next() for source in sources]):
        start_query().awaitTermination()


def replay_feed(
    spark: SparkSession,
    data_dir: str,
    start_query: Callable[[DataFrame, Store], StreamingQuery],
    order: Column | str = "secuencia",
) -> Store:
    """Replay the stored feed in order through a streaming query, and return its output store."""
    store = Store.temporary(spark)
    with scratch_scope():
        feed_replay = Replay(read_feed(spark, data_dir), order)
        replay(
            lambda: start_query(
                read_stream(spark, feed_replay.folder, batch_bytes=None), store
            ),
            feed_replay,
        )
    return store


def _get_state_store_settings(
    spark: SparkSession, is_long_running: bool
) -> dict[str, str]:
    # Changelog checkpointing makes commits cheap, but a restart replays the changelog key by key.
    # A query that stops once it has caught up therefore snapshots its state files instead.
    defaults = {**_STATE_DEFAULTS, _CHANGELOG_SETTING: str(is_long_running).lower()}
    settings = {
        name: spark.conf.get(name, default) for name, default in defaults.items()
    }
    if is_single_process(spark):
        # Every batch commits a state store per partition, and these partitions are never coalesced.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return settings
