"""Shared streaming utilities: file sources and exactly-once micro-batch processing.

Requests can arrive arbitrarily late and sessions never expire, so streams use no watermarks and drop
no rows. Keyed state therefore grows with key cardinality; the library's session stores it on disk in RocksDB.
"""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from lorelake.errors import require
from lorelake.operators.frames import union_all
from lorelake.schemas import INPUT_SCHEMAS
from lorelake.storage.formats import FORMATS
from lorelake.storage.scratch import scratch_path, scratch_scope
from lorelake.storage.store import CommitMetadata, Snapshot, TableStore
from lorelake.storage.upkeep import optimize_tables


def stream_table(
    spark: SparkSession,
    table_name: str,
    path: str,
    file_format: str = "parquet",
    files_per_batch: int = 1000,
) -> DataFrame:
    """Read files arriving in a directory as a stream, using the input table's declared schema."""
    reader = FORMATS[file_format].stream_reader(spark, INPUT_SCHEMAS[table_name])
    return reader.options(
        recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch
    ).load(path)


def start(
    name: str,
    stream_df: DataFrame,
    store: TableStore,
    process_batch: Callable[[DataFrame, CommitMetadata], None],
    trigger_interval: str | None,
    state: Literal["update", "append"] | None = None,
    afterwards: Callable[[DataFrame], None] | None = None,
) -> StreamingQuery:
    """Start a streaming query that calls ``process_batch(batch_df, commit_metadata)`` for each micro-batch.

    The callback must commit exactly once, with that metadata. This records the batch ID in the same commit as
    its rows, so a batch replayed after a crash is detected and skipped. ``afterwards`` also runs for skipped
    batches and must track its own progress. For stateful streams, ``state`` sets the output mode. In update
    mode, a batch contains the keys it updated.

    The query triggers every ``trigger_interval``, such as "1 second". Without one, it processes the available
    data and stops. Spark cannot prune columns from inside ``process_batch``, so select only the required
    columns of ``stream_df`` beforehand.
    """

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        store.refresh()
        last_committed_id = store.marks.get(name, -1)
        require(
            batch_id >= last_committed_id,
            f"the saved progress of the stream {name} is older than its tables",
        )
        with scratch_scope(store.spark):
            if state:
                # Evaluating a batch advances the state store, so evaluate it exactly once even if it is then skipped.
                batch_df.write.parquet(path := scratch_path(store.spark, "batch"))
                batch_df = store.spark.read.schema(batch_df.schema).parquet(path)
            if batch_id > last_committed_id:
                process_batch(batch_df, {name: batch_id})
            if afterwards:
                afterwards(batch_df)
            optimize_tables(store)

    writer = stream_df.writeStream.foreachBatch(process_batch_once).outputMode(
        state or "append"
    )
    writer = writer.option("checkpointLocation", _checkpoint_dir(store, name))
    return (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    ).start()


def read_state(store: Snapshot, name: str, **options: str) -> DataFrame:
    """Read a stream's state store as of its last completed batch, as ``key`` and ``value`` columns."""
    return (
        store.spark.read.format("statestore")
        .options(**options)
        .load(_checkpoint_dir(store, name))
    )


def multiplex_streams(**streams: DataFrame) -> DataFrame:
    """Union several streams so that they share micro-batches and commits; see :func:`demultiplex_batch`."""
    return union_all(
        stream_df.select(struct("*").alias(name)) for name, stream_df in streams.items()
    )


def demultiplex_batch(batch_df: DataFrame, name: str) -> DataFrame:
    """Extract the named stream's rows from a multiplexed batch."""
    return batch_df.filter(col(name).isNotNull()).select(f"{name}.*")


def _checkpoint_dir(store: Snapshot, name: str) -> str:
    return f"{store.root}/_streams/{name}"
