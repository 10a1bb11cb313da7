"""Read a table as a stream, and commit each batch to the store exactly once."""

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager, suppress
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, min_by

from starfold import schemas
from starfold.operators.joins import anti_join_existing
from starfold.sources import files
from starfold.sources.checkpoints import materialize
from starfold.sources.store import Append, Change, ConflictError, Store, empty_table

# Events can be arbitrarily late, so keyed state never expires. Keep it on disk, off the heap.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamSource:
    """Source directory, batch size and trigger settings for a Parquet file stream."""

    source: str | None = None
    """Directory to watch. Defaults to the table in the input directory."""
    files_per_batch: int | None = None
    """Maximum number of files per batch, oldest first. Defaults to all available files."""
    every: float | None = None
    """Trigger interval in seconds. By default, the job processes the available data and stops."""


def read_stream(data: Store, table: str, feed: StreamSource) -> DataFrame:
    """Read an input table as a stream, using its declared schema."""
    reader = data.spark.readStream.schema(schemas.TABLES[table])
    if feed.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", feed.files_per_batch)
    # The file stream source rejects a single file's path, but accepts a glob that matches it.
    return reader.parquet(feed.source or data.input_path("{" + table + "}"))


def deduplicate_stream(stream: DataFrame, key_cols: list[str], order: str) -> DataFrame:
    """Emit one row per key: the first by ``order`` in the batch where the key first appears.

    ``dropDuplicates`` would keep an arbitrary row and shuffle every duplicate, whereas an
    aggregation combines them map-side. A key is new if all its rows share one batch timestamp.
    """
    first_values = [
        min_by(name, order).alias(name)
        for name in stream.columns
        if name not in key_cols
    ]
    is_new = F.min("batch_time") == F.max("batch_time")
    return (
        stream.withColumn("batch_time", current_timestamp())
        .groupBy(key_cols)
        .agg(*first_values, is_new.alias("is_new"))
        .filter("is_new")
        .select(stream.columns)
    )


def append_new_keys(data: Store, table: str, df: DataFrame, key_col: str) -> Append:
    """Return an ``Append`` of the rows whose key is not already in the table."""
    return Append(
        anti_join_existing(df, data.read(table), [key_col]) if data.has(table) else df
    )


def run(
    data: Store,
    name: str,
    stream: DataFrame,
    process_batch: Callable[[DataFrame], Mapping[str, Change]],
    feed: StreamSource,
    after_commit: Callable[[], None] | None = None,
) -> None:
    """Commit the output of ``process_batch`` for each batch until input ends or the job is stopped.

    The batch ID is committed with its changes. Spark replays a batch if the job stopped before
    it was checkpointed, and the stored ID shows whether it was already applied. On a write
    conflict with another job, ``process_batch`` is retried against the new state.
    ``after_commit`` runs after each batch's commit and may be called more than once.
    """
    last_batch_key = f"last batch of {name}"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize even skipped batches, or Spark's state store would miss their updates.
        df = _rebind_to_session(data.spark, materialize(batch_df))
        data.refresh()
        while batch_id > data.note(last_batch_key, -1):
            with suppress(ConflictError):
                data.commit(process_batch(df), {last_batch_key: batch_id})
            data.refresh()
        while after_commit:
            with suppress(ConflictError):
                return after_commit()
            data.refresh()

    checkpoint = files.join(data.root, "_streams", name)
    if data.note(last_batch_key) is not None and not files.exists(
        data.spark, checkpoint
    ):
        raise FileNotFoundError(
            f"{name} has committed batches, but {checkpoint} is gone"
        )
    trigger_options = (
        {"processingTime": f"{feed.every} seconds"}
        if feed.every
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(commit_batch)
        .trigger(**trigger_options)
    )
    with _QUERY_START_LOCK, _temporary_conf_defaults(
        data.spark, _get_state_store_conf(data.spark)
    ):
        query = writer.start(checkpointLocation=checkpoint)
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _rebind_to_session(spark: SparkSession, batch_df: DataFrame) -> DataFrame:
    """Rebind a batch to ``spark``, since a stateful query's session disables adaptive execution."""
    return empty_table(spark, batch_df.schema).union(batch_df)


def _get_state_store_conf(spark: SparkSession) -> dict[str, str]:
    """Return the state store settings.

    Every batch commits every state partition, so local mode uses only one partition per core.
    """
    sc = spark.sparkContext
    local_conf = {"spark.sql.shuffle.partitions": str(sc.defaultParallelism)}
    return _STATE_STORE_CONF | (local_conf if sc.master.startswith("local") else {})


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
