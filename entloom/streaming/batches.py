"""Helpers for committing Spark's at-least-once micro-batches to a store exactly once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from entloom import files
from entloom.runtime import temporary_steps
from entloom.sources.tables import SCHEMAS
from entloom.stores.table_store import Append, TableStore

MAX_BATCH_BYTES = 1 << 30


def read_file_stream(
    spark: SparkSession, path: str, table: str, max_batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Read a Parquet directory or single file as a stream, using the declared schema of ``table``.

    Each micro-batch reads whole files, oldest first, up to ``max_batch_bytes`` in total. A larger file gets its own batch.
    """
    parent_dir, _, basename = files.escape_glob(
        files.qualify_path(spark, path)
    ).rpartition("/")
    # A streaming source only accepts a single file if its path is given as a glob.
    path_glob = parent_dir + "/{" + basename.replace(",", r"\,") + "}"
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxBytesPerTrigger", max_batch_bytes)
        .parquet(path_glob)
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Start or resume a streaming query, process all available data, and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def create_foreach_batch_writer(
    stream: DataFrame, root: str, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Create a writer that passes each micro-batch to ``process_batch``, which must be idempotent.

    The checkpoint is stored under ``root`` alongside the tables, so the two always stay together.
    """

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_steps(batch_df.sparkSession):
            process_batch(batch_df, batch_id)

    return stream.writeStream.foreachBatch(process_with_cleanup).option(
        "checkpointLocation", files.join(root, "_stream")
    )


def create_exactly_once_writer(
    stream: DataFrame,
    root: str,
    build_changes: Callable[[TableStore, DataFrame], list[Append]],
) -> DataStreamWriter:
    """Create a writer that commits each batch's ``build_changes`` result to the store at ``root`` exactly once.

    The batch ID is saved with the commit, so a batch that Spark replays after a crash is skipped.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        store = TableStore(batch_df.sparkSession, root)
        if batch_id > store.state.get("batch_id", -1):
            store.commit(*build_changes(store, batch_df), batch_id=batch_id)
        else:
            # Consume the replayed batch anyway: a stateful query only saves its state when the batch is read.
            batch_df.write.format("noop").mode("append").save()

    return create_foreach_batch_writer(stream, root, commit_batch)
