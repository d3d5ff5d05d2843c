"""Helpers for starting streaming jobs and creating their sources.

No job sets a watermark, because exports arrive weeks late and no row may be dropped. State is
therefore one small record per key, stored in RocksDB so that it is bounded by disk rather than heap.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, lit, pmod, unix_millis, xxhash64
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyweek.schemas import TABLE_SCHEMAS
from tallyweek.sources.files import count_files, list_committed_folders
from tallyweek.sources.keyed_table import KeyedTable
from tallyweek.sources.tables import Tables
from tallyweek.workspace import (
    SMALL_TASK_BYTES,
    run_concurrently,
    session_settings,
    get_task_count,
)

Trigger = Mapping[str, str | bool]

# Process all available data and stop. Pass {"processingTime": "1 minute"} to keep a job running.
AVAILABLE_NOW: Trigger = MappingProxyType({"availableNow": True})

# Tracking the state row count for progress reports costs an extra lookup for every row written.
_TRACK_STATE_ROWS_SETTING = (
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
)
_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
# A row group is the smallest unit that a task can read.
_INBOX_ROW_GROUP_BYTES = 4 << 20
_FILE_COLUMNS = ["path", "modificationTime", "length", "content"]
_LISTING_SCHEMA = "files bigint, largest bigint, newest bigint, fingerprint bigint"


@dataclass(frozen=True)
class RunningJob:
    """A streaming job's queries and a ``read`` callable that returns its stored result at any time."""

    queries: Sequence[StreamingQuery]
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the job to terminate and read its result. If one query fails, the others are stopped."""
        try:
            active_queries = self.queries
            while active_queries:
                active_queries = [
                    query
                    for query in active_queries
                    if not query.awaitTermination(timeout=1)
                ]
        finally:
            for query in self.queries:
                query.stop()
        return self.read()


def read_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int
) -> DataFrame:
    """Stream the Parquet files arriving under ``folder``, using the declared schema of ``table``."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table])
    return reader.options(
        recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch
    ).parquet(folder)


def replay(tables: Tables, table: str, folder: str, num_batches: int = 3) -> DataFrame:
    """Stream a stored table in about ``num_batches`` micro-batches to backfill a job from historical data.

    A table made up of enough small files is read in place; any other is first staged in the job's inbox.
    Either way, a restarted job sees the table as it was when the job first started. If files read in place
    have since been rewritten, an error is raised to avoid double-counting their rows.
    """
    return replay_all(tables, [table], folder, num_batches)[0]


def replay_all(
    tables: Tables, names: Sequence[str], folder: str, num_batches: int = 3
) -> list[DataFrame]:
    """Return a :func:`replay` stream for each named table, staging any copies concurrently."""
    spark, inbox = tables.spark, f"{folder}/inbox"

    def create_stream(table: str) -> DataFrame:
        if table not in list_committed_folders(spark, inbox):
            if (
                in_place_stream := _replay_in_place(
                    tables, table, f"{folder}/listings", num_batches
                )
            ) is not None:
                return in_place_stream
            staged_df = tables[table].withColumn(
                "part", pmod(xxhash64("landed_at"), lit(num_batches))
            )
            writer = staged_df.write.option(
                "parquet.block.size", _INBOX_ROW_GROUP_BYTES
            )
            writer.parquet(f"{inbox}/{table}", mode="overwrite", partitionBy="part")
        # Exclude the success marker from the count.
        num_files = count_files(spark, f"{inbox}/{table}") - 1
        return read_stream(
            spark, f"{inbox}/{table}", table, max(1, math.ceil(num_files / num_batches))
        )

    # Allow one open writer per output partition so that tasks do not have to sort their rows.
    with session_settings(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": str(num_batches + 1)}
    ):
        return run_concurrently(spark, create_stream, names)


def start(
    writer: DataStreamWriter,
    spark: SparkSession,
    folder: str,
    name: str,
    trigger: Trigger,
) -> StreamingQuery:
    """Start or resume a query, using RocksDB unless the session configures another state store."""
    settings = {
        _TRACK_STATE_ROWS_SETTING: spark.conf.get(_TRACK_STATE_ROWS_SETTING, "false"),
        _STATE_STORE_SETTING: spark.conf.get(_STATE_STORE_SETTING, _ROCKSDB_PROVIDER),
        "spark.sql.shuffle.partitions": str(get_task_count(spark)),
    }
    with session_settings(spark, settings):
        return (
            writer.option("checkpointLocation", f"{folder}/checkpoints/{name}")
            .trigger(**trigger)
            .start()
        )


def append_to_table(
    rows: DataFrame, folder: str, name: str, trigger: Trigger
) -> RunningJob:
    """Append each batch to the Parquet table ``name`` using Spark's exactly-once file sink."""
    spark = rows.sparkSession
    path = f"{folder}/{name}"
    query = start(
        rows.writeStream.format("parquet").option("path", path),
        spark,
        folder,
        name,
        trigger,
    )
    return RunningJob([query], lambda: spark.read.schema(rows.schema).parquet(path))


def upsert_into_table(
    aggregated_df: DataFrame,
    keys: Sequence[str],
    period_column: str,
    folder: str,
    name: str,
    trigger: Trigger,
    after_batch: Callable[[KeyedTable, int], None] | None = None,
    derived: Mapping[str, Column] | None = None,
) -> RunningJob:
    """Upsert the groups updated by each batch into the keyed table ``name``, partitioned by ``period_column``.

    The batch ID is used as the table version, so a retried batch overwrites its previous attempt.
    ``derived`` columns are excluded from the table's shuffles; see :class:`KeyedTable`.
    """
    spark = aggregated_df.sparkSession
    table = KeyedTable(
        spark,
        f"{folder}/{name}",
        keys,
        aggregated_df.schema,
        period_column,
        derived=derived or {},
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Spark disables AQE for stateful queries and then ignores the table's rebalance hint, so every state
        # task would write a file to every partition. The stateful part is already planned, so re-enable AQE.
        with session_settings(
            batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        ):
            table.upsert(batch_df, batch_id)
        if after_batch is not None:
            after_batch(table, batch_id)

    writer = aggregated_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return RunningJob([start(writer, spark, folder, name, trigger)], table.read)


def _replay_in_place(
    tables: Tables, table: str, listings_folder: str, num_batches: int
) -> DataFrame | None:
    """Stream the table's files as first recorded in ``listings_folder``, or return None if unsuitable for batching."""
    spark = tables.spark
    location = tables.location(table)
    summary_path = f"{listings_folder}/{table}"
    files = spark.read.format("binaryFile").load(location)
    if table in list_committed_folders(spark, listings_folder):
        summary = spark.read.schema(_LISTING_SCHEMA).json(summary_path).first()
        if (
            _summarize_listing(
                files.filter(unix_millis("modificationTime") <= summary.newest)
            ).first()
            != summary
        ):
            raise ValueError(
                f"Files of {location} have changed since the job began; give it a new output folder."
            )
    else:
        summary = _summarize_listing(files).first()
        is_partitioned = files.columns != _FILE_COLUMNS
        if (
            is_partitioned
            or summary.files < max(2, num_batches)
            or summary.largest > SMALL_TASK_BYTES
        ):
            return None
        summary_columns = [
            lit(value).alias(name) for name, value in summary.asDict().items()
        ]
        spark.range(1, numPartitions=1).select(*summary_columns).write.json(
            summary_path, mode="overwrite"
        )

    # Round up, unless that would leave no files for the last batch.
    files_per_batch = math.ceil(summary.files / num_batches)
    if files_per_batch * (num_batches - 1) >= summary.files:
        files_per_batch -= 1
    stream_df = (
        spark.readStream.schema(TABLE_SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(location)
    )
    return tables.chosen(
        stream_df.filter(
            unix_millis("_metadata.file_modification_time") <= summary.newest
        )
    )


def _summarize_listing(files: DataFrame) -> DataFrame:
    """Summarize the metadata of ``files`` in a single row without opening them."""
    modified_at_ms = unix_millis("modificationTime")
    return files.agg(
        count("*").alias("files"),
        F.max("length").alias("largest"),
        F.max(modified_at_ms).alias("newest"),
        bit_xor(xxhash64("path", "length", modified_at_ms)).alias("fingerprint"),
    )
