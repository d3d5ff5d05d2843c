"""Exactly-once streaming ingestion of raw exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from tallyweek.operators import exports
from tallyweek.sources.csv_records import read_record_chunks
from tallyweek.sources.landing import LoadedExports, list_tree, read_exports
from tallyweek.streaming.runs import AVAILABLE_NOW, RunningJob, Trigger, start
from tallyweek.workspace import checkpoint_to_table


def ingest(
    files: DataFrame,
    folder: str,
    layout: exports.TreeLayout = exports.TREE_LAYOUT,
    trigger: Trigger = AVAILABLE_NOW,
) -> RunningJob:
    """Ingest a stream of archived files into the tables in ``<folder>/feeds``. The job's result is the load totals.

    A retried batch overwrites its previous attempt.
    """
    store = LoadedExports(files.sparkSession, f"{folder}/feeds")

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        store.write(exports.parse(read_record_chunks(batch_df)), batch_id)

    writer = exports.filter_feed_files(files, layout).writeStream.foreachBatch(
        load_batch
    )
    query = start(writer, store.spark, folder, "ingest", trigger)
    return RunningJob([query], lambda: exports.compute_load_totals(store.records()))


def watch_tree(
    spark: SparkSession,
    root: str,
    folder: str,
    layout: exports.TreeLayout = exports.TREE_LAYOUT,
    files_per_batch: int = 100_000,
    trigger: Trigger = AVAILABLE_NOW,
) -> RunningJob:
    """On every trigger, load the files under ``root`` that are not yet in ``<folder>/feeds``.

    Spark's file source skips empty files and names that start with ``_`` or ``.``, so new files are
    found by listing the folder and anti-joining against the files already loaded into the tables.
    """
    store = LoadedExports(spark, f"{folder}/feeds")

    def load_new_files(*_) -> None:
        loaded_files = exports.select_file_rows(store.records())
        new_files = checkpoint_to_table(
            list_tree(spark, root).join(loaded_files, "file_path", "left_anti")
        )
        first_batch_id = max(store.batches(), default=-1) + 1
        num_batches = -(-new_files.count() // files_per_batch)
        for batch_index in range(num_batches):
            batch_files = new_files.filter(
                pmod(xxhash64("file_path"), lit(num_batches)) == batch_index
            )
            store.write(
                read_exports(batch_files, root, layout), first_batch_id + batch_index
            )

    load_new_files()
    polling_writer = (
        spark.readStream.format("rate").load().writeStream.foreachBatch(load_new_files)
    )
    queries = (
        []
        if trigger == AVAILABLE_NOW
        else [start(polling_writer, spark, folder, "watch", trigger)]
    )
    return RunningJob(queries, lambda: exports.compute_load_totals(store.records()))
