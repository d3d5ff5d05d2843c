"""The landing directory for raw exports and the typed tables they are loaded into.

Files are listed on the executors. Spark's file scan would hold the whole listing in one process and
would silently skip empty files and names that start with ``_`` or ``.``. The task functions are
closures that depend only on Arrow, so this package does not need to be installed on the executors.
"""

import errno
from dataclasses import dataclass
from pathlib import PurePosixPath

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when, xxhash64

from tallyweek.operators import exports
from tallyweek.operators.frames import union_all
from tallyweek.schemas import Feeds
from tallyweek.sources.csv_records import read_record_chunks
from tallyweek.sources.files import list_committed_folders, get_task_filesystem
from tallyweek.workspace import materialize, checkpoint_to_table, get_task_count

_LISTING_SCHEMA = "file_path string, landed_at timestamp_ntz, is_file boolean"
# Error codes that indicate an invalid path rather than a storage failure.
_PATH_ERRORS = {errno.EEXIST, errno.EISDIR, errno.ENOTDIR, errno.ENAMETOOLONG}


def list_tree(spark: SparkSession, root: str) -> DataFrame:
    """Recursively list files, returning ``file_path`` (relative to ``root``) and ``landed_at``.

    Campaign folders are listed in parallel to find their feed folders, which are repartitioned to list the files.
    """
    filesystem, base_path = get_task_filesystem(spark, root)
    if filesystem.get_file_info(base_path).type != fs.FileType.Directory:
        raise FileNotFoundError(f"No such folder: {root}")
    arrow_schema = pa.schema(
        {
            "file_path": pa.string(),
            "landed_at": pa.timestamp("us"),
            "is_file": pa.bool_(),
        }
    )

    def expand_folders(entries: DataFrame, max_depth: float) -> DataFrame:
        def list_folder(folder, remaining_depth):
            for entry in filesystem.get_file_info(
                fs.FileSelector(
                    f"{base_path}/{folder}".rstrip("/"), allow_not_found=True
                )
            ):
                path = entry.path.removeprefix(f"{base_path}/")
                if entry.type == fs.FileType.Directory and remaining_depth > 1:
                    yield from list_folder(path, remaining_depth - 1)
                elif entry.type in (fs.FileType.File, fs.FileType.Directory):
                    yield {
                        "file_path": path,
                        "landed_at": entry.mtime,
                        "is_file": entry.is_file,
                    }

        def expand_partition(batches):
            for entry in (entry for batch in batches for entry in batch.to_pylist()):
                expanded = (
                    [entry]
                    if entry["is_file"]
                    else list(list_folder(entry["file_path"], max_depth))
                )
                yield pa.RecordBatch.from_pylist(expanded, arrow_schema)

        return entries.mapInArrow(expand_partition, _LISTING_SCHEMA)

    campaign_folders = expand_folders(
        spark.range(1, numPartitions=1).selectExpr(
            "'' AS file_path", "false AS is_file"
        ),
        1,
    )
    feed_folders = expand_folders(_repartition_files(campaign_folders), 2)
    return expand_folders(_repartition_files(feed_folders), float("inf")).drop(
        "is_file"
    )


def read_exports(
    listing: DataFrame, root: str, layout: exports.TreeLayout = exports.TREE_LAYOUT
) -> DataFrame:
    """Read and validate the listed exports, adding one quarantine row for every other listed path.

    Paths that already have a rejection ``reason``, e.g. from :func:`restore_tree`, are not opened.
    """
    listing = (
        listing
        if "reason" in listing.columns
        else listing.withColumn("reason", lit(None).cast("string"))
    )
    reason = coalesce("reason", when(col("feed").isNull(), "not_an_export"))
    files = exports.parse_file_paths(_repartition_files(listing), layout).withColumn(
        "reason", reason
    )
    records = exports.parse(
        read_record_chunks(files.filter("reason IS NULL").drop("reason"), root)
    )
    rejected_files = files.filter("reason IS NOT NULL").withColumns(
        {"record_no": lit(0), "table": lit("quarantine")}
    )
    return union_all([records, rejected_files])


def read_feed_folder(
    spark: SparkSession, folder: str, feed: str, quarantine_path: str
) -> DataFrame:
    """Return the valid records of the CSV files directly in ``folder``, using the schema of ``feed``.

    The folder name is used as the campaign. Rejected records overwrite ``quarantine_path``.
    """
    chunks = _read_csv_chunks(spark, folder).withColumns(
        {
            "campaign": lit(PurePosixPath(folder).name),
            "feed": lit(feed),
            "file_name": col("file_path"),
        }
    )
    records = materialize(exports.parse(chunks))
    exports.select_rejected_records(records).write.parquet(
        quarantine_path, mode="overwrite"
    )
    return exports.good_records(records, feed)


def read_sheet_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Read the CSV files directly in ``folder`` as ``sheet_rows``, treating each as a workbook's first sheet."""
    records = exports.explode_records(_read_csv_chunks(spark, folder)).filter(
        col("fields").isNotNull()
    )
    return records.select(
        xxhash64("file_path").alias("workbook_id"),
        lit(1).alias("sheet_no"),
        col("file_path").alias("sheet_title"),
        (col("record_no") + 1).cast("int").alias("row_no"),
        col("fields").alias("cells"),
    )


def restore_tree(files: DataFrame, root: str) -> DataFrame:
    """Restore an archived landing directory under ``root`` and return its listing with the archived ``landed_at``.

    Paths that escape ``root`` or are not valid file paths are skipped and listed with the ``reason``
    ``stray_path``. Exports are written first so that a conflicting path cannot block them. Writes are
    idempotent: a retried task writes the same bytes to the same paths.
    """
    filesystem, base_path = get_task_filesystem(files.sparkSession, root)
    filesystem.create_dir(base_path)

    def try_write_file(path, text):
        if "\0" in path or {"", ".", ".."} & set(path.split("/")):
            return False
        try:
            filesystem.create_dir(f"{base_path}/{path}".rpartition("/")[0])
            stream = filesystem.open_output_stream(
                f"{base_path}/{path}", compression=None
            )
        except OSError as error:
            if error.errno in _PATH_ERRORS:
                return False
            raise
        with stream:
            stream.write(text.as_buffer())
        return True

    def write_partition(batches):
        for batch in batches:
            write_results = map(
                try_write_file, batch["file_path"].to_pylist(), batch["file_text"]
            )
            reasons = pa.array(
                [None if is_written else "stray_path" for is_written in write_results],
                pa.string(),
            )
            yield batch.drop_columns("file_text").append_column("reason", reasons)

    archive = files.select("file_path", "landed_at", "file_text")
    schema = "file_path string, landed_at timestamp_ntz"
    ordered_dfs = [
        archive.filter(exports.is_export_path()),
        archive.filter(~exports.is_export_path()),
    ]
    return union_all(
        [
            checkpoint_to_table(
                _repartition_files(df).mapInArrow(
                    write_partition, f"{schema}, reason string"
                )
            )
            for df in ordered_dfs
        ]
    )


@dataclass(frozen=True)
class LoadedExports:
    """The four typed feed tables, the quarantine and the list of valid files, stored as partitions of one folder.

    Records are written once, to ``batch=<number>/table=<name>``, so each batch is committed atomically.
    """

    spark: SparkSession
    folder: str

    def write(self, records: DataFrame, batch_id: int = 0) -> None:
        """Write the output of :func:`read_exports` or ``exports.parse``, overwriting any batch with the same ID."""
        writer = records.write.option("partitionOverwriteMode", "static")
        writer.parquet(
            f"{self.folder}/batch={batch_id}", mode="overwrite", partitionBy="table"
        )

    def batches(self) -> list[int]:
        return [
            int(name.removeprefix("batch="))
            for name in list_committed_folders(self.spark, self.folder)
        ]

    def records(self) -> DataFrame:
        """Read all committed rows. Filtering on ``table`` enables partition pruning."""
        reader = self.spark.read.schema(exports.RECORD_SCHEMA)
        batch_paths = [f"{self.folder}/batch={batch_id}" for batch_id in self.batches()]
        return (
            reader.option("basePath", self.folder) if batch_paths else reader
        ).parquet(*batch_paths)

    def feeds(self) -> Feeds:
        records = self.records()
        return Feeds(*(exports.good_records(records, feed) for feed in Feeds._fields))

    def quarantine(self) -> DataFrame:
        return exports.select_rejected_records(self.records())


def _read_csv_chunks(spark: SparkSession, folder: str) -> DataFrame:
    files = list_tree(spark, folder).filter(col("file_path").rlike(r"^[^/]*\.csv\z"))
    return read_record_chunks(_repartition_files(files), folder)


def _repartition_files(files: DataFrame) -> DataFrame:
    """Repartition by path with an explicit count, as Spark would coalesce the small listing into one task."""
    return files.repartition(get_task_count(files.sparkSession), "file_path")
