"""Upserts on plain Parquet, with cost proportional to batch size rather than table size."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, desc, lit, pmod, xxhash64
from pyspark.sql.types import DateType, StructType

from tallyweek.functions.dates import truncate_to_monday
from tallyweek.operators.frames import (
    broadcast_if_small,
    intersect_distinct,
    look_up,
    top_k,
    union_all,
)
from tallyweek.settings import TABLE_BUCKETS, TABLE_BUCKETS_SETTING
from tallyweek.sources.files import list_committed_folders, glob_names
from tallyweek.workspace import small_task_count

# Maps each partition to its data folders.
Partitions = dict[str, list[str]]


class Manifest(NamedTuple):
    buckets: int
    partitions: Partitions


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table that keeps the latest row per key, using null-safe key equality.

    Rows are partitioned by a hash bucket of the first key and, if set, by the week of the ``period`` key.
    Each versioned upsert adds one folder to every affected partition, compacts partitions with more than
    ``most_folders`` folders, and commits by writing a manifest. If ``replaces`` is false, the caller must
    never write a key twice, and reads skip deduplication. If ``distinct_upserts`` is true, keys must be
    unique within each upsert, and reads only need to deduplicate partitions with multiple folders.

    ``derived`` maps column names to expressions over the rest of the row. These columns are stored like
    any other, but are computed after the shuffle on write or read to reduce the amount of shuffled data.

    A new table uses ``buckets``, which defaults to the session's ``spark.tallyweek.tableBuckets``. The
    manifest records the bucket count, so a later change cannot route a key to the wrong partition.
    """

    spark: SparkSession
    folder: str
    keys: Sequence[str]
    schema: StructType
    period: str | None = None
    replaces: bool = True
    buckets: int | None = None
    most_folders: int = 8
    distinct_upserts: bool = False
    derived: Mapping[str, Column] = field(default_factory=dict)

    def read(
        self,
        before: int | None = None,
        matching: DataFrame | None = None,
        mostly_new: bool = False,
    ) -> DataFrame:
        """Return the current snapshot, or the snapshot just before version ``before`` was written.

        ``matching`` holds a subset of the key columns, including those that determine the partition. If given,
        other partitions are pruned and only matching rows are returned. ``matching`` is evaluated twice.

        With ``mostly_new``, the lookup keys are first reduced to those already in the table. That subset can
        often be broadcast even when the batch's full key set cannot, which avoids shuffling the stored rows.
        """
        buckets, partitions = self._manifest(before)
        if matching is None or not partitions:
            return self._read_whole(partitions)
        partition_ids = [
            row[0] for row in matching.select(self._part(buckets)).distinct().collect()
        ]
        changelog_df = self._scan(
            {part: partitions.get(part, []) for part in partition_ids}
        )
        lookup_keys_df = (
            intersect_distinct(matching, changelog_df.select(*matching.columns))
            if mostly_new
            else matching.distinct()
        )
        return self._current(
            look_up(
                changelog_df,
                broadcast_if_small(lookup_keys_df),
                lookup_keys_df.columns,
                "left_semi",
            )
        )

    def cluster(self, rows: DataFrame, version: int, num_tasks: int) -> DataFrame:
        """Add partition columns and range-partition ``rows`` by them and the keys across ``num_tasks`` tasks.

        Grouping by those columns and the keys then needs no further shuffle, nor does a ``clustered`` upsert.
        """
        partition_cols = {
            f"part_{i}": expr
            for i, expr in enumerate(self._labels(self._manifest(version).buckets))
        }
        return rows.withColumns(partition_cols).repartitionByRange(
            num_tasks, *partition_cols, *self.keys
        )

    def upsert(
        self,
        rows: DataFrame,
        version: int,
        withdrawn: DataFrame | None = None,
        clustered: bool = False,
    ) -> None:
        """Upsert ``rows`` and delete the keys in ``withdrawn``.

        Versions increment from 0. Rewriting a version overwrites it, so batch retries are idempotent.
        Set ``clustered`` for rows already partitioned by :meth:`cluster` to write them without a shuffle.
        """
        changes_df = rows.select(*self.schema.names, lit(False).alias("withdrawn"))
        if withdrawn is not None:
            changes_df = union_all(
                [changes_df, withdrawn.select(*self.keys, lit(True).alias("withdrawn"))]
            )
        buckets, partitions = self._manifest(before=version)
        for part, new_folders in self._write(
            changes_df, "changes", version, buckets, clustered
        ).items():
            partitions[part] = partitions.get(part, []) + new_folders
        if partitions_to_compact := {
            part: folders
            for part, folders in partitions.items()
            if len(folders) > self.most_folders
        }:
            compacted_df = self._current(self._scan(partitions_to_compact)).withColumn(
                "withdrawn", lit(False)
            )
            partitions |= dict.fromkeys(partitions_to_compact, []) | self._write(
                compacted_df, "merged", version, buckets
            )
        manifest_df = self.spark.range(1, numPartitions=1).select(
            lit(json.dumps(Manifest(buckets, partitions)._asdict()))
        )
        manifest_df.write.mode("overwrite").text(f"{self.folder}/manifests/{version}")

    def written_in(self, version: int) -> DataFrame:
        """Return the rows passed to the upsert for ``version``."""
        return (
            self.spark.read.schema(self.schema)
            .parquet(f"{self.folder}/changes/{version}")
            .drop("part")
        )

    def next_version(self) -> int:
        return (
            max(
                map(
                    int, list_committed_folders(self.spark, f"{self.folder}/manifests")
                ),
                default=-1,
            )
            + 1
        )

    def _labels(self, buckets: int) -> list[Column]:
        partition_exprs = [pmod(xxhash64(self.keys[0]), lit(buckets))]
        if self.period is not None:
            period = col(self.period)
            partition_exprs.append(
                truncate_to_monday(period)
                if self.schema[self.period].dataType == DateType()
                else period
            )
        return partition_exprs

    def _part(self, buckets: int) -> Column:
        return concat_ws("_", *self._labels(buckets))

    def _write(
        self,
        rows: DataFrame,
        kind: str,
        version: int,
        buckets: int,
        clustered: bool = False,
    ) -> Partitions:
        output_df = rows.withColumns(
            {"version": lit(version).cast("bigint"), "part": self._part(buckets)}
        )
        if not clustered:
            output_df = output_df.hint("rebalance", "part")
        writer = self._with_derived(output_df).write.option(
            "partitionOverwriteMode", "static"
        )
        writer.parquet(
            f"{self.folder}/{kind}/{version}", mode="overwrite", partitionBy="part"
        )
        folder_names = glob_names(self.spark, f"{self.folder}/{kind}/{version}/part=*")
        return {
            name.removeprefix("part="): [f"{kind}/{version}/{name}"]
            for name in folder_names
        }

    def _scan(self, partitions: Partitions) -> DataFrame:
        reader = self.spark.read.schema(
            f"{self.schema.toDDL()}, withdrawn boolean, version bigint"
        )
        return reader.parquet(
            *(
                f"{self.folder}/{name}"
                for folders in partitions.values()
                for name in folders
            )
        )

    def _read_whole(self, partitions: Partitions) -> DataFrame:
        if not self.distinct_upserts:
            return self._current(self._scan(partitions))
        multi_folder_partitions = {
            part: folders for part, folders in partitions.items() if len(folders) > 1
        }
        single_folder_df = self._present(
            self._scan(
                {
                    part: partitions[part]
                    for part in partitions
                    if part not in multi_folder_partitions
                }
            )
        )
        if not multi_folder_partitions:
            return single_folder_df
        # Each key has at most one row per folder, so repartitioning by key is not skewed and avoids a pre-shuffle sort.
        changelog_df = self._scan(multi_folder_partitions)
        return union_all(
            [
                single_folder_df,
                self._current(
                    changelog_df.repartition(small_task_count(changelog_df), *self.keys)
                ),
            ]
        )

    def _current(self, changelog_df: DataFrame) -> DataFrame:
        return self._present(
            top_k(changelog_df, self.keys, [desc("version")], 1)
            if self.replaces
            else changelog_df
        )

    def _present(self, latest_df: DataFrame) -> DataFrame:
        return self._with_derived(
            latest_df.filter(~col("withdrawn")).select(*self.schema.names)
        )

    def _with_derived(self, rows: DataFrame) -> DataFrame:
        return rows.withColumns(dict(self.derived)) if self.derived else rows

    def _manifest(self, before: int | None) -> Manifest:
        version = (self.next_version() if before is None else before) - 1
        if version < 0:
            return Manifest(
                self.buckets
                or int(self.spark.conf.get(TABLE_BUCKETS_SETTING, str(TABLE_BUCKETS))),
                {},
            )
        return Manifest(
            **json.loads(
                self.spark.read.text(f"{self.folder}/manifests/{version}").first().value
            )
        )
