"""Sharding by weighted rendezvous hashing.

Each shard is scored by hashing the record key with the shard id, and the lowest score is selected
(Schindelhauer and Schomaker, "Weighted Distributed Hash Tables", 2005). Scores are independent across
shards, so adding, removing or reweighting a shard only moves records into or out of that shard.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    lit,
    log,
    row_number,
    shiftright,
    struct,
    to_json,
    xxhash64,
    zip_with,
)

from tallyweek.llm.corpus import uniform
from tallyweek.operators.frames import look_up

Shards = int | Mapping[int, float]


def rendezvous_shard(key: Column, shards: Shards) -> Column:
    """Return the shard id for ``key``.

    ``shards`` is either a count of equally weighted shards numbered from 0, or a mapping of shard id to
    weight. Records are distributed in proportion to the weights. Keys are cast to string before hashing,
    so their type does not matter, and null is treated as a regular key.
    """
    weights = (
        dict.fromkeys(range(shards), 1.0) if isinstance(shards, int) else dict(shards)
    )
    if not any(weights.values()) or not all(
        0 <= weight < float("inf") for weight in weights.values()
    ):
        raise ValueError(
            "Shards need finite weights of zero or more, and at least one above zero."
        )
    shard_ids = [shard for shard, weight in weights.items() if weight > 0]
    key_hash = xxhash64(key.cast("string"))

    def score_shard(shard: Column, weight: Column) -> Column:
        return struct(
            (-log(uniform(key_hash, shard)) / weight).alias("wait"),
            shard.alias("shard"),
        )

    return array_min(
        zip_with(
            lit(shard_ids),
            lit([float(weights[shard]) for shard in shard_ids]),
            score_shard,
        )
    )["shard"]


def assign_shards(
    df: DataFrame, key: str, shards: Shards, order_by: Sequence[str] | None = None
) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's contiguous 0-based index within its shard.

    Existing columns with these names are replaced. Slots are ordered by a hash of the ``order_by``
    columns (by default, the whole row), which randomizes each shard's row order for training. They are
    numbered per hash range, so no task has to hold an entire shard or all rows for one key.

    Every row is assigned, including duplicates and rows with nulls. Rows with equal ``order_by`` values
    get adjacent slots within a shard. Empty input returns no rows.
    """
    df = df.drop("shard", "slot")
    sort_key = xxhash64(lit("slot"), *(order_by or [to_json(struct("*"))]))
    range_bits = int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ).bit_length()
    sharded_df = df.select(
        struct("*").alias("row"),
        rendezvous_shard(col(key), shards).alias("shard"),
        sort_key.alias("order"),
    ).withColumn("range", shiftright("order", 64 - range_bits))

    shard_window = Window.partitionBy("shard").orderBy("range")
    counts_df = sharded_df.groupBy("shard", "range").count()
    offsets_df = counts_df.select(
        "shard",
        "range",
        (F.sum("count").over(shard_window) - col("count")).alias("offset"),
    )
    slot = (
        col("offset")
        + row_number().over(Window.partitionBy("shard", "range").orderBy("order"))
        - 1
    )
    return look_up(sharded_df, offsets_df, ["shard", "range"]).select(
        "row.*", "shard", slot.alias("slot")
    )


def find_moved_rows(
    df: DataFrame, key: str, old_shards: Shards, new_shards: Shards
) -> DataFrame:
    """Return the rows that move when resharding, with ``from_shard`` and ``to_shard`` columns added."""
    shard_cols = {
        "from_shard": rendezvous_shard(col(key), old_shards),
        "to_shard": rendezvous_shard(col(key), new_shards),
    }
    return df.withColumns(shard_cols).filter("from_shard != to_shard")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write :func:`assign_shards` output to a new directory as Parquet, partitioned by shard and sorted by slot."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
