"""General-purpose DataFrame transformations that stay distributed under data skew."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    broadcast,
    col,
    explode,
    lit,
    octet_length,
    spark_partition_id,
    struct,
    to_json,
)

from tallyweek.functions.numbers import or_zero
from tallyweek.workspace import materialize

BROADCAST_BYTES = 16 << 20
MAX_BROADCAST_ROWS = 1 << 20


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. Missing columns are filled with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )


def intersect_distinct(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the distinct rows present in both DataFrames, treating nulls as equal.

    Unlike ``intersect``, which uses a join, this needs one shuffle and deduplicates on the map side.
    """
    tagged = union_all(
        [left.withColumn("is_left", lit(True)), right.withColumn("is_left", lit(False))]
    )
    on_both_sides = bool_or("is_left") & ~bool_and("is_left")
    return (
        tagged.groupBy(*left.columns)
        .agg(on_both_sides.alias("shared"))
        .filter("shared")
        .drop("shared")
    )


def with_expensive_column(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column without re-evaluating it in downstream filters and joins.

    Spark inlines a plain column's expression into every filter it pushes down or infers. A generator
    blocks that pushdown, so a single-element ``explode`` ensures the expression is evaluated once.
    """
    return rows.withColumn(name, value).withColumn(name, explode(array(name)))


def look_up(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` many-to-one to ``summary`` on ``keys``, using null-safe equality.

    Use this to join many rows to an aggregate. A plain join would reuse the aggregate's partitioning,
    but adaptive query execution (AQE) only splits a skewed key when both sides read directly from a
    shuffle. Null-safe join keys force that shuffle.
    """
    key_aliases = {key: f"other_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(
        summary.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def broadcast_if_small(summary: DataFrame) -> DataFrame:
    """Materialize ``summary`` and add a broadcast hint if its estimated size is within :data:`BROADCAST_BYTES`.

    Spark only learns an aggregate's size after it has started shuffling the other side of the join.
    That is too late when the purpose of the join is to avoid shuffling a large table.
    """
    summary = materialize(summary)
    size_bytes = summary.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    return broadcast(summary) if size_bytes <= BROADCAST_BYTES else summary


def shuffle_if_large(table: DataFrame) -> DataFrame:
    """Count ``table`` and add a sort-merge join hint if it exceeds :data:`MAX_BROADCAST_ROWS` rows.

    Spark estimates table size from compressed files, so millions of highly compressible rows can look
    small enough to broadcast. A streaming query would collect them on the driver for every micro-batch.
    """
    return table.hint("merge") if table.count() > MAX_BROADCAST_ROWS else table


def with_group_totals(
    rows: DataFrame, group: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row.

    A window would move a whole group into one task. Instead, each group is partially aggregated on the
    map side and joined back, which lets AQE split skewed partitions.
    """
    rows = materialize(rows)
    summary = rows.groupBy(*group).agg(
        *(value.alias(name) for name, value in aggregates.items())
    )
    return look_up(rows, summary, group)


def sum_with_min_label(
    rows: DataFrame, keys: Sequence[str], label: str, *sums: Column
) -> DataFrame:
    """Return each group's minimum ``label`` and its ``sums``, which must be able to re-aggregate their output.

    ``min`` on a string forces a sort-based aggregation, so rows are first hash-aggregated per label and
    only the partial sums are sorted. A stream may aggregate only once, so it takes the minimum directly.
    """
    if not rows.isStreaming:
        rows = rows.groupBy(*keys, label).agg(*sums)
    return rows.groupBy(*keys).agg(F.min(label).alias(label), *sums)


def unpivot_metrics(
    rows: DataFrame, keys: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Unpivot ``metrics`` into a ``metric`` name column and a double ``metric_value`` column."""
    quoted_metrics = [f"`{metric}`" for metric in metrics]
    cast_df = rows.select(
        *keys, *(col(metric).cast("double") for metric in quoted_metrics)
    )
    return cast_df.unpivot(list(keys), quoted_metrics, "metric", "metric_value")


def top_k(
    rows: DataFrame, group: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with the row number in ``place``.

    Spark applies the limit on the map side too, so only ``k`` rows per group and task are shuffled.
    """
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return rows.withColumn("place", row_number).filter(col("place") <= k)


def with_running_totals(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    **measures: Column,
) -> DataFrame:
    """Add cumulative sums by ``order`` within groups of any size. Summing the literal 1 gives a rank.

    Each measure adds ``<name>``, the sum up to and including the current row, and ``<name>_total``, the
    group total. Rows are range-partitioned, each partition is summed by one task, and the offsets between
    partitions need only one row per group and partition. ``order`` must break all ties.
    """
    partitioned = rows.repartitionByRange(*group, *order).withColumns(
        {**measures, "range": spark_partition_id()}
    )
    # Range boundaries are sampled, so materialize to give both downstream branches the same partitions.
    partitioned = materialize(partitioned)

    group_window = Window.partitionBy(*group)
    preceding_window = group_window.orderBy("range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        partitioned.groupBy(*group, "range")
        .agg(*(F.sum(name).alias(name) for name in measures))
        .select(
            *group,
            "range",
            *(
                or_zero(F.sum(name).over(preceding_window)).alias(f"{name}_carry")
                for name in measures
            ),
            *(
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in measures
            ),
        )
    )
    running_window = (
        Window.partitionBy(*group, "range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        look_up(partitioned, offsets, [*group, "range"])
        .withColumns(
            {
                name: col(f"{name}_carry") + or_zero(F.sum(name).over(running_window))
                for name in measures
            }
        )
        .drop("range", *(f"{name}_carry" for name in measures))
    )
