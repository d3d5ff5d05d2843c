"""Media mix model that estimates each channel's incremental revenue and optimises the budget allocation.

The model is defined in :mod:`~tallyweek.models.response_fit`. Spark aggregates the input to one row per
brand, channel and week, and each task then fits a batch of brands. The estimates come from observed
variation in spend, not from experiments, so treat them as guidance.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    col,
    collect_list,
    desc,
    lit,
    size,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyweek.models.response_fit import (
    SHAPE_LIMIT,
    ResponseFit,
    Series,
    optimize_budget_split,
    fit_all_series,
    apply_saturation,
)
from tallyweek.settings import MIN_BUDGET_FACTOR, MAX_BUDGET_FACTOR
from tallyweek.workspace import get_task_count

_RESULT_COLUMN_TYPES = {
    "campaign": "string",
    "channel": "string",
    "weeks": "bigint",
    "carry_over": "double",
    "half_saturation_spend": "double",
    "at_limit": "boolean",
    "r_squared": "double",
    "caused_revenue": "double",
    "caused_revenue_pct": "double",
    "weekly_spend": "double",
    "proposed_weekly_spend": "double",
    "weekly_revenue_gain": "double",
}
_ESTIMATE_COLUMNS = ["carry_over", "bend", "effect", "caused_revenue", "r_squared"]
_INPUT_COLUMNS = ["series", "week_no", "channel", "spend", "revenue"]
# Approximate number of input rows that a task unpacks per chunk.
_ROWS_AT_ONCE = 1 << 18

Columns = dict[str, np.ndarray]


def fit_channel_mix(
    channel_weeks: DataFrame,
    min_factor: float = MIN_BUDGET_FACTOR,
    max_factor: float = MAX_BUDGET_FACTOR,
) -> DataFrame:
    """Fit each channel to its own reported revenue and return one row per brand and channel.

    ``half_saturation_spend`` is null for a channel that shows no saturation, and ``at_limit`` flags a
    carry-over or saturation parameter at its upper bound, where it is not identifiable from the data.
    The proposed budget preserves the brand's total and equalises marginal returns within the bounds.
    Channels with too few weeks or constant spend get null estimates and keep their current spend.
    """
    rows = channel_weeks.selectExpr(
        "campaign",
        "channel AS series",
        "week_no",
        "channel",
        "spend",
        "all_revenue AS revenue",
    )
    return _fit_brands(rows.where(col("spend").isNotNull()), min_factor, max_factor)


def fit_brand_mix(
    history: DataFrame,
    min_factor: float = MIN_BUDGET_FACTOR,
    max_factor: float = MAX_BUDGET_FACTOR,
) -> DataFrame:
    """Like :func:`fit_channel_mix`, but fit all of a brand's channels jointly to its total revenue.

    Spend is summed per channel and week, a missing week counts as zero spend, and duplicate revenue
    rows count once.
    """
    rows = (
        history.where(col("week_no").isNotNull())
        .groupBy("campaign", lit("").alias("series"), "week_no", "channel")
        .agg(F.sum("spend").alias("spend"), avg("revenue").alias("revenue"))
    )
    return _fit_brands(rows, min_factor, max_factor)


def _fit_brands(rows: DataFrame, min_factor: float, max_factor: float) -> DataFrame:
    schema = StructType.fromDDL(
        ", ".join(
            f"{name} {data_type}" for name, data_type in _RESULT_COLUMN_TYPES.items()
        )
    )
    arrow_schema = to_arrow_schema(schema)

    # A series has only a few dozen rows, so the pandas overhead is worthwhile only with multiple channels.
    def pivot_spend(
        records: Columns, weeks: np.ndarray, num_channels: int
    ) -> np.ndarray:
        if num_channels > 1:
            pivoted = pd.DataFrame(records).pivot(
                index="week_no", columns="channel", values="spend"
            )
            return pivoted.reindex(weeks).fillna(0.0).clip(lower=0.0).to_numpy()
        spend = np.zeros((len(weeks), num_channels))
        has_week = ~np.isnan(records["week_no"])
        spend[np.searchsorted(weeks, records["week_no"][has_week])] = np.fmax(
            records["spend"][has_week, None], 0
        )
        return spend

    def prepare_series(series: Columns) -> tuple[Columns, Series]:
        has_week = ~np.isnan(series["week_no"])
        has_channel = np.not_equal(series["channel"], None)
        weeks, week_idx = np.unique(series["week_no"][has_week], return_inverse=True)
        channel_names = np.unique(series["channel"][has_channel])
        revenue = np.full(len(weeks), np.nan)
        np.fmax.at(revenue, week_idx, series["revenue"][has_week])
        spend = pivot_spend(
            {name: values[has_channel] for name, values in series.items()},
            weeks,
            len(channel_names),
        )
        mean_spend = spend.sum(axis=0) / (len(weeks) or np.nan)

        has_variation = (spend != spend[:1]).any(axis=0)
        observed_weeks = np.full(
            len(channel_names), np.count_nonzero(~np.isnan(revenue))
        )
        channels = {
            "channel": channel_names,
            "weeks": observed_weeks,
            "weekly_spend": mean_spend,
            "varied": has_variation,
        }
        return channels, (
            weeks,
            spend[:, has_variation] / mean_spend[has_variation],
            revenue,
        )

    def prepare_brand(brand: Columns) -> list[tuple[Columns, Series]]:
        series_masks = (
            brand["series"] == series for series in np.unique(brand["series"])
        )
        return [
            prepare_series({name: values[mask] for name, values in brand.items()})
            for mask in series_masks
        ]

    def with_estimates(channels: Columns, fit: ResponseFit | None) -> Columns:
        estimates = np.full((len(_ESTIMATE_COLUMNS), len(channels["varied"])), np.nan)
        if fit:
            estimates[:, channels["varied"]] = np.broadcast_arrays(*fit)
        return channels | dict(zip(_ESTIMATE_COLUMNS, estimates, strict=True))

    def propose_budget(campaign: str, brand: Columns, fits: list[Columns]) -> Columns:
        channels = {
            name: np.concatenate([fit[name] for fit in fits]) for name in fits[0]
        }
        spend, effect, bend = (
            channels[name] for name in ("weekly_spend", "effect", "bend")
        )
        is_fitted = ~np.isnan(effect)
        factor = np.ones(len(effect))
        if is_fitted.any():
            factor[is_fitted] = optimize_budget_split(
                spend[is_fitted],
                effect[is_fitted],
                bend[is_fitted],
                min_factor,
                max_factor,
            )
        channels.update(
            campaign=np.array([campaign] * len(effect), object),
            half_saturation_spend=spend * (1 - bend) / np.where(bend > 0, bend, np.nan),
            at_limit=np.where(
                is_fitted, np.fmax(channels["carry_over"], bend) >= SHAPE_LIMIT, None
            ),
            caused_revenue_pct=100
            * channels["caused_revenue"]
            / (np.nansum(brand["revenue"]) or np.nan),
            proposed_weekly_spend=factor * spend,
            weekly_revenue_gain=effect * (apply_saturation(factor, bend) - 1),
        )
        return channels

    def fit_chunk(batch: pa.RecordBatch) -> pa.RecordBatch:
        records = batch["booked"].flatten()
        input_columns = {
            name: records.field(name).to_numpy(zero_copy_only=False)
            for name in _INPUT_COLUMNS
        }
        brand_offsets = pairwise(
            [0, *np.cumsum(batch["booked"].value_lengths().to_numpy())]
        )
        brands = [
            {name: values[start:end] for name, values in input_columns.items()}
            for start, end in brand_offsets
        ]
        prepared = list(map(prepare_brand, brands))
        fits = iter(
            fit_all_series(
                [series for brand_series in prepared for _, series in brand_series]
            )
        )
        proposals = [
            propose_budget(
                campaign,
                brand,
                [with_estimates(channels, next(fits)) for channels, _ in brand_series],
            )
            for campaign, brand, brand_series in zip(
                batch["campaign"].to_pylist(), brands, prepared, strict=True
            )
        ]
        output_columns = {
            name: np.concatenate([proposal[name] for proposal in proposals])
            for name in arrow_schema.names
        }
        arrays = [
            pa.array(output_columns[field.name], field.type, from_pandas=True)
            for field in arrow_schema
        ]
        return pa.record_batch(arrays, schema=arrow_schema)

    def fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk_ids = (
                np.cumsum(batch["booked"].value_lengths().to_numpy()) // _ROWS_AT_ONCE
            )
            for chunk_id in np.unique(chunk_ids):
                yield fit_chunk(batch.filter(chunk_ids == chunk_id))

    typed_df = rows.withColumns(
        {name: col(name).cast("double") for name in ("week_no", "spend", "revenue")}
    )
    brands_df = typed_df.groupBy("campaign").agg(
        collect_list(struct(*_INPUT_COLUMNS)).alias("booked")
    )
    brands_df = brands_df.withColumn("weeks", size(array_distinct("booked.week_no")))
    # Fitting is far more expensive than the data size suggests, so set the partition count explicitly.
    # Only series of equal length can be batched, so range-partition by week count to co-locate them.
    partitioned_df = brands_df.repartitionByRange(
        get_task_count(rows.sparkSession), desc("weeks"), "campaign"
    )
    return partitioned_df.mapInArrow(fit_batches, schema)
