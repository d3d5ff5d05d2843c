"""Reallocate a brand's budget across sources, preserving the total and bounding each change."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from tallyweek.functions.numbers import clamp
from tallyweek.operators.frames import look_up, with_running_totals
from tallyweek.settings import MIN_BUDGET_FACTOR, MAX_BUDGET_FACTOR
from tallyweek.workspace import materialize


def reallocate_budget(
    sources_df: DataFrame,
    min_factor: float = MIN_BUDGET_FACTOR,
    max_factor: float = MAX_BUDGET_FACTOR,
) -> DataFrame:
    """Add ``new_budget``: the brand's spend allocated in proportion to new customers, within the bounds.

    Sources without positive ``total_spend`` and ``new_conversions`` are excluded and get a null budget.
    """
    weight = when(
        (col("total_spend") > 0) & (col("new_conversions") > 0), col("new_conversions")
    )
    return allocate_bounded_budget(
        sources_df,
        "traffic_source",
        col("total_spend"),
        weight,
        lit(0),
        min_factor,
        max_factor,
    )


def allocate_bounded_budget(
    df: DataFrame,
    key_col: str,
    spend: Column,
    slope: Column,
    offset: Column,
    min_factor: float,
    max_factor: float,
) -> DataFrame:
    """Add ``new_budget = slope * level + offset``, clamped between ``min_factor`` and ``max_factor`` times ``spend``.

    For each campaign, solve for the level at which the new budgets sum to its total spend. The sum is
    piecewise linear in the level, with a breakpoint wherever a row leaves its lower bound or reaches its
    upper bound. Running totals evaluate it at every breakpoint, so the level is interpolated exactly,
    without iterating. Rows with a null ``slope`` are excluded; all other slopes and spends must be positive.
    """
    if not 0 <= min_factor < 1 < max_factor:
        raise ValueError("The floor must lie below 1 and the ceiling above it.")
    line_params = struct(spend, slope, offset).cast(
        "struct<spend: double, slope: double, offset: double>"
    )
    params_df = materialize(df.withColumn("line", line_params))
    spend, slope, offset = (
        col(f"line.{name}") for name in ("spend", "slope", "offset")
    )

    breakpoints = array(
        struct(
            ((min_factor * spend - offset) / slope).alias("level"), slope.alias("turn")
        ),
        struct(
            ((max_factor * spend - offset) / slope).alias("level"),
            (-slope).alias("turn"),
        ),
    )
    cumulative_df = with_running_totals(
        params_df.filter(slope.isNotNull()).select(
            "campaign", key_col, "line", inline(breakpoints)
        ),
        ["campaign"],
        ["level", key_col, "turn"],
        steepness=col("turn"),
        intercept=-col("turn") * col("level"),
        above_floors=when(col("turn") > 0, (1 - min_factor) * spend),
    )
    surplus = (
        col("steepness") * col("level") + col("intercept") - col("above_floors_total")
    )
    point = struct("level", surplus.alias("surplus"))
    lower = F.max(when(surplus <= 0, point))
    upper = F.min(when(surplus > 0, point))
    fraction = lower["surplus"] / (lower["surplus"] - upper["surplus"])
    interpolated_level = lower["level"] + fraction * (upper["level"] - lower["level"])
    levels_df = cumulative_df.groupBy("campaign").agg(interpolated_level.alias("level"))

    budget = clamp(
        slope * col("level") + offset, min_factor * spend, max_factor * spend
    )
    return look_up(params_df, levels_df, ["campaign"]).select(
        *df.columns, budget.alias("new_budget")
    )
