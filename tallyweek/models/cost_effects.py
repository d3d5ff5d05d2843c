"""Fit one cost factor per brand and one per affiliate, jointly across the agency.

The model is a ridge regression: log cost = mean + brand effect + affiliate effect, with an L2 penalty
of 1 on every effect. There is one parameter per brand and per affiliate, so the parameters stay in
DataFrames throughout. Given the brand effects, each affiliate effect has a closed form. The reduced
system is solved by preconditioned conjugate gradients, which collects only scalars to the driver.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, lit, log

from tallyweek.operators.frames import look_up, union_all, with_group_totals
from tallyweek.operators.rollups import compute_partnership_costs
from tallyweek.schemas import PARTNERSHIP_KEY
from tallyweek.workspace import checkpoint_to_table


def fit_cost_effects(scorecard_df: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Estimate each brand's and affiliate's ``cost_factor``: 1.2 means 20% higher cost, controlling for its partners.

    The normal equations are diagonally dominant by a margin of 1, so the error in any effect is bounded
    by the largest absolute residual. Iteration stops when that is within ``tolerance``.
    """
    costs_df = (
        compute_partnership_costs(scorecard_df)
        .filter((col("total_spend") > 0) & (col("new_conversions") > 0))
        .select(*PARTNERSHIP_KEY, log("ncac").alias("log_cost"))
    )
    pairs_df = with_group_totals(
        costs_df, ["affiliate_id"], brands=count("*"), usual_log_cost=avg("log_cost")
    )
    pairs_df = checkpoint_to_table(pairs_df.withColumn("pull", 1 / (col("brands") + 1)))
    global_mean = pairs_df.agg(avg("log_cost")).first()[0] or 0.0

    brand_effects_df = _solve_brand_effects(pairs_df, global_mean, tolerance)
    affiliate_effects_df = (
        pairs_df.join(brand_effects_df, "campaign")
        .groupBy("affiliate_id")
        .agg(
            count("*").alias("pairs"),
            F.sum(col("pull") * (col("log_cost") - global_mean - col("effect"))).alias(
                "effect"
            ),
        )
    )
    return union_all(
        effects_df.select(
            lit(kind).alias("kind"),
            col(key_col).alias("entity"),
            "pairs",
            exp("effect").alias("cost_factor"),
        )
        for kind, key_col, effects_df in (
            ("campaign", "campaign", brand_effects_df),
            ("affiliate", "affiliate_id", affiliate_effects_df),
        )
    )


def _solve_brand_effects(
    pairs_df: DataFrame, global_mean: float, tolerance: float
) -> DataFrame:
    initial_affiliate_effect = (
        col("pull") * col("brands") * (col("usual_log_cost") - global_mean)
    )
    state_df = checkpoint_to_table(
        pairs_df.groupBy("campaign").agg(
            count("*").alias("pairs"),
            (1 + F.sum(1 - col("pull"))).alias("diagonal"),
            F.sum(col("log_cost") - global_mean - initial_affiliate_effect).alias(
                "residual"
            ),
            lit(0.0).alias("effect"),
            lit(0.0).alias("direction"),
        )
    )
    residual = col("residual")
    direction = col("direction")
    preconditioned = residual / col("diagonal")
    previous_norm = 1.0
    while True:
        norm, max_residual = _collect_scalars(
            state_df, F.sum(residual * preconditioned), F.max(F.abs(residual))
        )
        if max_residual <= tolerance:
            return state_df
        state_df = state_df.withColumn(
            "direction", preconditioned + norm / previous_norm * direction
        )
        state_df = checkpoint_to_table(_apply_normal_matrix(state_df, pairs_df))
        (curvature,) = _collect_scalars(state_df, F.sum(direction * col("response")))
        step_size = norm / curvature
        state_df = state_df.withColumns(
            {
                "effect": col("effect") + step_size * direction,
                "residual": residual - step_size * col("response"),
            }
        )
        previous_norm = norm


def _apply_normal_matrix(state_df: DataFrame, pairs_df: DataFrame) -> DataFrame:
    """Set ``response`` to the reduced normal matrix times ``direction``, in two passes over the pairs."""
    affiliate_sums_df = (
        pairs_df.join(state_df, "campaign")
        .groupBy("affiliate_id")
        .agg(F.sum(col("pull") * col("direction")).alias("absorbed"))
    )
    brand_sums_df = (
        look_up(pairs_df, affiliate_sums_df, ["affiliate_id"])
        .groupBy("campaign")
        .agg(F.sum("absorbed").alias("returned"))
    )
    product = (col("pairs") + 1) * col("direction") - col("returned")
    return (
        state_df.join(brand_sums_df, "campaign")
        .withColumn("response", product)
        .drop("returned")
    )


def _collect_scalars(state_df: DataFrame, *aggregates: Column) -> list[float]:
    return [value or 0.0 for value in state_df.agg(*aggregates).first()]
