"""Least-squares linear regressions per series. Each is a grouped aggregate, so millions are fitted in one pass."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    lit,
    log,
    max_by,
    regr_slope,
    regr_sxx,
    regr_sxy,
    when,
)

from tallyweek.functions.numbers import clamp
from tallyweek.operators.channels import CHANNEL
from tallyweek.operators.frames import with_group_totals
from tallyweek.operators.scorecard import drop_null_affiliate_ids
from tallyweek.schemas import PARTNERSHIP_KEY

MIN_WEEKS = 3

# The variation in log spend (as a sum of squares) needed to outweigh the prior elasticity.
# A channel's prior is 1 (proportional response), and a brand's prior is its channel's elasticity.
_CHANNEL_PRIOR_WEIGHT = 0.1
_BRAND_PRIOR_WEIGHT = 10.0
_PLAUSIBLE_ELASTICITY = (0.0, 2.0)


def fit_ncac_trend(scorecard_df: DataFrame) -> DataFrame:
    """Fit each partnership's weekly linear trend in cost per new customer and project it one week ahead."""
    slope = regr_slope("ncac", "week_name")
    next_week = F.max("week_name") + 1
    return (
        drop_null_affiliate_ids(scorecard_df)
        .filter(col("ncac").isNotNull())
        .groupBy(*PARTNERSHIP_KEY)
        .agg(
            count("*").alias("weeks"),
            slope.alias("slope"),
            next_week.alias("next_week"),
            (avg("ncac") + slope * (next_week - avg("week_name"))).alias(
                "projected_ncac"
            ),
        )
        .filter(col("weeks") >= MIN_WEEKS)
    )


def fit_response_curves(channel_weeks_df: DataFrame) -> DataFrame:
    """Fit the spend elasticity of new customers per brand and channel, and predict them at 20% higher spend."""
    elasticity = regr_slope("log_customers", "log_spend")
    mean_spend = avg(col("spend").cast("double"))

    def predict_customers(spend: Column) -> Column:
        return exp(avg("log_customers") + elasticity * (log(spend) - avg("log_spend")))

    return (
        _add_log_columns(channel_weeks_df)
        .groupBy(*CHANNEL)
        .agg(
            count("*").alias("weeks"),
            elasticity.alias("elasticity"),
            mean_spend.alias("mean_spend"),
            predict_customers(mean_spend).alias("expected_customers"),
            predict_customers(1.2 * mean_spend).alias("customers_at_120_pct"),
            (F.min("spend") < F.max("spend")).alias("spend_varies"),
        )
        .filter((col("weeks") >= MIN_WEEKS) & col("spend_varies"))
        .drop("spend_varies")
    )


def forecast_new_customers(channel_weeks_df: DataFrame) -> DataFrame:
    """Forecast each channel's new customers in its brand's latest week from that week's spend alone.

    The model is a log-log regression on the series' earlier weeks. Slope estimates from short series
    are noisy, so each is shrunk toward the channel's pooled slope across all brands. ``baseline`` is
    the last known count and ``actual`` is the held-out count.
    """
    is_held_out = col("held_out")
    train_log_spend = when(~is_held_out, col("log_spend"))
    train_log_customers = when(~is_held_out, col("log_customers"))
    series_stats_df = (
        _add_log_columns(channel_weeks_df)
        .withColumn(
            "held_out",
            col("week_no") == F.max("week_no").over(Window.partitionBy("campaign")),
        )
        .groupBy(*CHANNEL)
        .agg(
            F.max(when(is_held_out, col("week_no"))).alias("week_no"),
            F.max(when(is_held_out, col("new_customers"))).alias("actual"),
            max_by("new_customers", when(~is_held_out, col("week_no"))).alias(
                "baseline"
            ),
            count(train_log_spend).alias("past_weeks"),
            avg(train_log_customers).alias("usual_level"),
            (F.max(when(is_held_out, col("log_spend"))) - avg(train_log_spend)).alias(
                "spend_shift"
            ),
            regr_sxy(train_log_customers, train_log_spend).alias("covariation"),
            regr_sxx(train_log_customers, train_log_spend).alias("variation"),
        )
    )
    pooled_slope = _regularized_slope(
        F.sum("covariation"), F.sum("variation"), lit(1.0), _CHANNEL_PRIOR_WEIGHT
    )
    brand_slope = _regularized_slope(
        col("covariation"), col("variation"), col("pooled"), _BRAND_PRIOR_WEIGHT
    )
    predicted = exp(
        col("usual_level")
        + clamp(brand_slope, *_PLAUSIBLE_ELASTICITY) * col("spend_shift")
    )
    return (
        with_group_totals(series_stats_df, ["channel"], pooled=pooled_slope)
        .filter(col("actual").isNotNull() & (col("past_weeks") >= MIN_WEEKS))
        .select(*CHANNEL, "week_no", "actual", "baseline", predicted.alias("predicted"))
    )


def _add_log_columns(channel_weeks_df: DataFrame) -> DataFrame:
    positive_df = channel_weeks_df.filter(
        (col("spend") > 0) & (col("new_customers") > 0)
    )
    return positive_df.withColumns(
        {"log_spend": log("spend"), "log_customers": log("new_customers")}
    )


def _regularized_slope(
    sxy: Column, sxx: Column, prior_slope: Column, prior_weight: float
) -> Column:
    return (sxy + prior_weight * prior_slope) / (sxx + prior_weight)
