"""Jobs for approximate aggregates, forecasts, machine learning models and budget proposals."""

from pyspark.sql import DataFrame, SparkSession

from tallyweek.models import (
    budgets,
    cost_effects,
    curves,
    estimates,
    learning,
    media_mix,
    recommendations,
)
from tallyweek.operators import channels, rollups
from tallyweek.plans.inputs import Inputs
from tallyweek.sources.catalog import TableStore
from tallyweek.workspace import get_job_folder


def approx_active_affiliates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the distinct affiliates and partnerships paid each week, and the cumulative affiliate count.

    Overwrites the ``weekly_affiliate_sketches`` table, which supports estimates over any range of weeks.
    """
    sketches = estimates.build_weekly_sketches(Inputs(spark, data_dir)["daily_payouts"])
    store = TableStore(spark, get_job_folder(spark, output_dir))
    return estimates.estimate_active_by_week(
        store.replace("weekly_affiliate_sketches", sketches)
    )


def approx_ncac_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate agency-wide percentiles of weekly cost per new customer as a benchmark for each traffic source."""
    return estimates.estimate_ncac_quantiles(Inputs(spark, data_dir).sourced_weeks())


def approx_heavy_affiliates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter affiliates whose large share of all payouts is a concentration risk for the agency."""
    return estimates.find_heavy_hitter_affiliates(
        Inputs(spark, data_dir)["daily_payouts"]
    )


def budget_reallocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reallocate each brand's budget to cheaper traffic sources, preserving the total and capping each change."""
    source_totals = rollups.compute_source_totals(
        Inputs(spark, data_dir).sourced_weeks()
    ).drop("all_revenue")
    return budgets.reallocate_budget(source_totals).dropna(subset=["new_budget"])


def cost_effects_by_affiliate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a cost factor for each brand and affiliate to separate affiliate effects from brand effects."""
    return cost_effects.fit_cost_effects(Inputs(spark, data_dir).affiliate_weeks())


def affiliate_ncac_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each affiliate's trend in cost per new customer and project it to the next week."""
    return curves.fit_ncac_trend(Inputs(spark, data_dir).affiliate_weeks())


def channel_response_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit new-customer response curves per brand and channel, and estimate the lift from 20% more spend."""
    return curves.fit_response_curves(
        channels.weekly_sums(Inputs(spark, data_dir)["channel_metrics"])
    )


def channel_customer_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each channel's new customers from spend and history, testing on each brand's latest week."""
    return curves.forecast_new_customers(
        channels.weekly_sums(Inputs(spark, data_dir)["channel_metrics"])
    )


def media_mix_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate incremental revenue per channel and the optimal budget split, given adstock, saturation and seasonality."""
    return media_mix.fit_channel_mix(
        channels.weekly_sums(Inputs(spark, data_dir)["channel_metrics"])
    )


def brand_media_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a media mix model on bookings and each brand's total revenue, without channel-level attribution."""
    return media_mix.fit_brand_mix(Inputs(spark, data_dir)["media_history"])


def red_zone_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each affiliate's red-zone probability for the next week, testing on each brand's latest week."""
    return learning.predict_red_zone(Inputs(spark, data_dir).affiliate_weeks())


def affiliate_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster affiliates into five segments by acquisition cost, order value and share of new customers."""
    return learning.segment_affiliates(Inputs(spark, data_dir).affiliate_weeks())


def traffic_source_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute traffic sources from affiliate performance to fill gaps in the manually maintained lookup."""
    inputs = Inputs(spark, data_dir)
    return learning.impute_traffic_sources(
        inputs.sourced_weeks(), inputs["affiliate_traffic"]
    )


def affiliate_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten affiliates for each brand to recruit, based on the affiliates that similar brands pay."""
    return recommendations.recommend_with_holdout(
        Inputs(spark, data_dir)["daily_payouts"]
    )
