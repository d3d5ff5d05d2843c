"""Analytics jobs over the scorecard, tracked traffic and the account managers' workbooks."""

from pyspark.sql import DataFrame, SparkSession

from tallyweek.operators import affiliates, rollups, sheets, traffic, trends
from tallyweek.plans.inputs import Inputs
from tallyweek.settings import NCAC_THRESHOLD


def brand_weekly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each brand's weekly spend, revenue, customers and acquisition costs across its affiliates."""
    return rollups.compute_brand_totals(Inputs(spark, data_dir).affiliate_weeks())


def brand_trend_since_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in each brand's spend, revenue and cost per new customer since its first week."""
    return trends.compute_trend_since_start(brand_weekly_totals(spark, data_dir))


def traffic_source_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each traffic source's share of brand revenue, cost per new customer and conversion rate."""
    inputs = Inputs(spark, data_dir)
    return rollups.evaluate_sources(
        inputs.sourced_weeks(), inputs["affiliate_traffic"], inputs["traffic_sources"]
    )


def traffic_medium_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute spend, revenue and cost per new customer for each medium in the compound source labels."""
    return rollups.compute_medium_mix(Inputs(spark, data_dir).sourced_weeks())


def revenue_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each affiliate's share of brand revenue and how concentrated that revenue is."""
    return rollups.compute_revenue_contribution(
        Inputs(spark, data_dir).affiliate_weeks()
    )


def kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build dashboard totals and subtotals for every combination of brand, month and traffic source."""
    return rollups.build_kpi_cube(Inputs(spark, data_dir).sourced_weeks())


def cross_campaign_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare what a brand pays an affiliate per new customer with what all other brands pay it."""
    return rollups.benchmark_across_campaigns(Inputs(spark, data_dir).affiliate_weeks())


def affiliate_week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute week-over-week changes in each affiliate's spend, revenue, customers and cost per new customer."""
    return trends.compute_week_over_week(Inputs(spark, data_dir).affiliate_weeks())


def classify_affiliates(
    spark: SparkSession, data_dir: str, threshold: float = NCAC_THRESHOLD
) -> DataFrame:
    """Classify affiliate weeks as top or red zone by cost and trend, flagging growth that offsets a red zone."""
    return trends.classify(Inputs(spark, data_dir).affiliate_weeks(), threshold)


def red_zone_streaks(
    spark: SparkSession, data_dir: str, threshold: float = NCAC_THRESHOLD
) -> DataFrame:
    """Find each affiliate's streaks of consecutive red-zone weeks and their cost above the threshold."""
    return trends.find_red_zone_streaks(
        Inputs(spark, data_dir).affiliate_weeks(), threshold
    )


def affiliate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag weeks in which an affiliate's cost per new customer is an outlier for it or changed sharply."""
    return trends.flag_outliers(Inputs(spark, data_dir).affiliate_weeks())


def biggest_movers(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """Find the ``k`` most improved and most declined affiliates per brand and week."""
    return trends.find_biggest_movers(Inputs(spark, data_dir).affiliate_weeks(), k=k)


def rolling_four_week_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth each affiliate's cost per new customer and return on spend over a trailing four-week window."""
    return trends.compute_rolling_kpis(
        Inputs(spark, data_dir).affiliate_weeks(), weeks=4
    )


def ncac_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each brand's weekly change in cost per new customer into per-affiliate contributions."""
    return trends.compute_ncac_contributions(Inputs(spark, data_dir).affiliate_weeks())


def affiliate_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long affiliates keep earning after their first paid week with a brand."""
    return affiliates.build_retention_cohorts(Inputs(spark, data_dir)["daily_payouts"])


def affiliate_conversion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each affiliate's weekly hits and conversion rate, along with the campaign-wide rate."""
    return traffic.compute_conversion_rates(
        Inputs(spark, data_dir)["affiliate_traffic"]
    )


def sheet_unpivot(
    spark: SparkSession, data_dir: str, csv_folder: str | None = None
) -> DataFrame:
    """Unpivot the period columns of each workbook's first sheet into long-format numeric rows."""
    return sheets.unpivot_periods(Inputs(spark, data_dir).sheet_rows(csv_folder))


def sheet_last_two_periods(
    spark: SparkSession, data_dir: str, csv_folder: str | None = None
) -> DataFrame:
    """Compute the growth of each company's metrics between the last two period columns of its workbook."""
    return sheets.compare_last_two_periods(
        Inputs(spark, data_dir).sheet_rows(csv_folder)
    )
