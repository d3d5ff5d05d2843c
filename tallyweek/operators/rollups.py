"""Scorecard rollups by brand, traffic source, medium and affiliate. Ratios are derived from the sums."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    col,
    count,
    count_distinct,
    explode_outer,
    grouping_id,
    lit,
    size,
    split,
    transform,
    trim,
    trunc,
    when,
)

from tallyweek.functions.numbers import (
    kpi_columns,
    or_zero,
    safe_divide,
    exact_sum_or_zero,
    sum_columns,
)
from tallyweek.functions.text import ascii_lower
from tallyweek.operators.frames import (
    look_up,
    unpivot_metrics,
    with_group_totals,
    with_running_totals,
)
from tallyweek.operators.scorecard import drop_null_affiliate_ids, with_traffic_source
from tallyweek.schemas import PARTNERSHIP_KEY, SCORECARD_MEASURES, WEEK_KEY

SOURCE_KEY = ["campaign", "traffic_source"]
SHEET_METRICS = ["total_spend", "all_revenue", "new_conversions", "ncac"]

_HEADLINE_MEASURES = ["total_spend", "all_revenue", "new_conversions"]


def compute_brand_totals(scorecard: DataFrame) -> DataFrame:
    """Aggregate the scorecard across affiliates to one row per brand and week."""
    sums = scorecard.groupBy(*WEEK_KEY).agg(
        count("affiliate_id").alias("affiliates"), *sum_columns(*SCORECARD_MEASURES)
    )
    return sums.select(
        "*", *kpi_columns("new_customer_share", "all_aov", "new_aov", "ncac", "cac")
    )


def pivot_recent_weeks(
    weekly_totals: DataFrame, num_weeks: int = 6, metrics: Sequence[str] = SHEET_METRICS
) -> DataFrame:
    """Pivot the last ``num_weeks`` week numbers into columns, oldest first, with one row per brand and metric."""
    with_latest_week = weekly_totals.withColumn(
        "latest_week", F.max("week_name").over(Window.partitionBy("campaign"))
    )
    weeks_ago = col("latest_week") - col("week_name")
    week_columns = [
        F.max(when(weeks_ago == offset, col("metric_value"))).alias(
            f"back_{offset}" if offset else "latest"
        )
        for offset in reversed(range(num_weeks))
    ]
    return (
        unpivot_metrics(
            with_latest_week.filter(weeks_ago < num_weeks),
            ["campaign", "latest_week", "week_name"],
            metrics,
        )
        .groupBy("campaign", "metric", "latest_week")
        .agg(*week_columns)
    )


def compute_source_totals(scorecard: DataFrame) -> DataFrame:
    """Sum spend, revenue and new customers per brand and traffic source. Null sources form their own group."""
    return scorecard.groupBy(*SOURCE_KEY).agg(*sum_columns(*_HEADLINE_MEASURES))


def evaluate_sources(
    scorecard: DataFrame, traffic: DataFrame, traffic_sources: DataFrame
) -> DataFrame:
    """Compute each source's cost per new customer, share of brand revenue and tracked conversion rate."""
    partnership_traffic = traffic.groupBy(*PARTNERSHIP_KEY).agg(
        F.sum("hits").alias("hits"), F.sum("conversions").alias("tracked")
    )
    traffic_by_source = (
        with_traffic_source(partnership_traffic, traffic_sources)
        .groupBy(*SOURCE_KEY)
        .agg(F.sum("hits").alias("hits"), F.sum("tracked").alias("tracked_conversions"))
    )
    brand_revenue = F.sum("all_revenue").over(Window.partitionBy("campaign"))
    source_totals = compute_source_totals(scorecard).withColumn(
        "brand_revenue", brand_revenue
    )
    return look_up(source_totals, traffic_by_source, SOURCE_KEY).select(
        *SOURCE_KEY,
        *_HEADLINE_MEASURES,
        *kpi_columns("ncac"),
        (100 * safe_divide("all_revenue", "brand_revenue")).alias("revenue_pct"),
        "hits",
        "tracked_conversions",
        safe_divide("tracked_conversions", "hits").alias("conversion_rate"),
    )


def compute_medium_mix(scorecard: DataFrame) -> DataFrame:
    """Compute totals per brand and medium, splitting a label such as ``A + B, C`` equally among its media."""
    tokens = transform(
        split(ascii_lower("traffic_source"), "[+,]"), lambda token: trim(token)
    )
    distinct_media = array_distinct(array_remove(tokens, ""))
    allocated_sums = [
        F.sum(safe_divide(or_zero(name), size("media"))).alias(name)
        for name in _HEADLINE_MEASURES
    ]
    return (
        compute_source_totals(scorecard)
        .withColumn(
            "media",
            when(size(distinct_media) > 0, distinct_media).otherwise(lit(["unknown"])),
        )
        .withColumn("medium", explode_outer("media"))
        .groupBy("campaign", "medium")
        .agg(*allocated_sums)
        .select("*", *kpi_columns("ncac"))
    )


def compute_revenue_contribution(scorecard: DataFrame) -> DataFrame:
    """Rank each brand's affiliates by descending revenue, with their individual and cumulative shares."""
    revenue = scorecard.groupBy(*PARTNERSHIP_KEY).agg(
        exact_sum_or_zero("all_revenue").alias("all_revenue")
    )
    order = [col("all_revenue").desc(), col("affiliate_id").asc_nulls_last()]
    ranked = with_running_totals(
        revenue, ["campaign"], order, place=lit(1), earned=col("all_revenue")
    )
    return ranked.select(
        *PARTNERSHIP_KEY,
        "all_revenue",
        col("place").cast("int"),
        (100 * safe_divide("all_revenue", "earned_total")).alias("revenue_pct"),
        (100 * safe_divide("earned", "earned_total")).alias("cumulative_pct"),
    )


def build_kpi_cube(scorecard: DataFrame) -> DataFrame:
    """Build a cube of totals over brand, month and traffic source.

    ``rolled_up`` is the grouping ID bitmask (4 brand, 2 month, 1 source), which distinguishes a subtotal
    from a null label. Weeks are pre-aggregated into months because the cube expands every row 8 times.
    """
    dimensions = ["campaign", "month_start", "traffic_source"]
    return (
        scorecard.withColumn("month_start", trunc("week_start_date", "month"))
        .groupBy(*dimensions, "affiliate_id")
        .agg(*sum_columns(*_HEADLINE_MEASURES))
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            count_distinct("affiliate_id").alias("affiliates"),
            *sum_columns(*_HEADLINE_MEASURES),
        )
        .select(
            "rolled_up",
            *dimensions,
            "affiliates",
            *_HEADLINE_MEASURES,
            *kpi_columns("ncac", "return_on_spend"),
        )
    )


def compute_partnership_costs(scorecard: DataFrame) -> DataFrame:
    """Compute spend, new customers and their ratio per partnership, over weeks where both are non-null."""
    return (
        drop_null_affiliate_ids(scorecard)
        .dropna(subset=["total_spend", "new_conversions"])
        .groupBy(*PARTNERSHIP_KEY)
        .agg(*sum_columns("total_spend", "new_conversions"))
        .select("*", *kpi_columns("ncac"))
    )


def benchmark_across_campaigns(scorecard: DataFrame) -> DataFrame:
    """Compare what a brand pays an affiliate per new customer with what all other brands pay it.

    Other brands' totals are the affiliate's total minus the brand's own, which avoids a self-join.
    """
    with_affiliate_totals = with_group_totals(
        compute_partnership_costs(scorecard),
        ["affiliate_id"],
        brands=count("*"),
        overall_spend=F.sum("total_spend"),
        overall_conversions=F.sum("new_conversions"),
    )
    other_ncac = safe_divide(
        col("overall_spend") - col("total_spend"),
        col("overall_conversions") - col("new_conversions"),
    )
    return with_affiliate_totals.select(
        *PARTNERSHIP_KEY,
        "total_spend",
        "new_conversions",
        "ncac",
        (col("brands") - 1).alias("other_campaigns"),
        other_ncac.alias("other_ncac"),
        safe_divide("ncac", other_ncac).alias("cost_index"),
    )
