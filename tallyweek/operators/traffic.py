"""Aggregate and analyze the hits and conversions tracked by affiliate networks."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, median

from tallyweek.functions.numbers import or_zero, safe_divide, exact_sum
from tallyweek.operators.frames import with_group_totals
from tallyweek.schemas import PARTNERSHIP_KEY, SCORECARD_KEY

_AFFILIATE_WEEK_KEY = ["campaign", "week_no", "affiliate_id"]


def traffic_aggregates() -> list[Column]:
    """Return expressions that sum ``hits`` and ``conversions``, treating nulls as zero."""
    return [or_zero(F.sum(name)).alias(name) for name in ("hits", "conversions")]


def aggregate_weekly_traffic(traffic: DataFrame) -> DataFrame:
    """Compute hits, conversions and conversion rate per campaign, week and affiliate, keeping null keys."""
    sums = traffic.groupBy(*_AFFILIATE_WEEK_KEY).agg(*traffic_aggregates())
    return sums.withColumn("conversion_rate", safe_divide("conversions", "hits"))


def compute_conversion_rates(traffic: DataFrame) -> DataFrame:
    """Return :func:`aggregate_weekly_traffic` with ``campaign_rate``, the campaign's weekly conversion rate."""
    campaign_rate = safe_divide(F.sum("conversions"), F.sum("hits"))
    return with_group_totals(
        aggregate_weekly_traffic(traffic),
        ["campaign", "week_no"],
        campaign_rate=campaign_rate,
    )


def detect_spikes(traffic: DataFrame, min_spike_factor: float = 10) -> DataFrame:
    """Find weeks with at least ``min_spike_factor`` times the partnership's median weekly hits, a sign of bots."""
    weekly_traffic = aggregate_weekly_traffic(
        traffic.dropna(subset=["week_no", "affiliate_id", "hits"])
    )
    return (
        weekly_traffic.withColumn(
            "median_hits", median("hits").over(Window.partitionBy(*PARTNERSHIP_KEY))
        )
        .filter(
            (col("median_hits") > 0)
            & (col("hits") >= min_spike_factor * col("median_hits"))
        )
        .select(
            *PARTNERSHIP_KEY,
            "week_no",
            "hits",
            "conversions",
            "median_hits",
            safe_divide("hits", "median_hits").alias("spike_factor"),
        )
    )


def compute_conversion_gaps(traffic: DataFrame, scorecard: DataFrame) -> DataFrame:
    """Compare network-tracked and attributed conversions per partnership, over weeks that have both."""
    tracked_conversions = (
        traffic.filter(col("conversions").isNotNull())
        .groupBy("campaign", col("week_no").alias("week_name"), "affiliate_id")
        .agg(F.sum("conversions").alias("tracked"))
    )
    return (
        scorecard.filter(col("all_conversions").isNotNull())
        .join(tracked_conversions, SCORECARD_KEY)
        .groupBy(*PARTNERSHIP_KEY)
        .agg(
            count("*").alias("weeks"),
            F.sum("tracked").alias("tracked_conversions"),
            exact_sum("all_conversions").alias("attributed_conversions"),
            count_if(col("tracked") > col("all_conversions")).alias(
                "overclaimed_weeks"
            ),
        )
        .withColumn(
            "claim_ratio", safe_divide("tracked_conversions", "attributed_conversions")
        )
    )
