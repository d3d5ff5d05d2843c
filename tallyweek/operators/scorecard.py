"""The weekly affiliate scorecard: spend, conversions, revenue, order value and acquisition cost.

Spend and attribution rows are unioned and aggregated rather than joined. This shuffles only partial
sums, avoids double counting from join fan-out, and runs unchanged on streams.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, struct, when

from tallyweek.functions.numbers import kpi_columns, safe_divide, sum_columns
from tallyweek.operators.attribution import attribution_lines
from tallyweek.operators.calendar import join_week_exact
from tallyweek.operators.frames import (
    look_up,
    shuffle_if_large,
    sum_with_min_label,
    union_all,
    with_group_totals,
)
from tallyweek.operators.spend import payout_lines, normalize_weekly_spend
from tallyweek.schemas import (
    PERIOD_KEY,
    SCORECARD_KEY,
    SCORECARD_MEASURES,
    WEEK_KEY,
    Feeds,
)

_DIMENSION_COLUMNS = [*WEEK_KEY, "affiliate_id", "affiliate_name", "traffic_source"]
_RATIO_COLUMNS = [
    "new_customer_share",
    "returning_customer_share",
    "all_aov",
    "new_aov",
    "ncac",
    "cac",
]


def weekly_sums(
    feeds: Feeds,
    campaigns: DataFrame,
    calendar: DataFrame,
    year: int,
    keep_unattributed: bool = False,
    named: bool = True,
) -> DataFrame:
    """Sum the five measures for every affiliate week reported by an attribution tool.

    Attribution with a null affiliate id is grouped into one row per week and is never assigned spend.
    ``keep_unattributed`` also keeps spend-only affiliate weeks, and ``named`` includes ``affiliate_name``.
    """
    if any(feed.isStreaming for feed in feeds):
        calendar = shuffle_if_large(calendar)
    attribution = attribution_lines(
        feeds.tiered_attribution, feeds.daily_attribution, campaigns, calendar
    )
    spend = _align_spend_to_calendar(feeds, calendar, year).withColumnRenamed(
        "spend", "total_spend"
    )
    lines = union_all([attribution, spend]).withColumn(
        "attributed", col("feed").isNotNull()
    )
    keys = [*WEEK_KEY, "affiliate_id"]
    measures = [
        *sum_columns(*SCORECARD_MEASURES),
        bool_or("attributed").alias("attributed"),
    ]
    sums = (
        sum_with_min_label(lines, keys, "affiliate_name", *measures)
        if named
        else lines.groupBy(*keys).agg(*measures)
    )
    return (sums if keep_unattributed else sums.filter("attributed")).drop("attributed")


def score(sums: DataFrame, traffic_sources: DataFrame) -> DataFrame:
    """Enrich the output of :func:`weekly_sums` with each affiliate's traffic source and the six ratios."""
    return with_traffic_source(sums, traffic_sources).select(
        *_DIMENSION_COLUMNS, *SCORECARD_MEASURES, *kpi_columns(*_RATIO_COLUMNS)
    )


def ratio_formulas() -> dict[str, Column]:
    """Return the row-level ratio expressions that :func:`score` adds, keyed by column name."""
    return dict(zip(_RATIO_COLUMNS, kpi_columns(*_RATIO_COLUMNS), strict=True))


def with_traffic_source(df: DataFrame, traffic_sources: DataFrame) -> DataFrame:
    """Look up ``traffic_source`` by affiliate id. Duplicate ids resolve to the minimum label."""
    source_lookup = (
        drop_null_affiliate_ids(traffic_sources)
        .groupBy("affiliate_id")
        .agg(F.min("traffic_source").alias("traffic_source"))
    )
    return look_up(df, source_lookup, ["affiliate_id"])


def score_spend_only(
    unified_spend: DataFrame, calendar: DataFrame, traffic_sources: DataFrame
) -> DataFrame:
    """Build a spend-only scorecard with each affiliate's spend and share of the calendar week's total."""
    spend = join_week_exact(
        unified_spend.select(
            *PERIOD_KEY, "affiliate_id", "affiliate_name", "total_spend"
        ),
        calendar,
    )
    with_week_totals = with_group_totals(
        spend, ["campaign", "week_name"], week_spend=F.sum("total_spend")
    )
    return with_traffic_source(with_week_totals, traffic_sources).select(
        *_DIMENSION_COLUMNS,
        "total_spend",
        safe_divide("total_spend", "week_spend").alias("spend_share"),
    )


def diff_scorecards(scorecard: DataFrame, old_scorecard: DataFrame) -> DataFrame:
    """Mark each row as ``inserted``, ``updated`` or ``unchanged`` by comparing measures with ``old_scorecard``."""
    measures = struct(*SCORECARD_MEASURES)
    change_type = (
        when(col("old").isNull(), "inserted")
        .when(col("old") == measures, "unchanged")
        .otherwise("updated")
    )
    return look_up(
        scorecard,
        old_scorecard.select(*SCORECARD_KEY, measures.alias("old")),
        SCORECARD_KEY,
    ).select(
        *SCORECARD_KEY,
        *SCORECARD_MEASURES,
        col("old.total_spend").alias("old_total_spend"),
        change_type.alias("change_type"),
    )


def drop_null_affiliate_ids(df: DataFrame) -> DataFrame:
    """Drop rows with a null ``affiliate_id``."""
    return df.filter(col("affiliate_id").isNotNull())


def _align_spend_to_calendar(feeds: Feeds, calendar: DataFrame, year: int) -> DataFrame:
    weekly = join_week_exact(
        normalize_weekly_spend(feeds.weekly_spend, year).drop("week_name"), calendar
    )
    # Spend is keyed by period, not week number. If the calendar lists a period under several week
    # numbers, each gets the period's unified spend, which counts daily payouts once per listing.
    calendar_with_counts = calendar.selectExpr(
        "*", f"count(*) OVER (PARTITION BY {', '.join(PERIOD_KEY)}) AS listings"
    )
    daily = payout_lines(
        feeds.daily_payouts,
        calendar_with_counts.selectExpr(
            "*", "explode(sequence(1, listings)) AS listing"
        ),
    )
    columns = [*WEEK_KEY, "affiliate_id", "affiliate_name", "spend"]
    return drop_null_affiliate_ids(
        union_all(lines.selectExpr(*columns) for lines in (weekly, daily))
    )
