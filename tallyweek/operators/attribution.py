"""Affiliate attribution from two feeds: weekly cohort files (tiered) and dated rows (daily).

Each feed is enriched with an affiliate id, period and measures, then filtered by an ordered set of
rules. The dropped-row audit uses the same rules, so it stays consistent with the feeds.
A feed's *lines* are the rows that pass these filters, joined to their calendar week.

To build the lines, campaign settings are joined to the calendar first. Each feed then needs a single
join on campaign and week, after its file names and JSON have been parsed into dates and ids.
"""

from pyspark.sql import DataFrame

from tallyweek.functions.affiliates import (
    UNFILLED_ID_MACRO,
    id_from_platform,
    id_from_tier,
)
from tallyweek.functions.file_names import cohort_period
from tallyweek.functions.numbers import sum_columns
from tallyweek.operators.calendar import (
    join_week_exact,
    join_week_range,
    with_report_day,
)
from tallyweek.operators.frames import union_all, with_expensive_column
from tallyweek.schemas import ATTRIBUTION_MEASURES, WEEK_KEY

_SALT_BUCKETS = 32
_ALLOW_LISTED = "array_contains(campaign_numbers, campaign_id)"
_MATCHES_NETWORK_LABEL = "campaign_id = network_label"

# Predicates that an enriched row must satisfy, keyed by the drop reason reported on failure.
TIERED_RULES = {
    "other_channel": "tier_1 = 'Affiliate'",
    "excluded_network": "(tier_2 = excluded_network) IS NOT TRUE",
    "no_numeric_tier": "tier_3 NOT RLIKE '^[A-Za-z]'",
}
DAILY_RULES = {
    "unknown_campaign": "configured",
    "other_channel": f"{_ALLOW_LISTED} OR {_MATCHES_NETWORK_LABEL}",
    "placeholder_id": f"(affiliate_id IN (network_label, '{UNFILLED_ID_MACRO}')) IS NOT TRUE",
}

# Map each tool's columns to the four common measures. A cohort file contributes 0 to the other cohort's measures.
_TIERED_MEASURES = [
    "if(period.all_customers, conversions, 0) AS all_conversions",
    "if(period.all_customers, revenue, 0) AS all_revenue",
    "if(period.all_customers, 0, conversions) AS new_conversions",
    "if(period.all_customers, 0, revenue) AS new_revenue",
]
_DAILY_MEASURES = [
    "transactions AS all_conversions",
    "attributed_rev AS all_revenue",
    "transactions_1st_time AS new_conversions",
    "attributed_rev_1st_time AS new_revenue",
]


def enrich_tiered(df: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Add campaign settings, the period from the file name, the affiliate id from ``tier_3``, and the measures."""
    return _join_settings(_parse_tiered(df), _tiered_settings(campaigns))


def enrich_daily(df: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Add campaign settings, ``report_day``, the measures and the affiliate id."""
    return _add_affiliate_id(
        _join_settings(_parse_daily(df), _daily_settings(campaigns))
    )


def filter_daily_affiliate_rows(df: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Return daily affiliate rows that have a ``report_day``, without filtering by calendar."""
    return enrich_daily(df, campaigns).filter(
        _all_of(*DAILY_RULES.values(), "report_day IS NOT NULL")
    )


def build_tiered_lines(
    df: DataFrame, campaigns: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return tiered rows of managed affiliates whose file period exactly matches a campaign week."""
    weeks = calendar.join(_tiered_settings(campaigns), "campaign", "left")
    return join_week_exact(_parse_tiered(df), weeks).filter(
        _all_of(*TIERED_RULES.values())
    )


def build_daily_lines(
    df: DataFrame, campaigns: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return daily affiliate rows, once for each calendar week that contains their ``report_day``."""
    weeks = calendar.join(_daily_settings(campaigns), "campaign")
    return _add_affiliate_id(join_week_range(_parse_daily(df), weeks)).filter(
        _all_of(*DAILY_RULES.values())
    )


def attribution_lines(
    tiered: DataFrame, daily: DataFrame, campaigns: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Union the lines of both attribution tools, with ``feed`` identifying the source."""
    feed_lines = [
        build_tiered_lines(tiered, campaigns, calendar),
        build_daily_lines(daily, campaigns, calendar),
    ]
    return union_all(
        lines.selectExpr("feed", *WEEK_KEY, "affiliate_id", *ATTRIBUTION_MEASURES)
        for lines in feed_lines
    )


def sum_attribution_by_week(lines: DataFrame) -> DataFrame:
    """Sum the four measures per week and affiliate, which also merges each week's two cohort files."""
    return lines.groupBy(*WEEK_KEY, "affiliate_id").agg(
        *sum_columns(*ATTRIBUTION_MEASURES)
    )


def _parse_tiered(df: DataFrame) -> DataFrame:
    return (
        with_expensive_column(df, "period", cohort_period("file_name"))
        .withColumn("affiliate_id", id_from_tier("tier_3"))
        .selectExpr("*", "'tiered_attribution' AS feed", "period.*", *_TIERED_MEASURES)
    )


def _parse_daily(df: DataFrame) -> DataFrame:
    with_medium = with_expensive_column(
        with_report_day(df), "medium", id_from_platform("platform")
    )
    return with_medium.selectExpr("*", "'daily_attribution' AS feed", *_DAILY_MEASURES)


def _tiered_settings(campaigns: DataFrame) -> DataFrame:
    return campaigns.select("campaign", "excluded_network")


def _daily_settings(campaigns: DataFrame) -> DataFrame:
    return campaigns.selectExpr(
        "campaign", "campaign_numbers", "network_label", "true AS configured"
    )


def _join_settings(df: DataFrame, settings: DataFrame) -> DataFrame:
    """Left join settings on campaign, salted by file name hash to reduce skew even in streaming queries."""
    salted_settings = settings.selectExpr(
        "*", f"explode(sequence(0L, {_SALT_BUCKETS - 1})) AS salt"
    )
    salted_df = df.selectExpr(
        "*", f"pmod(xxhash64(file_name), {_SALT_BUCKETS}) AS salt"
    )
    return salted_df.join(salted_settings, ["campaign", "salt"], "left").drop("salt")


def _add_affiliate_id(df: DataFrame) -> DataFrame:
    """Add ``affiliate_id``: ``campaign_id`` if allow-listed, or the JSON id if ``campaign_id`` is the network label."""
    id_expr = f"CASE WHEN {_ALLOW_LISTED} THEN campaign_id WHEN {_MATCHES_NETWORK_LABEL} THEN medium END"
    return df.selectExpr("*", f"{id_expr} AS affiliate_id")


def _all_of(*conditions: str) -> str:
    return " AND ".join(f"({condition})" for condition in conditions)
