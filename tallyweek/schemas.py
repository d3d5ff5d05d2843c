"""Input table schemas, shared column groups and the container for raw feeds."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

AMOUNT_TYPE = "decimal(18,4)"
TOTAL_TYPE = "decimal(38,4)"

_DELIVERY_SCHEMA = "campaign string, file_name string, landed_at timestamp_ntz"

TABLE_SCHEMAS = {
    "campaigns": (
        "campaign string, spend_only boolean, networks array<string>, attribution_tool string, "
        "campaign_numbers array<string>, network_label string, excluded_network string"
    ),
    "campaign_weeks": "campaign string, week_name int, week_start_date date, week_end_date date",
    "traffic_sources": "affiliate_id string, traffic_source string",
    "weekly_spend": f"{_DELIVERY_SCHEMA}, affiliate_id string, affiliate_name string, money {AMOUNT_TYPE}",
    "daily_payouts": (
        f"{_DELIVERY_SCHEMA}, report_date string, network_affiliate_id string, affiliate_name string, "
        f"payout {AMOUNT_TYPE}"
    ),
    "tiered_attribution": (
        f"{_DELIVERY_SCHEMA}, tier_1 string, tier_2 string, tier_3 string, conversions {AMOUNT_TYPE}, revenue {AMOUNT_TYPE}"
    ),
    "daily_attribution": (
        f"{_DELIVERY_SCHEMA}, report_date string, campaign_id string, platform string, transactions {AMOUNT_TYPE}, "
        f"transactions_1st_time {AMOUNT_TYPE}, attributed_rev {AMOUNT_TYPE}, attributed_rev_1st_time {AMOUNT_TYPE}"
    ),
    "landing_files": "file_path string, landed_at timestamp_ntz, file_text string",
    "affiliate_traffic": "campaign string, week_no int, affiliate_id string, hits bigint, conversions bigint",
    "channel_metrics": (
        f"campaign string, week_no int, channel string, spend {AMOUNT_TYPE}, all_customers bigint, "
        f"new_customers bigint, aov_all {AMOUNT_TYPE}, aov_new {AMOUNT_TYPE}"
    ),
    "sheet_rows": "workbook_id bigint, sheet_no int, sheet_title string, row_no int, cells array<string>",
    "sql_requests": "request_id bigint, sql_text string",
    "questions": "question_id bigint, text string",
    "client_drafts": "draft_id bigint, workbook_id bigint, company string, draft string",
    "glossary": "word_list string, term string, kind string, meaning string, pct int",
    "media_history": f"campaign string, week_no int, channel string, spend {AMOUNT_TYPE}, revenue {AMOUNT_TYPE}",
}

# The monetary amount column of each feed, used for control totals.
FEED_AMOUNT_COLUMNS = {
    "weekly_spend": "money",
    "daily_payouts": "payout",
    "tiered_attribution": "revenue",
    "daily_attribution": "attributed_rev",
}

PERIOD_KEY = ["campaign", "week_start_date", "week_end_date"]
WEEK_KEY = ["campaign", "week_name", "week_start_date", "week_end_date"]
PARTNERSHIP_KEY = ["campaign", "affiliate_id"]
SCORECARD_KEY = ["campaign", "week_name", "affiliate_id"]
ATTRIBUTION_MEASURES = [
    "all_conversions",
    "all_revenue",
    "new_conversions",
    "new_revenue",
]
SCORECARD_MEASURES = ["total_spend", *ATTRIBUTION_MEASURES]


class Feeds(NamedTuple):
    """Raw batch or streaming DataFrames for the two spend feeds and the two attribution feeds."""

    weekly_spend: DataFrame
    daily_payouts: DataFrame
    tiered_attribution: DataFrame
    daily_attribution: DataFrame

    @classmethod
    def of(cls, spark: SparkSession, **feeds: DataFrame) -> "Feeds":
        """Create an instance from the given feeds, using empty DataFrames for any that are omitted."""
        empty_feeds = {
            name: spark.createDataFrame([], TABLE_SCHEMAS[name]).limit(0)
            for name in cls._fields
        }
        return cls(**(empty_feeds | feeds))

    def items(self) -> list[tuple[str, DataFrame]]:
        return list(zip(self._fields, self, strict=True))

    def each(self, transform: Callable[[DataFrame], DataFrame]) -> "Feeds":
        """Apply a transformation, such as a filter, to all four feeds."""
        return Feeds(*map(transform, self))
