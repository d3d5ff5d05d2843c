"""Normalize and aggregate affiliate spend from two network feeds: weekly files and daily payouts."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, col, count, least, lit, when

from tallyweek.functions.affiliates import is_real_partner, without_id_tags
from tallyweek.functions.dates import anchored_week_columns, iso_week_columns
from tallyweek.functions.file_names import parse_numbered_period, parse_short_period
from tallyweek.functions.numbers import exact_sum, exact_sum_or_zero, sum_columns
from tallyweek.operators.calendar import (
    filter_dated_rows,
    join_week_range,
    with_report_day,
)
from tallyweek.operators.frames import (
    sum_with_min_label,
    union_all,
    with_expensive_column,
)
from tallyweek.schemas import PARTNERSHIP_KEY, PERIOD_KEY, WEEK_KEY

SPEND_LINE_KEY = [
    *WEEK_KEY,
    "affiliate_id",
    "affiliate_name",
    "affiliate_network_platform",
]

_PAYOUT_COLUMN_MAPPING = {"network_affiliate_id": "affiliate_id", "payout": "spend"}


def normalize_payouts(payouts: DataFrame) -> DataFrame:
    """Return all payout rows with ``affiliate_id``, ``spend`` and ``report_day`` (null if undated)."""
    return with_report_day(payouts).withColumnsRenamed(_PAYOUT_COLUMN_MAPPING)


def get_dated_payouts(payouts: DataFrame) -> DataFrame:
    """Return the :func:`normalize_payouts` rows with a non-null ``report_day``."""
    return filter_dated_rows(payouts).withColumnsRenamed(_PAYOUT_COLUMN_MAPPING)


def get_earning_payouts(payouts: DataFrame) -> DataFrame:
    """Return dated payouts with positive spend and a non-null affiliate id."""
    return get_dated_payouts(payouts).filter(
        (col("spend") > 0) & col("affiliate_id").isNotNull()
    )


def normalize_weekly_spend(weekly_spend: DataFrame, year: int) -> DataFrame:
    """Map export rows to the canonical spend schema, parsing the week from the numbered file name.

    No rows are dropped or cleaned. Week columns are null if the file name does not match that format.
    """
    return with_expensive_column(
        weekly_spend, "period", parse_numbered_period("file_name", year)
    ).selectExpr(
        "campaign",
        "period.*",
        "affiliate_id",
        "affiliate_name",
        "'weekly_spend' AS affiliate_network_platform",
        "money AS spend",
    )


def payout_lines(payouts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Join each payout to every calendar week that contains its report day."""
    payouts_with_week = join_week_range(get_dated_payouts(payouts), calendar)
    return payouts_with_week.withColumn(
        "affiliate_network_platform", lit("daily_payouts")
    )


def sum_spend_by_week(lines: DataFrame) -> DataFrame:
    """Sum spend per week, affiliate id, name and network. Null ids and names form their own groups."""
    return lines.groupBy(*SPEND_LINE_KEY).agg(*sum_columns("spend"))


def spend_lines(
    weekly_spend: DataFrame, payouts: DataFrame, calendar: DataFrame, year: int
) -> DataFrame:
    """Union the rows of both feeds that have a period. A weekly file's period need not be in the calendar."""
    weekly = normalize_weekly_spend(weekly_spend, year).filter(
        col("week_start_date").isNotNull()
    )
    return union_all(
        [weekly, payout_lines(payouts, calendar).select(*SPEND_LINE_KEY, "spend")]
    )


def unify_networks(lines: DataFrame) -> DataFrame:
    """Sum spend per campaign, period and affiliate, with a breakdown by network."""
    from_weekly_file = col("affiliate_network_platform") == "weekly_spend"
    spend_columns = {
        "weekly_file_spend": when(from_weekly_file, col("spend")),
        "daily_payout_spend": when(~from_weekly_file, col("spend")),
        "total_spend": col("spend"),
    }
    lines = lines.withColumns(
        {**spend_columns, "networks": when(from_weekly_file, 0b01).otherwise(0b10)}
    )
    network_bitmask = bit_or("networks").alias("networks")
    unified_spend = sum_with_min_label(
        lines,
        [*PERIOD_KEY, "affiliate_id"],
        "affiliate_name",
        *sum_columns(*spend_columns),
        network_bitmask,
    )
    return unified_spend.withColumn("networks", bit_count("networks"))


def find_double_payments(unified_spend: DataFrame) -> DataFrame:
    """Find partnerships paid by both networks in the same week. The smaller payment is the potential overpayment."""
    return (
        unified_spend.filter(col("affiliate_id").isNotNull())
        .filter((col("weekly_file_spend") > 0) & (col("daily_payout_spend") > 0))
        .groupBy(*PARTNERSHIP_KEY)
        .agg(
            count("*").alias("weeks"),
            F.min("week_start_date").alias("first_week_start"),
            F.max("week_start_date").alias("last_week_start"),
            *sum_columns("weekly_file_spend", "daily_payout_spend"),
            exact_sum(least("weekly_file_spend", "daily_payout_spend")).alias(
                "overlap_spend"
            ),
        )
    )


def payouts_by_iso_week(payouts: DataFrame) -> DataFrame:
    """Drop test traffic and add each payout's report day and ISO week, which are null for undated rows."""
    return _relabel_payouts(
        payouts, [col("report_day"), *iso_week_columns("report_day")]
    )


def assign_anchored_weeks(
    payouts: DataFrame, anchor: date, first_week_days: int
) -> DataFrame:
    """Drop test traffic and assign payouts to weeks, starting with a short first week at ``anchor``."""
    return _relabel_payouts(
        payouts, anchored_week_columns("report_day", anchor, first_week_days)
    )


def clean_payouts(payouts: DataFrame) -> DataFrame:
    """Return :func:`payouts_by_iso_week`, excluding rows with zero spend or a null day, id or name."""
    rows = _drop_zero_spend(payouts_by_iso_week(payouts))
    return rows.filter(
        "report_day IS NOT NULL AND affiliate_id IS NOT NULL AND affiliate_name IS NOT NULL"
    )


def sum_spend_by_iso_week(cleaned_payouts: DataFrame) -> DataFrame:
    """Sum spend per ISO week, affiliate id and name. Groups with only null amounts sum to 0."""
    keys = [
        "campaign",
        "week",
        "start_date",
        "end_date",
        "affiliate_id",
        "affiliate_name",
    ]
    return cleaned_payouts.groupBy(*keys).agg(exact_sum_or_zero("spend").alias("spend"))


def compile_short_exports(weekly_spend: DataFrame, year: int) -> DataFrame:
    """Return non-zero rows of exports with short-format file names, parsing periods and stripping id tags."""
    rows = with_expensive_column(
        weekly_spend, "period", parse_short_period("file_name", year)
    ).select(
        "campaign",
        "period.*",
        "affiliate_id",
        without_id_tags("affiliate_name").alias("affiliate_name"),
        col("money").alias("spend"),
    )
    return _drop_zero_spend(rows).filter(col("start_date").isNotNull())


def _relabel_payouts(payouts: DataFrame, week_columns: list[Column]) -> DataFrame:
    non_test_payouts = normalize_payouts(payouts).filter(
        is_real_partner(col("affiliate_name"))
    )
    return non_test_payouts.select(
        "campaign", *week_columns, "affiliate_id", "affiliate_name", "spend"
    )


def _drop_zero_spend(rows: DataFrame) -> DataFrame:
    """Drop rows with zero spend, keeping negative amounts (refunds) and nulls."""
    return rows.filter(~col("spend").eqNullSafe(0))
