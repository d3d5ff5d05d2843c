"""Tests for the scorecard and its analyses, using hand-computed cases and reconciliation checks."""

from datetime import date, timedelta

import pytest
from pyspark.sql.functions import rand

from tallyweek.operators import ranking, trends
from tallyweek.plans import audits, feeds, insights
from tallyweek.plans.inputs import Inputs
from tallyweek.schemas import Feeds
from tallyweek.settings import EXPORT_YEAR_SETTING
from tests.awkward_data import cohort_file_name
from tests.support import assert_same_rows, collect_dicts, collect_sorted_tuples

LANDING_DATE = "2024-07-10"
WEEK = ("2024-07-01", "2024-07-07")


@pytest.fixture
def two_brands(tables):
    """Create input tables for two brands.

    Affiliate 7 has attribution for both brands but spend only for ``a``, on two networks.
    Affiliate 9 has spend but no attribution.
    """

    def attribution_row(brand, cohort, placement, conversions, revenue):
        return (
            brand,
            cohort_file_name(cohort, *WEEK),
            LANDING_DATE,
            "Affiliate",
            None,
            placement,
            conversions,
            revenue,
        )

    return tables(
        campaigns=[("a", True, [], None, [], None, None)],
        campaign_weeks=[("a", 1, *WEEK), ("b", 1, *WEEK)],
        traffic_sources=[("7", "Video"), ("7", "Blog"), ("7", None)],
        weekly_spend=[("a", "W1_July1_July7.csv", LANDING_DATE, "7", "Acme (7)", 60)],
        daily_payouts=[
            ("a", "p.csv", LANDING_DATE, "2024-07-07 10:00:00", "7", "Acme", 40),
            ("a", "p.csv", LANDING_DATE, "2024-07-08", "7", "Acme", 1),
            ("a", "p.csv", LANDING_DATE, "2024-07-02", "9", "Idle", 20),
            ("a", "p.csv", LANDING_DATE, "2024-07-02", None, None, 5),
            ("a", "p.csv", LANDING_DATE, "Total", None, None, 66),
        ],
        tiered_attribution=[
            attribution_row("a", "AllCustomers", "7_x", 8, 400),
            attribution_row("a", "NewCustomers", "7_y", 2, 150),
            attribution_row("a", "AllCustomers", "_7", 1, 10),
            attribution_row("b", "AllCustomers", "7", 3, 30),
        ],
    )


def test_missing_feeds_are_treated_as_empty(spark, two_brands):
    inputs = Inputs(spark, two_brands)
    partial_feeds = Feeds.of(
        spark,
        weekly_spend=inputs["weekly_spend"],
        tiered_attribution=inputs["tiered_attribution"],
    )
    assert collect_sorted_tuples(
        inputs.scorecard(partial_feeds), "campaign", "total_spend"
    ) == [("a", None), ("a", 60), ("b", None)]


def test_reconciliation_accounts_for_all_spend(spark, two_brands):
    assert collect_sorted_tuples(
        audits.spend_reconciliation(spark, two_brands), "feed", "outcome", "amount"
    ) == [
        ("daily_payouts", "no_affiliate", 5),
        ("daily_payouts", "no_period", 66),
        ("daily_payouts", "outside_calendar", 1),
        ("daily_payouts", "scored", 40),
        ("daily_payouts", "unattributed", 20),
        ("weekly_spend", "scored", 60),
    ]


def test_export_year_is_read_from_session_config(spark, two_brands):
    spark.conf.set(EXPORT_YEAR_SETTING, "2026")
    try:
        assert collect_sorted_tuples(
            feeds.weekly_spend_feed(spark, two_brands), "week_start_date"
        ) == [(date(2026, 7, 1),)]
    finally:
        spark.conf.unset(EXPORT_YEAR_SETTING)


def test_scorecard_is_independent_of_row_order_and_partitioning(spark, messy_dir):
    inputs = Inputs(spark, messy_dir)
    shuffled_feeds = inputs.feeds().each(
        lambda df: df.repartition(3).sortWithinPartitions(rand(1))
    )
    assert_same_rows(
        collect_dicts(inputs.scorecard(shuffled_feeds)),
        collect_dicts(inputs.scorecard()),
    )


def test_contributions_sum_to_brand_ncac_change(spark, messy_dir):
    ncac_by_brand_week = {
        row[:2]: row[2]
        for row in collect_sorted_tuples(
            insights.brand_weekly_totals(spark, messy_dir),
            "campaign",
            "week_name",
            "ncac",
        )
    }
    contribution_totals = (
        insights.ncac_change_drivers(spark, messy_dir)
        .groupBy("campaign", "week_name")
        .sum("contribution")
        .collect()
    )
    assert contribution_totals
    for brand, week, change in contribution_totals:
        assert change == pytest.approx(
            ncac_by_brand_week[brand, week] - ncac_by_brand_week[brand, week - 1],
            abs=1e-6,
        )


def test_status_depends_on_ncac_level_and_trend(spark):
    weekly_metrics = [
        (1, 300.0, 1),
        (2, 290.0, 1),
        (3, 310.0000001, 1),
        (4, 320.0, 2),
        (5, 400.0, 2),
        (6, 350.0, 3),
        (8, 500.0, 4),
    ]
    scorecard_df = spark.createDataFrame(
        [("a", week, "7", ncac, sales, sales) for week, ncac, sales in weekly_metrics],
        "campaign string, week_name int, affiliate_id string, ncac double, all_revenue int, all_conversions int",
    )
    assert collect_sorted_tuples(
        trends.classify(scorecard_df), "week_name", "status", "growing"
    ) == [
        (1, "neutral", False),
        (2, "top", False),
        (3, "neutral", False),
        (4, "red_zone", True),
        (5, "red_zone", False),
        (6, "neutral", False),
        (8, "neutral", False),
    ]


def test_lower_is_better_metrics_rank_ascending(spark):
    df = spark.createDataFrame(
        [("x", 5, 9), ("y", 5, 1), ("z", 1, None)],
        "channel string, revenue int, cost int",
    )
    ranked_df = ranking.select_top_and_bottom(
        df, [], "channel", ["revenue", "cost"], k=1, lower_is_better=["cost"]
    )
    assert collect_sorted_tuples(ranked_df, "metric", "side", "channel") == [
        ("cost", "bottom", "x"),
        ("cost", "top", "y"),
        ("revenue", "bottom", "z"),
        ("revenue", "top", "x"),
    ]


def test_lateness_percentiles_are_discrete(spark, tables):
    days = [date(2024, 7, 10) - timedelta(lag) for lag in range(-1, 20)]
    data_dir = tables(
        daily_payouts=[
            ("a", "p.csv", LANDING_DATE, str(day), "7", None, 1) for day in days
        ]
    )
    assert collect_sorted_tuples(audits.feed_lateness(spark, data_dir)) == [
        ("a", "daily_payouts", 21, 9, 18, 19)
    ]
