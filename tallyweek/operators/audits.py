"""Audits of spend and attribution rows dropped before the scorecard, and of discrepancies between feeds."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    expr,
    lit,
    when,
)

from tallyweek.functions.numbers import (
    or_zero,
    safe_divide,
    exact_sum,
    exact_sum_or_zero,
    sum_columns,
)
from tallyweek.operators import attribution
from tallyweek.operators.calendar import flag_covered_days, flag_listed_periods
from tallyweek.operators.frames import sum_with_min_label, union_all, with_group_totals
from tallyweek.operators.spend import normalize_payouts, normalize_weekly_spend
from tallyweek.schemas import (
    FEED_AMOUNT_COLUMNS,
    PARTNERSHIP_KEY,
    PERIOD_KEY,
    SCORECARD_KEY,
    TOTAL_TYPE,
    Feeds,
)
from tallyweek.workspace import materialize


def reconcile_spend(
    feeds: Feeds, attribution_lines: DataFrame, calendar: DataFrame, year: int
) -> DataFrame:
    """Count every raw spend row once, under the first stage that drops it or as ``scored``.

    The affiliate weeks in ``attribution_lines`` define the scorecard's rows.
    """
    scored_weeks = materialize(
        attribution_lines.select(*PERIOD_KEY, "affiliate_id").distinct()
    )
    feed_specs = {
        "weekly_spend": (
            normalize_weekly_spend(feeds.weekly_spend, year),
            ["week_start_date", "week_end_date"],
            flag_listed_periods,
        ),
        "daily_payouts": (
            normalize_payouts(feeds.daily_payouts),
            ["report_day"],
            flag_covered_days,
        ),
    }
    outcomes = []
    for feed, (df, date_cols, add_flag) in feed_specs.items():
        rules = {
            "no_period": f"{date_cols[0]} IS NOT NULL",
            "outside_calendar": "on_calendar",
            "no_affiliate": "affiliate_id IS NOT NULL",
            "unattributed": "attributed",
        }
        outcomes.append(
            df.groupBy(*PARTNERSHIP_KEY, *date_cols)
            .agg(count("*").alias("row_count"), F.sum("spend").alias("amount"))
            .transform(add_flag, calendar, ["campaign"], "on_calendar")
            .transform(add_flag, scored_weeks, PARTNERSHIP_KEY, "attributed")
            .withColumns(
                {
                    "feed": lit(feed),
                    "outcome": _first_failed_rule(rules, otherwise="scored"),
                }
            )
        )
    return (
        union_all(outcomes)
        .groupBy("campaign", "feed", "outcome")
        .agg(
            F.sum("row_count").alias("row_count"),
            exact_sum_or_zero("amount").alias("amount"),
        )
    )


def classify_attribution_rows(
    feeds: Feeds, campaigns: DataFrame, calendar: DataFrame
) -> dict[str, DataFrame]:
    """Return each attribution feed's raw rows with an ``outcome``: the first failed rule, or ``kept``."""
    tiered = attribution.enrich_tiered(feeds.tiered_attribution, campaigns)
    daily = attribution.enrich_daily(feeds.daily_attribution, campaigns)
    feed_specs = {
        "tiered_attribution": (tiered, attribution.TIERED_RULES, flag_listed_periods),
        "daily_attribution": (daily, attribution.DAILY_RULES, flag_covered_days),
    }
    common_rules = {
        "no_week": "on_calendar",
        "kept_without_id": "affiliate_id IS NOT NULL",
    }
    return {
        feed: add_flag(enriched_df, calendar, ["campaign"], "on_calendar").select(
            *getattr(feeds, feed).columns,
            _first_failed_rule(rules | common_rules, otherwise="kept").alias("outcome"),
        )
        for feed, (enriched_df, rules, add_flag) in feed_specs.items()
    }


def get_dropped_rows(outcomes: DataFrame) -> DataFrame:
    """Filter one feed's :func:`classify_attribution_rows` output to the rows excluded from the scorecard."""
    return outcomes.filter(~col("outcome").isin("kept", "kept_without_id"))


def summarize_outcomes(outcomes: dict[str, DataFrame]) -> DataFrame:
    """Aggregate row count and revenue per campaign, feed and outcome."""
    return union_all(
        df.groupBy("campaign", lit(feed).alias("feed"), "outcome").agg(
            count("*").alias("row_count"),
            exact_sum_or_zero(FEED_AMOUNT_COLUMNS[feed]).alias("revenue"),
        )
        for feed, df in outcomes.items()
    )


def find_unattributed_spend(
    spend_lines: DataFrame, attribution_lines: DataFrame
) -> DataFrame:
    """Return spend per period and affiliate that has no matching attribution line.

    ``ever_attributed`` distinguishes a missed week from an affiliate that the tools never report.
    """
    keys = [*PERIOD_KEY, "affiliate_id"]
    attributed = attribution_lines.filter(col("affiliate_id").isNotNull()).select(
        *keys, lit(True).alias("attributed")
    )
    lines = union_all(
        [
            spend_lines.withColumns(
                {"attributed": lit(False), "total_spend": col("spend")}
            ),
            attributed,
        ]
    )
    aggregates = [
        *sum_columns("total_spend"),
        bool_or("attributed").alias("attributed"),
    ]
    return (
        sum_with_min_label(lines, keys, "affiliate_name", *aggregates)
        .withColumn(
            "ever_attributed",
            bool_or("attributed").over(Window.partitionBy(*PARTNERSHIP_KEY)),
        )
        .filter(~col("attributed"))
        .drop("attributed")
    )


def find_cohort_conflicts(attribution_lines: DataFrame) -> DataFrame:
    """Return affiliate weeks in which a tool attributes more to new customers than to all customers.

    ``whole_week`` flags weeks in which every row conflicts, which suggests a missing all-customer file.
    """
    excess_cols = [
        (or_zero(F.sum(f"new_{measure}")) - or_zero(F.sum(f"all_{measure}")))
        .cast(TOTAL_TYPE)
        .alias(f"excess_{measure}")
        for measure in ("conversions", "revenue")
    ]
    has_conflict = (col("excess_conversions") > 0) | (col("excess_revenue") > 0)
    weeks = attribution_lines.groupBy("feed", *SCORECARD_KEY).agg(*excess_cols)
    return with_group_totals(
        weeks, ["feed", "campaign", "week_name"], whole_week=bool_and(has_conflict)
    ).filter(has_conflict)


def compare_attribution_tools(attribution_lines: DataFrame) -> DataFrame:
    """Compare conversions and revenue between the two tools, for campaigns that both tools report on."""
    is_tiered = col("feed") == "tiered_attribution"
    seen_by = (
        when(bool_and(is_tiered), "tiered")
        .when(bool_or(is_tiered), "both")
        .otherwise("daily")
    )
    tool_totals = [
        exact_sum(when(is_from_tool, col(f"all_{measure}"))).alias(f"{tool}_{measure}")
        for measure in ("conversions", "revenue")
        for tool, is_from_tool in (("tiered", is_tiered), ("daily", ~is_tiered))
    ]
    weeks = (
        attribution_lines.filter(col("affiliate_id").isNotNull())
        .groupBy(*SCORECARD_KEY)
        .agg(seen_by.alias("seen_by"), *tool_totals)
    )
    uses_both = bool_or(col("seen_by") != "daily") & bool_or(col("seen_by") != "tiered")
    return (
        with_group_totals(weeks, ["campaign"], uses_both=uses_both)
        .filter("uses_both")
        .drop("uses_both")
        .withColumn("revenue_ratio", safe_divide("daily_revenue", "tiered_revenue"))
    )


def _first_failed_rule(rules: dict[str, str], otherwise: str) -> Column:
    """Return the name of the first rule that evaluates to false or null, or ``otherwise`` if all pass."""
    failures = [
        when(expr(f"({rule}) IS NOT TRUE"), name) for name, rule in rules.items()
    ]
    return coalesce(*failures, lit(otherwise))
