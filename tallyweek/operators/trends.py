"""Week-over-week trends for affiliates and brands.

Each window partition covers one partnership or one brand's totals, so it holds only one row per week.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    first,
    inline,
    lit,
    row_number,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from tallyweek.functions.numbers import (
    round_for_comparison,
    kpi_columns,
    or_zero,
    pct_change,
    safe_divide,
    sum_columns,
)
from tallyweek.operators.calendar import previous_week_value
from tallyweek.operators.frames import (
    look_up,
    top_k,
    unpivot_metrics,
    with_group_totals,
)
from tallyweek.operators.scorecard import drop_null_affiliate_ids
from tallyweek.schemas import (
    PARTNERSHIP_KEY,
    SCORECARD_KEY,
    SCORECARD_MEASURES,
    TOTAL_TYPE,
)
from tallyweek.settings import NCAC_THRESHOLD
from tallyweek.workspace import materialize

WEEKLY_METRICS = [
    "total_spend",
    "all_revenue",
    "all_conversions",
    "new_conversions",
    "ncac",
]
MOVER_METRICS = ["ncac", "all_revenue", "new_conversions"]
BRAND_METRICS = ["total_spend", "all_revenue", "ncac"]

_COST_METRICS = ["ncac", "cac"]


def compute_week_over_week(
    scorecard: DataFrame, metrics: Sequence[str] = WEEKLY_METRICS
) -> DataFrame:
    """Return one row per affiliate week and metric, with the previous week's value and the change."""
    previous_values = {
        f"previous_{metric}": _previous_week_metric(metric) for metric in metrics
    }
    metric_structs = [
        struct(
            lit(metric).alias("metric"),
            col(metric).cast("double").alias("metric_value"),
            col(f"previous_{metric}").cast("double").alias("previous_value"),
        )
        for metric in metrics
    ]
    return (
        drop_null_affiliate_ids(scorecard)
        .withColumns(previous_values)
        .select(*SCORECARD_KEY, inline(array(*metric_structs)))
        .withColumns(
            {
                "difference": col("metric_value") - col("previous_value"),
                "pct_change": pct_change("metric_value", "previous_value"),
            }
        )
    )


def with_status(scorecard: DataFrame, threshold: float = NCAC_THRESHOLD) -> DataFrame:
    """Add ``previous_ncac``, ``status`` and ``growing`` to every affiliate week.

    The status is ``top`` if ``ncac`` is below the threshold and falling, ``red_zone`` if it is above and
    rising, and ``neutral`` otherwise. ``growing`` flags red-zone weeks where revenue and conversions both rose.
    """
    ncac = round_for_comparison("ncac")
    previous_ncac = round_for_comparison("previous_ncac")
    status = (
        when((ncac < threshold) & (ncac < previous_ncac), "top")
        .when((ncac > threshold) & (ncac > previous_ncac), "red_zone")
        .otherwise("neutral")
    )
    revenue_increased = col("all_revenue") > _previous_week_metric("all_revenue")
    conversions_increased = col("all_conversions") > _previous_week_metric(
        "all_conversions"
    )
    return (
        drop_null_affiliate_ids(scorecard)
        .withColumns(
            {
                "previous_ncac": _previous_week_metric("ncac"),
                "growing": revenue_increased & conversions_increased,
            }
        )
        .withColumn("status", status)
        .withColumn(
            "growing", (col("status") == "red_zone") & col("growing").eqNullSafe(True)
        )
    )


def classify(scorecard: DataFrame, threshold: float = NCAC_THRESHOLD) -> DataFrame:
    """Select the key, current and previous ``ncac``, and status columns from :func:`with_status`."""
    return with_status(scorecard, threshold).select(
        *SCORECARD_KEY, "ncac", "previous_ncac", "status", "growing"
    )


def find_red_zone_streaks(
    scorecard: DataFrame, threshold: float = NCAC_THRESHOLD
) -> DataFrame:
    """Find streaks of consecutive red-zone weeks, with each streak's spend in excess of the threshold."""
    scorecard = materialize(
        scorecard.select(*SCORECARD_KEY, *SCORECARD_MEASURES, "ncac")
    )
    latest_weeks = scorecard.groupBy("campaign").agg(
        F.max("week_name").alias("latest_week")
    )
    # Gaps and islands: week number minus row number is constant within a streak, so it identifies the streak.
    streak_id = col("week_name") - row_number().over(
        Window.partitionBy(*PARTNERSHIP_KEY).orderBy("week_name")
    )
    excess_spend = col("total_spend") - lit(Decimal(str(threshold))) * col(
        "new_conversions"
    )
    return (
        with_status(scorecard, threshold)
        .filter(col("status") == "red_zone")
        .withColumn("run", streak_id)
        .groupBy(*PARTNERSHIP_KEY, "run")
        .agg(
            F.min("week_name").alias("first_week"),
            F.max("week_name").alias("last_week"),
            count("*").cast("int").alias("weeks"),
            *sum_columns("total_spend", "new_conversions"),
        )
        .transform(look_up, latest_weeks, ["campaign"])
        .withColumns(
            {
                "excess_spend": excess_spend.cast(TOTAL_TYPE),
                "ongoing": col("last_week") == col("latest_week"),
            }
        )
        .drop("run", "latest_week")
    )


def flag_outliers(
    scorecard: DataFrame, metric: str = "ncac", min_z: float = 2, min_pct: float = 20
) -> DataFrame:
    """Flag outlier weeks by z-score within each partnership, and flag large week-over-week changes."""
    partnership_window = Window.partitionBy(*PARTNERSHIP_KEY)
    stddev = stddev_samp(metric).over(partnership_window)
    z_score = try_divide(
        col(metric) - avg(metric).over(partnership_window), when(stddev >= 1e-6, stddev)
    )
    return (
        drop_null_affiliate_ids(scorecard)
        .filter(col(metric).isNotNull())
        .select(
            *SCORECARD_KEY,
            metric,
            z_score.alias("z_score"),
            pct_change(metric, _previous_week_metric(metric)).alias("pct_change"),
        )
        .withColumns(
            {
                "is_outlier": _meets_abs_threshold("z_score", min_z),
                "is_big_change": _meets_abs_threshold("pct_change", min_pct),
            }
        )
    )


def find_biggest_movers(
    scorecard: DataFrame, metrics: Sequence[str] = MOVER_METRICS, k: int = 2
) -> DataFrame:
    """Return the ``k`` largest percent improvements and declines per brand, week and metric; lower cost is better."""
    change = round_for_comparison("pct_change")
    improved = (change < 0) == col("metric").isin(_COST_METRICS)
    movers = (
        compute_week_over_week(scorecard, metrics)
        .filter(change != 0)
        .withColumn("side", when(improved, "improved").otherwise("declined"))
    )
    group_keys = ["campaign", "week_name", "metric", "side"]
    return top_k(movers, group_keys, [F.abs(change).desc(), "affiliate_id"], k).select(
        *group_keys,
        "place",
        "affiliate_id",
        "previous_value",
        "metric_value",
        "pct_change",
    )


def compute_rolling_kpis(scorecard: DataFrame, weeks: int = 4) -> DataFrame:
    """Compute rolling sums and ratios over the trailing ``weeks`` week numbers. Gaps do not extend the window."""
    rolling_window = (
        Window.partitionBy(*PARTNERSHIP_KEY)
        .orderBy("week_name")
        .rangeBetween(1 - weeks, 0)
    )
    measures = ["total_spend", "all_revenue", "new_conversions"]
    sums = drop_null_affiliate_ids(scorecard).select(
        *SCORECARD_KEY,
        count("*").over(rolling_window).cast("int").alias("weeks_present"),
        *(
            F.sum(name).over(rolling_window).cast(TOTAL_TYPE).alias(name)
            for name in measures
        ),
    )
    return sums.select("*", *kpi_columns("ncac", "return_on_spend"))


def compute_trend_since_start(
    brand_totals: DataFrame, metrics: Sequence[str] = BRAND_METRICS
) -> DataFrame:
    """Compare each weekly brand metric with its first non-null value and with the previous week."""
    series_keys = ["campaign", "metric"]
    series_window = Window.partitionBy(*series_keys).orderBy("week_name")
    current_value = round_for_comparison("metric_value")
    start_value = round_for_comparison("start_value")
    return (
        unpivot_metrics(brand_totals, ["campaign", "week_name"], metrics)
        .filter(col("metric_value").isNotNull())
        .withColumns(
            {
                "first_week": first("week_name").over(series_window),
                "start_value": first("metric_value").over(series_window),
            }
        )
        .withColumns(
            {
                "pct_since_start": pct_change("metric_value", "start_value"),
                "wow_pct": pct_change(
                    "metric_value",
                    previous_week_value("metric_value", series_keys, "week_name"),
                ),
                "direction": when(current_value > start_value, "up")
                .when(current_value < start_value, "down")
                .otherwise("flat"),
            }
        )
    )


def compute_ncac_contributions(scorecard: DataFrame) -> DataFrame:
    """Decompose each weekly change in a brand's cost per new customer into affiliate contributions.

    A contribution is ``(spend_change - previous_brand_ncac * conversions_change) / brand_customers``,
    where ``brand_customers`` is the current week's total. The contributions sum to the brand's change.
    """
    is_current_week = col("weeks_ago") == 0
    week_pairs = (
        scorecard.withColumn("weeks_ago", explode(lit([0, 1])))
        .groupBy(
            "campaign",
            (col("week_name") + col("weeks_ago")).alias("week_name"),
            "affiliate_id",
        )
        .agg(
            F.sum(when(is_current_week, col("total_spend"))).alias("spend"),
            F.sum(when(is_current_week, col("new_conversions"))).alias("customers"),
            F.sum(when(~is_current_week, col("total_spend"))).alias("previous_spend"),
            F.sum(when(~is_current_week, col("new_conversions"))).alias(
                "previous_customers"
            ),
        )
    )
    with_brand_totals = with_group_totals(
        week_pairs,
        ["campaign", "week_name"],
        brand_customers=F.sum("customers"),
        brand_ncac=safe_divide(F.sum("spend"), F.sum("customers")),
        previous_brand_ncac=safe_divide(
            F.sum("previous_spend"), F.sum("previous_customers")
        ),
    )
    spend_change = (or_zero("spend") - or_zero("previous_spend")).cast(TOTAL_TYPE)
    conversions_change = (or_zero("customers") - or_zero("previous_customers")).cast(
        TOTAL_TYPE
    )
    overspend = spend_change - col("previous_brand_ncac") * conversions_change
    return with_brand_totals.dropna(
        subset=["brand_ncac", "previous_brand_ncac"]
    ).select(
        *SCORECARD_KEY,
        spend_change.alias("spend_change"),
        conversions_change.alias("conversions_change"),
        safe_divide(overspend, "brand_customers").alias("contribution"),
    )


def _previous_week_metric(metric: str) -> Column:
    return previous_week_value(metric, PARTNERSHIP_KEY, "week_name")


def _meets_abs_threshold(col_name: str, threshold: float) -> Column:
    return (F.abs(round_for_comparison(col_name)) >= threshold).eqNullSafe(True)
