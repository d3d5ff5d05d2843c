"""Week-over-week Markdown summary of each brand's affiliate programme."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    first,
    lead,
    lit,
    struct,
    when,
)

from tallyweek.functions.numbers import round_for_comparison, or_zero, pct_change
from tallyweek.functions.text import (
    format_template,
    join_non_null,
    money,
    movement,
    one_line,
    fill_null_text,
    concat_distinct_sorted,
)
from tallyweek.operators.calendar import filter_latest_weeks, previous_week_value
from tallyweek.operators.frames import top_k
from tallyweek.operators.rollups import compute_brand_totals
from tallyweek.operators.trends import with_status
from tallyweek.schemas import SCORECARD_MEASURES, WEEK_KEY
from tallyweek.settings import NCAC_THRESHOLD
from tallyweek.workspace import materialize

_BRAND_WEEK_KEY = ["campaign", "week_name"]
_METRIC_LABELS = {
    "total_spend": "Spend",
    "all_revenue": "Revenue",
    "ncac": "Cost per new customer",
}
_COUNT_COLUMNS = ["top_affiliates", "red_zone_affiliates", "growing_affiliates"]


def digest(
    scorecard: DataFrame, threshold: float = NCAC_THRESHOLD, max_listed: int = 3
) -> DataFrame:
    """Summarize each brand's latest week: totals, top and red-zone affiliates, and biggest movers.

    Counts cover all affiliates; the message lists up to ``max_listed`` each of the cheapest top
    affiliates and the most expensive red-zone affiliates.
    """
    scorecard = materialize(
        scorecard.select(*WEEK_KEY, "affiliate_id", *SCORECARD_MEASURES, "ncac")
    )
    latest_statuses = with_status(
        filter_latest_weeks(scorecard, "week_name", 2), threshold
    ).filter(col("weeks_back") == 0)
    brand_summaries = (
        _get_latest_totals(scorecard)
        .join(_aggregate_counts_and_movers(latest_statuses), _BRAND_WEEK_KEY, "left")
        .join(
            _list_leading_affiliates(latest_statuses, threshold, max_listed),
            _BRAND_WEEK_KEY,
            "left",
        )
        .withColumns({name: or_zero(name) for name in _COUNT_COLUMNS})
    )
    return brand_summaries.select(
        *_BRAND_WEEK_KEY,
        *_METRIC_LABELS,
        "previous_ncac",
        *_COUNT_COLUMNS,
        col("improved.affiliate_id").alias("most_improved"),
        col("declined.affiliate_id").alias("most_declined"),
        _format_message(threshold).alias("message"),
    )


def _get_latest_totals(scorecard: DataFrame) -> DataFrame:
    """Return each brand's latest weekly totals, with the previous-week and first non-null value of each metric."""
    brand_window = Window.partitionBy("campaign").orderBy("week_name")
    window_columns = {"is_latest": lead("week_name").over(brand_window).isNull()}
    for metric in _METRIC_LABELS:
        observation = when(
            col(metric).isNotNull(), struct("week_name", col(metric).alias("value"))
        )
        window_columns[f"first_{metric}"] = first(observation, ignorenulls=True).over(
            brand_window
        )
        window_columns[f"previous_{metric}"] = previous_week_value(
            metric, ["campaign"], "week_name"
        )
    return (
        compute_brand_totals(scorecard).withColumns(window_columns).filter("is_latest")
    )


def _aggregate_counts_and_movers(statuses: DataFrame) -> DataFrame:
    conditions = [col("status") == "top", col("status") == "red_zone", col("growing")]
    counts = [
        count_if(condition).alias(name)
        for name, condition in zip(_COUNT_COLUMNS, conditions, strict=True)
    ]
    return statuses.groupBy(*_BRAND_WEEK_KEY).agg(
        *counts,
        _biggest_mover(-1).alias("improved"),
        _biggest_mover(1).alias("declined"),
    )


def _list_leading_affiliates(
    statuses: DataFrame, threshold: float, max_listed: int
) -> DataFrame:
    sort_keys = [F.abs(round_for_comparison("ncac") - threshold).desc(), "affiliate_id"]
    leading_affiliates = top_k(
        statuses.filter(col("status") != "neutral"),
        [*_BRAND_WEEK_KEY, "status"],
        sort_keys,
        max_listed,
    )
    affiliate_text = join_non_null(
        " ",
        format_template(
            "{id} at {cost}", id=one_line("affiliate_id"), cost=money("ncac")
        ),
        when(col("growing"), "(but growing)"),
    )
    return leading_affiliates.groupBy(*_BRAND_WEEK_KEY).agg(
        *(
            concat_distinct_sorted(
                when(col("status") == status, affiliate_text), "place", ", "
            ).alias(f"leading_{status}")
            for status in ("top", "red_zone")
        )
    )


def _biggest_mover(direction: int) -> Column:
    """Select the affiliate whose cost per new customer changed most in ``direction``, breaking ties by lowest ID."""
    change_pct = pct_change("ncac", "previous_ncac")
    directional_change = direction * round_for_comparison(change_pct)
    mover = struct(
        -directional_change,
        "affiliate_id",
        col("ncac").alias("metric_value"),
        change_pct.alias("pct_change"),
    )
    return F.min(when(directional_change > 0, mover))


def _format_message(threshold: float) -> Column:
    threshold_text = lit(f"${threshold:,g}")
    growth_line = format_template(
        "- Offsetting this, {growing_affiliates} of them grew both revenue and conversions"
    )
    return join_non_null(
        "\n",
        format_template(
            "## {campaign}: week {week_name}", campaign=one_line("campaign")
        ),
        *(
            _format_metric_line(metric, label)
            for metric, label in _METRIC_LABELS.items()
        ),
        join_non_null(
            ", led by ",
            format_template(
                "- **Top affiliates** (under {limit} and falling): {top_affiliates}",
                limit=threshold_text,
            ),
            col("leading_top"),
        ),
        join_non_null(
            ", led by ",
            format_template(
                "- **Red zone** (over {limit} and rising): {red_zone_affiliates}",
                limit=threshold_text,
            ),
            col("leading_red_zone"),
        ),
        when(col("growing_affiliates") > 0, growth_line),
        _format_mover_line("improved"),
        _format_mover_line("declined"),
    )


def _format_metric_line(metric: str, label: str) -> Column:
    first_week = col(f"first_{metric}.week_name")
    first_value = col(f"first_{metric}.value")
    change_since_start = coalesce(
        movement(pct_change(metric, first_value)),
        format_template("from {start}", start=money(first_value)),
    )
    has_history = col(metric).isNotNull() & (first_week < col("week_name"))
    values_text = join_non_null(
        "; ",
        fill_null_text(money(metric), "not reported"),
        format_template("previous week {amount}", amount=money(f"previous_{metric}")),
        when(
            has_history,
            format_template(
                "{change} since week {week}", change=change_since_start, week=first_week
            ),
        ),
    )
    return format_template(
        "- **{label}:** {figures}", label=lit(label), figures=values_text
    )


def _format_mover_line(mover_col: str) -> Column:
    return format_template(
        "- **Most {side}:** {id}, cost per new customer {change} to {cost}",
        side=lit(mover_col),
        id=one_line(f"{mover_col}.affiliate_id"),
        change=movement(f"{mover_col}.pct_change"),
        cost=money(f"{mover_col}.metric_value"),
    )
