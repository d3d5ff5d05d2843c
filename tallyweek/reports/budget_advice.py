"""Budget recommendations per brand: which traffic sources to scale, refine or cut, with reasons and next steps."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, struct, try_divide, when

from tallyweek.functions.numbers import or_zero, pct_change, safe_divide
from tallyweek.functions.text import (
    format_metric_value,
    format_template,
    join_non_null,
    money,
    movement,
    one_line,
    fill_null_text,
    concat_distinct_sorted,
    percent,
)
from tallyweek.models.budgets import reallocate_budget
from tallyweek.operators.rollups import SOURCE_KEY

ACTIONS = ["scale", "refine", "cut", "investigate"]


def recommend_source_actions(
    evaluation: DataFrame, min_change_pct: float = 5
) -> DataFrame:
    """Return an ``action``, ``reason`` and ``next_step`` for each row of ``rollups.evaluate_sources``.

    The action is ``scale`` or ``cut`` if reallocation changes the source's budget by at least
    ``min_change_pct``, and ``refine`` otherwise. A source that lacks spend or new customers has no
    usable cost per new customer and is marked ``investigate``.
    """
    has_new_budget = col("new_budget").isNotNull()
    brand_window = Window.partitionBy("campaign")
    brand_spend, brand_customers = (
        F.sum(when(has_new_budget, col(name))).over(brand_window)
        for name in ("total_spend", "new_conversions")
    )
    brand_rate = safe_divide(
        F.sum("tracked_conversions").over(brand_window),
        F.sum("hits").over(brand_window),
    )
    sources = reallocate_budget(evaluation).withColumns(
        {
            "brand_ncac": safe_divide(brand_spend, brand_customers),
            "brand_rate": brand_rate,
        }
    )
    change_pct = col("budget_change_pct")
    action = (
        when(change_pct >= min_change_pct, "scale")
        .when(change_pct <= -min_change_pct, "cut")
        .when(has_new_budget, "refine")
        .otherwise("investigate")
    )
    return (
        sources.withColumn("budget_change_pct", pct_change("new_budget", "total_spend"))
        .withColumn("action", action)
        .select(
            *SOURCE_KEY,
            "action",
            "total_spend",
            "new_budget",
            "budget_change_pct",
            "ncac",
            "brand_ncac",
            _format_reason().alias("reason"),
            _format_next_step().alias("next_step"),
        )
    )


def build_brand_notes(actions: DataFrame) -> DataFrame:
    """Build one Markdown note per brand from the output of :func:`recommend_source_actions`.

    Sources are grouped by action and listed in descending order of spend.
    ``extra_new_customers`` assumes that every source keeps its current cost per new customer.
    """
    budget_delta = col("new_budget") - col("total_spend")
    source_label = fill_null_text(one_line("traffic_source"), "Unlabelled affiliates")
    bullet = format_template(
        "- **{source}**: {reason}. {next_step}.", source=source_label
    )
    sort_key = struct(-or_zero("total_spend"), "traffic_source")
    brand_summaries = actions.groupBy("campaign").agg(
        *(
            count_if(col("action") == action).alias(f"sources_to_{action}")
            for action in ACTIONS
        ),
        or_zero(F.sum(when(budget_delta > 0, budget_delta))).alias("budget_moved"),
        or_zero(F.sum(try_divide(budget_delta, "ncac"))).alias("extra_new_customers"),
        *(
            concat_distinct_sorted(
                when(col("action") == action, bullet), sort_key, "\n"
            ).alias(action)
            for action in ACTIONS
        ),
    )
    message = join_non_null(
        "\n\n",
        format_template(
            "## {campaign}: traffic source advice", campaign=one_line("campaign")
        ),
        *(
            format_template(
                f"### {action.capitalize()}\n{{bullets}}", bullets=col(action)
            )
            for action in ACTIONS
        ),
        _format_action_plan(),
    )
    return brand_summaries.withColumn("message", message).drop(*ACTIONS)


def _format_reason() -> Column:
    cost_text = coalesce(
        when(
            col("new_budget").isNotNull(),
            format_template(
                "{own} per new customer against {usual} for the brand",
                own=money("ncac"),
                usual=money("brand_ncac"),
            ),
        ),
        when(
            col("total_spend") > 0,
            format_template(
                "{spend} spent without a new customer", spend=money("total_spend")
            ),
        ),
        lit("no positive spend on record"),
    )
    return join_non_null(
        ", ",
        cost_text,
        format_template("{share} of revenue", share=percent("revenue_pct")),
        format_template(
            "{rate} of hits convert", rate=percent(100 * col("conversion_rate"), 2)
        ),
    )


def _format_next_step() -> Column:
    budget_change_text = format_template(
        "Take its budget {change} to {budget}",
        change=movement("budget_change_pct"),
        budget=money("new_budget"),
    )
    return (
        when(col("action").isin("scale", "cut"), budget_change_text)
        .when(
            col("action") == "investigate",
            "Check its tracking and invoices before funding it further",
        )
        .when(
            col("conversion_rate") < col("brand_rate"),
            "Improve its targeting and landing pages",
        )
        .otherwise("Negotiate its payout rates")
    )


def _format_action_plan() -> Column:
    reallocation_line = format_template(
        "- Now: move {amount} from dearer to cheaper sources, worth about {gain} more new customers at current costs.",
        amount=money("budget_moved"),
        gain=format_metric_value(F.round("extra_new_customers")),
    )
    return join_non_null(
        "\n",
        lit("### Action plan"),
        when(col("budget_moved") >= 0.01, reallocation_line).otherwise(
            "- Now: keep the budget as it is."
        ),
        when(
            col("sources_to_investigate") > 0,
            "- This week: settle the sources that cannot be priced.",
        ),
        when(
            col("sources_to_refine") > 0,
            "- This month: test one change in each source to refine.",
        ),
        lit(
            "- Every week: compare each source's cost per new customer with the brand's."
        ),
    )
