"""Markdown digest of each brand's tracked traffic."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from tallyweek.functions.numbers import safe_divide
from tallyweek.functions.text import (
    Shortener,
    format_metric_value,
    format_template,
    join_non_null,
    percent,
    fit_to_word_limit,
)
from tallyweek.operators.calendar import filter_latest_weeks
from tallyweek.operators.traffic import traffic_aggregates, aggregate_weekly_traffic


def digest(traffic_df: DataFrame) -> DataFrame:
    """Summarize each brand's hits, conversion rate and top affiliates for its latest week in under 100 words."""
    brand_totals_df = (
        aggregate_weekly_traffic(filter_latest_weeks(traffic_df, "week_no"))
        .groupBy("campaign", "week_no")
        .agg(
            *traffic_aggregates(),
            count("affiliate_id").alias("affiliates"),
            _top_affiliate("hits").alias("busiest"),
            _top_affiliate("conversion_rate").alias("best"),
        )
        .withColumn("conversion_rate", safe_divide("conversions", "hits"))
    )
    return brand_totals_df.select(
        "campaign",
        "week_no",
        "hits",
        "conversions",
        "conversion_rate",
        "affiliates",
        col("busiest.id").alias("most_hits_affiliate"),
        col("best.id").alias("best_rate_affiliate"),
        fit_to_word_limit(100, _format_message).alias("message"),
    )


def _format_message(shown: Shortener) -> Column:
    return join_non_null(
        "\n",
        format_template("- **{campaign}**, week {week_no}", campaign=shown("campaign")),
        format_template("- Hits: {hits}", hits=format_metric_value("hits")),
        format_template(
            "- Conversions: {conversions}",
            conversions=format_metric_value("conversions"),
        ),
        format_template(
            "- Conversion rate: {rate}", rate=_format_rate("conversion_rate")
        ),
        format_template(
            "- Active affiliates: {affiliates}",
            affiliates=format_metric_value("affiliates"),
        ),
        format_template(
            "- Most hits: affiliate {id} ({hits})",
            id=shown("busiest.id"),
            hits=format_metric_value("busiest.value"),
        ),
        format_template(
            "- Best conversion rate: affiliate {id} ({rate})",
            id=shown("best.id"),
            rate=_format_rate("best.value"),
        ),
    )


def _top_affiliate(metric_col: str) -> Column:
    """Return the ``id`` and ``value`` of the affiliate with the highest metric, breaking ties by lowest id."""
    entry = struct(
        -col(metric_col),
        col("affiliate_id").alias("id"),
        col(metric_col).alias("value"),
    )
    return F.min(
        when(col("affiliate_id").isNotNull() & col(metric_col).isNotNull(), entry)
    )


def _format_rate(rate_col: str) -> Column:
    return percent(100 * col(rate_col), 2)
