"""Formal client updates generated from the account managers' workbooks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, min_by, struct, when

from tallyweek.functions.numbers import round_for_comparison
from tallyweek.functions.text import (
    format_metric_value,
    format_template,
    one_line,
    fill_null_text,
    concat_distinct_sorted,
    percent,
)

CLIENT_KEY = ["workbook_id", "company"]


def build_formal_updates(growth_df: DataFrame) -> DataFrame:
    """Summarize ``sheets.compare_last_two_periods`` output in one line per company, largest metric change first."""
    difference = col("difference")
    is_unmeasured = col("growth_pct").isNull()
    sort_key = struct(
        is_unmeasured, -F.abs(round_for_comparison("growth_pct")), "row_no"
    )
    headline = min_by(when(~is_unmeasured, struct("metric", "growth_pct")), sort_key)
    return growth_df.groupBy(*CLIENT_KEY).agg(
        count_if(difference > 0).alias("rising"),
        count_if(difference < 0).alias("falling"),
        count_if(difference == 0).alias("flat"),
        count_if(difference.isNull()).alias("unmeasured"),
        headline["metric"].alias("headline_metric"),
        headline["growth_pct"].alias("headline_pct"),
        one_line(
            format_template(
                "{company}: {moves}.",
                moves=concat_distinct_sorted(_format_formal_clause(), sort_key, "; "),
            )
        ).alias("message"),
    )


def _format_formal_clause() -> Column:
    values = {
        "before": format_metric_value("previous_value"),
        "after": format_metric_value("latest_value"),
    }
    verb = when(col("difference") > 0, "rose").when(col("difference") < 0, "fell")
    pct_text = fill_null_text(
        format_template(" {pct}", pct=percent(F.abs("growth_pct"))), ""
    )
    return coalesce(
        format_template(
            "{metric} {verb}{size} from {before} to {after}",
            verb=verb,
            size=pct_text,
            **values
        ),
        when(
            col("difference") == 0,
            format_template("{metric} was unchanged at {after}", **values),
        ),
        format_template(
            "{metric} stood at {after} with no figure for the previous period", **values
        ),
        format_template("{metric} has no figure for the latest period"),
    )
