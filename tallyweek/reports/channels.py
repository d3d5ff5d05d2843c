"""Weekly chat digest of each brand's top and bottom channels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from tallyweek.functions.numbers import safe_divide
from tallyweek.functions.text import (
    Shortener,
    format_metric_value,
    format_template,
    join_non_null,
    money,
    concat_distinct_sorted,
    fit_to_word_limit,
)
from tallyweek.operators.channels import recent_rows, weekly_sums
from tallyweek.operators.ranking import rank_top_and_bottom_k, top_and_bottom_columns

_TOP_K = 2


def digest(channel_metrics: DataFrame) -> DataFrame:
    """Return each brand's top two and bottom two channels by revenue in its latest week.

    ``message`` is plain text under 150 words and mentions only these channels.
    """
    latest_df = weekly_sums(recent_rows(channel_metrics, 1)).filter(
        col("all_revenue").isNotNull()
    )
    ranked_df = rank_top_and_bottom_k(
        latest_df, ["campaign", "week_no"], col("all_revenue"), "channel", _TOP_K
    )
    message = fit_to_word_limit(150, _format_message).alias("message")
    return ranked_df.groupBy("campaign", "week_no").agg(
        *top_and_bottom_columns("channel", _TOP_K), message
    )


def _format_message(shown: Shortener) -> Column:
    return format_template(
        "{campaign}, week {week_no}\nHighest revenue: {top}.\nLowest revenue: {bottom}.",
        campaign=shown("campaign"),
        top=_format_channel_list("top", shown),
        bottom=_format_channel_list("bottom", shown),
    )


def _format_channel_list(side: str, shown: Shortener) -> Column:
    details = join_non_null(
        ", ",
        format_template("spend {amount}", amount=money("spend")),
        format_template(
            "{cost} per new customer", cost=money(safe_divide("spend", "new_customers"))
        ),
    )
    revenue_text = format_template(
        "{channel} earned {revenue} from {customers} customers",
        channel=shown("channel"),
        revenue=money("all_revenue"),
        customers=format_metric_value("all_customers"),
    )
    sentence = join_non_null(
        " ", revenue_text, format_template("({details})", details=details)
    )
    return concat_distinct_sorted(when(col("side") == side, sentence), "place", "; ")
