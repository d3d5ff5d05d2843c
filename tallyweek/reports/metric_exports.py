"""Weekly chat digest built from an export with precomputed metric columns."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    get,
    inline,
    isnan,
    lit,
    nullif,
    when,
)

from tallyweek.functions.numbers import round_for_comparison
from tallyweek.functions.text import (
    Shortener,
    format_metric_value,
    format_template,
    join_non_null,
    concat_distinct_sorted,
    fit_to_word_limit,
)
from tallyweek.operators.calendar import filter_latest_weeks
from tallyweek.operators.ranking import rank_top_and_bottom_k, top_and_bottom_columns
from tallyweek.sources.catalog import TableStore
from tallyweek.sources.csv_files import read_csv_as_text
from tallyweek.workspace import get_job_folder

# Expansions of the abbreviations used in column names.
_TERM_EXPANSIONS = {
    "aov": "average order value",
    "cac": "cost per customer",
    "ncac": "cost per new customer",
    "pct": "change in percent",
    "wow": "week-over-week",
}
_TOP_K = 2


def build_export_digest(
    spark: SparkSession,
    csv_path: str,
    metrics: Sequence[str] | None = None,
    week_col: str = "Week",
    channel_col: str = "Channel",
    brand_col: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the top two and bottom two channels per brand and selected metric in the brand's latest week.

    Every column except ``week_col``, ``channel_col`` and ``brand_col`` is a metric and is used as is; all are
    selected by default. Overwrites the ``metric_export`` table and builds the report from it. Without
    ``brand_col``, ``campaign`` is an empty string. Each ``message`` is plain text under 150 words.
    """
    export_df = read_csv_as_text(spark, csv_path)
    key_cols = [name for name in (brand_col, week_col, channel_col) if name is not None]
    metric_cols = [name for name in export_df.columns if name not in key_cols]
    if missing_cols := sorted(
        (set(key_cols) - set(export_df.columns))
        | (set(metrics or []) - set(metric_cols))
    ):
        raise ValueError(
            f"{csv_path} lacks {', '.join(missing_cols)}; its columns are {', '.join(export_df.columns)}."
        )
    if not metric_cols:
        raise ValueError(f"{csv_path} has no metric column.")
    numeric_casts = {
        name: _quoted_column(name).try_cast("double") for name in metric_cols
    } | {week_col: _quoted_column(week_col).try_cast("int")}
    table_df = TableStore(spark, get_job_folder(spark, output_dir)).replace(
        "metric_export", export_df.withColumns(numeric_casts)
    )

    metric_entries = arrays_zip(
        lit(metric_cols).alias("metric"),
        lit([_format_label(name) for name in metric_cols]).alias("label"),
        array(*map(_quoted_column, metric_cols)).alias("value"),
    )
    metrics_df = table_df.select(
        coalesce(*([_quoted_column(brand_col)] if brand_col else []), lit("")).alias(
            "campaign"
        ),
        _quoted_column(week_col).alias("week_no"),
        _quoted_column(channel_col).alias("channel"),
        F.filter(
            metric_entries,
            lambda entry: entry["value"].isNotNull() & ~isnan(entry["value"]),
        ).alias("figures"),
    )
    return _build_digest(
        filter_latest_weeks(metrics_df.filter(col("channel").isNotNull()), "week_no"),
        metrics or metric_cols,
    )


def _build_digest(latest_df: DataFrame, metrics: Sequence[str]) -> DataFrame:
    group_cols = ["campaign", "metric", "week_no", "label"]
    secondary_metric = get(
        F.filter("figures", lambda entry: entry["metric"] != col("metric")), 0
    )
    exploded_df = (
        latest_df.select("*", inline("figures"))
        .filter(col("metric").isin(*metrics))
        .withColumn("other", secondary_metric)
    )
    ranked_df = rank_top_and_bottom_k(
        exploded_df.drop("figures"),
        group_cols,
        round_for_comparison("value"),
        "channel",
        _TOP_K,
    )
    message = fit_to_word_limit(150, _format_message).alias("message")
    return (
        ranked_df.groupBy(*group_cols)
        .agg(*top_and_bottom_columns("channel", _TOP_K), message)
        .drop("label")
    )


def _format_message(shown: Shortener) -> Column:
    secondary_text = format_template(
        "({label} {value})",
        label=shown("other.label"),
        value=format_metric_value("other.value"),
    )
    channel_text = join_non_null(
        " ",
        format_template(
            "{channel} at {value}",
            channel=shown("channel"),
            value=format_metric_value("value"),
        ),
        secondary_text,
    )
    top, bottom = (
        concat_distinct_sorted(when(col("side") == side, channel_text), "place", "; ")
        for side in ("top", "bottom")
    )
    title = join_non_null(
        ", ", nullif(shown("campaign"), lit("")), format_template("week {week_no}")
    )
    template = "{title}: {label}\nHighest: {top}.\nLowest: {bottom}."
    return format_template(
        template, title=title, label=shown("label"), top=top, bottom=bottom
    )


def _format_label(name: str) -> str:
    return " ".join(
        _TERM_EXPANSIONS.get(word, word)
        for word in re.findall(r"[^\s_*]+", name.lower())
    )


def _quoted_column(name: str) -> Column:
    return col("`{}`".format(name.replace("`", "``")))
