"""Build and validate campaign calendars, and join rows to calendar weeks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    expr,
    greatest,
    lag,
    least,
    lit,
    posexplode,
    sequence,
    weekday,
    when,
)

from tallyweek.functions.dates import truncate_to_monday, report_day
from tallyweek.operators.frames import (
    broadcast_if_small,
    look_up,
    with_expensive_column,
)
from tallyweek.schemas import PERIOD_KEY, WEEK_KEY


def with_report_day(rows: DataFrame) -> DataFrame:
    """Add ``report_day``, parsed from ``report_date``; null if it is missing or invalid."""
    return with_expensive_column(rows, "report_day", report_day("report_date"))


def filter_dated_rows(rows: DataFrame) -> DataFrame:
    """Add ``report_day`` and keep the rows where it is not null."""
    return with_report_day(rows).filter("report_day IS NOT NULL")


def join_week_range(rows: DataFrame, calendar: DataFrame) -> DataFrame:
    """Join each row to every week of its campaign that contains its ``report_day``, bounds inclusive.

    Both sides are keyed by Monday, which turns the range join into an equi-join with one or two
    candidate weeks per row. It also reduces skew by giving a large campaign one join key per week.
    """
    return (
        rows.withColumn("monday", truncate_to_monday("report_day"))
        .join(_explode_by_week_start(calendar), ["campaign", "monday"])
        .filter("report_day BETWEEN week_start_date AND week_end_date")
        .drop("monday")
    )


def join_week_exact(rows: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add ``week_name`` by joining on the exact period; rows with no matching calendar week are dropped."""
    return rows.join(calendar, PERIOD_KEY)


def flag_covered_days(
    rows: DataFrame, periods: DataFrame, keys: Sequence[str], flag: str
) -> DataFrame:
    """Add boolean column ``flag``: whether a period with matching ``keys`` contains the row's ``report_day``.

    Periods are aggregated into a weekday bitmask, so overlapping periods never duplicate a row.
    """
    first_weekday = greatest(datediff("week_start_date", "monday"), lit(0))
    last_weekday = least(datediff("week_end_date", "monday"), lit(6))
    weekday_masks = (
        _explode_by_week_start(periods)
        .groupBy(*keys, "monday")
        .agg(
            bit_or(
                (F.pow(2, last_weekday + 1) - F.pow(2, first_weekday)).cast("int")
            ).alias("weekdays")
        )
    )
    return (
        look_up(
            rows.withColumn("monday", truncate_to_monday("report_day")),
            weekday_masks,
            [*keys, "monday"],
        )
        .withColumn(flag, bit_get("weekdays", weekday("report_day")).eqNullSafe(1))
        .drop("monday", "weekdays")
    )


def flag_listed_periods(
    rows: DataFrame, periods: DataFrame, keys: Sequence[str], flag: str
) -> DataFrame:
    """Add boolean column ``flag``: whether a period with matching ``keys`` has the row's start and end dates."""
    join_keys = [*keys, "week_start_date", "week_end_date"]
    distinct_periods = periods.select(*join_keys).distinct().withColumn(flag, lit(True))
    return look_up(rows, distinct_periods, join_keys).fillna(False, [flag])


def build_week_calendar(date_ranges: DataFrame) -> DataFrame:
    """Generate numbered seven-day weeks for each campaign.

    ``date_ranges`` has ``campaign``, ``first_week`` (the starting week number), ``first_day`` and ``last_day``.
    Every week that starts on or before ``last_day`` is included.
    """
    week_starts = sequence("first_day", "last_day", expr("INTERVAL 7 DAYS"))
    return (
        date_ranges.filter(col("first_day") <= col("last_day"))
        .select(
            "campaign",
            "first_week",
            posexplode(week_starts).alias("step", "week_start_date"),
        )
        .select(
            "campaign",
            (col("first_week") + col("step")).alias("week_name"),
            "week_start_date",
            date_add("week_start_date", 6).alias("week_end_date"),
        )
    )


def find_missing_weeks(calendar: DataFrame, payouts: DataFrame) -> DataFrame:
    """Return the weeks to append so that each campaign's calendar covers its latest payout.

    A campaign without a calendar starts at week 1, on the Monday of the week of its first payout.
    """
    payout_ranges = (
        filter_dated_rows(payouts)
        .groupBy("campaign")
        .agg(
            F.min("report_day").alias("first_payout"),
            F.max("report_day").alias("last_day"),
        )
    )
    calendar_ends = calendar.groupBy("campaign").agg(
        F.max("week_name").alias("last_week"), F.max("week_end_date").alias("last_end")
    )
    date_ranges = payout_ranges.join(calendar_ends, "campaign", "left").select(
        "campaign",
        coalesce(col("last_week") + 1, lit(1)).alias("first_week"),
        coalesce(date_add("last_end", 1), truncate_to_monday("first_payout")).alias(
            "first_day"
        ),
        "last_day",
    )
    return build_week_calendar(date_ranges)


def find_irregular_weeks(calendar: DataFrame) -> DataFrame:
    """Return weeks that are not seven days long, or that have a gap or overlap with the previous week."""
    previous_end = lag("week_end_date").over(
        Window.partitionBy("campaign").orderBy("week_name")
    )
    return calendar.select(
        *WEEK_KEY,
        (datediff("week_end_date", "week_start_date") + 1).alias("length_days"),
        (datediff("week_start_date", previous_end) - 1).alias("gap_days"),
    ).filter((col("length_days") != 7) | (col("gap_days") != 0))


def filter_latest_weeks(
    rows: DataFrame, week_col: str, num_weeks: int = 1
) -> DataFrame:
    """Keep each campaign's latest ``num_weeks`` week numbers and add ``weeks_back`` (0 for the latest).

    ``rows`` is scanned twice, so pass a stored or materialized table.
    """
    latest_weeks = (
        rows.groupBy("campaign")
        .agg(F.max(week_col).alias(week_col))
        .withColumn("weeks_back", explode(sequence(lit(0), lit(num_weeks - 1))))
        .withColumn(week_col, col(week_col) - col("weeks_back"))
    )
    return rows.join(broadcast_if_small(latest_weeks), ["campaign", week_col])


def previous_week_value(
    value: Column | str, partition_cols: Sequence[str], week_col: str
) -> Column:
    """Return ``value`` for the previous week number, or null if the partition has no row for that week.

    Each window partition has one row per week, so its size is bounded by the number of calendar weeks.
    """
    window = Window.partitionBy(*partition_cols).orderBy(week_col)
    return when(
        lag(week_col).over(window) + 1 == col(week_col), lag(value).over(window)
    )


def _explode_by_week_start(periods: DataFrame) -> DataFrame:
    """Explode each period into one row per Monday-to-Sunday week that it overlaps, keyed by ``monday``."""
    mondays = "sequence(trunc(week_start_date, 'week'), week_end_date, INTERVAL 7 DAYS)"
    return periods.filter("week_start_date <= week_end_date").selectExpr(
        "*", f"explode({mondays}) AS monday"
    )
