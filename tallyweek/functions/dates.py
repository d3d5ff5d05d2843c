"""Date parsing and week calendar expressions."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_add,
    date_sub,
    datediff,
    floor,
    lit,
    substring,
    trunc,
    weekofyear,
    when,
)

_DATE_PREFIX_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d"


def report_day(text: Column | str) -> Column:
    """Parse the leading ``yyyy-MM-dd`` date in ``text``, ignoring any trailing time. Return null if invalid."""
    date_prefix = substring(text, 1, 10)
    return when(date_prefix.rlike(_DATE_PREFIX_PATTERN), date_prefix.try_cast("date"))


def truncate_to_monday(day: Column | str) -> Column:
    """Return the Monday on or before ``day``."""
    return trunc(day, "week")


def iso_week_columns(day: Column | str) -> list[Column]:
    """Return ``week``, ``start_date`` and ``end_date`` for the ISO-8601 week containing ``day``."""
    return [
        weekofyear(day).alias("week"),
        truncate_to_monday(day).alias("start_date"),
        date_add(truncate_to_monday(day), 6).alias("end_date"),
    ]


def anchored_week_columns(
    day: Column | str, anchor: date, first_week_days: int
) -> list[Column]:
    """Return ``week``, ``start_date`` and ``end_date`` for a calendar starting at ``anchor``.

    Week 1 has ``first_week_days`` days and later weeks have seven. Dates before the anchor yield nulls.
    """
    if first_week_days < 1:
        raise ValueError("The first week needs at least one day.")
    elapsed_days = datediff(day, lit(anchor))
    week = when(
        elapsed_days >= first_week_days, floor((elapsed_days - first_week_days) / 7) + 2
    ).when(elapsed_days >= 0, 1)
    week = week.cast("int")
    end = date_add(lit(anchor), first_week_days - 1 + 7 * (week - 1))
    start = when(week == 1, lit(anchor)).otherwise(date_sub(end, 6))
    return [week.alias("week"), start.alias("start_date"), end.alias("end_date")]


def arrived_before(cutoff: str) -> Column:
    """Return whether a feed row's source file landed before ``cutoff``, an ISO date or timestamp in UTC."""
    return col("landed_at") < lit(cutoff).cast("timestamp_ntz")
