"""Parse reporting periods that weekly exports encode only in their file names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    find_in_set,
    lit,
    nullifzero,
    regexp_extract,
    struct,
    substring,
    weekofyear,
    when,
)

from tallyweek.functions.dates import report_day
from tallyweek.functions.text import ascii_lower

_MONTHS = "jan,feb,mar,apr,may,jun,jul,aug,sep,oct,nov,dec"

# Both patterns capture start month, start day, end month and end day.
_NUMBERED_NAME_PATTERN = (
    r"^W\d{1,9}_([A-Za-z]{3})[A-Za-z]*(\d\d?)_([A-Za-z]{3})[A-Za-z]*(\d\d?)\.csv\z"
)
_SHORT_NAME_PATTERN = r"^([A-Za-z]{3})(\d\d?)_([A-Za-z]{3})(\d\d?)\.csv\z"

# Fixed-width fields in a tiered export's file name as (1-based position, length), and the all-customer label.
_COHORT_FIELD = (36, 12)
_START_FIELD = (49, 10)
_END_FIELD = (60, 10)
_ALL_CUSTOMERS = "AllCustomers"


def parse_numbered_period(file_name: Column | str, year: int) -> Column:
    """Parse ``week_name``, ``week_start_date`` and ``week_end_date`` from a name like ``W3_March4_March10.csv``.

    The period starts in ``year``; an end date before the start rolls over to the next year. A
    non-matching name or an invalid date yields a struct of nulls.
    """
    start, end = _parse_yearless_dates(file_name, _NUMBERED_NAME_PATTERN, year)
    week_number = when(
        end.isNotNull(), regexp_extract(file_name, r"\d+", 0).try_cast("int")
    )
    return struct(
        week_number.alias("week_name"),
        start.alias("week_start_date"),
        end.alias("week_end_date"),
    )


def parse_short_period(file_name: Column | str, year: int) -> Column:
    """Parse ``week`` (the start's ISO week), ``start_date`` and ``end_date`` from a name like ``Mar4_Mar10.csv``."""
    start, end = _parse_yearless_dates(file_name, _SHORT_NAME_PATTERN, year)
    return struct(
        weekofyear(start).alias("week"),
        start.alias("start_date"),
        end.alias("end_date"),
    )


def cohort_period(file_name: Column | str) -> Column:
    """Parse ``all_customers``, ``week_start_date`` and ``week_end_date`` from a tiered export's file name.

    Any cohort other than the all-customer cohort is treated as new customers.
    """
    return struct(
        (substring(file_name, *_COHORT_FIELD) == _ALL_CUSTOMERS).alias("all_customers"),
        report_day(substring(file_name, *_START_FIELD)).alias("week_start_date"),
        report_day(substring(file_name, *_END_FIELD)).alias("week_end_date"),
    )


def _parse_yearless_dates(
    file_name: Column | str, pattern: str, year: int
) -> tuple[Column, Column]:
    """Parse the start and end dates from a file name. Both are null if either is invalid."""
    start_text = _extract_month_day(file_name, pattern, 1)
    end_text = _extract_month_day(file_name, pattern, 3)
    start = _build_date(lit(year), start_text)
    crosses_new_year = _build_date(lit(year), end_text) < start
    end = _build_date(year + crosses_new_year.cast("int"), end_text)
    return when(end.isNotNull(), start), end


def _extract_month_day(
    file_name: Column | str, pattern: str, month_group: int
) -> Column:
    """Return a date suffix such as ``-3-4`` for the captured ``Mar`` and ``4``, or null for an unknown month."""
    month = find_in_set(
        ascii_lower(regexp_extract(file_name, pattern, month_group)), lit(_MONTHS)
    )
    day = regexp_extract(file_name, pattern, month_group + 1)
    return concat(lit("-"), nullifzero(month).cast("string"), lit("-"), day)


def _build_date(year: Column, month_and_day: Column) -> Column:
    return concat(year.cast("string"), month_and_day).try_cast("date")
