"""Sum and ratio expressions. Monetary values are summed as exact decimals and divided as doubles."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, try_divide, when

from tallyweek.schemas import TOTAL_TYPE

# Every KPI is a ratio of two sums, never an average of ratios: name -> (numerator, denominator).
KPI_DEFINITIONS = {
    "new_customer_share": ("new_conversions", "all_conversions"),
    "returning_customer_share": (
        "all_conversions - new_conversions",
        "all_conversions",
    ),
    "all_aov": ("all_revenue", "all_conversions"),
    "new_aov": ("new_revenue", "new_conversions"),
    "ncac": ("total_spend", "new_conversions"),
    "cac": ("total_spend", "all_conversions"),
    "return_on_spend": ("all_revenue", "total_spend"),
}


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def exact_sum(value: Column | str) -> Column:
    """Return the exact sum, or null if all values are null."""
    return F.sum(value).cast(TOTAL_TYPE)


def exact_sum_or_zero(value: Column | str) -> Column:
    """Return the exact sum, treating nulls as zero."""
    return coalesce(F.sum(value), lit(0)).cast(TOTAL_TYPE)


def sum_columns(*names: str) -> list[Column]:
    """Return the :func:`exact_sum` of each column, aliased to its original name."""
    return [expr(f"CAST(sum({name}) AS {TOTAL_TYPE}) AS {name}") for name in names]


def or_zero(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide without rounding. Return null if either operand is null or the denominator is zero."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def kpi_columns(*names: str) -> list[Column]:
    """Compute the named ratios in :data:`KPI_DEFINITIONS` from pre-aggregated sum columns."""
    return [
        safe_divide(*map(expr, KPI_DEFINITIONS[name])).alias(name) for name in names
    ]


def pct_change(current: Column | str, previous: Column | str) -> Column:
    """Return the percent change relative to ``abs(previous)``, so an increase from a negative value is positive."""
    return 100 * safe_divide(as_column(current) - as_column(previous), F.abs(previous))


def round_for_comparison(value: Column | str) -> Column:
    """Round to six decimals so that floating-point error does not affect ties or threshold checks."""
    return F.round(value, 6)


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp ``value`` to ``[low, high]``, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)
