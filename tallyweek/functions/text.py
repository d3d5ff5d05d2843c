"""Text normalisation and formatting helpers for report messages."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_sort,
    call_function,
    coalesce,
    collect_list,
    concat,
    concat_ws,
    format_number,
    lit,
    nullif,
    regexp_count,
    regexp_replace,
    struct,
    translate,
    when,
)

from tallyweek.functions.numbers import as_column

# A function that formats a name for display in a message.
Shortener = Callable[[Column | str], Column]


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only, so that names differing in non-ASCII letters remain distinct."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def format_template(template: str, **values: Column) -> Column:
    """Fill ``{name}`` placeholders from ``values``, falling back to the column of that name.

    The result is null if any field is null. :func:`join_non_null` then skips it, which is how
    reports omit text for missing metrics.
    """
    parts = []
    for literal, field, _, _ in string.Formatter().parse(template):
        if literal:
            parts.append(lit(literal))
        if field:
            parts.append(as_column(values.get(field, field)).cast("string"))
    return concat(*parts)


def join_non_null(separator: str, *parts: Column) -> Column:
    """Join the non-null parts with ``separator``. Return null if there are none."""
    return nullif(concat_ws(separator, *parts), lit(""))


def concat_distinct_sorted(
    text: Column, sort_key: Column | str, separator: str
) -> Column:
    """Concatenate a group's distinct non-null strings, ordered by ``sort_key``. Return null if there are none."""
    entries = array_sort(
        collect_list(struct(as_column(sort_key).alias("order"), text.alias("text")))
    )
    return nullif(array_join(array_distinct(entries["text"]), separator), lit(""))


def fill_null_text(text: Column, fallback: str) -> Column:
    return coalesce(text, lit(fallback))


def one_line(text: Column | str) -> Column:
    """Replace line breaks with spaces, so that a name cannot break a report's layout."""
    return regexp_replace(text, r"\R+", " ")


def short_label(text: Column | str, words: int = 8) -> Column:
    """Format a name as a single line, truncated with an ellipsis after ``words`` words."""
    normalised = regexp_replace(text, r"(?U)\s", " ")
    return regexp_replace(normalised, rf"^( *+(?:[^ ]++ ++){{{words}}})[^ ].*", "$1...")


def fit_to_word_limit(
    limit: int, build_message: Callable[[Shortener], Column]
) -> Column:
    """Build a message with full names, falling back to truncated names if it has ``limit`` words or more."""
    full_message = build_message(one_line)
    return when(
        regexp_count(full_message, lit(r"(?U)\S+")) < limit, full_message
    ).otherwise(build_message(short_label))


def money(value: Column | str) -> Column:
    """Format a value as currency, e.g. ``$1,234.50`` or ``-$3.00``."""
    prefix = when(as_column(value) < 0, "-$").otherwise("$")
    return concat(prefix, format_number(F.abs(value), 2))


def format_metric_value(value: Column | str) -> Column:
    """Format a number with thousands separators and up to four decimals, e.g. ``1,234`` or ``2.45``."""
    return call_function("format_number", as_column(value), lit("#,##0.####"))


def percent(value: Column | str, decimals: int = 1) -> Column:
    """Format a value as a percentage, e.g. 12.5 as ``12.5%``."""
    return concat(format_number(value, decimals), lit("%"))


def movement(pct: Column | str) -> Column:
    """Format a percent change as ``up 4.2%``, ``down 0.3%`` or ``unchanged``."""
    pct = as_column(pct)
    magnitude = percent(F.abs(pct))
    return (
        when(pct > 0, concat(lit("up "), magnitude))
        .when(pct < 0, concat(lit("down "), magnitude))
        .when(pct == 0, "unchanged")
    )
