"""Parse and normalise affiliate ids and names from networks and attribution tools."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    schema_of_variant,
    trim,
    when,
)

from tallyweek.functions.text import ascii_lower

# Placeholder values: the partner name networks use for test traffic, and an unexpanded tracking link macro.
TEST_PARTNER = "test partner"
UNFILLED_ID_MACRO = "{affiliate_id}"

_UNESCAPED_JSON_CHAR = r'[^"\\\x00-\x1f]'
_NON_MEDIUM_MEMBER_PATTERN = rf'"(?!medium")\w++": ?"{_UNESCAPED_JSON_CHAR}*+"'
_FLAT_JSON_PATTERN = rf'^\{{(?:{_NON_MEDIUM_MEMBER_PATTERN}, ?)*+"medium": ?"({_UNESCAPED_JSON_CHAR}++)"(?:, ?{_NON_MEDIUM_MEMBER_PATTERN})*+\}}\z'

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Variant types for a JSON string or integer. Integers wider than 64 bits are stored as decimals.
_ID_TYPE_PATTERN = r"^(STRING|BIGINT|DECIMAL\((19|[23]\d),0\))$"


def is_real_partner(name: Column) -> Column:
    """Return true unless ``name`` exactly matches the test partner name. Null names count as real."""
    return ~name.eqNullSafe(TEST_PARTNER)


def without_id_tags(name: Column | str) -> Column:
    """Remove every parenthesised number and its leading whitespace: ``Acme (123)`` becomes ``Acme``."""
    return regexp_replace(name, r"\s*\(\d+\)", "")


def trading_name(name: Column | str) -> Column:
    """Strip id tags and surrounding spaces to match the name in the affiliate directory."""
    return trim(regexp_replace(name, r" *\(\d+\)", ""))


def nullify_placeholder_name(name: Column) -> Column:
    """Replace empty and test partner names with null, since they do not identify an affiliate."""
    return when(~ascii_lower(name).isin("", TEST_PARTNER), name)


def id_from_tier(tier: Column | str) -> Column:
    """Extract the leading digits of a placement such as ``1042_sidebar``, or null if there are none."""
    return regexp_substr(tier, lit(r"^\d+"))


def id_from_platform(platform: Column | str) -> Column:
    """Extract a JSON object's top-level ``medium`` if it is a non-empty string or an integer, else null.

    Nearly all objects are flat and contain no escapes. A regex fast path handles those in a third of
    the time the JSON parser takes; the rest fall back to the parser.
    """
    fast_path_id = nullif(regexp_extract(platform, _FLAT_JSON_PATTERN, 1), lit(""))
    return coalesce(fast_path_id, _parse_medium(platform))


def _parse_medium(platform: Column | str) -> Column:
    # Parsing the field as a variant distinguishes "true" from true. Wrapping the object in an array and
    # requiring exactly two elements rejects trailing text, which the parser would otherwise ignore.
    wrapped = concat(lit("["), platform, lit(",null]"))
    elements = from_json(
        wrapped, "array<struct<medium: variant>>", _STRICT_JSON_OPTIONS
    )
    medium = get(elements, 0)["medium"]
    is_valid_id = (array_size(elements) == 2) & schema_of_variant(medium).rlike(
        _ID_TYPE_PATTERN
    )
    return when(is_valid_id, nullif(medium.try_cast("string"), lit("")))
