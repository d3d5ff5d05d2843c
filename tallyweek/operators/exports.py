"""Raw CSV exports: map files to feeds, validate their records, and detect schema drift.

``files`` has one row per file, with ``file_path`` and ``landed_at``. ``chunks`` is the output of
``read_record_chunks`` for files with parsed paths, and ``records`` is the output of :func:`parse`.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import or_
from types import MappingProxyType

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    create_map,
    element_at,
    expr,
    get,
    lit,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    split,
    transform,
    translate,
    try_element_at,
    when,
)

from tallyweek.functions.numbers import exact_sum_or_zero
from tallyweek.operators.frames import union_all
from tallyweek.schemas import AMOUNT_TYPE, FEED_AMOUNT_COLUMNS, Feeds


@dataclass(frozen=True)
class ExportLayout:
    """A feed's parent folder and the mapping from its required CSV headers to table columns."""

    kind: str
    texts: dict[str, str]
    amounts: dict[str, str]

    @property
    def headers(self) -> list[str]:
        return [*self.texts, *self.amounts]

    @property
    def types(self) -> dict[str, str]:
        """The table's columns and their types, in the order of :attr:`headers`."""
        return dict.fromkeys(self.texts.values(), "string") | dict.fromkeys(
            self.amounts.values(), AMOUNT_TYPE
        )


def _identity_mapping(*names: str) -> dict[str, str]:
    return {name: name for name in names}


# The landing folder is laid out as <campaign>/<kind>/<feed>/<name>.csv, where <kind> is one of these two.
_NETWORKS_FOLDER = "Affiliate Network Platform"
_ATTRIBUTION_TOOLS_FOLDER = "Attribution Tool Platform"

LAYOUTS = {
    "weekly_spend": ExportLayout(
        _NETWORKS_FOLDER,
        _identity_mapping("affiliate_id", "affiliate_name"),
        _identity_mapping("money"),
    ),
    "daily_payouts": ExportLayout(
        _NETWORKS_FOLDER,
        {
            "date": "report_date",
            **_identity_mapping("network_affiliate_id", "affiliate_name"),
        },
        _identity_mapping("payout"),
    ),
    "tiered_attribution": ExportLayout(
        _ATTRIBUTION_TOOLS_FOLDER,
        {"Tier 1": "tier_1", "Tier 2": "tier_2", "Tier 3": "tier_3"},
        {"Conversions": "conversions", "Revenue": "revenue"},
    ),
    "daily_attribution": ExportLayout(
        _ATTRIBUTION_TOOLS_FOLDER,
        {"date": "report_date", **_identity_mapping("campaign_id", "platform")},
        _identity_mapping(
            "transactions",
            "transactions_1st_time",
            "attributed_rev",
            "attributed_rev_1st_time",
        ),
    ),
}

# A directory layout maps an export's (kind, folder) to its feed. Several folders may map to the same feed.
TreeLayout = Mapping[tuple[str, str], str]
TREE_LAYOUT: TreeLayout = MappingProxyType(
    {(layout.kind, feed): feed for feed, layout in LAYOUTS.items()}
)
# The default layout plus the folder where a legacy network still delivers its payouts.
VENDOR_LAYOUT: TreeLayout = MappingProxyType(
    {**TREE_LAYOUT, (_NETWORKS_FOLDER, "old_vendor"): "daily_payouts"}
)

# Strings that represent a missing value in exports.
NULL_MARKERS = ["", "NA", "N/A", "null"]

_FILE_COLUMNS = ["file_path", "campaign", "feed", "file_name", "landed_at"]
_FEED_COLUMN_TYPES = {
    name: dtype for layout in LAYOUTS.values() for name, dtype in layout.types.items()
}
RECORD_SCHEMA = (
    "file_path string, campaign string, feed string, file_name string, landed_at timestamp_ntz, status string, "
    "record_no bigint, reason string, record_text string, "
    f"{', '.join(f'{name} {dtype}' for name, dtype in _FEED_COLUMN_TYPES.items())}, table string"
)

_AMOUNT_PATTERN = r"-?\d{1,14}(?:\.\d{1,4})?"
_MAX_AMOUNT_COLUMNS = max(len(layout.amounts) for layout in LAYOUTS.values())
# A column's inferred type is the first whose pattern matches all its values, falling back to text.
_COLUMN_TYPE_PATTERNS = {
    "empty": "",
    "integer": r"-?\d++",
    "decimal": r"-?\d++(?:\.\d++)?",
}


def is_export_path() -> Column:
    """Return whether ``file_path`` matches ``<campaign>/<kind>/<folder>/<name>.csv``."""
    return (F.size(split("file_path", "/")) == 4) & col("file_path").endswith(".csv")


def parse_file_paths(files: DataFrame, layout: TreeLayout = TREE_LAYOUT) -> DataFrame:
    """Add ``campaign``, ``feed`` and ``file_name`` from the path. ``feed`` is null for paths not in ``layout``."""
    if unknown_feeds := set(layout.values()) - set(LAYOUTS):
        raise ValueError(
            f"A layout can map folders to {', '.join(LAYOUTS)}, but not to {', '.join(sorted(unknown_feeds))}."
        )
    segments = split("file_path", "/")
    feed_map = create_map(
        *(
            lit(part)
            for folders, feed in layout.items()
            for part in ("/".join(folders), feed)
        )
    )
    feed = try_element_at(
        feed_map.cast("map<string, string>"), array_join(F.slice(segments, 2, 2), "/")
    )
    return files.withColumns(
        {
            "campaign": when(F.size(segments) > 1, segments[0]),
            "feed": when(is_export_path(), feed),
            "file_name": element_at(segments, -1),
        }
    )


def filter_feed_files(files: DataFrame, layout: TreeLayout = TREE_LAYOUT) -> DataFrame:
    """Parse file paths and keep the files that map to a feed."""
    return parse_file_paths(files, layout).filter(col("feed").isNotNull())


def build_file_inventory(files: DataFrame) -> DataFrame:
    """List every file with its campaign, feed, name and size in bytes."""
    size = octet_length("file_text").cast("bigint").alias("size_bytes")
    return parse_file_paths(files).select(
        "file_path", "campaign", "feed", "file_name", size
    )


def explode_records(chunks: DataFrame) -> DataFrame:
    """Return one row per record with its ``fields``. ``record_no`` 0 is the header row, present even for empty files."""
    records = chunks.select(
        "*", posexplode(concat(array("header"), "records")).alias("offset", "fields")
    )
    return (
        records.filter((col("offset") > 0) | (col("records_before") == 0))
        .withColumn("record_no", col("records_before") + col("offset"))
        .drop("records", "records_before", "offset")
    )


def parse(chunks: DataFrame) -> DataFrame:
    """Validate and cast export records, resolving columns by each file's own header.

    The result has :data:`RECORD_SCHEMA`, where ``record_no`` 0 represents the file itself. ``table`` is the
    feed name for a valid record, ``files`` for a valid file, and ``quarantine`` for any row with a
    rejection ``reason``. Only quarantined rows keep their ``record_text``.
    """
    status = (
        when(col("header").isNull(), "empty")
        .when(array_contains("positions", -1), "missing_columns")
        .otherwise("ok")
    )
    with_positions = (
        chunks.withColumn(
            "positions",
            _header_positions(_literal_by_feed(lambda feed: LAYOUTS[feed].headers)),
        )
        .withColumn(
            "amount_positions",
            _header_positions(
                _literal_by_feed(lambda feed: list(LAYOUTS[feed].amounts))
            ),
        )
        .withColumn("status", status)
    )
    amounts = [
        get("fields", get("amount_positions", i)) for i in range(_MAX_AMOUNT_COLUMNS)
    ]
    has_invalid_amount = reduce(
        or_, (~_is_null_marker_or_match(amount, _AMOUNT_PATTERN) for amount in amounts)
    )
    reason = (
        when(col("status") != "ok", col("status"))
        .when(F.size("fields") != F.size("header"), "field_count")
        .when(_is_data_record() & has_invalid_amount, "bad_amount")
    )
    is_rejected = col("reason").isNotNull()
    table = (
        when(is_rejected, "quarantine")
        .when(_is_data_record(), col("feed"))
        .otherwise("files")
    )
    validated = (
        explode_records(with_positions)
        .withColumn("reason", reason)
        .withColumn("table", table)
    )
    record_text = when(is_rejected, _to_csv_line(col("fields"))).alias("record_text")
    return validated.select(
        *_FILE_COLUMNS,
        "status",
        "record_no",
        "reason",
        record_text,
        *_typed_columns(),
        "table",
    )


def good_records(records: DataFrame, feed: str) -> DataFrame:
    """Return one feed's valid records, projected to the feed table's columns."""
    return records.filter(col("table") == feed).select(
        "campaign", "file_name", "landed_at", *LAYOUTS[feed].types
    )


def select_rejected_records(records: DataFrame) -> DataFrame:
    """Return the quarantined files and records with their rejection reason."""
    return records.filter(col("table") == "quarantine").select(
        *_FILE_COLUMNS, "record_no", "reason", "record_text"
    )


def select_file_rows(records: DataFrame) -> DataFrame:
    """Return the file-level row of each file, whether valid or rejected."""
    return records.filter(~_is_valid_record() & ~_is_data_record())


def collapse_valid_records(records: DataFrame) -> DataFrame:
    """Collapse each file's valid records into a single row with a ``count``.

    The result retains everything :func:`select_rejected_records` and :func:`summarize_file_validation` need.
    """
    record_no = when(~_is_valid_record(), col("record_no")).alias("record_no")
    return records.groupBy(
        *_FILE_COLUMNS, "status", "table", record_no, "reason", "record_text"
    ).count()


def summarize_file_validation(collapsed_records: DataFrame) -> DataFrame:
    """Return each file's status and valid and invalid record counts from :func:`collapse_valid_records` output."""
    valid_count = F.sum(when(_is_valid_record(), col("count")).otherwise(0)).alias(
        "good_records"
    )
    return collapsed_records.groupBy("file_path", "feed", "status").agg(
        valid_count, count_if(_is_invalid_record()).alias("bad_records")
    )


def compute_load_totals(records: DataFrame) -> DataFrame:
    """Count files (including rejected ones) and valid and invalid records, and sum amounts, per campaign and feed."""
    amount = exact_sum_or_zero(coalesce(*FEED_AMOUNT_COLUMNS.values())).alias(
        "total_amount"
    )
    return (
        records.filter(col("feed").isNotNull())
        .groupBy("campaign", "feed")
        .agg(*_count_aggregates(), amount)
    )


def summarize_folder_loads(records: DataFrame) -> DataFrame:
    """Return each CSV folder's feed, counts and status: ``unmapped``, ``nothing_loaded`` or ``loaded``."""
    segments = split("file_path", "/")
    folder_keys = [
        "campaign",
        get(segments, 1).alias("kind"),
        get(segments, 2).alias("folder"),
        "feed",
    ]
    count_cols = ["files", "good_records", "bad_records"]
    status = (
        when(col("feed").isNull(), "unmapped")
        .when(col("good_records") > 0, "loaded")
        .otherwise("nothing_loaded")
    )
    files = (
        records.groupBy("file_path", "campaign", "feed")
        .agg(*_count_aggregates())
        .filter(is_export_path())
    )
    folders = files.groupBy(*folder_keys).agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
    return folders.select(
        "campaign", "kind", "folder", "feed", status.alias("status"), *count_cols
    )


def union_feed_amounts(feeds: Feeds) -> DataFrame:
    """Union all four feeds, keeping only the file metadata and each feed's monetary column as ``amount``."""
    return union_all(
        df.select(
            "campaign",
            lit(feed).alias("feed"),
            "file_name",
            "landed_at",
            col(FEED_AMOUNT_COLUMNS[feed]).alias("amount"),
        )
        for feed, df in feeds.items()
    )


def compute_control_totals(feeds: Feeds) -> DataFrame:
    """Count files and records and sum amounts per campaign and feed, to reconcile a load with its source."""
    return (
        union_feed_amounts(feeds)
        .groupBy("campaign", "feed")
        .agg(
            count_distinct("file_name").alias("files"),
            count("*").alias("records"),
            count_if(col("amount").isNull()).alias("null_amounts"),
            exact_sum_or_zero("amount").alias("total_amount"),
        )
    )


def detect_schema_drift(chunks: DataFrame) -> DataFrame:
    """Return every combination of column name, position and inferred type found in each feed's files."""
    # Test the widest pattern first, so the many text values need only one regex evaluation.
    type_rank = when(~_is_data_record(), 0)
    for i, pattern in reversed(list(enumerate(_COLUMN_TYPE_PATTERNS.values()))):
        type_rank = type_rank.when(
            ~_is_null_marker_or_match(col("value"), pattern), i + 1
        )
    inferred_type = get(
        lit([*_COLUMN_TYPE_PATTERNS, "text"]), F.max(type_rank.otherwise(0))
    )
    cells = (
        explode_records(chunks)
        .filter(F.size("fields") == F.size("header"))
        .select(
            *_FILE_COLUMNS,
            "header",
            "record_no",
            posexplode("fields").alias("offset", "value"),
        )
    )
    file_columns = cells.groupBy(
        "file_path",
        "feed",
        "campaign",
        "landed_at",
        get("header", "offset").alias("column_name"),
        (col("offset") + 1).alias("column_position"),
    ).agg(inferred_type.alias("inferred_type"))
    return file_columns.groupBy(
        "feed", "column_name", "column_position", "inferred_type"
    ).agg(
        count("*").alias("files"),
        count_distinct("campaign").alias("campaigns"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    )


def _literal_by_feed(get_value: Callable[[str], object]) -> Column:
    return coalesce(
        *(when(col("feed") == feed, lit(get_value(feed))) for feed in LAYOUTS)
    )


def _header_positions(column_names: Column) -> Column:
    """Return the zero-based index of each name's first occurrence in the file's header, or -1 if absent."""
    return transform(
        column_names, lambda name: array_position("header", name).cast("int") - 1
    )


def _typed_columns() -> list[Column]:
    """Return the typed columns of all feeds, each populated only for valid records of the feeds that define it."""
    markers = ", ".join(f"'{marker}'" for marker in NULL_MARKERS)
    columns = []
    for name, dtype in _FEED_COLUMN_TYPES.items():
        columns_by_feed = {
            feed: list(layout.types)
            for feed, layout in LAYOUTS.items()
            if name in layout.types
        }
        when_clauses = (
            f"WHEN '{feed}' THEN {names.index(name)}"
            for feed, names in columns_by_feed.items()
        )
        value = (
            f"get(fields, get(positions, CASE `table` {' '.join(when_clauses)} END))"
        )
        columns.append(
            expr(
                f"CASE WHEN {value} NOT IN ({markers}) THEN try_cast({value} AS {dtype}) END AS {name}"
            )
        )
    return columns


def _to_csv_line(fields: Column) -> Column:
    """Serialize fields as a CSV line, quoting where needed. A placeholder delimiter is used until quoting is done."""
    escaped = replace(array_join(fields, "\x1f"), lit('"'), lit('""'))
    return translate(
        regexp_replace(escaped, r'(?<![^\x1f])[^\x1f",\r\n]*+[^\x1f]++', '"$0"'),
        "\x1f",
        ",",
    )


def _is_null_marker_or_match(field: Column, pattern: str) -> Column:
    return field.rlike(rf"^(?:{pattern}|{'|'.join(NULL_MARKERS)})\z")


def _count_aggregates() -> list[Column]:
    conditions = {
        "files": ~_is_data_record(),
        "good_records": _is_valid_record(),
        "bad_records": _is_invalid_record(),
    }
    return [count_if(condition).alias(name) for name, condition in conditions.items()]


def _is_data_record() -> Column:
    return col("record_no") > 0


def _is_valid_record() -> Column:
    return col("table").isin(*LAYOUTS)


def _is_invalid_record() -> Column:
    return _is_data_record() & ~_is_valid_record()
