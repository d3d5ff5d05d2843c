"""Check export deliveries for completeness, duplicates and arrival lag, and select the latest version."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat,
    count,
    datediff,
    desc,
    explode,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from tallyweek.functions.file_names import cohort_period, parse_numbered_period
from tallyweek.functions.numbers import exact_sum_or_zero, sum_columns
from tallyweek.operators.calendar import filter_dated_rows
from tallyweek.operators.exports import LAYOUTS, union_feed_amounts, filter_feed_files
from tallyweek.operators.frames import (
    top_k,
    union_all,
    with_group_totals,
    with_expensive_column,
)
from tallyweek.operators.spend import get_dated_payouts, normalize_payouts
from tallyweek.schemas import FEED_AMOUNT_COLUMNS, PERIOD_KEY, WEEK_KEY, Feeds
from tallyweek.workspace import small_tasks

PAYOUT_DAY_KEY = ["campaign", "report_day", "affiliate_id"]

_FILE_KEY = ["campaign", "feed", "file_name"]


def list_delivered_files(feeds: Feeds, landing_files: DataFrame) -> DataFrame:
    """List every file in a feed table or the landing folder, with its latest ``landed_at``."""
    sources = [
        rows.select(*_FILE_KEY, "landed_at")
        for rows in (union_feed_amounts(feeds), filter_feed_files(landing_files))
    ]
    return (
        union_all(sources)
        .groupBy(*_FILE_KEY)
        .agg(F.max("landed_at").alias("landed_at"))
    )


def check_feed_coverage(
    files: DataFrame, campaigns: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Compare configured and delivered feeds, marking each as ``ok``, ``missing`` or ``unexpected``."""
    expected_feeds = concat(array("attribution_tool"), coalesce("networks", array()))
    configured = campaigns.select(
        "campaign", explode(expected_feeds).alias("feed"), lit(True).alias("configured")
    ).filter(col("feed").isNotNull())
    status = (
        when(count("file_name") == 0, "missing")
        .when(count("configured") == 0, "unexpected")
        .otherwise("ok")
    )
    with_calendar = (
        calendar.select("campaign").distinct().withColumn("has_calendar", lit(True))
    )
    return (
        union_all([files, configured])
        .groupBy("campaign", "feed")
        .agg(
            status.alias("status"),
            count("file_name").alias("files"),
            F.max("landed_at").alias("last_landed_at"),
        )
        .join(with_calendar, "campaign", "left")
        .fillna(False, ["has_calendar"])
    )


def find_missing_exports(
    files: DataFrame, campaigns: DataFrame, calendar: DataFrame, year: int
) -> DataFrame:
    """Return the weekly spend and cohort files expected for each campaign's calendar but not received."""
    uses_tiers = col("attribution_tool") == "tiered_attribution"
    expected_kinds = array(
        when(array_contains("networks", "weekly_spend"), "weekly_spend"),
        when(uses_tiers, "all_customers"),
        when(uses_tiers, "new_customers"),
    )
    expected = (
        calendar.join(campaigns, "campaign")
        .select(*WEEK_KEY, explode(expected_kinds).alias("export_kind"))
        .filter(col("export_kind").isNotNull())
    )
    cohort = when(col("period.all_customers"), "all_customers").otherwise(
        "new_customers"
    )
    exprs_by_feed = {
        "weekly_spend": (parse_numbered_period("file_name", year), lit("weekly_spend")),
        "tiered_attribution": (cohort_period("file_name"), cohort),
    }
    received = union_all(
        with_expensive_column(
            files.filter(col("feed") == feed), "period", period
        ).select(
            "campaign",
            "period.week_start_date",
            "period.week_end_date",
            kind.alias("export_kind"),
        )
        for feed, (period, kind) in exprs_by_feed.items()
    )
    return expected.join(received, [*PERIOD_KEY, "export_kind"], "left_anti").select(
        *WEEK_KEY, "export_kind"
    )


def find_duplicate_exports(feeds: Feeds) -> DataFrame:
    """Return files with the same set of rows as an earlier file of the same campaign and feed.

    Files are compared by an order-independent 128-bit fingerprint, which avoids both collecting a
    file in a single task and comparing files pairwise.
    """
    files = union_all(
        _compute_file_fingerprints(feed, rows) for feed, rows in feeds.items()
    )
    earliest_file = F.min(struct("landed_at", "file_name"))["file_name"]
    with small_tasks(*feeds):
        matched = with_group_totals(
            files, ["feed", "campaign", "fingerprint"], original_file_name=earliest_file
        )
    duplicates = matched.filter(col("file_name") != col("original_file_name"))
    return duplicates.select(
        "feed", "campaign", "file_name", "original_file_name", "row_count", "amount"
    )


def compute_arrival_lag_percentiles(feeds: Feeds) -> DataFrame:
    """Compute exact percentiles of the lag in days between ``report_day`` and ``landed_at``.

    Percentiles come from a histogram with one row per distinct lag, which avoids sorting the input rows.
    """
    lag = datediff(col("landed_at").cast("date"), "report_day").alias("lag")
    lags = union_all(
        filter_dated_rows(getattr(feeds, feed)).select(
            "campaign", lit(feed).alias("feed"), lag
        )
        for feed in ("daily_payouts", "daily_attribution")
    )
    window = Window.partitionBy("campaign", "feed")
    histogram = (
        lags.groupBy("campaign", "feed", "lag")
        .count()
        .withColumns(
            {
                "reached": F.sum("count").over(window.orderBy("lag")),
                "size": F.sum("count").over(window),
            }
        )
    )
    return histogram.groupBy("campaign", "feed").agg(
        F.sum("count").alias("row_count"),
        _lag_at_percentile(50).alias("median_lag_days"),
        _lag_at_percentile(95).alias("p95_lag_days"),
        F.max("lag").alias("max_lag_days"),
    )


def latest_deliveries(payouts: DataFrame) -> DataFrame:
    """Return each affiliate day's totals from the latest file, breaking ties by descending file name."""
    deliveries = (
        get_dated_payouts(payouts)
        .filter(col("affiliate_id").isNotNull())
        .groupBy(*PAYOUT_DAY_KEY, "file_name", "landed_at")
        .agg(*sum_columns("spend"), count("*").alias("row_count"))
    )
    # Each day is already aggregated to one row per delivery. Also ranking before the shuffle would drop few rows,
    # and each task would hold its rows twice: once for the hash aggregation and once for the ranking sort.
    latest = top_k(
        deliveries.repartition(*PAYOUT_DAY_KEY),
        PAYOUT_DAY_KEY,
        [desc("landed_at"), desc("file_name")],
        1,
    )
    return latest.select(
        *PAYOUT_DAY_KEY, "spend", "row_count", "file_name", "landed_at"
    )


def filter_new_or_updated(deliveries: DataFrame, stored: DataFrame) -> DataFrame:
    """Keep the :func:`latest_deliveries` rows that are missing from ``stored`` or newer than the stored version."""
    version = struct("landed_at", "file_name")
    stored_versions = stored.select(*PAYOUT_DAY_KEY, version.alias("held"))
    is_newer = col("held").isNull() | (version > col("held"))
    return (
        deliveries.join(stored_versions, PAYOUT_DAY_KEY, "left")
        .filter(is_newer)
        .drop("held")
    )


def find_payouts_missing_keys(payouts: DataFrame) -> DataFrame:
    """Return payout rows with a null ``report_day`` or ``affiliate_id``, along with the ``reason``."""
    reason = when(col("report_day").isNull(), "no_day").when(
        col("affiliate_id").isNull(), "no_affiliate"
    )
    return (
        normalize_payouts(payouts)
        .withColumn("reason", reason)
        .filter(col("reason").isNotNull())
    )


def _compute_file_fingerprints(feed: str, rows: DataFrame) -> DataFrame:
    """Return one row per file, fingerprinted by summing two independent hashes over its distinct rows."""
    content_cols = list(LAYOUTS[feed].types)
    # xxhash64 skips nulls, so include a null indicator for each column.
    hash_inputs = [*content_cols, *(isnull(name) for name in content_cols)]
    hash_cols = ["first_hash", "second_hash"]
    return (
        rows.withColumns(
            {name: xxhash64(lit(name), *hash_inputs) for name in hash_cols}
        )
        .groupBy("campaign", "file_name", *hash_cols)
        .agg(
            count("*").alias("row_count"),
            F.sum(FEED_AMOUNT_COLUMNS[feed]).alias("amount"),
            F.min("landed_at").alias("landed_at"),
        )
        .groupBy("campaign", lit(feed).alias("feed"), "file_name")
        .agg(
            struct(
                *(
                    F.sum(col(name).cast("decimal(19,0)")).alias(name)
                    for name in hash_cols
                )
            ).alias("fingerprint"),
            F.sum("row_count").alias("row_count"),
            exact_sum_or_zero("amount").alias("amount"),
            F.min("landed_at").alias("landed_at"),
        )
    )


def _lag_at_percentile(percentile: int) -> Column:
    return F.min(when(100 * col("reached") >= percentile * col("size"), col("lag")))
