"""Affiliate master data, name history, identity resolution and retention cohorts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    date_sub,
    datediff,
    lag,
    lead,
    row_number,
    trim,
    when,
)

from tallyweek.functions.affiliates import (
    nullify_placeholder_name,
    is_real_partner,
    trading_name,
)
from tallyweek.functions.dates import truncate_to_monday
from tallyweek.functions.numbers import or_zero, safe_divide
from tallyweek.functions.text import ascii_lower
from tallyweek.operators.components import connected_components
from tallyweek.operators.frames import look_up, top_k, union_all, with_group_totals
from tallyweek.operators.spend import get_dated_payouts, get_earning_payouts
from tallyweek.schemas import PARTNERSHIP_KEY, TOTAL_TYPE
from tallyweek.workspace import materialize


def build_affiliate_directory(
    payouts: DataFrame, weekly_spend: DataFrame, traffic_sources: DataFrame
) -> DataFrame:
    """Build one master record per affiliate id found in a spend feed or the traffic source lookup.

    Each record uses the most frequent cleaned name. ``labels`` is 0 if the lookup has no traffic source
    for the id, and greater than 1 if it has conflicting ones.
    """
    name_variants = materialize(
        _union_spend_feeds(payouts, weekly_spend)
        .groupBy(*PARTNERSHIP_KEY, "affiliate_name")
        .agg(count("*").alias("uses"), F.sum("spend").alias("spend"))
    )
    canonical_names = _most_frequent_name(
        name_variants.withColumn("affiliate_name", trading_name("affiliate_name")),
        "affiliate_id",
    )
    activity = name_variants.groupBy("affiliate_id").agg(
        count_distinct("campaign").alias("campaigns"), F.sum("spend").alias("spend")
    )
    source_labels = traffic_sources.groupBy("affiliate_id").agg(
        F.min("traffic_source").alias("traffic_source"),
        count_distinct("traffic_source").alias("labels"),
    )
    return (
        activity.join(canonical_names, "affiliate_id", "left")
        .join(source_labels, "affiliate_id", "full")
        .select(
            "affiliate_id",
            "affiliate_name",
            "traffic_source",
            or_zero("labels").alias("labels"),
            or_zero("campaigns").alias("campaigns"),
            or_zero("spend").cast(TOTAL_TYPE).alias("total_spend"),
        )
    )


def build_name_history(payouts: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each affiliate's name, with no overlaps or gaps between validity periods.

    Rows are first deduplicated to one name per id and day, so each window partition has at most one row per day.
    """
    name_variants = (
        get_dated_payouts(payouts)
        .filter(col("affiliate_id").isNotNull())
        .groupBy("affiliate_id", "report_day", "affiliate_name")
        .agg(count("*").alias("uses"))
        .withColumn("affiliate_name", ascii_lower(trim("affiliate_name")))
    )
    affiliate_window = Window.partitionBy("affiliate_id").orderBy("report_day")
    return (
        _most_frequent_name(name_variants, "affiliate_id", "report_day")
        .withColumn(
            "renamed",
            ~lag("affiliate_name")
            .over(affiliate_window)
            .eqNullSafe(col("affiliate_name")),
        )
        .filter("renamed")
        .select(
            "affiliate_id",
            row_number().over(affiliate_window).alias("version"),
            "affiliate_name",
            col("report_day").alias("valid_from"),
            date_sub(lead("report_day").over(affiliate_window), 1).alias("valid_to"),
        )
    )


def resolve_identity_groups(payouts: DataFrame, weekly_spend: DataFrame) -> DataFrame:
    """Group affiliate ids that share a name, directly or transitively through renames.

    Each id is linked only to the minimum id for each of its names, so a common name adds one edge per
    account rather than one per pair.
    """
    normalized_name = nullify_placeholder_name(
        ascii_lower(trading_name("affiliate_name"))
    )
    name_variants = (
        _union_spend_feeds(payouts, weekly_spend)
        .select("affiliate_id", "affiliate_name")
        .distinct()
    )
    aliases = materialize(
        name_variants.select(
            col("affiliate_id").alias("node"), normalized_name.alias("name")
        )
    )
    valid_aliases = aliases.filter(col("name").isNotNull())
    roots_by_name = valid_aliases.groupBy("name").agg(F.min("node").alias("root"))
    edges = (
        look_up(valid_aliases, roots_by_name, ["name"])
        .filter(col("node") != col("root"))
        .select("node", "root")
    )
    memberships = (
        aliases.select("node")
        .distinct()
        .join(connected_components(edges), "node", "left")
        .select(
            col("node").alias("affiliate_id"),
            coalesce("root", "node").alias("group_id"),
        )
    )
    return with_group_totals(memberships, ["group_id"], group_size=count("*"))


def build_retention_cohorts(payouts: DataFrame) -> DataFrame:
    """Compute weekly partnership retention, with cohorts defined by brand and week of first payout."""
    cohort_key = ["campaign", "cohort_week"]
    first_week_count = when(col("weeks_since") == 0, col("active"))
    return (
        get_earning_payouts(payouts)
        .filter(is_real_partner(col("affiliate_name")))
        .select(*PARTNERSHIP_KEY, truncate_to_monday("report_day").alias("week"))
        .distinct()
        .withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy(*PARTNERSHIP_KEY))
        )
        .groupBy(
            *cohort_key,
            (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since")
        )
        .agg(count("*").alias("active"))
        .withColumn(
            "cohort_size", F.max(first_week_count).over(Window.partitionBy(*cohort_key))
        )
        .withColumn("retention", safe_divide("active", "cohort_size"))
    )


def _union_spend_feeds(payouts: DataFrame, weekly_spend: DataFrame) -> DataFrame:
    columns = [*PARTNERSHIP_KEY, "affiliate_name", "spend"]
    daily_df = payouts.select(
        "campaign", "network_affiliate_id", "affiliate_name", "payout"
    ).toDF(*columns)
    weekly_df = weekly_spend.select(*PARTNERSHIP_KEY, "affiliate_name", "money").toDF(
        *columns
    )
    return union_all([daily_df, weekly_df]).filter(col("affiliate_id").isNotNull())


def _most_frequent_name(name_variants: DataFrame, *keys: str) -> DataFrame:
    """Return the non-placeholder ``affiliate_name`` with the most ``uses`` per key, breaking ties by ascending name."""
    # Null out the count instead of filtering on the name, so predicate pushdown cannot run the cleaning on raw rows.
    valid_uses = when(
        nullify_placeholder_name(col("affiliate_name")).isNotNull(), col("uses")
    )
    name_counts = (
        name_variants.groupBy(*keys, "affiliate_name")
        .agg(F.sum(valid_uses).alias("uses"))
        .filter(col("uses") > 0)
    )
    return top_k(name_counts, keys, [col("uses").desc(), "affiliate_name"], 1).select(
        *keys, "affiliate_name"
    )
