"""Jobs that normalize the four feeds and build the standalone weekly spend tables.

The standalone jobs need no campaign settings. If ``csv_folder`` is given, they read the exports in
that folder instead of the feed table and write invalid records to ``<feed>_quarantine``.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from tallyweek.operators import attribution, spend
from tallyweek.plans.inputs import Inputs
from tallyweek.settings import ANCHOR_DAY, FIRST_WEEK_DAYS
from tallyweek.sources.catalog import TableStore
from tallyweek.sources.landing import read_feed_folder
from tallyweek.workspace import get_job_folder


def weekly_spend_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize weekly network exports to canonical spend rows, parsing the period from the file name."""
    inputs = Inputs(spark, data_dir)
    return spend.normalize_weekly_spend(inputs["weekly_spend"], inputs.year)


def daily_payout_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily payouts by week, using each campaign's own calendar."""
    inputs = Inputs(spark, data_dir)
    return spend.sum_spend_by_week(
        spend.payout_lines(inputs["daily_payouts"], inputs["campaign_weeks"])
    )


def tiered_attribution_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the all-customer and new-customer files into weekly attribution for managed affiliates."""
    inputs = Inputs(spark, data_dir)
    lines = attribution.build_tiered_lines(
        inputs["tiered_attribution"], inputs["campaigns"], inputs["campaign_weeks"]
    )
    return attribution.sum_attribution_by_week(lines)


def daily_attribution_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily attribution by week and affiliate, identifying affiliates by allow-list or from the JSON."""
    inputs = Inputs(spark, data_dir)
    lines = attribution.build_daily_lines(
        inputs["daily_attribution"], inputs["campaigns"], inputs["campaign_weeks"]
    )
    return attribution.sum_attribution_by_week(lines)


def unified_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each campaign's available spend feeds into one weekly amount per affiliate."""
    return spend.unify_networks(Inputs(spark, data_dir).spend_lines())


def unified_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum weekly conversions and revenue per affiliate across all of a campaign's attribution tools."""
    return attribution.sum_attribution_by_week(
        Inputs(spark, data_dir).attribution_lines()
    )


def iso_weekly_spend(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_folder: str | None = None,
) -> DataFrame:
    """Aggregate each affiliate's spend by ISO week, without requiring a campaign calendar.

    Overwrites the ``clean_payouts`` and ``iso_weekly_spend`` tables.
    """
    folder = get_job_folder(spark, output_dir)
    payouts = _read_feed(Inputs(spark, data_dir), "daily_payouts", csv_folder, folder)
    store = TableStore(spark, folder)
    cleaned_payouts = store.replace("clean_payouts", spend.clean_payouts(payouts))
    return store.replace(
        "iso_weekly_spend", spend.sum_spend_by_iso_week(cleaned_payouts)
    )


def compiled_weekly_spend(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_folder: str | None = None,
) -> DataFrame:
    """Combine the weekly exports with short file names into one spend table with cleaned affiliate names.

    Overwrites the ``compiled_weekly_spend`` table, writing its files in ascending week order.
    """
    inputs = Inputs(spark, data_dir)
    folder = get_job_folder(spark, output_dir)
    compiled_spend = spend.compile_short_exports(
        _read_feed(inputs, "weekly_spend", csv_folder, folder), inputs.year
    )
    # Use the input partition ID as the last sort key so a large week spreads across tasks, even with identical rows.
    sorted_spend = compiled_spend.orderBy(
        "week", "start_date", "campaign", spark_partition_id()
    )
    return TableStore(spark, folder).replace("compiled_weekly_spend", sorted_spend)


def anchored_weekly_spend(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_folder: str | None = None,
    anchor: date = ANCHOR_DAY,
    first_week_days: int = FIRST_WEEK_DAYS,
) -> DataFrame:
    """Assign payouts to custom weeks: a short first week from the anchor date, then seven-day weeks.

    Overwrites the ``anchored_weekly_spend`` table.
    """
    folder = get_job_folder(spark, output_dir)
    payouts = _read_feed(Inputs(spark, data_dir), "daily_payouts", csv_folder, folder)
    payouts_with_weeks = spend.assign_anchored_weeks(payouts, anchor, first_week_days)
    return TableStore(spark, folder).replace(
        "anchored_weekly_spend", payouts_with_weeks
    )


def _read_feed(
    inputs: Inputs, feed: str, csv_folder: str | None, job_folder: str
) -> DataFrame:
    if csv_folder is None:
        return inputs[feed]
    return read_feed_folder(
        inputs.spark, csv_folder, feed, f"{job_folder}/{feed}_quarantine"
    )
