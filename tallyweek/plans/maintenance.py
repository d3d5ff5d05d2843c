"""Maintenance jobs for campaign calendars, payout tables and affiliate master data."""

from pyspark.sql import DataFrame, SparkSession

from tallyweek.functions.dates import arrived_before
from tallyweek.operators import affiliates, calendar, spend
from tallyweek.plans.inputs import Inputs
from tallyweek.sources.catalog import TableStore
from tallyweek.sources.published import merge_payouts
from tallyweek.workspace import get_job_folder, materialize


def calendar_extension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the seven-day weeks needed to extend each campaign's calendar to its latest payouts.

    Overwrites the ``extended_campaign_weeks`` table with a copy of the calendar that includes these weeks.
    """
    inputs = Inputs(spark, data_dir)
    missing_weeks = materialize(
        calendar.find_missing_weeks(inputs["campaign_weeks"], inputs["daily_payouts"])
    )
    extended_calendar = inputs["campaign_weeks"].unionByName(missing_weeks)
    TableStore(spark, get_job_folder(spark, output_dir)).replace(
        "extended_campaign_weeks", extended_calendar
    )
    return missing_weeks


def calendar_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find calendar weeks with overlaps, gaps or irregular lengths, which double-count or drop spend."""
    return calendar.find_irregular_weeks(Inputs(spark, data_dir)["campaign_weeks"])


def payout_restatement_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: str = "2024-10-01",
) -> DataFrame:
    """Upsert daily payouts so that a restated day replaces the earlier amount instead of adding to it.

    Rows that arrived before ``since`` are the initial load of ``restated_payouts``; the rest are merged in.
    """
    payouts = Inputs(spark, data_dir)["daily_payouts"]
    folder = f"{get_job_folder(spark, output_dir)}/restated_payouts"
    merge_payouts(payouts.filter(arrived_before(since)), folder, "history")
    return merge_payouts(
        payouts.filter(~arrived_before(since)), folder, "recent"
    ).read()


def payout_table_rewrite(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Copy payouts to the ``payouts`` table, then clean its dates, column names and test rows in place.

    If a run is interrupted during the table swap, the next run completes the swap instead of starting over.
    """
    store = TableStore(spark, get_job_folder(spark, output_dir))
    if not store.has_pending_swap("payouts"):
        store.replace("payouts", Inputs(spark, data_dir)["daily_payouts"])
    return store.rewrite("payouts", spend.payouts_by_iso_week)


def affiliate_directory(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build one master record per affiliate, showing gaps and conflicts in the traffic-source lookup.

    Overwrites the ``affiliate_directory`` table.
    """
    inputs = Inputs(spark, data_dir)
    master_records = affiliates.build_affiliate_directory(
        inputs["daily_payouts"], inputs["weekly_spend"], inputs["traffic_sources"]
    )
    return TableStore(spark, get_job_folder(spark, output_dir)).replace(
        "affiliate_directory", master_records
    )


def affiliate_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each affiliate's dated name history, since a rename splits its report rows."""
    return affiliates.build_name_history(Inputs(spark, data_dir)["daily_payouts"])


def affiliate_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts linked by a shared name, so a partner with several IDs resolves to one entity."""
    inputs = Inputs(spark, data_dir)
    return affiliates.resolve_identity_groups(
        inputs["daily_payouts"], inputs["weekly_spend"]
    )
