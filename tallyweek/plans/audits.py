"""Data quality audits of the delivered feeds and the scorecard built from them."""

from pyspark.sql import DataFrame, SparkSession

from tallyweek.operators import audits, deliveries, spend, traffic
from tallyweek.plans.inputs import Inputs
from tallyweek.workspace import get_job_folder, run_concurrently


def spend_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw spend with the scorecard, showing how much is dropped at each stage."""
    inputs = Inputs(spark, data_dir)
    return audits.reconcile_spend(
        inputs.feeds(),
        inputs.attribution_lines(),
        inputs["campaign_weeks"],
        inputs.year,
    )


def attribution_drop_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize the attribution rows and revenue removed by each cleaning rule.

    Overwrites ``dropped_attribution`` with each feed's dropped rows and their outcome.
    """
    inputs = Inputs(spark, data_dir)
    folder = get_job_folder(spark, output_dir)
    outcomes = audits.classify_attribution_rows(
        inputs.feeds(), inputs["campaigns"], inputs["campaign_weeks"]
    )

    def write_dropped_rows(feed: str) -> None:
        audits.get_dropped_rows(outcomes[feed]).write.parquet(
            f"{folder}/dropped_attribution/{feed}", mode="overwrite"
        )

    run_concurrently(spark, write_dropped_rows, outcomes)
    return audits.summarize_outcomes(outcomes)


def unattributed_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spend excluded from the scorecard because its affiliate and week have no attribution."""
    inputs = Inputs(spark, data_dir)
    return audits.find_unattributed_spend(
        inputs.spend_lines(), inputs.attribution_lines()
    )


def double_paid_affiliates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find affiliates that a brand paid through both networks in the same week, and the amount at risk."""
    return spend.find_double_payments(
        spend.unify_networks(Inputs(spark, data_dir).spend_lines())
    )


def cohort_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find affiliate weeks where new customers exceed total customers, indicating a missing or misnamed file."""
    return audits.find_cohort_conflicts(Inputs(spark, data_dir).attribution_lines())


def attribution_tool_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the two attribution tools for brands that use both, showing where the scorecard sums them."""
    return audits.compare_attribution_tools(Inputs(spark, data_dir).attribution_lines())


def tracked_conversion_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each affiliate's network-reported conversions with its attributed conversions."""
    inputs = Inputs(spark, data_dir)
    return traffic.compute_conversion_gaps(
        inputs["affiliate_traffic"], inputs.affiliate_weeks()
    )


def traffic_spike_detection(
    spark: SparkSession, data_dir: str, factor: float = 10.0
) -> DataFrame:
    """Detect weeks in which an affiliate's hits reach ``factor`` times its median, a sign of bot traffic."""
    return traffic.detect_spikes(Inputs(spark, data_dir)["affiliate_traffic"], factor)


def campaign_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each campaign's configured feeds with the feeds it has delivered."""
    inputs = Inputs(spark, data_dir)
    files = deliveries.list_delivered_files(inputs.feeds(), inputs["landing_files"])
    return deliveries.check_feed_coverage(
        files, inputs["campaigns"], inputs["campaign_weeks"]
    )


def missing_weekly_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the weekly spend and cohort files that are missing for each calendar week."""
    inputs = Inputs(spark, data_dir)
    files = deliveries.list_delivered_files(inputs.feeds(), inputs["landing_files"])
    return deliveries.find_missing_exports(
        files, inputs["campaigns"], inputs["campaign_weeks"], inputs.year
    )


def duplicate_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exports redelivered under a different name, which the scorecard would double-count."""
    return deliveries.find_duplicate_exports(Inputs(spark, data_dir).feeds())


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the arrival lag of each campaign's dated rows, to decide when a week can be reported."""
    return deliveries.compute_arrival_lag_percentiles(Inputs(spark, data_dir).feeds())
