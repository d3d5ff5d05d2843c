"""Streaming backfills: each job replays stored tables in micro-batches and returns its output table.

When rerun with the same ``output_dir``, a job resumes from its checkpoint. To process live data, call
the functions in :mod:`tallyweek.streaming` with your own streams.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyweek.operators.exports import TREE_LAYOUT, TreeLayout
from tallyweek.plans.inputs import Inputs
from tallyweek.schemas import Feeds
from tallyweek.streaming import landing, payouts, scorecard
from tallyweek.streaming.runs import replay, replay_all
from tallyweek.workspace import get_job_folder, session_settings, small_task_settings


def stream_landing_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    root: str | None = None,
    layout: TreeLayout = TREE_LAYOUT,
) -> DataFrame:
    """Ingest each incoming CSV export exactly once into the typed feed tables and return the load totals.

    If the landing folder ``root`` is given, each run loads only the files added since the previous run.
    """
    inputs = Inputs(spark, data_dir)
    folder = f"{get_job_folder(spark, output_dir)}/landing_ingest"
    if root is not None:
        return landing.watch_tree(spark, root, folder, layout).result()
    return landing.ingest(
        replay(inputs, "landing_files", folder), folder, layout
    ).result()


def stream_weekly_payouts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain running weekly spend per affiliate, using each campaign's calendar."""
    with _backfill_context(spark, data_dir, output_dir, "weekly_payouts") as (
        inputs,
        folder,
    ):
        return payouts.weekly_spend(
            replay(inputs, "daily_payouts", folder), inputs["campaign_weeks"], folder
        ).result()


def stream_payout_dedup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate payout lines across overlapping and redelivered exports."""
    with _backfill_context(spark, data_dir, output_dir, "payout_dedup") as (
        inputs,
        folder,
    ):
        return payouts.deduplicate_payout_lines(
            replay(inputs, "daily_payouts", folder), folder
        ).result()


def stream_week_close(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Finalize each week's spend after a grace period, recording late-arriving rows as adjustments."""
    with _backfill_context(spark, data_dir, output_dir, "week_close") as (
        inputs,
        folder,
    ):
        return payouts.close_weeks(
            replay(inputs, "daily_payouts", folder), folder
        ).result()


def stream_daily_ncac(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match payouts with attribution by day to compute cost per new customer before the week ends."""
    with _backfill_context(spark, data_dir, output_dir, "daily_ncac") as (
        inputs,
        folder,
    ):
        payout_stream, attribution_stream = replay_all(
            inputs, ["daily_payouts", "daily_attribution"], folder
        )
        return payouts.maintain_daily_costs(
            payout_stream, attribution_stream, inputs["campaigns"], folder
        ).result()


def stream_scorecard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the affiliate scorecard incrementally from all four feeds instead of rereading every file each week."""
    with _backfill_context(spark, data_dir, output_dir, "live_scorecard") as (
        inputs,
        folder,
    ):
        weekly_sums = inputs.weekly_sums(
            Feeds(*replay_all(inputs, Feeds._fields, folder))
        )
        return scorecard.maintain_scorecard(
            weekly_sums, inputs["traffic_sources"], folder
        ).result()


def stream_red_zone_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain alerts for affiliates currently in the red zone, retracting those invalidated by later files."""
    with _backfill_context(spark, data_dir, output_dir, "red_zone_alerts") as (
        inputs,
        folder,
    ):
        weekly_sums = inputs.weekly_sums(
            Feeds(*replay_all(inputs, Feeds._fields, folder))
        )
        return scorecard.maintain_alerts(weekly_sums, folder).result()


@contextmanager
def _backfill_context(
    spark: SparkSession, data_dir: str, output_dir: str | None, name: str
) -> Iterator[tuple[Inputs, str]]:
    """Yield a job's inputs and output folder, with the session configured to read large batches in small tasks.

    A stream's files are split by the session that opened it, so the settings must stay in effect until the job ends.
    """
    with session_settings(spark, small_task_settings()):
        yield Inputs(spark, data_dir), f"{get_job_folder(spark, output_dir)}/{name}"
