"""Incremental updates to published tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyweek.functions.dates import arrived_before
from tallyweek.operators.deliveries import (
    PAYOUT_DAY_KEY,
    latest_deliveries,
    filter_new_or_updated,
    find_payouts_missing_keys,
)
from tallyweek.operators.frames import broadcast_if_small, look_up, union_all
from tallyweek.operators.scorecard import diff_scorecards
from tallyweek.schemas import Feeds
from tallyweek.sources.files import list_committed_folders
from tallyweek.sources.keyed_table import KeyedTable
from tallyweek.workspace import (
    SMALL_SPLIT_BYTES,
    materialize,
    checkpoint_to_table,
    session_settings,
    small_tasks,
    get_task_count,
)

_LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def refresh_scorecards(
    feeds: Feeds, build_scorecard: Callable[[Feeds], DataFrame], folder: str, since: str
) -> DataFrame:
    """Rebuild only the campaigns with rows landed at or after ``since`` and return the diff.

    Scorecards are stored in ``<folder>/current`` as Parquet partitioned by campaign. If none exist, they
    are first published from the earlier rows. ``build_scorecard`` computes them from raw feeds.
    Campaigns are always rebuilt from the feeds, never from stored output, and the previous values are
    snapshotted only once, so a refresh interrupted at any point can be completed by rerunning it.
    """
    baseline = build_scorecard(feeds.each(lambda df: df.filter(arrived_before(since))))
    spark = baseline.sparkSession
    snapshot_name = "before_" + "".join(filter(str.isdigit, since))

    def write_scorecard(scorecard: DataFrame, overwrite_mode: str) -> None:
        writer = scorecard.hint("rebalance", "campaign").write.option(
            "partitionOverwriteMode", overwrite_mode
        )
        writer.parquet(f"{folder}/current", mode="overwrite", partitionBy="campaign")

    def read_scorecard(name: str) -> DataFrame:
        # By default, Spark lists each campaign partition in a separate task, up to 10,000 tasks.
        with session_settings(
            spark, {_LISTING_TASKS_SETTING: str(get_task_count(spark))}
        ):
            stored_df = spark.read.schema(baseline.schema).parquet(f"{folder}/{name}")
        # Spark writes empty strings to the null partition. Campaigns are never null, so restore them.
        return stored_df.fillna("", ["campaign"])

    committed_folders = list_committed_folders(spark, folder)
    initial_scorecard = None
    if "current" not in committed_folders:
        initial_scorecard = checkpoint_to_table(baseline)
        write_scorecard(initial_scorecard, "static")
    if snapshot_name not in committed_folders:
        # Reuse the checkpoint when available to avoid opening one file per campaign.
        snapshot = (
            read_scorecard("current")
            if initial_scorecard is None
            else initial_scorecard
        )
        snapshot.write.parquet(f"{folder}/{snapshot_name}", mode="overwrite")

    campaigns_by_feed = feeds.each(
        lambda df: df.filter(~arrived_before(since)).select("campaign")
    )
    affected_campaigns = broadcast_if_small(union_all(campaigns_by_feed).distinct())
    write_scorecard(
        build_scorecard(
            feeds.each(
                lambda df: look_up(df, affected_campaigns, ["campaign"], "left_semi")
            )
        ),
        "dynamic",
    )
    return diff_scorecards(read_scorecard("current"), read_scorecard(snapshot_name))


def merge_payouts(payouts: DataFrame, folder: str, batch_name: str) -> KeyedTable:
    """Upsert a named batch of payout rows into the daily table in ``folder`` and return that table.

    New affiliate days are inserted and existing ones are replaced only by a later delivery, so merges
    are idempotent and order-independent. A batch must contain whole files. Rows missing a day or an ID
    are quarantined under ``batch_name``. Only the weeks affected by the batch are read.
    """
    find_payouts_missing_keys(payouts).write.parquet(
        f"{folder}/set_aside/batch={batch_name}", mode="overwrite"
    )
    with small_tasks(payouts, split_bytes=SMALL_SPLIT_BYTES):
        deliveries = materialize(latest_deliveries(payouts))
        spark = payouts.sparkSession
        location = f"{folder}/payout_days"
        table = KeyedTable(
            spark,
            location,
            PAYOUT_DAY_KEY,
            deliveries.schema,
            "report_day",
            distinct_upserts=True,
        )
        existing_df = table.read(matching=deliveries.select("campaign", "report_day"))
        table.upsert(
            filter_new_or_updated(deliveries, existing_df), table.next_version()
        )
    return table
