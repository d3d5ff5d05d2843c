"""Streaming jobs over the dated feeds."""

import math
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    date_add,
    lit,
    when,
)

from tallyweek.functions.dates import truncate_to_monday
from tallyweek.functions.numbers import safe_divide, exact_sum_or_zero, sum_columns
from tallyweek.operators.attribution import filter_daily_affiliate_rows
from tallyweek.operators.deliveries import PAYOUT_DAY_KEY
from tallyweek.operators.frames import (
    broadcast_if_small,
    look_up,
    shuffle_if_large,
    union_all,
)
from tallyweek.operators.spend import get_dated_payouts, payout_lines
from tallyweek.schemas import SCORECARD_KEY
from tallyweek.sources.keyed_table import KeyedTable
from tallyweek.streaming.runs import (
    AVAILABLE_NOW,
    RunningJob,
    Trigger,
    append_to_table,
    start,
    upsert_into_table,
)
from tallyweek.workspace import (
    SMALL_TASK_ROWS,
    materialize,
    session_settings,
    small_tasks,
    get_task_count,
)

_CAMPAIGN_DAY_KEY = ["campaign", "report_day"]


def weekly_spend(
    payouts: DataFrame,
    calendar: DataFrame,
    folder: str,
    trigger: Trigger = AVAILABLE_NOW,
) -> RunningJob:
    """Maintain each affiliate's spend per calendar week in the ``weekly_payouts`` table."""
    weekly_totals = (
        payout_lines(payouts, shuffle_if_large(calendar))
        .groupBy(*SCORECARD_KEY)
        .agg(
            *sum_columns("spend"),
            count("*").alias("row_count"),
            F.max("landed_at").alias("last_landed_at"),
        )
    )
    return upsert_into_table(
        weekly_totals, SCORECARD_KEY, "week_name", folder, "weekly_payouts", trigger
    )


def deduplicate_payout_lines(
    payouts: DataFrame, folder: str, trigger: Trigger = AVAILABLE_NOW
) -> RunningJob:
    """Append dated payout lines to ``payout_lines``, deduplicating across all files.

    Each batch is deduplicated against the target table, reading only the affected weeks. A streaming
    ``dropDuplicates`` would store a second copy of every line as state and would shuffle all duplicates
    of a line to a single task.
    """
    lines = get_dated_payouts(payouts).select(
        *PAYOUT_DAY_KEY, "affiliate_name", col("spend").alias("payout")
    )
    spark = payouts.sparkSession
    table = KeyedTable(
        spark,
        f"{folder}/payout_lines",
        lines.columns,
        lines.schema,
        "report_day",
        replaces=False,
    )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        # File splits depend on the reading session's settings, and a streaming query has its own session.
        target = replace(table, spark=batch_df.sparkSession)
        with small_tasks(batch_df):
            daily_counts = materialize(batch_df.groupBy(*_CAMPAIGN_DAY_KEY).count())
            total_rows, max_daily_rows = (
                daily_counts.agg(F.sum("count"), F.max("count")).fillna(0).first()
            )
            if max_daily_rows > SMALL_TASK_ROWS:
                batch_df = _drop_duplicate_lines(
                    batch_df, daily_counts.filter(col("count") > SMALL_TASK_ROWS)
                )
            existing_df = target.read(
                before=batch_id,
                matching=daily_counts.select(*_CAMPAIGN_DAY_KEY),
                mostly_new=True,
            )
            num_partitions = max(
                int(target.spark.conf.get("spark.sql.shuffle.partitions")),
                math.ceil(total_rows / SMALL_TASK_ROWS),
            )
            target.upsert(
                _unseen_lines(batch_df, existing_df, target, batch_id, num_partitions),
                batch_id,
                clustered=True,
            )

    query = start(
        lines.writeStream.foreachBatch(append_batch),
        spark,
        folder,
        "payout_lines",
        trigger,
    )
    return RunningJob([query], table.read)


def maintain_daily_costs(
    payouts: DataFrame,
    attribution: DataFrame,
    campaigns: DataFrame,
    folder: str,
    trigger: Trigger = AVAILABLE_NOW,
) -> RunningJob:
    """Maintain the cost per new customer in ``daily_ncac`` for every affiliate day present in both streams.

    The streams are unioned and aggregated rather than joined. This keeps one state record per affiliate
    day instead of every row from both sides, and avoids join fan-out.
    """
    spend_df = get_dated_payouts(payouts).select(
        *PAYOUT_DAY_KEY, "spend", lit(True).alias("is_payout")
    )
    attribution_df = filter_daily_affiliate_rows(attribution, campaigns).withColumn(
        "is_payout", lit(False)
    )
    in_both_streams = bool_or("is_payout") & ~bool_and("is_payout")
    daily_costs = (
        union_all([spend_df, attribution_df])
        .filter(col("affiliate_id").isNotNull())
        .groupBy(*PAYOUT_DAY_KEY)
        .agg(
            *sum_columns("spend", "new_conversions", "all_revenue"),
            in_both_streams.alias("matched"),
        )
        .filter("matched")
        .drop("matched")
        .withColumn("ncac", safe_divide("spend", "new_conversions"))
    )
    return upsert_into_table(
        daily_costs, PAYOUT_DAY_KEY, "report_day", folder, "daily_ncac", trigger
    )


def close_weeks(
    payouts: DataFrame,
    folder: str,
    grace_days: int = 7,
    trigger: Trigger = AVAILABLE_NOW,
) -> RunningJob:
    """Maintain each week's closed and late spend in ``closed_weeks`` and append late rows to ``adjustments``.

    A Monday-to-Sunday week closes ``grace_days`` after it ends. Lateness is based on ``landed_at`` rather
    than processing time, so a backfill classifies every row exactly as the live job did.
    """
    closes_at = date_add("start_date", 7 + grace_days).cast("timestamp_ntz")
    is_late = col("landed_at") >= closes_at
    dated_payouts = get_dated_payouts(payouts).withColumn(
        "start_date", truncate_to_monday("report_day")
    )
    week_key = ["campaign", "start_date"]
    weekly_totals = dated_payouts.groupBy(*week_key).agg(
        count_if(~is_late).alias("on_time_rows"),
        exact_sum_or_zero(when(~is_late, col("spend"))).alias("closed_spend"),
        count_if(is_late).alias("late_rows"),
        exact_sum_or_zero(when(is_late, col("spend"))).alias("late_spend"),
    )
    adjustments_job = append_to_table(
        dated_payouts.filter(is_late), folder, "adjustments", trigger
    )
    # Each partition commits a state store in every batch, which costs far more than aggregating its few campaign weeks.
    spark = payouts.sparkSession
    state_partitions = min(get_task_count(spark), spark.sparkContext.defaultParallelism)
    with session_settings(
        spark, {"spark.sql.shuffle.partitions": str(state_partitions)}
    ):
        closed_weeks_job = upsert_into_table(
            weekly_totals, week_key, "start_date", folder, "closed_weeks", trigger
        )
    return RunningJob(
        [*adjustments_job.queries, *closed_weeks_job.queries], closed_weeks_job.read
    )


def _drop_duplicate_lines(lines: DataFrame, skewed_days: DataFrame) -> DataFrame:
    """Deduplicate lines in ``skewed_days`` on the map side, since range partitioning cannot split identical rows."""
    skewed_days = broadcast_if_small(skewed_days.select(*_CAMPAIGN_DAY_KEY))
    deduplicated_df = look_up(
        lines, skewed_days, _CAMPAIGN_DAY_KEY, "left_semi"
    ).distinct()
    return union_all(
        [look_up(lines, skewed_days, _CAMPAIGN_DAY_KEY, "left_anti"), deduplicated_df]
    )


def _unseen_lines(
    batch_df: DataFrame,
    existing_df: DataFrame,
    table: KeyedTable,
    version: int,
    num_partitions: int,
) -> DataFrame:
    """Return the distinct lines in ``batch_df`` that are not in ``existing_df``, clustered for ``table``.

    Range partitioning keeps an export's lines together, so they compress equally well at any partition count.
    """
    # Rebalance the few existing rows first, or range sampling would rescan the many files they come from.
    existing_df = existing_df.hint("rebalance")
    lines = union_all(
        [
            batch_df.withColumn("is_new", lit(True)),
            existing_df.withColumn("is_new", lit(False)),
        ]
    )
    lines = table.cluster(lines, version, num_partitions)
    return (
        lines.groupBy(*lines.drop("is_new").columns)
        .agg(bool_and("is_new").alias("is_new"))
        .filter("is_new")
        .select(*batch_df.columns)
    )
