"""Streaming jobs that maintain the scorecard and its red-zone alerts from all four feeds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode
from pyspark.sql.types import StructType

from tallyweek.functions.numbers import kpi_columns
from tallyweek.operators.scorecard import ratio_formulas, score
from tallyweek.operators.trends import with_status
from tallyweek.schemas import PARTNERSHIP_KEY, SCORECARD_KEY
from tallyweek.settings import NCAC_THRESHOLD
from tallyweek.sources.keyed_table import KeyedTable
from tallyweek.streaming.runs import (
    AVAILABLE_NOW,
    RunningJob,
    Trigger,
    upsert_into_table,
)
from tallyweek.workspace import materialize

_BRAND_WEEK_KEY = ["campaign", "week_name"]
_ALERT_SCHEMA = "campaign string, affiliate_id string, week_name int, ncac double, previous_ncac double, growing boolean"


def maintain_scorecard(
    weekly_totals: DataFrame,
    traffic_sources: DataFrame,
    folder: str,
    trigger: Trigger = AVAILABLE_NOW,
) -> RunningJob:
    """Maintain the ``scorecard`` table. ``weekly_totals`` is the output of ``weekly_sums`` over streaming feeds.

    Spend that arrives first is held in the aggregation state until its attribution arrives. The ratios
    compress poorly, so only the underlying sums are shuffled.
    """
    scorecard = score(weekly_totals, traffic_sources)
    return upsert_into_table(
        scorecard,
        SCORECARD_KEY,
        "week_name",
        folder,
        "scorecard",
        trigger,
        derived=ratio_formulas(),
    )


def maintain_alerts(
    weekly_totals: DataFrame,
    folder: str,
    threshold: float = NCAC_THRESHOLD,
    trigger: Trigger = AVAILABLE_NOW,
) -> RunningJob:
    """Maintain the ``alerts`` table of affiliates that are in the red zone in their brand's latest week.

    After each batch, the affected brands are reclassified. Their alerts are upserted, or deleted when
    late rows or a newer week invalidate them. The ``latest_weeks`` table tracks each brand's latest
    week, so only that week and the previous one are read.
    """
    spark = weekly_totals.sparkSession
    alerts = KeyedTable(
        spark, f"{folder}/alerts", PARTNERSHIP_KEY, StructType.fromDDL(_ALERT_SCHEMA)
    )
    latest_weeks = KeyedTable(
        spark,
        f"{folder}/latest_weeks",
        ["campaign"],
        weekly_totals.select(*_BRAND_WEEK_KEY).schema,
    )

    def update_alerts(costs_table: KeyedTable, batch_id: int) -> None:
        changed_weeks = costs_table.written_in(batch_id).select(*_BRAND_WEEK_KEY)
        previous_latest_df = latest_weeks.read(
            before=batch_id, matching=changed_weeks.select("campaign")
        )
        latest_df = materialize(
            changed_weeks.union(previous_latest_df)
            .groupBy("campaign")
            .agg(F.max("week_name").alias("week_name"))
        )
        latest_weeks.upsert(latest_df, batch_id)

        last_two_weeks = latest_df.withColumn(
            "week_name", explode(array("week_name", col("week_name") - 1))
        )
        recent_costs = costs_table.read(before=batch_id + 1, matching=last_two_weeks)
        red_zone_df = with_status(recent_costs, threshold).filter(
            col("status") == "red_zone"
        )
        current_alerts = materialize(
            red_zone_df.join(latest_df, _BRAND_WEEK_KEY, "left_semi").select(
                *alerts.schema.names
            )
        )
        previous_alerts = alerts.read(
            before=batch_id, matching=latest_df.select("campaign")
        )
        alerts.upsert(
            current_alerts,
            batch_id,
            withdrawn=previous_alerts.join(
                current_alerts, PARTNERSHIP_KEY, "left_anti"
            ),
        )

    weekly_costs = weekly_totals.select(
        *SCORECARD_KEY, "all_revenue", "all_conversions", *kpi_columns("ncac")
    )
    job = upsert_into_table(
        weekly_costs,
        SCORECARD_KEY,
        "week_name",
        folder,
        "weekly_costs",
        trigger,
        update_alerts,
    )
    return RunningJob(job.queries, alerts.read)
