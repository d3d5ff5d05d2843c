"""Tests for physical query plans: scans, shuffles, and skew handling."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, rand, when

from tallyweek.operators import frames, scorecard, spend
from tallyweek.plans import feeds, insights
from tallyweek.plans.inputs import Inputs


def get_executed_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def get_leaf_to_root_paths(node) -> list[list]:
    """Return the path from each leaf of a physical plan up to ``node``."""
    children = [node.children().apply(i) for i in range(node.children().size())]
    return [
        [*path, node] for child in children for path in get_leaf_to_root_paths(child)
    ] or [[node]]


@pytest.fixture
def as_if_huge(spark):
    """Simulate large inputs by disabling auto-broadcast joins and lowering the skew threshold to a few kilobytes."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture
def hot_rows(spark):
    """Return a skewed DataFrame in which one affiliate accounts for a third of the rows."""
    affiliate = when(col("id") % 3 == 0, 0).otherwise(col("id") % 500).cast("string")
    return spark.range(30_000, numPartitions=8).select(
        affiliate.alias("affiliate_id"), rand(1).alias("amount")
    )


def test_scorecard_scans_each_feed_once_without_python_udfs(spark, messy_dir):
    plan = get_executed_plan(Inputs(spark, messy_dir).scorecard())
    for amount_col in ("money", "payout", "revenue", "attributed_rev"):
        assert len(re.findall(rf"FileScan parquet \[[^]]*\b{amount_col}#", plan)) == 1
    assert not re.search("NestedLoop|Cartesian|EvalPython|SinglePartition", plan)


def test_feeds_are_shuffled_once_by_week_and_hash_aggregated_without_broadcast(
    spark, messy_dir, as_if_huge
):
    plan = (
        Inputs(spark, messy_dir)
        .scorecard()
        ._jdf.queryExecution()
        .executedPlan()
        .executedPlan()
    )
    feed_paths = [
        path
        for path in get_leaf_to_root_paths(plan)
        if re.search("file_name|report_date", str(path[0].output()))
    ]
    assert len(feed_paths) == 4
    for path in feed_paths:
        first_agg_index = next(
            i for i, node in enumerate(path) if "Aggregate" in node.nodeName()
        )
        (exchange,) = (
            node for node in path[:first_agg_index] if node.nodeName() == "Exchange"
        )
        assert path[first_agg_index].nodeName() == "HashAggregate"
        assert exchange.outputPartitioning().expressions().size() > 1
        assert not re.search("platform|file_name", str(exchange.output()))


def test_campaign_filter_is_pushed_down_to_every_campaign_scan(
    spark, messy_dir, as_if_huge
):
    scans = re.findall(
        "FileScan parquet .campaign.*",
        get_executed_plan(Inputs(spark, messy_dir, "007").scorecard()),
    )
    assert len(scans) >= 6 and all("EqualTo(campaign,007)" in scan for scan in scans)


def test_json_is_parsed_in_one_plan_node(spark, messy_dir):
    plan = get_executed_plan(feeds.daily_attribution_feed(spark, messy_dir))
    assert sum("from_json" in line for line in plan.splitlines()) == 1


def test_scans_use_predicate_pushdown_and_column_pruning(spark, messy_dir, as_if_huge):
    plan = get_executed_plan(insights.brand_weekly_totals(spark, messy_dir))
    assert "EqualTo(tier_1,Affiliate)" in plan
    assert not re.search("affiliate_name|landed_at|SortAggregate|Broadcast", plan)


def test_top_k_limit_is_applied_before_shuffle(spark, messy_dir):
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_executed_plan(insights.biggest_movers(spark, messy_dir)),
    )


def test_skewed_affiliate_is_split_in_lookup_and_group_total_joins(
    hot_rows, as_if_huge
):
    lookup_df = hot_rows.select("affiliate_id", lit("Blog").alias("traffic_source"))
    assert "skew=true" in get_executed_plan(
        scorecard.with_traffic_source(hot_rows, lookup_df)
    )
    assert "skew=true" in get_executed_plan(
        frames.with_group_totals(hot_rows, ["affiliate_id"], whole=F.sum("amount"))
    )


def test_skewed_week_is_split_in_calendar_join(spark, hot_rows, as_if_huge):
    payouts_df = hot_rows.selectExpr(
        "affiliate_id AS campaign", "'2024-07-02' AS report_date", "amount"
    )
    calendar_df = spark.range(500).selectExpr(
        "string(id) AS campaign",
        "DATE '2024-07-01' AS week_start_date",
        "DATE '2024-07-07' AS week_end_date",
    )
    assert "skew=true" in get_executed_plan(spend.payout_lines(payouts_df, calendar_df))


def test_summary_is_broadcast_only_below_size_threshold(
    hot_rows, as_if_huge, monkeypatch
):
    def get_lookup_plan():
        summary_df = frames.broadcast_if_small(hot_rows.groupBy("affiliate_id").count())
        return get_executed_plan(frames.look_up(hot_rows, summary_df, ["affiliate_id"]))

    assert "BroadcastHashJoin" in get_lookup_plan()
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 1000)
    assert "SortMergeJoin(skew=true)" in get_lookup_plan()
