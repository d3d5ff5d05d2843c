"""Tests that payout deduplication shuffles once, balances its tasks, and looks up stored rows without shuffling them."""

from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from tallyweek.operators import frames
from tallyweek.sources.keyed_table import KeyedTable
from tallyweek.streaming import payouts
from tallyweek.streaming.runs import read_stream
from tallyweek.workspace import session_settings
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    collect_dicts,
    collect_sorted_tuples,
    write_table,
)
from tests.test_scale import get_executed_plan


def make_payout_row(day="2024-07-01", affiliate="7", name=None, amount=5, campaign="a"):
    return campaign, "f", "2024-08-01", day, affiliate, name, amount


def deduplicate(spark, folder, *batches):
    for i, rows in enumerate(batches):
        write_table(folder / f"inbox/{i}.parquet", "daily_payouts", rows)
    return payouts.deduplicate_payout_lines(
        read_stream(spark, f"{folder}/inbox", "daily_payouts", 1), str(folder)
    ).result()


def test_payout_rows_are_shuffled_once_before_write(spark, tmp_path, written_plans):
    assert collect_sorted_tuples(
        deduplicate(spark, tmp_path, [make_payout_row()] * 2), "payout"
    ) == [(5,)]
    (plan,) = written_plans.values()
    exchanges = [
        line
        for line in plan.splitlines()
        if "Exchange" in line and "Broadcast" not in line
    ]
    assert (
        len(
            [
                line
                for line in exchanges
                if any(key in line for key in ("payout#", "part#", "task#"))
            ]
        )
        == 1
    )


@pytest.mark.parametrize("task_rows", [1000, 4])
def test_handles_nulls_duplicates_and_invalid_dates_with_and_without_skew(
    spark, tables, tmp_path, monkeypatch, task_rows
):
    monkeypatch.setattr(payouts, "SMALL_TASK_ROWS", task_rows)
    edge_cases = [
        make_payout_row(affiliate=None),
        make_payout_row(amount=None),
        make_payout_row(name=""),
        make_payout_row(campaign=""),
        make_payout_row(campaign=None),
    ]
    batches = [
        edge_cases * 2,
        [make_payout_row(day=None), make_payout_row(day="2024-02-30")],
        [*edge_cases, make_payout_row(), make_payout_row(day="2024-07-01 10:00")],
    ]
    expected = run_sql_definition(
        "stream_payout_dedup",
        tables(daily_payouts=[row for rows in batches for row in rows]),
    )
    assert_same_rows(collect_dicts(deduplicate(spark, tmp_path, *batches)), expected)


def test_skewed_day_is_deduplicated_and_balanced_across_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(payouts, "SMALL_TASK_ROWS", 100)
    partition_sizes = Counter()
    original_cluster = KeyedTable.cluster

    def cluster_spy(*args):
        df = original_cluster(*args)
        partition_sizes.update(df.select(spark_partition_id()).collect())
        return df

    monkeypatch.setattr(KeyedTable, "cluster", cluster_spy)
    rows = [make_payout_row(amount=amount) for amount in range(1500)] + [
        make_payout_row()
    ] * 500
    assert deduplicate(spark, tmp_path, rows).count() == 1500
    assert len(partition_sizes) == 20 and max(partition_sizes.values()) < 120


def test_mostly_new_keys_use_broadcast_join_regardless_of_count(
    spark, tmp_path, monkeypatch
):
    keys_df = spark.range(50).selectExpr("nullif(id, 0) AS key")
    table = KeyedTable(spark, str(tmp_path), ["key"], keys_df.schema, replaces=False)
    table.upsert(keys_df, 0)
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 100)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        matched_df = table.read(
            matching=spark.range(48, 5000).selectExpr("nullif(id, 99) AS key"),
            mostly_new=True,
        )
        assert "BroadcastHashJoin" in get_executed_plan(matched_df)
    assert collect_sorted_tuples(matched_df) == [(None,), (48,), (49,)]
