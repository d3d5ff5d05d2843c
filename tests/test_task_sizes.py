"""Tests that steps which buffer a whole partition in memory scale task count with input size, regardless of cores."""

import shutil

import pytest

from tallyweek.operators import deliveries
from tallyweek.plans import streams
from tallyweek.plans.inputs import Inputs
from tallyweek.sources import published
from tallyweek.streaming import payouts
from tallyweek.workspace import session_settings
from tests.support import collect_sorted_tuples, write_table

NUM_FILES = 24


@pytest.fixture
def inbox(spark, tmp_path):
    """Yield a directory of duplicate payout exports, with the session configured to read them in a single task."""
    for i in range(NUM_FILES):
        row = ("a", f"{i:02}.csv", "2024-07-02", "2024-07-01", "7", None, 5)
        write_table(tmp_path / f"inbox/{i}.parquet", "daily_payouts", [row])
    with session_settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        original_conf = spark.conf.getAll
        yield f"{tmp_path}/inbox"
        assert spark.conf.getAll == original_conf


def spy_on_task_scaling(monkeypatch, module, func_name, scan_df=None) -> list[bool]:
    """Patch ``func_name`` to record, for each call, whether the scan and shuffle partition counts were scaled up.

    Scan partitions are counted on ``scan_df`` if given, otherwise on the function's input DataFrame.
    """
    scaled_per_call = []
    original_func = getattr(module, func_name)

    def spy(df, *args, **kwargs):
        num_partitions = (
            (df if scan_df is None else scan_df)
            .select("campaign")
            .rdd.getNumPartitions()
        )
        scaled_per_call.append(
            num_partitions >= 6
            and int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
            >= NUM_FILES
        )
        return original_func(df, *args, **kwargs)

    monkeypatch.setattr(module, func_name, spy)
    return scaled_per_call


def test_payout_deduplication_scales_task_count(spark, inbox, tmp_path, monkeypatch):
    scaled_per_call = spy_on_task_scaling(monkeypatch, payouts, "_unseen_lines")
    replay_dir = tmp_path / "payout_dedup/inbox/daily_payouts"
    for batch_id in range(3):
        shutil.copytree(inbox, replay_dir / f"part={batch_id}")
    (replay_dir / "_SUCCESS").touch()
    assert collect_sorted_tuples(
        streams.stream_payout_dedup(spark, "", tmp_path), "payout"
    ) == [(5,)]
    assert scaled_per_call == [True] * 3


def test_restatement_merge_scales_task_count(spark, inbox, tmp_path, monkeypatch):
    scaled_per_call = spy_on_task_scaling(monkeypatch, published, "latest_deliveries")
    table = published.merge_payouts(spark.read.parquet(inbox), str(tmp_path), "all")
    assert collect_sorted_tuples(table.read(), "file_name") == [
        ("23.csv",)
    ] and scaled_per_call == [True]


def test_export_fingerprinting_scales_task_count(spark, inbox, tables, monkeypatch):
    feeds = (
        Inputs(spark, tables())
        .feeds()
        ._replace(daily_payouts=spark.read.parquet(inbox))
    )
    scaled_per_call = spy_on_task_scaling(
        monkeypatch, deliveries, "with_group_totals", feeds.daily_payouts
    )
    duplicates = collect_sorted_tuples(
        deliveries.find_duplicate_exports(feeds), "original_file_name"
    )
    assert duplicates == [("00.csv",)] * (NUM_FILES - 1) and scaled_per_call == [True]
