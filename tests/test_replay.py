"""Tests that a backfill reads a table of small files in place and still counts every row exactly once."""

from pathlib import Path

import pytest

from tallyweek.plans import streams
from tallyweek.sources.tables import Tables
from tallyweek.streaming import runs
from tests.support import collect_sorted_tuples, write_table
from tests.test_streaming import delete_last_commits

PAYOUT_ROW_PREFIX = ("a", "f", "2024-08-01", "2024-07-02", "7", None)


def write_multi_file_tables(folder: Path, num_files: int) -> str:
    """Write tables for one campaign week, with a payout of 5 and a conversion in each of ``num_files`` files."""
    write_table(
        folder / "campaigns.parquet",
        "campaigns",
        [("a", False, [], None, ["7"], None, None)],
    )
    write_table(
        folder / "campaign_weeks.parquet",
        "campaign_weeks",
        [("a", 1, "2024-07-01", "2024-07-07")],
    )
    for table in ("traffic_sources", "weekly_spend", "tiered_attribution"):
        write_table(folder / f"{table}.parquet", table, [])
    for i in range(num_files):
        write_table(
            folder / f"daily_payouts.parquet/{i}.parquet",
            "daily_payouts",
            [(*PAYOUT_ROW_PREFIX, 5)],
        )
        write_table(
            folder / f"daily_attribution.parquet/{i}.parquet",
            "daily_attribution",
            [(*PAYOUT_ROW_PREFIX, 1, 1, 1, 1)],
        )
    return str(folder)


def test_small_files_are_read_in_place_and_restart_uses_original_snapshot(
    spark, tmp_path
):
    data_dir = write_multi_file_tables(tmp_path / "data", 4)
    output_dir = tmp_path / "out"
    assert collect_sorted_tuples(
        streams.stream_scorecard(spark, data_dir, output_dir),
        "total_spend",
        "all_conversions",
    ) == [(20, 4)]
    assert {path.name for path in output_dir.glob("*/inbox/*")} == {
        "weekly_spend",
        "tiered_attribution",
    }

    delete_last_commits(output_dir)
    write_table(
        tmp_path / "data/daily_payouts.parquet/later.parquet",
        "daily_payouts",
        [(*PAYOUT_ROW_PREFIX, 900)],
    )
    assert collect_sorted_tuples(
        streams.stream_scorecard(spark, data_dir, output_dir),
        "total_spend",
        "all_conversions",
    ) == [(20, 4)]


def test_replay_raises_when_source_files_are_rewritten(spark, tmp_path):
    tables = Tables(spark, write_multi_file_tables(tmp_path / "data", 3))
    runs.replay(tables, "daily_payouts", f"{tmp_path}/out")
    write_table(
        tmp_path / "data/daily_payouts.parquet/0.parquet",
        "daily_payouts",
        [(*PAYOUT_ROW_PREFIX, 5), (*PAYOUT_ROW_PREFIX, 6)],
    )
    with pytest.raises(ValueError, match="have changed"):
        runs.replay(tables, "daily_payouts", f"{tmp_path}/out")


@pytest.mark.parametrize(("files", "task_bytes"), [(2, 1 << 20), (3, 100)])
def test_files_are_copied_when_too_few_or_too_large(
    spark, tmp_path, monkeypatch, files, task_bytes
):
    monkeypatch.setattr(runs, "SMALL_TASK_BYTES", task_bytes)
    runs.replay(
        Tables(spark, write_multi_file_tables(tmp_path / "data", files)),
        "daily_payouts",
        f"{tmp_path}/out",
    )
    assert spark.read.parquet(f"{tmp_path}/out/inbox/daily_payouts").count() == files
