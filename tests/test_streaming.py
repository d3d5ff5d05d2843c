"""Tests for streaming jobs: restarts, late-arriving data and watched directories."""

from pathlib import Path

import pytest

from tallyweek.plans.inputs import Inputs
from tallyweek.plans.registry import JOBS
from tallyweek.schemas import Feeds
from tallyweek.sources.keyed_table import KeyedTable
from tallyweek.sources.landing import LoadedExports
from tallyweek.sources.published import merge_payouts
from tallyweek.streaming import landing, payouts, scorecard
from tallyweek.streaming.runs import read_stream
from tests import csv_by_hand
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    collect_dicts,
    collect_sorted_tuples,
    write_files,
    write_table,
)


def delete_last_commits(output_dir: Path) -> None:
    """Delete each query's latest commit to simulate a crash between writing a batch and committing it."""
    commit_dirs = list(output_dir.glob("*/checkpoints/*/commits"))
    assert commit_dirs
    for commit_dir in commit_dirs:
        last_batch_id = max(int(entry.name) for entry in commit_dir.glob("[0-9]*"))
        assert last_batch_id >= 2
        (commit_dir / str(last_batch_id)).unlink()
        (commit_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def run_twice(spark, job_name: str, data_dir: str, output_dir: Path):
    JOBS[job_name](spark, data_dir, output_dir)
    delete_last_commits(output_dir)
    return JOBS[job_name](spark, data_dir, output_dir)


def test_long_running_job_deduplicates_and_preserves_session_config(spark, tmp_path):
    original_conf = spark.conf.getAll
    payout_line = ("2024-07-01", "7", None, 5)
    write_table(
        tmp_path / "inbox/first.parquet",
        "daily_payouts",
        [("a", "first.csv", "2024-07-02", *payout_line)] * 3,
    )
    stream_df = read_stream(spark, f"{tmp_path}/inbox", "daily_payouts", 1)
    job = payouts.deduplicate_payout_lines(
        stream_df, str(tmp_path), {"processingTime": "1 second"}
    )
    (query,) = job.queries
    try:
        query.processAllAvailable()
        restated_rows = [
            ("a", "late.csv", "2025-07-02", *payout_line),
            ("a", "late.csv", "2025-07-02", *payout_line[:3], 6),
        ]
        write_table(tmp_path / "late.parquet", "daily_payouts", restated_rows)
        (tmp_path / "late.parquet").rename(tmp_path / "inbox/late.parquet")
        query.processAllAvailable()
        assert collect_sorted_tuples(job.read(), "payout") == [(5,), (6,)]
    finally:
        query.stop()
    assert spark.conf.getAll == original_conf


def test_late_rows_are_recorded_as_adjustments_exactly_once(spark, messy_dir, tmp_path):
    weeks = collect_dicts(run_twice(spark, "stream_week_close", messy_dir, tmp_path))
    assert_same_rows(weeks, run_sql_definition("stream_week_close", messy_dir))
    adjustments = collect_dicts(
        spark.read.parquet(f"{tmp_path}/week_close/adjustments")
    )
    assert len(adjustments) == sum(week["late_rows"] for week in weeks) > 0
    assert sum(row["spend"] or 0 for row in adjustments) == sum(
        week["late_spend"] for week in weeks
    )


def test_restarted_ingest_loads_each_record_exactly_once(spark, messy_dir, tmp_path):
    totals = collect_dicts(
        run_twice(spark, "stream_landing_ingest", messy_dir, tmp_path)
    )
    exports = csv_by_hand.read_exports(messy_dir)
    assert sum(row["files"] for row in totals) == len(exports)
    loaded_exports = LoadedExports(spark, f"{tmp_path}/landing_ingest/feeds")
    for feed, expected_rows in csv_by_hand.build_feed_tables(exports).items():
        assert getattr(loaded_exports.feeds(), feed).count() == len(expected_rows)
    assert loaded_exports.quarantine().filter("record_no > 0").count() == sum(
        export.bad for export in exports
    )


def test_watch_tree_matches_replay_with_empty_and_hidden_files(
    spark, messy_dir, tmp_path
):
    files = dict(
        collect_sorted_tuples(
            Inputs(spark, messy_dir)["landing_files"], "file_path", "file_text"
        )
    )
    assert "" in files.values() and any(path.startswith("_") for path in files)
    job = landing.watch_tree(
        spark, write_files(tmp_path / "in", files), str(tmp_path), files_per_batch=100
    )
    assert collect_sorted_tuples(job.result()) == collect_sorted_tuples(
        JOBS["stream_landing_ingest"](spark, messy_dir)
    )
    assert len(LoadedExports(spark, f"{tmp_path}/feeds").batches()) > 1


def test_watch_tree_ingests_files_added_after_start(spark, tmp_path):
    root = tmp_path / "in"
    path = "_Brand/Affiliate Network Platform/weekly_spend/empty.csv"
    root.mkdir()
    job = landing.watch_tree(
        spark, str(root), str(tmp_path), trigger={"processingTime": "1 second"}
    )
    try:
        write_files(root, {path: ""})
        for _ in range(120):
            if totals := collect_sorted_tuples(job.read()):
                break
            job.queries[0].awaitTermination(1)
        assert totals == [("_Brand", "weekly_spend", 1, 0, 0, 0)]
    finally:
        job.queries[0].stop()


def test_watched_directory_is_ingested_incrementally(spark, tmp_path):
    root = tmp_path / "drop folder"
    feed_dir = "Café 100%+/Affiliate Network Platform/weekly_spend"
    for week in (1, 2):
        write_files(
            root,
            {
                f"{feed_dir}/W{week}.csv": "affiliate_id,affiliate_name,money\n7,Acme,5\n7,Acme,pending\n"
            },
        )
        totals_df = JOBS["stream_landing_ingest"](spark, "", tmp_path / "out", root)
        assert collect_sorted_tuples(totals_df) == [
            ("Café 100%+", "weekly_spend", week, week, week, 5 * week)
        ]


def test_alerts_are_raised_updated_and_cleared(spark, tables, tmp_path):
    weeks = [
        ("a", week, f"2024-07-{7 * week - 6:02}", f"2024-07-{7 * week:02}")
        for week in (1, 2, 3)
    ]
    inputs = Inputs(
        spark,
        tables(
            campaigns=[("a", False, [], None, ["7", "8"], None, None)],
            campaign_weeks=weeks,
        ),
    )
    for feed in Feeds._fields:
        (tmp_path / feed).mkdir()

    def payout_event(affiliate_id, day, amount):
        return "daily_payouts", (
            "a",
            "f",
            "2024-08-01",
            f"2024-07-{day}",
            affiliate_id,
            None,
            amount,
        )

    def attribution_event(affiliate_id, day):
        return "daily_attribution", (
            "a",
            "f",
            "2024-08-01",
            f"2024-07-{day}",
            affiliate_id,
            None,
            1,
            1,
            1,
            1,
        )

    def ingest_and_get_alerts(*events):
        for feed, row in events:
            write_table(
                tmp_path / feed / f"{len(list((tmp_path / feed).iterdir()))}.parquet",
                feed,
                [row],
            )
        streaming_feeds = Feeds(
            *(
                read_stream(spark, str(tmp_path / feed), feed, 100)
                for feed in Feeds._fields
            )
        )
        return collect_sorted_tuples(
            scorecard.maintain_alerts(
                inputs.weekly_sums(streaming_feeds), str(tmp_path)
            ).result(),
            "affiliate_id",
            "ncac",
        )

    assert (
        ingest_and_get_alerts(
            payout_event("7", "01", 100),
            payout_event("7", "08", 400),
            payout_event("8", "01", 100),
            payout_event("8", "08", 500),
        )
        == []
    )
    assert ingest_and_get_alerts(
        *(
            attribution_event(affiliate_id, day)
            for affiliate_id in "78"
            for day in ("01", "08")
        )
    ) == [("7", 400), ("8", 500)]
    assert ingest_and_get_alerts(
        attribution_event("7", "09"), payout_event("8", "09", 1)
    ) == [("8", 501)]
    assert ingest_and_get_alerts(attribution_event("7", "15")) == []


@pytest.mark.parametrize(
    ("job", "table", "weeks"),
    [
        ("merge", "payout_days", ["2024-07-22"]),
        ("dedup", "payout_lines", ["2024-07-22"]),
        ("alerts", "weekly_costs", ["3", "4"]),
    ],
)
def test_single_campaign_week_batch_scans_only_relevant_partitions(
    spark, tables, tmp_path, monkeypatch, job, table, weeks
):
    brands = "abcdefgh"
    week_starts = {week: f"2024-07-{7 * week - 6:02}" for week in (1, 2, 3, 4)}
    data_dir = tables(
        campaigns=[(brand, False, [], None, ["7"], None, None) for brand in brands],
        campaign_weeks=[
            (brand, week, day, day)
            for brand in brands
            for week, day in week_starts.items()
        ],
    )
    historical_rows = [
        (brand, "f", "2024-08-01", day, "7", None, 1)
        for brand in brands
        for day in week_starts.values()
    ]
    for feed in Feeds._fields:
        rows = (
            [(*row, 1, 1, 1) for row in historical_rows]
            if feed == "daily_attribution"
            else []
        )
        write_table(tmp_path / feed / "first.parquet", feed, rows)

    def ingest_batch(batch_name, rows):
        write_table(
            tmp_path / f"daily_payouts/{batch_name}.parquet", "daily_payouts", rows
        )
        streaming_feeds = Feeds(
            *(
                read_stream(spark, str(tmp_path / feed), feed, 100)
                for feed in Feeds._fields
            )
        )
        if job == "merge":
            merge_payouts(
                spark.read.parquet(f"{tmp_path}/daily_payouts/{batch_name}.parquet"),
                str(tmp_path),
                batch_name,
            )
        elif job == "dedup":
            payouts.deduplicate_payout_lines(
                streaming_feeds.daily_payouts, str(tmp_path)
            ).queries[0].awaitTermination()
        else:
            scorecard.maintain_alerts(
                Inputs(spark, data_dir).weekly_sums(streaming_feeds), str(tmp_path)
            ).queries[0].awaitTermination()

    ingest_batch("history", historical_rows)
    scan_calls, original_scan = [], KeyedTable._scan
    monkeypatch.setattr(
        KeyedTable,
        "_scan",
        lambda self, partitions: scan_calls.append((self.folder, partitions))
        or original_scan(self, partitions),
    )
    ingest_batch("late", [("a", "g", "2024-08-02", week_starts[4], "7", None, 900)])
    scanned_partitions = sorted(
        partition.split("_")
        for table_dir, partitions in scan_calls
        if table_dir.endswith(table)
        for partition in partitions
    )
    assert [week for _, week in scanned_partitions] == weeks and len(
        {bucket for bucket, _ in scanned_partitions}
    ) == 1
    assert len(list((tmp_path / table / "changes/0").glob("part=*"))) > 8
