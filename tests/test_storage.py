"""Tests for table storage: round trips, idempotent reruns and failure recovery."""

import os
from decimal import Decimal
from pathlib import Path

import pytest

from tallyweek import workspace
from tallyweek.operators import calendar, deliveries, spend
from tallyweek.plans import feeds, maintenance
from tallyweek.plans.inputs import Inputs
from tallyweek.sources.csv_files import read_csv
from tallyweek.sources.keyed_table import KeyedTable
from tallyweek.sources.published import merge_payouts
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    collect_dicts,
    collect_sorted_tuples,
    write_files,
)

# Synthetic names that CSV writers and readers tend to alter.
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    " a ",
    '"',
    '""',
    "a,b",
    "a\nb",
    "a\r\nb",
    "a\rb",
    "\n",
    "\\",
    '\\"',
    "#a",
    "NA",
    "null",
    "Télé 通販",
    "\ufeffa",
    "\t",
]


def get_parquet_mtimes(directory: Path) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*.parquet")}


def test_read_csv_resolves_columns_by_name_and_rejects_missing_columns(spark, tmp_path):
    path = write_files(tmp_path, {"a.csv": "\ufeffspend,extra,week\r\n1.5,x,3\r\n"})
    assert collect_sorted_tuples(
        read_csv(spark, path, "week int, spend decimal(18,4)")
    ) == [(3, Decimal("1.5"))]
    assert read_csv(spark, path).dtypes == [
        ("spend", "double"),
        ("extra", "string"),
        ("week", "int"),
    ]
    with pytest.raises(ValueError, match="lacks the columns channel"):
        read_csv(spark, path, "week int, channel string")


def test_read_csv_rejects_files_with_mismatched_headers(spark, tmp_path):
    path = write_files(
        tmp_path, {"a.csv": "week,hits\n1,10\n", "b.csv": "hits,week\n20,2\n"}
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, path, "week int, hits int").collect()


def test_spend_tables_are_overwritten_and_compiled_table_is_sorted_by_week(
    spark, messy_dir, tmp_path, many_tasks
):
    for _ in range(2):
        for job in (
            feeds.iso_weekly_spend,
            feeds.compiled_weekly_spend,
            feeds.anchored_weekly_spend,
        ):
            job(spark, messy_dir, tmp_path)
    for table_name in (
        "iso_weekly_spend",
        "compiled_weekly_spend",
        "anchored_weekly_spend",
    ):
        assert spark.table(f"tallyweek.{table_name}").count() == len(
            run_sql_definition(table_name, messy_dir)
        )
    expected_clean_rows = [
        row
        for row in run_sql_definition("payout_table_rewrite", messy_dir)
        if row["spend"] != 0
        and None not in (row["report_day"], row["affiliate_id"], row["affiliate_name"])
    ]
    assert_same_rows(
        collect_dicts(spark.table("tallyweek.clean_payouts")), expected_clean_rows
    )

    position_cols = ["_metadata.file_name", "_metadata.row_index"]
    weeks = [
        row[-1]
        for row in collect_sorted_tuples(
            spark.table("tallyweek.compiled_weekly_spend"), *position_cols, "week"
        )
    ]
    assert weeks == sorted(weeks)


def test_extended_calendar_has_no_missing_weeks(spark, messy_dir):
    added_weeks_df = maintenance.calendar_extension(spark, messy_dir)
    inputs = Inputs(spark, messy_dir)
    extended_df = spark.table("tallyweek.extended_campaign_weeks")
    assert (
        extended_df.count() == inputs["campaign_weeks"].count() + added_weeks_df.count()
    )
    assert calendar.find_missing_weeks(extended_df, inputs["daily_payouts"]).isEmpty()


@pytest.mark.parametrize("stop_at", ["DROP TABLE", "ALTER TABLE"])
def test_interrupted_table_swap_is_resumed_only_by_same_run(
    spark, messy_dir, tables, tmp_path, monkeypatch, stop_at
):
    original_sql = spark.sql

    def failing_sql(statement, *args, **kwargs):
        if statement.startswith(stop_at):
            raise InterruptedError
        return original_sql(statement, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(spark, "sql", failing_sql)
        maintenance.payout_table_rewrite(spark, messy_dir, tmp_path)

    assert maintenance.payout_table_rewrite(
        spark, tables(), tmp_path / "another run"
    ).isEmpty()
    monkeypatch.setattr(
        spend, "payouts_by_iso_week", lambda _: pytest.fail("The rewrite ran twice.")
    )
    rewritten_df = maintenance.payout_table_rewrite(spark, messy_dir, tmp_path)
    assert_same_rows(
        collect_dicts(rewritten_df),
        run_sql_definition("payout_table_rewrite", messy_dir),
    )
    assert collect_sorted_tuples(
        spark.sql("SHOW TABLES IN tallyweek LIKE 'payouts*'"), "tableName"
    ) == [("payouts",)]


def test_keyed_table_matches_dict_across_retries_and_compaction(spark, tmp_path):
    def make_df(rows):
        return spark.createDataFrame(list(rows), "key string, value int").coalesce(1)

    table = KeyedTable(
        spark, str(tmp_path), ["key"], make_df([]).schema, buckets=2, most_folders=1
    )
    batches = [
        ({"a": 1, None: 1}, []),
        ({None: 2, "b": 2}, ["a"]),
        ({}, []),
        ({"c": 3}, ["b"]),
        ({"a": 4}, [None]),
    ]
    expected = {}
    for version, (upserts, deleted_keys) in enumerate(batches):
        table.upsert(make_df([("first attempt", 0)]), version)
        table.upsert(
            make_df(upserts.items()),
            version,
            make_df((key, None) for key in deleted_keys),
        )
        assert dict(table.read(before=version).collect()) == expected
        expected = {
            key: value
            for key, value in (expected | upserts).items()
            if key not in deleted_keys
        }
        assert collect_sorted_tuples(table.read()) == collect_sorted_tuples(
            make_df(expected.items())
        )

    write_files(
        tmp_path, {"changes/5/part=0/part-0.parquet": "a write that never finished"}
    )
    assert dict(table.read().collect()) == expected
    assert table.next_version() == 5


def test_payout_merge_is_idempotent_and_order_independent(spark, messy_dir, tmp_path):
    payouts_df = Inputs(spark, messy_dir)["daily_payouts"]
    batches = {
        "late": payouts_df.filter("landed_at >= '2024-11-20'"),
        "early": payouts_df.filter("landed_at < '2024-11-20'"),
    }
    for batch_name in ("late", "early", "late", "early"):
        merged_table = merge_payouts(batches[batch_name], str(tmp_path), batch_name)
    assert_same_rows(
        collect_dicts(merged_table.read()),
        run_sql_definition("payout_restatement_upsert", messy_dir),
    )
    assert merged_table.written_in(2).isEmpty() and merged_table.written_in(3).isEmpty()
    assert (
        spark.read.parquet(f"{tmp_path}/set_aside").count()
        == deliveries.find_payouts_missing_keys(payouts_df).count()
        > 0
    )


def test_job_folder_is_under_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in workspace.get_job_folder(spark)
