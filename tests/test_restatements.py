"""Tests that upserting and reading restated payouts sorts as few rows as possible. All payout data is synthetic."""

import pytest

from tallyweek import workspace
from tallyweek.operators.deliveries import latest_deliveries
from tallyweek.plans.inputs import Inputs
from tallyweek.plans.maintenance import payout_restatement_upsert
from tallyweek.sources import keyed_table
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    collect_dicts,
    collect_sorted_tuples,
)

EARLY, LATE = "2024-09-01", "2024-11-01"


def make_payout_row(
    landed_at, day="2024-07-01", affiliate="7", amount=5, campaign="a", file="f"
):
    return campaign, file, landed_at, day, affiliate, None, amount


def count_sorts(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Sort [")


def test_latest_deliveries_sorts_only_after_shuffle(spark, tables):
    assert (
        count_sorts(
            latest_deliveries(
                Inputs(spark, tables(daily_payouts=[make_payout_row(EARLY)]))[
                    "daily_payouts"
                ]
            )
        )
        == 1
    )


def test_only_restated_weeks_are_ranked_and_partition_count_scales_with_size(
    spark, tables, tmp_path, monkeypatch
):
    top_k_inputs = []
    original_top_k = keyed_table.top_k
    monkeypatch.setattr(
        keyed_table,
        "top_k",
        lambda df, *args: top_k_inputs.append(df) or original_top_k(df, *args),
    )
    rows = [
        make_payout_row(EARLY, "2024-06-03"),
        make_payout_row(EARLY),
        make_payout_row(LATE, amount=6),
        make_payout_row(LATE, "2024-10-07", amount=7),
    ]
    merged_df = payout_restatement_upsert(spark, tables(daily_payouts=rows), tmp_path)
    assert count_sorts(merged_df) == 1
    assert collect_sorted_tuples(merged_df, "spend") == [(5,), (6,), (7,)]
    assert collect_sorted_tuples(top_k_inputs[-1], "spend") == [(5,), (6,)]

    ids_df = spark.range(100)
    table = keyed_table.KeyedTable(
        spark, f"{tmp_path}/ids", ["id"], ids_df.schema, distinct_upserts=True
    )
    for version in range(2):
        table.upsert(ids_df, version)
    total_bytes = sum(
        file.stat().st_size for file in tmp_path.glob("ids/changes/*/*/*.parquet")
    )
    monkeypatch.setattr(workspace, "SMALL_SPLIT_BYTES", total_bytes // 30)
    table.read()
    assert top_k_inputs[-1].rdd.getNumPartitions() == pytest.approx(30, abs=1)


def test_upsert_handles_nulls_duplicates_and_ties_with_and_without_restatements(
    spark, tables
):
    rows = [
        make_payout_row(EARLY, day=None),
        make_payout_row(LATE, day="2024-02-30"),
        make_payout_row(LATE, affiliate=None),
    ]
    for landed_at, day in [
        (EARLY, "2024-06-03"),
        (EARLY, "2024-07-01"),
        (LATE, "2024-07-01"),
        (LATE, "2024-10-07"),
    ]:
        rows += [
            make_payout_row(landed_at, day),
            make_payout_row(landed_at, day, campaign=""),
            make_payout_row(landed_at, day, amount=1, file="g"),
        ] * 2
        rows.append(
            make_payout_row(
                landed_at, day, affiliate="8", amount=None if landed_at == LATE else 3
            )
        )
    data_dir = tables(daily_payouts=rows)
    assert_same_rows(
        collect_dicts(payout_restatement_upsert(spark, data_dir)),
        run_sql_definition("payout_restatement_upsert", data_dir),
    )
