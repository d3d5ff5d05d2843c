"""Tests that the week-close job, whose state is small, avoids a state store per configured shuffle partition."""

from tallyweek import workspace
from tallyweek.plans import streams
from tests.support import assert_same_rows, run_sql_definition, collect_dicts


def test_week_close_uses_one_state_store_per_core_on_cluster(
    spark, tables, tmp_path, monkeypatch
):
    data_dir = tables(
        daily_payouts=[
            (brand, "f", "2024-08-01", "2024-07-02", "7", None, 5)
            for brand in "abcdefgh"
        ]
    )
    num_cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(workspace, "runs_on_one_machine", lambda _: False)
    with workspace.session_settings(
        spark, {"spark.sql.shuffle.partitions": str(3 * num_cores)}
    ):
        weeks = collect_dicts(streams.stream_week_close(spark, data_dir, tmp_path))
    assert_same_rows(weeks, run_sql_definition("stream_week_close", data_dir))
    assert (
        len(list(tmp_path.glob("week_close/checkpoints/closed_weeks/state/0/[0-9]*")))
        == num_cores
    )
