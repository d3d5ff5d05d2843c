"""Tests that an incremental table takes its initial bucket count from the session config and retains it."""

from tallyweek.settings import TABLE_BUCKETS_SETTING
from tallyweek.sources.keyed_table import KeyedTable
from tallyweek.workspace import session_settings
from tests.support import collect_sorted_tuples


def test_changing_bucket_config_preserves_existing_keys(spark, tmp_path):
    df = spark.range(200).selectExpr("id AS key", "id AS value")
    table = KeyedTable(spark, str(tmp_path), ["key"], df.schema)
    with session_settings(spark, {TABLE_BUCKETS_SETTING: "9"}):
        table.upsert(df, 0)
    assert len(list((tmp_path / "changes" / "0").glob("part=*"))) == 9

    with session_settings(spark, {TABLE_BUCKETS_SETTING: "2"}):
        table.upsert(df.filter("key < 5").selectExpr("key", "-value AS value"), 1)
        actual = collect_sorted_tuples(
            table.read(matching=df.filter("key < 10").select("key"))
        )
    assert actual == [(key, -key if key < 5 else key) for key in range(10)]
