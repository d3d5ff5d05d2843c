"""Tests for ad hoc SQL validation and execution, and for table profiling and sampling."""

import json

import pytest

from tallyweek.plans import adhoc
from tests.support import connect_duckdb, collect_dicts, collect_sorted_tuples

VALID_QUERIES = {
    "select channel, sum(spend) as spend from channel_metrics group by 1; -- done": "channel,spend",
    "/* drop table */ SELECT 'delete; from' AS a, 1 AS a": "a,a",
    "WITH c AS (SELECT campaign FROM campaigns) SELECT * FROM c": "campaign",
    "SELECT 'reflect(' AS reflect, '${env:HOME}' AS home": "reflect,home",
    "SELECT 1 DIV (week_no - 2) AS fails_late FROM channel_metrics": "fails_late",
}
# Synthetic statements that must never be executed.
INVALID_QUERIES = [
    None,
    " \n",
    "-- nothing",
    "channel_metrics",
    "Which channel did best?",
    "SELECT 1; SELECT 2",
    "DROP TABLE tallyweek.precious",
    "SELECT * FROM tallyweek.precious",
    "SELECT (SELECT count(*) FROM IDENTIFIER('tallyweek' || '.precious')) FROM campaigns",
    "WITH campaigns AS (SELECT * FROM spark_catalog.tallyweek.precious) SELECT * FROM campaigns",
    "INSERT INTO tallyweek.precious SELECT 5",
    "WITH c AS (SELECT 5) INSERT INTO tallyweek.precious SELECT * FROM c",
    "EXECUTE IMMEDIATE 'DROP TABLE tallyweek.precious'",
    "SET spark.sql.ansi.enabled=false",
    "SELECT profit FROM channel_metrics",
    "SELECT best_of(spend) FROM channel_metrics",
    "SELECT campaign FROM campaigns, campaign_weeks",
    "SELECT campaign, sum(spend) FROM channel_metrics GROUP BY channel",
    "SELECT * FROM invoices",
    "SELECT * FROM text.`/etc/hostname`",
    "SELECT (SELECT java_method('java.lang.System', 'gc'))",
    "SELECT try_reflect('java.lang.System', 'gc')",
    "SELECT TRANSFORM (channel) USING 'cat' AS (channel) FROM channel_metrics",
]


def test_sample_request_results_match_duckdb(spark, messy_dir):
    duckdb_conn = connect_duckdb(messy_dir)
    statements = dict(duckdb_conn.execute("FROM sql_requests").fetchall())
    accepted_ids = [
        row.request_id
        for row in adhoc.check_sql(spark, messy_dir).filter("accepted").collect()
    ]
    expected = [
        (request_id, "|".join("NULL" if value is None else str(value) for value in row))
        for request_id in accepted_ids
        for row in duckdb_conn.execute(statements[request_id]).fetchall()
    ]
    assert len(accepted_ids) > 5
    assert collect_sorted_tuples(
        adhoc.execute_sql(spark, messy_dir), "request_id", "row_text"
    ) == sorted(expected)


def test_profile_counts_rows_and_nulls_exactly(spark, messy_dir):
    duckdb_conn = connect_duckdb(messy_dir)
    spark_types = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}
    expected = []
    for table in adhoc.DESCRIBED_TABLES.split(", "):
        for i, (column, duckdb_type, *_) in enumerate(
            duckdb_conn.execute(f"DESCRIBE {table}").fetchall()
        ):
            (counts,) = duckdb_conn.execute(
                f"SELECT count(*), count(*) - count({column}) FROM {table}"
            ).fetchall()
            expected.append(
                (
                    table,
                    column,
                    i + 1,
                    spark_types.get(duckdb_type, duckdb_type.lower()),
                    *counts,
                )
            )
    assert collect_sorted_tuples(adhoc.catalog_profile(spark, messy_dir)) == sorted(
        expected
    )


def test_profile_rejects_unknown_table(spark, messy_dir):
    with pytest.raises(ValueError, match="invoices"):
        adhoc.catalog_profile(spark, messy_dir, "campaign_weeks, invoices")


def test_samples_return_up_to_three_source_rows_per_table(spark, tables):
    data_dir = tables(
        weekly_spend=[("a", 'x"y', "2024-07-01 10:00:00.000123", None, "Télé", 12.5)],
        traffic_sources=[(str(i), None) for i in range(9)],
    )
    samples = collect_dicts(adhoc.table_samples(spark, data_dir))
    assert [(row["table_name"], row["sample_no"]) for row in samples] == [
        *(("traffic_sources", sample_no) for sample_no in (1, 2, 3)),
        ("weekly_spend", 1),
    ]
    assert len({row["row_json"] for row in samples}) == 4
    assert json.loads(samples[-1]["row_json"]) == {
        "campaign": "a",
        "file_name": 'x"y',
        "landed_at": "2024-07-01T10:00:00.000123",
        "affiliate_id": None,
        "affiliate_name": "Télé",
        "money": 12.5,
    }
