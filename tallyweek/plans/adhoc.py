"""Ad-hoc SQL over the marketing tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyweek.schemas import Feeds
from tallyweek.sources.sql_access import (
    SqlSandbox,
    profile_tables,
    register_views,
    sample_tables,
)
from tallyweek.sources.tables import Tables
from tallyweek.workspace import get_job_folder

QUERYABLE_TABLES = [
    "campaigns",
    "campaign_weeks",
    "traffic_sources",
    *Feeds._fields,
    "affiliate_traffic",
    "channel_metrics",
]
DESCRIBED_TABLES = "campaign_weeks, traffic_sources, daily_payouts, weekly_spend, affiliate_traffic, channel_metrics"


def catalog_profile(
    spark: SparkSession, data_dir: str, table_names: str = DESCRIBED_TABLES
) -> DataFrame:
    """Profile the columns, types and completeness of the comma-separated tables to help analysts write SQL."""
    register_views(Tables(spark, data_dir), _filter_queryable_tables(table_names))
    return profile_tables(spark, table_names)


def table_samples(
    spark: SparkSession, data_dir: str, table_names: str = DESCRIBED_TABLES
) -> DataFrame:
    """Return three sample rows from each of the comma-separated tables to accompany their schemas."""
    register_views(Tables(spark, data_dir), _filter_queryable_tables(table_names))
    return sample_tables(spark, table_names)


def check_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each submitted statement as a single read-only query, reporting its output fields or error."""
    tables = Tables(spark, data_dir)
    return SqlSandbox(tables, QUERYABLE_TABLES).check(tables["sql_requests"])


def execute_sql(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Execute each valid submitted statement, write all result rows to ``sql_results`` and return them."""
    tables = Tables(spark, data_dir)
    results_dir = f"{get_job_folder(spark, output_dir)}/sql_results"
    return SqlSandbox(tables, QUERYABLE_TABLES).run(tables["sql_requests"], results_dir)


def _filter_queryable_tables(table_names: str) -> list[str]:
    return [
        name
        for name in map(str.strip, table_names.split(","))
        if name in QUERYABLE_TABLES
    ]
