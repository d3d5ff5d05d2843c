import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from tallyweek import build_session
from tallyweek.schemas import TABLE_SCHEMAS
from tests.awkward_data import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(temp_dir / "shared folder"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def many_tasks(spark):
    """Disable AQE partition coalescing so that small shuffles use all partitions, as large ones do."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def written_plans(monkeypatch) -> dict[str, str]:
    """Capture the physical plan of every Parquet write, keyed by output path."""
    plans = {}
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path, **options):
        plans[path] = writer._df._jdf.queryExecution().executedPlan().toString()
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def large_dir(data_root) -> str:
    """Return the path of a dataset large enough to measure model accuracy."""
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def messy_dir(spark, data_root, tmp_path_factory) -> str:
    """Write the smallest sample tables with edge-case rows appended, and return their directory."""
    edge_case_tables = generate_edge_case_tables()
    tables = {}
    for name in TABLE_SCHEMAS:
        sample_rows = pq.read_table(
            data_root / "sf0.001" / f"{name}.parquet"
        ).to_pylist()
        tables[name] = [
            tuple(row.values()) for row in sample_rows
        ] + edge_case_tables.get(name, [])
    return write_tables(tmp_path_factory.mktemp("messy"), **tables)


@pytest.fixture(scope="session")
def glossary(data_root) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(data_root / "sf0.001/glossary.parquet").to_pylist()
    ]


@pytest.fixture
def tables(spark, tmp_path_factory):
    """Return a factory that writes rows as input tables and returns their directory. Omitted tables are empty."""
    return lambda **rows_by_table: write_tables(
        tmp_path_factory.mktemp("tables"), **rows_by_table
    )
