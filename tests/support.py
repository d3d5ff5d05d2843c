"""Helpers for building inputs and comparing results."""

import csv
import math
from collections.abc import Iterable, Sequence
from pathlib import Path
from urllib.parse import unquote

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyweek.plans.definitions import load_definition
from tallyweek.schemas import TABLE_SCHEMAS


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write every input table to ``data_dir`` as Parquet; omitted tables are written empty.

    Decimals may be numbers or strings, and dates and timestamps may be ISO strings. Requires an active SparkSession.
    """
    data_dir.mkdir(parents=True, exist_ok=True)
    for table_name in TABLE_SCHEMAS:
        write_table(
            data_dir / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(data_dir)


def write_table(path: Path, table_name: str, rows: Iterable[Sequence]) -> None:
    rows = list(rows)
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table_name]))
    columns = [
        _to_arrow_array([row[i] for row in rows], field.type)
        for i, field in enumerate(schema)
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns, schema=schema), path)


def write_files(root: Path, files: dict[str, str]) -> str:
    for path, text in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(text.encode())
    return str(root)


def read_csv_folder(folder: Path) -> list[dict]:
    rows = []
    for part_path in sorted(folder.glob("*.csv")):
        with part_path.open(encoding="utf-8", newline="") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def read_campaign_csv(folder: Path) -> dict[str, list[dict]]:
    return {
        unquote(partition_dir.name.removeprefix("campaign=")): read_csv_folder(
            partition_dir
        )
        for partition_dir in folder.glob("campaign=*")
    }


def connect_duckdb(data_dir: str, **view_overrides: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with one view per input table. ``view_overrides`` maps table names to custom SQL."""
    connection = duckdb.connect()
    for table_name in TABLE_SCHEMAS:
        view_sql = view_overrides.get(
            table_name, f"FROM '{data_dir}/{table_name}.parquet'"
        )
        connection.execute(f"CREATE VIEW {table_name} AS {view_sql}")
    return connection


def run_sql_definition(name: str, data_dir: str, **view_overrides: str) -> list[dict]:
    """Run the SQL definition ``name`` in DuckDB and return its rows as dicts."""
    result = connect_duckdb(data_dir, **view_overrides).execute(load_definition(name))
    column_names = [column[0] for column in result.description]
    return [dict(zip(column_names, row, strict=True)) for row in result.fetchall()]


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in a deterministic order, nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted((tuple(row) for row in selected_df.collect()), key=_sort_key)


def assert_same_rows(actual: Iterable[dict], expected: Iterable[dict]) -> None:
    """Assert that columns and rows match, ignoring row order. Only floats are compared with a tolerance."""
    actual, expected = (
        sorted(rows, key=lambda row: _sort_key(row.values()))
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert list(actual_row) == list(expected_row)
        assert all(
            _values_match(actual_row[column], expected_row[column])
            for column in actual_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return type(actual) is type(expected) and actual == expected


def _sort_key(values: Iterable) -> tuple:
    values = list(values)
    non_float_key = [
        (value is not None, 0 if value is None or isinstance(value, float) else value)
        for value in values
    ]
    return non_float_key, [value for value in values if isinstance(value, float)]


def _to_arrow_array(values: list, data_type: pa.DataType) -> pa.Array:
    if pa.types.is_decimal(data_type) or pa.types.is_temporal(data_type):
        return pa.array(
            [None if value is None else str(value) for value in values], pa.string()
        ).cast(data_type)
    return pa.array(values, data_type)
