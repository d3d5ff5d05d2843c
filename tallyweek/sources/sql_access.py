"""Ad-hoc SQL for analysts: table discovery, query validation and query execution."""

import logging
import re
from collections.abc import Mapping, Sequence
from typing import Any, NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    inline,
    lit,
    posexplode,
    struct,
    to_json,
)

from tallyweek.operators.frames import union_all
from tallyweek.sources.tables import Tables
from tallyweek.workspace import run_concurrently

_log = logging.getLogger(__name__)

_RESULT_SCHEMA = "request_id bigint, field_names string, row_text string"
_SAMPLE_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# Plan nodes that run Java methods or shell commands and can therefore have arbitrary side effects.
_CODE_EXECUTION_NODES = [
    "expressions.CallMethodViaReflection",
    "expressions.TryReflect",
    "plans.logical.ScriptTransformation",
]
# In a resolved plan, only the session's temporary views have neither a database nor a catalog plugin.
_EXTERNAL_TABLE_PATTERN = re.compile(
    r'TableIdentifier","table":"(?:[^"\\]|\\.)*+","database"|\.DataSourceV2Relation","num-children"'
)


class RejectedQueryError(ValueError):
    """Raised when a statement is not a single valid read-only query."""


class ValidationResult(NamedTuple):
    request_id: int
    accepted: bool
    field_names: str | None
    error_text: str | None


def register_views(tables: Tables, names: Sequence[str]) -> None:
    """Register each named table as a temporary view in its session."""
    for name in names:
        tables[name].createOrReplaceTempView(name)


def list_tables(spark: SparkSession) -> list[str]:
    """Return the names of the queryable tables and views."""
    return [row.tableName for row in spark.sql("SHOW TABLES").collect()]


def profile_tables(spark: SparkSession, table_names: str) -> DataFrame:
    """Return the position, type, row count and null count of every column in the comma-separated tables."""
    return union_all(
        _profile_table(name, df)
        for name, df in _resolve_tables(spark, table_names).items()
    )


def sample_tables(
    spark: SparkSession, table_names: str, rows_per_table: int = 3
) -> DataFrame:
    """Return sample rows from each of the comma-separated tables as JSON objects."""
    return union_all(
        _sample_table(name, df, rows_per_table)
        for name, df in _resolve_tables(spark, table_names).items()
    )


class SqlSandbox:
    """Validates and runs statements in an isolated session restricted to the given tables."""

    def __init__(self, tables: Tables, names: Sequence[str]):
        self._caller, self._names = tables.spark, names
        self._session = tables.spark.newSession()
        self._session.conf.set("spark.sql.runSQLOnFiles", "false")
        self._session.conf.set("spark.sql.variable.substitute", "false")
        register_views(Tables(self._session, tables.folder), names)

    def query(
        self, sql_text: str | None, args: Mapping[str, Any] | None = None
    ) -> DataFrame:
        """Return the statement as a lazy DataFrame, or raise :class:`RejectedQueryError` if it fails validation.

        ``spark.sql`` executes commands eagerly, so the statement is first checked with ``DESCRIBE QUERY``,
        which accepts only a single query and analyses it without executing it.
        """
        if not sql_text or sql_text.isspace():
            raise RejectedQueryError("The statement is empty.")
        try:
            self._session.sql(f"DESCRIBE QUERY {sql_text}", args)
            result = self._session.sql(sql_text, args)
        except (PySparkException, Py4JJavaError) as error:
            raise RejectedQueryError(_first_error_line(error)) from error
        plan = result._jdf.queryExecution().analyzed().toJSON()
        if any(
            f'"class":"org.apache.spark.sql.catalyst.{node}"' in plan
            for node in _CODE_EXECUTION_NODES
        ):
            raise RejectedQueryError(
                "A query may not call Java methods or run scripts."
            )
        if _EXTERNAL_TABLE_PATTERN.search(plan):
            raise RejectedQueryError(
                f"A query may read only these tables: {', '.join(self._names)}."
            )
        return result

    def check(self, requests: DataFrame) -> DataFrame:
        """Return a validation result for each request (``request_id``, ``sql_text``) without executing it."""

        def validate_request(request) -> ValidationResult:
            try:
                return ValidationResult(
                    request.request_id,
                    True,
                    ",".join(self.query(request.sql_text).columns),
                    None,
                )
            except RejectedQueryError as error:
                return ValidationResult(request.request_id, False, None, str(error))

        results = run_concurrently(
            self._caller, validate_request, _collect_statements(requests)
        )
        schema = (
            "request_id bigint, accepted boolean, field_names string, error_text string"
        )
        return self._caller.createDataFrame(results, schema)

    def run(self, requests: DataFrame, folder: str) -> DataFrame:
        """Execute every valid request and return all result rows as text.

        Executors write each result to a separate folder, so results are never collected to the driver
        and a request that fails partway does not affect the others.
        """

        def execute_request(request) -> str | None:
            path = f"{folder}/request-{request.request_id}"
            try:
                _serialize_result(
                    request.request_id, self.query(request.sql_text)
                ).write.parquet(path, mode="overwrite")
            except (RejectedQueryError, PySparkException, Py4JJavaError) as error:
                _log.warning(
                    "Request %s gives no rows: %s",
                    request.request_id,
                    _first_error_line(error),
                )
                return None
            return path

        result_paths = filter(
            None,
            run_concurrently(
                self._caller, execute_request, _collect_statements(requests)
            ),
        )
        return self._caller.read.schema(_RESULT_SCHEMA).parquet(*result_paths)


def _collect_statements(requests: DataFrame) -> list:
    """Collect statements to the driver, where they must be planned. They are handwritten, so the volume is small."""
    return requests.select("request_id", "sql_text").collect()


def _serialize_result(request_id: int, result: DataFrame) -> DataFrame:
    positional_df = result.toDF(
        *(f"field_{index}" for index in range(len(result.columns)))
    )
    values = [
        coalesce(col(name).cast("string"), lit("NULL"))
        for name in positional_df.columns
    ]
    return positional_df.select(
        lit(request_id).cast("bigint").alias("request_id"),
        lit(",".join(result.columns)).alias("field_names"),
        concat_ws("|", *values).alias("row_text"),
    )


def _first_error_line(error: Exception) -> str:
    return str(error).strip().partition("\n")[0] or type(error).__name__


def _resolve_tables(spark: SparkSession, table_names: str) -> dict[str, DataFrame]:
    names = [name.strip() for name in table_names.split(",")]
    known_tables = list_tables(spark)
    if unknown_tables := [name for name in names if name not in known_tables]:
        raise ValueError(
            f"Unknown tables {unknown_tables}; the catalog has {', '.join(known_tables)}."
        )
    return {name: spark.table(name) for name in names}


def _profile_table(name: str, df: DataFrame) -> DataFrame:
    column_stats = [
        struct(
            lit(column.name).alias("column_name"),
            lit(position).alias("column_position"),
            lit(column.dataType.simpleString()).alias("data_type"),
            count("*").alias("row_count"),
            (count("*") - count(f"`{column.name}`")).alias("null_count"),
        )
        for position, column in enumerate(df.schema, start=1)
    ]
    return df.agg(array(*column_stats).alias("columns")).select(
        lit(name).alias("table_name"), inline("columns")
    )


def _sample_table(name: str, df: DataFrame, sample_size: int) -> DataFrame:
    json_df = df.limit(sample_size).agg(
        collect_list(to_json(struct("*"), _SAMPLE_JSON_OPTIONS)).alias("objects")
    )
    return json_df.select(posexplode("objects").alias("at", "row_json")).select(
        lit(name).alias("table_name"), (col("at") + 1).alias("sample_no"), "row_json"
    )
