"""Read and write CSV and text files exchanged with users and external tools."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructField, StructType

# RFC 4180 quoting, preserving leading and trailing whitespace. Null is an empty field and an empty string is "".
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Match an empty line or a complete record. Whitespace-only lines are excluded because Spark's line reader skips them.
_FIELD_PATTERN = '(?:(?:"[^"]*+")++|[^",]*+)'
_COMPLETE_RECORD_PATTERN = (
    rf"\A(?![\x00-\x20]++\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
)


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite the folder ``path`` with CSV part files, each with a header."""
    df.write.csv(path, mode="overwrite", **_CSV_OPTIONS)


def write_campaign_csv(
    df: DataFrame, path: str, dynamic_overwrite: bool = False
) -> None:
    """Overwrite ``path`` with CSV files partitioned into ``campaign=<name>`` folders.

    With ``dynamic_overwrite``, only the partitions present in ``df`` are overwritten. Rebalancing produces
    one file per campaign unless the campaign is too large for a single task.
    """
    writer = df.hint("rebalance", "campaign").write.partitionBy("campaign")
    writer.option(
        "partitionOverwriteMode", "dynamic" if dynamic_overwrite else "static"
    )
    writer.csv(path, mode="overwrite", **_CSV_OPTIONS)


def write_messages(report_df: DataFrame, path: str) -> None:
    """Overwrite the folder ``path`` with the report's ``message`` column as plain text."""
    report_df.select("message").write.mode("overwrite").text(path)


def read_csv_as_text(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files that share a header, with all columns as strings."""
    string_schema = spark.read.csv(path, multiLine=True, **_CSV_OPTIONS).schema
    return read_csv(spark, path, string_schema.toDDL())


def read_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read CSV files that share a header, inferring types unless a ``schema`` is given.

    Columns are matched by name and extra columns are ignored. A missing column raises ``ValueError``
    immediately; a mismatched header or a value of the wrong type fails the job that reads it. Large files
    are split across tasks unless an initial parallel scan detects possible multiline records.
    """
    is_multiline = (
        not spark.read.text(path)
        .filter(~col("value").rlike(_COMPLETE_RECORD_PATTERN))
        .isEmpty()
    )
    # Column pruning would hide a mismatched header or a record with the wrong number of fields.
    options = {
        **_CSV_OPTIONS,
        "multiLine": is_multiline,
        "enforceSchema": False,
        "columnPruning": False,
    }
    if schema is None:
        return spark.read.options(**options).csv(path, inferSchema=True)

    declared_fields = {field.name: field for field in StructType.fromDDL(schema)}
    header = spark.read.csv(path, multiLine=True, **_CSV_OPTIONS).columns
    if missing_cols := [name for name in declared_fields if name not in header]:
        raise ValueError(f"{path} lacks the columns {', '.join(missing_cols)}")

    file_schema = StructType(
        [declared_fields.get(name, StructField(name, StringType())) for name in header]
    )
    # Spark's default nullValue is the empty string, which would also turn a quoted "" into null.
    # Unquoted empty fields are read as null regardless of nullValue.
    df = spark.read.options(**options).csv(
        path, file_schema, mode="FAILFAST", nullValue=uuid.uuid4().hex
    )
    return df.select(*(f"`{name}`" for name in declared_fields))
