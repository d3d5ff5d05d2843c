"""Shared helpers for corpus operators.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. Operators read only these two
columns, so other input columns cannot collide with their internal column names.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    max_by,
    octet_length,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)

from tallyweek.workspace import get_job_folder, session_settings

STAGE_SPARK_CONF = {
    # Shuffle files are no longer needed once a stage's output is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # A retried task may receive its rows in a different order and batch them differently. Spark must
    # then rerun all downstream tasks, not only the unfinished ones.
    "spark.sql.shuffle.orderIndependentChecksum.enabled": "true",
    "spark.sql.shuffle.orderIndependentChecksum.enableFullRetryOnMismatch": "true",
    # Each Arrow batch sent to Python has several copies in memory, all outside the executor heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}

# A single row can be several megabytes, so keep row groups small and check their size frequently.
STAGE_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Make ``doc_id`` a unique, non-null key, for operators whose output references documents by id.

    Rows with a null id are dropped. For duplicate ids, the row whose text sorts last is kept.
    Clean input costs one scan of the ids; texts are shuffled only if there are duplicates.
    """
    docs = docs.filter(col("doc_id").isNotNull())
    if docs.groupBy("doc_id").count().filter("count > 1").count() == 0:
        return docs
    row_struct = struct("*")
    candidates_df = docs.select(
        "doc_id",
        row_struct.alias("row"),
        struct("text", to_json(row_struct)).alias("precedence"),
    )
    return (
        candidates_df.groupBy("doc_id")
        .agg(max_by("row", "precedence").alias("row"))
        .select("row.*")
    )


def join_by_id(
    docs: DataFrame, metadata_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join narrow metadata on ``doc_id``. A shuffle hash join keeps only the metadata in memory and sorts no text."""
    return docs.join(metadata_df.hint("shuffle_hash"), "doc_id", how)


def count_text_bytes(texts: DataFrame) -> int:
    return texts.agg(F.sum(octet_length("text"))).first()[0] or 0


def deterministic_sample(rows: DataFrame, limit: int, *key_cols: str) -> DataFrame:
    """Sample at most ``limit`` rows by a hash of ``key_cols``, so the result is independent of partitioning."""
    return rows.orderBy(xxhash64(lit("sample"), *key_cols), *key_cols).limit(limit)


def uniform(*keys: Column) -> Column:
    """Return a pseudorandom uniform value in the open interval (0, 1), determined only by ``keys``."""
    return (shiftrightunsigned(xxhash64(*keys), 12) + 0.5) / float(1 << 52)


def write_step(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared folder and read them back, so that a lost executor cannot undo them."""
    spark = rows.sparkSession
    path = get_job_folder(spark)
    with session_settings(spark, STAGE_SPARK_CONF):
        rows.write.options(**STAGE_WRITE_OPTIONS).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
