"""Read CSV files in chunks of records, each with the header of its source file.

Spark's CSV reader applies one column order to all files in a scan and cannot distinguish a short record
from one with trailing empty fields. Exports need both, so tasks stream each file through the standard
library's CSV reader. Only one chunk is held in memory at a time, regardless of file size.
"""

import csv
import io
import sys
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from tallyweek.sources.files import get_task_filesystem

# Pickle this module by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHUNK_BYTES = 1 << 20
# A field over this limit, such as the rest of a file after an unclosed quote, yields an empty record.
MAX_FIELD_CHARS = 1 << 26

_CHUNK_SCHEMA = pa.schema(
    {
        "header": pa.list_(pa.string()),
        "records_before": pa.int64(),
        "records": pa.list_(pa.list_(pa.string())),
    }
)


def read_record_chunks(
    files_df: DataFrame, root: str | None = None, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Expand each file's row into one row per chunk, adding ``header``, ``records`` and the offset ``records_before``.

    Files are read from ``file_path`` under ``root``, or from the ``file_text`` column if ``root`` is None.
    Every file yields at least one chunk, and an empty file has a null header. A byte-order mark and empty
    lines are ignored, whitespace is preserved, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    filesystem, base_path = (
        (None, None)
        if root is None
        else get_task_filesystem(files_df.sparkSession, root)
    )
    passthrough_schema = files_df.drop("file_text").schema

    def open_file(batch: pa.RecordBatch, row_index: int) -> BinaryIO:
        if filesystem is None:
            return pa.BufferReader(batch["file_text"][row_index].as_buffer())
        return filesystem.open_input_stream(
            f"{base_path}/{batch['file_path'][row_index].as_py()}", compression=None
        )

    def build_output_batch(
        batch: pa.RecordBatch, chunks: list[tuple]
    ) -> pa.RecordBatch:
        row_indices, *columns = zip(*chunks, strict=True)
        columns = [
            *batch.select(passthrough_schema.names).take(list(row_indices)).columns,
            *pa.record_batch(columns, _CHUNK_SCHEMA).columns,
        ]
        return pa.record_batch(
            columns, [*passthrough_schema.names, *_CHUNK_SCHEMA.names]
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(MAX_FIELD_CHARS)
        for batch in batches:
            buffer, buffered_bytes = [], 0
            for row_index in range(len(batch)):
                for *chunk, size in _iter_chunks(
                    open_file(batch, row_index), chunk_bytes
                ):
                    buffer.append((row_index, *chunk))
                    buffered_bytes += size
                    if buffered_bytes >= chunk_bytes:
                        yield build_output_batch(batch, buffer)
                        buffer, buffered_bytes = [], 0
            if buffer:
                yield build_output_batch(batch, buffer)

    chunk_ddl = (
        "header array<string>, records_before bigint, records array<array<string>>"
    )
    return files_df.mapInArrow(
        read_partition, f"{passthrough_schema.toDDL()}, {chunk_ddl}"
    )


def _iter_chunks(
    stream: BinaryIO, chunk_bytes: int
) -> Iterator[tuple[list[str] | None, int, list[list[str]], int]]:
    """Yield the header, record offset, records and approximate size of each chunk."""
    with io.TextIOWrapper(stream, "utf-8-sig", "replace", newline="") as text_stream:
        records = _iter_records(csv.reader(text_stream))
        header, offset, chunk, size = next(records, None), 0, [], 0
        for record in records:
            if size >= chunk_bytes:
                yield header, offset, chunk, size
                offset, chunk, size = offset + len(chunk), [], 0
            chunk.append(record)
            size += sum(map(len, record)) + 8 * len(record)
        yield header, offset, chunk, size


def _iter_records(reader: Iterator[list[str]]) -> Iterator[list[str]]:
    while True:
        try:
            yield from filter(None, reader)
            return
        except csv.Error:
            yield []
