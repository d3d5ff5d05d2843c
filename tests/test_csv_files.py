"""Check that large CSV exports are split into partitions only when no record can span a split boundary."""

import pytest
from pyspark.sql.functions import spark_partition_id

from tallyweek.sources.csv_files import read_csv
from tallyweek.workspace import session_settings
from tests.support import collect_sorted_tuples

SCHEMA = "week int, channel string"
SMALL_SPLIT_CONF = {"spark.sql.files.maxPartitionBytes": "1024"}


def write_export(folder, lines: list[str]) -> str:
    path = folder / "export.csv"
    path.write_bytes("\r\n".join(["\ufeffweek,channel,note", *lines, ""]).encode())
    return str(path)


def test_single_line_records_are_read_in_multiple_partitions(spark, tmp_path):
    expected_by_raw_field = {
        '"Mail, ""weekly"""': 'Mail, "weekly"',
        '""': "",
        "": None,
        " Search ": " Search ",
    }
    records = list(enumerate([*expected_by_raw_field] * 200))
    path = write_export(
        tmp_path, [*(f"{week},{field},x" for week, field in records), ""]
    )
    with session_settings(spark, SMALL_SPLIT_CONF):
        df = read_csv(spark, path, SCHEMA)
        assert df.select(spark_partition_id()).distinct().count() > 5
        assert collect_sorted_tuples(df) == [
            (week, expected_by_raw_field[field]) for week, field in records
        ]


def test_quoted_multiline_records_are_not_split(spark, tmp_path):
    path = write_export(
        tmp_path, [f'{week},"Paid\n7,social,x\nads",x' for week in range(500)]
    )
    with session_settings(spark, SMALL_SPLIT_CONF):
        assert collect_sorted_tuples(read_csv(spark, path, SCHEMA)) == [
            (week, "Paid\n7,social,x\nads") for week in range(500)
        ]


@pytest.mark.parametrize("line", ["2,Mail", "2,Mail,x,y", "two,Mail,x"])
def test_raises_on_malformed_record(spark, tmp_path, line):
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED"):
        read_csv(spark, write_export(tmp_path, ["1,Search,x", line]), SCHEMA).collect()
