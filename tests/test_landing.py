"""Tests for raw CSV exports: chunked parsing, validation, loading, and the landing directory."""

import csv
import io
import re
from collections import defaultdict
from datetime import date
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyweek.operators.exports import TREE_LAYOUT
from tallyweek.plans import feeds, insights, landing, streams
from tallyweek.sources.csv_records import CHUNK_BYTES, read_record_chunks
from tallyweek.sources.landing import LoadedExports, list_tree, restore_tree
from tallyweek.sources.tables import Tables
from tests import csv_by_hand
from tests.support import (
    read_campaign_csv,
    collect_dicts,
    collect_sorted_tuples,
    write_files,
)

SPEND_FEED_DIR = "Affiliate Network Platform/daily_payouts"
SALES_FEED_DIR = "Attribution Tool Platform/daily_attribution"
SALES_HEADER = "date,campaign_id,platform,transactions,transactions_1st_time,attributed_rev,attributed_rev_1st_time"


@pytest.fixture(scope="module")
def exports(messy_dir):
    return csv_by_hand.read_exports(messy_dir)


def group_by_campaign_and_feed(exports):
    groups = defaultdict(list)
    for export in exports:
        groups[export.campaign, export.feed].append(export)
    return sorted(groups.items())


def parse_chunked_records(spark, text: str) -> list[list[str]]:
    chunks = read_record_chunks(
        spark.createDataFrame([("a", text)], "file_path string, file_text string"),
        chunk_bytes=60,
    )
    chunks = chunks.coalesce(1).collect()
    assert [chunk.records_before for chunk in chunks[1:]] == [
        c.records_before + len(c.records) for c in chunks[:-1]
    ]
    return [
        chunks[-1].header,
        *(record for chunk in chunks for record in chunk.records),
    ]


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('a ,"\r\né', max_size=5), min_size=1, max_size=4),
        min_size=10,
        max_size=40,
    ),
    st.sampled_from(["\n", "\r\n", "\r\n\n"]),
)
def test_chunked_parsing_round_trips_csv_records(spark, records, line_end):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_end).writerows(records)
    assert parse_chunked_records(spark, buffer.getvalue()) == records


def test_chunked_parsing_handles_long_fields_and_malformed_quotes(spark):
    long_field = '"' + 'a,""\n' * 200_000 + '"'
    assert [
        len(record) for record in parse_chunked_records(spark, f"h\n{long_field},x\n")
    ] == [1, 2]
    assert parse_chunked_records(spark, 'h\n5" disk,x\n"open,y\n') == [
        ["h"],
        ['5" disk', "x"],
        ["open,y\n"],
    ]


def test_validation_matches_reference_csv_reader(spark, messy_dir, exports, tmp_path):
    validation_df = landing.landing_file_validation(spark, messy_dir, tmp_path)
    assert collect_sorted_tuples(validation_df) == sorted(
        (e.file_path, e.feed, e.status, len(e.good), e.bad) for e in exports
    )

    quarantine = collect_dicts(spark.read.parquet(f"{tmp_path}/quarantine"))
    assert sum(row["record_no"] > 0 for row in quarantine) == sum(
        export.bad for export in exports
    )
    assert {row["file_path"] for row in quarantine} == {
        e.file_path for e in exports if e.bad or e.status != "ok"
    }
    assert {row["reason"] for row in quarantine} == {
        "empty",
        "missing_columns",
        "field_count",
        "bad_amount",
    }


def test_load_writes_valid_records_and_is_idempotent(
    spark, messy_dir, exports, tables, tmp_path
):
    landing.landing_feed_load(spark, messy_dir, tmp_path)
    totals_df = landing.landing_feed_load(spark, messy_dir, tmp_path)

    expected = []
    for key, files in group_by_campaign_and_feed(
        export for export in exports if export.good
    ):
        amounts = [amount for export in files for amount in export.amounts]
        expected.append(
            (
                *key,
                len(files),
                len(amounts),
                amounts.count(None),
                sum(filter(None, amounts)),
            )
        )
    assert collect_sorted_tuples(totals_df) == expected

    expected_tables = Tables(spark, tables(**csv_by_hand.build_feed_tables(exports)))
    for feed, loaded_df in LoadedExports(spark, f"{tmp_path}/feeds").feeds().items():
        assert loaded_df.dtypes == expected_tables[
            feed
        ].dtypes and collect_sorted_tuples(loaded_df) == collect_sorted_tuples(
            expected_tables[feed]
        )


def test_streaming_load_matches_reference_csv_reader(spark, messy_dir, exports):
    expected = [
        (
            *key,
            len(files),
            sum(len(export.good) for export in files),
            sum(export.bad for export in files),
            sum(amount or 0 for export in files for amount in export.amounts),
        )
        for key, files in group_by_campaign_and_feed(exports)
    ]
    assert (
        collect_sorted_tuples(streams.stream_landing_ingest(spark, messy_dir))
        == expected
    )


def test_schema_drift_matches_reference_csv_reader(spark, messy_dir, exports):
    patterns = {
        "empty": "",
        "integer": "-?[0-9]+",
        "decimal": r"-?[0-9]+(\.[0-9]+)?",
        "text": "(?s).*",
    }
    exports_by_column = defaultdict(list)
    for export in exports:
        for i, name in enumerate(export.header or []):
            values = [
                record[i]
                for record in export.records
                if len(record) == len(export.header) and record[i]
            ]
            inferred_type = next(
                type_name
                for type_name, pattern in patterns.items()
                if all(re.fullmatch(pattern, v) for v in values)
            )
            exports_by_column[export.feed, name, i + 1, inferred_type].append(export)
    expected = [
        (
            *key,
            len(files),
            len({e.campaign for e in files}),
            min(e.landed_at for e in files),
            max(e.landed_at for e in files),
        )
        for key, files in sorted(exports_by_column.items())
    ]
    assert (
        collect_sorted_tuples(landing.landing_schema_drift(spark, messy_dir))
        == expected
    )


def test_restored_tree_reads_back_unchanged(spark, messy_dir, tmp_path):
    archive_df = Tables(spark, messy_dir)["landing_files"]
    root = str(tmp_path / "drop folder 100%")
    restore_tree(archive_df, root)
    listed_paths = collect_sorted_tuples(list_tree(spark, root), "file_path")
    restored_files = [
        (path, Path(root, path).read_bytes().decode()) for (path,) in listed_paths
    ]
    assert restored_files == collect_sorted_tuples(archive_df, "file_path", "file_text")


def test_invalid_paths_are_quarantined_and_never_written_outside_root(
    spark, tables, tmp_path
):
    invalid_paths = [
        "A/notes/",
        "../x.csv",
        "A",
        f"A/{SALES_FEED_DIR}/a.csv/inner",
        f"../{SALES_FEED_DIR}/b.csv",
        "n" * 300,
    ]
    text = f"{SALES_HEADER}\n2024-07-02,7,,8,2,400,150\n"
    data_dir = tables(
        landing_files=[
            (path, "2024-08-01", text)
            for path in [*invalid_paths, "A/readme.txt", f"A/{SALES_FEED_DIR}/a.csv"]
        ]
    )
    totals_df = landing.landing_feed_load(spark, data_dir, tmp_path / "out")
    assert collect_sorted_tuples(totals_df) == [
        ("A", "daily_attribution", 1, 1, 0, 400)
    ]
    quarantine_reasons = dict(
        collect_sorted_tuples(
            LoadedExports(spark, f"{tmp_path}/out/feeds").quarantine(),
            "file_path",
            "reason",
        )
    )
    assert quarantine_reasons == dict.fromkeys(invalid_paths, "stray_path") | {
        "A/readme.txt": "not_an_export"
    }

    restore_tree(Tables(spark, data_dir)["landing_files"], str(tmp_path / "outer/root"))
    assert [path.name for path in (tmp_path / "outer").iterdir()] == ["root"]


def test_multi_chunk_file_with_embedded_newlines_loads_correctly(
    spark, tables, tmp_path
):
    names = [f'line {i}\r\n"é",\n' + "\n" * (i % 97) for i in range(120_000)]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(
        [("money", "affiliate_id", "affiliate_name"), ("x", 'a"b', "c,d")]
    )
    csv.writer(buffer).writerows((1, i, name) for i, name in enumerate(names))
    root = write_files(
        tmp_path / "in",
        {"A/Affiliate Network Platform/weekly_spend/big.csv": buffer.getvalue()},
    )
    assert (
        len(buffer.getvalue()) > 8 * CHUNK_BYTES
        and read_record_chunks(list_tree(spark, root), root).count() > 8
    )

    landing.landing_feed_load(spark, tables(), tmp_path, root)
    loaded = LoadedExports(spark, f"{tmp_path}/feeds")
    rows = collect_dicts(
        loaded.feeds().weekly_spend.select("affiliate_id", "affiliate_name")
    )
    assert sorted(
        (int(row["affiliate_id"]), row["affiliate_name"]) for row in rows
    ) == list(enumerate(names))
    assert collect_sorted_tuples(loaded.quarantine(), "record_no", "record_text") == [
        (1, 'x,"a""b","c,d"')
    ]


def test_folder_feed_is_determined_only_by_layout(spark, tables, tmp_path):
    payouts_csv = "date,network_affiliate_id,affiliate_name,payout\n2024-08-01,7,A,1\n2024-08-02,7,A,pending\n"
    folders = ["Networks/Acme Pay", "Networks/Bolt", "Networks/Other", "Tools/Lens"]
    files = {f"Tea/{folder}/a.csv": payouts_csv for folder in folders}
    root = write_files(
        tmp_path / "in", files | {"Tea/Networks/Bolt/empty.csv": "", "Tea/x.csv": ""}
    )
    layout = {
        ("Networks", "Acme Pay"): "daily_payouts",
        ("Networks", "Bolt"): "daily_payouts",
    }
    layout["Tools", "Lens"] = "daily_attribution"
    assert collect_sorted_tuples(
        landing.vendor_tree_load(spark, tables(), tmp_path, root, layout)
    ) == [
        ("Tea", "Networks", "Acme Pay", "daily_payouts", "loaded", 1, 1, 1),
        ("Tea", "Networks", "Bolt", "daily_payouts", "loaded", 2, 1, 1),
        ("Tea", "Networks", "Other", None, "unmapped", 1, 0, 0),
        ("Tea", "Tools", "Lens", "daily_attribution", "nothing_loaded", 1, 0, 2),
    ]
    assert LoadedExports(spark, f"{tmp_path}/feeds").feeds().daily_payouts.count() == 2


def test_per_folder_counts_match_reference_csv_reader(spark, messy_dir, exports):
    folders_df = landing.vendor_tree_load(spark, messy_dir, layout=TREE_LAYOUT).filter(
        "status != 'unmapped'"
    )
    assert collect_sorted_tuples(
        folders_df, "campaign", "feed", "files", "good_records", "bad_records"
    ) == [
        (
            *key,
            len(files),
            sum(len(export.good) for export in files),
            sum(export.bad for export in files),
        )
        for key, files in group_by_campaign_and_feed(exports)
    ]


def test_missing_root_raises_file_not_found(spark, tables, tmp_path):
    with pytest.raises(FileNotFoundError):
        landing.landing_tree_scorecard(spark, tables(), root=str(tmp_path / "absent"))


def test_writes_one_csv_per_campaign_and_rerun_overwrites_all(spark, tables, tmp_path):
    brands = ["Café & Co", "Tea+"]
    data_dir = tables(
        campaigns=[
            (brand, False, [], "daily_attribution", ["7"], "net", None)
            for brand in brands
        ],
        campaign_weeks=[(brand, 1, "2024-07-01", "2024-07-07") for brand in brands],
    )
    sales_csv = f"{SALES_HEADER}\n2024-07-02,7,,8,2,400,150\n"
    payouts_csv = "payout,extra,affiliate_name,network_affiliate_id,date\r\n100,x,Acme,7,2024-07-07 10:00:00\r\n"
    files = {
        f"Café & Co/{SALES_FEED_DIR}/a.csv": sales_csv,
        f"Café & Co/{SPEND_FEED_DIR}/a.csv": payouts_csv,
        f"Tea+/{SALES_FEED_DIR}/a.csv": sales_csv,
    }

    landing.landing_tree_scorecard(
        spark, data_dir, tmp_path / "out", write_files(tmp_path / "both", files)
    )
    rows_by_brand = read_campaign_csv(tmp_path / "out/scorecards")
    assert {
        brand: [row["ncac"] for row in rows] for brand, rows in rows_by_brand.items()
    } == {"Café & Co": ["50.0"], "Tea+": [""]}
    assert next(iter(rows_by_brand["Tea+"][0])) == "week_name"

    single_brand_root = write_files(
        tmp_path / "one", {f"Tea+/{SALES_FEED_DIR}/a.csv": sales_csv}
    )
    landing.landing_tree_scorecard(spark, data_dir, tmp_path / "out", single_brand_root)
    assert list(read_campaign_csv(tmp_path / "out/scorecards")) == ["Tea+"]


def test_standalone_jobs_read_flat_export_folder(spark, tmp_path):
    weekly_files = {
        "Jul1_Jul7.csv": "affiliate_id,affiliate_name,money\n7,Acme (7),5\n8,Zero,0\n9,Late,pending\n",
        "Jul8_Jul14.csv": "money,affiliate_id,affiliate_name\n6,7,Acme\n",
        "Jul15_Jul21.txt": "affiliate_id,affiliate_name,money\n7,Acme,9\n",
    }
    compiled_df = feeds.compiled_weekly_spend(
        spark, "", tmp_path / "out", write_files(tmp_path / "Tea", weekly_files)
    )
    assert collect_sorted_tuples(
        compiled_df, "campaign", "start_date", "affiliate_name", "spend"
    ) == [
        ("Tea", date(2024, 7, 1), "Acme", 5),
        ("Tea", date(2024, 7, 8), "Acme", 6),
    ]
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/weekly_spend_quarantine")
    assert collect_sorted_tuples(quarantine_df, "record_text", "reason") == [
        ("9,Late,pending", "bad_amount")
    ]

    daily_files = {
        "a.csv": "date,network_affiliate_id,affiliate_name,payout\n2024-08-01,7,A,1\n2024-08-02,7,A,2\n"
    }
    folder = write_files(tmp_path / "Wool", daily_files)
    assert collect_sorted_tuples(
        feeds.iso_weekly_spend(spark, "", csv_folder=folder), "week", "spend"
    ) == [(31, 3)]
    assert collect_sorted_tuples(
        feeds.anchored_weekly_spend(spark, "", csv_folder=folder), "week", "spend"
    ) == [(1, 1), (2, 2)]


def test_csv_sheet_exports_are_read_as_workbooks(spark, tmp_path):
    files = {
        "a.csv": 'Company,Metric,W1,W2\nAcme,Spend,"$1,000","$1,100"\n',
        "b.csv": "Company,Metric,W1\nBo,Spend\n",
    }
    growth_df = insights.sheet_last_two_periods(
        spark, "", csv_folder=write_files(tmp_path, files)
    )
    assert collect_sorted_tuples(
        growth_df, "company", "latest_label", "growth_pct"
    ) == [("Acme", "W2", 10.0), ("Bo", "W1", None)]
