"""Tests for invariants shared by all jobs and for the CLI."""

import pytest

from tallyweek.cli import main
from tallyweek.plans.registry import JOBS
from tests.support import collect_sorted_tuples, write_files, write_tables


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", JOBS)
def test_empty_tables_produce_empty_result(spark, empty_dir, name):
    result_df = JOBS[name](spark, empty_dir)
    assert (
        result_df.filter("row_count > 0") if name == "catalog_profile" else result_df
    ).collect() == []


def test_list_prints_every_job(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )


def test_sql_and_ask_print_results(spark, messy_dir, capsys):
    main(["sql", "SELECT max(campaign) AS last FROM campaigns", "--data", messy_dir])
    main(["ask", "Which channel had the most revenue last week?", "--data", messy_dir])
    stdout = capsys.readouterr().out
    assert "|silent|" in stdout and "All brands, latest week, revenue: " in stdout


def test_digest_prints_messages_and_reports_truncation(spark, tmp_path, capsys):
    export_dir = write_files(
        tmp_path, {"weeks.csv": "Week,Channel,Spend,CAC\n1,Mail,99,3\n"}
    )
    main(["digest", export_dir, "--metric", "Spend", "--rows", "1"])
    assert capsys.readouterr().out.endswith(
        "Lowest: Mail at 99 (cost per customer 3).\n"
    )
    main(["digest", export_dir, "--rows", "1"])
    assert "Only the first 1 messages are shown" in capsys.readouterr().out


def test_run_accepts_layout_override(spark, tmp_path, capsys):
    root = write_files(
        tmp_path,
        {"Tea/Networks/Acme/a.csv": "affiliate_id,affiliate_name,money\n7,A,1\n"},
    )
    main(
        [
            "run",
            "vendor_tree_load",
            "--set",
            f"root={root}",
            "--set",
            'layout={"Networks/Acme": "weekly_spend"}',
        ]
    )
    assert "|weekly_spend|loaded|" in capsys.readouterr().out


def test_rank_infers_metric_columns_from_export(spark, tmp_path):
    csv_text = "Week,Channel,Avg. Spend,Note\n1,Mail,99,x\n2,Mail,1.5,x\n2,Radio,7,x\n2,Print,7,x\n2,Blimp,,x\n"
    main(
        [
            "rank",
            write_files(tmp_path / "in", {"weeks.csv": csv_text}),
            "--save",
            f"{tmp_path}/out",
        ]
    )
    assert collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/out")) == [
        (2, "Avg. Spend", "bottom", 1, "Mail", 1.5),
        (2, "Avg. Spend", "bottom", 2, "Print", 7.0),
        (2, "Avg. Spend", "top", 1, "Print", 7.0),
        (2, "Avg. Spend", "top", 2, "Radio", 7.0),
    ]


@pytest.mark.parametrize(
    "command",
    [["sql", "DROP VIEW campaigns"], ["run", "calendar_audit", "--set", "k=1"]],
)
def test_invalid_command_exits_with_error_message(spark, messy_dir, capsys, command):
    with pytest.raises(SystemExit, match="1"):
        main([*command, "--data", messy_dir])
    assert "tallyweek: " in capsys.readouterr().err
