"""Tests for the text of generated reports."""

import re

import pytest
from tallyweek.reports import budget_advice
from tallyweek.reports.metric_exports import build_export_digest
from tests.support import collect_sorted_tuples, write_files

SHEET_ROWS = [
    (1, 1, "Figures", 1, ["Company", "Metric", "Week 8", "Week 9"]),
    (1, 1, "Figures", 2, ["100% Wool", "Spend", "$1,000", "$1,104.50"]),
    (1, 1, "Figures", 3, ["100% Wool", "Margin", "4%", "3%"]),
    (1, 1, "Figures", 4, ["100% Wool", "Refunds", "0", "n/a"]),
]
FORMAL_LINE = (
    "100% Wool: Margin fell 25.0% from 4 to 3; Spend rose 10.4% from 1,000 to 1,104.5; "
    "Refunds has no figure for the latest period."
)


def read_output_lines(folder) -> list[str]:
    return [
        line
        for part in folder.glob("*.txt")
        for line in part.read_text(encoding="utf-8").splitlines()
    ]


def test_budget_advice_lists_every_source_to_cut(spark):
    costs = {
        **{f"Dear {i}": 500 for i in range(10)},
        **{f"Cheap {i}": 50 for i in range(10)},
    }
    evaluation_df = spark.createDataFrame(
        [
            ("Tea", source, 1000.0, 1000 / cost, float(cost), 5.0, 100, 2, 0.02)
            for source, cost in costs.items()
        ],
        "campaign string, traffic_source string, total_spend double, new_conversions double, ncac double, "
        "revenue_pct double, hits long, tracked_conversions long, conversion_rate double",
    )
    cut_section = (
        budget_advice.build_brand_notes(
            budget_advice.recommend_source_actions(evaluation_df)
        )
        .first()
        .message.partition("### Cut")[2]
    )
    assert (
        re.findall(r"\*\*(.*)\*\*: \$500.00 per new customer", cut_section)
        == list(costs)[:10]
    )


def test_builds_digest_from_precomputed_metric_columns(spark, tmp_path):
    lines = "1,Blimp,9,9,9 2,Mail,-3,10,1 2,Radio,5.5,, 2,Print,1,30, 2,Cinema,,30.0000001, 2,Web,0,20,".split()
    export_dir = write_files(
        tmp_path,
        {
            "a.csv": "\n".join(
                ["Week,Channel,WoW_Revenue_Change,nCAC,Avg. Spend", *lines]
            )
        },
    )
    (row,) = build_export_digest(spark, export_dir, ["nCAC"]).collect()
    assert row[:-1] == ("", "nCAC", 2, "Cinema", "Print", "Mail", "Web")
    assert row.message == (
        "week 2: cost per new customer\n"
        "Highest: Cinema at 30; Print at 30 (week-over-week revenue change 1).\n"
        "Lowest: Mail at 10 (week-over-week revenue change -3); Web at 20 (week-over-week revenue change 0)."
    )
    assert collect_sorted_tuples(
        build_export_digest(spark, export_dir), "metric", "top_1", "top_2"
    )[0] == ("Avg. Spend", "Mail", None)
    assert spark.table("tallyweek.metric_export").count() == len(lines)
    with pytest.raises(ValueError, match="lacks Profit"):
        build_export_digest(spark, export_dir, ["Profit"])
