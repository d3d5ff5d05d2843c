"""Tests for reviewing draft client updates. The drafts are synthetic and most are deliberately incorrect."""

import re

from tallyweek.plans import insights
from tallyweek.plans.inputs import Inputs
from tallyweek.reports.draft_review import review_drafts

SHEET_ROWS = [
    ["Company", "Metric", "Week 8", "Week 9"],
    ["100% Wool", "Spend", "$1,000", "$1,100"],
    ["100% Wool", "Refunds", "0", "n/a"],
    ["Tea", "Spend", "5", "4"],
]
REWRITE = "100% Wool: Spend rose 10.0% from 1,000 to 1,100; Refunds has no figure for the latest period."
EXPECTED_FINDINGS = {
    "Spend rose 10%, from 1,000 to 1,100.": [],
    "100% WOOL, week 9\n- spend stood at $1,100.00 (+10%)\n- Refunds was not reported": [],
    "Spend rose 1,000%.": ["wrong_figures"],
    "Spend rose from 1,100 to 1,000.": ["wrong_figures"],
    "Spend was unchanged.": ["wrong_directions"],
    "Spend halved.": ["wrong_figures", "wrong_directions"],
    "Spend changed by -10%.": ["wrong_figures"],
    "Spend was not reported.": ["wrong_figures", "omitted_metrics"],
    "Spend plummeted 10%.": ["unknown_words"],
    "Spend never rose.": ["unknown_words"],
    "Spend rose. Refunds fell.": ["wrong_directions"],
    "Spend rose. The figures fell by 3.": ["unsupported_statements"],
    "Spend.": ["omitted_metrics"],
    "Hey, Spend is up!": ["informal"],
    "Spend rose.\nKind regards": ["framed"],
    "Spend rose due to the week.": ["assumes_causes"],
    "For Tea, Spend rose.": ["names_others"],
    None: ["omitted_metrics"],
}


def test_drafts_and_their_tokens_are_not_broadcast(spark, tables, glossary):
    data_dir = tables(
        glossary=glossary,
        sheet_rows=[
            (1, 1, "Figures", row_no, cells)
            for row_no, cells in enumerate(SHEET_ROWS, 1)
        ],
        client_drafts=[(1, 1, "Tea", "Spend fell.")],
    )
    inputs = Inputs(spark, data_dir)
    reviewed_df = review_drafts(
        inputs["client_drafts"],
        inputs["glossary"],
        insights.sheet_last_two_periods(spark, data_dir),
    )
    assert len(reviewed_df.collect()) == 1
    plan = spark._jvm.PythonSQLUtils.explainString(
        reviewed_df._jdf.queryExecution(), "formatted"
    )
    broadcast_exchanges = re.findall(r"BroadcastExchange\nInput .*", plan)
    assert broadcast_exchanges and not re.search(
        "text_id|draft_id", "".join(broadcast_exchanges)
    )
