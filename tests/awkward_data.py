"""Schema-valid edge-case rows for tests. All data is synthetic, and much of it is deliberately malformed."""

import csv
import io
import random
from datetime import date, datetime, timedelta

from tallyweek.operators.exports import LAYOUTS

TIER_PREFIX = "made_up_export_prefix_of_35_letters"

CAMPAIGNS = [
    (
        "A=B: 50% [x]",
        False,
        ["weekly_spend", None, "weekly_spend"],
        "tiered_attribution",
        ["7", None],
        "net",
        "foe",
    ),
    ("_ünïcode 通販", None, None, "daily_attribution", ["7", "7", "net"], "net", None),
    ("007", True, [], None, None, None, None),
    ("", True, ["daily_payouts", "fax"], "tiered_attribution", [], "net", ""),
    ("silent", False, ["daily_payouts"], "daily_attribution", [], "net", None),
]
BRANDS = [row[0] for row in CAMPAIGNS[:4]] + ["unlisted ", "no calendar"]
# Covers overlapping weeks, a skipped week number, a duplicate date range, a long week, a year boundary
# and a week that ends before it starts.
WEEKS = [
    (1, "2024-11-01", "2024-11-03"),
    (2, "2024-11-04", "2024-11-10"),
    (3, "2024-11-10", "2024-11-16"),
    (4, "2024-11-17", "2024-11-23"),
    (6, "2024-11-25", "2024-12-01"),
    (7, "2024-11-25", "2024-12-01"),
    (8, "2024-12-02", "2024-12-20"),
    (9, "2024-12-30", "2025-01-05"),
    (10, "2024-12-27", "2024-12-24"),
]
IDS = ["7", "7", "8", "8", "9", "007", "10", "", " 7", "é", None]
NAMES = [
    "Acme",
    "acme",
    " Acme (7)",
    "Acme\t(7) (8)x",
    "ÉCLAIR",
    "éclair",
    "test partner",
    "Test Partner",
    "(9)",
    "",
    None,
]
AMOUNTS = [0, 0.5, 1, 1, 2, 3, 250, 310, 620, 900.0001, -4, None]
INVALID_DATES = [
    None,
    "",
    "2024-02-30",
    "2024-11-5",
    "2024-11-5 1",
    " 2024-11-05",
    "0000-11-05",
    "11/05/2024",
    "２０２４-11-05",
]
PLATFORMS = [
    *(
        f'{{"source": "net", "medium": "{medium}"}}'
        for medium in ("7", "8", "8", "9", "net", "{affiliate_id}", "")
    ),
    '{"medium":8}',
    ' { "inner": {"medium": "1"}, "medium" : "\\u0039" } ',
    '{"inner": {"medium": "1"}}',
    '{"medium": 8.5}',
    '{"medium": true}',
    '{"medium": ["8"]}',
    '{"medium": "8", "cut',
    '{"medium": "8"} tail',
    '[{"medium": "8"}]',
    None,
]
EDGE_CASE_SPEND_FILES = [
    "W2_nOVEMBRE04_novx10.csv",
    "W0000000002_Nov4_Nov10.csv",
    "W2_Nov4_Nov10.csv\n",
    "W2_Nov4_Nov31.csv",
    "W2_Mar1_Feb29.csv",
    "W2_Foo4_Nov10.csv",
    "W2_Nov4_Nov10 (1).csv",
    "Dec30_jan5.csv",
    "November4_Nov10.csv",
    "Feb29_Mar6.csv",
]


def cohort_file_name(cohort: str, start: str, end: str) -> str:
    return f"{TIER_PREFIX}{cohort}_{start}_{end}.csv"


def spend_file_name(week: int, start: str, end: str) -> str:
    start_date = date.fromisoformat(start)
    end_date = date.fromisoformat(end)
    return f"W{week}_{start_date:%B}{start_date.day}_{end_date:%b}{end_date.day}.csv"


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    pick = rng.choice
    weeks = [*range(1, 10), None]
    counts = [0, 1, 2, 3, 4, 8, 40, 500, None]
    return {
        "campaigns": CAMPAIGNS,
        "campaign_weeks": [
            (brand, *week) for brand in [*BRANDS[:5], "silent"] for week in WEEKS
        ],
        "traffic_sources": [
            ("7", "B + a,, b"),
            ("7", "Z"),
            ("7", None),
            ("8", " + "),
            ("10", "É"),
            ("lookup only", None),
        ],
        **{
            feed: _with_duplicate_files(_generate_feed_rows(feed, rng, 900))
            for feed in LAYOUTS
        },
        "landing_files": _generate_landing_files(rng),
        "affiliate_traffic": [
            (pick(BRANDS), pick(weeks), pick(IDS), pick(counts), pick(counts))
            for _ in range(500)
        ],
        "channel_metrics": [
            (
                pick(BRANDS),
                pick(weeks),
                pick(["TV", "tv", " TV", "", 'a,"b"\nc', None]),
                pick(AMOUNTS),
            )
            + (pick(counts), pick(counts), pick(AMOUNTS), pick(AMOUNTS))
            for _ in range(500)
        ],
        "sheet_rows": _generate_sheet_rows(rng),
    }


def _generate_feed_rows(feed: str, rng: random.Random, num_rows: int) -> list[tuple]:
    pick = rng.choice
    rows = []
    for _ in range(num_rows):
        week = pick(WEEKS)
        day = date.fromisoformat(week[1]) + timedelta(rng.randrange(-1, 8))
        date_str = (
            pick(INVALID_DATES)
            if rng.random() < 0.1
            else f"{day}{pick(['', ' 23:59:59', 'T00:00', 'x'])}"
        )
        file_name = pick(["a.csv", "b.csv", "é.csv"])
        if feed == "weekly_spend":
            file_name = (
                pick(EDGE_CASE_SPEND_FILES)
                if rng.random() < 0.2
                else spend_file_name(*week)
            )
            values = (pick(IDS), pick(NAMES), pick(AMOUNTS))
        elif feed == "daily_payouts":
            values = (date_str, pick(IDS), pick(NAMES), pick(AMOUNTS))
        elif feed == "tiered_attribution":
            file_name = pick(["", "", "", "", "x"]) + cohort_file_name(
                pick(["AllCustomers", "allcustomers"]), *week[1:]
            )
            tiers = pick(["Affiliate"] * 6 + ["affiliate", None]), pick(
                ["net", "net", "foe", "", None]
            )
            placement = pick(
                [
                    "7_a",
                    "7",
                    "8x",
                    "8 - b",
                    "9",
                    "007_",
                    "_7",
                    " 8",
                    "",
                    "Acme",
                    "é7",
                    None,
                ]
            )
            values = (*tiers, placement, pick([0, 1, 1, 2, 0.5, None]), pick(AMOUNTS))
        else:
            source = pick(["net", "net", "net", "7", "other", None]), pick(PLATFORMS)
            values = (
                date_str,
                *source,
                pick([1, 2, None]),
                pick([0, 1, None]),
                pick(AMOUNTS),
                pick(AMOUNTS),
            )
        landed_at = pick(
            [
                datetime(2024, 9, 30),
                datetime(2024, 11, 18),
                datetime(2024, 12, 1),
                datetime(2025, 1, 9, 3),
            ]
        )
        rows.append((pick(BRANDS), file_name, landed_at, *values))
    return rows


def _with_duplicate_files(rows: list[tuple]) -> list[tuple]:
    """Append two copies of the first file: one with every row duplicated, and one missing a distinct row."""
    original_rows = [row for row in rows if row[:2] == rows[0][:2]]
    duplicate_rows = [(row[0], "copy.csv", *row[2:]) for row in original_rows * 2]
    partial_rows = [
        (row[0], "partial.csv", *row[2:])
        for row in original_rows
        if row[3:] != rows[0][3:]
    ]
    return rows + duplicate_rows + partial_rows


def _generate_landing_files(rng: random.Random) -> list[tuple]:
    files = {
        "stray.csv": "a\n1",
        "007/Affiliate Network Platform/daily_attribution/wrong kind.csv": "date\n",
    }
    for feed, layout in LAYOUTS.items():
        records_by_path = {}
        for campaign, name, _, *values in _generate_feed_rows(feed, rng, 150):
            records_by_path.setdefault(
                f"{campaign or '.hidden'}/{layout.kind}/{feed}/{name}", []
            ).append(values)
        files |= {
            path: _build_csv_text(layout.headers, records, rng)
            for path, records in records_by_path.items()
        }
        for name, text in [
            ("empty", ""),
            ("mark only", "\ufeff\r\n\n"),
            ("_short", "a,b\n1,2\n"),
            ("old/deep", "a"),
        ]:
            files[f"007/{layout.kind}/{feed}/{name}.csv"] = text
    return [
        (path, datetime(2024, 12, 1 + i % 28), text)
        for i, (path, text) in enumerate(files.items())
    ]


def _build_csv_text(headers: list[str], records: list[list], rng: random.Random) -> str:
    edge_values = [
        "NA",
        "N/A",
        "null",
        "$1.50",
        "1.23456",
        "1.",
        "9" * 15,
        " 1",
        'say "hi",\r\n\nthen',
        "1\n",
    ]
    column_order = rng.sample(range(len(headers)), len(headers))
    extra_headers = rng.choice([[], ["note, long"], [headers[-1]]])
    buffer = io.StringIO()
    writer = csv.writer(
        buffer,
        lineterminator=rng.choice(["\n", "\r\n", "\n\n"]),
        quoting=rng.choice([0, 0, 1]),
    )
    writer.writerow([headers[i] for i in column_order] + extra_headers)
    for record in records:
        fields = [
            rng.choice(edge_values) if rng.random() < 0.08 else record[i]
            for i in column_order
        ]
        fields += [rng.choice(edge_values) for _ in extra_headers]
        writer.writerow(rng.choice([fields] * 10 + [fields[:-1], [*fields, ""]]))
    return rng.choice(["", "\ufeff", "\n"]) + buffer.getvalue().removesuffix(
        rng.choice(["", "\r\n"])
    )


def _generate_sheet_rows(rng: random.Random) -> list[tuple]:
    cells = [
        "$1,200.50",
        "2.5%",
        "-3",
        "0",
        "0",
        "7",
        "7",
        "1 000",
        "1e3",
        ".5",
        "5.",
        "(4)",
        "n/a",
        "",
        None,
    ]
    rows = []
    for workbook, num_periods in enumerate([0, 1, 2, 5]):
        for sheet in (3, 4):
            rows.append(
                (
                    workbook,
                    sheet,
                    "Figures",
                    2,
                    ["Company", "Metric", *(f"P{9 - i}" for i in range(num_periods))],
                )
            )
            for row_no in range(3, 60):
                labels = [
                    rng.choice(["Acme", "Acme", "100% B\nCo", "", None]),
                    rng.choice(["Spend", "Q4 Sales", ""]),
                ]
                values = [
                    rng.choice(cells)
                    for _ in range(num_periods + rng.choice([0, 0, 0, 0, -1, 1]))
                ]
                rows.append(
                    (
                        workbook,
                        sheet,
                        "Figures",
                        row_no,
                        rng.choice([labels + values] * 9 + [[]]),
                    )
                )
    return rows
