"""Reference implementation of raw export parsing, applied to each file with Python's ``csv`` module."""

import csv
import io
import re
from dataclasses import dataclass
from datetime import datetime
from decimal import Decimal

import pyarrow.parquet as pq

from tests.support import run_sql_definition

# Feed name -> (text columns, amount columns, amount column summed for control totals).
HEADERS = {
    "weekly_spend": (["affiliate_id", "affiliate_name"], ["money"], "money"),
    "daily_payouts": (
        ["date", "network_affiliate_id", "affiliate_name"],
        ["payout"],
        "payout",
    ),
    "tiered_attribution": (
        ["Tier 1", "Tier 2", "Tier 3"],
        ["Conversions", "Revenue"],
        "Revenue",
    ),
    "daily_attribution": (
        ["date", "campaign_id", "platform"],
        [
            "transactions",
            "transactions_1st_time",
            "attributed_rev",
            "attributed_rev_1st_time",
        ],
        "attributed_rev",
    ),
}


@dataclass
class ParsedExport:
    file_path: str
    campaign: str
    feed: str
    file_name: str
    landed_at: datetime
    header: list[str] | None
    records: list[list[str | None]]

    @property
    def status(self) -> str:
        text_cols, amount_cols, _ = HEADERS[self.feed]
        if self.header is None:
            return "empty"
        return (
            "ok"
            if set(text_cols + amount_cols) <= set(self.header)
            else "missing_columns"
        )

    @property
    def good(self) -> list[dict]:
        text_cols, amount_cols, _ = HEADERS[self.feed]
        well_formed = [
            record
            for record in self.records
            if self.status == "ok" and len(record) == len(self.header)
        ]
        rows = [
            {name: record[self.header.index(name)] for name in text_cols + amount_cols}
            for record in well_formed
        ]
        return [
            row
            for row in rows
            if all(
                re.fullmatch(r"-?[0-9]{1,14}(\.[0-9]{1,4})?", row[name] or "0")
                for name in amount_cols
            )
        ]

    @property
    def bad(self) -> int:
        return len(self.records) - len(self.good)

    @property
    def amounts(self) -> list[Decimal | None]:
        values = [row[HEADERS[self.feed][2]] for row in self.good]
        return [None if value is None else Decimal(value) for value in values]


def parse_csv_records(text: str) -> list[list[str]]:
    return [
        record
        for record in csv.reader(io.StringIO(text.removeprefix("\ufeff"), newline=""))
        if record
    ]


def read_exports(data_dir: str) -> list[ParsedExport]:
    files = {
        row["file_path"]: row
        for row in pq.read_table(f"{data_dir}/landing_files.parquet").to_pylist()
    }
    exports = []
    for entry in run_sql_definition("landing_file_inventory", data_dir):
        if entry["feed"] is not None:
            file = files[entry["file_path"]]
            header, *body = parse_csv_records(file["file_text"]) or [None]
            records = [
                [
                    None if field in ("", "NA", "N/A", "null") else field
                    for field in record
                ]
                for record in body
            ]
            metadata = [
                entry[name] for name in ("file_path", "campaign", "feed", "file_name")
            ]
            exports.append(ParsedExport(*metadata, file["landed_at"], header, records))
    return exports


def build_feed_tables(exports: list[ParsedExport]) -> dict[str, list[tuple]]:
    tables = {feed: [] for feed in HEADERS}
    for export in exports:
        tables[export.feed] += [
            (export.campaign, export.file_name, export.landed_at, *row.values())
            for row in export.good
        ]
    return tables
