"""Regex-based reference implementation of question and draft parsing, applied to one text at a time."""

import re
import string

import pyarrow.parquet as pq

from tests.support import run_sql_definition

SALES_METRICS = {"aov", "cac", "customers", "ncac", "new_customers", "revenue", "spend"}
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def table(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def compile_term_patterns(rows) -> list[tuple[re.Pattern, dict]]:
    patterns = []
    for row in sorted(
        (row for row in rows if (row["term"] or "").strip()),
        key=lambda row: row["term"],
    ):
        pattern = r"\s+".join(
            map(re.escape, row["term"].translate(_ASCII_LOWERCASE_TABLE).split())
        )
        patterns.append(
            (
                re.compile(
                    pattern.replace(r"\#", "([0-9]{1,4})")
                    if "word_list" in row
                    else pattern
                ),
                row,
            )
        )
    return patterns


def names(kind: str, values) -> list[tuple[re.Pattern, dict]]:
    return compile_term_patterns(
        {"term": value, "kind": kind, "meaning": value, "pct": None} for value in values
    )


def find(text: str, vocabulary: list) -> list[tuple[re.Match, dict]]:
    def is_inside_word(index: int) -> bool:
        return (
            0 < index < len(text)
            and text[index - 1].isalnum()
            and text[index].isalnum()
        )

    matches, pos = [], 0
    while pos < len(text):
        candidates = (
            []
            if is_inside_word(pos)
            else [(pattern.match(text, pos), row) for pattern, row in vocabulary]
        )
        candidates = [
            (match, row)
            for match, row in candidates
            if match and not is_inside_word(match.end())
        ]
        matches += (
            [max(candidates, key=lambda candidate: candidate[0].end())]
            if candidates
            else []
        )
        pos = matches[-1][0].end() if candidates else pos + 1
    return matches


def mask_matches(text: str, matches: list) -> str:
    for match, _ in matches:
        text = text[: match.start()] + "_" * len(match[0]) + text[match.end() :]
    return text


def compute_expected_claims(data_dir: str) -> list[tuple]:
    glossary = compile_term_patterns(
        row for row in table(data_dir, "glossary") if row["word_list"] == "review"
    )
    growth_rows = sorted(
        run_sql_definition("sheet_last_two_periods", data_dir),
        key=lambda row: -row["row_no"],
    )
    claims = []
    for draft in table(data_dir, "client_drafts"):
        workbook_rows = [
            row for row in growth_rows if row["workbook_id"] == draft["workbook_id"]
        ]
        facts_by_metric = {
            row["metric"]: row
            for row in workbook_rows
            if row["company"] == draft["company"]
        }
        labels = {
            row[column]
            for row in facts_by_metric.values()
            for column in ("previous_label", "latest_label")
        }
        workbook_patterns = (
            names("company", {row["company"] for row in workbook_rows})
            + names("metric", facts_by_metric)
            + names("label", labels)
        )
        text = (draft["draft"] or "").translate(_ASCII_LOWERCASE_TABLE)
        matches = find(text, workbook_patterns + glossary)
        masked_text = mask_matches(text, matches)
        metric_matches = [
            (match, row) for match, row in matches if row["kind"] == "metric"
        ]
        for claim_no, (match, row) in enumerate(metric_matches, 1):
            trailing_text = masked_text[
                match.end() : (
                    metric_matches[claim_no][0].start()
                    if claim_no < len(metric_matches)
                    else None
                )
            ]
            claim_text = re.split(r"[\r\n]|[.;!?]\s", trailing_text)[0]
            claim_terms = [
                term
                for term_match, term in matches
                if 0 <= term_match.start() - match.end() < len(claim_text)
            ]
            claims.append(
                (
                    draft["draft_id"],
                    claim_no,
                    row["meaning"],
                    *_check_claim(
                        claim_text, claim_terms, facts_by_metric[row["meaning"]]
                    ),
                )
            )
    return sorted(claims)


def _check_claim(
    claim_text: str, claim_terms: list[dict], fact: dict
) -> tuple[bool, bool]:
    comparisons = [
        (term["pct"], fact["growth_pct"], 0)
        for term in claim_terms
        if term["pct"] is not None
    ]
    for preceding_word, sign, digits, percent in re.findall(
        r"(?:\b([a-z]+)\s+)?([-+$]*)(\d+(?:,\d{3})*(?:\.\d+)?)(%?)", claim_text
    ):
        value_column = {
            "from": "previous_value",
            "to": "latest_value",
            "at": "latest_value",
        }.get(preceding_word)
        actual = fact[value_column or ("growth_pct" if percent else "difference")]
        actual = (
            abs(actual)
            if actual and not value_column and not sign.strip("$")
            else actual
        )
        comparisons.append(
            (
                float(sign.strip("$") + digits.replace(",", "")),
                actual,
                len(digits.partition(".")[2]),
            )
        )
    change = fact["difference"]
    actual_direction = (
        None
        if change is None
        else "up" if change > 0 else "down" if change < 0 else "flat"
    )
    return (
        any(
            actual is None or abs(stated - actual) > 0.501 / 10**decimals
            for stated, actual, decimals in comparisons
        ),
        any(
            term["kind"] in ("up", "down", "flat") and term["kind"] != actual_direction
            for term in claim_terms
        ),
    )
