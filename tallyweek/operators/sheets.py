"""Parse account managers' workbooks, which have a company and metric per row and one column per period."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, posexplode, size, translate, when

from tallyweek.functions.numbers import pct_change
from tallyweek.operators.frames import top_k

_ROW_KEY = ["workbook_id", "row_no", "company", "metric"]
_LABEL_CELL_COUNT = 2


def unpivot_periods(sheet_rows: DataFrame) -> DataFrame:
    """Unpivot each workbook's first sheet into one numeric value per data row and period."""
    periods = _extract_data_rows(sheet_rows).select(
        *_ROW_KEY, "cells", posexplode("labels").alias("offset", "label")
    )
    return periods.select(
        *_ROW_KEY,
        (col("offset") + 1).alias("period_no"),
        col("label").alias("period_label"),
        _parse_cell_value(col("offset")).alias("metric_value"),
    )


def compare_last_two_periods(sheet_rows: DataFrame) -> DataFrame:
    """Compute each data row's growth between the two rightmost periods. Blank cells are not forward-filled."""
    latest_offset = size("labels") - 1
    previous_offset = when(latest_offset > 0, latest_offset - 1)
    period_pairs = _extract_data_rows(sheet_rows).select(
        *_ROW_KEY,
        get("labels", previous_offset).alias("previous_label"),
        get("labels", latest_offset).alias("latest_label"),
        _parse_cell_value(previous_offset).alias("previous_value"),
        _parse_cell_value(latest_offset).alias("latest_value"),
    )
    return period_pairs.withColumns(
        {
            "difference": col("latest_value") - col("previous_value"),
            "growth_pct": pct_change("latest_value", "previous_value"),
        }
    )


def _extract_data_rows(sheet_rows: DataFrame) -> DataFrame:
    """Return first-sheet rows that have a company and a metric, joined to the header's period ``labels``."""
    headers = (
        top_k(sheet_rows, ["workbook_id"], ["sheet_no", "row_no"], 1)
        .filter(size("cells") > _LABEL_CELL_COUNT)
        .select(
            "workbook_id",
            "sheet_no",
            col("row_no").alias("header_row"),
            F.slice("cells", _LABEL_CELL_COUNT + 1, size("cells")).alias("labels"),
        )
    )
    return (
        sheet_rows.withColumns({"company": get("cells", 0), "metric": get("cells", 1)})
        .filter((col("company") != "") & (col("metric") != ""))
        .join(headers, ["workbook_id", "sheet_no"])
        .filter(col("row_no") > col("header_row"))
    )


def _parse_cell_value(period_offset: Column) -> Column:
    """Parse a formatted cell such as ``$1,200`` or ``2.5%`` as a double, or null if it is not numeric."""
    stripped = translate(get("cells", period_offset + _LABEL_CELL_COUNT), "$%, ", "")
    return when(stripped.rlike(r"^-?\d+(\.\d+)?\z"), stripped.try_cast("double"))
