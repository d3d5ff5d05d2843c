-- uses: sheet_unpivot
SELECT l.workbook_id, l.row_no, l.company, l.metric, p.period_label AS previous_label, l.period_label AS latest_label,
       p.metric_value AS previous_value, l.metric_value AS latest_value, latest_value - previous_value AS difference,
       100 * difference / nullif(abs(previous_value), 0) AS growth_pct
FROM sheet_unpivot l
LEFT JOIN sheet_unpivot p ON p.workbook_id = l.workbook_id AND p.row_no = l.row_no AND p.period_no = l.period_no - 1
QUALIFY l.period_no = max(l.period_no) OVER (PARTITION BY l.workbook_id)
