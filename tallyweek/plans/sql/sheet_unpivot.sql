WITH first_sheets AS (
    SELECT *, row_no = min(row_no) OVER (PARTITION BY workbook_id, sheet_no) AS is_header
    FROM sheet_rows
    QUALIFY sheet_no = min(sheet_no) OVER (PARTITION BY workbook_id)
), periods AS (
    SELECT workbook_id, unnest(cells) AS period_label, generate_subscripts(cells, 1) AS cell_no
    FROM first_sheets WHERE is_header
)
SELECT workbook_id, row_no, cells[1] AS company, cells[2] AS metric, (cell_no - 2)::INT AS period_no, period_label,
       try_cast(regexp_extract(regexp_replace(cells[cell_no], '[$%, ]', '', 'g'), '^-?\d+(\.\d+)?$') AS DOUBLE)
           AS metric_value
FROM first_sheets
JOIN periods USING (workbook_id)
WHERE NOT is_header AND cell_no > 2 AND cells[1] <> '' AND cells[2] <> ''
