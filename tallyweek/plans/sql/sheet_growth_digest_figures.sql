-- The growth digest without its message.
-- uses: sheet_last_two_periods
SELECT workbook_id, company, count(*) FILTER (difference > 0) AS rising, count(*) FILTER (difference < 0) AS falling,
       count(*) FILTER (difference = 0) AS flat, count(*) FILTER (difference IS NULL) AS unmeasured,
       first(metric ORDER BY round(abs(growth_pct), 6) DESC, row_no) FILTER (growth_pct IS NOT NULL) AS headline_metric,
       first(growth_pct ORDER BY round(abs(growth_pct), 6) DESC, row_no) FILTER (growth_pct IS NOT NULL) AS headline_pct
FROM sheet_last_two_periods
GROUP BY workbook_id, company
