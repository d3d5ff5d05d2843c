-- Week 1 is the end of a seven-day week that would have started on 2024-07-26.
-- uses: payout_table_rewrite
WITH numbered AS (
    SELECT *, CASE WHEN report_day >= DATE '2024-07-29' THEN ((report_day - DATE '2024-07-26') // 7)::INT END AS step
    FROM payout_table_rewrite
)
SELECT campaign, step + 1 AS week, if(step = 0, DATE '2024-07-29', DATE '2024-07-26' + 7 * step) AS start_date,
       DATE '2024-08-01' + 7 * step AS end_date, affiliate_id, affiliate_name, spend
FROM numbered
