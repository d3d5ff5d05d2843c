-- uses: payout_days
WITH checked AS (
    SELECT *, date_trunc('week', report_day)::DATE AS start_date, landed_at < (start_date + 14)::TIMESTAMP AS on_time
    FROM payout_days WHERE report_day IS NOT NULL
)
SELECT campaign, start_date, count(*) FILTER (on_time) AS on_time_rows,
       coalesce(sum(payout) FILTER (on_time), 0) AS closed_spend,
       count(*) FILTER (NOT on_time) AS late_rows, coalesce(sum(payout) FILTER (NOT on_time), 0) AS late_spend
FROM checked
GROUP BY campaign, start_date
