-- uses: payout_days
WITH paid AS (
    SELECT campaign, min(report_day) AS first_day, max(report_day) AS last_day FROM payout_days GROUP BY ALL
), known AS (
    SELECT campaign, max(week_name) AS last_week, max(week_end_date) AS last_end FROM campaign_weeks GROUP BY ALL
), starts AS (
    SELECT *, coalesce(last_end + 1, date_trunc('week', first_day)::DATE) AS start
    FROM paid LEFT JOIN known USING (campaign)
)
SELECT campaign, (coalesce(last_week, 0) + 1 + days // 7)::INT AS week_name, start + days AS week_start_date,
       start + days + 6 AS week_end_date
FROM (SELECT *, unnest(generate_series(0, last_day - start, 7))::INT AS days FROM starts)
