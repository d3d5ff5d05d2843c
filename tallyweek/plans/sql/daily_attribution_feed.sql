-- uses: daily_attribution_rows
SELECT a.campaign, week_name, week_start_date, week_end_date, affiliate_id,
       sum(transactions) AS all_conversions, sum(attributed_rev) AS all_revenue,
       sum(transactions_1st_time) AS new_conversions, sum(attributed_rev_1st_time) AS new_revenue
FROM daily_attribution_rows a
JOIN campaign_weeks w ON w.campaign = a.campaign AND report_day BETWEEN week_start_date AND week_end_date
WHERE broken_rule IS NULL
GROUP BY ALL
