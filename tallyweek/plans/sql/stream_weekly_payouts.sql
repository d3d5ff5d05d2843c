-- uses: payout_days
SELECT p.campaign, week_name, affiliate_id, sum(payout) AS spend, count(*) AS row_count,
       max(landed_at) AS last_landed_at
FROM payout_days p
JOIN campaign_weeks w ON w.campaign = p.campaign AND report_day BETWEEN week_start_date AND week_end_date
GROUP BY ALL
