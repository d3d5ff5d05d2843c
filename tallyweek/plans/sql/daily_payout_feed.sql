-- uses: payout_days
SELECT p.campaign, week_name, week_start_date, week_end_date, affiliate_id, affiliate_name,
       'daily_payouts' AS affiliate_network_platform, sum(payout) AS spend
FROM payout_days p
JOIN campaign_weeks w ON w.campaign = p.campaign AND report_day BETWEEN week_start_date AND week_end_date
GROUP BY ALL
