-- uses: weekly_spend_feed, daily_payout_feed
SELECT campaign, week_start_date, week_end_date, affiliate_id, min(affiliate_name) AS affiliate_name,
       sum(spend) FILTER (affiliate_network_platform = 'weekly_spend') AS weekly_file_spend,
       sum(spend) FILTER (affiliate_network_platform = 'daily_payouts') AS daily_payout_spend,
       sum(spend) AS total_spend, count(DISTINCT affiliate_network_platform)::INT AS networks
FROM (FROM daily_payout_feed UNION ALL FROM weekly_spend_feed WHERE week_start_date IS NOT NULL)
GROUP BY campaign, week_start_date, week_end_date, affiliate_id
