-- uses: unified_spend
SELECT campaign, affiliate_id, count(*) AS weeks, min(week_start_date) AS first_week_start,
       max(week_start_date) AS last_week_start, sum(u.weekly_file_spend) AS weekly_file_spend,
       sum(u.daily_payout_spend) AS daily_payout_spend,
       sum(least(u.weekly_file_spend, u.daily_payout_spend)) AS overlap_spend
FROM unified_spend u
WHERE affiliate_id IS NOT NULL AND u.weekly_file_spend > 0 AND u.daily_payout_spend > 0
GROUP BY ALL
