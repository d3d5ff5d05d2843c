-- uses: export_periods
SELECT campaign, week_name, week_start_date, week_end_date, affiliate_id, affiliate_name,
       'weekly_spend' AS affiliate_network_platform, money AS spend
FROM weekly_spend s
LEFT JOIN export_periods p ON p.file_name = s.file_name AND p.week_name IS NOT NULL
