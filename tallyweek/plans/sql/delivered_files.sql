-- A row for every feed row and every feed file in the drop folder.
-- uses: landing_file_inventory
SELECT campaign, feed, file_name, landed_at
FROM landing_file_inventory JOIN landing_files USING (file_path) WHERE feed IS NOT NULL
UNION ALL SELECT campaign, 'weekly_spend', file_name, landed_at FROM weekly_spend
UNION ALL SELECT campaign, 'daily_payouts', file_name, landed_at FROM daily_payouts
UNION ALL SELECT campaign, 'tiered_attribution', file_name, landed_at FROM tiered_attribution
UNION ALL SELECT campaign, 'daily_attribution', file_name, landed_at FROM daily_attribution
