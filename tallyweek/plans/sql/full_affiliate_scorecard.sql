-- uses: affiliate_scorecard, unattributed_spend, source_labels
FROM affiliate_scorecard
UNION ALL BY NAME
SELECT campaign, week_name, week_start_date, week_end_date, affiliate_id, affiliate_name, traffic_source, total_spend
FROM unattributed_spend
JOIN campaign_weeks USING (campaign, week_start_date, week_end_date)
LEFT JOIN source_labels USING (affiliate_id)
WHERE affiliate_id IS NOT NULL
