-- uses: unified_spend, source_labels
SELECT campaign, week_name, week_start_date, week_end_date, affiliate_id, affiliate_name, traffic_source, total_spend,
       total_spend::DOUBLE / nullif(sum(total_spend) OVER (PARTITION BY campaign, week_name), 0) AS spend_share
FROM unified_spend
JOIN campaign_weeks USING (campaign, week_start_date, week_end_date)
JOIN campaigns USING (campaign)
LEFT JOIN source_labels USING (affiliate_id)
WHERE spend_only
