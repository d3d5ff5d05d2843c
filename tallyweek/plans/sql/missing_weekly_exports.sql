-- uses: delivered_files, export_periods
WITH kinds AS (
    SELECT campaign, 'weekly_spend' AS export_kind FROM campaigns WHERE list_contains(networks, 'weekly_spend')
    UNION ALL
    SELECT campaign, unnest(['all_customers', 'new_customers'])
    FROM campaigns WHERE attribution_tool = 'tiered_attribution'
), received AS (
    SELECT campaign, feed AS export_kind, week_start_date::VARCHAR AS start_text, week_end_date::VARCHAR AS end_text
    FROM delivered_files JOIN export_periods USING (file_name) WHERE feed = 'weekly_spend' AND week_name IS NOT NULL
    UNION
    SELECT campaign, if(substr(file_name, 36, 12) = 'AllCustomers', 'all_customers', 'new_customers'),
           substr(file_name, 49, 10), substr(file_name, 60, 10)
    FROM delivered_files WHERE feed = 'tiered_attribution'
)
SELECT w.*, k.export_kind
FROM campaign_weeks w
JOIN kinds k ON k.campaign = w.campaign
ANTI JOIN received r ON r.campaign = w.campaign AND r.export_kind = k.export_kind
                    AND start_text = week_start_date::VARCHAR AND end_text = week_end_date::VARCHAR
