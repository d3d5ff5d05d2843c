-- uses: tiered_rows
SELECT t.campaign, week_name, week_start_date, week_end_date, affiliate_id,
       sum(if(all_customers, conversions, 0)) AS all_conversions, sum(if(all_customers, revenue, 0)) AS all_revenue,
       sum(if(all_customers, 0, conversions)) AS new_conversions, sum(if(all_customers, 0, revenue)) AS new_revenue
FROM tiered_rows t
JOIN campaign_weeks w
  ON w.campaign = t.campaign AND week_start_date::VARCHAR = start_text AND week_end_date::VARCHAR = end_text
WHERE broken_rule IS NULL
GROUP BY ALL
