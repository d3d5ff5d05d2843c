-- uses: tiered_rows, daily_attribution_rows
WITH checked AS (
    SELECT campaign, 'tiered_attribution' AS feed, revenue, broken_rule, affiliate_id,
           EXISTS (FROM campaign_weeks w WHERE w.campaign = r.campaign
                   AND week_start_date::VARCHAR = start_text AND week_end_date::VARCHAR = end_text) AS has_week
    FROM tiered_rows r
    UNION ALL
    SELECT campaign, 'daily_attribution', attributed_rev, broken_rule, affiliate_id,
           EXISTS (FROM campaign_weeks w WHERE w.campaign = r.campaign
                   AND report_day BETWEEN week_start_date AND week_end_date)
    FROM daily_attribution_rows r
)
SELECT campaign, feed,
       coalesce(broken_rule,
       CASE WHEN NOT has_week THEN 'no_week' WHEN affiliate_id IS NULL THEN 'kept_without_id' END, 'kept')
           AS outcome,
       count(*) AS row_count, coalesce(sum(revenue), 0) AS revenue
FROM checked
GROUP BY ALL
