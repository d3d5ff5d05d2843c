-- uses: tiered_attribution_feed, daily_attribution_feed
WITH tiered AS (
    FROM tiered_attribution_feed WHERE affiliate_id IS NOT NULL
), daily AS (
    FROM daily_attribution_feed WHERE affiliate_id IS NOT NULL
)
SELECT campaign, week_name, affiliate_id,
       CASE WHEN d.week_start_date IS NULL THEN 'tiered' WHEN t.week_start_date IS NULL THEN 'daily' ELSE 'both' END
           AS seen_by,
       t.all_conversions AS tiered_conversions, d.all_conversions AS daily_conversions,
       t.all_revenue AS tiered_revenue, d.all_revenue AS daily_revenue,
       d.all_revenue::DOUBLE / nullif(t.all_revenue, 0) AS revenue_ratio
FROM tiered t
FULL JOIN daily d USING (campaign, week_name, affiliate_id)
WHERE campaign IN (SELECT campaign FROM tiered INTERSECT SELECT campaign FROM daily)
