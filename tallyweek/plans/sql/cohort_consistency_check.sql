-- uses: tiered_attribution_feed, daily_attribution_feed
WITH excess AS (
    SELECT feed, campaign, week_name, affiliate_id,
           coalesce(new_conversions, 0) - coalesce(all_conversions, 0) AS excess_conversions,
           coalesce(new_revenue, 0) - coalesce(all_revenue, 0) AS excess_revenue
    FROM (SELECT 'tiered_attribution' AS feed, * FROM tiered_attribution_feed
          UNION ALL SELECT 'daily_attribution', * FROM daily_attribution_feed)
)
SELECT *, min(greatest(excess_conversions, excess_revenue)) OVER (PARTITION BY feed, campaign, week_name) > 0
           AS whole_week
FROM excess
QUALIFY greatest(excess_conversions, excess_revenue) > 0
