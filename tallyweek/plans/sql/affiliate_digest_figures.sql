-- The affiliate digest without its message.
-- uses: brand_weekly_totals, classify_affiliates, biggest_movers
WITH earlier AS (
    SELECT campaign, week_name + 1 AS week_name, ncac AS previous_ncac FROM brand_weekly_totals
), statuses AS (
    SELECT campaign, week_name, count(*) FILTER (status = 'top') AS tops, count(*) FILTER (status = 'red_zone') AS reds,
           count(*) FILTER (growing) AS growers
    FROM classify_affiliates GROUP BY campaign, week_name
), movers AS (
    SELECT campaign, week_name, max(affiliate_id) FILTER (side = 'improved') AS most_improved,
           max(affiliate_id) FILTER (side = 'declined') AS most_declined
    FROM biggest_movers WHERE metric = 'ncac' AND place = 1 GROUP BY campaign, week_name
)
SELECT campaign, week_name, total_spend, all_revenue, ncac, previous_ncac, coalesce(tops, 0) AS top_affiliates,
       coalesce(reds, 0) AS red_zone_affiliates, coalesce(growers, 0) AS growing_affiliates, most_improved,
       most_declined
FROM brand_weekly_totals
LEFT JOIN earlier USING (campaign, week_name)
LEFT JOIN statuses USING (campaign, week_name)
LEFT JOIN movers USING (campaign, week_name)
QUALIFY week_name = max(week_name) OVER (PARTITION BY campaign)
