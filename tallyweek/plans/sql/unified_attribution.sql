-- uses: tiered_attribution_feed, daily_attribution_feed
SELECT campaign, week_name, week_start_date, week_end_date, affiliate_id,
       sum(all_conversions) AS all_conversions, sum(all_revenue) AS all_revenue,
       sum(new_conversions) AS new_conversions, sum(new_revenue) AS new_revenue
FROM (FROM tiered_attribution_feed UNION ALL FROM daily_attribution_feed)
GROUP BY ALL
