-- uses: affiliate_scorecard, source_labels
WITH sums AS (
    SELECT campaign, traffic_source, sum(total_spend) AS total_spend, sum(all_revenue) AS all_revenue,
           sum(new_conversions) AS new_conversions
    FROM affiliate_scorecard GROUP BY ALL
), visits AS (
    SELECT campaign, traffic_source, sum(hits)::BIGINT AS hits, sum(conversions)::BIGINT AS tracked_conversions
    FROM affiliate_traffic LEFT JOIN source_labels USING (affiliate_id) GROUP BY ALL
)
SELECT s.*, total_spend::DOUBLE / nullif(new_conversions, 0) AS ncac,
       100 * all_revenue::DOUBLE / nullif(sum(all_revenue) OVER (PARTITION BY s.campaign), 0) AS revenue_pct,
       hits, tracked_conversions, tracked_conversions / nullif(hits, 0) AS conversion_rate
FROM sums s
LEFT JOIN visits v ON v.campaign = s.campaign AND v.traffic_source IS NOT DISTINCT FROM s.traffic_source
