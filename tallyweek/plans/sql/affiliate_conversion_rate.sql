WITH sums AS (
    SELECT campaign, week_no, affiliate_id, coalesce(sum(hits), 0)::BIGINT AS hits,
           coalesce(sum(conversions), 0)::BIGINT AS conversions
    FROM affiliate_traffic GROUP BY ALL
)
SELECT *, conversions / nullif(hits, 0) AS conversion_rate,
       sum(conversions) OVER brand_week / nullif(sum(hits) OVER brand_week, 0) AS campaign_rate
FROM sums
WINDOW brand_week AS (PARTITION BY campaign, week_no)
