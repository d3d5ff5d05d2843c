-- uses: affiliate_scorecard
WITH claims AS (
    SELECT campaign, week_no AS week_name, affiliate_id, sum(conversions) AS claimed FROM affiliate_traffic GROUP BY ALL
)
SELECT campaign, affiliate_id, count(*) AS weeks, sum(claimed)::BIGINT AS tracked_conversions,
       sum(all_conversions) AS attributed_conversions,
       count(*) FILTER (claimed::BIGINT > all_conversions) AS overclaimed_weeks,
       sum(claimed)::DOUBLE / nullif(sum(all_conversions), 0) AS claim_ratio
FROM claims
JOIN affiliate_scorecard USING (campaign, week_name, affiliate_id)
WHERE claimed IS NOT NULL AND all_conversions IS NOT NULL
GROUP BY ALL
