-- uses: affiliate_scorecard
WITH pairs AS (
    SELECT campaign, affiliate_id, sum(total_spend) AS total_spend, sum(new_conversions) AS new_conversions
    FROM affiliate_scorecard
    WHERE affiliate_id IS NOT NULL AND total_spend IS NOT NULL AND new_conversions IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT *, total_spend::DOUBLE / nullif(new_conversions, 0) AS ncac, count(*) OVER elsewhere AS other_campaigns,
           (sum(total_spend) OVER elsewhere)::DOUBLE / nullif(sum(new_conversions) OVER elsewhere, 0) AS other_ncac
    FROM pairs
    WINDOW elsewhere AS (PARTITION BY affiliate_id ORDER BY campaign
                         ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
)
SELECT *, ncac / nullif(other_ncac, 0) AS cost_index FROM compared
