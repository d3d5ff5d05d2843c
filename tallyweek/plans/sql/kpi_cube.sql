-- uses: affiliate_scorecard
WITH sums AS (
    SELECT grouping(campaign, month_start, traffic_source)::INT AS rolled_up, campaign, month_start, traffic_source,
           count(DISTINCT affiliate_id) AS affiliates, sum(total_spend) AS total_spend,
           sum(all_revenue) AS all_revenue, sum(new_conversions) AS new_conversions
    FROM (SELECT *, date_trunc('month', week_start_date)::DATE AS month_start FROM affiliate_scorecard)
    GROUP BY CUBE (campaign, month_start, traffic_source)
    HAVING count(*) > 0
)
SELECT *, total_spend::DOUBLE / nullif(new_conversions, 0) AS ncac,
       all_revenue::DOUBLE / nullif(total_spend, 0) AS return_on_spend
FROM sums
