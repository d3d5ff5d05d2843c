-- uses: affiliate_scorecard
WITH sums AS (
    SELECT campaign, week_name, week_start_date, week_end_date, count(affiliate_id) AS affiliates,
           sum(total_spend) AS total_spend, sum(all_conversions) AS all_conversions, sum(all_revenue) AS all_revenue,
           sum(new_conversions) AS new_conversions, sum(new_revenue) AS new_revenue
    FROM affiliate_scorecard
    GROUP BY ALL
)
SELECT *, new_conversions::DOUBLE / nullif(all_conversions, 0) AS new_customer_share,
       all_revenue::DOUBLE / nullif(all_conversions, 0) AS all_aov,
       new_revenue::DOUBLE / nullif(new_conversions, 0) AS new_aov,
       total_spend::DOUBLE / nullif(new_conversions, 0) AS ncac,
       total_spend::DOUBLE / nullif(all_conversions, 0) AS cac
FROM sums
