-- uses: affiliate_scorecard
WITH sums AS (
    SELECT s.campaign, s.week_name, s.affiliate_id, count(*)::INT AS weeks_present, sum(p.total_spend) AS total_spend,
           sum(p.all_revenue) AS all_revenue, sum(p.new_conversions) AS new_conversions
    FROM affiliate_scorecard s
    JOIN affiliate_scorecard p
      ON p.campaign = s.campaign AND p.affiliate_id = s.affiliate_id AND s.week_name - p.week_name BETWEEN 0 AND 3
    GROUP BY ALL
)
SELECT *, total_spend::DOUBLE / nullif(new_conversions, 0) AS ncac,
       all_revenue::DOUBLE / nullif(total_spend, 0) AS return_on_spend
FROM sums
