-- uses: affiliate_scorecard
WITH long AS (
    SELECT campaign, week_name, affiliate_id,
           unnest(['total_spend', 'all_revenue', 'all_conversions', 'new_conversions', 'ncac']) AS metric,
           unnest([total_spend::DOUBLE, all_revenue::DOUBLE, all_conversions::DOUBLE, new_conversions::DOUBLE, ncac])
               AS metric_value
    FROM affiliate_scorecard WHERE affiliate_id IS NOT NULL
), earlier AS (
    SELECT campaign, week_name + 1 AS week_name, affiliate_id, metric, metric_value AS previous_value FROM long
)
SELECT *, metric_value - previous_value AS difference, 100 * difference / nullif(abs(previous_value), 0) AS pct_change
FROM long
LEFT JOIN earlier USING (campaign, week_name, affiliate_id, metric)
