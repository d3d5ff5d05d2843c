-- uses: channel_weekly_metrics
WITH long AS (
    SELECT campaign, week_no,
           unnest(['spend', 'all_customers', 'new_customers', 'all_revenue', 'new_revenue', 'all_aov', 'new_aov',
                   'ncac', 'cac', 'wow_revenue_pct', 'wow_ncac_pct']) AS metric,
           channel,
           unnest([spend::DOUBLE, all_customers, new_customers, all_revenue, new_revenue, all_aov, new_aov,
                   ncac, cac, wow_revenue_pct, wow_ncac_pct]) AS metric_value
    FROM channel_weekly_metrics
)
SELECT *, (row_number() OVER (ranking ORDER BY round(metric_value, 6) DESC, channel))::INT AS place,
       (count(*) OVER ranking)::INT AS ranked
FROM long
WHERE metric_value IS NOT NULL
WINDOW ranking AS (PARTITION BY campaign, week_no, metric)
