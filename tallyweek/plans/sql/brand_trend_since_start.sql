-- uses: brand_metric_values
WITH known AS (
    FROM brand_metric_values WHERE metric <> 'new_conversions' AND metric_value IS NOT NULL
), starts AS (
    SELECT campaign, metric, min(week_name) AS first_week, arg_min(metric_value, week_name) AS start_value
    FROM known GROUP BY ALL
)
SELECT k.campaign, k.week_name, k.metric, k.metric_value, first_week, start_value,
       100 * (k.metric_value - start_value) / nullif(abs(start_value), 0) AS pct_since_start,
       100 * (k.metric_value - p.metric_value) / nullif(abs(p.metric_value), 0) AS wow_pct,
       CASE sign(round(k.metric_value, 6) - round(start_value, 6))
            WHEN 1 THEN 'up' WHEN -1 THEN 'down' ELSE 'flat' END AS direction
FROM known k
JOIN starts s ON s.campaign = k.campaign AND s.metric = k.metric
LEFT JOIN known p ON p.campaign = k.campaign AND p.metric = k.metric AND p.week_name = k.week_name - 1
