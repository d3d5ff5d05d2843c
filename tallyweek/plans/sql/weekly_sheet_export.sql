-- uses: brand_metric_values
SELECT campaign, metric, latest_week,
       max(metric_value) FILTER (week_name = latest_week - 5) AS back_5,
       max(metric_value) FILTER (week_name = latest_week - 4) AS back_4,
       max(metric_value) FILTER (week_name = latest_week - 3) AS back_3,
       max(metric_value) FILTER (week_name = latest_week - 2) AS back_2,
       max(metric_value) FILTER (week_name = latest_week - 1) AS back_1,
       max(metric_value) FILTER (week_name = latest_week) AS latest
FROM (SELECT *, max(week_name) OVER (PARTITION BY campaign) AS latest_week FROM brand_metric_values)
GROUP BY campaign, metric, latest_week
