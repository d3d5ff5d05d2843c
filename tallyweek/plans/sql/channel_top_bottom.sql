-- uses: channel_metric_ranks, channel_latest_week
WITH latest AS (
    FROM channel_metric_ranks SEMI JOIN channel_latest_week USING (campaign, week_no)
), sides AS (
    SELECT campaign, week_no, metric, 'top' AS side, place, channel, metric_value FROM latest
    UNION ALL
    SELECT campaign, week_no, metric, 'bottom',
           (row_number() OVER (PARTITION BY campaign, metric ORDER BY round(metric_value, 6), channel))::INT,
           channel, metric_value
    FROM latest
)
FROM sides WHERE place <= 2
