-- uses: channel_weekly_metrics
SELECT *, 100 * spend::DOUBLE / nullif(sum(spend) OVER (PARTITION BY campaign, week_no), 0) AS spend_pct
FROM channel_weekly_metrics
QUALIFY week_no = max(week_no) OVER (PARTITION BY campaign)
