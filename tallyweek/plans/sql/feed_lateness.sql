-- uses: payout_days, daily_attribution_rows
WITH sorted AS (
    SELECT campaign, feed, count(*) AS n, list_sort(list((landed_at::DATE - report_day)::INT)) AS lags
    FROM (SELECT campaign, 'daily_payouts' AS feed, landed_at, report_day FROM payout_days
          UNION ALL SELECT campaign, 'daily_attribution', landed_at, report_day FROM daily_attribution_rows)
    WHERE report_day IS NOT NULL
    GROUP BY campaign, feed
)
SELECT campaign, feed, n AS row_count, lags[(n + 1) // 2] AS median_lag_days,
       lags[(95 * n + 99) // 100] AS p95_lag_days,
       lags[n] AS max_lag_days
FROM sorted
